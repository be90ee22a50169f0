"""DuckDB SQL reference implementations of the exact jobs, over the same input tables.

The queries in `sql/` are intentionally brute force. They share no logic with the Spark jobs, so
comparing their results on a small data folder validates both.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load each `<name>.sql` as a self-contained query, keyed by name.

    A line `-- uses: a, b AS c` includes `a.sql` and `b.sql` as CTEs named `a` and `c`.
    """
    sources = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *extra_folders)
        for path in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> dict[str, str]:
        dependencies = {}
        for line in re.findall(r"^-- uses: (.+)$", sources[name], re.MULTILINE):
            for reference in line.split(", "):
                source, _, alias = reference.partition(" AS ")
                dependencies |= resolve_dependencies(source)
                dependencies[alias or source] = sources[source]
        return dependencies

    def build_query(name: str) -> str:
        ctes = {**resolve_dependencies(name), "result": sources[name]}
        cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
        return f"WITH {cte_sql}\nSELECT * FROM result"

    return {name: build_query(name) for name in sources}
