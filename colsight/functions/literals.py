"""SQL literals for building a large constant in one expression instead of one call per item."""

from collections.abc import Iterable, Sequence


def sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(texts: Sequence[str]) -> str:
    """Format `texts` as a SQL array of strings."""
    return f"CAST({to_sql_array(map(sql_string, texts))} AS array<string>)"


def to_sql_array(items: Iterable[object]) -> str:
    """Format numbers or SQL expressions as a SQL array."""
    return f"array({', '.join(map(str, items))})"


def sql_name(name: str) -> str:
    """Quote a column name so that dots and other punctuation are treated literally."""
    return "`" + name.replace("`", "``") + "`"
