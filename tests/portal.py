"""Build a test data directory from the smallest supplied tables plus synthetic edge-case rows."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.cases import CODES, DETECTION_VALUES, TERMS, VALUES_BY_TYPE
from tests.support import data_folder

EDGE_CASE_VALUES = [
    None,
    "",
    *(value for values in VALUES_BY_TYPE.values() for value in values),
]
LONG_TEXT = "Elm-Street " * 3000
COLUMN_NAMES = [
    "last name",
    "DBA",
    "Fax",
    "street_address",
    "address_street_name",
    "District",
    "city",
    "Neighborhood",
    "location",
    "ZIP_CODE",
    "boro",
    "School",
    "color",
    "Make",
    "agency",
    "interest",
    "course",
    "level",
    "college",
    "website",
    "classification",
    "vehicle type",
    "prem_typ_desc",
    "park",
    "mi",
    "landmark",
    "other.city/other",
    "",
]


def build_portal(
    output_dir: Path, additional_rows: dict[str, list] | None = None
) -> str:
    """Write the tables, with any per-table `additional_rows`, to `output_dir` and return its path."""
    rng = random.Random(7)
    headers, records = _generate_datasets(rng)
    synthetic_rows = {
        "dataset_headers": headers,
        "dataset_rows": [(10**6 + n, *record) for n, record in enumerate(records)],
        "service_requests": [
            [None] * 24,
            [""] * 24,
            *([value] * 24 for value in EDGE_CASE_VALUES[::5]),
        ],
        "column_values": _generate_extracts(rng),
        "dictionary_terms": [
            *TERMS,
            ("A+B", "\\N", None),
            ("BUILDING_CLASSIFICATION", "R2", None),
        ],
        "building_codes": [(10**6 + 3 * n, *line) for n, line in enumerate(CODES)],
        "hand_labels": [
            (-5, "cases", "city", "CITY", None),
            (9000, "CASES", "City", " BOROUGH\xa0", "BOROUGH"),
            (9001, "cases", "color", " ", "COLOR"),
            (9003, "cases", "park", 'not, a "type"', "OTHER"),
            (9004, "cases", "mi", None, None),
            (9005, None, "mi", "PERSON_NAME", None),
            (9007, "nowhere", "", "CITY\n", "ZIP_CODE"),
            (9008, "edition-0", "chain", "COLOR", None),
            (9009, "edition-6", "chain", "CITY", None),
            (9010, "copy-1", "same", "OTHER", None),
            (9011, "superset", "same", "CITY", None),
            (9012, "nowhere", "\\N", "\\N", None),
        ],
        "tsv_files": [
            ("empty.tsv", ""),
            ("_a.tsv", "x\n1\n"),
            (".b: c.tsv.gz", "x\n2\n"),
            ("blank lines.tsv", "\n\r\n\n"),
            ("header+only.tsv", "a\t\tA"),
            (
                "quoted.tsv",
                '\n"x\ny"\tz\r\n"1\t\\"\r\n\n\\\\"\t""\r\n \n2\t3\t4\n5" disk\t7',
            ),
        ],
        "column_files": [
            (
                "odd.City.txt",
                "ALBANY\t 3 \r\n\nno tab\r\t2\tmore\nQUEENS\t1.5\nK\t+4\n10001\t0\n",
            ),
            (
                "ODD.CITY",
                "ASTORIA\t9223372036854775808\nBROKLYN\t2\nALBANY\t5\nALBANY\t-5",
            ),
            ("odd.ZIP_CODE.txt", ""),
            ("nodot", "x\t1\n"),
            ("_d.ZIP.txt", "10001\t2\n"),
            ("d.ZIP: START.txt.gz", "\ufeff10001\t2\n10002\t1\n"),
        ],
        "manifests": [
            (
                "odd-1",
                "['ODD.CITY', 'odd.City.txt', 'nodot', 'gone.X', 'odd.ZIP_CODE.txt']\n",
            ),
            ("odd-2", "['ODD.CITY', '', ' nodot']"),
            ("odd-3", "[]"),
            ("_odd-4", "['_d.ZIP.txt', 'd.ZIP: START.txt.gz']"),
        ],
    }
    for name, rows in (additional_rows or {}).items():
        synthetic_rows[name] = synthetic_rows[name] + rows
    for path in Path(data_folder("sf0.001")).glob("*.parquet"):
        table = pq.read_table(path)
        rows = [
            dict(zip(table.column_names, row))
            for row in synthetic_rows.get(path.stem, [])
        ]
        synthetic_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, synthetic_table]), output_dir / path.name
        )
    return str(output_dir)


def _generate_datasets(rng: random.Random) -> tuple[list, list]:
    def random_timestamp() -> datetime | None:
        return rng.choice(
            [None, *(datetime(2024, month, 1) for month in (1, 2, 7, 10))]
        )

    headers = [
        ("_mixed/up", ["City", None, "", "City", "a.b"]),
        ("no-rows", ["Zip", "Phone", "Park", "Color"]),
        ("no rows again", ["ZIP!", "phone", "Park", "park", "co lor", "Level", "?"]),
        ("no-columns", []),
        ("", ["only"]),
        (
            "structured",
            ["id", "row", "seat", "zone", "nearly", "noise", "gaps", "serial"],
        ),
    ]
    cell_values = [*EDGE_CASE_VALUES, "albany", "Queens", "🚧", "Ｚ"]
    records = [
        ("_mixed/up", rng.choices(cell_values, k=rng.randrange(8)), random_timestamp())
        for _ in range(150)
    ]
    records += [
        ("_mixed/up", [LONG_TEXT], None),
        ("no-header", ["x"], None),
        ("", [""], None),
    ] * 2
    records += [("no-columns", ["surplus"], random_timestamp())]
    for n in range(1200):
        approx_dependent_value = n // 40 % 7 if n % 120 else 99
        nullable_value = None if n % 3 else str(n // 400)
        cells = [n, n // 40, n % 40, n // 200, approx_dependent_value, rng.randrange(5)]
        serial = 10**30 + (n if n else 10**4)
        records.append(
            (
                "structured",
                [*map(str, cells), nullable_value, str(serial)],
                random_timestamp(),
            )
        )
    return headers, records


def _generate_extracts(rng: random.Random) -> list[tuple]:
    rows = [
        ("cases", name, value, rng.choice([1, 1, 2, 7, 3 * 10**9]))
        for name in COLUMN_NAMES
        for value in [None, "", *DETECTION_VALUES]
    ]
    rows += rng.sample(rows, 200)
    rows += [("CASES", "CITY", "QUEENS", 10**12), ("cases", "park", LONG_TEXT, 1)]
    rows += [
        ("numbers", "mixed", value, rng.randrange(1, 9)) for value in EDGE_CASE_VALUES
    ]
    rows += [
        (f"edition-{e}", "chain", f"v{8 * e + n}", 1)
        for e in range(10)
        for n in range(30)
    ]
    duplicate_columns = [
        ("copy-0", "same"),
        ("copy-0", "twin"),
        ("copy-1", "same"),
        ("copy-2", "same"),
    ]
    rows += [(*column, f"w{n}", 1) for column in duplicate_columns for n in range(20)]
    rows += [("subset", "same", f"w{n}", 1) for n in range(18)]
    rows += [("superset", "same", f"w{n}", 1) for n in range(25)]
    return rows
