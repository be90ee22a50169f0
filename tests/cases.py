"""Test cases for type inference and semantic type detectors. All values are synthetic."""

VALUES_BY_TYPE = {
    "DATE/TIME": [
        "201905",
        "5/2019",
        "10001",
        "2019-1-5",
        "01/05/2019",
        "2019.01.05",
        "2020-02-29",
        "2019-01- 5",
        "1/ 5/2019",
        "0001-01-01",
        "1582-10-10",
        "999912",
    ],
    "INTEGER": [
        "2019",
        "10010",
        "201913",
        "00001",
        " 12 ",
        "\xa012\t",
        "+7",
        "-0",
        "1_000",
        " 201905",
        "9223372036854775808",
        "9" * 38,
        "0" * 50 + "12",
    ],
    "REAL": [
        "1.0",
        ".5",
        "5.",
        "1e5",
        "1E-5",
        "2019.05",
        "NaN",
        "-nan",
        "-inf",
        "+Infinity",
        "1e999",
        "1_0.2_5e1_0",
        "1" + "0" * 38,
    ],
    "TEXT": [
        "2019-02-30",
        "1900-02-29",
        "13/2019",
        "0000-01-01",
        "2019-01-05 10:00:00",
        " 2019-01-05",
        "2019-01-05\n",
        "2019-01- 15",
        "1,000",
        "12D",
        "0x1p3",
        "N/A",
        " ",
        "_1",
        "1_",
        "1__0",
        "1_.0",
        ".",
        "+",
        "e5",
        "1e",
        "infinit",
        "٤٢",
        "1 2",
    ],
}

# (dict_name, term, short_form)
TERMS = [
    ("CITY", "Albany", None),
    ("CITY", "Astoria", None),
    ("CITY", "astoria", "AST"),
    ("CITY", " Padded", None),
    ("CITY", "", None),
    ("CITY", None, None),
    ("SUBJECT_IN_SCHOOL", "Math A", None),
    ("AREA_OF_STUDY", "Architecture", None),
    ("LOCATION_TYPE", "Bank", None),
    ("SCHOOL_LEVEL", "Middle", None),
    ("SCHOOL_LEVEL", "High School", None),
    ("CITY_AGENCY", "DOT", None),
    ("VEHICLE_TYPE", "Subn", None),
    ("COLOR", "Black", "bk"),
    ("COLOR", "White", "WH"),
    ("COLOR", "Red", None),
    ("BOROUGH", "Brooklyn", None),
    ("BOROUGH", "Queens", None),
    ("NEIGHBORHOOD", "Astoria", None),
    ("NEIGHBORHOOD", "Bay Ridge", None),
    ("NEIGHBORHOOD", "Williamsburg", None),
    ("NEIGHBORHOOD", " - ", None),
    ("CAR_MAKE", "Audi", None),
    ("CAR_MAKE", "Toyota", None),
    ("CAR_MAKE", "Chevrolet", None),
    ("CAR_MAKE", "Motorwagenfabrikation", None),
    ("FIRST_NAME", "Maria", None),
    ("LAST_NAME", "Smith", None),
]

# (code, description) in line order
CODES = [("R2", "ELEVATOR"), ("R2", "WALK-UP"), ("R9", None), (None, "LOOSE")]

# Semantic type -> ({matching value: expected rule}, [non-matching values])
DETECTIONS = {
    "LAT_LON_CORD": (
        dict.fromkeys(["(40.7, -73.9)", "(90,180)", "(+0.5,\xa0-180.00)"], "PATTERN"),
        ["40.7, -73.9", "(90.1, 0)", "(05, 7)", "(0, 181)", "(1., 2)", "(1, 2)\n"],
    ),
    "PHONE_NUMBER": (
        dict.fromkeys(["(292) 555-0100", "+12925550100", "(292 555-0100"], "PATTERN"),
        ["1-292-555-0100", "292) 555-0100", "555-0100", "292--555-0100"],
    ),
    "WEBSITE": (
        dict.fromkeys(
            ["SITE.EXAMPLE", "https://a-b.example/x?y=1", "40.71", "a.éé"], "PATTERN"
        ),
        [
            "site.example:80",
            "a--b.example",
            "a-.example",
            "ftp://a.example",
            "a.example/x y",
        ],
    ),
    "ZIP_CODE": (
        dict.fromkeys(["10001", "7030", "10001-123", "00000-9999"], "PATTERN"),
        ["00000", "99999-999", "100011234", "10001 "],
    ),
    "ADDRESS": (
        dict.fromkeys(["5TH AVENUE", "10 W 34 ST.", "1 PARKWAY, REAR"], "PATTERN"),
        ["123 MAIN STREET", "2ND AVENUE", "5 ST.."],
    ),
    "STREET_NAME": (
        dict.fromkeys(["123 MAIN STREET", "Elm Pl \t", "FOREST", "A\nRD"], "PATTERN"),
        ["BROADWAY", "MAIN ST.", "ST X"],
    ),
    "BUSINESS_NAME": (
        dict.fromkeys(["Acme Inc.", "REDESIGNED", "APPLE PIE", "X P\rC"], "PATTERN"),
        ["COSTUME SHOP", "ACME,INC", "X P\nC"],
    ),
    "SCHOOL_NAME": (
        dict.fromkeys(["PS 41", "Hill Academy", "LEWIS PARK"], "PATTERN"),
        ["P.S. 41"],
    ),
    "COLLEGE_NAME": (
        dict.fromkeys(["Hill College", "Hill Academy"], "PATTERN"),
        ["HILL UNIV"],
    ),
    "PARK_PLAYGROUND": (
        dict.fromkeys(["ELM PARK", "ELM-FIELD"], "PATTERN"),
        ["PARKING LOT", "SENIOR CENTER", "Elm Park", "ELM_PARK", "ÉPARK"],
    ),
    "CITY": (
        {"ALBANY.": "TERM", "[ASTORIA]": "TERM"},
        ["Albany", "AST", " PADDED", "ALBANY\t"],
    ),
    "SUBJECT_IN_SCHOOL": ({"MATH A ": "TERM"}, ["MATH"]),
    "AREA_OF_STUDY": ({"\xa0ARCHITECTURE": "TERM"}, ["ARCHITECT"]),
    "LOCATION_TYPE": ({"BANK": "TERM"}, ["BANK."]),
    "SCHOOL_LEVEL": (
        {"MIDDLE": "TERM", "MIDDLE SCHOOL": "FIRST_WORD", "JUNIOR HIGH SCHOOL": "REST"},
        ["A MIDDLE SCHOOL", "A  MIDDLE"],
    ),
    "CITY_AGENCY": (
        {"DOT": "TERM", "WATER BOARD": "KEYWORD", "ABDUL": "KEYWORD"},
        ["DOT ", "Water Board", "DEVX"],
    ),
    "VEHICLE_TYPE": (
        {"SUBN.": "TERM", "BOX TRUCK": "KEYWORD", "_VAN_": "KEYWORD"},
        ["MINIVAN"],
    ),
    "COLOR": (
        {"RED": "TERM", "BKWH": "HALVES", "BKBK.": "HALVES", "BK/WH/BK": "TOKENS"},
        ["RED.", "BK/ZZ", "BKZZ", "BK/BK/ZZ"],
    ),
    "BUILDING_CLASSIFICATION": (
        {
            "R2-WALK-UP": "DESCRIPTION",
            "R2 UP UP": "DESCRIPTION",
            "ANYTHING": "LONE_TOKEN",
        },
        ["R2-ELEVATOR", "ZZ-WALK", "R9 WALK", "--"],
    ),
    "BOROUGH": (
        {"QUEENS": "TERM", " K": "LETTER", "BROKLYN": "FUZZY", "BROOKLIN": "FUZZY"},
        ["BK", "QUEENZ"],
    ),
    "NEIGHBORHOOD": ({"BAY-RIDGE": "TERM", "WILIAMS BURG": "FUZZY"}, ["BAY", "-"]),
    "CAR_MAKE": (
        {
            "AUDI,": "TERM",
            "AUDI Q7": "FIRST_WORD",
            "CHEVR": "FRAGMENT",
            "CHEVROLT": "FUZZY",
        },
        ["TOYO", "NEW AUDI", "CHEVRO LET", "MOTORWAGENFABRI"],
    ),
    "PERSON_NAME": (
        {
            "J.K.": "INITIALS",
            "MR. SMITH": "SURNAME",
            "ACME SMITH": "SURNAME",
            "Maria Maria Smith": "NAMES",
            "_maria_": "NAMES",
            "Smith": "NAMES",
        },
        ["MARIA", "Acme Smith", "Smith Maria", "Maria Maria", "MR SMITH_"],
    ),
}

DETECTION_VALUES = sorted(
    {
        value
        for matches, non_matches in DETECTIONS.values()
        for value in [*matches, *non_matches]
    }
)
