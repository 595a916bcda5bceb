"""Generators for small input tables with far more data quality issues than real data.

All data is synthetic, and most of the text is deliberately malformed.
"""

import random
from datetime import datetime, timedelta

from gapmart.sources.schemas import METRICS
from gapmart.stars.enrolments import NATIONAL_TOTAL
from tests.helpers import YEAR_COLUMNS

EDGE_CASE_NUMBERS = [
    "7.",
    ".5",
    "+3",
    "1e1",
    "-0",
    "0.0",
    " 12\t",
    "\v8\f",
    "040",
    "-4",
    "250",
    "100",
]
NON_NUMERIC_STRINGS = [
    "N.R.",
    "n.d.",
    "n.D.",
    "",
    " ",
    "-",
    "..",
    "12,5",
    "33%",
    '"41"',
    "5d",
    "0x1p3",
]
INVALID_NUMBER_FORMATS = [
    "NaN",
    "inf",
    "1e999",
    "7\xa0",
    "7\x85",
    "7\u2028",
    "\x1f7",
    "٣",
    "1_0",
    ".",
]
COMPANY_NAMES = [
    "Acme",
    "Acme ",
    "ACME",
    "Acne",
    "Acm",
    "Blocked",
    "Blocked ",
    "",
    "日本",
    "A",
    "b",
    None,
]
LABELS = [
    "Steel",
    "Steel",
    "Steel",
    "steel",
    "Steel ",
    "Èrba",
    "～",
    "😀",
    "n.d.",
    "",
    None,
]
NOTES = [
    'say "hi", ok',
    "a\r\nb\rc\n",
    "back\\slash\\",
    " NA ",
    "NA",
    "#1",
    'nul\0"',
    "",
    None,
]
FLAGS = [
    "",
    " ",
    " ",
    " ",
    " b",
    " u ",
    " b u",
    "\tb",
    " d",
    " bu",
    " B",
    "b",
    " b d",
    "\xa0b",
]
YEARS = [
    "2019/2020",
    "2019",
    "2018-19",
    "2021/2022",
    "20225",
    "0999",
    " 2019",
    "19/20",
    "",
    None,
]
SEXES = ["M", "F", "M", "F", "m", " f\t", "\xa0F", "X", "", None]
INSTITUTIONS = [NATIONAL_TOTAL] * 4 + [NATIONAL_TOTAL + " ", "Città", "Uni", None]
MALFORMED_SERIES_KEYS = [
    None,
    "",
    ",,,,",
    "A,EMP",
    "A,EMP_Y,Z",
    "A,EMP,Y_Z",
    "A,EMP,Y,P,XA,more",
]
BASE_TIMESTAMP = datetime(2020, 3, 1, 23, 0)


def generate_edge_case_tables(
    seed: int = 0, num_rows: int = 240
) -> dict[str, list[dict]]:
    """Generate rows for every input table, in arbitrary order."""
    rng = random.Random(seed)
    tables = {
        "disclosures": _add_duplicates_and_positions(
            rng, "line_no", [_random_statement(rng) for _ in range(num_rows)]
        ),
        "indicators": _add_duplicates_and_positions(
            rng, "line_no", [_random_series(rng) for _ in range(num_rows // 2)]
        ),
        "enrolments": _add_duplicates_and_positions(
            rng, "line_no", [_random_enrolment(rng) for _ in range(num_rows * 3)]
        ),
        "indicator_revisions": _generate_revisions(rng, num_rows),
        "disclosure_lines": _interleave_file_lines(rng, _generate_statement_files(rng)),
        "indicator_lines": _interleave_file_lines(rng, _generate_series_files(rng)),
        "enrolment_lines": [
            {**line, "line_bytes": line["line_text"].encode("latin-1", "replace")}
            for line in _interleave_file_lines(rng, _generate_enrolment_files(rng))
        ],
        "company_lookup": _add_duplicates_and_positions(
            rng, "company_id", [_random_statement(rng) for _ in range(num_rows // 8)]
        ),
        "year_lookup": [{"year_value": year} for year in (2019, 2012, 2018, 2018)],
        "field_lookup": [
            {"field": field} for field in ("Steel", "Gone", "Steel", None, "")
        ],
        "blocklist": [{"company": name} for name in ("Blocked ", "Blocked ", "Firm 3")],
        "sector_fields": [
            {"sector": sector, "field": field}
            for sector, field in [("Steel", "Steel")] * 2
            + [("Steel", "Èrba"), ("Idle", "Gone")]
        ],
    }
    for table in tables.values():
        rng.shuffle(table)
    filings = [_random_filing(rng) for _ in range(2 * num_rows)]
    return {
        **tables,
        "disclosure_history": _add_duplicates_and_positions(rng, "line_no", filings),
    }


def _add_duplicates_and_positions(
    rng: random.Random, position_col: str, rows: list[dict]
) -> list[dict]:
    """Duplicate some rows, then assign unique positions, including negative and sparse values."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    positions = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [
        {**row, position_col: pos ** (5 if pos > 100 else 1)}
        for row, pos in zip(rows, positions)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=30 * rng.randrange(6))


def _random_metric_cell(rng: random.Random) -> str | None:
    if rng.random() < 0.7:
        return str(rng.randrange(28, 42))
    return rng.choice(
        [*EDGE_CASE_NUMBERS, *NON_NUMERIC_STRINGS, *INVALID_NUMBER_FORMATS, None]
    )


def _random_statement(rng: random.Random) -> dict:
    names = [
        rng.choice(COMPANY_NAMES),
        f"Firm {rng.randrange(150)}",
        f"X{rng.random()}",
    ]
    return {
        "company": rng.choice(names),
        "sector": rng.choice(LABELS),
        "region": rng.choice(LABELS),
        **{metric: _random_metric_cell(rng) for metric in METRICS},
        "staff_age": rng.choice([*EDGE_CASE_NUMBERS, '"41"', "7", "n.d.", None]),
        "board_age": rng.choice(["50", "50.0", "5e1", " 50", "-", None]),
        "registry_code": rng.choice([f"R{rng.randrange(200)}", "n.d.", "", "R٣", None]),
        "listed": rng.choice(["yes", '"yes" ', "no", "1", "1.0", "-", None]),
        "notes": rng.choice([*NOTES, 'long ";" ' * 3000]),
        "filed_at": rng.choice([_random_timestamp(rng), _random_timestamp(rng), None]),
    }


def _random_filing(rng: random.Random) -> dict:
    return {
        **_random_statement(rng),
        "sector": rng.choice(["Steel", None, rng.choice(LABELS)]),
        "region": rng.choice([None, None, rng.choice(LABELS)]),
        "report_year": rng.choice([-1, 2017, 2018, 2020, 2021, 2022, None]),
    }


def _random_series_key(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_SERIES_KEYS)
    status = rng.choice(["EMP", "EMP", "EMP_PT", "EMP_TEMP", "UEMP_PT", "emp"])
    geo = rng.choice(
        ["BLOC_ALL", "BLOC12", "XA", "XA\\TIME_PERIOD", " XA", "X_B", "XC", "XD", ""]
    )
    return f"A,{status},{rng.choice(['Y', 'Y', ''])},P,{geo}"


def _random_series_cell(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(
            [":", ": u", "", " ", "4,2", "1e999 ", "b", " 1.5\n", "-0.0", "NA", None]
        )
    return f"{rng.randrange(-6, 7) / 2}{rng.choice(FLAGS)}"


def _random_series(rng: random.Random) -> dict:
    years = rng.sample(YEAR_COLUMNS, rng.choice([0, 1, 3, 16, 16, 16]))
    return {
        "series_key": _random_series_key(rng),
        **{year: _random_series_cell(rng) for year in years},
    }


def _generate_revisions(rng: random.Random, num_rows: int) -> list[dict]:
    revisions = [
        {
            "revision_id": revision_id,
            "series_key": _random_series_key(rng),
            "year_value": rng.choice([2019, 2019, 2025, None]),
            "cell": _random_series_cell(rng),
            "published_at": _random_timestamp(rng),
        }
        for revision_id in range(-3, num_rows)
    ]
    return revisions + rng.sample(revisions, num_rows // 4)


def _random_enrolment(rng: random.Random) -> dict:
    return {
        "academic_year": rng.choice(YEARS),
        "institution_code": rng.choice(["U1", "U2", "U3", None]),
        "institution": rng.choice(INSTITUTIONS),
        "course_code": rng.choice(["C1", "C2", "c1", "", None]),
        "degree_level": rng.choice(["1", "1.0", "2", None]),
        "field": rng.choice(LABELS),
        "sex": rng.choice(SEXES),
        "students": rng.choice([0, 1, 2, 5, -5, 3_000_000_000, None]),
        "filed_at": rng.choice([_random_timestamp(rng), None]),
    }


def _random_delimited_line(
    rng: random.Random, cells: list, separator: str = ";"
) -> str:
    """Build a delimited line, occasionally with missing fields, an extra field or redundant quotes."""
    fields = [
        rng.choice(["", "NA", "#N/A N/A"]) if cell is None else str(cell)
        for cell in cells
    ]
    fields = [text.replace("\n", " ").replace("\t", " ") for text in fields]
    fields = rng.choice([fields] * 8 + [fields[:-2], [*fields, ""]])
    if separator == ";":
        fields = [
            _quote_field(text) if '"' in text or rng.random() < 0.1 else text
            for text in fields
        ]
    return separator.join(fields)


def _quote_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _generate_statement_files(rng: random.Random) -> dict[str, list[str]]:
    required_cols = ["company", "sector", "region", *METRICS]
    headers = {
        "plain": [*required_cols, "listed", "notes"],
        "quoted": rng.sample(required_cols, len(required_cols)),
        "repeated": [*required_cols, "men", "turnover_(%)"],
        "no_region": [name for name in required_cols if name != "region"],
        "padded": [name.replace("women", " women") for name in required_cols],
    }
    files = {"header_only": ["company;unused"]}
    for name, header in headers.items():
        statements = [_random_statement(rng) for _ in range(30)]
        records = [
            [statement.pop(column, "1") for column in header]
            for statement in statements
        ]
        header_line = ";".join(
            map(_quote_field, header) if name == "quoted" else header
        )
        files[name] = [
            header_line,
            *[_random_delimited_line(rng, record) for record in records],
            header_line,
        ]
    return files


def _generate_series_files(rng: random.Random) -> dict[str, list[str]]:
    headers = {
        "plain": ["key", "2018 ", "2019 ", "2025 "],
        "mixed": [
            "2000",
            "2019",
            "2020-Q4",
            "\xa02012",
            "remark",
            " 2019",
            "0999",
            "12345",
        ],
        "no_years": ["key", "remark"],
    }
    return {
        name: ["\t".join(header)]
        + [
            _random_delimited_line(
                rng,
                [
                    _random_series_key(rng),
                    *[_random_series_cell(rng) for _ in header[1:]],
                ],
                "\t",
            )
            for _ in range(40)
        ]
        for name, header in headers.items()
    }


def _generate_enrolment_files(rng: random.Random) -> dict[str, list[str]]:
    standard_cols = ["academic_year", "institution", "field", "sex", "students"]
    layouts = {
        "ANNO;AteneoNOME;DESC_FoET2013;SEX;ISC": standard_cols,
        '"sesso";"ANNO";AteneoNOME;nome_facolta;Sesso;num_iscritti': [
            "course_code",
            *standard_cols,
        ],
        "ANNO;AteneoNOME;DESC_FoET2013;Sex;ISC": standard_cols,
    }
    files = {}
    for index, (header, columns) in enumerate(layouts.items()):
        counts = [7, 7, 12, " +8 ", "-3", "<5", "4.0", "9" * 19, None]
        rows = [
            {**_random_enrolment(rng), "students": rng.choice(counts)}
            for _ in range(150)
        ]
        records = [
            _random_delimited_line(rng, [row[column] for column in columns])
            for row in rows
        ]
        files[f"file{index}"] = [header, *records]
    return files


def _interleave_file_lines(
    rng: random.Random, files: dict[str, list[str]]
) -> list[dict]:
    """Randomly interleave the files' lines, injecting empty lines and carriage returns."""
    pending_lines = {
        name: ["", *lines] for name, lines in {**files, "blank": [""]}.items()
    }
    file_order = [name for name, lines in pending_lines.items() for _ in lines]
    rng.shuffle(file_order)
    return [
        {
            "line_id": 1000 * index - 5000,
            "file_name": name,
            "line_text": pending_lines[name].pop(0) + rng.choice(["", "\r"]),
        }
        for index, name in enumerate(file_order)
    ]
