"""Synthetic tables and files for the tests. All accounts, people and corrupted lines are fictitious."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerhouse.sources.landing import FILES_SCHEMA, LINES_SCHEMA
from ledgerhouse.sources.schemas import BY_NAME, SOURCES, Source

SCHEMAS = {source.table: source.schema for source in SOURCES} | {
    "landed_files": FILES_SCHEMA,
    "landed_lines": LINES_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}

LOAD_DATES = [
    date(1995, 12, 31),
    date(1996, 3, 1),
    date(1996, 3, 2),
    date(1997, 2, 28),
    date(1998, 3, 31),
]
RUN_DATES = [date(1998, 4, 1), date(1998, 4, 2), date(1999, 1, 1), date(2001, 1, 1)]
LARGEST_ID = 2**63 - 1

ACCOUNTS = [
    "1",
    "01",
    "1 ",
    "",
    " ",
    "a",
    "A",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}",
    "Ａ",
]
ACCOUNTS += ["0:", 'x";y', *map(str, range(20, 32))]
AMOUNTS = [
    None,
    0.0,
    0.004,
    0.005,
    1.005,
    -1.005,
    2.675,
    0.1,
    0.2,
    -50.0,
    9999.995,
    10000.004,
    2_500_000.25,
]
EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "000229",
    "951301",
    "960230",
    "960100",
    "9604",
    " 60101",
    "+60101",
    "960101\n",
    "٩٦٠١٠١",
]
EDGE_CASE_DATES += [
    "960101 24:00:00",
    "960229 23:59:59",
    "700101",
    "000101",
    "991231",
    "96-03-01",
    "9603011",
]
BIRTH_NUMBERS = [
    None,
    "",
    "706213",
    "450204",
    "725229",
    "310301",
    "615017",
    "005229",
    "7151011234",
    "xx51yy",
    "4502",
]

MALFORMED_LINES = [
    '"unclosed',
    'a"b',
    '"a"b',
    ";" * 40,
    " ",
    "END OF FILE",
    '"two\nlines',
    "100%;\r",
]
MALFORMED_NUMBERS = [
    "?",
    "12,50",
    " 1",
    "+1",
    "1e3",
    "1.",
    ".5",
    "NaN",
    "١",
    "1\n",
    "--1",
]


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each table as Parquet under ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema(
        (name.strip("`"), ARROW_TYPES[data_type]) for name, data_type in columns
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_landing_file(
    landing_dir: Path,
    load_date: date,
    name: str,
    lines: Iterable[str],
    header: str | None = None,
) -> Path:
    """Write one CSV file to the landing directory, using its source's declared header by default."""
    if header is None:
        header = ";".join(BY_NAME[name.partition(".")[0]].headers)
    path = landing_dir / f"load_date={load_date}" / f"{name}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    return path


def land_small_bank(landing_dir: Path, load_date: date, **overrides: list[str]) -> None:
    """Write one landing file per source for a single-client bank. Keyword arguments override a source's lines."""
    default_lines = {
        "account": ["7;1;POPLATEK MESICNE;950101"],
        "card": ["1;1;gold;960101 00:00:00"],
        "client": ["1;706213;1"],
        "disp": ["1;1;7;OWNER"],
        "district": [
            f"{district_id};{name};north" + ";1" * 13
            for district_id, name in ((1, "Upton"), (2, "Downton"))
        ],
        "loan": ["1;7;960101;1200;12;100;C"],
        "order": ["1;7;AB;99;100;UVER"],
        "trans": [
            "1;7;960102;PRIJEM;VKLAD;500;500;;;",
            "2;7;960102;VYDAJ;VYBER;120.5;379.5;;;",
        ],
    }
    for name, lines in (default_lines | overrides).items():
        write_landing_file(landing_dir, load_date, name, lines)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a small bank dataset from low-cardinality edge-case values, so ties, duplicates and gaps are common."""
    rng = Random(seed)
    tables = {}
    for source in SOURCES:
        rows = []
        for load_date in rng.sample(
            LOAD_DATES, len(LOAD_DATES) - (source.name in ("district", "disp"))
        ):
            redelivered = [row[:-2] for row in rng.sample(rows, len(rows) // 4)]
            extract = redelivered + [
                _generate_row(rng, source)
                for _ in range(700 if source.name == "trans" else 30)
            ]
            line_numbers = rng.sample(
                [*range(2 * len(extract)), LARGEST_ID], len(extract)
            )
            rows += [
                (*row, load_date, line_no)
                for row, line_no in zip(extract, line_numbers, strict=True)
            ]
        tables[source.table] = rows + rng.sample(rows, 10)
    return tables | _generate_landing_data(rng)


def make_tables_with_overflow_amounts() -> dict[str, list[tuple]]:
    """Generate the edge-case tables with some amounts that overflow a bigint when converted to cents."""
    tables = make_edge_case_tables()
    for name, amount_indexes in {
        "src_transactions": (5, 6),
        "src_loans": (3, 5),
        "src_permanent_orders": (4,),
    }.items():
        for index in amount_indexes:
            rows = tables[name]
            tables[name] = [
                (*row[:index], 1e17, *row[index + 1 :]) if row[0] % 23 == index else row
                for row in rows
            ]
    return tables


def _generate_row(rng: Random, source: Source) -> tuple:
    def pick(
        typical_values: Sequence,
        edge_cases: Sequence = (None,),
        edge_case_rate: float = 0.15,
    ) -> object:
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def pick_key(cardinality: int) -> int:
        return pick(range(cardinality), [LARGEST_ID, LARGEST_ID - 1], 0.02)

    def pick_date() -> str | None:
        year = rng.choice(["95", "96", "96", "97", "98"])
        month = rng.choice(["01", "02", "03", "04", "12"])
        return pick(
            [year + month + rng.choice(["01", "02", "04", "28"])], EDGE_CASE_DATES
        )

    account = "1" if rng.random() < 1 / 3 else pick(ACCOUNTS, [None, "nowhere"], 0.08)
    amount = pick([1.0, 1.0, 2.0, 3.0, 100.0, 10000.0], AMOUNTS, 0.2)
    district = pick(range(5), [None, 999])
    client = pick(range(36), [None, LARGEST_ID])
    counterparty = pick(["AB", "AB", "A", "ab", "1:é"], [None, ""]), pick(
        ["9", "9", "B9", "09", "x" * 900], [None, ""]
    )
    purpose = pick(
        ["SIPO", "UVER", "UVER", "POJISTNE", "SLUZBY", "UROK", "SANKC. UROK", "DUCHOD"],
        [None, "", " "],
    )
    operations = [
        "PREVOD NA UCET",
        "PREVOD NA UCET",
        "PREVOD Z UCTU",
        "VKLAD",
        "VYBER",
        "VYBER KARTOU",
    ]
    row_factories: dict[str, Callable[[], tuple]] = {
        "account": lambda: (
            pick(ACCOUNTS, ["idle", "unused"]),
            pick([1], [district], 0.4),
            pick(
                ["POPLATEK MESICNE", "POPLATEK TYDNE", "POPLATEK PO OBRATU"],
                [None, "poplatek tydne"],
            ),
            pick_date(),
        ),
        "card": lambda: (
            pick_key(20),
            pick(range(50)),
            pick(["gold", "classic"]),
            pick_date(),
        ),
        "client": lambda: (pick_key(30), rng.choice(BIRTH_NUMBERS), district),
        "disp": lambda: (
            pick_key(60),
            client,
            pick(ACCOUNTS),
            pick(["OWNER", "OWNER", "DISPONENT"], [None, "owner"]),
        ),
        "district": lambda: (
            rng.randrange(1, 7),
            pick(["Upton", 'Old "Town"; East', "Ústí"]),
            pick(["north", "south"]),
            *(
                pick([0, 7, 1200] if dtype == "bigint" else [0.1, 2.5])
                for dtype in list(source.columns.values())[3:]
            ),
        ),
        "loan": lambda: (
            pick_key(50),
            account,
            pick_date(),
            amount,
            pick([3, 12], [None, 0, LARGEST_ID]),
            pick([1.0, 50.5], AMOUNTS),
            pick("ABCD", [None, "a", ""]),
        ),
        "order": lambda: (pick_key(20), account, *counterparty, amount, purpose),
        "trans": lambda: (
            pick_key(4000),
            account,
            pick_date(),
            pick(["PRIJEM", "VYDAJ", "VYDAJ"], [None, "VYBER", "vydaj"]),
            pick(operations, [None, "VYBER "]),
            amount,
            pick([-2.0, -1.0, 0.0, 1.0, 2.0, 3.0], [*AMOUNTS, -0.004]),
            purpose,
            *counterparty,
        ),
    }
    return row_factories[source.name]()


def _generate_landing_data(rng: Random) -> dict[str, list[tuple]]:
    """Generate landing data for four runs: two complete, one with rejected files, one with invalid or unknown headers."""
    files, lines = [], [(9999, 1, "of no file")]

    def add_file(
        source_name: str, load_date: date, header: str, file_lines: list[str | None]
    ) -> None:
        file_lines = [*file_lines, None, ""]
        lines.extend(
            (len(files), index * 3, text)
            for index, text in enumerate(rng.sample(file_lines, len(file_lines)))
        )
        files.append((len(files), source_name, load_date, header))

    for load_date, malformed_counts in zip(
        RUN_DATES, ([0, 1, 2], [0, 2], [3, 12, 20]), strict=False
    ):
        for source in SOURCES:
            columns = [*source.headers, "extra", "", ""]
            columns.remove(
                rng.choice([*columns[1:], "extra", ""])
                if source.name != "trans"
                else "bank"
            )
            rng.shuffle(columns)
            malformed_count = rng.choice(malformed_counts)
            file_lines = [
                _format_csv_line(
                    rng, source, columns, is_broken=index < malformed_count
                )
                for index in range(40)
            ]
            add_file(
                source.name,
                load_date,
                ";".join(_field(rng, name) for name in columns),
                file_lines,
            )

    load_date = RUN_DATES[-1]
    add_file("account", load_date, '"account_id;date', ["1;950101"])
    add_file("card", load_date, "card_id;type;type", ["1;gold;gold"])
    add_file("client", load_date, "birth_number", ["706213"])
    add_file("disp", load_date, "", ["1", '""'])
    add_file("loan", load_date, "loan_id", [])
    add_file(
        "order",
        load_date,
        "order_id;note",
        ['3;"two\nlines"', "0004;100%0A", f"{LARGEST_ID};\r"],
    )
    add_file("trans", load_date, "trans_id", ["5", str(LARGEST_ID + 1), "-1"])
    add_file("unheard of", load_date, "id", ["1"])
    return {"landed_files": files, "landed_lines": lines}


def _format_csv_line(
    rng: Random, source: Source, columns: list[str], is_broken: bool
) -> str:
    values = dict(zip(source.headers, _generate_row(rng, source), strict=True)) | {
        "extra": 'a;"b"'
    }
    values[source.headers[0]] = values[source.headers[0]] or 0
    if is_broken:
        if rng.random() < 0.4:
            return rng.choice(MALFORMED_LINES)
        dtypes = dict(zip(source.headers, source.columns.values(), strict=True))
        numeric_columns = [
            name for name in columns if dtypes.get(name, "string") != "string"
        ]
        if numeric_columns and rng.random() < 0.7:
            values |= {
                name: rng.choice(MALFORMED_NUMBERS)
                for name in rng.choices(numeric_columns, k=2)
            }
        else:
            values[source.headers[0]] = None
    return ";".join(_field(rng, values.get(name)) for name in columns)


def _field(rng: Random, value: object) -> str:
    text = "" if value is None else str(value)
    needs_quotes = '"' in text or ";" in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.3
        else text
    )
