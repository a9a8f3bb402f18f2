"""Generate a small test dataset in which nearly every value is an edge case.

All names, addresses and phone numbers are synthetic, and the corrupted values are deliberate.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallybook.schemas import (
    CLIENT_HEADERS,
    DATE_FIELDS,
    ESTIMATES,
    INVOICES,
    DocumentKind,
)
from tallybook.sources.tables import TABLE_SCHEMAS

EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        " ; ",
        "\xa0",
        "N/A",
        "null",
        "#1 Tiles",
        "Ann",
        "ANN",
        "ann",
        "Ann ",
        " Ann;",
        "\u3000Ann\x1c",
    ),
    *(
        "O'Neil",
        "O Neil",
        "O  Neil",
        "o neil",
        'The "Barn"',
        "Back\\slash\\",
        "Two\r\nLines",
        "Nul\0Name",
        "Tab\tName",
    ),
    *(
        "Lee, Sam",
        "Ren\xe9",
        "Rene\u0301",
        "REN\xc9",
        "\U0001f600 Caf\xe9",
        "\uffee Last",
    ),
]
EMAILS = [
    *(
        None,
        "",
        " ",
        "none",
        "a@x.example",
        "A@X.example",
        " a@x.example\xa0",
        "a_b@x.example",
        "a b@x.example",
    ),
    *(
        "a+b@x.example",
        "a@x.example\n",
        "a@@x.example",
        "@",
        "a@.b c@d. e@..f.g",
        "\xe9@x.example",
    ),
    *(
        "a@x.example, B@x.example;b@X.example",
        "Al <al@x.example>/\u2028c@d.e",
        "a@x.example\n@",
    ),
]
PHONES = [
    None,
    "",
    "ask",
    "555-010",
    "000-000-0000",
    "(155) 010-0001; office",
    "155_010_0001",
    "\u0661" * 10,
]
TEXTS = [
    None,
    "",
    " ",
    "\t",
    "NA",
    "1 Elm St",
    " 1 Elm St ",
    "1 ELM ST",
    'a,"b"\n\\c\0',
    '\\"',
    "01234",
    "x" * 9000,
]
STATES = [None, "", " ", "QA", " qa\xa0", "QB", "unknown"]
IDS = [
    None,
    "",
    " ",
    "9",
    "10",
    " 10 ",
    "010",
    "\t7",
    "7\n",
    "-3",
    "1.0E+3",
    "9" * 18,
    "9" * 19,
    "\u0667",
]
AMOUNTS = [
    None,
    "",
    "  ",
    "0",
    "-0.00",
    "150",
    " 150.5 ",
    "$1,200.50",
    "1200.5",
    "-$3",
    "$-3",
    "9" * 16 + ".99",
]
INVALID_AMOUNTS = [
    "TBD",
    "(150.00)",
    "1.234",
    ".5",
    "5.",
    "$",
    "+5",
    "1e3",
    "9" * 17,
    "5\n",
    "\t5",
    "5%",
    "$ 5",
    "\u0665",
]
DATE_STRINGS = [
    None,
    "",
    " ",
    "2025-07-04",
    "7/9/2025",
    "07/10/2025",
    " 2024-02-29 ",
    "1900-01-01",
    "12/31/2025",
]
INVALID_DATE_STRINGS = [
    "2/30/2025",
    "7/4/25",
    "2025-7-4",
    "1899-12-31",
    "2025-07-04 10:00",
    "2025-07-04\n",
    "13/1/2025",
    "2025",
]
TOTALS = [
    None,
    *map(Decimal, ["0", "0.01", "-20", "100", "100", "150.50", "9999999999999999.99"]),
]
STORED_DATES = [
    None,
    date(2019, 3, 1),
    date(2020, 2, 29),
    date(2023, 12, 31),
    date(2025, 7, 1),
]
STORED_DATES += [
    date(2025, 6, 30) - timedelta(days)
    for days in (0, 30, 31, 60, 61, 90, 91, 182, 183)
]
LOAD_TIMES = [
    None,
    datetime(2025, 7, 11),
    datetime(2025, 7, 11, 23, 59, 59, 999999),
    datetime(2025, 7, 12),
]
FILE_MONTHS = [
    (2023, 12),
    (2025, 6),
    (2025, 7),
    (2025, 7),
    (2025, 8),
    (2025, 10),
    (2026, 1),
]


def format_csv_record(
    values: list[str | None], separator: str = ",", escape: str = '"'
) -> str:
    """Format values as a CSV record, quoting fields only where needed."""

    def format_field(value: str) -> str:
        if not any(character in value for character in f'"\r\n{separator}{escape}'):
            return value
        escaped = value if escape == '"' else value.replace(escape, escape * 2)
        return '"' + escaped.replace('"', escape + '"') + '"'

    return separator.join(format_field(value or "") for value in values)


class _DataGenerator(random.Random):
    def name(self, num_clients: int) -> str | None:
        return (
            self.choice(EDGE_CASE_NAMES)
            if self.random() < 0.3
            else f"Client {self.randrange(num_clients)}"
        )

    def client(self, num_clients: int) -> dict:
        row = {field: self.choice(TEXTS) for field in CLIENT_HEADERS.values()}
        client_phone = f"155-020-{self.randrange(150):04d}"
        return row | {
            "full_name": self.name(num_clients),
            "email_address": self.choice(
                [*EMAILS, *[f"c{self.randrange(99)}@x.example"] * 6]
            ),
            "phone_mobile": self.choice([*PHONES, client_phone]),
            "phone_other": self.choice([None, client_phone]),
            "state_province": self.choice(STATES),
            "client_id": self.choice(IDS),
        }

    def number(self) -> str | None:
        return self.choice(
            [
                None,
                "",
                "007",
                "7",
                "7\n",
                "7_R",
                "9" * 18,
                *[str(self.randrange(400))] * 9,
            ]
        )

    def document(self, kind: DocumentKind, invalid_rate: float) -> dict:
        def generate_value(field: str) -> str | None:
            valid, invalid = (
                (DATE_STRINGS, INVALID_DATE_STRINGS)
                if field in DATE_FIELDS
                else (AMOUNTS, INVALID_AMOUNTS)
            )
            return self.choice(invalid if self.random() < invalid_rate else valid)

        row = {field: generate_value(field) for field in kind.export_fields}
        return row | {kind.number: self.number(), "full_name": self.name(160)}

    def export(self, kind: DocumentKind) -> list[dict]:
        rows = [self.document(kind, 0.04) | self.file_month() for _ in range(500)]
        valid_file_row = {
            "file_year": 2024,
            "file_month": 1,
            "full_name": None,
            "total": "1",
        }
        return [*rows, *rows[:30], valid_file_row]

    def file_month(self) -> dict:
        return dict(zip(("file_year", "file_month"), self.choice(FILE_MONTHS)))

    def stamps(self) -> dict:
        return {
            "ingested_time": self.choice(LOAD_TIMES),
            "ingested_date": self.choice([None, date(2025, 8, 26)]),
        }

    def stored_client(self) -> dict:
        typed_fields = {
            "client_id": self.choice([None, -1, 9, 10]),
            "join_date": self.choice(STORED_DATES),
        }
        return self.client(70) | typed_fields | self.stamps()

    def stored_documents(self, kind: DocumentKind, num_clients: int) -> list[dict]:
        rows = [
            {
                kind.number: self.number(),
                "full_name": self.name(num_clients),
                **self.stamps(),
            }
            | {field: self.choice(TOTALS) for field in kind.amounts}
            | {field: self.choice(STORED_DATES) for field in DATE_FIELDS}
            for _ in range(num_clients * 4)
        ]
        return rows + rows[:20]

    def file(self, path: str) -> list[str]:
        """Generate a file's header line and records, choosing the CSV dialect from its path."""
        kind = {"estimates": ESTIMATES, "invoices": INVOICES}.get(path.split("/")[0])
        columns = {
            **(kind.headers if kind else CLIENT_HEADERS),
            'Status, "new"': None,
            "total": None,
        }
        headers = [
            header
            for header, column in columns.items()
            if column == "full_name" or self.random() < 0.85
        ]
        self.shuffle(headers)
        dialect = (
            "\t" if path.startswith("invoices/2025/") else ",",
            "\\" if path == "clients/clients.csv" else '"',
        )

        is_new = "/2025/" in path or not kind
        num_rows = 0 if "2021-6" in path else 150 if is_new else 12
        invalid_rate = 0.04 if is_new or "2021-5" in path else 0
        rows = [
            self.document(kind, invalid_rate) if kind else self.client(130)
            for _ in range(num_rows)
        ]
        records = [
            format_csv_record(
                [row.get(columns[header]) for header in headers], *dialect
            )
            for row in rows
        ]
        if is_new or "2021-9" in path:
            records[3:3] = [
                records[0] + dialect[0],
                format_csv_record(["too\nfew", "fields"], *dialect),
            ]
        return [
            self.choice(["", "\ufeff"]) + format_csv_record(headers, *dialect),
            *records,
            *records[:2],
        ]


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    file_names = [
        "2021-3.csv",
        "2021-3 (1).csv",
        "2021-3.csv.bak",
        "2021-5.csv",
        "2021-6.csv",
        "2021-9.csv",
    ]
    file_names += [
        "2021-04.csv",
        "_old [a]{b} 100%.csv",
        "2021-8.CSV",
        "old/2020-12.csv",
        "2025/2025-7.csv",
    ]
    paths = ["clients/clients.csv", "clients/2025/Clients.csv", "notes.csv"]
    paths += [
        f"{kind}/{name}" for kind in ("estimates", "invoices") for name in file_names
    ]
    lines_by_file = [generator.file(path) for path in paths]
    records = [
        (file_id, text)
        for file_id, lines in enumerate(lines_by_file)
        for text in lines[1:]
    ] + [(999, "no,such,file")]
    generator.shuffle(records)
    snapshot = [generator.client(130) for _ in range(300)]
    clients = [generator.stored_client() for _ in range(120)]
    return {
        "export_files": [
            {
                "file_id": file_id,
                "file_path": path,
                "header_line": lines_by_file[file_id][0],
            }
            for file_id, path in enumerate(paths)
        ],
        "export_records": [
            {
                "record_pos": 10**12 - 7**3 * index,
                "file_id": file_id,
                "record_text": text,
            }
            for index, (file_id, text) in enumerate(records)
        ],
        "client_export": snapshot + snapshot[:20],
        "estimate_export": generator.export(ESTIMATES),
        "invoice_export": generator.export(INVOICES),
        "stored_clients": clients + clients[:10],
        "stored_estimates": generator.stored_documents(ESTIMATES, 90),
        "stored_invoices": generator.stored_documents(INVOICES, 50),
    }


def write_data_folder(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet. Tables missing from `rows_by_table` are empty, and `row_pos` starts at 1."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            {"row_pos": position, **row}
            for position, row in enumerate(rows_by_table.get(name, []), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
