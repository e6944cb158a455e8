"""Small synthetic exports dominated by edge cases. All people, ids and texts are fictitious."""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhall.sources.layouts import LAYOUTS, LINKS, PAYMENTS, SESSIONS

ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}


def _build_schema(kind, *leading_fields):
    return pa.schema(
        [*leading_fields, *((f.name, ARROW_TYPES[f.data_type]) for f in LAYOUTS[kind])]
    )


SCHEMAS = {
    PAYMENTS: _build_schema(PAYMENTS, ("row_ord", pa.int64())),
    SESSIONS: _build_schema(SESSIONS),
    LINKS: _build_schema(LINKS),
    "payment_updates": _build_schema(
        PAYMENTS, ("update_ord", pa.int64()), ("exported_at", pa.timestamp("us"))
    ),
    "export_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "export_kind": pa.string(),
            "downloaded_at": pa.timestamp("us"),
            "csv_text": pa.string(),
        }
    ),
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "0000-01-01 00:00:00",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "2024-01-05T10:00:00.25-03:30",
    "2024-01-05T10:00+18:01",
    "2024-01-05Z",
    "04/11/2018 00:30",
    "4/11/2018 00:30",
]
POSTCODES = [
    None,
    "",
    " None ",
    "se23 1ak",
    "SE23",
    "SE24 9BB",
    "BR1",
    "SE4 1EK",
    "cro 2fk",
    "\tSE23",
    "N1",
]
LINE_ITEMS = [
    None,
    None,
    "",
    " nan",
    "ASC Monday 6pm",
    "asc-club THURS 4:30\xa0-\t5:30PM",
    'Mascot "Weds", 6.30pm',
    "Café_sat 18:00\nsun hat",
    "ACD Tues/Fri 9 AM \\",
]
EXTRA_HEADERS = ["Receipt No.", "a`b (metadata)", "AMOUNT", "file_id", "it's"]
AMOUNTS = [None, float("nan"), 0.0, -0.0, -5.0, 10.25, 10.25, 20.5, 75.0]
REFUNDS = [None, float("nan"), -5.0, 5.0, 10.25, *[0.0] * 20]


def write_tables(folder, **tables):
    """Write all five tables from lists of dicts; missing tables are empty, missing values null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_csv_folder(folder, files):
    """Write ``export_files`` rows as CSV files whose names sort in ``file_id`` order."""
    folder.mkdir(exist_ok=True)
    for file in files:
        name = f"{file['file_id'] + 1000:05}_{file['file_name']}"
        (folder / name).write_bytes(file["csv_text"].encode())
    return str(folder)


class EdgeCaseGenerator:
    """Generates rows with skewed keys: about a third of each key column is a single hot key."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def tables(self):
        choice = self.random.choice
        export_times = [datetime(2025, 1, day) for day in (1, 2, 3)]
        return {
            PAYMENTS: [{"row_ord": n, **self.payment()} for n in self.numbers(600)],
            SESSIONS: [self.session() for _ in range(400)],
            LINKS: [self.link() for _ in range(14)],
            "payment_updates": [
                {"update_ord": n, "exported_at": choice(export_times), **self.payment()}
                for n in self.numbers(200)
            ],
            "export_files": self.export_files(),
        }

    def numbers(self, count):
        return self.random.sample(range(-count, 4 * count), count)

    def key(self, prefix, count, odd=(None,)):
        random_value = self.random.random()
        if random_value < 0.15 and odd:
            return self.random.choice(odd)
        return f"{prefix}{0 if random_value < 0.5 else self.random.randrange(count)}"

    def time(self):
        if self.random.random() < 0.15:
            return self.random.choice(INVALID_TIMESTAMPS)
        # Midnight on the base date falls in a DST gap in some time zones.
        days = self.random.choice([0, 0, 1, 1, 2, 30, 60, 61, 62, 200, 420])
        seconds = self.random.choice([0, 0, 1, 1800, 86399])
        return str(datetime(2018, 11, 4) + timedelta(days, seconds))

    def person(self):
        email = self.key("Zoë", 150, odd=(None, "", " NAN ", "None"))
        padding = self.random.choice(["", "", " ", "\N{IDEOGRAPHIC SPACE}", "\xa0\n"])
        return {
            "email": email
            and padding + self.random.choice([email, email.upper()]) + padding,
            "customer_name": self.random.choice(
                [None, None, " nan", "Nan", "Ann  O'Dd\t", "cus7"]
            ),
            "link_id": self.key("link", 10, odd=(None, None, "LINK1", "")),
            "created": self.time(),
        }

    def payment(self):
        choice = self.random.choice
        return {
            **self.person(),
            "payment_id": self.key("pay", 500),
            "amount": choice(AMOUNTS),
            "amount_refunded": choice(REFUNDS),
            "refunded_at": self.time(),
            "customer_id": self.key(
                "cus", 200, odd=(None, " None ", "NONE", "\tcus1", "")
            ),
            "zip": choice(POSTCODES),
            "line_item": choice(LINE_ITEMS),
            "checkout_line_item": choice(LINE_ITEMS),
            "currency": "",
            "captured": choice([False, None]),
            "fee": choice([0.0, -0.0, float("nan"), 0.3]),
            "taxes_on_fee": choice([0.0, float("nan")]),
        }

    def session(self):
        return {**self.person(), "session_id": self.key("ses", 400, odd=())}

    def link(self):
        return {
            "link_id": self.key("link", 14, odd=()),
            "link_name": self.random.choice([None, "", " Hall", "Zoo", "Äula"]),
            "is_active": self.random.choice([True, False, None]),
            "automatic_tax": False,
        }

    def csv_text(self, kind, count):
        choice = self.random.choice
        generate_row = {
            PAYMENTS: self.payment,
            SESSIONS: self.session,
            LINKS: self.link,
        }[kind]
        fields = [field for field in LAYOUTS[kind] if self.random.random() > 0.05]
        self.random.shuffle(fields)
        extra_headers = self.random.sample(EXTRA_HEADERS, 2)
        buffer = io.StringIO()
        line_terminator = choice(["\n", "\r\n"])
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
        buffer.write(choice(["", "\N{BYTE ORDER MARK}", "\n  \r\n"]))
        writer.writerow(
            [choice(["", " ", "\xa0"]) + field.header for field in fields]
            + extra_headers
        )
        for _ in range(count):
            row = generate_row()
            cells = [row.get(field.name) for field in fields] + [
                choice(["0", " 7", "NA"]),
                "0.0",
            ]
            cells[self.random.randrange(len(fields))] = choice(
                ["null", "£12.50", " 1e1 ", None]
            )
            writer.writerow(choice([cells] * 8 + [cells[:3], [*cells, ""]]))
            buffer.write(choice([""] * 8 + ["\n", "   \r\n"]))
        return choice([str, str.rstrip])(buffer.getvalue())

    def export_files(self):
        exports = [
            (kind, self.csv_text(kind, count))
            for kind in LAYOUTS
            for count in (0, 8, 8, 20)
        ]
        exports += [
            (PAYMENTS, self.csv_text(PAYMENTS, count)) for count in (40, 40, 300)
        ]
        exports += [
            (PAYMENTS, ""),
            (LINKS, " \n"),
            (LINKS, "id\na,b\n"),
            ("payouts", "id\n1\n"),
        ]
        return [
            {
                "file_id": file_id,
                "file_name": f"{kind}.csv",
                "export_kind": kind,
                "downloaded_at": datetime(2025, 2, 1),
                "csv_text": text,
            }
            for file_id, (kind, text) in zip(self.numbers(len(exports)), exports)
        ]
