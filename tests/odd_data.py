"""Small edge-case datasets: nulls, ties, NaN, empty and very long strings, outlier dates and skewed keys.

All data is synthetic, including the malformed CSV and JSON.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "Zoë",
    "Zoë",
    "中文",
    "\U0001f600",
    "\ufffd",
    'a "b", c',
    "x" * 700,
]
COUNTRIES = [
    *["United Kingdom"] * 12,
    *[
        None,
        "",
        " ",
        "France",
        "Australia",
        "united kingdom",
        "United Kingdom ",
        "Côte d'Ivoire",
        "007",
        "7",
    ],
    *[
        "a/b",
        "50%25",
        "x=y",
        "${env:HOME}",
        "back\\slash",
        "__HIVE_DEFAULT_PARTITION__",
        "null",
        "..",
        "é" * 300,
    ],
    *[
        "The United Kingdom of Great Britain and Northern Ireland, EU",
        "nul\x00",
        "/" * 100,
        "[a*]{b?}#c:d",
    ],
]
DATES = [
    *[
        "01-03-2022 9.05",
        "1-3-2022 23.5",
        "13-03-2022 2.30",
        "31-12-2021 0.00",
        "2-1-2023 10.10",
    ]
    * 3,
    *[
        None,
        "",
        "31-02-2022 1.00",
        "01-03-2022 24.00",
        "01-03-2022 9.60",
        "2022-03-01",
        "01-03-2022 9.05 pm",
    ],
]
RATES = [60.0, 61.5, 80.25, 120.0, 255.0] * 3 + [
    None,
    0.0,
    -0.0,
    -1.0,
    math.nan,
    math.inf,
    -math.inf,
]

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
_BASE_TIME = datetime(2024, 3, 10)
_OUTLIER_TIMES = [
    datetime(1969, 12, 31, 23, 58, 30),
    datetime(2020, 1, 1),
    datetime(2200, 1, 1),
]

_UK = "United Kingdom"
_INVOICE_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
_LINE = "1,007,mug,2,01-03-2022 9.05,1.25,7,United Kingdom"
_CSV_FILES = [
    ("invoices", 0, f"\ufeff{_INVOICE_HEADER}\r\n{_LINE}\r\n\r\n{_LINE}\r\n"),
    (
        "invoices",
        0,
        f'{_INVOICE_HEADER}\n1,007,"mug, 7"" wide",3,01-03-2022 9.05,1.5,,United Kingdom,surplus',
    ),
    (
        "invoices",
        1,
        f'\n\r\n{_INVOICE_HEADER}\n"2","",""""," 4x",2-3-2022 1.1,free,+8,""\n,,,,,,,\n \n3',
    ),
    (
        "invoices",
        1,
        f"{_INVOICE_HEADER}\n{_INVOICE_HEADER}\n9223372036854775808,a,b,2147483648,c,1.,-0,d\n",
    ),
    (
        "invoices",
        2,
        f"Country,Quantity,InvoiceNo,UnitPrice,InvoiceDate,Channel\n{_UK},5,4,0.1,5-3-2022 1.1,web\n",
    ),
    (
        "invoices",
        3,
        f"{_INVOICE_HEADER}\n4,,moved,5,5-3-2022 1.1,0.1,7,France\n5,b,a\rb,1,6-3-2022 1.1,,7,{_UK}",
    ),
    ("invoices", 3, f"{_INVOICE_HEADER.lower()}\n{_LINE}\n"),
    ("invoices", 4, _INVOICE_HEADER),
    ("invoices", 4, ""),
    (
        "customers",
        0,
        'CustomerID,CustomerName\n7,Ann \n7,"Lee, Ann"\n,Nobody\nseven,Word\n8,\n1.0,Point',
    ),
    ("customers", 1, "CustomerName,CustomerID\r\nZoë,7\r\n"),
    ("customers", 1, "CustomerName,CustomerID\r\nZoë,7\r\n"),
    ("customers", 2, "\ufeff"),
    (
        "members",
        0,
        "id,name,age,joined_on,balance,active,blank\n1,007,30,2020-02-29,1,TRUE,\n",
    ),
    ("members", 0, "id,balance,visits,Top Score\n4000000000,-2.50,3,9\n"),
    ("members", 1, "Top Score\nhigh\n"),
    (
        "members",
        1,
        "age,id,joined_on,active,visits,blank\nold,x,2021-02-29,yes,1.5,5\nold,2,2021-2-3,false,,\n",
    ),
    (
        "members",
        2,
        "id,age,city,ID,file_id,a.b`c,source_file\n3,3000000000,0042,A,9,1,s\n",
    ),
    ("members", 3, "id,only_in_header"),
    ("members", 3, ""),
    ("odd/folder", 0, "big,mixed\n99999999999999999999,true\n1,1\n"),
]

_MALFORMED_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"null",
        b"5",
        b'"text"',
        b"[]",
        b'[{"user_id":1}]',
        b'{"user_id":1',
        b"{'user_id':1}",
    ],
    *[
        b'{"user_id":1} x',
        b'{"user_id":1}{"user_id":2}',
        b'{"user_id":1},{"user_id":2}',
        b'{"user_id":1}]',
    ],
    *[
        b'{"name":"\xff"}',
        b"{}",
        b' {"meta":{"user_id":9,"timestamp":0},"USER_ID":3}\n',
    ],
]


def build(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate the rows for every dataset, keyed by dataset name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(count: int = 6) -> int | None:
        return choice([None, -5, 2**40, *[1] * count, *range(2, count)])

    def random_time() -> datetime:
        return _BASE_TIME + timedelta(
            minutes=choice(range(-120, 300, 15)), microseconds=choice([0, 0, 0, 1])
        )

    def random_dirty_time() -> datetime | None:
        return choice([None, *_OUTLIER_TIMES]) if rng.random() < 0.08 else random_time()

    def random_load_time() -> datetime:
        return datetime(2022, 1, 1) + timedelta(
            days=choice(range(-9, 9)), microseconds=choice([0, 0, -1])
        )

    def random_skills() -> list | None:
        return choice(
            [None, [], *([choice(TEXTS) for _ in range(size)] for size in (1, 3, 5))]
        )

    def make_employee_fields() -> tuple:
        salary = choice([None, math.nan, math.inf, 0.0, -0.0, -3.5, 10.5, *[50.0] * 6])
        return (
            choice(TEXTS),
            choice([None, 17, 18, *[40] * 30]),
            choice([*[random_id()] * 2, choice(range(40))]),
            salary,
        )

    def make_invoice_line(line_id: int) -> tuple:
        quantity = choice(
            [None, 0, -3, 46_340, -46_341, 2**31 - 1, -(2**31), *range(1, 12)]
        )
        price = choice([None, 0.0, -1.5, 0.125, 2.5, 2.5])
        stock_code = choice([None, "", "007", "7", "a", "A", *map(str, range(12))])
        return (
            line_id,
            random_id(20),
            stock_code,
            choice(TEXTS),
            quantity,
            choice(DATES),
            price,
            random_id(),
            choice(COUNTRIES),
        )

    def make_profile() -> dict:
        attributes = {
            "name": choice([None, "", "Ann"]),
            "age": choice([None, 30, 30]),
            "sex": "F",
            "city": None,
            "state": "é",
        }
        return {
            "user_id": random_id(),
            **attributes,
            "user_type": choice(["new", "update", "update", "delete", "DELETE", None]),
        }

    def make_bpm_reading() -> dict:
        return {
            "device_id": random_id(),
            "timestamp": random_dirty_time(),
            "heart_rate": choice(RATES),
        }

    def make_gym_visit() -> dict:
        identifiers = {
            "mac_address": choice(TEXTS[:7]),
            "gym": choice([None, "", "Gym", "Gym", "Gym", "gym"]),
        }
        return identifiers | {
            "login_time": random_dirty_time(),
            "logout_time": random_dirty_time(),
        }

    def make_workout_event() -> dict:
        action = choice([None, "START", "pause", *["start", "stop"] * 5])
        identifiers = {
            "user_id": random_id(),
            "workout_id": choice([None, 1, 1, 1, 2, 2]),
        }
        return identifiers | {
            "timestamp": random_dirty_time(),
            "action": action,
            "session_id": random_id(12),
        }

    def make_topic_record(offset: int) -> tuple:
        topic, make_payload = choice(
            [
                ("profile", make_profile),
                ("gym", make_gym_visit),
                *[("bpm", make_bpm_reading), ("workout", make_workout_event)] * 3,
            ]
        )
        value = (
            choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.1
            else _encode(make_payload())
        )
        return (
            choice([topic] * 30 + ["", "BPM", "a/b"]),
            choice([0, 0, 0, 1]),
            offset,
            random_time(),
            None,
            value,
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[::7] + rows[:1] * 40, len(rows + rows[::7]) + 40)

    def make_payroll_change(emp_id: int, version: int) -> tuple:
        changed_at = datetime(2024, 12, 12) + timedelta(
            days=version + choice([0, 0, 0, 0, -3])
        )
        return (
            emp_id,
            version,
            changed_at,
            choice(["insert", "update", "delete", "DELETE"]),
            *make_employee_fields(),
        )

    def random_order_time() -> datetime | None:
        return choice(
            [
                None,
                datetime(1995, 1, 1),
                datetime(1996, 1, 1) + timedelta(days=choice(range(900))),
            ]
        )

    return {
        "landing_files": [
            (
                50 - 3 * n,
                folder,
                f"file {n}.csv",
                _BASE_TIME + timedelta(hours=hours, microseconds=1),
                text,
            )
            for n, (folder, hours, text) in enumerate(_CSV_FILES)
        ],
        "invoice_feed": [
            (*make_invoice_line(n), "f", random_load_time())
            for n in rng.sample(range(-99, 5000), 1500)
        ],
        "customer_feed": [
            (n, random_id(), choice(TEXTS[:5]), "f", random_load_time())
            for n in rng.sample(range(999), 200)
        ],
        "device_registrations": with_duplicates(
            [
                (random_id(), random_id(9), choice(TEXTS[:6]), random_dirty_time())
                for _ in range(40)
            ]
        ),
        "profile_changes": with_duplicates(
            [(n, *make_profile().values(), random_time()) for n in range(200)]
        ),
        "bpm_readings": with_duplicates(
            [
                (*make_bpm_reading().values(), random_dirty_time() or random_time())
                for _ in range(900)
            ]
        ),
        "gym_visits": with_duplicates(
            [(*make_gym_visit().values(), random_time()) for _ in range(300)]
        ),
        "workout_events": with_duplicates(
            [(*make_workout_event().values(), random_time()) for _ in range(700)]
        ),
        "topic_records": with_duplicates(
            [make_topic_record(n) for n in rng.sample(range(2**33, 2**33 + 2000), 1500)]
        ),
        "employees": [
            (
                n,
                *make_employee_fields(),
                random_skills(),
                choice([None, [], [random_skills(), random_skills()]]),
            )
            for n in range(-3, 150)
        ],
        "departments": [
            (1, "Sales"),
            (2, "Sales"),
            (3, None),
            (-5, ""),
            (999, "Nobody"),
        ],
        "payroll_changes": [
            make_payroll_change(emp_id, version)
            for emp_id in range(100, 190)
            for version in rng.sample(
                range(45), 40 if emp_id == 100 else choice([1, 2, 4])
            )
        ],
        "region": [(0, "North"), (1, None)],
        "nation": [(0, "A", 0), (1, "A", 1), (2, None, 7), (3, "B", None)],
        "customer": [
            (n, "c", choice([None, 0, 1, 2, 3, 9]), 0.0, choice(TEXTS[:4]))
            for n in range(5)
        ],
        "supplier": [(n, "s", choice([None, 1, 2]), 0.0) for n in range(4)],
        "part": [(n, "p", choice(TEXTS[:5]), "t", 1, 1.0) for n in range(5)],
        "orders": [
            (
                n,
                random_id(),
                "O",
                choice([None, 2.5]),
                random_order_time(),
                choice(TEXTS[:4]),
            )
            for n in range(300)
        ],
        "lineitem": with_duplicates(
            [
                (
                    random_id(90) or 0,
                    random_id(),
                    random_id(),
                    1,
                    choice([None, 2.0]),
                    choice([None, 8.5]),
                    choice([None, 0.25]),
                )
                + (0.0, "N", "O", random_order_time())
                for _ in range(400)
            ]
        ),
    }


def _encode(payload: dict) -> bytes:
    def to_json_value(value: object) -> object:
        if isinstance(value, datetime):
            return (value - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        return "n/a" if isinstance(value, float) and not math.isfinite(value) else value

    return json.dumps(
        {name: to_json_value(value) for name, value in payload.items()},
        ensure_ascii=False,
    ).encode()


def write(output_dir: Path, template_dir: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table to `output_dir` as Parquet, using the schema of the matching dataset in `template_dir`."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet").remove_metadata()
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
