"""Generate a small landing directory consisting mostly of edge cases.

All data is synthetic, including the deliberately malformed JSON and CSV text.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.entities import ENTITIES, Entity
from tests.support import LANDING_SCHEMAS, make_arrow_table

NAN = float("nan")
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"
ARRIVAL_TIME = datetime(2024, 3, 1)

DATES = [
    *(
        "2024-01-15",
        "2024-01-15T00:00:00",
        "2024-01-14 23:00:00",
        "2024-03-10T02:30:00.999999",
    ),
    *(
        "2024-02-29T12:00:00.5",
        "2023-12-31T23:59:59",
        "2024-08-05",
        "2024-11-03T01:30:00",
    ),
    *(
        "1969-12-31T23:59:59.25",
        "2023-02-30",
        "2024-01-15T24:00:00",
        "2024-1-5",
        "2024",
    ),
    *("2024-01-15T10:00:00Z", "2024-01-15\n", " 2024-01-15", "0000-01-01", ""),
]
NAMES = [
    "Acme",
    " Acme",
    f"Acme{WIDE_SPACE}",
    "acme",
    "Örn",
    f"\t{HARD_SPACE}",
    "",
    "x" * 201,
]
LABELS = ["North", "north", "Île", ""]
COMMENTS = [
    "fine",
    " fine\n",
    "not fine",
    "  ",
    "",
    'say "no",\r\nthen go',
    "long " * 500,
]
AMOUNTS = [
    0.0,
    -5.5,
    49999.99,
    50000.0,
    100000.0,
    100000.01,
    250000.0,
    7123.45,
    1e13,
    NAN,
]
IDS = [*"aaaaaabcdefghijklmnopqrstuvw", "A", "", "k" * 51]

FIELD_VALUES = {
    **dict.fromkeys(("opportunity_id", "feedback_id", "item_id"), IDS),
    **dict.fromkeys(("name", "customer", "product", "location", "supplier"), NAMES),
    **dict.fromkeys(("created_date", "close_date", "last_modified"), DATES),
    **dict.fromkeys(("submitted_date", "last_updated"), DATES),
    **dict.fromkeys(("amount", "actual_revenue"), AMOUNTS),
    **dict.fromkeys(("notes", "comment"), COMMENTS),
    **dict.fromkeys(("region", "category", "feedback_type", "source"), LABELS),
    **dict.fromkeys(("sales_rep", "sku"), ["one", "two", "\N{GRINNING FACE}" * 100]),
    "probability": [0, 100, 100, 35, -1, 150],
    "stage": [
        "Lead",
        "Quoted",
        "Closed Won",
        "Closed Won",
        "Closed Lost",
        "closed won",
        "",
    ],
    "rating": [1, 2, 3, 4, 5, 0, 11],
    "responded": [True, True, False],
    "response_days": ["0", "2", "2.0", "2.5", "-1", "9", "3d", "1e1", "1,5", " 1", ""],
    "quantity": [0, -3, 10, 49, 50, 31, 2_000_000_000],
    "status": ["In Stock", "Low Stock", "Out of Stock", "On Order", "in stock"],
    "reorder_point": [10, 10, 50, 0, 999_999_999],
    "unit_cost": [800.0, 1.37, 0.0, 99.99, NAN],
    "unit_price": [1200.0, 0.0, 3.0, 7.77, -7.0, NAN],
    "lead_time_days": [7],
}


def write_edge_case_landing(landing_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        entity.landing_table: _generate_landing_rows(rng, entity) for entity in ENTITIES
    }
    for generate_rows in (
        *(export_files, transaction_csv, drop_files, staff_rows, sheet_rows),
        *(api_responses, site_payloads, sync_records, run_log),
    ):
        tables[generate_rows.__name__] = list(generate_rows(rng))
    # Deliberately invalid workbook files.
    tables["workbook_files"] = [
        ("null.xlsx", ARRIVAL_TIME, None),
        ("text.xlsx", ARRIVAL_TIME, b"PK"),
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), landing_dir / f"{name}.parquet")
    return str(landing_dir)


def write_empty_landing(landing_dir: Path) -> str:
    for name in LANDING_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), landing_dir / f"{name}.parquet")
    return str(landing_dir)


def _choice_or_null(rng: random.Random, values, null_rate: float = 0.15):
    return None if rng.random() < null_rate else rng.choice(values)


def _generate_records(rng: random.Random, entity: Entity, count: int) -> list[dict]:
    records = []
    for _ in range(count):
        null_rate = rng.choice([0, 0, 0, 0.1, 0.1, 0.1, 0.3, 1])
        record = {
            name: _choice_or_null(rng, FIELD_VALUES[name], null_rate)
            for name in entity.fields
        }
        records.append(
            rng.choice(records) if records and rng.random() < 0.1 else record
        )
    return records


def _generate_landing_rows(rng: random.Random, entity: Entity) -> list[dict]:
    rows = []
    for file_no, size in enumerate([80, 40, 16, 8, 5, 3, 2, 2, 1, 1, 1, 1, 1, 1]):
        days = [
            date(2024, 1, 31) + timedelta(rng.choice([0, 1, 2, 29, 120]))
            for _ in range(2)
        ]
        for record in _generate_records(rng, entity, size):
            day = rng.choice(days)
            delay = timedelta(rng.choice([1, 1.9, 2, 40]))
            arrived_at = datetime(day.year, day.month, day.day) + delay
            lineage = {
                "source_file": f"f{file_no}",
                "export_date": day,
                "arrived_at": arrived_at,
            }
            rows.append({**lineage, **record})
    rows.append(
        {
            "source_file": "only empty",
            "export_date": ARRIVAL_TIME.date(),
            "arrived_at": ARRIVAL_TIME,
        }
    )
    return [
        {**row, "row_id": n}
        for row, n in zip(rows, rng.sample(range(-5, 900), len(rows)))
    ]


def export_files(rng: random.Random):
    def make_json_element(record: dict):
        without_nans = {key: value for key, value in record.items() if value is not NAN}
        if "response_days" in without_nans and rng.random() < 0.5:
            without_nans["response_days"] = rng.choice([0, 2, 2.5, 1e-05])
        without_nulls = {
            key: value for key, value in without_nans.items() if value is not None
        }
        return rng.choices(
            [without_nans, without_nulls, None, 5, "text", [1]], [9, 9, 1, 1, 1, 1]
        )[0]

    for file_no in range(14):
        data = {
            entity.name: [
                make_json_element(r)
                for r in _generate_records(rng, entity, rng.choice([0, 1, 4, 12]))
            ]
            for entity in ENTITIES
        }
        data[rng.choice(["site_visits", "odd/name=1"])] = [
            {"minutes": 2.0, "host": None},
            {},
        ]
        counts = {name: len(records) for name, records in data.items()}
        if file_no % 3 == 0:
            data[rng.choice(list(data))] = rng.choice([None, {}, "[1]"])
        invalid_counts = [
            None,
            [],
            {},
            {**counts, "feedback": "3"},
            {**counts, "gone": 2, "none": 1.0},
        ]
        document = {
            "export_date": rng.choice(DATES[:6]),
            "record_counts": (
                invalid_counts[file_no] if file_no < len(invalid_counts) else counts
            ),
            "data": data,
            **rng.choice([{}, {"environment": "live"}]),
        }
        yield f"e{file_no}.json", ARRIVAL_TIME, json.dumps(
            document, indent=rng.choice([None, 1])
        )

    valid_json = '{"export_date": "2024-01-01", "data": {"opportunities": [{}], "feedback": [{}]}}'
    bodies = [
        None,
        "",
        "\n",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
        f"{valid_json}]",
    ]
    bodies += [
        valid_json.replace('"', "'"),
        valid_json.replace("01-01", "02-30"),
        '{"data": {}}',
        valid_json,
    ]
    bodies += [
        '{"export_date": "2024-01-01", "data": []}',
        '{"export_date": "x", ' + valid_json[1:],
    ]
    yield from (
        (f"bad{file_no}.json", ARRIVAL_TIME, body)
        for file_no, body in enumerate(bodies)
    )
    yield from (
        (name, ARRIVAL_TIME, valid_json) for name in ("loud.JSON", "part.json.tmp")
    )


def transaction_csv(rng: random.Random):
    values = {
        "date": ["2024-01-01", ""],
        "category": [
            "A",
            "B",
            "C",
            "a",
            " A",
            "",
            '"A"',
            '"A, B"',
            '""',
            '"say ""A"""',
        ],
        "amount": [
            "1",
            "0.125",
            "0.005",
            "-2.50",
            f" 7{HARD_SPACE}",
            '"3"',
            '"1,5"',
            "",
            "3d",
        ],
        "product": ["plain", '12" rack', '"cut off', '"x"y', "extra,field"],
    }
    headers = [
        "date,category,amount,product",
        "product,amount,category",
        "category",
        "amount",
    ]
    headers += ['"amount",date', "amount,category,amount", "Amount,category", "", None]
    for file_no, header in enumerate(headers):
        yield f"t{file_no}", 1, header
        columns = (header or "amount").lower().replace('"', "").split(",")
        for line_no in rng.sample(range(2, 200), rng.choice([3, 40])):
            line = ",".join(rng.choice(values[name]) for name in columns)
            yield f"t{file_no}", line_no, rng.choices(
                [line, "", None, " "], [20, 1, 1, 1]
            )[0]
    yield from [("header only", 1, "amount"), ("no header", 2, "5")]
    yield from [("half", 1, "amount"), ("half", 2, "0.01"), ("half", 3, "0.04")]


def drop_files(rng: random.Random):
    files = {
        "a.csv": f" Name,PRICE{WIDE_SPACE},name \r\nA,1,B\r\n\r\n"
        '"x\r\ny",null\r\n,None,NULL,more\n',
        "b.csv": '\n\nk,"v,w",\n"say ""hi""", null ,\n""\n \nsame\nsame\n12" rack,"cut\noff',
        "header.csv": "a,b\n",
        "empty.csv": "",
        "null.csv": None,
        "loud.CSV": "a\n1\n",
        "a.json": '[{"Name": "A", " name": null, "P": 1.50, "Q": -1E3, "ok": true}, {}, {"z": ""}]',
        "b.json": ' [{"b ": "x\\"1.0", "B": "None", "n": 123456789012.250, "t": "2024-01-01"}]\n',
        "c.json": "["
        + ", ".join(json.dumps({"id": rng.random()}) for _ in range(300))
        + "]",
        "none.json": "[]",
        "object.json": '{"a": 1}',
        "nested.json": '[{"a": 1}, {"a": [1]}]',
        "scalars.json": '[{"a": 1}, 2]',
        "holes.json": '[{"a": 1}, null]',
        "cut.json": '[{"a": 1}, {"a"',
        "trailing.json": '[{"a": 1}] x',
        "notes.txt": "a\n1\n",
    }
    return [(name, ARRIVAL_TIME, body) for name, body in files.items()]


def staff_rows(rng: random.Random):
    values = (
        [f"n{i}" for i in range(500)],
        [30.0, 31.0, 35.5, 41.0, 29.0, 140.0, NAN],
        [50_000, 52_000, 51_000, 49_000, 48_500, 53_000, 9_000_000],
        ["A", "a", ""],
        DATES,
    )
    for file_no, size in enumerate([1, 2, 4, 8, 16, 32, 400]):
        null_rate = rng.choice([0.02, 0.3])
        rows = [
            (f"s{file_no}", *[_choice_or_null(rng, v, null_rate) for v in values])
            for _ in range(size)
        ]
        yield from rows + rng.choices(rows, k=rng.choice([0, 1, size]))
    yield from [("all null", None, None, None, None, None)] * 2


def sheet_rows(rng: random.Random):
    numbers = ["1", "2", "2.0", "-7.25", "10"]
    value_pools = [
        numbers,
        numbers,
        numbers,
        [*numbers, "n/a"],
        [None],
        ["A", " A", "", "TRUE"],
        DATES,
    ]
    headers = {
        "Employees": ["Department:", "Salary ($)", "Full  Name"],
        "EMPLOYEES": ["salary", "Größe"],
        "sales": ["Unit Price", " Product", "Quantity #"],
        "Sales": ["product"],
        " Q3 (draft)": ["a.b", "1"],
    }
    for workbook_no in range(5):
        for sheet, header in headers.items():
            yield f"b{workbook_no}", sheet, 1, header
            column_pools = rng.choices(value_pools, k=len(header) + 1)
            for row_no in rng.sample([0, *range(2, 60)], rng.choice([0, 2, 6, 30])):
                cells = [_choice_or_null(rng, pool, 0.25) for pool in column_pools]
                cells = cells[: rng.choice([0, 1, 9, 9, 9, 9])]
                yield f"b{workbook_no}", sheet, row_no, _choice_or_null(
                    rng, [cells], 0.05
                )
    for i, header in enumerate([None, [], ["a", None], ["a", "?"], ["a b", "A-B"]]):
        yield f"refused{i}", "Sales", 1, header
        yield f"refused{i}", "Sales", 2, ["1"]
    yield "no header", "Employees", 2, ["1"]


def api_responses(rng: random.Random):
    def make_record():
        fields = {
            "id": [1, 2, 2**40, "3", 4.0],
            "userId": [1, 2, True],
            "postId": [1, 2],
            "title": ["t", "", 5],
            "completed": [True, True, False, "true", 1],
        }
        record = {
            key: _choice_or_null(rng, values)
            for key, values in fields.items()
            if rng.random() < 0.9
        }
        return rng.choices([record, None, '{"id": 1}', 1.5], [20, 1, 1, 1])[0]

    def make_page(size: int, next_url):
        records = [make_record() for _ in range(size)]
        envelopes = [
            {"results": records},
            {"items": [1], "data": records},
            {"items": records},
        ]
        unwrapped = [] if next_url else [records]
        return json.dumps(
            rng.choice(
                [{**envelope, "next": next_url} for envelope in envelopes] + unwrapped
            )
        )

    error_bodies = [
        None,
        "",
        "404 Not Found",
        "null",
        '{"message": 5, "error": "e"}',
        '{"message": ""}',
    ]
    malformed_bodies = [
        None,
        "<p>",
        '{"results": null, "data": [1]}',
        '{"data": {}, "next": "u1"}',
    ]
    rows = []
    for fetch_id in range(48):
        paging = ("page", "cursor")[fetch_id % 2]
        endpoint = rng.choice(["posts", "comments", "todos", "todos", "users"])
        n_pages = rng.choice([1, 2, 3, 4, 21])
        last_page = rng.choice(
            [(1, None), (0, "u1"), (1, ""), (2, "gone"), (2, "u1"), (2, "u2")]
        )
        for page in range(1, n_pages + rng.choice([1, 3])):
            size, next_url = (
                last_page
                if page == n_pages
                else (rng.choice([1, 2, 3]), f"u{page + 1}")
            )
            page_param = page if paging == "page" or page == 1 else None
            attempts = rng.choices(
                [[200], [None, 429, 201], [202, 200, 404], [500]], [30, 5, 5, 1]
            )
            for status in attempts[0]:
                body = (
                    make_page(size, next_url)
                    if rng.random() < 0.98
                    else rng.choice(malformed_bodies)
                )
                if status not in (200, 201, 202):
                    status = status and rng.choice([status, 401, 403, 418, 599])
                    body = rng.choice(error_bodies)
                request = (fetch_id, endpoint, paging, page_param, 2, f"u{page}", 1)
                rows.append((*request, status, ARRIVAL_TIME, body))
    ids = rng.sample(range(2**60, 2**60 + 5000), len(rows))
    rows = [(response_id, *row) for response_id, row in zip(ids, rows)]
    return rows + rng.choices(rows, k=30)


def site_payloads(rng: random.Random):
    timestamps = [
        "2024-05-06T07:08:09Z",
        "2024-03-10T02:30:00Z",
        "2024-02-30T00:00:00Z",
        "2024-05-06",
    ]
    fields = {
        "lists": {
            "Id": ["l1", 7],
            "Title": ["Open  Claims", f"Q&A{HARD_SPACE}Board", ""],
            "ItemCount": [3, "12", "many", 1.5],
            "Created": timestamps,
            "ParentWebUrl": ["/sites/a"],
        },
        "files": {
            "Name": ["a.pdf", " a.pdf"],
            "Length": [5, "6000000000", 2**40, "-1", "1e3", True],
            "ServerRelativeUrl": ["/a b.pdf"],
            "TimeLastModified": timestamps,
        },
        "items": {
            "Id": [1, 2, 3, 4, 5, 0, "6", 7.5],
            "Title": COMMENTS,
            "Status": ["Open", "{not nested", "1.50"],
            "__metadata": [{"type": "x"}],
            "_a__b": [True, 1e-07, 123456789.5, {"n": [1, 2.5, "é"]}],
        },
    }

    def make_element(kind: str):
        if kind == "search":
            keys = [
                _choice_or_null(rng, ["Title", "title", "Path"])
                for _ in range(rng.choice([0, 5]))
            ]
            record = {
                "Cells": [
                    {"Key": key, "Value": _choice_or_null(rng, ["v", "w", ""])}
                    for key in keys
                ]
            }
        else:
            record = {
                k: _choice_or_null(rng, v)
                for k, v in fields[kind].items()
                if rng.random() < 0.8
            }
        return rng.choices([record, None, 3], [20, 1, 1])[0]

    for payload_id in range(120):
        kind = rng.choice([*fields, "items", "search"])
        elements = [make_element(kind) for _ in range(rng.choice([0, 3, 3, 12, 12]))]
        search_results = {
            "query": {
                "PrimaryQueryResult": {"RelevantResults": {"Table": {"Rows": elements}}}
            }
        }
        body = json.dumps(
            {"d": search_results if kind == "search" else {"results": elements}}
        )
        body = rng.choices(
            [body, body[:-1], None, '{"d": {"results": {}}}'], [9, 1, 1, 1]
        )[0]
        target = rng.choice(["Tasks", "tasks", "Prüf/Plan", "", None])
        yield payload_id, rng.choice("ab"), kind, target, ARRIVAL_TIME + timedelta(
            payload_id % 3
        ), body


def sync_records(rng: random.Random):
    rows = [
        (
            *(
                record_id,
                rng.choice("aaabc"),
                rng.choice(["Tasks", "Tasks", "tasks", "TASKS", ""]),
            ),
            _choice_or_null(rng, ["1", "1", "1", "1", "2", "3", "0", "01", "6", "99"]),
            *[_choice_or_null(rng, [f"sent {record_id}", ""], 0.5) for _ in range(2)],
        )
        for record_id in range(200)
    ]
    return rows + rng.choices(rows, k=20)


def run_log(rng: random.Random):
    rows = [
        (
            *(
                run_id,
                entry_no,
                ARRIVAL_TIME + timedelta(seconds=rng.choice([-1, 0, 0.5, 1800, 3600])),
            ),
            rng.choice(["collect", "load", "load", "run"]),
            rng.choice(
                ["STARTED", "STARTED", "COMPLETED", "FAILED", "SKIPPED", "failed"]
            ),
            _choice_or_null(rng, COMMENTS),
        )
        for run_id in range(24)
        for entry_no in rng.sample(range(200), rng.choice([1, 2, 4, 8, 70]))
    ]
    return rows + rng.choices(rows, k=40)
