"""Helpers for building test inputs and comparing results."""

import io
import json
import math
import re
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.entities import ENTITIES
from tallyhouse.plans.statements import statement
from tallyhouse.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

# Lower the thresholds so that small inputs exercise the large-data code paths.
LOW_THRESHOLD_CONF = {MAX_GROUP_ROWS.name: "8", MAX_BROADCAST_BYTES.name: "0"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "strings": pa.list_(pa.string()),
}

LANDING_SCHEMAS = {
    **{
        entity.landing_table: "row_id bigint, source_file string, export_date date, "
        "arrived_at timestamp, " + ", ".join(map(" ".join, entity.fields.items()))
        for entity in ENTITIES
    },
    "export_files": "file_name string, arrived_at timestamp, body string",
    "drop_files": "file_name string, arrived_at timestamp, body string",
    "workbook_files": "file_name string, arrived_at timestamp, content binary",
    "transaction_csv": "file_name string, line_no bigint, line_text string",
    "staff_rows": "file_name string, name string, age double, salary bigint, department string, "
    "join_date string",
    "sheet_rows": "workbook string, sheet string, row_no bigint, cells strings",
    "api_responses": "response_id bigint, fetch_id bigint, endpoint string, paging string, "
    "page int, page_size int, url string, attempt int, status_code int, fetched_at timestamp, "
    "body string",
    "site_payloads": "payload_id bigint, site_url string, kind string, target string, "
    "fetched_at timestamp, body string",
    "sync_records": "record_id bigint, site_url string, list_title string, item_ref string, "
    "title string, status string",
    "run_log": "run_id bigint, entry_no bigint, logged_at timestamp, step string, status string, "
    "details string",
}


def make_arrow_table(schema_or_table: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    fields = [
        column.split()
        for column in LANDING_SCHEMAS.get(schema_or_table, schema_or_table).split(", ")
    ]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema_or_table: str, rows: list):
    """Build a DataFrame using a schema string or the schema of the named landing table."""
    ddl = LANDING_SCHEMAS.get(schema_or_table, schema_or_table)
    ddl = ddl.replace(" timestamp", " timestamp_ntz").replace(
        " strings", " array<string>"
    )
    return spark.createDataFrame(make_arrow_table(schema_or_table, rows), ddl)


def make_landing_record(
    row_id: int, day: int = 1, arrived: int | None = None, **fields
) -> dict:
    """Build a landing record exported on `day` of January 2024. `arrived` defaults to `day`."""
    return {
        "row_id": row_id,
        "source_file": f"day{day}.json",
        "export_date": date(2024, 1, day),
        "arrived_at": datetime(2024, 1, arrived or day, 23),
        **fields,
    }


def read_landing_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def count_jobs(spark, action) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def get_shuffled_columns(df) -> set[str]:
    """Return the input column names of every shuffle exchange in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def read_json_lines(directory: str) -> list[dict]:
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]


def run_reference_sql(plan_name: str, data_dir: str) -> list[dict]:
    """Run a plan's reference SQL in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in LANDING_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement(plan_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert not mismatched_columns, f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, (float, Decimal, dict))
    ]
    return exact_values, [
        round(float(value), 4) for value in row.values() if isinstance(value, float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
