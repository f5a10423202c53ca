"""Valid input of unusual size or shape is processed or reported, never silently dropped."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES
from tallyhouse.feeds import list_sync, paging
from tallyhouse.feeds.sales_csv import analyze_sales
from tallyhouse.models import deal_win
from tallyhouse.operators.documents import with_parsed_json
from tallyhouse.plans.inputs import read_latest_records
from tallyhouse.plans.warehouse import export_records_flatten
from tallyhouse.reports.stock import value_concentration
from tests.support import make_arrow_table, make_df, collect_sorted_tuples

NOW = datetime(2024, 1, 1)

# Synthetic JSON that exceeds parser limits: a very long string and an array too big for a VARIANT.
LONG_STRING_JSON_EXPR = """concat('{"a": "', repeat('x', 20000001 + int(id)), '"}')"""
LARGE_ARRAY_JSON_EXPR = "concat('[', repeat('1e1,', 11000000 + int(id)), '1]')"


def flag_parse_failures(spark, body_expr: str):
    df = spark.range(1).selectExpr("'big.json' AS file_name", f"{body_expr} AS body")
    return with_parsed_json(df, F.col("body"), "file_name").select(F.isnull("document"))


@pytest.mark.parametrize(
    "body",
    [LONG_STRING_JSON_EXPR, LARGE_ARRAY_JSON_EXPR],
    ids=["long string", "many values"],
)
def test_oversized_valid_json_raises_error_with_file_name(spark, body):
    with pytest.raises(
        SparkRuntimeException, match="file_name big.json is valid, but too large"
    ):
        flag_parse_failures(spark, body).collect()
    assert collect_sorted_tuples(
        flag_parse_failures(spark, f"concat({body}, ',')")
    ) == [(True,)]


def test_pagination_handles_falsy_next_links_and_unusual_endpoints(spark, tmp_path):
    next_links = [False, {}, [], 0, "", None]
    endpoints = ["", "e" * 300, "a/b"] * 2
    rows = [
        (
            n,
            n,
            endpoints[n],
            "page",
            1,
            2,
            "u",
            1,
            200,
            NOW,
            json.dumps({"data": [{}], "next": link}),
        )
        for n, link in enumerate(next_links)
    ]
    responses_df = make_df(spark, "api_responses", rows)
    records_df = paging.extract_pages(responses_df, str(tmp_path))
    assert collect_sorted_tuples(records_df, "fetch_id", "endpoint") == list(
        enumerate(endpoints)
    )
    fetches_df = paging.extract_cursor_pages(
        responses_df.withColumn("paging", F.lit("cursor")), str(tmp_path)
    )
    assert collect_sorted_tuples(fetches_df, "outcome") == [("complete",)] * len(
        next_links
    )


def test_flattening_preserves_empty_and_long_entity_names(spark, tmp_path):
    names = ["", "e" * 300]
    body = json.dumps({"export_date": "2024-01-01", "data": dict.fromkeys(names, [{}])})
    pq.write_table(
        make_arrow_table("export_files", [("a.json", NOW, body)]),
        tmp_path / "export_files.parquet",
    )
    assert collect_sorted_tuples(
        export_records_flatten(spark, str(tmp_path)), "entity"
    ) == [*zip(names)]


def test_syncing_empty_list_deletes_stored_items(spark, tmp_path):
    for payload_id, items in enumerate([[{"Id": 1}], []]):
        payload = (
            payload_id,
            "site",
            "items",
            "Tasks",
            NOW,
            json.dumps({"d": {"results": items}}),
        )
        payloads_df = make_df(spark, "site_payloads", [payload])
        list_sync.sync_lists(
            make_df(spark, "sync_records", []), payloads_df, str(tmp_path)
        )
        assert list_sync.get_lists_table(spark, str(tmp_path)).read().count() == len(
            items
        )


def test_large_amount_is_counted_and_overflow_is_reported(spark, tmp_path, caplog):
    lines = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate(["amount", "1" + "0" * 24, "2"], 1)
    ]
    (summary,) = analyze_sales(
        make_df(spark, "transaction_csv", lines), str(tmp_path)
    ).collect()
    assert (summary.total_transactions, summary.rejected, summary.average_sale) == (
        2,
        0,
        5e23,
    )
    assert (summary.total_revenue, summary.overflowing_revenue) == (None, 1e24)
    assert "overflow, such as that of a.csv" in caplog.text


def test_cumulative_percentage_handles_large_inventory_values(spark):
    schema = "row_id bigint, item_id string, product string, inventory_value double"
    items_df = make_df(
        spark, schema, [(n, "i", "p", value) for n, value in enumerate([3e40, 1e40, 5])]
    )
    cumulative_pcts = [
        pct
        for _, pct in collect_sorted_tuples(
            value_concentration(items_df), "place", "cumulative_pct"
        )
    ]
    assert cumulative_pcts == pytest.approx([75, 100, 100])


def test_predict_wins_raises_when_model_does_not_converge(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(deal_win, "MAX_ITERATIONS", 3)
    with pytest.raises(RuntimeError, match="not converged"):
        deal_win.predict_wins(
            read_latest_records(spark, sample_dir, OPPORTUNITIES), date(2024, 7, 1)
        )
