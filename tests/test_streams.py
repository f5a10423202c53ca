"""Test that streaming results match batch results across input splits, orderings and restarts."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.entities import INVENTORY
from tallyhouse.plans.catalog import PLANS
from tallyhouse.settings import MAX_FILES_PER_BATCH
from tallyhouse.sources.landing import stream_table
from tallyhouse.streaming import low_stock
from tallyhouse.streaming.low_stock import LowStockAlerts
from tallyhouse.streaming.run_alerts import RunAlerts
from tallyhouse.warehouse.store import Warehouse
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_landing_record,
    read_landing_table,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def land(tmp_path):
    def add_file(table: str, rows: list[dict]) -> None:
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    return add_file


@pytest.fixture
def run_in_pieces(spark, odd_dir, tmp_path, land, fail_once):
    """Ingest a table in three random chunks, failing a write in the second to force a replay."""

    def run_plan(plan: str, table: str, interrupted_at: str) -> str:
        rows = read_landing_table(odd_dir, table)
        output_dir = str(tmp_path / "output")
        random.Random(5).shuffle(rows)
        land(table, rows[0::3])
        PLANS[plan](spark, str(tmp_path), output_dir)

        land(table, rows[1::3])
        fail_once(interrupted_at)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            PLANS[plan](spark, str(tmp_path), output_dir)

        land(table, rows[2::3])
        result = PLANS[plan](spark, str(tmp_path), output_dir)
        assert_same_rows(
            collect_dicts(result), brute_force.expected_rows(plan, odd_dir)
        )
        return output_dir

    return run_plan


@pytest.mark.parametrize(
    ("plan", "table", "interrupted_at"),
    [
        ("stream_sales_kpis", "opportunity_rows", "subtotals"),
        ("stream_low_stock_alerts", "inventory_rows", "alerts"),
        ("stream_poor_feedback_alerts", "feedback_rows", "alerts"),
        ("stream_quality_monitor", "inventory_rows", "daily"),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    run_in_pieces, plan, table, interrupted_at
):
    run_in_pieces(plan, table, interrupted_at)


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, odd_dir, tmp_path, land, configure
):
    configure(MAX_FILES_PER_BATCH.name, 1)
    rows = sorted(
        read_landing_table(odd_dir, INVENTORY.landing_table),
        key=lambda row: row["arrived_at"],
    )
    for start in range(0, len(rows), 60):
        land(INVENTORY.landing_table, rows[start : start + 60])
    job = LowStockAlerts(spark, tmp_path / "output")
    job.catch_up(stream_table(spark, str(tmp_path), INVENTORY.landing_table))

    assert job.counts.notes()["last_batch_id"] == 2
    expected = brute_force.expected_rows("stream_low_stock_alerts", odd_dir)
    assert_same_rows(collect_dicts(job.alerts.read().drop("raised_month")), expected)


def test_export_ingest_records_each_batch_once(spark, odd_dir, run_in_pieces):
    output_dir = run_in_pieces("stream_export_ingest", "export_files", "load_history")
    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted_tuples(
        warehouse.history.read(), "source_file", "entity", "records_loaded"
    ) == sorted(
        (batch["file_name"], batch["entity"], batch["records_out"])
        for batch in brute_force.export_transform_run(odd_dir)
    )
    statuses = [file["status"] for file in brute_force.export_manifest_check(odd_dir)]
    assert warehouse.quarantine("unreadable_files").read().count() == statuses.count(
        "unreadable"
    )


def test_each_finished_run_emits_one_notification(spark, run_in_pieces):
    job = RunAlerts(spark, run_in_pieces("stream_run_alerts", "run_log", "notices"))
    runs = collect_sorted_tuples(job.runs(), "run_id", "outcome")
    finished_runs = [run for run in runs if run[1] in ("COMPLETED", "FAILED")]
    assert (
        finished_runs
        and collect_sorted_tuples(job.notices.read(), "run_id", "outcome")
        == finished_runs
    )
    assert not Path(job.path, "_stream_checkpoint", "state").exists()


def test_late_inventory_records_update_and_split_multi_month_alert(
    spark, tmp_path, land
):
    job = LowStockAlerts(spark, tmp_path / "output")

    def ingest_and_get_alerts(row_id: int, month: int, quantity: int) -> list[tuple]:
        record = make_landing_record(
            row_id, item_id="i", quantity=quantity, reorder_point=10
        )
        record["export_date"] = record["export_date"].replace(month=month)
        land(INVENTORY.landing_table, [record])
        job.catch_up(stream_table(spark, str(tmp_path), INVENTORY.landing_table))
        return collect_sorted_tuples(
            job.alerts.read().selectExpr("month(raised_on)", "month(cleared_on)")
        )

    assert ingest_and_get_alerts(1, month=2, quantity=5) == [(2, None)]
    assert ingest_and_get_alerts(2, month=6, quantity=5) == [(2, None)]
    assert ingest_and_get_alerts(3, month=4, quantity=50) == [(2, 4), (6, None)]
    assert ingest_and_get_alerts(4, month=7, quantity=50) == [(2, 4), (6, 7)]
    assert ingest_and_get_alerts(5, month=1, quantity=10) == [(1, 4), (6, 7)]


def test_late_inventory_record_recomputes_only_affected_item(
    spark, tmp_path, land, monkeypatch
):
    job = LowStockAlerts(spark, tmp_path / "output")
    scanned_row_counts = []
    original_scan = low_stock.scan_repeatedly

    def scan_spy(df, *args):
        scanned_row_counts.append(df.count())
        return original_scan(df, *args)

    monkeypatch.setattr(low_stock, "scan_repeatedly", scan_spy)
    low_stock_fields = {"quantity": 1, "reorder_point": 10}
    initial_rows = [
        make_landing_record(n, day=9, item_id=f"i{n}", **low_stock_fields)
        for n in range(30)
    ]
    for rows in (
        initial_rows,
        [make_landing_record(99, day=1, item_id="i0", **low_stock_fields)],
    ):
        land(INVENTORY.landing_table, rows)
        job.catch_up(stream_table(spark, str(tmp_path), INVENTORY.landing_table))
    assert scanned_row_counts == [30, 2]
    assert collect_sorted_tuples(
        job.alerts.read().groupBy(F.day("raised_on")).count()
    ) == [(1, 1), (9, 29)]


def test_file_failing_quality_gate_is_quarantined_without_stopping_stream(
    spark, tmp_path, land, configure
):
    configure("spark.tallyhouse.quality.failOnBreach", "true")
    complete_record = {
        name: "x" if data_type == "string" else 1
        for name, data_type in INVENTORY.fields.items()
    }
    contents = {
        "good.json": {"inventory": [complete_record]},
        "bad.json": {"inventory": [complete_record], "feedback": [{}]},
    }
    for name, data in contents.items():
        land(
            "export_files",
            [
                (
                    name,
                    datetime(2024, 1, 1),
                    json.dumps({"export_date": "2024-01-01", "data": data}),
                )
            ],
        )
    loaded_df = PLANS["stream_export_ingest"](
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert collect_sorted_tuples(loaded_df, "file_name") == [("good.json",)]
    quarantined_df = (
        Warehouse(spark, tmp_path / "output").quarantine("held_files").read()
    )
    assert collect_sorted_tuples(quarantined_df, "file_name", "reasons") == [
        ("bad.json", [("feedback", ["missing"])])
    ]
