import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, ENTITIES, FEEDBACK, INVENTORY
from tallyhouse.plans import warehouse as plans
from tallyhouse.quality.limits import QualityError, QualityLimits
from tallyhouse.settings import MAX_BROADCAST_BYTES
from tallyhouse.sinks.runs import get_latest_run_dir
from tallyhouse.sinks.tables import Table, partition_of
from tallyhouse.sources.landing import read_records
from tallyhouse.warehouse.analysis import REPORTS, publish_analysis
from tallyhouse.warehouse.gated import load_with_quality_gate
from tallyhouse.warehouse.incremental import load_new_days
from tallyhouse.warehouse.load import load_processed
from tallyhouse.warehouse.nightly import run_nightly
from tallyhouse.warehouse.processed import ProcessedArea
from tallyhouse.warehouse.records import BUSINESS_COLUMNS
from tallyhouse.warehouse.store import VIEWS, Warehouse
from tallyhouse.warehouse.transform import transform_exports, transform_with_drift
from tallyhouse.warehouse.validated import load_validated
from tests.support import (
    assert_same_rows,
    count_jobs,
    make_df,
    read_json_lines,
    make_landing_record,
    collect_dicts,
    get_shuffled_columns,
    run_reference_sql,
    collect_sorted_tuples,
)


def make_export_file(name: str, day: int, arrived: int = 20, **data) -> tuple:
    body = json.dumps({"export_date": f"2024-01-{day:02d}T23:00:00", "data": data})
    return name, datetime(2024, 1, arrived), body


def make_opportunity(key: str | None, amount: float) -> dict:
    return {
        "opportunity_id": key,
        "amount": amount,
        "created_date": "2024-01-01",
        "region": "N",
    }


EXPORT_FILES = [
    make_export_file(
        "a.json",
        1,
        opportunities=[
            make_opportunity("x", 1),
            make_opportunity("y", 10),
            make_opportunity(None, 100),
        ],
        feedback=[],
    ),
    make_export_file(
        "b.json",
        1,
        inventory=[{"item_id": "i", "quantity": 4}],
        visits=[{"minutes": 2.0}],
    ),
    make_export_file(
        "c.json",
        2,
        opportunities=[make_opportunity("x", 2), {}],
        feedback=[{"rating": 5}],
    ),
    # Simulate a file that was truncated in transit.
    ("d.json", datetime(2024, 1, 20), '{"export_date": "2024-'),
]

EXPECTED_COUNTS = [
    ("customer_feedback", 1, 1, 5.0),
    ("inventory", 1, 1, 4.0),
    ("opportunities", 4, 3, 112.0),
    ("total", 6, 5, None),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def processed(spark, tmp_path):
    return ProcessedArea(spark, tmp_path / "processed")


@pytest.fixture
def nightly(spark, processed, warehouse):
    def run(files):
        counts_df = run_nightly(
            make_df(spark, "export_files", files), processed.path, warehouse.path
        )
        return collect_sorted_tuples(counts_df)

    return run


def run_reports(warehouse) -> list[dict]:
    paths = sorted(Path(warehouse.path, "run_reports").glob("*.json"))
    return [json.loads(path.read_text()) for path in paths]


def test_transform_writes_outputs_and_reprocesses_single_file(spark, processed, caplog):
    files = [
        *EXPORT_FILES,
        make_export_file("e.json", 1, opportunities=[make_opportunity("z", 7)]),
    ]
    transform_exports(make_df(spark, "export_files", files), processed)

    opportunities_table = processed.table(OPPORTUNITIES)
    assert sorted(map(partition_of, opportunities_table.folders())) == [
        "2024-01-01",
        "2024-01-02",
    ]
    assert list(map(partition_of, processed.table(FEEDBACK).folders())) == [
        "2024-01-02"
    ]
    assert "such as feedback of a.json" in caplog.text
    other_entities = collect_sorted_tuples(
        processed.other_entities.read(), "entity", "record"
    )
    assert other_entities == [("visits", '{"minutes":2.0}')]
    quarantined = collect_sorted_tuples(
        processed.unreadable_files.read(), "file_name", "reason", "body"
    )
    assert quarantined == [("d.json", "not valid JSON", EXPORT_FILES[3][2])]
    (summary,) = read_json_lines(
        get_latest_run_dir(spark, f"{processed.path}/quality_report") + "/summary"
    )
    assert (summary["files_processed"], summary["total_quality_reports"]) == (4, 5)

    corrected_file = make_export_file(
        "a.json", 3, opportunities=[make_opportunity("y", 11)]
    )
    transform_exports(make_df(spark, "export_files", [corrected_file]), processed)
    assert collect_sorted_tuples(
        opportunities_table.read(), "source_file", "amount"
    ) == [
        ("a.json", 11.0),
        ("c.json", 2.0),
        ("e.json", 7.0),
    ]


def test_nightly_run_processes_only_new_and_redelivered_files(
    nightly, processed, warehouse, caplog
):
    assert nightly(EXPORT_FILES) == EXPECTED_COUNTS
    assert "unknown entities, such as visits" in caplog.text
    inventory_folders = warehouse.table(INVENTORY).folders()

    late_file = make_export_file(
        "late.json", 1, arrived=21, opportunities=[make_opportunity("x", 5000)]
    )
    repaired_file = make_export_file(
        "d.json", 3, arrived=21, opportunities=[make_opportunity("y", 20)]
    )
    assert ("opportunities", 6, 3, 122.0) in nightly(
        [*EXPORT_FILES[:3], late_file, repaired_file]
    )
    assert warehouse.table(INVENTORY).folders() == inventory_folders
    assert processed.unreadable_files.read().count() == 0
    assert collect_sorted_tuples(warehouse.sales_summary.read(), "total_amount") == [
        (122.0,)
    ]

    report = run_reports(warehouse)[-1]
    assert report["summary"]["steps_failed"] == 0
    assert [table["row_count"] for table in report["tables"]] == [3, 1, 1, 5]

    assert ("opportunities", 6, 3, 122.0) in nightly([late_file, repaired_file])
    assert "SKIPPED" in [
        entry["status"] for entry in run_reports(warehouse)[-1]["steps"]
    ]


@pytest.mark.parametrize(
    ("table", "step"), [("catalogue", "transform"), ("warehouse/inventory", "load")]
)
def test_nightly_run_resumes_after_failure(nightly, warehouse, fail_once, table, step):
    fail_once(table)
    with pytest.raises(OSError, match="stopped"):
        nightly(EXPORT_FILES)
    (report,) = run_reports(warehouse)
    last_entries = [(entry["step"], entry["status"]) for entry in report["steps"][-2:]]
    assert last_entries == [(step, "FAILED"), ("run", "FAILED")]

    assert nightly(EXPORT_FILES) == EXPECTED_COUNTS
    assert warehouse.history.read().count() == 4


@pytest.mark.parametrize(
    ("strict", "defects"), [(False, ["no_version"]), (True, ["bad_date", "no_version"])]
)
def test_quarantines_invalid_rows_and_loads_valid_rows(
    spark, processed, warehouse, strict, defects
):
    rows = [
        make_landing_record(1, item_id="a"),
        make_landing_record(2, item_id="b", last_updated="soon"),
        {**make_landing_record(3, item_id="c"), "export_date": None},
    ]
    processed.stage({INVENTORY: make_df(spark, INVENTORY.landing_table, rows)})
    load_processed(processed, warehouse, strict)

    failed_df = warehouse.quarantine("failed_inventory").read()
    assert [
        defect for (defect,) in collect_sorted_tuples(failed_df, "defect")
    ] == defects
    history = collect_sorted_tuples(
        warehouse.history.read(), "records_loaded", "records_failed", "status"
    )
    assert history == [(warehouse.read(INVENTORY).count(), len(defects), "partial")]
    assert warehouse.read(OPPORTUNITIES).count() == 0


def test_only_changed_batches_are_restaged_and_reloaded(spark, processed, warehouse):
    def stage_and_load(rows) -> tuple[set, dict]:
        processed.stage({INVENTORY: make_df(spark, INVENTORY.landing_table, rows)})
        load_processed(processed, warehouse)
        history = {row.source_file: row for row in warehouse.history.read().collect()}
        return set(processed.table(INVENTORY).folders()), history

    rows = [
        make_landing_record(1, day=1, item_id="a"),
        make_landing_record(2, day=2, item_id="b"),
    ]
    folders, history = stage_and_load(rows)
    updated_folders, updated_history = stage_and_load(
        [*rows, make_landing_record(3, day=2, item_id="a")]
    )
    assert list(map(partition_of, folders & updated_folders)) == ["2024-01-01"]
    assert updated_history["day1.json"] == history["day1.json"]
    assert updated_history["day2.json"].records_loaded == 2
    assert collect_sorted_tuples(warehouse.read(INVENTORY), "item_id", "row_id") == [
        ("a", 3),
        ("b", 2),
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, warehouse, entity):
    records_df = read_records(spark, odd_dir, entity)
    for batch_filter in ("row_id >= 600", "row_id < 300", "row_id between 200 and 700"):
        warehouse.upsert(entity, records_df.filter(batch_filter))
    stored_df = warehouse.read(entity)
    assert stored_df.filter("loaded_at is null").count() == 0
    assert_same_rows(
        collect_dicts(stored_df.select("row_id", *BUSINESS_COLUMNS[entity])),
        run_reference_sql(f"upsert_{entity.name}", odd_dir),
    )


def test_daily_loads_resume_after_failure(spark, odd_dir, warehouse, fail_once):
    records_df = read_records(spark, odd_dir, INVENTORY)
    assert (
        load_new_days(
            INVENTORY, records_df, warehouse, through=date(2024, 2, 3)
        ).count()
        > 0
    )
    fail_once("warehouse/inventory")
    with pytest.raises(OSError, match="stopped"):
        load_new_days(INVENTORY, records_df, warehouse, through=date(2024, 4, 30))

    for _ in range(2):
        load_log = collect_dicts(load_new_days(INVENTORY, records_df, warehouse))
        assert_same_rows(load_log, run_reference_sql("incremental_daily_load", odd_dir))
    assert warehouse.read(INVENTORY).count() == max(
        entry["rows_after"] for entry in load_log
    )


@pytest.mark.parametrize(
    "parts",
    [("row_id <= 333", "row_id <= 334", "true"), ("row_id % 3 = 0", "row_id % 3 > 0")],
    ids=["growing", "interleaved"],
)
def test_incremental_load_handles_days_split_across_batches(
    spark, odd_dir, warehouse, parts
):
    for batch_filter in parts:
        load_log_df = load_new_days(
            INVENTORY,
            read_records(spark, odd_dir, INVENTORY).filter(batch_filter),
            warehouse,
        )
    assert_same_rows(
        collect_dicts(load_log_df), run_reference_sql("incremental_daily_load", odd_dir)
    )
    stored_df = warehouse.read(INVENTORY).select("row_id", *BUSINESS_COLUMNS[INVENTORY])
    assert_same_rows(
        collect_dicts(stored_df), run_reference_sql("upsert_inventory", odd_dir)
    )


def test_reloading_corrected_files_matches_full_rebuild(
    spark, nightly, warehouse, tmp_path, fail_once
):
    earlier_file = make_export_file(
        "old.json", 1, opportunities=[make_opportunity("gone", 7)]
    )
    incorrect_records = [
        make_opportunity("bad", 1000),
        make_opportunity("gone", 8),
        make_opportunity("x", 1),
        make_opportunity(None, 100),
    ]
    inventory = [{"item_id": "i", "quantity": 4}]
    nightly(
        [
            earlier_file,
            make_export_file("a.json", 2, opportunities=incorrect_records),
            make_export_file("b.json", 2, inventory=inventory),
        ]
    )

    corrected_file = make_export_file(
        "a.json",
        2,
        arrived=21,
        opportunities=[make_opportunity("x", 2), make_opportunity(None, 100)],
    )
    updated_files = [
        earlier_file,
        corrected_file,
        make_export_file("b.json", 2, arrived=21, inventory=[]),
    ]
    fail_once("load_history")
    with pytest.raises(OSError, match="stopped"):
        nightly(updated_files)
    assert nightly(updated_files)[1:3] == [
        ("inventory", 0, 0, 0.0),
        ("opportunities", 3, 3, 109.0),
    ]

    fresh_warehouse = Warehouse(spark, tmp_path / "fresh")
    run_nightly(
        make_df(spark, "export_files", updated_files),
        tmp_path / "fresh-processed",
        fresh_warehouse.path,
    )
    for name, table in fresh_warehouse.tables().items():
        timestamp_cols = "loaded_at", "load_timestamp", "generated_at"
        actual_df = warehouse.tables()[name].read().drop(*timestamp_cols)
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
            table.read().drop(*timestamp_cols)
        )


def test_daily_upsert_writes_no_more_rows_than_its_batch(spark, sample_dir, warehouse):
    def count_rows_on_disk() -> int:
        files = Path(warehouse.table(OPPORTUNITIES).path).glob("write=*/*/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    records_df = read_records(spark, sample_dir, OPPORTUNITIES)
    is_last_day = (
        F.col("export_date") == records_df.agg(F.max("export_date")).first()[0]
    )
    warehouse.upsert(OPPORTUNITIES, records_df.filter(~is_last_day))
    count_before = count_rows_on_disk()
    last_day_df = records_df.filter(is_last_day)
    warehouse.upsert(OPPORTUNITIES, last_day_df)
    assert (
        warehouse.read(OPPORTUNITIES).count()
        < count_rows_on_disk()
        <= count_before + last_day_df.count()
    )


def test_preserves_raw_values_on_type_mismatch(
    spark, nightly, processed, warehouse, caplog
):
    inventory = [
        {"quantity": 2.9, "colour": "red"},
        {"quantity": 3_000_000_000},
        {"quantity": 4.0},
    ]
    opportunities = [{"opportunity_id": "a", "amount": True}, {"amount": "n/a"}]
    counts = nightly(
        [
            make_export_file(
                "a.json",
                1,
                opportunities=opportunities,
                inventory=inventory,
                feedback=[{"rating": 4.5}],
            )
        ]
    )
    assert counts[:3] == [
        ("customer_feedback", 1, 1, 4.5),
        ("inventory", 3, 3, 3_000_000_006.9),
        ("opportunities", 2, 2, 0.0),
    ]
    assert collect_sorted_tuples(
        processed.read(INVENTORY), "quantity", "misfits", "extra_fields"
    ) == [
        (None, '{"quantity":2.9}', '{"colour":"red"}'),
        (None, '{"quantity":3000000000}', None),
        (4, None, None),
    ]
    assert collect_sorted_tuples(processed.read(OPPORTUNITIES), "amount", "defect") == [
        (None, "misfit"),
        (None, "missing_key"),
    ]
    assert "undeclared fields of 1 records" in caplog.text
    reports = read_json_lines(
        get_latest_run_dir(spark, f"{processed.path}/quality_report") + "/reports"
    )
    assert {report["export_date"] for report in reports} == {
        "2024-01-01T23:00:00.000000"
    }


def test_schema_drift_report_lists_each_type_mismatch(spark, processed):
    files = [
        make_export_file(
            "a.json", 1, feedback=[{"rating": "five", "responded": 1, "comment": None}]
        )
    ]
    transform_with_drift(make_df(spark, "export_files", files), processed)
    mismatches_df = spark.read.parquet(
        get_latest_run_dir(spark, f"{processed.path}/schema_drift") + "/misfit_values"
    )
    assert collect_sorted_tuples(mismatches_df) == [
        ("a.json", "feedback", 1, "rating", '"five"'),
        ("a.json", "feedback", 1, "responded", "1"),
    ]


def test_quality_breach_fails_nightly_run_only_when_configured(
    nightly, warehouse, configure, caplog
):
    configure("spark.tallyhouse.quality.failOnBreach", "true")
    with pytest.raises(QualityError, match="a.json: missing"):
        nightly(EXPORT_FILES)
    assert warehouse.tables() == {}
    (report,) = run_reports(warehouse)
    assert [step["step"] for step in report["steps"] if step["status"] == "FAILED"] == [
        "quality_gate",
        "run",
    ]

    configure("spark.tallyhouse.quality.failOnBreach", "false")
    assert nightly(EXPORT_FILES) == EXPECTED_COUNTS
    assert "4 batches breach a limit" in caplog.text


def test_quality_breach_in_one_entity_blocks_entire_file(spark, processed, warehouse):
    complete_fields = dict.fromkeys(
        ("feedback_id", "customer", "feedback_type", "submitted_date", "source"), "x"
    )
    feedback_rows = [
        make_landing_record(
            day, day, rating=day, responded=False, comment="", **complete_fields
        )
        for day in (1, 2)
    ]
    records_by_entity = {
        FEEDBACK: make_df(spark, FEEDBACK.landing_table, feedback_rows),
        INVENTORY: make_df(
            spark, INVENTORY.landing_table, [make_landing_record(1, 2, item_id="i")]
        ),
    }
    for _ in range(2):
        assert collect_sorted_tuples(
            load_with_quality_gate(
                records_by_entity,
                processed,
                warehouse,
                QualityLimits(fail_on_breach=True),
            )
        ) == [
            ("day1.json", "feedback", [], True, 1),
            ("day2.json", "feedback", [], False, 0),
            ("day2.json", "inventory", ["missing"], False, 0),
        ]
        assert collect_sorted_tuples(warehouse.history.read(), "source_file") == [
            ("day1.json",)
        ]
    reports = read_json_lines(
        get_latest_run_dir(spark, f"{warehouse.path}/gate_reports") + "/files"
    )
    (blocked_report,) = (report for report in reports if not report["loaded"])
    assert [step["status"] for step in blocked_report["steps"]] == [
        "COMPLETED",
        "FAILED",
        "SKIPPED",
    ]
    assert blocked_report["breaching_batches"][0]["breaches"] == ["missing"]

    warn_only_df = load_with_quality_gate(
        records_by_entity, processed, warehouse, QualityLimits()
    )
    assert collect_sorted_tuples(warn_only_df, "loaded", "records_current") == [
        (True, 0),
        (True, 1),
        (True, 1),
    ]


def test_initial_nightly_run_stays_under_spark_job_limit(spark, nightly):
    assert count_jobs(spark, lambda: nightly(EXPORT_FILES)) < 70


def test_quarantined_batch_does_not_overwrite_existing_records(spark, warehouse):
    complete_fields = {
        "customer": "c",
        "feedback_type": "t",
        "rating": 5,
        "submitted_date": "2024-01-01",
    }
    complete_fields.update(responded=True, response_days="1", source="s")
    rows = [
        make_landing_record(1, 1, feedback_id="f", **complete_fields),
        make_landing_record(2, 2, feedback_id="f", rating=1),
    ]
    for _ in range(2):
        result_df = load_validated(
            FEEDBACK, make_df(spark, FEEDBACK.landing_table, rows), warehouse
        )
        assert collect_sorted_tuples(result_df) == [
            ("day1.json", 1, 100, True, 1),
            ("day2.json", 1, 73.08, False, 0),
        ]
        quarantined_df = warehouse.quarantine("held_feedback").read()
        assert collect_sorted_tuples(quarantined_df, "row_id", "quality_score") == [
            (2, 73.08)
        ]


def test_rebuilding_sales_summary_overwrites_previous_rows(spark, odd_dir, warehouse):
    row_counts = [
        plans.sales_summary(spark, odd_dir, warehouse.path).count() for _ in range(2)
    ]
    assert row_counts[0] == row_counts[1]
    assert warehouse.sales_summary.read().select("generated_at").distinct().count() == 1


class TestLoadedWarehouse:
    @pytest.fixture(scope="class")
    @classmethod
    def loaded(cls, spark, odd_dir, tmp_path_factory):
        path = str(tmp_path_factory.mktemp("warehouse"))
        plans.warehouse_adhoc_sql(spark, odd_dir, path)
        return Warehouse(spark, path)

    def test_reports_match_reference_sql_on_landing_data(
        self, spark, loaded, odd_dir, tmp_path
    ):
        publish_analysis(loaded, str(tmp_path))
        run_dir = get_latest_run_dir(spark, str(tmp_path))
        for name in REPORTS:
            assert_same_rows(
                read_json_lines(f"{run_dir}/{name}/json"),
                run_reference_sql(name, odd_dir),
            )
        assert (
            spark.read.csv(f"{run_dir}/executive_summary/csv", header=True).count() == 8
        )

    @pytest.mark.parametrize("view", VIEWS)
    def test_views_match_reference_sql(self, loaded, odd_dir, view):
        assert_same_rows(
            collect_dicts(loaded.sql(f"SELECT * FROM {view}")),
            run_reference_sql(view, odd_dir),
        )

    def test_parameterized_query_on_sheet_table(self, loaded):
        statement = "SELECT DISTINCT _source_sheet FROM sheet_employees WHERE _source_sheet <> :no"
        assert collect_sorted_tuples(loaded.sql(statement, no="Employees")) == [
            ("EMPLOYEES",)
        ]


@pytest.mark.parametrize("limit", [50_000, 0])
def test_large_load_deduplicates_without_shuffling_full_rows(
    spark, processed, warehouse, configure, monkeypatch, limit
):
    configure(MAX_BROADCAST_BYTES.name, limit)
    written_dfs, original_write = {}, Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df: original_write(table, written_dfs.setdefault(table.path, df)),
    )
    rows = [
        make_landing_record(
            n,
            day=1 + (n % 11 == 0),
            item_id=f"i{n // 3}" if n % 7 else None,
            sku=f"s{n}",
        )
        for n in range(40_000)
    ]
    processed.stage(
        {INVENTORY: make_df(spark, INVENTORY.landing_table, rows + rows[:50])}
    )
    load_processed(processed, warehouse)

    sorted_rows = sorted(rows, key=lambda row: (row["export_date"], row["row_id"]))
    latest_by_key = {
        row["item_id"] or row["row_id"]: (row["row_id"], row["sku"])
        for row in sorted_rows
    }
    assert collect_sorted_tuples(warehouse.read(INVENTORY), "row_id", "sku") == sorted(
        latest_by_key.values()
    )
    if limit:
        assert "sku" not in get_shuffled_columns(
            written_dfs[warehouse.table(INVENTORY).path]
        )
