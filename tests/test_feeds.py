import csv
import json
import logging
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.feeds import list_sync, paging, responses
from tallyhouse.feeds.flat_files import convert_files
from tallyhouse.feeds.sales_csv import analyze_sales
from tallyhouse.feeds.workbooks import load_workbooks
from tallyhouse.plans import feeds
from tallyhouse.sinks.runs import get_latest_run_dir
from tallyhouse.warehouse.store import Warehouse
from tests import brute_force
from tests.support import (
    count_jobs,
    assert_same_rows,
    make_df,
    read_json_lines,
    collect_dicts,
    collect_sorted_tuples,
)

NOW = datetime(2024, 1, 1)


def make_sheet_rows(workbook: str, sheet: str, *rows: list) -> list[tuple]:
    return [(workbook, sheet, row_no, cells) for row_no, cells in enumerate(rows, 1)]


def make_responses_df(
    spark,
    pagination_type: str,
    fetches: dict[int, dict[int, object]],
    endpoint: str = "posts",
):
    """Build successful API responses with a page size of 2 from {fetch_id: {page: body}}."""
    rows = [
        (
            100 * fetch_id + page,
            fetch_id,
            endpoint,
            pagination_type,
            page,
            2,
            f"u{page}",
            1,
            200,
            NOW,
            body,
        )
        for fetch_id, pages in fetches.items()
        for page, body in zip(pages, map(json.dumps, pages.values()))
    ]
    return make_df(spark, "api_responses", rows)


def read_csv_records(directory: str | Path) -> list[dict]:
    (part_file,) = Path(directory).glob("part-*")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


class TestWorkbooks:
    FIRST = [
        *make_sheet_rows(
            "a",
            "Staff",
            ["Full Name", "Pay ($)"],
            ["Ann", "10"],
            [None, "20"],
            ["Cy"],
            ["Cy"],
        ),
        *make_sheet_rows("a", "Q3 Plan", ["Item"], ["x"], [None]),
        *make_sheet_rows("a", "Broken", ["a b", "A-B"], ["1", "2"]),
        *make_sheet_rows("a", "Template", ["Only Header"]),
    ]

    @pytest.fixture
    def warehouse(self, spark, tmp_path):
        return Warehouse(spark, tmp_path)

    def test_creates_table_per_sheet_and_appends_later_loads(
        self, spark, warehouse, caplog
    ):
        with caplog.at_level(logging.INFO, "tallyhouse"):
            load_workbooks(make_df(spark, "sheet_rows", self.FIRST), warehouse)
        assert sorted(warehouse.tables()) == [
            "sheet_q3_plan",
            "sheet_staff",
            "sheet_template",
        ]
        staff_table = warehouse.sheet_table("staff")
        lineage_columns = ["_source_file", "_source_sheet", "_loaded_at"]
        assert staff_table.read().columns == ["full_name", "pay", *lineage_columns]
        expected = [("Ann", 10.0), ("Cy", 15.0), ("Unknown", 20.0)]
        assert collect_sorted_tuples(staff_table.read(), "full_name", "pay") == expected
        assert "removed 1 empty and 1 repeated rows; filled 2 cells" in caplog.text
        assert "Table staff now has 3 rows" in caplog.text
        rejected_sheets = read_json_lines(
            get_latest_run_dir(spark, f"{warehouse.path}/refused_sheets") + "/sheets"
        )
        assert rejected_sheets == [
            {"workbook": "a", "sheet": "Broken", "reason": "a column name is repeated"}
        ]

        second_batch = make_sheet_rows(
            "b", "STAFF", ["pay"], ["secret"]
        ) + make_sheet_rows("b", "q3 plan", ["Cost"], ["5"])
        load_workbooks(make_df(spark, "sheet_rows", second_batch), warehouse)
        assert collect_sorted_tuples(staff_table.read(), "pay") == [
            ("10.0",),
            ("15.0",),
            ("20.0",),
            ("secret",),
        ]
        q3_plan_df = warehouse.sheet_table("q3_plan").read()
        assert collect_sorted_tuples(q3_plan_df, "item", "cost") == [
            (None, 5.0),
            ("x", None),
        ]

    def test_job_count_does_not_scale_with_tables_sharing_a_schema(
        self, spark, warehouse
    ):
        def count_load_jobs(n_tables: int) -> int:
            rows = [
                row
                for n in range(40)
                for row in make_sheet_rows(f"b{n}", f"s{n % n_tables}", ["a"], ["1"])
            ]
            return count_jobs(
                spark,
                lambda: load_workbooks(make_df(spark, "sheet_rows", rows), warehouse),
            )

        baseline_jobs = count_load_jobs(2)
        assert count_load_jobs(40) <= baseline_jobs + 5
        assert [
            warehouse.sheet_table(name).read().count() for name in ("s1", "s39")
        ] == [21, 1]

    def test_exceeding_column_limit_raises_before_loading(
        self, spark, warehouse, configure
    ):
        configure("spark.tallyhouse.maxSheetColumns", 3)
        with pytest.raises(ValueError, match="maxSheetColumns"):
            load_workbooks(make_df(spark, "sheet_rows", self.FIRST), warehouse)
        assert warehouse.tables() == {}

    def test_single_target_table_supports_replace_and_fail_modes(
        self, spark, warehouse
    ):
        rows_df = make_df(spark, "sheet_rows", self.FIRST)
        for _ in range(2):
            load_workbooks(rows_df, warehouse, "All Rows", if_exists="replace")
        with pytest.raises(FileExistsError):
            load_workbooks(rows_df, warehouse, "All Rows", if_exists="fail")
        assert warehouse.sql("SELECT * FROM sheet_all_rows").count() == 4


def test_sales_analysis_with_samples_and_rejects(spark, tmp_path):
    lines = [
        "amount,category",
        "10.50,B",
        "x,B",
        '1,"A, B"',
        "2,B,extra",
        "3",
        "",
        "4,B",
        "5,C",
    ]
    lines_df = make_df(
        spark, "transaction_csv", [("f", *line) for line in enumerate(lines, 1)]
    )
    analyze_sales(lines_df, str(tmp_path))
    run_dir = get_latest_run_dir(spark, str(tmp_path))

    (analysis,) = read_json_lines(f"{run_dir}/analysis")
    assert (analysis["total_revenue"], analysis["average_sale"]) == (20.5, 5.12)
    assert analysis["top_categories"] == ["B", "A, B", "C"]
    assert [record["amount"] for record in analysis["sample_records"]] == [10.5, 1, 4]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{run_dir}/rejected"), "line_text", "reason"
    ) == [
        ("2,B,extra", "too many fields"),
        ("3", "too few fields"),
        ("x,B", "amount is not a number"),
    ]


@pytest.mark.parametrize("target", ["records.json", "records"])
def test_flat_files_are_written_with_lineage(spark, tmp_path, target):
    products = [
        {" Name": 'A, "B"', "PRICE": "", "data_source": "old"},
        {"name": "C", "price": 1.5},
    ]
    files = [("p.json", NOW, json.dumps(products)), ("p.txt", NOW, "")]
    convert_files(make_df(spark, "drop_files", files), str(tmp_path / target))
    run_dir = get_latest_run_dir(spark, str(tmp_path / target))

    if target.endswith(".json"):
        output_records = read_json_lines(f"{run_dir}/records")
    else:
        output_records = read_csv_records(
            next(Path(run_dir, "records").glob("name=p_json-*"))
        )
    assert all(record.pop("processed_date") for record in output_records)
    assert [
        [value or None for value in record.values()] for record in output_records
    ] == [
        ['A, "B"', None, "p.json"],
        ["C", "1.5", "p.json"],
    ]
    failed_files = read_json_lines(f"{run_dir}/failed_files")
    assert failed_files == [{"file_name": "p.txt", "problem": "unsupported file type"}]


@pytest.mark.parametrize(
    ("max_pages", "sizes", "missing"),
    [(None, {1: 3}, {2: 2, 3: 1, 4: 2}), (1, {1: 2, 2: 2, 4: 2}, {3: 1})],
)
def test_incomplete_fetches_report_missing_page(
    spark, tmp_path, max_pages, sizes, missing
):
    full_page = [{"id": 1}, {"id": 2}]
    partial_page = [{"id": 3}]
    fetches = {
        1: {1: full_page, 2: partial_page, 3: full_page},
        2: {1: full_page, 3: partial_page},
        3: {2: partial_page},
        4: {1: full_page},
    }
    records_df = paging.extract_pages(
        make_responses_df(spark, "page", fetches), str(tmp_path), max_pages
    )
    assert dict(records_df.groupBy("fetch_id").count().collect()) == sizes
    run_dir = get_latest_run_dir(spark, str(tmp_path))
    failures = read_json_lines(f"{run_dir}/failed_fetches")
    assert {fetch["fetch_id"]: fetch["missing_page"] for fetch in failures} == missing
    assert len(list(Path(run_dir, "records").glob("folder=posts-*"))) == 1


def test_cursor_pagination_writes_only_complete_fetches(spark, tmp_path):
    def make_page(record_id, next_url=None):
        return {"items": [{"id": record_id}], "next": next_url}

    fetches = {
        1: {1: make_page(10, "u3"), 2: make_page(30), 3: make_page(20, "u2")},
        2: {1: make_page(10, "u9")},
        3: {1: make_page(10, "u2"), 2: make_page(20, "u1")},
    }
    paging.extract_cursor_pages(
        make_responses_df(spark, "cursor", fetches), str(tmp_path)
    )
    run_dir = get_latest_run_dir(spark, str(tmp_path))
    records = collect_sorted_tuples(
        spark.read.parquet(f"{run_dir}/records"), "fetch_id", "record_no", "record_id"
    )
    assert records == [(1, 1, 10), (1, 2, 20), (1, 3, 30)]
    failures = sorted(
        tuple(fetch.values()) for fetch in read_json_lines(f"{run_dir}/failed_fetches")
    )
    assert failures == [(2, "broken", 1, "u9"), (3, "loop", 2, "u1")]


@pytest.mark.parametrize(
    ("endpoint", "wanted", "kept"),
    [
        ("posts", {"user_id": 0}, [1]),
        ("posts", {"post_id": 5, "completed": True}, [1, 2, 3]),
        ("comments", {"post_id": 5}, [2]),
        ("todos", {"completed": False}, [1]),
    ],
)
def test_filters_apply_only_to_matching_endpoint(spark, endpoint, wanted, kept):
    records = [{"userId": 0, "completed": False}, {"postId": 5, "completed": True}, {}]
    filtered_df = responses.filter_records(
        make_responses_df(spark, "page", {1: {1: records}}, endpoint), **wanted
    )
    assert [
        record_no for (record_no,) in collect_sorted_tuples(filtered_df, "record_no")
    ] == kept


def test_list_csv_export_round_trips_cell_values(spark, odd_dir, tmp_path):
    cells = collect_dicts(feeds.list_export_csv(spark, odd_dir, str(tmp_path)))
    run_dir = get_latest_run_dir(spark, str(tmp_path))
    index = read_json_lines(f"{run_dir}/index")
    exported_cells = [
        (entry["site_url"], entry["list_title"], item_no, field, value)
        for entry in index
        if entry["name"]
        for item_no, item in enumerate(
            read_csv_records(f"{run_dir}/lists/name={entry['name']}"), 1
        )
        for field, value in item.items()
    ]
    assert_same_rows(
        brute_force.as_rows("site_url list_title item_no field value", exported_cells),
        [{**cell, "value": cell["value"] or ""} for cell in cells],
    )
    assert {entry["name"] for entry in index if entry["items"] == 0} == {None}
    assert read_json_lines(f"{run_dir}/unreadable_payloads")


def test_rerunning_sync_creates_no_duplicate_items(spark, odd_dir, tmp_path):
    for _ in range(2):
        counts_df = feeds.list_sync_run(spark, odd_dir, str(tmp_path))
    stored_df = list_sync.get_lists_table(spark, str(tmp_path)).read()
    assert_same_rows(collect_dicts(stored_df), brute_force.list_merged_items(odd_dir))
    changes_df = spark.read.parquet(
        get_latest_run_dir(spark, str(tmp_path)) + "/changes"
    )
    created, updated = counts_df.groupBy().sum("created", "updated").first()
    action_counts = dict(changes_df.groupBy("action").count().collect())
    assert action_counts == {"created": created, "updated": updated}
