"""Test physical plan properties that affect job scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, INVENTORY
from tallyhouse.plans.catalog import PLANS
from tallyhouse.sources import exports
from tallyhouse.sources.landing import read_records, read_table
from tallyhouse.warehouse.store import Warehouse


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_deduplicates_versions_before_shuffle_and_prunes_columns(
    spark, sample_dir, explain
):
    plan = explain(PLANS["top_regions"](spark, sample_dir))
    pre_shuffle_plan = plan[plan.rindex("Exchange hashpartitioning") :]
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)
    assert get_scanned_columns(plan) == {
        "row_id",
        "export_date",
        "opportunity_id",
        "amount",
        "region",
    }


@pytest.mark.parametrize(
    "name",
    [
        "enrich_opportunities",
        "enrich_feedback",
        "enrich_inventory",
        "deal_consistency_check",
        "stock_status_check",
        "search_results_flatten",
    ],
)
def test_row_level_plans_avoid_shuffles_and_python_udfs(
    spark, sample_dir, explain, name
):
    assert not re.search("Exchange|Python", explain(PLANS[name](spark, sample_dir)))


def test_repeated_scans_of_unskewed_groups_share_one_shuffle(
    spark, sample_dir, explain
):
    plan = explain(PLANS["stage_transitions"](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(opportunity_id") == 1


def test_filtering_parsed_exports_does_not_reparse_json(spark, sample_dir, explain):
    parsed_df = exports.parse_exports(read_table(spark, sample_dir, "export_files"))
    assert (
        explain(parsed_df.filter("problem is null and data is not null")).count(
            "parseJson"
        )
        == 1
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir, explain):
    assert "EqualTo(kind,files)" in explain(PLANS["file_catalog"](spark, sample_dir))
    inventory_df = read_records(spark, sample_dir, INVENTORY)
    recent_df = inventory_df.filter(
        F.col("arrived_at").cast("date") > date(2024, 12, 1)
    )
    assert "GreaterThanOrEqual(arrived_at" in explain(recent_df)


def test_warehouse_queries_prune_month_partitions(spark, odd_dir, tmp_path, explain):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.upsert(OPPORTUNITIES, read_records(spark, odd_dir, OPPORTUNITIES))
    january_df = warehouse.sql(
        "SELECT amount FROM opportunities WHERE created_month = '2024-01'"
    )
    plan = explain(january_df)
    assert re.search(r"PartitionFilters: \[[^]]*2024-01", plan)
    assert get_scanned_columns(plan) == {"amount"}
