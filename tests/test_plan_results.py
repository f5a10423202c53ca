"""Compare every plan with an exact result against its SQL or brute-force reference."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans.catalog import PLANS
from tallyhouse.plans.statements import list_sql_plans
from tests.brute_force import REFERENCE_IMPLEMENTATIONS, expected_rows
from tests.odd_landing import write_empty_landing
from tests.support import LOW_THRESHOLD_CONF, assert_same_rows, collect_dicts

EXACT_PLANS = sorted([*list_sql_plans(), *REFERENCE_IMPLEMENTATIONS])

EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_profile": 26,
    "approx_numeric_profile": 9,
    "batch_quality_summary": 1,
    "categorical_profile": 26,
    "duplicate_profile": 3,
    "executive_summary": 8,
    "export_to_warehouse_run": 4,
    "numeric_profile": 9,
    "product_metric_correlation": 25,
    "reorder_split": 2,
    "response_overview": 1,
    "win_loss_overview": 1,
}


def run_selected_plans(request, spark, data_dir: str, spark_conf: dict):
    """Run a test class's plans concurrently, since query planning dominates on small inputs."""

    def run_plan(plan: str) -> list[dict]:
        session = spark.newSession()
        for name, value in spark_conf.items():
            session.conf.set(name, value)
        rows = collect_dicts(PLANS[plan](session, data_dir))
        for row in rows:
            if "record" in row:
                row["record"] = {"json": json.loads(row["record"])}
        return rows

    tests = [item for item in request.session.items if item.cls is request.cls]
    plans = [item.callspec.params["plan"] for item in tests]
    pool = ThreadPoolExecutor(4)
    yield {plan: pool.submit(run_plan, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, sample_dir):
        yield from run_selected_plans(request, spark, sample_dir, {})

    @pytest.mark.parametrize("plan", EXACT_PLANS)
    def test_matches_reference(self, runs, sample_dir, plan):
        expected = expected_rows(plan, sample_dir)
        assert expected
        assert_same_rows(runs[plan].result(), expected)


class TestOnOddRowsWithHotKeysAndSummerTime:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, odd_dir):
        spark_conf = {
            **LOW_THRESHOLD_CONF,
            "spark.sql.session.timeZone": "America/New_York",
        }
        yield from run_selected_plans(request, spark, odd_dir, spark_conf)

    @pytest.mark.parametrize("plan", EXACT_PLANS)
    def test_matches_reference(self, runs, odd_dir, plan):
        expected = expected_rows(plan, odd_dir)
        assert expected
        assert_same_rows(runs[plan].result(), expected)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        empty_dir = write_empty_landing(tmp_path_factory.mktemp("empty-landing"))
        yield from run_selected_plans(request, spark, empty_dir, {})

    @pytest.mark.parametrize("plan", sorted(PLANS))
    def test_row_count(self, runs, plan):
        assert len(runs[plan].result()) == EMPTY_INPUT_ROW_COUNTS.get(plan, 0)


def test_only_sketches_models_and_binary_decoding_lack_an_exact_result():
    plans_without_reference = set(PLANS) - {*EXACT_PLANS, "workbook_binary_read"}
    assert all(
        p.startswith("approx_") or p.endswith(("_model", "_forecast"))
        for p in plans_without_reference
    )
