import pytest

from tallyhouse.entities import OPPORTUNITIES, FEEDBACK, INVENTORY
from tallyhouse.operators.enrichment import enrich
from tests.support import make_df, make_landing_record, collect_sorted_tuples


def enrich_records(spark, entity, *records):
    rows = [
        make_landing_record(row_id, **fields) for row_id, fields in enumerate(records)
    ]
    return enrich(entity, make_df(spark, entity.landing_table, rows))


def test_enriches_opportunity_without_optional_fields(spark):
    schema = "amount double, probability int, created_date string, close_date string"
    input_df = make_df(spark, schema, [(50_000.0, 80, "2024-01-15", "2024-03-15")])
    row = enrich(OPPORTUNITIES, input_df).first()
    assert (row.weighted_amount, row.deal_size, row.days_to_close) == (
        40_000.0,
        "Medium",
        60,
    )
    assert (row.created_month, row.created_month_name) == ("2024-01", "January")
    assert (row.last_modified, row.notes) == (None, "")


def test_deal_size_boundaries(spark):
    amounts = [None, 49_999.99, 100_000.0, 100_000.01, 250_000.0]
    opportunities_df = enrich_records(
        spark,
        OPPORTUNITIES,
        *[{"name": "deal", "amount": amount} for amount in amounts],
    )
    assert collect_sorted_tuples(
        opportunities_df, "amount", "deal_size", "high_value"
    ) == [
        (None, "Unknown", False),
        (49_999.99, "Small", False),
        (100_000.0, "Large", False),
        (100_000.01, "Large", True),
        (250_000.0, "Enterprise", True),
    ]


@pytest.mark.parametrize(
    ("entity", "kept"), [(OPPORTUNITIES, 0), (FEEDBACK, 1), (INVENTORY, 1)]
)
def test_drops_empty_records_only_for_opportunities(spark, entity, kept):
    assert enrich_records(spark, entity, {}).count() == kept


def test_feedback_flags(spark):
    feedback_df = enrich_records(
        spark,
        FEEDBACK,
        {"rating": 4, "comment": "Great", "response_days": "2"},
        {"rating": 2, "comment": "  ", "response_days": "abc"},
        {"comment": ""},
    )
    columns = (
        "row_id",
        "sentiment",
        "comment",
        "has_comment",
        "responded_within_2days",
    )
    assert collect_sorted_tuples(feedback_df, *columns) == [
        (0, "Positive", "Great", True, True),
        (1, "Negative", "", True, False),
        (2, "Unknown", "", False, False),
    ]


def test_inventory_metrics(spark):
    base_item = {
        "quantity": 100,
        "reorder_point": 20,
        "unit_cost": 800.0,
        "status": "In Stock",
    }
    inventory_df = enrich_records(
        spark,
        INVENTORY,
        {**base_item, "unit_price": 1200.0},
        {
            **base_item,
            "unit_price": 0.0,
            "reorder_point": 999_999_999,
            "status": "On Order",
        },
    )
    financial_metrics = collect_sorted_tuples(
        inventory_df, "row_id", "inventory_value", "margin", "margin_percent"
    )
    assert financial_metrics == [
        (0, 80_000.0, 400.0, 33.33),
        (1, 80_000.0, -800.0, None),
    ]
    stock_metrics = collect_sorted_tuples(
        inventory_df, "row_id", "needs_reorder", "health_score", "turnover_category"
    )
    assert stock_metrics == [(0, False, 100, "High"), (1, True, 25, "Low")]
