"""Row-level validation: cross-field consistency rules and strict schema constraints."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import FEEDBACK, INVENTORY, Entity
from tallyhouse.functions.dates import iso_timestamp
from tallyhouse.functions.numbers import DECIMAL_PATTERN
from tallyhouse.operators.enrichment import is_lost, is_won, unrounded_margin_percent
from tallyhouse.operators.reshape import stack
from tallyhouse.sinks.records import write_split
from tallyhouse.sinks.runs import publishing
from tallyhouse.workspace import run_concurrently

log = logging.getLogger(__name__)

REVENUE_TOLERANCE = 0.005
LOW_STOCK_THRESHOLD = 50

# Strict schema constraints: string lengths, dates, DECIMAL(15,2) money and a DECIMAL(5,2) margin.
MAX_LENGTHS = {
    **dict.fromkeys(("name", "customer", "product", "location", "supplier"), 200),
    **dict.fromkeys(("region", "sales_rep", "sku", "category"), 100),
    **dict.fromkeys(("opportunity_id", "feedback_id", "item_id"), 50),
    **dict.fromkeys(("stage", "feedback_type", "source", "status"), 50),
}
DATE_FIELDS = ("created_date", "close_date", "submitted_date", "last_updated")
MONEY_FIELDS = ("amount", "actual_revenue", "unit_cost", "unit_price")
MONEY_OVERFLOW = 1e13
MARGIN_OVERFLOW = 999.995


def find_deal_rule_violations(deals: DataFrame) -> DataFrame:
    """Return one row per enriched deal and violated ``rule``. Nulls never violate a rule."""
    probability = F.col("probability")
    revenue = F.col("actual_revenue")
    rules = {
        "won_probability": is_won() & (probability != 100),
        "won_revenue": is_won()
        & (F.abs(revenue - F.col("amount")) > REVENUE_TOLERANCE),
        "lost_probability": is_lost() & (probability != 0),
        "unearned_revenue": ~is_won() & (revenue != 0),
        "probability_range": ~probability.between(0, 100),
        "close_before_created": F.col("close_date") < F.col("created_date"),
    }
    violations = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    return deals.withColumn("rule", F.explode(violations)).dropna(subset="rule")


def find_stock_status_mismatches(items: DataFrame) -> DataFrame:
    """Return stock records whose status differs from the ``expected_status`` for their quantity.

    ``On Order`` is always valid because it does not depend on the quantity.
    """
    quantity = F.col("quantity")
    status = F.col("status")
    expected = (
        F.when(quantity == 0, "Out of Stock")
        .when(quantity < LOW_STOCK_THRESHOLD, "Low Stock")
        .otherwise("In Stock")
    )
    is_valid = status.eqNullSafe(expected) | status.eqNullSafe("On Order")
    return items.filter(quantity.isNotNull() & ~is_valid).withColumn(
        "expected_status", expected
    )


def rejection_reason(entity: Entity) -> Column:
    """Return the first strict schema check that a raw record fails, or null if it is valid."""

    def get_fields(names) -> list[tuple[str, Column]]:
        return [(name, F.col(name)) for name in names if name in entity.fields]

    violations = {
        "missing_key": [F.col(entity.key).isNull()],
        "bad_date": [
            c.isNotNull() & iso_timestamp(c).isNull()
            for _, c in get_fields(DATE_FIELDS)
        ],
        "too_long": [
            F.length(c) > MAX_LENGTHS[name] for name, c in get_fields(MAX_LENGTHS)
        ],
        "bad_number": (
            [~F.col("response_days").rlike(DECIMAL_PATTERN)]
            if entity is FEEDBACK
            else []
        ),
        "overflow": [F.abs(c) >= MONEY_OVERFLOW for _, c in get_fields(MONEY_FIELDS)],
    }
    if entity is INVENTORY:
        violations["overflow"].append(
            F.abs(unrounded_margin_percent()) >= MARGIN_OVERFLOW
        )
    return F.coalesce(
        *[
            F.when(check, reason)
            for reason, checks in violations.items()
            for check in checks
        ]
    )


def split_rejects(records: Mapping[Entity, DataFrame], output_dir: str) -> DataFrame:
    """Write raw records to ``<entity>/outcome=accepted`` or, with a reason, ``outcome=refused``.

    Returns the rejected rows, read back from the output, with their ``entity`` and ``record_key``.
    """
    spark = next(iter(records.values())).sparkSession

    def validate_and_write(entity: Entity, run_dir: str) -> DataFrame:
        df = records[entity]
        outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("refused")
        validated = df.withColumn("reason", rejection_reason(entity)).withColumn(
            "outcome", outcome
        )
        written, row_counts = write_split(
            validated, f"{run_dir}/{entity.name}", "outcome", df.count()
        )
        log.info("Rows of %s: %s", entity.name, row_counts)
        return written.filter(F.col("outcome") == "refused").withColumns(
            {"entity": F.lit(entity.name), "record_key": F.col(entity.key)}
        )

    with publishing(spark, output_dir) as run_dir:
        return stack(
            run_concurrently(
                spark,
                [partial(validate_and_write, entity, run_dir) for entity in records],
            )
        )
