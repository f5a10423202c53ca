"""Clean raw records and derive business columns. All transformations are narrow (no shuffle)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, FEEDBACK, LOST, INVENTORY, WON, Entity
from tallyhouse.functions.dates import elapsed_days, iso_timestamp, format_month
from tallyhouse.functions.numbers import percent, plain_decimal
from tallyhouse.functions.text import UNKNOWN, trimmed
from tallyhouse.operators.cleaning import all_null

# Exclusive upper bound on the amount for each deal size; anything larger is "Enterprise".
DEAL_SIZE_THRESHOLDS = {"Small": 50_000, "Medium": 100_000, "Large": 250_000}
HIGH_VALUE_THRESHOLD = 100_000

FAST_RESPONSE_DAYS = 2

# Inventory health score by status; any other status scores 0.
HEALTH_SCORES = {"In Stock": 100, "Low Stock": 50, "On Order": 25}
HIGH_TURNOVER_FACTOR = 3


def enrich(entity: Entity, records: DataFrame) -> DataFrame:
    """Filter to loadable records, clean them and add derived columns. Other columns pass through."""
    conformed_df = add_missing_fields(entity, records)
    return add_derived_columns(
        entity, conformed_df.filter(is_loadable(entity, conformed_df))
    )


def add_derived_columns(entity: Entity, records: DataFrame) -> DataFrame:
    """Clean records and add derived columns without filtering any rows."""
    return {
        OPPORTUNITIES: _enrich_deals,
        FEEDBACK: _enrich_feedback,
        INVENTORY: _enrich_stock,
    }[entity](records)


def is_loadable(entity: Entity, records: DataFrame | None = None) -> Column:
    """Return a predicate that rejects all-null raw deals but keeps all feedback and inventory.

    If ``records`` come from export documents, a value that did not match its field's type
    (see the ``misfits`` column) also counts as non-null.
    """
    misfit_cols = (
        ["misfits"] if records is not None and "misfits" in records.columns else []
    )
    return (
        ~all_null([*entity.fields, *misfit_cols])
        if entity is OPPORTUNITIES
        else F.lit(True)
    )


def add_missing_fields(entity: Entity, records: DataFrame) -> DataFrame:
    """Add entity fields missing from the input as typed null columns."""
    missing_fields = {
        name: data_type
        for name, data_type in entity.fields.items()
        if name not in records.columns
    }
    return records.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in missing_fields.items()
        }
    )


def is_won() -> Column:
    return F.col("stage") == WON


def is_lost() -> Column:
    return F.col("stage") == LOST


def is_closed() -> Column:
    return F.col("stage").isin(WON, LOST)


def deal_outcome() -> Column:
    """Return true for won deals, false for lost deals and null for open deals."""
    return F.when(is_closed(), is_won())


def unrounded_margin_percent() -> Column:
    return percent(F.col("unit_price") - F.col("unit_cost"), F.col("unit_price"))


def _enrich_deals(records: DataFrame) -> DataFrame:
    date_cols = ("created_date", "close_date", "last_modified")
    cleaned_df = records.withColumns(
        {
            **{name: iso_timestamp(F.col(name)) for name in date_cols},
            "customer": trimmed("customer"),
            "product": trimmed("product"),
            "notes": _trim_or_empty("notes"),
        }
    )
    amount = F.col("amount")
    created_date = F.col("created_date")
    deal_size = F.when(amount.isNull(), UNKNOWN)
    for label, threshold in DEAL_SIZE_THRESHOLDS.items():
        deal_size = deal_size.when(amount < threshold, label)
    return cleaned_df.withColumns(
        {
            "days_to_close": elapsed_days(created_date, F.col("close_date")),
            "weighted_amount": amount * F.col("probability") / 100,
            "created_month": format_month(created_date),
            "created_year": F.year(created_date),
            "created_month_name": F.date_format(created_date.cast("date"), "MMMM"),
            "deal_size": deal_size.otherwise("Enterprise"),
            "high_value": _null_to_false(amount > HIGH_VALUE_THRESHOLD),
        }
    )


def _enrich_feedback(records: DataFrame) -> DataFrame:
    cleaned_df = records.withColumns(
        {
            "submitted_date": iso_timestamp(F.col("submitted_date")),
            "response_days": plain_decimal(F.col("response_days")),
            "comment": _trim_or_empty("comment"),
            # Evaluated before trimming, so a whitespace-only comment still counts.
            "has_comment": _null_to_false(F.col("comment") != ""),
        }
    )
    rating = F.col("rating")
    return cleaned_df.withColumns(
        {
            "sentiment": F.when(rating <= 2, "Negative")
            .when(rating == 3, "Neutral")
            .when(rating >= 4, "Positive")
            .otherwise(UNKNOWN),
            "responded_within_2days": _null_to_false(
                F.col("response_days") <= FAST_RESPONSE_DAYS
            ),
            "submitted_month": format_month(F.col("submitted_date")),
        }
    )


def _enrich_stock(records: DataFrame) -> DataFrame:
    quantity = F.col("quantity")
    cost = F.col("unit_cost")
    price = F.col("unit_price")
    # Placeholder reorder points such as 999999999 overflow a 32-bit integer when multiplied.
    reorder_point = F.col("reorder_point").cast("bigint")
    health_score_exprs = [
        F.when(F.col("status") == status, score)
        for status, score in HEALTH_SCORES.items()
    ]
    return records.withColumns(
        {
            "last_updated": iso_timestamp(F.col("last_updated")),
            "inventory_value": quantity * cost,
            "potential_revenue": quantity * price,
            "margin": price - cost,
            "margin_percent": F.bround(unrounded_margin_percent(), 2),
            "needs_reorder": _null_to_false(quantity <= reorder_point),
            "health_score": F.coalesce(*health_score_exprs, F.lit(0)),
            "turnover_category": F.when(
                quantity > HIGH_TURNOVER_FACTOR * reorder_point, "High"
            )
            .when(quantity > reorder_point, "Medium")
            .otherwise("Low"),
        }
    )


def _trim_or_empty(col_name: str) -> Column:
    return F.coalesce(trimmed(col_name), F.lit(""))


def _null_to_false(condition: Column) -> Column:
    """Treat a condition that evaluates to null as false."""
    return F.coalesce(condition, F.lit(False))
