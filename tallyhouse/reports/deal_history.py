"""Deal history reports. Each takes all exported versions of the deals, after enrichment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import total
from tallyhouse.operators.cleaning import all_present
from tallyhouse.operators.enrichment import is_closed
from tallyhouse.operators.ordered import WindowScanner, previous_row, scan_repeatedly
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.landing import VERSION_ORDER

_DEAL_KEY = "opportunity_id"


def stage_transitions(versions: DataFrame) -> DataFrame:
    """Count transitions between stages and compute the average days spent in the previous stage.

    Consecutive versions with the same stage form one period, starting at the first export date.
    """
    history = versions.select(_DEAL_KEY, "stage", *VERSION_ORDER).filter(
        all_present(_DEAL_KEY, "stage")
    )
    transitions = scan_repeatedly(
        history, VERSION_ORDER, _find_stage_changes, HotKeys(history, _DEAL_KEY)
    )
    return transitions.groupBy(
        F.col("previous.stage").alias("from_stage"), F.col("stage").alias("to_stage")
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct(_DEAL_KEY).alias("deals"),
        F.avg(F.datediff("export_date", "previous.export_date")).alias(
            "avg_days_in_stage"
        ),
    )


def month_end_open_deals(versions: DataFrame) -> DataFrame:
    """Return the count and value of open deals per region as of each month end.

    A deal's monthly snapshot is valid until its next one. Snapshots with the same validity interval
    are pre-aggregated, so intervals rather than individual deals are exploded into months.
    """
    history = versions.filter(all_present(_DEAL_KEY)).withColumn(
        "month", month_start(F.col("export_date"))
    )
    latest_month = history.agg(F.max("month")).scalar()

    # Keeping at most one row per deal and month bounds the window partition size.
    snapshots = first_per_group(
        history, [_DEAL_KEY, "month"], [F.desc(name) for name in VERSION_ORDER]
    )
    next_snapshot_month = F.lead("month").over(
        Window.partitionBy(_DEAL_KEY).orderBy("month")
    )
    intervals = (
        snapshots.withColumn("last_month", F.add_months(next_snapshot_month, -1))
        .filter(~is_closed())
        .groupBy("region", "month", "last_month")
        .agg(
            F.count("*").alias("open_deals"),
            F.sum("amount").alias("open_amount"),
            F.sum("weighted_amount").alias("weighted_amount"),
        )
        .withColumn("last_month", F.coalesce("last_month", latest_month))
    )
    covered_months = F.sequence("month", "last_month", F.expr("interval 1 month"))
    metric_cols = ("open_deals", "open_amount", "weighted_amount")
    return (
        intervals.withColumn("covered", F.explode(covered_months))
        .groupBy(F.last_day("covered").alias("month_end"), "region")
        .agg(*[total(name).alias(name) for name in metric_cols])
    )


def _find_stage_changes(versions: DataFrame, scan: WindowScanner) -> DataFrame:
    """Return versions where the stage changed, with the ``previous`` stage and its start date."""
    lag_spec = {"previous": previous_row("stage", "export_date")}
    stage_starts = scan(versions, lag_spec).filter(
        ~F.col("stage").eqNullSafe(F.col("previous.stage"))
    )
    return scan(stage_starts.drop("previous"), lag_spec).filter(
        F.col("previous").isNotNull()
    )
