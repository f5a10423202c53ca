"""Route batches to output partitions by quality score."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality.batches import score_batches
from tallyhouse.sinks.records import write_json, write_split
from tallyhouse.sinks.runs import publishing
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

GOOD_ROUTE_THRESHOLD = 95
CLEAN_ROUTE_THRESHOLD = 80


def route_batches(
    df: DataFrame, batch_col: str, fields: Sequence[str], output_dir: str
) -> DataFrame:
    """Write each row to ``rows/route=good``, ``clean`` or ``alert`` and return each batch's route.

    Batches routed to ``alert`` also get a JSON record under ``alerts``. The run is published only
    if the row counts of the three routes add up to the input row count.
    """
    score = F.col("quality_score")
    route = (
        F.when(score > GOOD_ROUTE_THRESHOLD, "good")
        .when(score > CLEAN_ROUTE_THRESHOLD, "clean")
        .otherwise("alert")
    )
    routes = materialize(
        score_batches(df, batch_col, fields).select(
            batch_col,
            F.col("total_rows").alias("records"),
            score,
            route.alias("route"),
            "deductions",
        )
    )
    (expected_rows,) = routes.agg(total("records")).first()
    with publishing(df.sparkSession, output_dir) as run_dir:
        routed = HotKeys(routes, batch_col, weight="records").join(
            df, routes.select(batch_col, "route")
        )
        _, row_counts = write_split(routed, f"{run_dir}/rows", "route", expected_rows)
        log.info("Rows per route: %s", row_counts)
        write_json(routes.filter(F.col("route") == "alert"), f"{run_dir}/alerts")
    return routes.drop("deductions")
