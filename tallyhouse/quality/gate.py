"""Quality gate: validate scored batches against the quality limits before loading."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality.batches import score_batches, with_quality_score
from tallyhouse.quality.limits import QualityError, QualityLimits
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

# Fields that are exempt from the missing-value limit.
OPTIONAL_FIELDS = ("notes", "comment", "response_days")


def select_gate_metrics(
    scores: DataFrame, *keep_cols: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select the metrics of scored batches that are checked against the quality limits."""
    required = F.filter(
        "missing", lambda column: ~column["column_name"].isin(list(optional))
    )
    max_missing = F.zeroifnull(F.array_max(required["cells"])).alias("most_missing")
    return scores.select(
        *keep_cols,
        "total_rows",
        max_missing,
        "duplicate_pct",
        "outliers",
        "quality_score",
    )


def compute_batch_metrics(
    records: Mapping[Entity, DataFrame], max_batch_rows: int | None = None
) -> DataFrame:
    """Compute gate metrics for raw records per ``source_file`` and ``entity`` in one query plan.

    ``max_batch_rows`` is the row count of the largest batch, if known.
    """

    def with_batch_key(entity: Entity, df: DataFrame) -> DataFrame:
        batch_key = F.struct("source_file", F.lit(entity.name).alias("entity"))
        return df.select(batch_key.alias("batch"), *entity.fields)

    combined = stack(with_batch_key(*item) for item in records.items())
    hot_keys = (
        None
        if max_batch_rows is None
        else HotKeys(combined, "batch", at_most=max_batch_rows)
    )
    scores = score_batches(combined, "batch", combined.columns[1:], hot_keys)

    # The union pads each entity with the other entities' fields, which must not count as missing.
    entity_name = F.col("batch.entity")
    fields = F.coalesce(
        *[F.when(entity_name == e.name, F.lit(list(e.fields))) for e in records]
    )
    missing = F.filter(
        "missing", lambda column: F.array_contains(fields, column["column_name"])
    )
    rescored = with_quality_score(scores.withColumn("missing", missing))
    return select_gate_metrics(rescored, "batch.*", optional=OPTIONAL_FIELDS)


def with_breaches(metrics: DataFrame, limits: QualityLimits) -> DataFrame:
    """Add a ``breaches`` column listing the limits each batch violates, sorted by name."""
    names = [
        F.when(~passed, name)
        for name, passed in sorted(_build_pass_conditions(limits).items())
    ]
    return metrics.withColumn("breaches", F.array_compact(F.array(*names)))


def has_breach() -> Column:
    return F.size("breaches") > 0


def enforce_limits(results: DataFrame, batch_col: str, limits: QualityLimits) -> None:
    """Warn if any batch breaches a limit, or raise ``QualityError`` if ``fail_on_breach`` is set."""
    example = F.min(F.struct(batch_col, "breaches"))
    count, example = results.filter(has_breach()).agg(F.count("*"), example).first()
    if count:
        message = f"{count} batches breach a limit, such as {example[0]}: {', '.join(example[1])}"
        if limits.fail_on_breach:
            raise QualityError(message)
        log.warning("%s", message)


def get_blocked_files(results: DataFrame, limits: QualityLimits) -> DataFrame | None:
    """Log breaches and return each ``source_file`` to block, or None if ``fail_on_breach`` is off."""
    enforce_limits(results, "source_file", replace(limits, fail_on_breach=False))
    blocked_files = results.filter(has_breach()).select("source_file").distinct()
    return blocked_files if limits.fail_on_breach else None


def apply_gate(scores: DataFrame, batch_col: str, limits: QualityLimits) -> DataFrame:
    """Check ``score_batches`` output against each limit. Breaches warn or raise, as configured."""
    results = materialize(with_breaches(select_gate_metrics(scores, batch_col), limits))
    enforce_limits(results, batch_col, limits)
    return results.select(
        batch_col,
        *[
            passed.alias(f"{name}_ok")
            for name, passed in _build_pass_conditions(limits).items()
        ],
        F.when(has_breach(), "warn").otherwise("pass").alias("verdict"),
    )


def _build_pass_conditions(limits: QualityLimits) -> dict[str, Column]:
    return {
        "missing": F.col("most_missing") * 100
        <= F.col("total_rows") * limits.max_missing_pct,
        "duplicates": F.col("duplicate_pct") <= limits.max_duplicate_pct,
        "outliers": F.col("outliers") <= limits.max_outliers,
        "score": F.col("quality_score") >= limits.min_score,
    }
