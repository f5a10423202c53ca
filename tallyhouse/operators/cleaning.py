"""Generic DataFrame cleaning: drop empty rows, deduplicate and impute missing values."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tallyhouse.functions.numbers import nan_to_null, total
from tallyhouse.functions.text import UNKNOWN, named
from tallyhouse.operators.quantiles import MEDIAN, exact_quantiles
from tallyhouse.operators.reshape import cells

log = logging.getLogger(__name__)


def numeric_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    return _columns_of_type(df, NumericType, subset)


def text_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    return _columns_of_type(df, StringType, subset)


def all_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are null."""
    return ~F.greatest(F.lit(False), *[named(name).isNotNull() for name in columns])


def all_present(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down."""
    return reduce(operator.and_, [named(name).isNotNull() for name in columns])


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = _columns_of_type(df, (DoubleType, FloatType))
    return df.withColumns({name: nan_to_null(named(name)) for name in float_cols})


def apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each ``column=value`` argument, skipping None values."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(named(name) == value)
    return df


def drop_empty_and_duplicate_rows(
    df: DataFrame, subset: Sequence[str], order_col: str
) -> DataFrame:
    """Drop rows where ``subset`` is all null, then deduplicate on ``subset``.

    Keeps the first row by ``order_col``, with its other columns, and adds ``copies``, the size of
    its duplicate group. Nulls compare equal. Duplicates are aggregated before the shuffle, so a
    heavily duplicated row costs nothing extra.
    """
    df = df.drop("copies").filter(~all_null(subset))
    other_cols = [name for name in df.columns if name not in (*subset, order_col)]
    deduped_df = df.groupBy(*map(named, subset)).agg(
        F.min(order_col).alias(order_col),
        *[F.min_by(named(name), order_col).alias(name) for name in other_cols],
        F.count("*").alias("copies"),
    )
    return deduped_df.select(*map(named, df.columns), "copies")


def log_dropped(df: DataFrame, deduped_df: DataFrame) -> None:
    """Log how many rows ``drop_empty_and_duplicate_rows`` removed.

    ``df`` is its input and ``deduped_df`` is its materialized output.
    """
    n_unique, n_nonempty = deduped_df.agg(F.count("*"), total("copies")).first()
    log.info(
        "Removed %d empty and %d repeated rows",
        df.count() - n_nonempty,
        n_nonempty - n_unique,
    )


def fill_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Impute numeric columns (as doubles) with their exact median, and strings with ``Unknown``.

    All-null numeric columns and columns of other types are not filled. The input is scanned
    several times, so it should be materialized first.
    """
    numeric_cols = numeric_columns(df, subset)
    text_cols = text_columns(df, subset)
    unpivoted_df = cells(df, [], numeric_cols, "double")
    # There is only one median per column, so collect them and inline them as literals.
    fill_values = dict(
        exact_quantiles(unpivoted_df, ["column_name"], "value", MEDIAN).collect()
    )
    fill_values.update(dict.fromkeys(text_cols, UNKNOWN))

    null_counts = df.agg(*[F.count_if(named(name).isNull()) for name in subset]).first()
    for name, count in zip(subset, null_counts):
        if count and fill_values.get(name) is not None:
            log.info(
                "Filling %d missing cells of %s with %s", count, name, fill_values[name]
            )

    cast_df = df.withColumns(
        {name: named(name).cast("double") for name in numeric_cols}
    )
    return cast_df.withColumns(
        {
            name: F.coalesce(named(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def _columns_of_type(
    df: DataFrame,
    data_types: type | tuple[type, ...],
    subset: Sequence[str] | None = None,
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types)
        and (subset is None or field.name in subset)
    ]
