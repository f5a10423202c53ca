"""Tables to profile, and helpers that aggregate all of their columns in a single scan."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import named
from tallyhouse.operators.cleaning import numeric_columns, text_columns
from tallyhouse.operators.reshape import cells, stack

COLUMN_KEYS = ["entity", "column_name"]


@dataclass(frozen=True)
class Subject:
    """A table to profile.

    Attributes:
        entity: The table name used in the results.
        rows: The table data, with NaN already converted to null.
        fields: The columns to profile.
        key: The column expected to uniquely identify a record, if any.
    """

    entity: str
    rows: DataFrame
    fields: Sequence[str]
    key: str | None = None

    def numbers(self) -> "Subject":
        """Return a subject that profiles only the numeric fields, cast to double."""
        fields = numeric_columns(self.rows, self.fields)
        cast_df = self.rows.withColumns(
            {name: named(name).cast("double") for name in fields}
        )
        return Subject(self.entity, cast_df, fields)

    def texts(self) -> "Subject":
        """Return a subject that profiles only the text fields."""
        return Subject(self.entity, self.rows, text_columns(self.rows, self.fields))


def aggregate_per_column(
    subjects: Sequence[Subject], agg_fn: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """Return one row per table and field with the aggregates built by ``agg_fn``."""
    return _aggregate_targets(subjects, lambda _, field: agg_fn(named(field)))


def extend_profile(
    subjects: Sequence[Subject],
    profile: DataFrame,
    agg_fn: Callable[[Column, Mapping[str, Column]], Sequence[Column]],
) -> DataFrame:
    """Run a second scan to add aggregates that depend on each field's statistics in ``profile``.

    A profile has only one row per field, so its statistics are inlined as literals to avoid a join.
    """
    stats_by_field = collect_profile_literals(profile)

    def build_aggregates(entity: str, field: str) -> list[Column]:
        stats = stats_by_field[entity, field]
        stat_cols = [stat.alias(name) for name, stat in stats.items()]
        return [*stat_cols, *agg_fn(named(field), stats)]

    return _aggregate_targets(subjects, build_aggregates)


def collect_profile_literals(
    profile: DataFrame,
) -> dict[tuple[str, str], dict[str, Column]]:
    """Collect a profile's statistics as literal columns, keyed by table and field."""
    dtypes = profile.drop(*COLUMN_KEYS).dtypes
    return {
        (row.entity, row.column_name): {
            name: F.lit(row[name]).cast(dtype) for name, dtype in dtypes
        }
        for row in profile.collect()
    }


def unpivot_targets(
    subjects: Sequence[Subject], value_type: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the fields of all tables to long format, for metrics that need a shuffle by value."""
    return stack(
        cells(
            subject.rows,
            [F.lit(subject.entity).alias("entity"), *keep_cols],
            subject.fields,
            value_type,
        )
        for subject in subjects
    )


def _aggregate_targets(
    subjects: Sequence[Subject], agg_fn: Callable[[str, str], Sequence[Column]]
) -> DataFrame:
    def aggregate_subject(subject: Subject) -> DataFrame:
        field_structs = [
            F.struct(F.lit(field).alias("column_name"), *agg_fn(subject.entity, field))
            for field in subject.fields
        ]
        aggregated = subject.rows.agg(F.array(*field_structs).alias("fields"))
        return aggregated.select(
            F.lit(subject.entity).alias("entity"), F.inline("fields")
        )

    return stack(aggregate_subject(subject) for subject in subjects if subject.fields)
