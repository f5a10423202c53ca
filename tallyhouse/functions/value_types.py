"""Type inference for string values and columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_timestamp
from tallyhouse.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

VALUE_TYPES = ("boolean", "date", "float", "integer", "null", "string")


def classify_value(text: Column) -> Column:
    """Classify a string value as one of ``VALUE_TYPES``."""
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(text.rlike(DECIMAL_PATTERN), "float")
        .when(text.rlike(r"\A(?i:true|false)\z"), "boolean")
        .when(iso_timestamp(text).isNotNull(), "date")
        .otherwise("string")
    )


def collect_value_types(value_types: Column) -> Column:
    """Aggregate: return the distinct value types, sorted by name. Cheaper than ``collect_set``."""
    observed_types = [
        F.when(F.bool_or(value_types == name), name) for name in VALUE_TYPES
    ]
    return F.array_compact(F.array(*observed_types))


def infer_type(value_types: Column) -> Column:
    """Infer the common type, ignoring nulls. Integers mixed with floats widen to ``float``."""
    non_null_types = F.sort_array(F.array_remove(value_types, "null"))
    return (
        F.when(
            F.size(non_null_types) <= 1,
            F.coalesce(F.get(non_null_types, 0), F.lit("null")),
        )
        .when(non_null_types == F.lit(["float", "integer"]), "float")
        .otherwise("string")
    )


def has_mixed_types(value_types: Column) -> Column:
    """Check whether a column has more than two value types, counting null as a type."""
    return F.size(value_types) > 2
