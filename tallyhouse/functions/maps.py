"""Map column helpers for records whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def last_wins(entries: Column) -> Column:
    """Build a map from ``(key, value)`` entries, keeping the last value for duplicate keys.

    ``entries`` is evaluated repeatedly, so pass a column rather than an expensive expression.
    """
    has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
    return F.map_from_entries(
        F.when(has_duplicates, _deduplicate_entries(entries)).otherwise(entries)
    )


def distinct_keys(maps: Column) -> Column:
    """Return the distinct keys in an array of maps, in order of first appearance."""
    return F.array_distinct(F.flatten(F.transform(maps, F.map_keys)))


def _deduplicate_entries(entries: Column) -> Column:
    """Keep the last entry per key, preserving order. Sorting avoids pairwise comparisons."""

    def keep_last_per_key(by_key: Column) -> Column:
        return F.filter(
            by_key, lambda x, i: ~x["key"].eqNullSafe(F.get(by_key, i + 1)["key"])
        )

    by_key = F.sort_array(F.transform(entries["key"], entry))
    # Bind the sorted array to a lambda argument so it is evaluated once rather than per element.
    positions = F.transform(F.array(by_key), keep_last_per_key)[0]["value"]
    return F.transform(
        F.sort_array(positions), lambda position: F.get(entries, position)
    )
