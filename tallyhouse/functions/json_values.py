"""Typed accessors for parsed JSON (Spark variants) that return null on a type mismatch."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips over strings and punctuation from the end of the last match to the next number.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def get_path(value: Column, path: str) -> Column:
    """Return the value at a dotted path. A missing key gives SQL null; a JSON null does not."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def as_object(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    return _cast_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    return _cast_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    return _cast_if_type(value, "BOOLEAN")


def as_count(value: Column) -> Column:
    """Parse an integer or a digit string, since APIs send numbers over 32 bits as strings."""
    text = as_string(value)
    return F.when(text.rlike(r"\A\d+\z"), text.try_cast("bigint")).otherwise(
        as_integer(value)
    )


def as_text(value: Column) -> Column:
    """Return strings unchanged and serialize other non-null values as JSON."""
    return value.try_cast("string")


def as_text_without_exponent(value: Column) -> Column:
    """Like ``as_text``, but format numbers such as ``1e-05`` without scientific notation."""
    digits = F.call_function(
        "format_number", _cast_if_type(value, "DOUBLE"), F.lit("0." + "#" * 30)
    )
    return F.coalesce(digits, as_text(value))


def is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike(r"\A(BIGINT|DOUBLE|DECIMAL)")


def is_nested(value: Column) -> Column:
    return as_object(value).isNotNull() | as_array(value).isNotNull()


def with_numbers_quoted(json_text: Column) -> Column:
    """Quote every number in valid JSON so that parsing preserves formatting such as ``1.50``."""
    return F.regexp_replace(json_text, _NEXT_NUMBER, '$1"$2"')


def elements_with_json(elements: Column, array_json: Column) -> Column:
    """Pair each parsed element of an array with its JSON text, as ``struct<value, json>``.

    The text comes from the source, because serializing a variant sorts keys and turns 2.0 into 2.
    """

    def pair_with_json(value: Column, text: Column) -> Column:
        is_object = text.startswith("{") & as_object(value).isNotNull()
        json = F.when(is_object, text).otherwise(F.to_json(value))
        return F.struct(value.alias("value"), json.alias("json"))

    return F.zip_with(
        elements, F.from_json(array_json, "array<string>"), pair_with_json
    )


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))
