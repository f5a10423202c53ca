"""Validate and cast exported records against their entity's schema without losing data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.functions import json_values as J
from tallyhouse.functions.dates import iso_timestamp
from tallyhouse.functions.numbers import DECIMAL_PATTERN

# String fields that must contain an ISO date or a number, respectively.
ISO_DATE_FIELDS = (
    "created_date",
    "close_date",
    "last_modified",
    "submitted_date",
    "last_updated",
)
NUMERIC_TEXT_FIELD = "response_days"


def to_typed_record(entity: Entity, fields: Column) -> Column:
    """Convert a map of JSON values to a struct of the declared fields plus any nonconforming data.

    Numeric and boolean values that do not match their type become null and are never rounded.
    Mismatched raw values are preserved in ``misfits`` and undeclared fields in ``extra_fields``;
    each is a JSON object, or null if empty. ``field_names`` lists the keys present in the record.
    """
    mismatched_fields = F.map_filter(
        fields, lambda name, value: _is_type_mismatch(entity, name, value)
    )
    extra_fields = F.map_filter(fields, lambda name, _: ~name.isin(*entity.fields))
    return F.struct(
        *[
            _cast_value(name, dtype, fields[name]).alias(name)
            for name, dtype in entity.fields.items()
        ],
        F.nullif(F.to_json(mismatched_fields), F.lit("{}")).alias("misfits"),
        F.nullif(F.to_json(extra_fields), F.lit("{}")).alias("extra_fields"),
        F.map_keys(fields).alias("field_names"),
    )


def _cast_value(name: str, dtype: str, value: Column) -> Column:
    if dtype != "string":
        return F.when(_matches_type(name, dtype, value), value.try_cast(dtype))
    return (
        J.as_text_without_exponent(value)
        if name == NUMERIC_TEXT_FIELD
        else J.as_text(value)
    )


def _is_type_mismatch(entity: Entity, name: Column, value: Column) -> Column:
    is_mismatch = F.when(F.is_variant_null(value), False)
    for field, dtype in entity.fields.items():
        is_mismatch = is_mismatch.when(
            name == field, ~_matches_type(field, dtype, value).eqNullSafe(True)
        )
    return is_mismatch.otherwise(False)


def _matches_type(name: str, dtype: str, value: Column) -> Column:
    """Return true if the value matches the field's declared type, otherwise false or null."""
    if name in ISO_DATE_FIELDS:
        return iso_timestamp(J.as_string(value)).isNotNull()
    if name == NUMERIC_TEXT_FIELD:
        return J.is_number(value) | J.as_string(value).rlike(DECIMAL_PATTERN)
    if dtype == "int":
        return J.is_number(value) & (value.try_cast("int") == value.try_cast("double"))
    if dtype == "double":
        return J.is_number(value)
    return F.schema_of_variant(value) == dtype.upper()
