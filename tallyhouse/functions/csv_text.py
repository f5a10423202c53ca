"""Column expressions for parsing and formatting CSV files with differing headers.

Spark's CSV reader applies one schema to all files, does not expose each record's field count, and
cannot distinguish empty fields from missing ones. These functions avoid all three limitations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An opening quote is only recognized at the start of a field; a truncated file may not close it.
_QUOTED = r'(?:"(?:[^"]++|"")*+"?)?+'
_FIELD_IN_LINE = rf",({_QUOTED}[^,]*+)"
_FIELD_IN_FILE = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)\r?(?:\n|\z)"
_INSIDE_AND_AFTER_QUOTES = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'


def split_records(csv_text: Column) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    return F.array_remove(F.regexp_extract_all(csv_text, F.lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_IN_LINE), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote_field)).otherwise(
        F.split(record, ",")
    )


def join_fields(fields: Column) -> Column:
    """Format a string array as a CSV record. Null becomes an empty field; ``''`` becomes ``""``."""
    record = F.array_join(F.transform(fields, _quote_field), ",", null_replacement="")
    # Readers skip empty lines, so write a record with a single null as a quoted empty string.
    return F.when(record == "", '""').otherwise(record)


def _unquote_field(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, _INSIDE_AND_AFTER_QUOTES, group) for group in (1, 2)
    )
    unescaped = F.replace(quoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _quote_field(field: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(field, quote, F.lit('""')), quote)
    return F.when(field.rlike(r'[,"\r\n]|\A\z'), quoted).otherwise(field)
