"""Strictly parse a JSON string column, evaluating each value only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import with_column_evaluated_once

_END_SENTINEL = "end of the parsed text"
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'


def with_parsed_json(df: DataFrame, json_text: Column, id_col: str) -> DataFrame:
    """Parse the text into a ``document`` variant column, null unless it is exactly one JSON value.

    Spark stops reading after the first value, so ``404 Not Found`` would parse as a number. To
    reject trailing content, the text is wrapped in an array where a sentinel must directly follow.

    Valid JSON that exceeds the parser's size limits must not be treated as malformed, so it fails
    the job with an error that includes the row's ``id_col`` value.

    JSON allows duplicate object keys; the last value is kept. Spark accepts them only under a
    session config that it reads at execution time, so the config is enabled here and not restored.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.concat(F.lit("["), json_text, F.lit(f',"{_END_SENTINEL}"]'))
    error_msg = F.format_string(
        f"The JSON of {id_col} %s is valid, but too large to parse", id_col
    )
    parsed = F.coalesce(
        F.try_parse_json(wrapped),
        F.when(_is_valid_json_pair(wrapped), F.raise_error(error_msg)),
    )
    is_fully_parsed = F.try_variant_get("_array", "$[1]", "string") == _END_SENTINEL
    document = F.when(is_fully_parsed, F.try_variant_get("_array", "$[0]", "variant"))
    return with_column_evaluated_once(df, "_array", parsed).select(
        *df.columns, document.alias("document")
    )


def _is_valid_json_pair(json_text: Column) -> Column:
    """Check whether text of any size is a valid two-element JSON array.

    String literals are validated and replaced with empty strings before parsing.
    """
    stripped_json = F.regexp_replace(json_text, _JSON_STRING_PATTERN, '""')
    has_malformed_string = F.replace(stripped_json, F.lit('""')).rlike("[\"']")
    return (F.json_array_length(stripped_json) == 2) & ~has_malformed_string
