"""Deduplicate saved REST responses, extract their records and summarise failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_values as J
from tallyhouse.operators.documents import with_parsed_json
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.reshape import explode_with_position
from tallyhouse.operators.skew import HotKeys

SUCCESS_CODES = (200, 201, 202)

# The keys that may hold a page's records, in order of precedence.
ENVELOPE_KEYS = ("results", "data", "items")

# JSON values of ``next`` that services use to mark the last page.
EMPTY_LINK_VALUES = ("null", "false", "0", '""', "{}", "[]")

ERROR_CLASSES = {
    401: "authentication",
    403: "forbidden",
    404: "not_found",
    429: "rate_limit",
}


def get_first_successful_responses(responses: DataFrame, request_key: str) -> DataFrame:
    """Return the first successful response to each request of a fetch, ignoring other attempts.

    ``request_key`` is the column that identifies a request, ``page`` or ``url``. Adds ``records``
    (the parsed array or null), ``record_count``, and ``next_url`` if the body links to a next page.
    """
    first_successes = first_per_group(
        responses.filter(_is_success()), ["fetch_id", request_key], ["response_id"]
    )
    document = F.col("document")
    payload = F.coalesce(
        *[J.get_path(document, key) for key in ENVELOPE_KEYS], document
    )
    next_link = J.get_path(document, "next")
    page_columns = {
        "records": J.as_array(payload),
        "next_url": F.when(
            ~F.to_json(next_link).isin(*EMPTY_LINK_VALUES), J.as_text(next_link)
        ),
    }
    return (
        with_parsed_json(first_successes, F.col("body"), "response_id")
        .withColumns(page_columns)
        .withColumn(
            "record_count", F.coalesce(F.array_size("records"), F.lit(0)).cast("bigint")
        )
        .drop("document")
    )


def explode_page_records(pages: DataFrame, position_column: str) -> DataFrame:
    """Explode pages into records, numbered within each fetch from the ``records_before`` offset."""
    raw_envelope = F.from_json(
        "body", ", ".join(f"{key} string" for key in ENVELOPE_KEYS)
    )
    records_json = F.coalesce(*[F.col("texts")[key] for key in ENVELOPE_KEYS], "body")
    records = explode_with_position(
        pages.withColumn("texts", raw_envelope),
        ["fetch_id", "endpoint", position_column, "records_before"],
        J.elements_with_json(F.col("records"), records_json),
        "record_no",
        "record",
    )
    return records.select(
        "fetch_id",
        (F.col("records_before") + F.col("record_no")).alias("record_no"),
        "endpoint",
        position_column,
        J.as_integer(J.get_path(F.col("record.value"), "id")).alias("record_id"),
        F.col("record.json").alias("record"),
    )


def filter_records(
    responses: DataFrame,
    user_id: int | None = None,
    post_id: int | None = None,
    completed: bool | None = None,
) -> DataFrame:
    """Filter posts by user, comments by post and todos by completion; None disables a filter."""
    filters = {
        "posts": ("user_id", user_id),
        "comments": ("post_id", post_id),
        "todos": ("completed", completed),
    }
    pages = get_first_successful_responses(responses, "url").filter(
        F.col("endpoint").isin(*filters)
    )
    record = F.col("record")
    fields = {
        "record_id": J.as_integer(J.get_path(record, "id")),
        "user_id": J.as_integer(J.get_path(record, "userId")),
        "post_id": J.as_integer(J.get_path(record, "postId")),
        "title": J.as_string(J.get_path(record, "title")),
        "completed": J.as_boolean(J.get_path(record, "completed")),
    }
    records = (
        explode_with_position(
            pages, ["response_id", "endpoint"], "records", "record_no", "record"
        )
        .withColumns(fields)
        .select("response_id", "record_no", "endpoint", *fields)
    )
    for endpoint, (column, value) in filters.items():
        if value is not None:
            records = records.filter(
                (F.col("endpoint") != endpoint) | (F.col(column) == value)
            )
    return records


def summarize_errors(responses: DataFrame) -> DataFrame:
    """Count failures by endpoint, error class and message, and how many recovered on retry."""
    request_keys = ["fetch_id", "url"]
    status = F.col("status_code")
    document = F.col("document")
    error_class = F.when(status.isNull(), "no_response").when(
        status.between(500, 599), "server"
    )
    for code, label in ERROR_CLASSES.items():
        error_class = error_class.when(status == code, label)
    message = F.coalesce(
        J.as_string(J.get_path(document, "message")),
        J.as_string(J.get_path(document, "error")),
        F.when(document.isNull() & (F.col("body") != ""), F.col("body")),
        F.concat(F.lit("API Error "), status.cast("string")),
    )
    failures = responses.filter(~_is_success() | status.isNull())
    failures = (
        with_parsed_json(failures, F.col("body"), "response_id")
        .select(
            "response_id",
            *request_keys,
            "endpoint",
            error_class.otherwise("other").alias("error_class"),
            message.alias("message"),
        )
        .distinct()
    )
    successes = (
        responses.filter(_is_success())
        .groupBy(*request_keys)
        .agg(F.max("response_id").alias("last_success"))
    )
    return (
        HotKeys(responses, *request_keys)
        .join(failures, successes, "left")
        .groupBy("endpoint", "error_class", "message")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("fetch_id").alias("fetches"),
            F.count_if(F.col("last_success") > F.col("response_id")).alias("recovered"),
        )
    )


def _is_success() -> Column:
    return F.col("status_code").isin(*SUCCESS_CODES)
