"""Parse stored team site API responses: list and file catalogs, list items and search hits."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_values as J
from tallyhouse.functions.dates import parse_utc_timestamp
from tallyhouse.functions.maps import distinct_keys, entry, last_wins
from tallyhouse.operators.documents import with_parsed_json
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.reshape import (
    explode_with_position,
    with_column_evaluated_once,
)
from tallyhouse.sinks.records import folder_name, write_csv_documents, write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

RESULTS_PATH = "d.results"
SEARCH_ROWS_PATH = "d.query.PrimaryQueryResult.RelevantResults.Table.Rows"
METADATA_PREFIX = "__"


def get_latest_results(payloads: DataFrame, kind: str) -> DataFrame:
    """Return the latest valid payload per site and target, with its ``results`` array."""
    return _get_latest_payloads(_parse_payloads(payloads, kind)).withColumn(
        "results", _get_results_array()
    )


def explode_latest_results(
    payloads: DataFrame, kind: str, position_col: str
) -> DataFrame:
    """Explode ``get_latest_results`` into one row per ``element``, with its position."""
    keep_cols = ["payload_id", "site_url", "target"]
    return explode_with_position(
        get_latest_results(payloads, kind),
        keep_cols,
        "results",
        position_col,
        "element",
    )


def build_list_catalog(payloads: DataFrame) -> DataFrame:
    """Return the lists of all sites, with item count, creation time and URL."""
    title = _text("Title")
    url = F.concat(
        _text("ParentWebUrl"), F.lit("/Lists/"), F.replace(title, F.lit(" "))
    )
    return explode_latest_results(payloads, "lists", "list_no").select(
        "payload_id",
        "list_no",
        "site_url",
        _text("Id").alias("list_id"),
        title.alias("title"),
        J.as_count(_get_field("ItemCount")).alias("item_count"),
        parse_utc_timestamp(_text("Created")).alias("created"),
        url.alias("url"),
    )


def file_catalog(payloads: DataFrame) -> DataFrame:
    """Return the files in all document libraries, with size, URL and modification time."""
    return explode_latest_results(payloads, "files", "file_no").select(
        "site_url",
        F.col("target").alias("library"),
        "file_no",
        _text("Name").alias("name"),
        J.as_count(_get_field("Length")).alias("size"),
        _text("ServerRelativeUrl").alias("url"),
        parse_utc_timestamp(_text("TimeLastModified")).alias("modified"),
    )


def extract_search_fields(payloads: DataFrame) -> DataFrame:
    """Return one row per search hit and field, keeping the last value for duplicate keys."""
    hits = explode_with_position(
        _parse_payloads(payloads, "search"),
        ["payload_id", "site_url", F.col("target").alias("search_text")],
        J.as_array(J.get_path(F.col("document"), SEARCH_ROWS_PATH)),
        "hit_no",
        "element",
    )
    cells = F.transform(
        J.as_array(_get_field("Cells")),
        lambda cell: entry(
            J.as_text(J.get_path(cell, "Key")), J.as_text(J.get_path(cell, "Value"))
        ),
    )
    hit_cells = with_column_evaluated_once(
        hits, "cells", F.filter(cells, lambda cell: cell["key"].isNotNull())
    )
    fields = hit_cells.select(
        "*", F.explode(last_wins(F.col("cells"))).alias("field", "value")
    )
    return fields.select(
        "payload_id", "hit_no", "field", "site_url", "search_text", "value"
    )


def export_lists(payloads: DataFrame, output_dir: str) -> DataFrame:
    """Write each list's latest items to a CSV file and return the exported cells.

    ``index`` maps lists to their directories under ``lists``. Empty lists are skipped with a
    warning, and invalid payloads are reported under ``unreadable_payloads``.
    """
    parsed = _parse_payloads(payloads, "items")
    lists = materialize(_extract_list_contents(_get_latest_payloads(parsed)))
    has_content = F.size("fields") > 0
    if empty_count := lists.filter(~has_content).count():
        log.warning("Not exporting %d lists without items", empty_count)

    reason = F.when(F.col("document").isNull(), "not valid JSON").otherwise(
        "no results array"
    )
    invalid_payloads = parsed.filter(_get_results_array().isNull()).select(
        "payload_id", "site_url", "target", reason.alias("reason")
    )
    index = lists.select(
        "site_url",
        "list_title",
        F.size("records").alias("items"),
        F.when(has_content, F.col("name")).alias("name"),
    )
    with publishing(payloads.sparkSession, output_dir) as run_dir:
        write_csv_documents(lists.filter(has_content), f"{run_dir}/lists")
        write_json(index, f"{run_dir}/index")
        write_json(invalid_payloads, f"{run_dir}/unreadable_payloads")

    keep_cols = ["site_url", "list_title", "fields"]
    items = explode_with_position(lists, keep_cols, "records", "item_no", "item")
    cells = items.withColumn("field", F.explode("fields"))
    value = F.try_element_at("item", "field").alias("value")
    return cells.select("site_url", "list_title", "item_no", "field", value)


def _extract_list_contents(payloads: DataFrame) -> DataFrame:
    """Parse each list's items into string maps without API metadata and collect its ``fields``."""

    def parse_fields(item: Column) -> Column:
        def parse_entries(text: Column) -> Column:
            return F.map_entries(F.from_json(text, "map<string, string>"))

        # Quoting preserves number formatting, but numbers in nested values must stay numeric.
        def select_entry(plain: Column, quoted: Column) -> Column:
            return F.when(plain["value"].rlike(r"\A[{\[]"), plain).otherwise(quoted)

        return F.zip_with(
            parse_entries(item["plain"]), parse_entries(item["quoted"]), select_entry
        )

    def parse_items(body: Column) -> Column:
        return F.from_json(body, "d struct<results: array<string>>")["d"]["results"]

    def drop_metadata(fields: Column) -> Column:
        item = F.map_filter(
            last_wins(fields), lambda key, _: ~key.startswith(METADATA_PREFIX)
        )
        return F.coalesce(item, F.create_map())

    body = F.col("body")
    raw_items = F.arrays_zip(
        parse_items(body).alias("plain"),
        parse_items(J.with_numbers_quoted(body)).alias("quoted"),
    )
    lists = with_column_evaluated_once(
        payloads, "entries", F.transform(raw_items, parse_fields)
    )
    lists = with_column_evaluated_once(
        lists, "records", F.transform("entries", drop_metadata)
    )
    return lists.select(
        "site_url",
        F.col("target").alias("list_title"),
        folder_name(F.col("target"), F.col("site_url")).alias("name"),
        distinct_keys(F.col("records")).alias("fields"),
        "records",
    )


def _parse_payloads(payloads: DataFrame, kind: str) -> DataFrame:
    return with_parsed_json(
        payloads.filter(F.col("kind") == kind), F.col("body"), "payload_id"
    )


def _get_latest_payloads(parsed: DataFrame) -> DataFrame:
    newest_first = [F.desc("fetched_at"), F.desc("payload_id")]
    valid_payloads = parsed.filter(_get_results_array().isNotNull())
    return first_per_group(valid_payloads, ["site_url", "target"], newest_first)


def _get_results_array() -> Column:
    return J.as_array(J.get_path(F.col("document"), RESULTS_PATH))


def _get_field(name: str) -> Column:
    return J.get_path(F.col("element"), name)


def _text(name: str) -> Column:
    return F.when(~J.is_nested(_get_field(name)), J.as_text(_get_field(name)))
