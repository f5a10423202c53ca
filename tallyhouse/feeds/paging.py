"""Extract records from saved REST fetches that use page-number or cursor pagination.

Page order is computed from lightweight page metadata. Response bodies are joined afterwards on
response id, so even a skewed fetch that holds most of the pages is distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds.responses import (
    get_first_successful_responses,
    explode_page_records,
)
from tallyhouse.operators.chains import walk_chains
from tallyhouse.operators.ordered import group_sum, apply_window_scans, preceding_sum
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sinks.records import write_json, write_partitioned_by_label
from tallyhouse.sinks.runs import publishing
from tallyhouse.workspace import materialize


def extract_pages(
    responses: DataFrame, output_dir: str, max_pages: int | None = None
) -> DataFrame:
    """Return the records of page-number fetches and write them by endpoint under ``records``.

    Pages are read in order from 1 until one is empty, is a partial page with no next link, or
    reaches ``max_pages``. If an earlier page has no successful response, the fetch yields no
    records and is listed with the missing page under ``failed_fetches``.
    """
    responses = responses.filter(F.col("paging") == "page")
    hot_keys = HotKeys(responses, "fetch_id")
    pages = materialize(get_first_successful_responses(responses, "page"))
    contiguous_pages = _get_contiguous_pages(pages, hot_keys, max_pages)

    complete_fetches = contiguous_pages.filter("is_last").select("fetch_id")
    offsets = hot_keys.join(contiguous_pages, complete_fetches, "left_semi").select(
        "response_id", "records_before"
    )
    records = explode_page_records(pages.join(offsets, "response_id"), "page")
    with publishing(responses.sparkSession, output_dir) as run_dir:
        write_json(
            _find_missing_pages(responses, contiguous_pages),
            f"{run_dir}/failed_fetches",
        )
        return write_partitioned_by_label(records, f"{run_dir}/records", "endpoint")


def find_incomplete_fetches(responses: DataFrame) -> DataFrame:
    """Return the incomplete page-number fetches, each with the page to retry."""
    responses = responses.filter(F.col("paging") == "page")
    contiguous_pages = _get_contiguous_pages(
        get_first_successful_responses(responses, "page"),
        HotKeys(responses, "fetch_id"),
    )
    return _find_missing_pages(responses, contiguous_pages)


def extract_cursor_pages(responses: DataFrame, output_dir: str) -> DataFrame:
    """Return the responses of cursor fetches, numbered in link order, with each fetch's outcome.

    Records of ``complete`` fetches are written under ``records``. Fetches that reach a link with no
    successful response (``broken``) or a cycle (``loop``) are listed with that link under
    ``failed_fetches``.
    """
    responses = responses.filter(F.col("paging") == "cursor")
    hot_keys = HotKeys(responses, "fetch_id")
    pages = materialize(get_first_successful_responses(responses, "url"))
    links = materialize(_build_page_links(pages))

    # A chain has at most one terminal node, so counting them by type gives every hop the outcome.
    is_last_page = F.col("next_url").isNull()
    is_dead_link = ~is_last_page & F.col("successor").isNull()
    scans = {
        "records_before": preceding_sum(F.col("record_count")),
        "ends": group_sum(is_last_page.cast("int")),
        "dead_links": group_sum(is_dead_link.cast("int")),
        "hops": group_sum(F.lit(1)),
    }
    outcome = F.when(F.col("ends") > 0, "complete").when(
        F.col("dead_links") > 0, "broken"
    )
    visited = walk_chains(links, hot_keys).join(links, ["fetch_id", "node"])
    hops = materialize(
        apply_window_scans(visited, ["fetch_id"], ["hop"], scans, hot_keys)
        .withColumn("outcome", outcome.otherwise("loop"))
        .withColumnRenamed("node", "response_id")
    )

    is_complete = F.col("outcome") == "complete"
    offsets = hops.filter(is_complete).select("response_id", "hop", "records_before")
    records = explode_page_records(pages.join(offsets, "response_id"), "hop")
    last_hops = hops.filter(~is_complete & (F.col("hop") == F.col("hops")))
    failed_fetches = last_hops.select("fetch_id", "outcome", "hops", "next_url")
    with publishing(responses.sparkSession, output_dir) as run_dir:
        write_partitioned_by_label(records, f"{run_dir}/records", "endpoint")
        write_json(failed_fetches, f"{run_dir}/failed_fetches")
    record_count = F.col("record_count").alias("records")
    return hops.select(
        "fetch_id", "hop", "response_id", record_count, "records_before", "outcome"
    )


def _get_contiguous_pages(
    pages: DataFrame, hot_keys: HotKeys, max_pages: int | None = None
) -> DataFrame:
    """Return page metadata for each fetch, from page 1 to the first gap or the ``is_last`` page."""
    page = F.col("page")
    record_count = F.col("record_count")
    is_last = (record_count == 0) | (
        (record_count < F.col("page_size")) & F.col("next_url").isNull()
    )
    if max_pages:
        is_last = is_last | (page >= max_pages)
    scans = {
        "pages_before": preceding_sum(F.lit(1)),
        "ends_before": preceding_sum(F.col("is_last").cast("int")),
        "records_before": preceding_sum(record_count),
    }
    metadata = pages.select(
        "fetch_id", page, "response_id", record_count, is_last.alias("is_last")
    )
    scanned = apply_window_scans(
        metadata.filter(page >= 1), ["fetch_id"], ["page"], scans, hot_keys
    )
    is_reachable = (page == F.col("pages_before") + 1) & (F.col("ends_before") == 0)
    return materialize(scanned.filter(is_reachable))


def _find_missing_pages(responses: DataFrame, contiguous_pages: DataFrame) -> DataFrame:
    fetches = responses.groupBy("fetch_id").agg(F.min("endpoint").alias("endpoint"))
    progress = contiguous_pages.groupBy("fetch_id").agg(
        F.max("page").alias("last_page"), F.bool_or("is_last").alias("is_complete")
    )
    missing_page = F.coalesce("last_page", F.lit(0)) + 1
    return (
        fetches.join(progress, "fetch_id", "left")
        .filter(~F.col("is_complete").eqNullSafe(True))
        .select("fetch_id", "endpoint", missing_page.alias("missing_page"))
    )


def _build_page_links(pages: DataFrame) -> DataFrame:
    """Return each response as a node with its next-page successor. Empty pages have none."""
    nodes = pages.select(
        "fetch_id",
        F.col("response_id").alias("node"),
        "record_count",
        F.when(F.col("record_count") > 0, F.col("next_url")).alias("next_url"),
    )
    targets = pages.select(
        "fetch_id",
        F.col("url").alias("next_url"),
        F.col("response_id").alias("successor"),
    )
    start_nodes = (
        pages.filter(F.col("page") == 1)
        .groupBy("fetch_id")
        .agg(F.min("response_id").alias("node"), F.lit(True).alias("is_start"))
    )
    linked = HotKeys(nodes, "fetch_id", "next_url").join(nodes, targets, "left")
    return linked.join(start_nodes, ["fetch_id", "node"], "left")
