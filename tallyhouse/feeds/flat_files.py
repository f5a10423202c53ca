"""Standardise small CSV and JSON files, given as ``file_name`` and ``body`` columns.

Schemas vary by file, so records are maps. Files are processed independently, without a shuffle.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_values as J
from tallyhouse.functions.csv_text import split_fields, split_records
from tallyhouse.functions.maps import distinct_keys, entry, last_wins
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import trimmed, nullify_null_tokens
from tallyhouse.operators.documents import with_parsed_json
from tallyhouse.operators.reshape import (
    explode_with_position,
    with_column_evaluated_once,
)
from tallyhouse.sinks.records import folder_name, write_csv_documents, write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)


def convert_files(files: DataFrame, output_path: str) -> DataFrame:
    """Write the standardised records of all readable files, and return them one field per row.

    Written records include ``processed_date`` and ``data_source``. The output is JSON Lines if
    ``output_path`` ends in ``.json``, otherwise one CSV file per source file. Files that fail are
    listed under ``failed_files`` and do not block the others.
    """
    extracted = materialize(standardize_records(files))
    failed_count, record_count = extracted.agg(
        F.count("problem"), total(F.array_size("records"))
    ).first()
    if failed_count:
        log.warning("%d files are unsupported or unreadable", failed_count)
    log.info("Extracted and transformed %d records", record_count)

    loadable = extracted.filter(F.size("records") > 0)
    enriched = loadable.withColumn("records", F.transform("records", _with_lineage))
    with publishing(files.sparkSession, output_path) as run_dir:
        write_json(
            extracted.select("file_name", "problem").dropna(), f"{run_dir}/failed_files"
        )
        if output_path.endswith(".json"):
            lines = enriched.select(F.explode("records").alias("record")).select(
                F.to_json("record")
            )
            lines.write.text(f"{run_dir}/records")
        else:
            csv_metadata = {
                "name": folder_name(F.col("file_name")),
                "fields": distinct_keys(F.col("records")),
            }
            write_csv_documents(
                enriched.withColumns(csv_metadata), f"{run_dir}/records"
            )
    log.info("Loaded %d records to %s", record_count, run_dir)

    source = F.col("file_name").alias("data_source")
    numbered = explode_with_position(
        extracted, [source], "records", "record_no", "record"
    )
    return numbered.select(
        "data_source", "record_no", F.explode("record").alias("field", "value")
    )


def standardize_records(files: DataFrame) -> DataFrame:
    """Parse files, lowercasing and trimming field names and converting null tokens to null."""
    return parse_file_records(files, _standardize_field)


def parse_file_records(
    files: DataFrame, clean_field: Callable[[Column], Column]
) -> DataFrame:
    """Parse each file into ``records``, an array of string maps, or report an error in ``problem``.

    ``clean_field`` is applied to each field as a struct of ``key`` and ``value``. For duplicate
    keys, the last value is kept.
    """
    body = F.col("body")
    is_csv, is_json = (
        F.col("file_name").endswith(suffix) for suffix in (".csv", ".json")
    )
    parsed = with_parsed_json(files, F.when(is_json, body), "file_name")
    parsed = with_column_evaluated_once(
        parsed, "lines", F.when(is_csv, split_records(body))
    )
    parsed = with_column_evaluated_once(
        parsed, "header", split_fields(F.get("lines", 0))
    )

    parse_error = (
        F.when(~is_csv & ~is_json, "unsupported file type")
        .when(body.isNull(), "no content")
        .when(is_csv | _is_array_of_flat_objects(F.col("document")), None)
        .when(F.col("document").isNull(), "not valid JSON")
        .otherwise("not a JSON array of flat objects")
    )
    csv_entries = F.transform(
        F.slice("lines", 2, F.size("lines")),
        lambda line: F.zip_with(
            "header", F.slice(split_fields(line), 1, F.size("header")), entry
        ),
    )
    json_objects = F.from_json(
        J.with_numbers_quoted(body), "array<map<string, string>>"
    )
    entries = F.when(is_csv, csv_entries).otherwise(
        F.transform(json_objects, F.map_entries)
    )

    validated = with_column_evaluated_once(parsed, "problem", parse_error)
    cleaned = F.transform(entries, lambda record: F.transform(record, clean_field))
    validated = with_column_evaluated_once(
        validated, "entries", F.when(F.col("problem").isNull(), cleaned)
    )
    return validated.select(
        "file_name", "problem", F.transform("entries", last_wins).alias("records")
    )


def _is_array_of_flat_objects(document: Column) -> Column:
    def is_flat_object(element: Column) -> Column:
        return ~F.exists(F.map_values(J.as_object(element)), J.is_nested)

    return F.forall(J.as_array(document), is_flat_object)


def _standardize_field(field: Column) -> Column:
    return entry(trimmed(F.lower(field["key"])), nullify_null_tokens(field["value"]))


def _with_lineage(record: Column) -> Column:
    lineage = {
        "processed_date": F.localtimestamp().cast("string"),
        "data_source": F.col("file_name"),
    }
    source_fields = F.map_filter(record, lambda name, _: ~name.isin(*lineage))
    lineage_fields = F.map_from_arrays(F.lit(list(lineage)), F.array(*lineage.values()))
    return F.map_concat(source_fields, lineage_fields)
