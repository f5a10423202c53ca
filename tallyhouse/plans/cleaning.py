"""Cleaning and enrichment of raw landing records."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import OPPORTUNITIES, FEEDBACK, INVENTORY, Entity
from tallyhouse.operators.cleaning import (
    drop_empty_and_duplicate_rows,
    fill_missing,
    log_dropped,
)
from tallyhouse.operators.enrichment import enrich
from tallyhouse.sinks.records import write_parquet
from tallyhouse.sinks.runs import publishing
from tallyhouse.sources.landing import read_records
from tallyhouse.workspace import new_scratch_folder, spill


def enrich_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deal records and add cycle time, weighted amount, calendar fields and deal size."""
    return enrich(OPPORTUNITIES, _fields(spark, data_dir, OPPORTUNITIES))


def enrich_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feedback records and add a sentiment label plus comment and response flags."""
    return enrich(FEEDBACK, _fields(spark, data_dir, FEEDBACK))


def enrich_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add value, margin, reorder flag, health score and turnover category to inventory records."""
    return enrich(INVENTORY, _fields(spark, data_dir, INVENTORY))


def drop_duplicate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the first occurrence of each non-empty deal record; return IDs and occurrence counts."""
    raw_df = read_records(spark, data_dir, OPPORTUNITIES)
    deduplicated_df = drop_empty_and_duplicate_rows(
        raw_df, list(OPPORTUNITIES.fields), "row_id"
    )
    with publishing(
        spark, output_dir or new_scratch_folder(spark, "distinct-deals")
    ) as run_dir:
        written_df = write_parquet(
            deduplicated_df, f"{run_dir}/{OPPORTUNITIES.landing_table}.parquet"
        )
    log_dropped(raw_df, written_df)
    return written_df.select("row_id", "source_file", OPPORTUNITIES.key, "copies")


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate inventory records and impute missing values with the median or ``Unknown``."""
    raw_df = _fields(spark, data_dir, INVENTORY)
    fields = list(INVENTORY.fields)
    deduplicated_df = spill(drop_empty_and_duplicate_rows(raw_df, fields, "row_id"))
    log_dropped(raw_df, deduplicated_df)
    return fill_missing(deduplicated_df.drop("copies"), fields)


def _fields(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_records(spark, data_dir, entity).select("row_id", *entity.fields)
