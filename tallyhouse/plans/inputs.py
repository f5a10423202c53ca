"""Landing directory readers shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.operators.enrichment import add_derived_columns, is_loadable
from tallyhouse.sources.landing import get_latest_records, read_records


def read_all_raw_records(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Read all raw record versions for each entity."""
    return {entity: read_records(spark, data_dir, entity) for entity in ENTITIES}


def read_enriched_versions(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Read and enrich all versions of an entity's records."""
    return add_derived_columns(entity, read_records(spark, data_dir, entity))


def read_latest_records(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Read and enrich the latest version of each record. Columns unused downstream are pruned."""
    return add_derived_columns(
        entity, get_latest_records(entity, read_records(spark, data_dir, entity))
    )


def read_loadable_records(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Like ``read_latest_records``, but exclude the empty records that a load would drop."""
    loadable_df = read_records(spark, data_dir, entity).filter(is_loadable(entity))
    return add_derived_columns(entity, get_latest_records(entity, loadable_df))
