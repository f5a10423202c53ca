"""Daily export documents: a header, declared record counts and one array of records per entity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, ENTITY_NAMES, Entity
from tallyhouse.functions import json_values as J
from tallyhouse.functions.dates import iso_timestamp
from tallyhouse.functions.maps import last_wins
from tallyhouse.functions.numbers import array_sum
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.documents import with_parsed_json
from tallyhouse.operators.reshape import (
    explode_with_position,
    stack,
    with_column_evaluated_once,
)
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sources.export_records import to_typed_record
from tallyhouse.sources.files import missing_content_reason

# Entities are map keys, so unknown entities are preserved. Fields of the wrong type parse as null.
EXPORT_SCHEMA = """struct<
    export_date: string,
    source_system: string,
    environment: string,
    record_counts: map<string, variant>,
    data: map<string, array<variant>>
>"""


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse each file (``file_name``, ``body``) once, keeping one row per file.

    Adds the ``EXPORT_SCHEMA`` fields, ``ignored`` for file names that do not end in ``.json``, and
    ``problem``, the reason a file is unreadable. ``data`` is null unless the file is valid.
    """
    is_export = F.col("file_name").endswith(".json")
    documents = with_parsed_json(files, F.when(is_export, F.col("body")), "file_name")
    parsed = with_column_evaluated_once(
        documents, "export", F.col("document").try_cast(EXPORT_SCHEMA)
    )

    export_date = iso_timestamp(F.col("export.export_date"))
    error_reason = (
        F.when(~is_export, None)
        .when(
            F.coalesce(trimmed("body"), F.lit("")) == "",
            missing_content_reason(F.col("file_name")),
        )
        .when(F.col("document").isNull(), "not valid JSON")
        .when(F.col("export").isNull(), "not a JSON object")
        .when(export_date.isNull(), "no valid export_date")
        .when(F.col("export.data").isNull(), "no data object")
    )
    return parsed.select(
        *files.columns,
        (~is_export).alias("ignored"),
        error_reason.alias("problem"),
        export_date.alias("export_date"),
        "export.source_system",
        "export.environment",
        "export.record_counts",
        F.when(export_date.isNotNull(), F.col("export.data")).alias("data"),
    )


def unreadable_files(exports: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their full body and failure reason."""
    unreadable = exports.filter(F.col("problem").isNotNull())
    return unreadable.select(
        "file_name", "arrived_at", F.col("problem").alias("reason"), "body"
    )


def check_manifests(exports: DataFrame) -> DataFrame:
    """Check that each file is readable and that its declared and actual record counts match.

    Unreadable files retain ``problem`` and ``body`` for use by ``unreadable_files``.
    """
    declared_counts = F.transform_values(
        "record_counts", lambda _, count: J.as_integer(count)
    )
    actual_counts = F.transform_values(
        "data", lambda _, records: F.array_size(records).cast("bigint")
    )
    mismatches = F.map_zip_with(
        declared_counts,
        actual_counts,
        lambda _, a, b: _null_to_zero(a) != _null_to_zero(b),
    )
    status = (
        F.when(F.col("ignored"), "ignored")
        .when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("record_counts").isNull(), "no_counts")
        .when(F.array_contains(F.map_values(mismatches), True), "mismatch")
        .otherwise("ok")
    )
    is_valid = F.col("data").isNotNull()
    return exports.select(
        "file_name",
        status.alias("status"),
        F.when(is_valid, F.col("export_date").cast("date")).alias("export_day"),
        F.when(is_valid, array_sum(F.map_values(declared_counts))).alias(
            "declared_records"
        ),
        array_sum(F.map_values(actual_counts)).alias("found_records"),
        "arrived_at",
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("body")).alias("body"),
    )


def convert_exports(exports: DataFrame) -> DataFrame:
    """Split parsed exports into one column per entity to allow column pruning downstream.

    Each known entity gets an array of ``to_typed_record`` structs. ``others`` holds the records of
    unknown entities as JSON, and ``sizes`` the record count for each entity in the file.
    """

    def build_entity_column(entity: Entity) -> Column:
        objects = F.transform(F.col("data")[entity.name], J.as_object)
        return F.transform(
            objects, lambda fields: to_typed_record(entity, fields)
        ).alias(entity.name)

    def to_untyped_record(record: Column) -> Column:
        field_names = F.map_keys(J.as_object(record["value"]))
        return F.struct(
            record["json"].alias("record"), field_names.alias("field_names")
        )

    has_unknown_entities = (
        F.size(F.array_except(F.map_keys("data"), F.lit(ENTITY_NAMES))) > 0
    )
    unknown_entities = F.map_filter(
        "written", lambda entity, _: ~entity.isin(ENTITY_NAMES)
    )
    return _with_raw_json(exports, has_unknown_entities).select(
        "file_name",
        "arrived_at",
        "export_date",
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("body")).alias("body"),
        F.transform_values(
            "data", lambda _, records: _null_to_zero(F.array_size(records))
        ).alias("sizes"),
        *map(build_entity_column, ENTITIES),
        F.transform_values(
            unknown_entities, lambda _, records: F.transform(records, to_untyped_record)
        ).alias("others"),
    )


def count_entity_records(converted_exports: DataFrame) -> DataFrame:
    """Return the record count, possibly 0, for each entity listed in each valid file."""
    return converted_exports.select(
        _source_file(), F.explode("sizes").alias("entity", "records")
    )


def extract_entity_records(
    converted_exports: DataFrame, max_array_size: int | None = None
) -> dict[Entity, DataFrame]:
    """Return each known entity's typed records, with ``source_file``, export date and position.

    A single task reads each document, so records from very large files are repartitioned right
    after the explode. ``max_array_size`` is the size of the largest record array, if known.
    """
    skewed_files = HotKeys(
        count_entity_records(converted_exports),
        "source_file",
        weight="records",
        at_most=max_array_size,
    )
    return {
        entity: skewed_files.scatter(
            _explode_records(converted_exports, entity.name).drop("field_names"),
            "record_no",
        )
        for entity in ENTITIES
    }


def extract_unknown_entity_records(converted_exports: DataFrame) -> DataFrame:
    """Return unknown entities' records, each with its ``entity``, JSON ``record`` and field names."""
    entity_arrays = converted_exports.select(
        "*", F.explode("others").alias("entity", "records")
    )
    return _explode_records(entity_arrays, "records", "entity")


def detect_schema_drift(converted_exports: DataFrame) -> DataFrame:
    """Count drift per file, entity and field: ``extra``, ``absent`` or ``misfit`` (wrong type)."""

    def explode_known_entity(entity: Entity) -> DataFrame:
        metadata_columns = {
            "entity": F.lit(entity.name),
            "declared": F.lit(list(entity.fields)),
        }
        return _explode_records(converted_exports, entity.name).withColumns(
            metadata_columns
        )

    declared_fields = F.coalesce("declared", F.array())
    fields_by_drift_type = F.create_map(
        *(F.lit("extra"), F.array_except("field_names", declared_fields)),
        *(F.lit("absent"), F.array_except(declared_fields, "field_names")),
        *(F.lit("misfit"), F.json_object_keys("misfits")),
    )
    lineage_columns = ["source_file", "entity", "export_date"]
    return (
        stack(
            [
                *map(explode_known_entity, ENTITIES),
                extract_unknown_entity_records(converted_exports),
            ]
        )
        .select(
            *lineage_columns, F.explode(fields_by_drift_type).alias("drift", "fields")
        )
        .select(*lineage_columns, "drift", F.explode("fields").alias("field"))
        .groupBy("source_file", "entity", "field", "drift", "export_date")
        .agg(F.count("*").alias("affected"))
    )


def find_type_mismatches(converted_exports: DataFrame) -> DataFrame:
    """Return each value of the wrong type as JSON, with its ``field``, file, entity and position."""
    mismatches = F.explode(J.as_object(F.parse_json("misfits"))).alias("field", "value")
    return stack(
        _explode_records(converted_exports, entity_name)
        .select(
            "source_file", F.lit(entity_name).alias("entity"), "record_no", mismatches
        )
        .withColumn("value", F.to_json("value"))
        for entity_name in ENTITY_NAMES
    )


def extract_raw_records(exports: DataFrame) -> DataFrame:
    """Return one row per record of every entity, known or unknown, as JSON with its lineage."""
    lineage_columns = ["file_name", "export_date", "environment"]
    raw_exports = _with_raw_json(exports, F.col("data").isNotNull())
    entity_arrays = raw_exports.select(
        *lineage_columns, F.explode("written").alias("entity", "records")
    )
    records = explode_with_position(
        entity_arrays, [*lineage_columns, "entity"], "records", "record_no", "record"
    )

    value = F.col("record.value")
    key_exprs = [
        F.when(F.col("entity") == entity.name, J.as_text(J.get_path(value, entity.key)))
        for entity in ENTITIES
    ]
    non_null_values = F.filter(
        F.map_values(J.as_object(value)), lambda field: ~F.is_variant_null(field)
    )
    return records.select(
        "file_name",
        "entity",
        "record_no",
        "export_date",
        "environment",
        F.coalesce(*key_exprs).alias("record_key"),
        _null_to_zero(F.array_size(non_null_values)).alias("filled_fields"),
        F.col("record.json").alias("record"),
    )


def _with_raw_json(exports: DataFrame, condition: Column) -> DataFrame:
    """Add ``written``, a map from entity to each record's parsed ``value`` and raw ``json``.

    The column is only populated for files that match ``condition``.
    """
    raw_entries = F.map_entries(F.from_json("body", "data map<string, string>")["data"])
    records_with_json = F.map_zip_with(
        "data",
        last_wins(F.col("texts")),
        lambda _, records, raw_json: J.elements_with_json(records, raw_json),
    )
    exports_with_entries = with_column_evaluated_once(
        exports, "texts", F.when(condition, raw_entries)
    )
    return exports_with_entries.withColumn("written", records_with_json)


def _explode_records(
    df: DataFrame, array_column: str, *extra_columns: str
) -> DataFrame:
    lineage_columns = [*extra_columns, _source_file(), "export_date"]
    records = explode_with_position(
        df, lineage_columns, array_column, "record_no", "element"
    )
    return records.select(*records.columns[:-1], "element.*")


def _source_file() -> Column:
    return F.col("file_name").alias("source_file")


def _null_to_zero(count: Column) -> Column:
    return F.coalesce(count, F.lit(0))
