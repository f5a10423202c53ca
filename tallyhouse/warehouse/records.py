"""Column definitions and conversions for staging and warehouse records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, FEEDBACK, INVENTORY, Entity
from tallyhouse.functions import json_values as J
from tallyhouse.functions.dates import format_month, truncate_to_seconds
from tallyhouse.operators.enrichment import enrich, add_missing_fields
from tallyhouse.operators.versions import Versioning
from tallyhouse.quality.rules import DATE_FIELDS, rejection_reason

# Source of each record version, in the column order used to rank versions. Landed rows have a
# row_id and records extracted from an export document have a record_no; the other is null.
LINEAGE_COLUMNS = {
    "export_date": "timestamp_ntz",
    "row_id": "bigint",
    "source_file": "string",
    "record_no": "bigint",
}

# Type-mismatched values and undeclared fields from export documents, as JSON. Null for landed rows.
RESCUED_DATA_COLUMNS = {"misfits": "string", "extra_fields": "string"}

BUSINESS_COLUMNS = {
    OPPORTUNITIES: (
        *[name for name in OPPORTUNITIES.fields if name != "last_modified"],
        "weighted_amount",
        "days_to_close",
        "deal_size",
        "high_value",
        "created_month",
        "created_year",
    ),
    FEEDBACK: (
        *FEEDBACK.fields,
        "has_comment",
        "sentiment",
        "responded_within_2days",
        "submitted_month",
    ),
    INVENTORY: (
        *INVENTORY.fields,
        "inventory_value",
        "potential_revenue",
        "margin",
        "margin_percent",
        "needs_reorder",
        "health_score",
        "turnover_category",
    ),
}


def get_versioning(entity: Entity) -> Versioning:
    return Versioning(entity.key, tuple(LINEAGE_COLUMNS))


def measure(entity: Entity) -> Column:
    """Return the amount, rating or quantity, falling back to a number rescued in ``misfits``."""
    rescued = J.get_path(F.parse_json("misfits"), entity.measure)
    return F.coalesce(
        entity.measure, F.when(J.is_number(rescued), rescued.try_cast("double"))
    )


def with_lineage(entity: Entity, records_df: DataFrame) -> DataFrame:
    """Select exactly the lineage, rescued data and entity columns, adding any that are missing."""
    metadata_cols = {
        name: (F.col(name) if name in records_df.columns else F.lit(None)).cast(
            data_type
        )
        for name, data_type in (LINEAGE_COLUMNS | RESCUED_DATA_COLUMNS).items()
    }
    return (
        add_missing_fields(entity, records_df)
        .withColumns(metadata_cols)
        .select(*metadata_cols, *entity.fields)
    )


def to_processed_rows(entity: Entity, records_df: DataFrame) -> DataFrame:
    """Enrich records and add lineage, ``export_day`` and the first ``defect`` found, if any.

    Defects in order of precedence: ``no_version`` if the record cannot be ranked against other
    versions, the strict schema's rejection reason, then ``misfit`` for a type mismatch. Validation
    runs here because the raw text is still available.
    Unversioned records get a null ``export_day``, so they can be found by partition pruning.
    """
    is_unversioned = (
        F.col("export_date").isNull() | F.coalesce("row_id", "record_no").isNull()
    )
    validation_error = F.coalesce(
        rejection_reason(entity), F.when(F.isnotnull("misfits"), "misfit")
    )
    staging_cols = {
        "export_day": F.when(~is_unversioned, F.col("export_date").cast("date")),
        "defect": F.when(is_unversioned, "no_version").otherwise(validation_error),
    }
    return enrich(entity, with_lineage(entity, records_df).withColumns(staging_cols))


def to_warehouse_rows(entity: Entity, enriched_df: DataFrame) -> DataFrame:
    """Select the warehouse columns, truncating date fields to seconds and adding ``loaded_at``."""
    business_cols = [
        truncate_to_seconds(F.col(name)).alias(name) if name in DATE_FIELDS else name
        for name in BUSINESS_COLUMNS[entity]
    ]
    return enriched_df.select(
        *business_cols,
        *LINEAGE_COLUMNS,
        "misfits",
        format_month(F.col("export_date")).alias("export_month"),
        F.localtimestamp().alias("loaded_at"),
    )
