"""Storage and SQL access for keyed entity tables, load history, sales summary and sheet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, ENTITIES, FEEDBACK, INVENTORY, Entity
from tallyhouse.functions.dates import current_month
from tallyhouse.functions.numbers import total
from tallyhouse.operators.enrichment import enrich
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import HotKeys
from tallyhouse.reports.deals import monthly_deals, sales_summary
from tallyhouse.reports.feedback import customer_satisfaction
from tallyhouse.settings import MAX_BROADCAST_BYTES
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.layout import estimate_size_bytes
from tallyhouse.sinks.merges import upsert_deduplicated, replace_groups
from tallyhouse.sinks.tables import ROW_LOCATION_COLUMNS, Table
from tallyhouse.warehouse.records import (
    measure,
    to_warehouse_rows,
    get_versioning,
    with_lineage,
)
from tallyhouse.workspace import materialize

# Monthly partitioning limits a nightly load to the months in which records still change. In place
# of indexes, files are sorted by the most commonly filtered columns.
TABLE_LAYOUTS = {
    OPPORTUNITIES: {
        "partition_by": "created_month",
        "sort_by": ("stage", "region", "customer"),
    },
    FEEDBACK: {"partition_by": "submitted_month", "sort_by": ("rating", "customer")},
    INVENTORY: {"partition_by": "export_month", "sort_by": ("status", "sku")},
}

VIEWS = {
    "monthly_deal_view": (OPPORTUNITIES, monthly_deals),
    "customer_satisfaction_view": (FEEDBACK, customer_satisfaction),
}

_SHEET_PREFIX = "sheet_"
_TABLE_ORDER = [entity.table for entity in ENTITIES]


def create_view(name: str, df: DataFrame) -> DataFrame:
    """Register one of ``VIEWS`` as a temp view over its entity's current rows, and return it."""
    _, build_report = VIEWS[name]
    build_report(df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class Warehouse:
    """Warehouse tables under one root directory. Each table is created on its first load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.history = Table(spark, f"{path}/load_history", "load_month")
        self.sales_summary = Table(spark, f"{path}/sales_summary")

    def table(self, entity: Entity) -> Table:
        return Table(self.spark, f"{self.path}/{entity.table}", **TABLE_LAYOUTS[entity])

    def quarantine(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named quarantine table for rejected input."""
        return Table(self.spark, f"{self.path}/quarantine/{name}", partition_by)

    def sheet_table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{_SHEET_PREFIX}{name}")

    def read(self, entity: Entity) -> DataFrame:
        return self.table(entity).read()

    def upsert(self, entity: Entity, records_df: DataFrame, **kwargs) -> None:
        """Upsert raw records into an entity's table, enriching only the latest version per key."""
        versioning = get_versioning(entity)
        latest_df = enrich(entity, versioning.newest(with_lineage(entity, records_df)))
        upsert_deduplicated(
            self.table(entity),
            to_warehouse_rows(entity, latest_df),
            versioning,
            **kwargs,
        )

    def upsert_processed(self, entity: Entity, staged_df: DataFrame) -> None:
        """Upsert rows that are already enriched.

        Large inputs with row location columns are deduplicated in place, which avoids shuffling the
        full rows of superseded versions.
        """
        versioning = get_versioning(entity)
        has_row_locations = set(ROW_LOCATION_COLUMNS) <= set(staged_df.columns)
        if has_row_locations and estimate_size_bytes(
            staged_df
        ) > MAX_BROADCAST_BYTES.of(self.spark):
            latest_df = versioning.newest_in_place(staged_df, *ROW_LOCATION_COLUMNS)
        else:
            latest_df = versioning.newest(staged_df)
        upsert_deduplicated(
            self.table(entity), to_warehouse_rows(entity, latest_df), versioning
        )

    def replace_files(
        self,
        entity: Entity,
        files_df: DataFrame,
        staged_df: DataFrame,
        all_versions_df: DataFrame,
    ) -> None:
        """Upsert ``staged_df`` and delete rows previously loaded from the files in ``files_df``.

        The same write recomputes the latest version of each deleted key from ``all_versions_df``.
        """
        table = self.table(entity)
        versioning = get_versioning(entity)
        if table.folders():
            columns = [
                entity.key,
                "source_file",
                *ROW_LOCATION_COLUMNS,
                *table.partitioning,
            ]
            existing_df = table.read(places=True).select(*columns)
            deletes_df = materialize(
                HotKeys(existing_df, "source_file").join(
                    existing_df, files_df, "left_semi"
                )
            )
            if not deletes_df.isEmpty():
                keys_df = deletes_df.select(entity.key).distinct()
                candidates_df = HotKeys(all_versions_df, entity.key).join(
                    all_versions_df, keys_df, "left_semi"
                )
                latest_df = versioning.newest(staged_df.unionByName(candidates_df))
                upsert_deduplicated(
                    table, to_warehouse_rows(entity, latest_df), versioning, deletes_df
                )
                return
        self.upsert_processed(entity, staged_df)

    def record_loads(
        self, batches_df: DataFrame, files_df: DataFrame | None = None
    ) -> None:
        """Write batches to the history, replacing all entries for their files or ``files_df``."""
        audit_cols = {
            "load_timestamp": F.localtimestamp(),
            "load_month": current_month(),
        }
        replace_groups(
            self.history, batches_df.withColumns(audit_cols), ["source_file"], files_df
        )

    def rebuild_sales_summary(self, deals_df: DataFrame | None = None) -> None:
        """Rebuild the sales summary from ``deals_df``, defaulting to the opportunities table."""
        summary_df = sales_summary(
            self.read(OPPORTUNITIES) if deals_df is None else deals_df
        )
        self.sales_summary.replace(
            summary_df.withColumn("generated_at", F.localtimestamp())
        )

    def table_counts(self) -> DataFrame:
        """Return cumulative records loaded, current row count and control total per entity table.

        A final ``total`` row sums the two counts.
        """
        history_df = self.history.read()

        def build_count_inputs(entity: Entity) -> DataFrame:
            current_df = self.read(entity).select(
                F.lit(1).alias("rows"), measure(entity).alias("measure")
            )
            loaded_df = history_df.filter(F.col("entity") == entity.name).select(
                "records_loaded"
            )
            # Add a placeholder row so that an empty table still appears in the result.
            return stack([current_df, loaded_df, self.spark.range(1)]).withColumn(
                "name", F.lit(entity.table)
            )

        counts_df = materialize(
            stack(map(build_count_inputs, ENTITIES))
            .groupBy(F.col("name").alias("table_name"))
            .agg(
                total("records_loaded").alias("records_loaded"),
                F.count("rows").alias("row_count"),
                total("measure").alias("control_total"),
            )
            .coalesce(1)
            .sortWithinPartitions(
                F.array_position(F.lit(_TABLE_ORDER), F.col("table_name"))
            )
        )
        sums = [F.sum(name).alias(name) for name in ("records_loaded", "row_count")]
        return stack(
            [counts_df, counts_df.agg(F.lit("total").alias("table_name"), *sums)]
        )

    def current_per_file(self, entity: Entity) -> DataFrame:
        """Count the records from each source file that are still the latest version."""
        grouped = self.read(entity).groupBy(
            F.lit(entity.name).alias("entity"), "source_file"
        )
        return grouped.agg(F.count("*").alias("records_current"))

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by SQL name."""
        tables = {entity.table: self.table(entity) for entity in ENTITIES}
        tables.update(load_history=self.history, sales_summary=self.sales_summary)
        for name in Folder(self.spark, self.path).names():
            if name.startswith(_SHEET_PREFIX):
                tables[name] = self.sheet_table(name.removeprefix(_SHEET_PREFIX))
        return {name: table for name, table in tables.items() if table.exists()}

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run Spark SQL against the current table snapshots and ``VIEWS``.

        ``parameters`` are bound to ``:name`` markers and never interpolated into the SQL string.
        """
        tables = self.tables()
        if not tables:
            raise FileNotFoundError(f"No warehouse at {self.path}")
        for name, table in tables.items():
            table.read().createOrReplaceTempView(name)
        for name, (entity, _) in VIEWS.items():
            if entity.table in tables:
                create_view(name, self.spark.table(entity.table))
        return self.spark.sql(statement, args=parameters or None)
