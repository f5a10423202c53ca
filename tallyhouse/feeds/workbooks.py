"""Load cleaned sheets into warehouse tables, one table per sheet name."""

import logging
from collections import Counter, defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.feeds.sheets import SHEET_KEY_COLUMNS, SheetCleaner, get_cell
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import UNKNOWN, sanitize_name
from tallyhouse.operators.reshape import stack
from tallyhouse.quality.gate import apply_gate
from tallyhouse.quality.inbox import inspect_records, sheet_records
from tallyhouse.quality.limits import QualityLimits
from tallyhouse.settings import MAX_SHEET_COLUMNS
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.layout import repartition_for_write
from tallyhouse.sinks.records import write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.sinks.tables import Table, new_write_dir_name
from tallyhouse.sources.tabular import extract_sheet_rows
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import run_concurrently, spill

log = logging.getLogger(__name__)

IF_EXISTS_MODES = ("append", "replace", "fail")


def read_workbooks(files: DataFrame, report_dir: str) -> DataFrame:
    """Extract sheet rows from binary workbook files and report corrupt input with its errors."""
    rows, parse_errors = extract_sheet_rows(files)
    with publishing(files.sparkSession, report_dir) as run_dir:
        write_json(parse_errors, f"{run_dir}/damaged")
    return rows


def load_workbook_files(
    files: DataFrame,
    warehouse: Warehouse,
    table_name: str | None = None,
    if_exists: str = "append",
) -> DataFrame:
    """Parse binary workbooks, apply the data quality gate and load their sheets."""
    rows = read_workbooks(files, f"{warehouse.path}/damaged_workbooks")
    limits = QualityLimits.from_session(warehouse.spark)
    apply_gate(inspect_records(sheet_records(rows)), "file_name", limits)
    return load_workbooks(rows, warehouse, table_name, if_exists)


def load_workbooks(
    sheet_rows: DataFrame,
    warehouse: Warehouse,
    table_name: str | None = None,
    if_exists: str = "append",
) -> DataFrame:
    """Clean each sheet and load it into a table named after it, or into ``table_name`` if given.

    Each table has the union of its sheets' columns plus ``_source_file``, ``_source_sheet`` and
    ``_loaded_at``. Rejected sheets are reported under ``refused_sheets`` in the warehouse. Returns
    the loaded data in long format, one row per cell.
    """
    if if_exists not in IF_EXISTS_MODES:
        raise ValueError(
            f"if_exists must be one of {IF_EXISTS_MODES}, not {if_exists!r}"
        )
    spark = sheet_rows.sparkSession
    cleaning = SheetCleaner(sheet_rows)
    target = sanitize_name(F.lit(table_name) if table_name else F.col("sheet")).alias(
        "table_name"
    )

    schemas = _infer_table_schemas(cleaning, target)
    if if_exists == "fail":
        for name in schemas:
            if warehouse.sheet_table(name).exists():
                raise FileExistsError(f"The sheet table {name!r} already exists")

    cleaned = spill(
        cleaning.cleaned().select("*", target).sortWithinPartitions("table_name")
    )
    load = partial(
        _load_tables, cleaned, schemas, warehouse, keep_stored=if_exists == "append"
    )
    run_concurrently(
        spark, [partial(_report_cleaning_stats, cleaning, warehouse), load]
    )

    is_numeric = F.col("is_numeric")
    return cleaned.select(
        *SHEET_KEY_COLUMNS, "row_no", "table_name", F.inline("cells")
    ).select(
        *SHEET_KEY_COLUMNS,
        "row_no",
        "column_name",
        "table_name",
        F.when(is_numeric, F.col("number")).alias("number_value"),
        F.when(~is_numeric, F.coalesce("raw", F.lit(UNKNOWN))).alias("text_value"),
    )


def _infer_table_schemas(
    cleaning: SheetCleaner, target: Column
) -> dict[str, dict[str, bool]]:
    """Map each table to its columns in header order, flagging those numeric in all its sheets."""
    declared = cleaning.headers.filter(F.col("refusal").isNull()).select(
        target, F.posexplode("column_names").alias("position", "column_name")
    )
    observed = cleaning.columns.select(target, "position", "column_name", "is_numeric")
    columns = (
        declared.unionByName(observed, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            F.min("position").alias("position"),
            F.bool_and("is_numeric").alias("is_numeric"),
        )
    )
    max_columns = MAX_SHEET_COLUMNS.of(columns.sparkSession)
    column_rows = columns.take(max_columns + 1)
    if len(column_rows) > max_columns:
        raise ValueError(
            f"The sheets have over {max_columns} table columns; see {MAX_SHEET_COLUMNS.name}"
        )
    schemas = defaultdict(dict)
    for column in sorted(column_rows, key=lambda c: (c.position, c.column_name)):
        schemas[column.table_name][column.column_name] = column.is_numeric is not False
    return schemas


def _load_tables(
    cleaned: DataFrame,
    schemas: dict[str, dict[str, bool]],
    warehouse: Warehouse,
    keep_stored: bool,
) -> None:
    """Stage tables that share a schema in one job, then commit each partition to its table."""
    spark = warehouse.spark
    tables = {name: warehouse.sheet_table(name) for name in schemas}
    expected = Counter(dict(cleaned.groupBy("table_name").count().collect()))
    if keep_stored:
        expected.update(_count_table_rows(spark, tables))

    def load_group(fields: tuple, names: list[str]) -> None:
        partition_col = F.array_position(F.lit(names), F.col("table_name")).alias(
            "_table_no"
        )
        df = _select_table_columns(
            cleaned.filter(F.col("table_name").isin(names)), dict(fields), partition_col
        )
        staging = Folder(spark, f"{warehouse.path}/_staging/{new_write_dir_name()}")
        staging.create_temporary()
        repartition_for_write(df, ["_table_no"]).write.parquet(
            f"{staging.path}/rows", partitionBy="_table_no"
        )
        for table_no, name in enumerate(names, start=1):
            staged_dir = Folder(spark, f"{staging.path}/rows/_table_no={table_no}")
            _commit_staged_rows(
                tables[name], staged_dir, df.drop("_table_no").schema, keep_stored
            )

    tables_by_schema = defaultdict(list)
    for name, schema in schemas.items():
        tables_by_schema[tuple(schema.items())].append(name)
    run_concurrently(
        spark, [partial(load_group, *group) for group in tables_by_schema.items()]
    )

    actual = _count_table_rows(spark, tables)
    for name in tables:
        if actual[name] != expected[name]:
            raise RuntimeError(
                f"Table {name} has {actual[name]} rows instead of {expected[name]}"
            )
        log.info("Table %s now has %d rows", name, actual[name])


def _count_table_rows(spark: SparkSession, tables: dict[str, Table]) -> Counter[str]:
    """Count the rows of each sheet table in a single job."""
    names = {table.path.rpartition("/")[2]: name for name, table in tables.items()}
    paths = [
        f"{table.path}/{folder}"
        for table in tables.values()
        for folder in table.folders()
    ]
    df = spark.read.schema("_source_file string").parquet(*paths)
    table_folder = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-3))
    return Counter(
        {names[folder]: n for folder, n in df.groupBy(table_folder).count().collect()}
    )


def _select_table_columns(
    cleaned: DataFrame, schema: dict[str, bool], *extra_cols: Column
) -> DataFrame:
    def get_value(name: str) -> Column:
        cell = get_cell(name)
        if schema[name]:
            return cell["number"]
        fill_value = F.when(cell["is_numeric"], cell["number"].cast("string"))
        return F.coalesce(cell["raw"], fill_value.when(cell.isNotNull(), UNKNOWN))

    return cleaned.select(
        *[get_value(name).alias(name) for name in schema],
        F.col("workbook").alias("_source_file"),
        F.col("sheet").alias("_source_sheet"),
        F.localtimestamp().alias("_loaded_at"),
        *extra_cols,
    )


def _commit_staged_rows(
    table: Table, staged_dir: Folder, schema: StructType, keep_stored: bool
) -> None:
    """Commit staged rows with schema evolution, widening conflicting column types to string."""
    keep_stored = keep_stored and table.exists()
    existing = table.read().schema if keep_stored else StructType()
    types = {field.name: field.dataType for field in existing}
    type_conflicts = [
        c.name for c in schema if types.get(c.name, c.dataType) != c.dataType
    ]
    if not type_conflicts:
        write_dir = new_write_dir_name()
        if staged_dir.exists():
            Folder(table.spark, table.path).move_in(staged_dir.path, write_dir)
        merged = StructType(
            [*existing, *(field for field in schema if field.name not in types)]
        )
        table.commit(table.folders_of(write_dir), merged, () if keep_stored else None)
        return

    string_casts = {name: F.col(name).cast("string") for name in type_conflicts}
    paths = [staged_dir.path] if staged_dir.exists() else []
    staged_df = (
        table.spark.read.schema(schema).parquet(*paths).withColumns(string_casts)
    )
    if all(types[name] == StringType() for name in type_conflicts):
        table.append(stack([table.read().limit(0), staged_df]))
    else:
        table.replace(stack([table.read().withColumns(string_casts), staged_df]))


def _report_cleaning_stats(cleaning: SheetCleaner, warehouse: Warehouse) -> None:
    rejected = cleaning.headers.select(
        *SHEET_KEY_COLUMNS, F.col("refusal").alias("reason")
    ).dropna()
    with publishing(warehouse.spark, f"{warehouse.path}/refused_sheets") as run_dir:
        write_json(rejected, f"{run_dir}/sheets")

    dropped_counts = cleaning.audit().agg(
        F.count_if(~F.col("accepted")), total("empty_rows"), total("duplicate_rows")
    )
    can_impute = ~F.col("is_numeric") | F.col("median").isNotNull()
    imputed_counts = cleaning.columns.agg(total(F.when(can_impute, F.col("gaps"))))
    log.info(
        "Refused %d sheets; removed %d empty and %d repeated rows; filled %d cells",
        *dropped_counts.first(),
        *imputed_counts.first(),
    )
