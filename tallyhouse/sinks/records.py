"""Write records as CSV, JSON Lines or partitioned Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import join_fields
from tallyhouse.functions.text import snake_name
from tallyhouse.operators.skew import ensure_parallelism
from tallyhouse.sinks.layout import repartition_for_write

_READABLE_NAME_LENGTH = 48


def write_json(rows: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    writer = rows.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.json(path, ignoreNullFields=False)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header, escaping quotes by doubling them and preserving whitespace."""
    rows.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_parquet(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write Parquet without repartitioning, and return a DataFrame over the written files."""
    rows.write.parquet(path, partitionBy=list(folders))
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_partitioned(
    rows: DataFrame, path: str, partition_columns: Sequence[str]
) -> DataFrame:
    """Repartition and write partitioned Parquet, and return a DataFrame over the written files."""
    return write_parquet(
        repartition_for_write(rows, partition_columns), path, partition_columns
    )


def write_partitioned_by_label(
    rows: DataFrame, path: str, label_column: str, *partition_columns: str
) -> DataFrame:
    """Like ``write_partitioned``, but partition first by a path-safe form of ``label_column``.

    The label may contain arbitrary text and is preserved as a data column.
    """
    with_folder_df = rows.withColumn("folder", folder_name(F.col(label_column)))
    return write_partitioned(with_folder_df, path, ["folder", *partition_columns]).drop(
        "folder"
    )


def write_split(
    rows: DataFrame, path: str, label_column: str, expected_rows: int
) -> tuple[DataFrame, dict[str, int]]:
    """Write Parquet partitioned by a low-cardinality label, in one pass and without a shuffle.

    Returns a DataFrame over the written files and the row count per label. Raises ``RuntimeError``
    if the counts do not sum to ``expected_rows``.
    """
    written_df = write_parquet(rows, path, [label_column])
    row_counts = dict(written_df.groupBy(label_column).count().collect())
    if sum(row_counts.values()) != expected_rows:
        raise RuntimeError(
            f"{path} holds {row_counts} rows, but the input had {expected_rows}"
        )
    return written_df, row_counts


def folder_name(label: Column, *key_columns: Column) -> Column:
    """Build a short, portable folder name from a readable label and a hash to avoid collisions."""
    slug = F.substring(snake_name(label), 1, _READABLE_NAME_LENGTH)
    return F.concat_ws("-", slug, F.md5(F.to_json(F.array(label, *key_columns))))


def write_csv_documents(documents_df: DataFrame, path: str) -> None:
    """Write each materialized row as a CSV file with its own header, under ``path/name=<name>``.

    Each row has a ``name``, ``fields`` in header order and ``records``, an array of maps. A row
    comes from a single source document, so it is small enough for one task to write.
    """
    fields = F.col("fields")
    lines = F.transform(
        "records",
        lambda record: join_fields(F.transform(fields, lambda name: record[name])),
    )
    text = F.concat_ws("\n", join_fields(fields), lines)
    ensure_parallelism(documents_df).select("name", text).write.partitionBy(
        "name"
    ).text(path)
