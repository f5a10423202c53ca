from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.versions import Versioning
from tallyhouse.sinks import merges
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.retention import find_unreferenced_folders
from tallyhouse.sinks.runs import get_latest_run_dir, publishing
from tallyhouse.sinks.tables import Table, partition_of
from tallyhouse.workspace import get_shared_folder
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "key string, version int, month string"
VERSIONING = Versioning("key", ("version",))


@pytest.fixture
def table(spark, tmp_path):
    target_table = Table(spark, str(tmp_path / "records"), "month")
    rows = [
        ("a", 5, "01"),
        ("b", 5, "02"),
        ("c", 5, "03"),
        ("d", 5, None),
        (None, 1, "02"),
    ]
    merges.upsert(target_table, make_df(spark, SCHEMA, rows), VERSIONING)
    return target_table


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("tiny_tasks")


@pytest.mark.usefixtures("either_join")
def test_upsert_rewrites_only_changed_partitions(spark, table):
    initial_folders = set(table.folders())
    batch = [("a", 6, "04"), ("c", 4, "05"), ("d", 6, None), (None, 2, "04")]
    for _ in range(2):
        merges.upsert(table, make_df(spark, SCHEMA, batch), VERSIONING)
        assert collect_sorted_tuples(table.read()) == [
            *[(None, 1, "02"), (None, 2, "04")],
            *[("a", 6, "04"), ("b", 5, "02"), ("c", 5, "03"), ("d", 6, None)],
        ]
    assert {
        partition_of(folder) for folder in initial_folders & set(table.folders())
    } == {"02", "03"}
    assert "01" not in map(partition_of, table.folders())


def test_inserts_add_folders_until_partition_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(merges, "MAX_FOLDERS_PER_PARTITION", 3)
    folder_counts = []
    for key in "xyz":
        merges.upsert(table, make_df(spark, SCHEMA, [(key, 1, "01")]), VERSIONING)
        folder_counts.append(list(map(partition_of, table.folders())).count("01"))
    assert folder_counts == [2, 3, 1]
    assert table.read(["01"]).count() == 4


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("partition_by", ["month", None])
def test_small_updates_use_delete_markers_until_compaction(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(merges, "MAX_FOLDERS_PER_PARTITION", 5)
    table = Table(spark, str(tmp_path), partition_by)
    rows_by_key = {
        key: (key, 1, "01" if key < "k" else None) for key in "abcdefghijklmnopqrst"
    }
    merges.upsert(table, make_df(spark, SCHEMA, list(rows_by_key.values())), VERSIONING)
    initial_folders = set(table.folders())

    def merge_and_verify(merge, *batch: tuple) -> None:
        merge(make_df(spark, SCHEMA, list(batch)))
        rows_by_key.update((row[0], row) for row in batch)
        assert collect_sorted_tuples(table.read()) == sorted(rows_by_key.values())

    merge_and_verify(
        lambda batch: merges.upsert(table, batch, VERSIONING),
        ("a", 2, None),
        ("t", 2, "01"),
    )
    merge_and_verify(
        lambda batch: merges.replace_groups(table, batch, ["key"]),
        ("a", 0, "01"),
        ("b", 0, None),
    )
    assert initial_folders < set(table.folders())
    merge_and_verify(
        lambda batch: merges.upsert(table, batch, VERSIONING), ("c", 3, "01")
    )
    assert len(table.folders()) == len(initial_folders)


def test_failed_write_preserves_existing_rows(spark, table):
    initial_rows = collect_sorted_tuples(table.read())
    failing_df = table.read().withColumn(
        "version", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == initial_rows


def test_dataframe_retains_snapshot_after_table_overwrite(table):
    snapshot_df = table.read()
    folders = table.folders()
    table.replace(snapshot_df.limit(0))
    assert (snapshot_df.count(), table.read().count()) == (5, 0)
    assert table.read().dtypes == snapshot_df.dtypes
    assert find_unreferenced_folders(table) == [
        f"{table.path}/{folder}" for folder in folders
    ]


@pytest.mark.usefixtures("either_join")
def test_replace_groups_deletes_groups_without_replacement_rows(spark, table):
    groups = make_df(spark, "key string", [("a",), ("b",), (None,)])
    merges.replace_groups(
        table, make_df(spark, SCHEMA, [("a", 1, "03")] * 2), ["key"], groups
    )
    assert collect_sorted_tuples(table.read()) == [("a", 1, "03")] * 2 + [
        ("c", 5, "03"),
        ("d", 5, None),
    ]


def test_replayed_micro_batch_is_appended_once(spark, table):
    for batch_id in (0, 0, 1):
        merges.append_idempotent(
            table, make_df(spark, SCHEMA, [("x", batch_id, "01")]), batch_id
        )
    assert table.read().count() == 7


def test_derived_table_refreshes_only_changed_partitions(spark, table, tmp_path):
    counts_table = Table(spark, str(tmp_path / "counts"), "month")
    recomputed_row_counts = []

    def count_by_month(df):
        recomputed_row_counts.append(df.count())
        return df.groupBy("month").count()

    merges.refresh_derived_table(counts_table, table, count_by_month)
    merges.upsert(table, make_df(spark, SCHEMA, [("a", 6, "03")]), VERSIONING)
    merges.refresh_derived_table(counts_table, table, count_by_month)
    merges.refresh_derived_table(counts_table, table, count_by_month)
    assert recomputed_row_counts == [5, 2]
    assert collect_sorted_tuples(counts_table.read()) == [
        (None, 1),
        ("02", 2),
        ("03", 2),
    ]


def test_second_write_to_same_manifest_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_latest_run_is_last_successful_run(spark, tmp_path):
    for _ in range(2):
        with publishing(spark, str(tmp_path)) as completed_run_dir:
            pass
    with pytest.raises(ZeroDivisionError), publishing(
        spark, str(tmp_path)
    ) as failed_run_dir:
        Path(failed_run_dir).mkdir()
        raise ZeroDivisionError
    assert get_latest_run_dir(spark, str(tmp_path)) == completed_run_dir


def test_cluster_session_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
