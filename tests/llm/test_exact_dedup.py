import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import ExactDeduplicator, sha256
from tallyhouse.llm.plans import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.support import make_arrow_table, collect_sorted_tuples

DEDUP_RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "raw docs"
    folder.mkdir()
    return folder


def write_batch(folder, name: str, rows: list[tuple]) -> None:
    table = make_arrow_table(
        "doc_id bigint, text string, digest int, locator int", rows
    )
    pq.write_table(table, folder / f"{name}.parquet", row_group_size=2)


def length_only(text):
    return F.length(text).cast("string").cast("binary")


def test_exact_duplicates_matches_reference_sql(spark, sample_dir, assert_native):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = sorted(conn.sql(EXACT_DUPLICATES_SQL).fetchall())
    result_df = exact_duplicates(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == expected
    assert_native(result_df)


@pytest.mark.parametrize("digest", [sha256, length_only])
def test_state_persists_across_runs_and_hash_collisions_are_not_merged(
    spark, tmp_path, source, tiny_tasks, digest
):
    write_batch(
        source, "a", [(5, "same"), (1, "once"), (2, "cat"), (50, "x" * 300_000)]
    )
    ExactDeduplicator(spark, tmp_path / "job", source, digest).run()
    duplicates = [(doc_id, "same") for doc_id in range(10, 30)]
    write_batch(
        source, "b", [*duplicates, (3, "Cat"), (4, "cat "), (40, "x" * 300_000)]
    )
    assert collect_sorted_tuples(
        ExactDeduplicator(spark, tmp_path / "job", source, digest).run(),
        *DEDUP_RESULT_COLUMNS,
    ) == [
        *((doc_id, doc_id, 1, True) for doc_id in (1, 2, 3, 4)),
        *((doc_id, 29, 21, doc_id == 29) for doc_id in (5, *range(10, 30))),
        (40, 50, 2, False),
        (50, 50, 2, True),
    ]
    assert list((tmp_path / "job").rglob("*.changelog"))


def test_treats_null_text_as_empty_and_deduplicates_identical_rows(
    spark, tmp_path, source
):
    write_batch(
        source, "a", [(1, None), (2, ""), (None, ""), (None, "x"), (3, "y"), (3, "y")]
    )
    result_df = ExactDeduplicator(spark, tmp_path / "job", source).run()
    assert collect_sorted_tuples(result_df, *DEDUP_RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 2, False),
        (3, 3, 2, True),
    ]
    assert result_df.filter("doc_id = 1").first().digest == hashlib.sha256().digest()


def test_replaying_failed_batch_is_idempotent(spark, tmp_path, source, fail_once):
    write_batch(source, "a", [(1, "x"), (2, "x")])
    fail_once("ledger")
    with pytest.raises(StreamingQueryException):
        ExactDeduplicator(spark, tmp_path / "job", source).run()
    result_df = ExactDeduplicator(spark, tmp_path / "job", source).run()
    assert collect_sorted_tuples(result_df, *DEDUP_RESULT_COLUMNS) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]


def test_fails_when_digest_match_cannot_be_verified(spark, tmp_path, source):
    write_batch(source, "a", [(1, "x")])
    ExactDeduplicator(spark, tmp_path / "job", source).run()
    (source / "a.parquet").rename(source / "b.parquet")
    with pytest.raises(StreamingQueryException, match="are gone"):
        ExactDeduplicator(spark, tmp_path / "job", source).run()
