"""Remove exact and near-duplicate lines across a corpus.

Lines are split on ``\\n`` and compared without normalisation. Two lines are linked if they are
equal, or if they share a MinHash band and their character shingles pass the exact Jaccard test.
Only the first line of each connected component is kept, ordered by ``doc_id`` (nulls first) and
then line number. Only DataFrame operations are used; no Python runs on the executors.

Lines with no words are always kept, so null and empty texts are unchanged. Rows with the same
``doc_id`` and ``text`` count as one document and get the same result; different texts with the same
ID are ordered by their hash. Other edge cases follow the package-wide conventions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    has_word,
    hot_keys_from_sizes,
    let,
    stored,
    unwrap_documents,
    wrap_documents,
)
from tallyhouse.llm.minhash import (
    MinHashConfig,
    find_shared_buckets,
    find_similar_components,
)
from tallyhouse.llm.union_find import with_root
from tallyhouse.operators.skew import HotKeys


def dedup_lines(docs: DataFrame, minhash: MinHashConfig = MinHashConfig()) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_removed``.

    ``removed`` lists each removed ``line_no`` (zero-based) with the ``kept_doc_id`` and
    ``kept_line_no`` of its component's canonical line.
    """
    annotated_docs = _with_removals(docs, minhash)
    removed = F.coalesce("removed", F.array())
    return annotated_docs.select(
        "doc_key.doc_id",
        F.coalesce(_remaining_text(), "text").alias("text"),
        (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1)
        .cast("bigint")
        .alias("n_lines"),
        F.size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed"),
    )


def remove_duplicate_lines(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Remove duplicate lines, dropping any document that loses all of its words."""
    annotated_docs = _with_removals(docs, minhash).withColumn(
        "remaining", _remaining_text()
    )
    remaining = F.col("remaining")
    return unwrap_documents(
        annotated_docs.filter(remaining.isNull() | has_word(remaining)), remaining
    )


def _with_removals(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Wrap the documents and add ``removed``, which is null if no lines are removed."""
    wrapped_docs = wrap_documents(docs)
    lines = _lines(wrapped_docs)
    candidates = _find_candidate_lines(stored(minhash.buckets(lines)))
    hot_lines = hot_keys_from_sizes(candidates, "node", "copies")
    occurrences = _find_occurrences(lines, candidates, hot_lines)
    canonical_lines = _select_canonical_lines(occurrences, candidates, minhash)
    with_canonical = hot_lines.salted_join(
        occurrences.drop("string"),
        canonical_lines.hint("shuffle_hash"),
        on=["node", "check"],
    )
    removal = F.struct(
        "place.line_no",
        F.col("keeper.doc_key.doc_id").alias("kept_doc_id"),
        F.col("keeper.line_no").alias("kept_line_no"),
    )
    removals = stored(
        with_canonical.filter(F.col("place") != F.col("keeper"))
        .groupBy("place.doc_key")
        .agg(
            F.sort_array(F.collect_set(removal)).alias("removed"),
            F.count("*").alias("weight"),
        )
    )
    hot_docs = hot_keys_from_sizes(removals, "doc_key", "weight")
    return hot_docs.salted_join(
        wrapped_docs, removals.drop("weight").hint("shuffle_hash"), "left"
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Return the hash (``node``), location (``place``) and ``string`` of each line with a word."""
    lines = docs.select(
        "doc_key", F.posexplode(F.split("text", "\n")).alias("line_no", "string")
    )
    return lines.filter(has_word(F.col("string"))).select(
        F.xxhash64("string").alias("node"),
        F.struct("doc_key", "line_no").alias("place"),
        "string",
    )


def _find_candidate_lines(signatures: DataFrame) -> DataFrame:
    """Return the distinct duplicate candidates, with their ``copies`` and shared ``buckets``."""
    exact_duplicates = signatures.select("node", "copies").filter(F.col("copies") > 1)
    return stored(
        exact_duplicates.join(find_shared_buckets(signatures), "node", "full").fillna(
            1, ["copies"]
        )
    )


def _find_occurrences(
    lines: DataFrame, candidates: DataFrame, hot_lines: HotKeys
) -> DataFrame:
    """Return each occurrence of a candidate line, with its string if it needs a similarity check.

    ``node`` and ``check`` together form a 128-bit digest of the line.
    """
    lookup = candidates.select("node", F.isnotnull("buckets").alias("is_banded"))
    occurrences = hot_lines.salted_join(lines, lookup.hint("shuffle_hash"))
    checksum = F.xxhash64(F.lit("check"), "string").alias("check")
    string = F.when(F.col("is_banded"), F.col("string")).alias("string")
    return stored(occurrences.select("node", "place", checksum, string))


def _select_canonical_lines(
    occurrences: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Map each candidate to the location of its component's canonical line (``keeper``)."""
    first_occurrence = F.min(F.struct("place", "check", "string")).alias("first")
    first_occurrences = (
        occurrences.groupBy("node").agg(first_occurrence).join(candidates, "node")
    )
    distinct_lines = stored(
        first_occurrences.select("node", "first.*", "copies", "buckets")
    )
    forest = find_similar_components(
        distinct_lines.filter(F.isnotnull("buckets")), minhash
    )
    lines_with_root = with_root(distinct_lines, forest, "node", "root", at_most=1)
    canonical_by_root = lines_with_root.groupBy("root").agg(
        F.min("place").alias("keeper")
    )
    canonical_lines = HotKeys(forest, "root").salted_join(
        lines_with_root, canonical_by_root
    )
    return stored(canonical_lines.select("node", "check", "keeper"))


def _remaining_text() -> Column:
    """Return the text without the removed lines, or null if no lines were removed."""

    def join_kept_lines(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed.line_no")
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(F.isnotnull("removed"), let(F.split("text", "\n"), join_kept_lines))
