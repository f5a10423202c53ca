"""Shared helpers for corpus operators: document columns, word splitting and materialization."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys
from tallyhouse.settings import MAX_GROUP_ROWS, using_settings
from tallyhouse.workspace import spill

# A word is a sequence of characters other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` so other columns cannot conflict with an operator's."""
    return docs.select(doc_id(), text_or_empty())


def doc_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    The key sorts by id, nulls first.
    """
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``text``, packing the remaining columns into an ``others`` struct."""
    other_columns = F.struct("*").withField("text", F.col("text").isNotNull())
    return docs.select(doc_key(), text_or_empty(), other_columns.alias("others"))


def unwrap_documents(rows: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Undo ``wrap_documents``, updating the text and its length where ``new_text`` is not null."""
    schema = rows.schema["others"].dataType
    restored = {name: F.col("others")[name] for name in schema.names}
    restored["text"] = F.when(restored["text"], F.col("text"))
    if new_text is not None:
        restored["text"] = F.coalesce(new_text, restored["text"])
        if "n_chars" in restored:
            n_chars = F.length(new_text).cast(schema["n_chars"].dataType)
            restored["n_chars"] = F.coalesce(n_chars, restored["n_chars"])
    return rows.select(*(column.alias(name) for name, column in restored.items()))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def has_word(line: Column) -> Column:
    # Fast path: checking the first byte avoids the regex for most lines.
    return (F.ascii(F.substring(line.cast("binary"), 1, 1)) > 0x20) | line.rlike(
        WORD_CHARACTER
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in a separate plan node that the optimizer cannot collapse into later ones.

    Each column is evaluated once, and downstream expressions still use codegen even if the column
    is computed by a higher-order function.
    """
    aliased = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*aliased))))


def hot_keys_from_sizes(groups: DataFrame, key: str, size: str) -> HotKeys:
    """Find hot keys by filtering a pre-aggregated table of group sizes with one row per key."""
    limit = MAX_GROUP_ROWS.of(groups.sparkSession)
    return HotKeys(groups.filter(F.col(size) > limit), key, weight=size)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the shuffle files used to compute it."""
    with using_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return spill(rows)
