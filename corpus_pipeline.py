"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document schema.
Every result is checkpointed as Parquet in the shared folder and read back, so losing an executor
requires recomputing at most part of one stage.

All stages accept nulls in any column, texts of any length, duplicate rows, empty tables and extra
columns of any name; see each stage's docstring for how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import stored
from tallyhouse.llm.line_dedup import remove_duplicate_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.plans import SEQUENCE_END_ID, with_crc
from tallyhouse.llm.quality_rules import MULTILINGUAL, filter_by_policy
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.simhash import SimHashConfig, drop_near_duplicates
from tallyhouse.sources.landing import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the multilingual quality policy, including null and empty texts."""
    return filter_by_policy(docs, MULTILINGUAL)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left with no words.

    Null and empty texts are unchanged, null ids sort first, and duplicate rows get the same result.
    """
    return remove_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id (nulls last) in each group.

    Null and empty texts form one group, as do exact duplicate rows.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences; a null or empty text yields only the end token."""
    return with_crc(pack_documents(docs, SEQUENCE_END_ID))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a landing folder's ``documents`` table and return the packed output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
