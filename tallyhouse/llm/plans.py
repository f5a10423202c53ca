"""Query plans that run each corpus operator on a landing directory with production settings.

Each plan reads the full ``documents`` or ``pages`` table. Token ids and other large outputs are
reported as checksums, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import quality_rules
from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.corpus import stored
from tallyhouse.llm.exact_dedup import ExactDeduplicator
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.token_shards import write_token_shards
from tallyhouse.sources.landing import read_table
from tallyhouse.workspace import new_scratch_table_path

# End-of-document token ids for token shards and packed sequences.
SHARD_END_ID = 2
SEQUENCE_END_ID = 1

# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines from documents, keeping the first occurrence."""
    return dedup_lines(_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics with the minimal and multilingual policy results."""
    metrics = stored(quality_rules.build_quality_metrics(_documents(spark, data_dir)))
    evaluated = quality_rules.verdicts(metrics, quality_rules.MULTILINGUAL).withColumn(
        "base_failed", ~quality_rules.MINIMAL.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how toggling each rule changes what the standard policy retains."""
    return quality_rules.compute_ablations(
        quality_rules.build_quality_metrics(_documents(spark, data_dir))
    )


def token_shard_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read them back and return one row per document."""
    path = output_dir or new_scratch_table_path(spark)
    shards = write_token_shards(_documents(spark, data_dir), path, SHARD_END_ID)
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clustered = find_near_duplicates(_documents(spark, data_dir))
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return with_crc(pack_documents(_documents(spark, data_dir), SEQUENCE_END_ID)).drop(
        "ids"
    )


def with_crc(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``.

    Also returns counts and a digest of the secrets detected by regex alone.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    pattern_spans = filter_spans(*PATTERN_KINDS)
    return scan_secrets(_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("bigint").alias("n_confirmed"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical one for its text, resuming from ``output_dir`` if given."""
    job = ExactDeduplicator(
        spark,
        output_dir or new_scratch_table_path(spark),
        f"{data_dir}/documents.parquet",
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return job.run().select("doc_id", "keep_id", "group_size", "kept", digest)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_documents(_documents(spark, data_dir), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
