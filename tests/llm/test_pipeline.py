import hashlib
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import plans
from tallyhouse.llm.corpus import stored
from tests.llm.support import unpack_token_ids, generate_sentence
from tests.support import make_arrow_table, make_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "doc_key",
    "others",
    "entry",
    "counts",
    "removed",
    "redacted",
    "ids",
    "a.b",
    "_salt",
)
PLANS = [
    plans.deduplicated_lines,
    plans.document_licenses,
    plans.quality_verdicts,
    plans.token_shard_index,
    plans.page_texts,
    plans.near_duplicate_groups,
    plans.packed_pieces,
    plans.document_secrets,
    plans.exact_duplicates,
    plans.bpe_round_trip,
]


def write_documents(data_dir, rows: list[tuple]) -> str:
    extra_columns = "".join(
        f", {name} int" for name in ("fingerprint", "start", "ids", "spans")
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA + extra_columns, rows),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("page_id bigint, url string, html string", []),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path, tokenizer):
    body = generate_sentence(1, 300)
    footer = generate_sentence(2, 40)
    other_body = generate_sentence(3, 50)
    rows = [
        (1, f"{body}\n{footer}"),
        (2, generate_sentence(4, 50).upper()),
        (3, f"{body}\n{footer}"),
        (4, f"{other_body}\n{footer[:-1]}!"),
        (5, f"{body} {footer}".replace(" ", "\t")),
        # Dummy password for testing.
        (6, f"{generate_sentence(5, 30)} password=hunter22 {generate_sentence(6, 30)}"),
    ]
    pieces = (
        corpus_pipeline.run(spark, write_documents(tmp_path, rows))
        .orderBy("doc_id", "start")
        .collect()
    )
    assert [
        (row.doc_id, tokenizer.decode(unpack_token_ids(row.ids)[:-1])) for row in pieces
    ] == [
        rows[0],
        (4, other_body),
        (6, rows[5][1].replace("hunter22", "[SECRET]")),
    ]


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("near_dedup", [None, 1, 3, 4]),
        ("secret_scan", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, name, staying):
    rows = [
        (None, generate_sentence(1, 20), None, None, None),
        (1, None, "en", "a", None),
        (2, "", None, "a", 0),
        *[(3, generate_sentence(3, 20), "en", None, -1)] * 2,
        (4, generate_sentence(4, 40_000), "de", "b", 5),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {column: F.lit(column) for column in CONFLICTING_COLUMNS}
    )
    result_df = stored(dict(corpus_pipeline.STAGES)[name](spark, docs_df, ""))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set(result_df.collect()) <= set(docs_df.collect())
    assert collect_sorted_tuples(result_df, "doc_id") == [*zip(staying)]


@pytest.mark.parametrize(
    "plan", [*PLANS, corpus_pipeline.run], ids=lambda plan: plan.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert stored(plan(spark, write_documents(tmp_path, []))).collect() == []


def test_ablation_counts_are_zero_for_empty_input(spark, tmp_path):
    ablations_df = plans.rule_ablations(spark, write_documents(tmp_path, []))
    assert set(
        collect_sorted_tuples(ablations_df, "n_failed", "n_kept", "n_kept_switched")
    ) == {(0, 0, 0)}


def test_plans_report_digests_of_operator_output(spark, tmp_path, library_ids):
    # Dummy token for testing.
    text = "é token: abcdef"
    data_dir = write_documents(tmp_path, [(9, text), (4, None)])
    token_ids = library_ids(text)

    def pack_token_ids(*extra_ids: int) -> bytes:
        return struct.pack(
            f"<{len(token_ids) + len(extra_ids)}I", *token_ids, *extra_ids
        )

    def sha256(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    n_tokens = len(token_ids)
    assert collect_sorted_tuples(plans.token_shard_index(spark, data_dir))[1] == (
        9,
        1,
        n_tokens + 1,
        zlib.crc32(pack_token_ids(2)),
    )
    assert collect_sorted_tuples(plans.packed_pieces(spark, data_dir))[1][:4] == (
        9,
        0,
        n_tokens + 1,
        zlib.crc32(pack_token_ids(1)),
    )
    digests = sha256(pack_token_ids()), sha256(text.encode())
    assert collect_sorted_tuples(plans.bpe_round_trip(spark, data_dir))[1] == (
        9,
        n_tokens,
        *digests,
    )
    spans = sha256(b"assign:2:15"), "assign:2:15"
    assert collect_sorted_tuples(plans.document_secrets(spark, data_dir))[1] == (
        9,
        1,
        0,
        0,
        *spans,
        0,
    )
    assert collect_sorted_tuples(plans.near_duplicate_groups(spark, data_dir))[0] == (
        4,
        "0" * 16,
        4,
        1,
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # Dummy credentials for testing.
    cases = [
        (f'😀 "API_key" : "{"ab" * 12}"', (1, 0, 1), "assign:3:39,hex:15:39"),
        (
            f"passwd=short mySecret=AKIA{'X' * 16}",
            (1, 1, 0),
            "assign:15:42,access:22:42",
        ),
        (f"{'0' * 23}apikey=qwerty", (1, 0, 1), "hex:0:24,assign:23:36"),
        (None, (0, 0, 0), ""),
    ]
    data_dir = write_documents(
        tmp_path, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    assert collect_sorted_tuples(plans.document_secrets(spark, data_dir)) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
