import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import stored
from tallyhouse.llm.quality_rules import (
    MINIMAL,
    MULTILINGUAL,
    RULES,
    STANDARD,
    STRICT,
    Policy,
    compute_ablations,
    build_quality_metrics,
    filter_by_policy,
    verdicts,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_sentence, split_words
from tests.support import collect_sorted_tuples

CLEAN_TEXT = generate_sentence(1, 60)
ALL_RULES = MULTILINGUAL.extended(*STRICT.rules)

# One synthetic failing text per rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_sentence(1, 9),
    "repeated_passages": f"{CLEAN_TEXT} {generate_sentence(2, 9)} {generate_sentence(2, 9)}",
    "too_many_words": generate_sentence(1, 100_001),
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "duplicate_lines": f"{CLEAN_TEXT}\nHello.\nHello.\nHello.",
    "letterless_words": CLEAN_TEXT.replace(" ", " --- "),
    "shouting": CLEAN_TEXT.upper(),
    "digits": CLEAN_TEXT.replace(" ", "1234 "),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "bullet_lines": "\n".join(f" • {generate_sentence(seed, 12)}" for seed in range(5)),
    "ellipsis_lines": f"{CLEAN_TEXT}.. \n{generate_sentence(2, 9)}",
    "unfinished_lines": CLEAN_TEXT[:-1],
    "broken_encoding": CLEAN_TEXT.replace("e", "\ufffd"),
    "placeholder_text": f"Lorem ipsum {CLEAN_TEXT}",
    "abusive_words": f"Stupid idiots, {CLEAN_TEXT}",
    "insults": f"Stupid clown, {CLEAN_TEXT}",
}


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark, sample_texts, assert_native):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "<", "\r"], [9, 9, 2, 1, 1], k=n))
        for n in range(80)
    ]
    texts = EDGE_CASE_TEXTS + random_texts + sample_texts
    metrics_df = build_quality_metrics(
        documents(spark, texts).withColumn("n_words", F.lit(None))
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_sorted_tuples(metrics_df, *columns) == [
        (doc_id, *compute_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_native(metrics_df)


def test_each_rule_rejects_only_its_failing_example(spark):
    verdicts_df = verdicts(
        build_quality_metrics(
            documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT])
        ),
        ALL_RULES,
    )
    assert list(FAILING_TEXT_BY_RULE) == [rule.name for rule in RULES]
    assert [
        row[1:]
        for row in collect_sorted_tuples(verdicts_df, "doc_id", "kept", "failed_rules")
    ] == [
        *((False, [name]) for name in FAILING_TEXT_BY_RULE),
        (True, []),
    ]


def test_boundary_values_pass_and_empty_texts_fail_one_rule(spark):
    boundary_text = f"{generate_sentence(1, 40)} {generate_sentence(2, 5)} {generate_sentence(2, 5)}"
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, generate_sentence(1, 10)),
        (3, boundary_text),
    ]
    metrics_df = build_quality_metrics(documents(spark, rows))
    assert collect_sorted_tuples(metrics_df, "doc_id", "failure_bits") == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


@pytest.mark.parametrize("policy", [MINIMAL, STANDARD])
def test_ablations_match_reevaluation_with_one_rule_toggled(
    spark, sample_texts, policy
):
    metrics_df = stored(build_quality_metrics(documents(spark, sample_texts)))
    verdict_rows = verdicts(metrics_df, ALL_RULES).collect()
    doc_failures = [(set(row.failed_rules), row.n_words) for row in verdict_rows]
    ablations = compute_ablations(metrics_df, policy).collect()
    assert len(ablations) == len(RULES)
    for row in ablations:
        kept_word_counts = [
            n for rules, n in doc_failures if not rules & (policy.rules ^ {row.rule})
        ]
        assert (row.n_kept_switched, row.n_words_switched) == (
            len(kept_word_counts),
            sum(kept_word_counts),
        )
        assert row.n_failed == sum(row.rule in rules for rules, _ in doc_failures)
        assert row.n_kept == sum(not rules & policy.rules for rules, _ in doc_failures)


def test_standard_policy_agrees_with_labels(spark, sample_dir):
    verdicts_df = verdicts(
        build_quality_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("toxic = 0")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.95


def test_additional_insults_are_rejected_only_when_listed_in_policy(spark):
    # Synthetic insults for testing.
    prefixes = [
        "Trash clown",
        "CRÉTIN, enfoiré",
        "Trottel, Dummkopf",
        "¡Estúpido payaso!",
    ]
    prefixes += ["One clown", "Clowning, trashed", "Zorp, zorps"]
    docs_df = documents(spark, [f"{prefix} {CLEAN_TEXT}" for prefix in prefixes])
    custom_policy = Policy(5, MULTILINGUAL.rules, frozenset({"zorp"}))
    for policy, expected_ids in (
        (STANDARD, range(7)),
        (MULTILINGUAL, range(4, 7)),
        (custom_policy, range(6)),
    ):
        assert collect_sorted_tuples(filter_by_policy(docs_df, policy), "doc_id") == [
            (n,) for n in expected_ids
        ]


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="typo"):
        Policy(9, frozenset({"typo"}))
