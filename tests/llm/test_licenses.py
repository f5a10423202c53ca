import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_sentence
from tests.support import collect_sorted_tuples


def bigrams(text: str) -> set[tuple]:
    words = re.findall("[a-z0-9]+", text.lower())
    return set(zip(words, words[1:]))


def dice_coefficient(left: set, right: set) -> float:
    return 2 * len(left & right) / (len(left) + len(right))


def best_dice_score(text: str, template: str) -> float:
    """Return the highest Dice score over the full text and its template-length sliding windows."""
    words = text.split()
    window_size = len(template.split())
    windows = (
        " ".join(words[i : i + window_size])
        for i in range(len(words) - window_size + 1)
    )
    return max(
        dice_coefficient(bigrams(candidate), bigrams(template))
        for candidate in (text, *windows)
    )


def test_detects_every_template_in_source_file_comment(spark, assert_native):
    def make_source_file(license_text: str) -> str:
        comment = textwrap.indent(
            textwrap.fill(" ".join(license_text.upper().split()), 70), " * "
        )
        return f"/* Copyright (c) 2020 Some One\n *\n{comment}\n */\n{generate_sentence(1, 300)}"

    matches_df = scan_licenses(
        documents(spark, [make_source_file(template.text) for template in TEMPLATES])
    )
    expected = [
        (doc_id, t.license_id, t.category, 1.0) for doc_id, t in enumerate(TEMPLATES)
    ]
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "license_id", "category", "dice")
        == expected
    )
    assert_native(matches_df)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    templates = [
        Template(f"own-{n:03}", "permissive", generate_sentence(n, n))
        for n in (2, 3, 7, 16, 33, 120)
    ]
    rng, texts = random.Random(1), []
    for seed in range(300):
        sampled_words = [
            w
            for w in rng.choice(templates).text[:-1].split()
            if rng.random() > seed % 4 / 12
        ]
        texts.append(
            " ".join(
                sampled_words * rng.randint(1, 2)
                + generate_sentence(-seed, seed % 9)[:-1].split()
            )
        )

    scores = [
        max((best_dice_score(text, t.text), t.license_id) for t in templates)
        for text in texts
    ]
    expected = [
        (doc_id, *(best if best[0] >= threshold else (None, None)))
        for doc_id, best in enumerate(scores)
    ]
    matches_df = scan_licenses(documents(spark, texts), templates, threshold)
    assert collect_sorted_tuples(matches_df, "doc_id", "dice", "license_id") == expected
    assert 50 < sum(row[1] is not None for row in expected) < 280


def test_detects_notices_at_any_position_and_none_in_edge_case_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "© 2019 Some Firm All rights reserved"),
        (
            1,
            f"{generate_sentence(1, 30_000)} Released under the MIT licence. {generate_sentence(2, 9)}",
        ),
        (2, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License v2.0"),
        (2, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License v2.0"),
        (2, "She was licensed under the law to drive, and all seats were reserved."),
    ]
    matches_df = scan_licenses(
        documents(spark, rows).withColumn("passage", F.lit(None))
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "licenses") == [
        (None, ["All-Rights-Reserved"]),
        (1, ["MIT"]),
        (2, []),
        (2, ["Apache-2.0", "CC-BY-NC-4.0"]),
        (2, ["Apache-2.0", "CC-BY-NC-4.0"]),
        *((doc_id, []) for doc_id, _ in enumerate(EDGE_CASE_TEXTS, 100)),
    ]


def test_detects_every_template_across_paragraphs_and_mid_sentence(spark):
    def embed_in_text(license_text: str) -> str:
        paragraphs = "\n\n".join(textwrap.wrap(" ".join(license_text.split()), 200))
        return f"{generate_sentence(1, 50)[:-1]} {paragraphs.rstrip('.')} {generate_sentence(2, 400)}"

    matches_df = scan_licenses(
        documents(spark, [embed_in_text(template.text) for template in TEMPLATES])
    )
    expected = [
        (doc_id, [template.license_id], 1.0)
        for doc_id, template in enumerate(TEMPLATES)
    ]
    assert collect_sorted_tuples(matches_df, "doc_id", "licenses", "dice") == expected


def test_detects_inline_notice_that_names_a_license(spark):
    notices = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Foo, released under the MIT License.": ["MIT"],
        "© 2020 Foo, licenced under the ISC licence and released under CC BY-NC 4.0 too": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        "Her money was then distributed under the terms of the will that she had left.": [],
    }
    matches_df = scan_licenses(documents(spark, notices))
    assert collect_sorted_tuples(matches_df, "doc_id", "licenses") == list(
        enumerate(notices.values())
    )


def test_breaks_ties_by_highest_license_id(spark):
    tied_templates = [
        Template(name, "permissive", "use it as you like") for name in "bca"
    ]
    assert scan_licenses(
        documents(spark, ["Use it as you like!"]), tied_templates
    ).first().licenses == ["c"]
