"""Detect licences by Dice similarity to templates, using only DataFrame operations.

A licence may be a whole document or a notice inside one, so the full text and each paragraph, line
and sentence are scored as separate passages. Passages and templates are normalised the same way
and compared as sets of word bigrams: ``dice = 2 * shared / (size + template_size)``.

A licence may also span paragraphs or be part of a sentence, so each template is also compared with
a sliding window of the same word count. A window must contain bigrams that distinguish the
template's licence from similar ones, and is suppressed if a better window overlaps most of it.

Each passage is assigned only to its best template. Ties go to the longer template and then to the
licence whose identifier sorts last. Null texts and texts of fewer than two words never match. Other
edge cases follow the package-wide conventions.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    doc_key,
    let,
    stored,
    text_or_empty,
    with_columns_evaluated_once,
)
from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.operators.reshape import with_column_evaluated_once
from tallyhouse.operators.skew import HotKeys, broadcast_if_small

# Paragraphs end at a line that contains only whitespace or comment markers.
_PASSAGE_DELIMITERS = (r"\n[ \t\r#*/;%-]*+\n", r"\n", r"\n|[.!?]\s")

# Parts that vary between copies of a licence: URLs and the holder after a copyright year.
_URL_PATTERN = r"https?://\S++"
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?:copyright|©)[ ©]*(?:\(c\) *)?\d{{4}}[^\n.]*?(?=all rights|[\n.]|${})"
)

# Maps patterns for spelling variants to their canonical form.
_SPELLINGS = {"licenc": "licens", r"\bv\.? ?(?=\d)": "version "}


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document: ``doc_id`` and its best match, if any reaches ``threshold``.

    The match columns are ``license_id``, ``category``, ``dice`` and the lowercased ``passage``;
    ``licenses`` lists every licence found in the document.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    keyed_docs = docs.select(doc_key(), text_or_empty())
    prepared_templates = _prepare_templates(docs.sparkSession, templates, threshold)
    prefix_bigrams = sorted(
        {bigram for (bigram,) in prepared_templates.select(F.explode("cues")).collect()}
    )
    normalized_docs = with_column_evaluated_once(
        keyed_docs, "whole", _normalize_text(F.col("text"), templates)
    )
    candidate_docs = stored(
        normalized_docs.filter(
            _has_prefix_bigram(_bigrams(F.col("whole")), prefix_bigrams)
        ).select("doc_key", "whole")
    )
    match = F.struct(
        "dice", "template_size", "license_id", "category", "is_unit", "passage"
    )
    passage_matches = (
        _match_passages(
            _find_candidate_passages(candidate_docs, prefix_bigrams),
            prepared_templates,
            threshold,
        )
        .withColumn("is_unit", F.lit(True))
        .groupBy("doc_key", "passage")
        .agg(F.max(match).alias("match"), F.count("*").alias("weight"))
        .drop("passage")
    )
    window_matches = (
        _select_best_windows(
            _match_windows(candidate_docs, prepared_templates, threshold)
        )
        .withColumn("is_unit", F.lit(False))
        .select("doc_key", match.alias("match"), "weight")
    )
    doc_matches = stored(
        passage_matches.unionByName(window_matches)
        .groupBy("doc_key")
        .agg(
            F.max("match").alias("best"),
            F.sort_array(F.collect_set("match.license_id")).alias("licenses"),
            F.max("weight").alias("weight"),
        )
    )
    hot_keys = HotKeys(doc_matches, "doc_key", weight="weight")
    return hot_keys.salted_join(
        keyed_docs.select("doc_key"), doc_matches, "left"
    ).select(
        "doc_key.doc_id",
        "best.license_id",
        "best.category",
        "best.dice",
        "best.passage",
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _build_variable_parts_pattern(templates: Sequence[Template]) -> str:
    """Build a regex for URLs and copyright holders. A holder match stops before licence text."""
    stop_patterns = {"licen[cs]"}
    for template in templates:
        text = re.sub(_COPYRIGHT_HOLDER_PATTERN.format(""), " ", template.text.lower())
        stop_patterns.update(map(r"\W+".join, pairwise(re.findall(r"[^\W_]+", text))))
    return (
        _URL_PATTERN
        + "|"
        + _COPYRIGHT_HOLDER_PATTERN.format(rf"|\b(?:{'|'.join(sorted(stop_patterns))})")
    )


def _normalize_text(text: Column, templates: Sequence[Template]) -> Column:
    """Lowercase the text, strip URLs and copyright holders, and normalise spelling variants."""
    text = F.regexp_replace(
        F.lower(text), _build_variable_parts_pattern(templates), " "
    )
    for variant, canonical in _SPELLINGS.items():
        text = F.regexp_replace(text, variant, canonical)
    return text


def _bigrams(text: Column) -> Column:
    """Return the bigrams of alphanumeric tokens, ignoring punctuation."""

    def build_bigrams(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.transform(
            first_words, lambda word, i: F.concat_ws(" ", word, words[i + 1])
        )

    return let(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), build_bigrams)


def _min_overlap_ratio(threshold: float) -> float:
    """Return the minimum fraction of either set that must overlap to reach the Dice threshold."""
    return threshold / (2 - threshold) * (1 - 1e-9)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template], threshold: float
) -> DataFrame:
    schema = pa.schema(dict.fromkeys(Template._fields, pa.string()))
    raw_templates = spark.createDataFrame(
        pa.Table.from_pylist([t._asdict() for t in templates], schema)
    )
    bigrams = _bigrams(_normalize_text(F.col("text"), templates))
    prepared = with_column_evaluated_once(raw_templates, "bigrams", bigrams).select(
        "license_id",
        "category",
        F.array_distinct("bigrams").alias("template_bigrams"),
        F.size("bigrams").alias("width"),
    )
    with_size = prepared.withColumn("template_size", F.size("template_bigrams"))
    return stored(with_size.withColumn("cues", _select_prefix_bigrams(threshold)))


def _select_prefix_bigrams(threshold: float) -> Column:
    """Select a template's bigrams for prefix filtering.

    The prefix has more bigrams than a match can be missing, so every match contains at least one.
    The longest bigrams are chosen because they tend to be the rarest.
    """
    size = F.col("template_size")
    by_length = F.transform(
        "template_bigrams", lambda x: F.struct(-F.length(x), x.alias("cue"))
    )
    prefix_length = (size - F.ceil(size * _min_overlap_ratio(threshold)) + 1).cast(
        "int"
    )
    return F.slice(F.sort_array(by_length)["cue"], 1, prefix_length)


def _has_prefix_bigram(bigrams: Column, prefix_bigrams: list[str]) -> Column:
    return F.exists(bigrams, lambda bigram: bigram.isin(prefix_bigrams))


def _find_candidate_passages(
    candidate_docs: DataFrame, prefix_bigrams: list[str]
) -> DataFrame:
    """Return the passages that contain a prefix bigram, with their ``bigrams``."""
    segments = F.concat(
        F.array("whole"),
        *(F.split("whole", delimiter) for delimiter in _PASSAGE_DELIMITERS),
    )
    passages = candidate_docs.select(
        "doc_key", F.explode(F.array_distinct(segments)).alias("passage")
    )
    bigrams = F.array_distinct(_bigrams(F.col("passage")))
    return with_column_evaluated_once(passages, "bigrams", bigrams).filter(
        _has_prefix_bigram(F.col("bigrams"), prefix_bigrams)
    )


def _match_windows(
    candidate_docs: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Match each template against sliding windows of its ``width``, recording each ``start``."""
    position = F.col("at")
    offset = F.col("offset")
    width = F.col("width")

    def count_shared(bigrams: Column) -> Column:
        return F.size(F.array_intersect(bigrams, "template_bigrams"))

    prefix_index = _with_distinguishing_bigrams(templates, threshold).withColumn(
        "cue", F.explode("cues")
    )
    candidates = (
        _extract_context_bigrams(candidate_docs, templates)
        .join(broadcast_if_small(prefix_index), "cue")
        .filter(
            count_shared(F.col("near"))
            >= F.col("template_size") * _min_overlap_ratio(threshold)
        )
    )

    # Generate each window only from its first prefix bigram, so it is scored once per template.
    preceding = F.reverse(F.slice("near", 1, position - offset))
    gap = F.array_position(
        preceding, F.get(F.array_intersect(preceding, "cues"), 0)
    ).cast("int")
    min_start = F.greatest(offset, position - F.least(width, gap) + 1)
    max_start = F.least(position, offset + F.size("near") - width)
    starts = F.explode(F.when(min_start <= max_start, F.sequence(min_start, max_start)))
    windows = with_columns_evaluated_once(
        candidates.withColumn("start", starts),
        window=F.slice("near", F.col("start") - offset + 1, width),
    )

    window = F.col("window")
    dice = (
        2
        * count_shared(window)
        / (F.size(F.array_distinct(window)) + F.col("template_size"))
    )
    second_words = F.transform(
        window, lambda bigram: F.substring_index(bigram, " ", -1)
    )
    return (
        windows.withColumn("dice", dice)
        .filter(F.col("dice") >= threshold)
        .filter(
            F.forall(
                "marks", lambda distinguishing: F.arrays_overlap(distinguishing, window)
            )
        )
        .withColumn(
            "passage",
            F.concat_ws(" ", F.substring_index(window[0], " ", 1), second_words),
        )
    )


def _with_distinguishing_bigrams(templates: DataFrame, threshold: float) -> DataFrame:
    """Add ``marks``: for each similar template of another licence, the bigrams only this one has.

    Without them, "distributed under the terms of the" followed by any word would match a licence.
    """
    prefix_index = templates.withColumn("bigram", F.explode("cues"))
    other_templates = templates.select(
        F.col("license_id").alias("rival_id"),
        F.col("template_bigrams").alias("rival"),
        F.explode("template_bigrams").alias("bigram"),
    )
    distinguishing = F.array_except("template_bigrams", "rival")
    size = F.col("template_size")
    is_similar = (F.size(distinguishing) > 0) & (
        size - F.size(distinguishing) >= size * _min_overlap_ratio(threshold)
    )
    is_confusable = is_similar & (F.col("rival_id") != F.col("license_id"))
    return stored(
        prefix_index.join(other_templates, "bigram")
        .groupBy(*templates.columns)
        .agg(F.collect_set(F.when(is_confusable, distinguishing)).alias("marks"))
    )


def _extract_context_bigrams(
    candidate_docs: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return each prefix bigram (``cue``) with its position (``at``) and context (``near``).

    The context starts at ``offset``. Its radius is the width of the widest template with that
    prefix bigram, which avoids copying the full text for every occurrence.
    """
    widths = templates.select(F.explode("cues").alias("cue"), "width")
    max_widths = dict(widths.groupBy("cue").max("width").collect())
    max_width_map = F.create_map(
        *(F.lit(x) for pair in max_widths.items() for x in pair)
    )

    def extract_contexts(bigrams: Column) -> Column:
        def build_context(bigram: Column, position: Column) -> Column:
            radius = max_width_map.cast("map<string, int>")[bigram]
            offset = F.greatest(position - radius + 1, F.lit(0))
            context = F.slice(bigrams, offset + 1, position + radius - offset)
            fields = (
                bigram.alias("cue"),
                position.alias("at"),
                offset.alias("offset"),
                context.alias("near"),
            )
            return F.when(bigram.isin(list(max_widths)), F.struct(*fields))

        return F.array_compact(F.transform(bigrams, build_context))

    return candidate_docs.select(
        "doc_key", F.inline(let(_bigrams(F.col("whole")), extract_contexts))
    )


def _select_best_windows(matches: DataFrame) -> DataFrame:
    """Greedily select windows by score, suppressing any that a selected window mostly overlaps."""
    fields = (
        "dice",
        "template_size",
        "license_id",
        "category",
        "passage",
        "start",
        "width",
    )

    def add_unless_suppressed(selected: Column, window: Column) -> Column:
        def suppresses(other: Column) -> Column:
            end = F.least(
                window["start"] + window["width"], other["start"] + other["width"]
            )
            return (
                2 * (end - F.greatest(window["start"], other["start"]))
                > window["width"]
            )

        return F.when(F.exists(selected, suppresses), selected).otherwise(
            F.concat(F.array(window), selected)
        )

    ranked = (
        matches.groupBy("doc_key", *fields)
        .count()
        .groupBy("doc_key")
        .agg(
            F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("windows"),
            F.max("count").alias("weight"),
        )
    )
    best_windows = F.aggregate(
        "windows", F.slice("windows", 1, 0), add_unless_suppressed
    )
    return ranked.select("doc_key", "weight", F.inline(best_windows))


def _match_passages(
    passages: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return the passage-template pairs whose Dice coefficient reaches ``threshold``.

    Only pairs within the size bounds implied by the threshold are compared. To find them with an
    equi-join, each template is exploded into every power-of-two size bucket its bounds overlap.
    """

    def get_size_bucket(n_bigrams: Column) -> Column:
        return F.floor(F.log2(n_bigrams))

    size = F.size("bigrams")
    template_size = F.col("template_size")
    bounds = template_size * _min_overlap_ratio(
        threshold
    ), template_size / _min_overlap_ratio(threshold)
    templates_by_size = templates.withColumn(
        "size_class", F.explode(F.sequence(*map(get_size_bucket, bounds)))
    )
    dice = (
        2
        * F.size(F.array_intersect("bigrams", "template_bigrams"))
        / (size + template_size)
    )
    return (
        passages.withColumn("size_class", get_size_bucket(size))
        .join(broadcast_if_small(templates_by_size), "size_class")
        .filter(size.between(*bounds))
        .withColumn("dice", dice)
        .filter(F.col("dice") >= threshold)
    )
