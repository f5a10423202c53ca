"""Rule-based document quality filtering, using only DataFrame operations.

The text is scanned once to build a metrics table: one row per document with its quality metrics and
one failure bit per rule. A policy is a versioned bitmask over those bits, so evaluating another
policy or running a rule ablation needs only the stored metrics.

Null or empty text scores zero on every metric and fails only ``too_few_words``. A metric equal to
its threshold passes. Other edge cases follow the package conventions.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    has_word,
    let,
    texts,
    unwrap_documents,
    split_words,
    wrap_documents,
)
from tallyhouse.operators.reshape import with_column_evaluated_once

WINDOW_WORDS = 5

# English insults that mark a text as abusive when several occur in it.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)

# Additional insults by language. A text may mix languages, so it is checked against every list.
INSULTS = {
    "en": (
        "arsehole",
        "buffoon",
        "clown",
        "dickhead",
        "dimwit",
        "douchebag",
        "halfwit",
        "jackass",
        "lowlife",
        "motherfucker",
        "nitwit",
        "shithead",
        "slut",
        "trash",
        "twat",
        "wanker",
        "whore",
    ),
    "de": (
        "abschaum",
        "arschloch",
        "dreckskerl",
        "dummkopf",
        "ekelhaft",
        "erbärmlich",
        "hurensohn",
        "idioten",
        "mistkerl",
        "schlampe",
        "schwachkopf",
        "trottel",
        "versager",
        "vollidiot",
        "wichser",
    ),
    "es": (
        "asquerosa",
        "asqueroso",
        "cabrón",
        "cretino",
        "escoria",
        "estúpida",
        "estúpido",
        "gilipollas",
        "idiota",
        "imbécil",
        "patético",
        "payaso",
        "pendejo",
        "puta",
    ),
    "fr": (
        "abruti",
        "bouffon",
        "connard",
        "connasse",
        "crétin",
        "débile",
        "dégueulasse",
        "enculé",
        "enfoiré",
        "idiote",
        "imbécile",
        "minable",
        "salaud",
        "salope",
    ),
}


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that is true when a document fails. Never reuse a bit."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "too_many_words", "n_words > 100000"),
    Rule(3, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(4, "symbols", "10 * n_symbols > n_words"),
    Rule(5, "duplicate_lines", "3 * n_dup_lines > n_lines"),
    Rule(6, "letterless_words", "5 * n_letterless_words > n_words"),
    Rule(7, "shouting", "2 * n_capitals > word_chars"),
    Rule(8, "digits", "10 * n_digits > 3 * word_chars"),
    Rule(9, "stuttering", "4 * n_doubled_words > n_words"),
    Rule(10, "bullet_lines", "10 * n_bullet_lines > 9 * n_lines"),
    Rule(11, "ellipsis_lines", "10 * n_ellipsis_lines > 3 * n_lines"),
    Rule(12, "unfinished_lines", "8 * n_finished_lines < n_lines"),
    Rule(13, "broken_encoding", "100 * n_broken_chars > word_chars"),
    Rule(14, "placeholder_text", "n_placeholders > 0"),
    Rule(
        15, "abusive_words", "n_abusive_words >= 2 AND 500 * n_abusive_words > n_words"
    ),
    Rule(
        16,
        "insults",
        "n_insults > 0 AND n_insults + n_abusive_words >= 2"
        " AND 500 * (n_insults + n_abusive_words) > n_words",
    ),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject documents. Published versions are immutable.

    ``insults`` holds the words that the ``insults`` rule counts in addition to ``ABUSIVE_WORDS``.
    """

    version: int
    rules: frozenset[str]
    insults: frozenset[str] = frozenset().union(*INSULTS.values())

    def __post_init__(self):
        if unknown := self.rules - {rule.name for rule in RULES}:
            raise ValueError(f"Unknown rules: {sorted(unknown)}")

    def extended(self, *rules: str) -> "Policy":
        """Return the next policy version with the given rules added."""
        return Policy(self.version + 1, self.rules.union(rules), self.insults)

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to the rules that this policy enforces."""
        mask = sum(rule.mask for rule in RULES if rule.name in self.rules)
        return F.col("failure_bits").bitwiseAND(mask)

    def keeps(self) -> Column:
        return self.failures() == 0


MINIMAL = Policy(1, frozenset({"too_few_words", "repeated_passages"}))
STANDARD = MINIMAL.extended(
    "odd_word_length",
    "symbols",
    "duplicate_lines",
    "letterless_words",
    "shouting",
    "digits",
    "stuttering",
    "bullet_lines",
    "ellipsis_lines",
    "broken_encoding",
    "placeholder_text",
    "abusive_words",
)
STRICT = STANDARD.extended("too_many_words", "unfinished_lines")
MULTILINGUAL = Policy(4, STANDARD.rules | {"insults"})


def build_quality_metrics(
    docs: DataFrame, insults: Collection[str] = MULTILINGUAL.insults
) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and ``failure_bits``, without a shuffle.

    A policy with custom ``insults`` requires metrics built with the same word list.
    """
    return _with_quality_metrics(texts(docs), insults).select("doc_id", "entry.*")


def verdicts(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` (names of failed enforced rules)."""
    failed_rules = [
        F.when(policy.failures().bitwiseAND(rule.mask) != 0, rule.name)
        for rule in RULES
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )


def compute_ablations(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Measure the effect of toggling each rule individually in a policy.

    Returns ``rule``, ``enforced``, ``n_failed``, the baseline ``n_kept``, and ``n_kept_switched``
    and ``n_words_switched`` for the documents retained with that rule toggled.
    """
    counts_by_bitmask = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    def ablate_rule(rule: Rule) -> Column:
        toggled_policy = Policy(policy.version, policy.rules ^ {rule.name})
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("enforced"),
            sum_if("docs", F.col("failure_bits").bitwiseAND(rule.mask) != 0).alias(
                "n_failed"
            ),
            sum_if("docs", policy.keeps()).alias("n_kept"),
            sum_if("docs", toggled_policy.keeps()).alias("n_kept_switched"),
            sum_if("words", toggled_policy.keeps()).alias("n_words_switched"),
        )

    return counts_by_bitmask.agg(
        F.array(*map(ablate_rule, RULES)).alias("rules")
    ).select(F.inline("rules"))


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the documents that pass a policy, computing their metrics in the same scan."""
    evaluated = _with_quality_metrics(wrap_documents(docs), policy.insults).select(
        "*", "entry.failure_bits"
    )
    return unwrap_documents(evaluated.filter(policy.keeps()))


def _with_quality_metrics(df: DataFrame, insults: Collection[str]) -> DataFrame:
    """Add an ``entry`` struct with the quality metrics and failure bits for ``text``."""
    text = F.col("text")
    # A cheap regex prefilter lets most texts skip both insult counts.
    insult_pattern = rf"(?<![a-z])(?iu:(?:{_build_word_pattern({*ABUSIVE_WORDS, *insults})})s?)(?![a-z])"
    parsed_text = F.struct(
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        text.rlike(insult_pattern).alias("may_insult"),
    )
    counts = let(parsed_text, lambda parsed: _compute_metrics(text, parsed, insults))
    with_metrics = with_column_evaluated_once(df, "counts", counts).select(
        *df.columns, "counts.*"
    )
    rule_bits = [
        F.shiftleft(F.expr(rule.fails_if).cast("bigint"), rule.bit) for rule in RULES
    ]
    failure_bits = reduce(lambda left, right: left.bitwiseOR(right), rule_bits).alias(
        "failure_bits"
    )
    entry = F.struct(*with_metrics.columns[len(df.columns) :], failure_bits)
    return with_metrics.select(*df.columns, entry.alias("entry"))


def _build_word_pattern(words: Collection[str]) -> str:
    """Build a regex alternation of the words, grouped by first letter to reduce backtracking."""
    groups = (
        f"{re.escape(initial)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for initial, group in groupby(sorted(filter(None, words)), lambda word: word[0])
    )
    return "|".join(groups) or "(?!)"


def _compute_metrics(text: Column, parsed: Column, insults: Collection[str]) -> Column:
    words, lines = parsed["words"], parsed["lines"]

    def count_matches(pattern: str) -> Column:
        return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))

    def count_insults(pattern: str) -> Column:
        return F.when(parsed["may_insult"], count_matches(pattern)).otherwise(0)

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    extra_insults_pattern = _build_word_pattern(
        {word.lower() for word in insults}.difference(ABUSIVE_WORDS)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches("[0-9]"),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦▪]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?s)^(?>.*\S)(?<=\.\.\.|…)"),
        "n_finished_lines": count_matching_lines(
            r"""(?s)^(?>.*\S)(?<=[.!?…"'”»)。！？])"""
        ),
        "n_broken_chars": count_matches(r"[\x00-\x08\x0E-\x1F\ufffd]"),
        "n_placeholders": count_matches("(?i)lorem ipsum"),
        "n_abusive_words": count_insults(
            rf"(?i)(?<![^\s\p{{Punct}}])(?:{'|'.join(ABUSIVE_WORDS)})s?\b"
        ),
        "n_insults": count_insults(
            rf"(?iu)(?<![^\s\p{{Punct}}¡¿«„“‘’])(?:{extra_insults_pattern})s?(?![\p{{L}}\d])"
        ),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
        )
        n_covered = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_until_next), F.lit(0), lambda acc, n: acc + n
        )

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(ngrams, count_from_ngrams)
    ).otherwise(0)
