"""Quality filtering by weak supervision: rules vote, expectation-maximisation weighs them.

Each rule calls a document good, bad or abstains. How often each rule is right about
good and about bad documents is estimated without labels, from how the votes of
different rules agree. The posterior probability of being good then decides, instead
of a demand that every rule be passed. An abstention says nothing about a document. A
few plain limits (too short, too repetitive) hold before any vote.

Everything is an expression on the text column: no shuffle of texts, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.graphs import saved
from evenhand.sources.tables import read_table

WINDOW = 5
MOST_STEPS = 500
TOLERANCE = 1e-6
#: Before any vote is counted, a rule is taken to have been right in 8 votes of 10.
RIGHT_BEFORE, VOTES_BEFORE = 8, 10

#: A word of letters, with the usual marks around it.
_PLAIN_WORD = r"(?<!\S)[\"'(]?\p{L}[\p{L}'\u2019-]*[.,;:!?\"')]*(?!\S)"
_SENTENCE_END = r"[.!?][\"')]*(?!\S)"

#: Patterns whose matches are counted in the whole text.
_COUNTED = {"n_capital_words": "[A-Z][A-Z]+", "n_plain_words": _PLAIN_WORD, "n_sentences": _SENTENCE_END}

#: Per rule: the measure, and the conditions under which it votes bad and good.
RULES = {
    "length": ("n_words", "{0} < 50", "{0} >= 100"),
    "word_length": ("word_chars / nullif(n_words, 0)", "{0} < 3 or {0} > 10", "{0} between 4 and 8"),
    "symbols": ("n_symbols / nullif(n_words, 0)", "{0} > 0.1", "{0} < 0.03"),
    "plain_words": ("n_plain_words / nullif(n_words, 0)", "{0} < 0.8", "{0} > 0.9"),
    "sentences": ("n_words / (n_sentences + 1)", "{0} > 40", "{0} between 4 and 30"),
    "shouting": ("n_capital_words / nullif(n_words, 0)", "{0} > 0.3", "{0} < 0.1"),
    "repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", "{0} > 0.3", "{0} < 0.1"),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", "{0} > 0.1", "{0} < 0.05"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\x09-\\x0D]+"), "")


def _windows(words: Column) -> Column:
    """A hash of each window of five words, in order."""
    first = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(first, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that are found twice or more."""

    def repeated(ordered: Column) -> Column:
        same = lambda w, i, k: F.get(ordered, i + k)["hash"] == w["hash"]  # null beyond the ends
        return F.filter(ordered, lambda w, i: F.coalesce(same(w, i, 1), F.lit(False)) | ((i > 0) & same(w, i, -1)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    numbered = F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("place")))
    places = F.array_sort(F.transform(let(F.array_sort(numbered), repeated), lambda w: w["place"]))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(places, covered))


def measures(text: Column) -> Column:
    """What the rules look at, as one struct, from a text that is not null."""

    def of_words(words: Column) -> Column:
        return let(
            _windows(words),
            lambda windows: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _repeated_words(windows).cast("long").alias("n_repeat_words"),
            ),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\x09-\\x0D]"))
    return F.struct(
        let(_words(text), of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        *[F.regexp_count(text, F.lit(pattern)).cast("long").alias(name) for name, pattern in _COUNTED.items()],
    )


def _votes() -> list[Column]:
    """-1 for bad, 1 for good, 0 for an abstention; a rule whose measure is undefined abstains."""
    return [
        F.expr(f"case when {bad.format(f'({measure})')} then -1 when {good.format(f'({measure})')} then 1 else 0 end").alias(name)
        for name, (measure, bad, good) in RULES.items()
    ]


def _posterior(prior: float, accuracies: list[tuple[float, float]]) -> Column:
    """Probability of a good document given its votes, from ``fit_votes``."""
    odds = F.lit(prior / (1 - prior))
    for name, (of_good, of_bad) in zip(RULES, accuracies, strict=True):
        vote = F.col(name)
        odds *= F.when(vote == 1, of_good / (1 - of_bad)).when(vote == -1, (1 - of_good) / of_bad).otherwise(1.0)
    return odds / (1 + odds)


def fit_votes(patterns: dict[tuple[int, ...], int]) -> tuple[float, list[tuple[float, float]]]:
    """The share of good documents, and for each rule how often its votes on good and on bad ones are right.

    ``patterns`` maps each vote pattern that occurs (1 good, -1 bad, 0 abstains) to its
    number of documents: at most 3 to the number of rules, whatever the size of the
    corpus. Expectation-maximisation starts from the majority of each pattern's votes.
    Abstentions count neither way, and no rule is taken to be worse than chance: a
    vote for good never speaks against a document.
    """
    votes = np.array([*patterns], float).reshape(len(patterns), -1)
    n = np.array([*patterns.values()], float)
    says_good, says_bad = votes == 1, votes == -1
    ties = says_good.sum(1) == says_bad.sum(1)
    good = np.where(ties, 0.5, np.where(votes.sum(1) > 0, 0.95, 0.05))
    for _ in range(MOST_STEPS):
        prior = (n @ good + 1) / (n.sum() + 2)
        n_good, n_bad = n * good, n * (1 - good)
        of_good = (n_good @ says_good + RIGHT_BEFORE) / (n_good @ (says_good | says_bad) + VOTES_BEFORE)
        of_bad = (n_bad @ says_bad + RIGHT_BEFORE) / (n_bad @ (says_good | says_bad) + VOTES_BEFORE)
        of_good = np.maximum(of_good, 1 - of_bad)
        odds = says_good @ np.log(of_good / (1 - of_bad)) + says_bad @ np.log((1 - of_good) / of_bad)
        before, good = good, 1 / (1 + (1 - prior) / prior * np.exp(-odds))
        if np.allclose(before, good, rtol=0, atol=TOLERANCE):
            break
    return float(prior), list(zip(of_good.tolist(), of_bad.tolist(), strict=True))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Measures, votes and the posterior quality of each document.

    ``base_failed`` marks texts of fewer than ten words and texts of which more than
    a fifth of the words lie in repeated five-word windows. ``kept`` is false for
    those, else whether ``posterior`` reaches ``least`` or no rule votes for bad. The
    votes are weighed on the other texts only, where they matter.

    One row per row of ``docs``, repeated rows and null keys included. A null text
    counts as empty, and so fails. Other columns are ignored. An empty table gives
    an empty result.
    """
    docs = docs.select(F.col(key).alias("id"), measures(F.coalesce(F.col(text), F.lit(""))).alias("m"))
    docs = docs.select("id", "m.words.*", "m.lines.*", "m.n_symbols", *[f"m.{name}" for name in _COUNTED]).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    )
    docs = saved(docs.select("*", *_votes()))
    patterns = {tuple(row)[:-1]: row["count"] for row in docs.where("not base_failed").groupBy(*RULES).count().collect()}
    posterior = _posterior(*fit_votes(patterns)) if patterns else F.lit(None).cast("double")
    good = (F.col("posterior") >= least) | (F.least(*RULES) >= 0)
    return docs.withColumn("posterior", posterior).select(
        F.col("id").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & good).alias("kept"),
        "posterior",
        *[F.col(name).alias(f"vote_{name}") for name in RULES],
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth keeping, by the votes of quality rules."""
    return judge_quality(read_table(spark, root, "documents"))
