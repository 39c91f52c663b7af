"""Mixing sources by temperature: flatter shares than the natural ones, in even blocks.

A source with the share p of all tokens gets a weight in proportion to p to the power
of an exponent: 1 leaves the shares as they are, 0 makes all sources equal. Bisection
finds the largest exponent that reaches a wanted entropy, and a limit on how often a
source may be repeated holds in any case. No document is left out: the source that is
reduced most is taken once, the others more often.

Each source is laid out in a random order, as often as it is repeated, along a line
from 0 to 1, and the line is cut into blocks. So every block has the same mixture, and
the order within a block is random again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.sources.tables import read_table

SLICES = 256
BLOCK_TOKENS = 1 << 20


def _entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w)


def _weights(shares: list[float], exponent: float) -> list[float]:
    powers = [share**exponent for share in shares]
    return [power / sum(powers) for power in powers]


def _largest_exponent(fits) -> float:
    """The largest exponent from 0 to 1 that fits, if smaller ones do."""
    if fits(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if fits(middle) else (low, middle)
    return low


def mixture_epochs(tokens: list[int], evenness: float = 0.97, most_epochs: float = 2.0) -> list[float]:
    """How often to take each source, given its tokens: 1 or more, and ``most_epochs`` at most.

    ``evenness`` is the wanted entropy of the weights as a share of the largest possible.
    """
    shares = [n / sum(tokens) for n in tokens]
    if len(shares) < 2:
        return [1.0] * len(shares)
    exponent = _largest_exponent(lambda a: _entropy(_weights(shares, a)) >= evenness * math.log(len(shares)))
    spread = math.log(max(shares) / min(shares))
    if spread:
        exponent = max(exponent, 1 - math.log(most_epochs) / spread)
    ratios = [weight / share for weight, share in zip(_weights(shares, exponent), shares, strict=True)]
    return [ratio / min(ratios) for ratio in ratios]


def _tokens(text: str) -> Column:
    words = F.size(F.split(F.trim(F.col(text)), "[ \\x09-\\x0D]+"))
    return F.greatest(F.lit(1), F.coalesce(words, F.lit(1))).cast("long")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    evenness: float = 0.97,
    most_epochs: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with each row as often as its source is taken, and its place in the mixture.

    Adds ``mix_epoch`` (0 for the first time), ``mix_block`` and ``mix_order`` (random
    within a block); columns of these names are replaced. Blocks hold about
    ``BLOCK_TOKENS`` words. A source's tokens are summed in 256 slices of its random
    order, which makes the budgets exact up to the documents of a slice.

    Null is a source of its own; a text that is null or empty counts as one word.
    Repeated rows and null keys are rows like others. An empty table gives an empty
    result. One number for each source and slice comes to the driver.
    """
    kept = [name for name in docs.columns if name not in ("mix_epoch", "mix_block", "mix_order")]
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(text)).bitwiseAND((1 << 52) - 1) / F.lit(1 << 52)
    slice_number = F.floor(place * SLICES)
    slices = docs.groupBy(F.col(source).alias("mix_source"), slice_number.alias("slice")).agg(F.sum(_tokens(text)).alias("n"))
    by_source: dict = {}
    for row in slices.collect():
        by_source.setdefault(row["mix_source"], [0] * SLICES)[row["slice"]] = row["n"]
    totals = [sum(counts) for counts in by_source.values()]
    epochs = mixture_epochs(totals, evenness, most_epochs) if totals else []
    blocks = max(1, round(sum(n * e for n, e in zip(totals, epochs, strict=True)) / BLOCK_TOKENS))
    plan = []
    for (name, counts), total, times in zip(by_source.items(), totals, epochs, strict=True):
        before = [0.0]
        for n in counts:
            before.append(before[-1] + n / total)
        plan.append((name, times, before))
    kind = docs.schema[source].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(plan, f"mix_source {kind}, times double, before array<double>")

    number = F.floor(F.col("place") * SLICES)
    low, high = F.get("before", number), F.get("before", number + 1)
    done = low + (high - low) * (F.col("place") * SLICES - number)  # share of the source's tokens before this row
    last = F.greatest(F.lit(0), F.ceil(F.col("times") - done) - 1).cast("int")
    # The rows travel as one column, so that none of theirs clashes with those of the plan.
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), place.alias("place"))
    mixed = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "row", "times", done.alias("mix_done"), F.explode(F.sequence(F.lit(0), last)).alias("mix_epoch")
    )
    block = F.floor((F.col("mix_epoch") + F.col("mix_done")) / F.col("times") * blocks)
    return mixed.select(
        "row.*",
        "mix_epoch",
        F.least(block, F.lit(blocks - 1)).alias("mix_block"),
        F.xxhash64(F.lit(seed + 1), F.col("row")[key], F.col("row")[text], F.col("mix_epoch")).alias("mix_order"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training mixture of all documents: which one comes how often and in which block."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "mix_epoch", "mix_block", "mix_order")
