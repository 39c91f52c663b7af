"""Removal of runs of lines that an earlier text, or the same text, already has.

A text is a sequence of line ids, and a run of lines is a prefix of one of its
suffixes. Prefix doubling gives every suffix names for its first 1, 2, 4, ... lines,
each from two names of half the length; two overlapping names identify a prefix of any
length between. Names are hashes of content, so that they need no global ranking.

A run counts once it holds enough words: one long line does, short lines only together.
Only the shortest such runs are compared, those that would fall short without their
first or their last line. Suffixes with equal names for a run are an interval of the suffix
array whose longest common prefix is at least that run. Longer common prefixes are
unions of such runs, so that maximal repeated runs go as a whole.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.graphs import saved
from evenhand.llm.quality_rules import let
from evenhand.sources.tables import read_table

LEAST_WORDS = 10
#: Names with more than one in this many of all runs are joined by broadcast; there are fewer such names.
COMMON_SHARE = 1000


def _lines(text: Column) -> Column:
    """The lines of a text that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\x09-\\x0D]"))


def _doubled(names: list[Column], most: int, body) -> Column:
    """``body`` of the names of all runs of 1, 2, 4, ... lines, up to ``most``."""
    distance = 1 << len(names) - 1
    if 2 * distance > most:
        return body(names)
    longer = F.transform(names[-1], lambda name, i: F.xxhash64(name, F.get(names[-1], i + distance)))
    return let(longer, lambda last: _doubled([*names, last], most, body))


def _run_lengths(words: Column, least: int, backwards: bool) -> Column:
    """For every line, how many lines from it on (or up to it) hold ``least`` words; 0 if the text ends before."""

    def length(i: Column) -> Column:
        found, total = F.lit(0), F.lit(0)
        start = F.struct(total.alias("words"), found.alias("lines"))

        def add(state: Column, step: Column) -> Column:
            more = F.get(words, i - step if backwards else i + step)
            enough = state["words"] >= least
            return F.when(enough, state).otherwise(
                F.struct((state["words"] + F.coalesce(more, F.lit(0))).alias("words"), (step + 1).alias("lines"))
            )

        steps = F.sequence(F.lit(0), F.lit(least - 1))
        return F.aggregate(steps, start, add, lambda state: F.when(state["words"] >= least, state["lines"]).otherwise(0))

    return F.transform(words, lambda _, i: F.when(F.get(words, i) >= least, 1).otherwise(length(i)))


def _shortest_runs(words: Column, least: int) -> Column:
    """Place and length of the shortest runs with ``least`` words, each as ``place * (least + 1) + length``."""
    coded = lambda place, n: F.when(n > 0, place.cast("long") * (least + 1) + n)
    forwards = F.transform(_run_lengths(words, least, False), lambda n, i: coded(i, n))
    backwards = F.transform(_run_lengths(words, least, True), lambda n, i: coded(i - n + 1, n))
    return F.array_compact(F.array_distinct(F.concat(forwards, backwards)))


def _named_runs(docs: DataFrame, least: int) -> DataFrame:
    """The shortest runs of every text: ``place``, ``length`` in lines and ``name``."""

    def named(lines: Column) -> Column:
        n_words = F.transform(lines, lambda line: F.regexp_count(line, F.lit("[^ \\x09-\\x0D]+")))
        runs = let(n_words, lambda words: _shortest_runs(words, least))
        first = F.transform(lines, lambda line: F.xxhash64(line))
        return let(first, lambda names: _doubled([names], least, lambda levels: F.transform(runs, lambda run: name(levels, run))))

    def name(levels: list[Column], run: Column) -> Column:
        place, length = F.floor(run / (least + 1)).cast("int"), (run % (least + 1)).cast("int")
        found = F.lit(None).cast("bigint")
        for level, names in enumerate(levels):
            size = 1 << level
            ends = F.xxhash64(length, F.get(names, place), F.get(names, place + length - size))
            found = F.when(length >= size, ends).otherwise(found) if level else ends
        return F.struct(place.alias("place"), length.alias("length"), found.alias("name"))

    return docs.select("id", "doc", F.explode(let(_lines(F.col("text")), named)).alias("run")).select("id", "doc", "run.*")


def _later_copies(runs: DataFrame) -> DataFrame:
    """The runs that an earlier text, or an earlier place of the same text, has as well."""
    at = F.struct("id", "doc", "place")
    names = runs.groupBy("name").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"))
    first = saved(names.where("first <> last").select("name", "first", "n"))
    is_common = F.col("n") > runs.count() / COMMON_SHARE
    common, others = F.broadcast(first.where(is_common)), first.where(~is_common)
    rest = runs.join(common, "name", "left_anti").join(others, "name")
    return runs.join(common, "name").unionByName(rest).where(at != F.col("first"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Texts without the later copies of runs of lines that hold ``least_words`` words or more.

    Lines end at a line feed. Lines without a word don't count; they go from texts that
    lose other lines, and stay in texts that lose none. Copies are later in the order of
    the key, then of the place in the text; a null key is the lowest. Returns a row per
    row of ``docs``: the key, ``n_lines`` (with a word), ``n_removed``, ``n_runs`` (maximal
    runs of removed lines) and ``kept``, the text that is left. A null text stays null,
    with no lines. Rows equal in key and text count as one document and get the same
    result. Other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    later = _later_copies(saved(_named_runs(docs, least_words)))
    places = later.select("doc", F.explode(F.sequence(F.col("place"), F.col("place") + F.col("length") - 1)).alias("place"))
    gone = places.groupBy("doc").agg(F.array_sort(F.collect_set("place")).alias("gone"))

    joined = docs.join(gone, "doc", "left").select("id", "text", _lines(F.col("text")).alias("lines"), "gone")
    before = lambda i: F.when(i > 0, F.get("gone", i - 1)).otherwise(-1)
    stays = F.transform(
        F.sequence(F.lit(0), F.size("gone")),
        lambda i: F.slice("lines", before(i) + 2, F.coalesce(F.get("gone", i), F.size("lines")) - before(i) - 1),
    )
    starts = F.filter("gone", lambda place, i: (i == 0) | (place != before(i) + 1))
    return joined.select(
        F.col("id").alias(key),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size(starts), F.lit(0)).cast("long").alias("n_runs"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stays), "\n")).alias("kept"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without runs of lines that came before."""
    return remove_repeated_lines(read_table(spark, root, "documents"))
