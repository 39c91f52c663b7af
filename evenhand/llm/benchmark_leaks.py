"""Benchmark questions in training texts, also with other numbers, names or units.

Texts and questions become templates: words without punctuation and case, with a
typed placeholder for each number, for each unit after a number and for each name
(a capitalised word inside a sentence). A capitalised word that opens a sentence may be
a name or not, so windows with one have two forms: with the word itself, and with a
placeholder. Windows of eight template words are joined by hash. What stood in the placeholders is then compared: a re-parameterised question
replaces every value by one other value throughout, chance matches don't. Questions
shorter than a window say too little for that; only exact copies of them count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.filters import filter_of, passes
from evenhand.llm.graphs import saved
from evenhand.llm.words import TextChunk, is_gap, text_chunks, window_hashes
from evenhand.operators.joins import join_small
from evenhand.sources.tables import read_table

WINDOW = 8
LEAST_WORDS = 5  # of a window that are no placeholders
LEAST_WORDS_OPENED = 4  # the same, where sentence openings are placeholders too
LEAST_WINDOWS = 6  # thirteen words in a row
LEAST_QUESTION = 4  # words; shorter questions occur by chance
UNITS = (
    "mm cm m km in ft yd mi miles mile inches inch feet foot metres meters kilometres kilometers "
    "mg g kg lb lbs oz tons grams kilograms pounds ounces ml l litres liters gallons "
    "s sec seconds min minutes h hours hour days day weeks months years year "
    "percent dollars dollar cents euros euro usd eur degrees mph kmh watts volts"
).split()
#: Words that often open a sentence and are no names. Pronouns change with the name.
OPENINGS = (
    "the this that these those it there here how what when where which who why if in on at for from with by to of as "
    "and but or so then now after before each every all some both is are was were do does did can suppose find given let"
).split()

_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (0xA1, 0xB2, 0xC3))
_is_digit = np.zeros(256, bool)
_is_digit[48:58] = True
_ends_sentence = np.zeros(256, bool)
_ends_sentence[list(b'.!?:\n"')] = True


def _chunks(batch: pa.RecordBatch) -> Iterator[TextChunk]:
    return text_chunks(batch, blanks=is_gap)


def _sorted_hashes(words: list[str]) -> np.ndarray:
    batch = pa.record_batch([pa.array([" ".join(words)])], ["text"])
    return np.sort(next(_chunks(batch)).word_hashes(fold_case=True))


def template_windows(chunk: TextChunk, units: np.ndarray, openings: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of a chunk in both forms: hash of the form, hash of the first form, text, first word, and the words.

    Then come the placeholders of the first form, those of the second, and how many
    windows are in the first form; the others follow them.
    """
    words = chunk.word_hashes(fold_case=True)
    starts, ends, data = chunk.starts, chunk.ends, chunk.data
    digits = np.concatenate([[0], np.cumsum(_is_digit[data])])
    stops = np.concatenate([[0], np.cumsum(_ends_sentence[data])])
    number = digits[ends] > digits[starts]
    unit = np.zeros(len(words), bool)
    after = np.flatnonzero(number[:-1]) + 1
    unit[after] = np.isin(words[after], units) & ~number[after]
    opens = np.ones(len(words), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[chunk.word_offsets[:-1][np.diff(chunk.word_offsets) > 0]] = True
    capital = lambda place: (data[place] >= 65) & (data[place] <= 90)
    name = capital(starts) & (ends - starts > 1) & ~number & ~unit
    name[name] = ~capital(starts[name] + 1)
    opening = name & opens
    opening[opening] = ~np.isin(words[opening], openings)
    name &= ~opens
    slot = number | unit | name
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words)))
    text = np.repeat(np.arange(chunk.size), np.diff(chunk.word_offsets))
    windows = window_hashes(template, WINDOW)
    opened = window_hashes(np.where(opening, _NAME, template), WINDOW)

    def plain(slot: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(~slot)])
        return before[WINDOW:][: len(windows)] - before[: len(windows)]

    in_text = text[: len(windows)] == text[WINDOW - 1 :][: len(windows)]
    usable = in_text & (plain(slot) >= LEAST_WORDS)
    first = np.flatnonzero(usable)
    words_left = plain(slot | opening)
    second = np.flatnonzero(usable & (words_left < plain(slot)) & (words_left >= LEAST_WORDS_OPENED))
    both = np.concatenate([first, second])
    forms = np.concatenate([windows[first], opened[second]])
    return forms, windows[both], text[both], both, words, slot, slot | opening, len(first)


def _windows(texts: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """Rows (id, place, window, form, slots) of the template windows, or of those whose form passes a filter.

    ``form`` is what windows are joined by; ``window`` is the first form, the same for both.
    """
    shared = texts.sparkSession.sparkContext.broadcast(only)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, openings = _sorted_hashes(UNITS), _sorted_hashes(OPENINGS)
        for batch in batches:
            for chunk in _chunks(batch):
                forms, windows, text, first, words, slot, opened, n_first = template_windows(chunk, units, openings)
                some = np.arange(len(forms))
                if shared.value is not None:
                    some = np.flatnonzero(passes(shared.value, forms))
                slots = [
                    words[i : i + WINDOW][(slot if k < n_first else opened)[i : i + WINDOW]].view(np.int64)
                    for k, i in zip(some, first[some], strict=True)
                ]
                text, first = text[some], first[some]
                yield pa.record_batch(
                    [
                        batch.column("id").take(pa.array(chunk.first + text)),
                        pa.array(first - chunk.word_offsets[text]),
                        pa.array(windows[some].view(np.int64)),
                        pa.array(forms[some].view(np.int64)),
                        pa.array(slots, pa.list_(pa.int64())),
                    ],
                    ["id", "place", "window", "form", "slots"],
                )

    return texts.mapInArrow(rows, "id long, place long, window long, form long, slots array<long>")


def _copies(shift: Column, third: Column) -> Column:
    """The copies of a question that a match may belong to, by its place in the text less that in the question.

    All matches of an exact copy have one shift. Where a copy has some words more or
    less than the question, its shifts lie close together: within a stretch of two
    thirds of the question, which can't hold two copies in a row. Stretches overlap by
    half. Matches of the whole text together show a question with much text in between.
    """
    copy = lambda kind, number: F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"))
    stretch = F.floor(shift / third)
    return F.array(copy("text", F.lit(0)), copy("exact", shift), copy("near", stretch), copy("near", stretch - 1))


def _passages(texts: DataFrame, sizes: list[int], whole: bool = False, only: np.ndarray | None = None) -> DataFrame:
    """Rows (id, size, passage) of all runs of so many words; with ``whole``, of texts that have just that many.

    ``only`` is a filter that the passages have to pass."""
    shared = texts.sparkSession.sparkContext.broadcast(only)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                words, lengths = chunk.word_hashes(fold_case=True), np.diff(chunk.word_offsets)
                text = np.repeat(np.arange(chunk.size), lengths)
                for size in sizes:
                    passages = window_hashes(words, size)
                    first = text[: len(passages)]
                    some = first == text[size - 1 :][: len(passages)]
                    if whole:
                        some &= lengths[first] == size
                    if shared.value is not None:
                        some &= passes(shared.value, passages)
                    ids = batch.column("id").take(pa.array(chunk.first + first[some]))
                    found = [ids, pa.array(np.full(len(ids), size, np.int32)), pa.array(passages[some].view(np.int64))]
                    yield pa.record_batch(found, ["id", "size", "passage"])

    return texts.mapInArrow(rows, "id long, size int, passage long")


def _short_leaks(texts: DataFrame, questions: DataFrame) -> DataFrame | None:
    """Rows (id, question) of the exact copies of questions shorter than a window; None without such questions."""
    short = saved(_passages(questions, [*range(LEAST_QUESTION, WINDOW)], whole=True).distinct())
    sizes = [row["size"] for row in short.select("size").distinct().collect()]
    if not sizes:
        return None
    found = _passages(texts, sizes, only=filter_of(short, "passage")).distinct()
    return join_small(found, short.withColumnRenamed("id", "question"), ["size", "passage"], "id").select("id", "question").distinct()


def find_leaks(
    docs: DataFrame, questions: DataFrame, key: str = "doc_id", question_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Documents that hold a question: a row for each document and question.

    A question counts as held when ``LEAST_WINDOWS`` of its windows (all of them, if it
    has fewer) occur in the document with consistent placeholders, or as many windows
    without any placeholder. A document may hold several copies with different values;
    each is consistent in itself. ``n_windows`` of ``question_windows`` were found in the
    fullest copy; ``reparameterised`` tells whether a value was replaced there. Of equally
    full copies, one without replaced values counts.

    A question of fewer words than a window, but at least ``LEAST_QUESTION``, counts where
    its words occur unchanged, as one window. Questions that are null or shorter match
    nothing, and so do rows with a null key. Rows with the same key count as one document or question. Other
    columns are ignored. Without documents or questions the result is empty.
    """
    asked = questions.select(F.col(question_key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    short = _short_leaks(texts, asked)
    asked = saved(_windows(asked).dropDuplicates(["id", "place", "form"]))
    sizes = asked.groupBy("id").agg(
        F.countDistinct("window").alias("question_windows"), F.ceil((F.max("place") + WINDOW) / 3).alias("third")
    )
    asked = asked.join(sizes, "id").select(
        F.col("id").alias("question"), "question_windows", "third", "window", "form",
        F.col("place").alias("asked_place"), F.col("slots").alias("asked"),
    )
    found = join_small(_windows(texts, filter_of(asked, "form")).drop("window"), asked, ["form"], "id")
    # Sentence openings can be inconsistent where all else fits, so the first forms also count alone.
    forms = F.when(F.col("form") == F.col("window"), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(2)))
    found = found.withColumn("forms", F.explode(forms))
    found = found.withColumn("copy", F.explode(_copies(F.col("place") - F.col("asked_place"), F.col("third"))))
    pairs = F.arrays_zip("asked", "slots")
    need = F.least(F.col("question_windows"), F.lit(LEAST_WINDOWS))
    matched = found.groupBy("id", "question", "question_windows", "forms", "copy").agg(
        F.countDistinct("window").alias("n_windows"),
        F.countDistinct(F.when(F.size("slots") == 0, F.col("window"))).alias("plain"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    values = F.size(F.array_distinct(F.col("pairs.asked")))
    consistent = values == F.size("pairs")
    held = matched.where((F.col("plain") >= need) | consistent & (F.col("n_windows") >= need))
    unchanged = F.forall("pairs", lambda pair: pair["asked"] == pair["slots"])
    fullest = held.groupBy("id", "question", "question_windows").agg(
        F.max(F.struct("n_windows", unchanged.alias("unchanged"))).alias("copy")
    )
    leaks = fullest.select(
        "id", "question", "copy.n_windows", "question_windows", (~F.col("copy.unchanged")).alias("reparameterised")
    )
    if short is not None:
        one = F.lit(1).cast("long")
        leaks = leaks.union(short.select("id", "question", one, one, F.lit(False)))
    return leaks.withColumnsRenamed({"id": key, "question": question_key})


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
