"""Groups the spellings of a word: which rarer words are slips of a more frequent one.

Two words are near if one letter inserted, deleted or replaced turns one into the other. The
slip lies in one half of the word, so the other half is the same in both. Near words are found
with a search scheme over FM indexes of the vocabulary:

1. Words go to tiles by their last letters and, spelled backwards, by their first letters,
   half a word in both cases. A tile holds all words that may match a half exactly.
2. Each tile's words are joined with delimiters, and their suffixes are sorted. All places that
   go on with some letters form an interval of suffix ranks, and one more letter in front
   narrows it by two look-ups.
3. A word is matched from its end: its half exactly, then the rest with one error. Indexes of
   both directions cover slips in either half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.graphs import saved
from evenhand.llm.tiles import search_tiles

#: Letters of ASCII text in lower case, and those from U+00C0 to U+00FF, in UTF-8.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_DELIMITER = "\n"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent the right spelling must be.
FORM_RATIO = 10
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 1 << 17
TILE_WORDS = 1 << 15
QUESTIONS = 1 << 12


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of at least 7 letters that occur at least twice in all texts: ``word``, ``n``.

    Only A to Z are put in lower case.
    """

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        words = [(word.decode(), n) for word, n in counts.items()]
        words = [(word, n) for word, n in words if len(word) >= LEAST_LETTERS]
        columns = [pa.array([word for word, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())]
        return pa.record_batch(columns, ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column("text").cast(pa.binary()):
                words = _WORD.findall((value.as_py() or b"").lower())
                counts.update([word for word in words if len(word) >= LEAST_LETTERS])
                if len(counts) > COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class SuffixRanks:
    """The FM index of different words, all between delimiters."""

    def __init__(self, words: list[str]):
        self.words = words
        self.number = {word: k for k, word in enumerate(words)}
        text = _DELIMITER + _DELIMITER.join(words)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.alphabet, letters = np.unique(letters, return_inverse=True)
        self.size = len(letters)
        rank, width = letters.astype(np.int64), 1
        while True:  # ranks of the first `width` letters from each place on, the text taken as a circle
            key = rank * self.size + np.roll(rank, -width)
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            width *= 2
            if rank[order[-1]] == self.size - 1 or width >= 2 * self.size:
                break
        self.before = letters[order - 1].astype(np.int64)  # the letter in front of each suffix
        self.keys = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.word_at = (np.cumsum(letters == 0) - 1)[order]

    def codes(self, text: str) -> np.ndarray:
        """Numbers of the letters; one more than the largest for letters that no word has."""
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[place] == letters, place, len(self.alphabet))

    def put(self, letter: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Bounds of the intervals of rank after one more letter in front."""
        return np.searchsorted(self.keys, letter * (self.size + 1) + bound)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every interval's number with each different letter that stands in front of its suffixes."""
        count = len(self.alphabet)
        wide = np.flatnonzero(high - low > count)
        narrow = np.flatnonzero(high - low <= count)
        sizes = (high - low)[narrow]
        state = np.repeat(narrow, sizes)
        place = np.arange(len(state)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[state]
        pairs = np.concatenate([np.unique(state * count + self.before[place]), (wide[:, None] * count + np.arange(count)).ravel()])
        return pairs // count, pairs % count


def words_one_slip_away(index: SuffixRanks, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word's number in ``words`` and that of an indexed word with one slip before its last half."""
    sizes = np.array([len(word) for word in words])
    letters, offsets = index.codes("".join(words)), np.cumsum(sizes) - sizes
    own = np.array([index.number.get(word, -1) for word in words])

    low = np.zeros(len(words), np.int64)
    high = np.full(len(words), len(index.words))  # after the delimiter, which is the smallest letter
    left = sizes.copy()  # letters not matched yet
    half = sizes - sizes // 2
    asked = np.arange(len(words))
    while len(active := asked[(left > half) & (high > low)]):
        left[active] -= 1
        letter = letters[offsets[active] + left[active]]
        low[active], high[active] = index.put(letter, low[active]), index.put(letter, high[active])

    slips = []
    while len(asked):
        # An interval that holds but the word itself leads nowhere.
        alone = (high - low == 1) & (index.word_at[np.minimum(low, index.size - 1)] == own[asked])
        asked, low, high, left = (values[(high > low) & ~alone] for values in (asked, low, high, left))
        state, letter = index.letters_before(low, high)
        state, letter = state[letter > 0], letter[letter > 0]
        put = asked[state], index.put(letter, low[state]), index.put(letter, high[state]), left[state]
        slips.append(put)  # a letter more
        more = left > 0
        asked, low, high, left = asked[more], low[more], high[more], left[more] - 1
        slips.append((asked, low, high, left))  # a letter less
        right = letters[offsets[asked] + left]
        other = (put[3] > 0) & (letter != letters[np.minimum(offsets[put[0]] + put[3] - 1, len(letters) - 1)])
        slips.append((put[0][other], put[1][other], put[2][other], put[3][other] - 1))  # another letter
        low, high = index.put(right, low), index.put(right, high)

    asked, low, high, left = (np.concatenate(values) for values in zip(*slips, strict=True)) if slips else [sizes[:0]] * 4
    found = [np.zeros(0, np.int64)]
    while len(asked):
        letter = np.where(left > 0, letters[np.maximum(offsets[asked] + left - 1, 0)], 0)
        low, high = index.put(letter, low), index.put(letter, high)
        done = (left == 0) & (high > low)
        found.append(asked[done] * len(index.words) + index.word_at[low[done]])
        more = (left > 0) & (high > low)
        asked, low, high, left = asked[more], low[more], high[more], left[more] - 1
    pairs = np.unique(np.concatenate(found))
    return pairs // len(index.words), pairs % len(index.words)


def _build(rows: pa.Table) -> tuple[SuffixRanks, np.ndarray, bool]:
    """The index of a tile's words in code-point order, their counts, and whether they are spelled backwards."""
    backwards = rows["backwards"][0].as_py()
    words = sorted(set(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True)))
    index = SuffixRanks([word[::-1] if backwards else word for word, _ in words])
    return index, np.array([n for _, n in words]), backwards


def _answer(tile: tuple[SuffixRanks, np.ndarray, bool], questions: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """For each word with near words in the tile: their number, and the most frequent with its count."""
    index, counts, backwards = tile
    for start in range(0, questions.num_rows, QUESTIONS):
        asked = questions.column("word").slice(start, QUESTIONS).to_pylist()
        words = [word[::-1] for word in asked] if backwards else asked
        word, near = words_one_slip_away(index, words)
        if backwards:  # words with the same last half were found the other way round
            new = [not index.words[b].startswith(words[a][: len(words[a]) // 2]) for a, b in zip(word, near, strict=True)]
            word, near = word[np.array(new, bool)], near[np.array(new, bool)]
        order = np.lexsort((near, -counts[near], word))
        word, near = word[order], near[order]
        word, first, n_near = np.unique(word, return_index=True, return_counts=True)
        best = near[first]
        forms = [index.words[k][::-1] if backwards else index.words[k] for k in best]
        yield pa.record_batch(
            [pa.array([asked[k] for k in word], pa.string()), pa.array(n_near, pa.int64()), pa.array(forms, pa.string()), pa.array(counts[best], pa.int64())],
            ["word", "n_near", "form", "form_n"],
        )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For every word with near words: ``n_near`` and the most frequent one as ``form`` with ``form_n``.

    ``vocabulary`` has different words of at least two letters and their counts ``n``. Of near
    words with the same count the first in code-point order is taken.
    """
    tiles = max(1, vocabulary.count() // TILE_WORDS)
    sides = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    size = F.length("word")
    # A near word may be one letter shorter or longer, and so have another half.
    halves = F.array_distinct(F.transform(F.array(size - 1, size, size + 1), lambda n: F.floor(n / 2).cast("int")))

    def tile(half: str) -> Column:
        letters = f"if(backwards, left(word, {half}), right(word, {half}))"
        return F.expr(f"2 * pmod(xxhash64({letters}), {tiles}) + int(backwards)").alias("tile")

    rows = sides.withColumn("half", F.explode(halves)).select(tile("half"), "word", "n", "backwards")
    questions = sides.withColumn("half", F.floor(size / 2).cast("int")).select(tile("half"), "word", "n", "backwards")
    found = search_tiles(
        rows, questions, _build, _answer, "word string, n_near long, form string, form_n long", 2 * tiles, 4 * TILE_WORDS
    )
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word without a form: ``word``, ``root``.

    Forms are ever more frequent, so there are no circles, and each pass doubles the steps taken.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def group_spellings(docs: DataFrame, text: str = "text") -> DataFrame:
    """The frequent words of all texts, each with the spelling it is probably a slip of.

    Words are runs of Latin letters (up to U+00FF) with at least 7 letters that occur at least
    twice. Returns ``word``, its count ``n``, ``n_near`` (words one slip away), ``form`` (the most
    frequent of them, if it is at least 10 times as frequent, else null) with its count ``form_n``,
    and ``root`` (the last word on following forms; the word itself without a form). Null texts
    have no words, repeated rows count each time, other columns are ignored, and an empty table
    gives an empty result.
    """
    vocabulary = saved(count_words(docs, text))
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    words = saved(
        near.select(
            "word",
            F.when(is_form, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        )
    )
    roots = last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
