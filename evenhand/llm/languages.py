"""Language identification with one character model per language.

Each model is an interpolated Kneser-Ney model of letter sequences. A sequence of
four characters is one 48-bit number, and a model is a set of sorted arrays of such
numbers with their probabilities. A text gets the language whose model needs the
fewest bits per character; a text that even the best model finds much stranger than
the texts it was calibrated on is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.sources.tables import read_table

ORDER = 4
CHARACTER_BITS = 12
TRAINING_TEXTS = 2000
CALIBRATION_TEXTS = 500
CHUNK_CHARACTERS = 1 << 18
UNKNOWN = "und"
#: How much stranger than the calibration texts a text may be, and the extra that a text of n letters gets (over its root).
SLACK, SHORT_SLACK = 1.6, 4.0


@cache
def _alphabet() -> np.ndarray:
    """A number from 1 to 4095 for each letter of the basic plane, the same for both cases; 0 for all else."""
    letters = np.zeros(1 << 16, np.uint64)
    for code in range(1 << 16):
        if (char := chr(code)).isalpha():
            folded = ord(char.lower()[0])
            letters[code] = folded if folded < 2048 else 2048 + folded % 2048
    return letters


def character_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every sequence of ``ORDER`` characters of each text as a number, and where each text's part starts.

    What isn't a letter counts as one blank, however long. A text starts after a blank.
    """
    codes = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _alphabet()[np.minimum(codes, 0xFFFF)]
    offsets = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])]).astype(np.int64)
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0
    starts = np.concatenate([[0], np.cumsum(kept)])[offsets]
    letters = np.concatenate([np.zeros(ORDER - 1, np.uint64), letters[kept]])
    grams = np.zeros(len(letters) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        grams = grams << np.uint64(CHARACTER_BITS) | letters[k : k + len(grams)]
    return grams, starts


def _suffix(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << CHARACTER_BITS * order) - 1)


def _found(values: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(values, sought), len(values) - 1)
    return place, values[place] == sought


class KneserNey:
    """Probability of a character after the ones before it, from counts of character sequences."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.levels: dict[int, tuple[np.ndarray, ...]] = {}
        levels = {ORDER: (grams, counts)}
        for order in range(ORDER - 1, 0, -1):  # below the top, in how many different sequences one ends
            levels[order] = np.unique(_suffix(levels[order + 1][0], order), return_counts=True)
        self.floor = 2.0**-CHARACTER_BITS  # all characters alike, the unseen ones too
        for order in range(1, ORDER + 1):
            grams, counts = levels[order]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, context = np.unique(grams >> np.uint64(CHARACTER_BITS), return_inverse=True)
            total = np.bincount(context, weights=counts)
            rest = discount * np.bincount(context) / total
            lower = self.probability(_suffix(grams, order - 1), order - 1)
            self.levels[order] = grams, (counts - discount) / total[context] + rest[context] * lower, contexts, rest

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        if not order:
            return np.full(len(grams), self.floor)
        known, probability, contexts, rest = self.levels[order]
        place, hit = _found(known, grams)
        out = probability[place]
        missing = grams[~hit]
        place, hit_context = _found(contexts, missing >> np.uint64(CHARACTER_BITS))
        out[~hit] = np.where(hit_context, rest[place], 1) * self.probability(_suffix(missing, order - 1), order - 1)
        return out


class LanguageModels:
    """The models of all languages, with one shared sorted array for the sequences that any of them knows."""

    def __init__(self, counts: pd.DataFrame) -> None:
        self.models = {}
        for name, rows in counts.groupby("lang"):
            order = np.argsort(rows["gram"].to_numpy().view(np.uint64))
            grams = rows["gram"].to_numpy().view(np.uint64)[order]
            self.models[name] = KneserNey(grams, rows["n"].to_numpy()[order])
        self.names = sorted(self.models)
        self.grams = np.unique(counts["gram"].to_numpy().view(np.uint64))
        self.bits = self._bits(self.grams)
        self.limits = np.full(len(self.names), np.inf)

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        bits = [-np.log2(self.models[name].probability(grams)) for name in self.names]
        return np.stack(bits, axis=1).astype(np.float32)

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each model, and the number of its characters."""
        grams, starts = character_grams(texts)
        place, hit = _found(self.grams, grams)
        bits = self.bits[place]
        bits[~hit] = self._bits(grams[~hit])
        sizes = np.diff(starts)
        sums = np.zeros((len(texts), len(self.names)))
        some = sizes > 0
        if some.any():
            sums[some] = np.add.reduceat(bits, starts[:-1][some], axis=0, dtype=np.float64)
        return sums / np.maximum(sizes, 1)[:, None], sizes

    def calibrate(self, texts: pd.DataFrame) -> None:
        """Set each language's limit by the strangest of its calibration texts, but for one in a hundred."""
        for place, name in enumerate(self.names):
            own = texts.loc[texts["lang"] == name, "text"].tolist()
            if own:
                entropies, sizes = self.entropies(own)
                excess = entropies[:, place] - SHORT_SLACK / np.sqrt(np.maximum(sizes, 1))
                self.limits[place] = SLACK * np.quantile(excess, 0.99)

    def classify(self, texts: list[str]) -> pd.DataFrame:
        """Language, score and whether it is accepted, for texts that are not null."""
        entropies, sizes = self.entropies(texts)
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(texts)), best]
        share = 2.0 ** (-np.minimum(sizes, 100)[:, None] * (entropies - lowest[:, None]))
        accepted = lowest - SHORT_SLACK / np.sqrt(np.maximum(sizes, 1)) <= self.limits[best]
        return pd.DataFrame({"lang": np.array(self.names, object)[best], "score": 1 / share.sum(axis=1), "accepted": accepted})


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in pieces of bounded length; a longer text is a piece of its own."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > CHUNK_CHARACTERS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels | None:
    """Models of the languages that label the texts, or None without labelled texts.

    About ``TRAINING_TEXTS`` texts a language are counted and ``CALIBRATION_TEXTS``
    others calibrate its limit, chosen by a hash of the text; fewer where there are
    fewer.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    known = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not known:
        return None
    wanted = TRAINING_TEXTS + CALIBRATION_TEXTS
    share = F.create_map([F.lit(x) for name, n in known.items() for x in (name, min(1.0, wanted / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20) / share[F.col("lang")]
    rows = rows.withColumn("draw", draw)
    part = TRAINING_TEXTS / wanted

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for chunk in _chunks(texts.tolist()):
                    grams, n = np.unique(character_grams(chunk)[0].view(np.int64), return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams, "n": n})

    grams = rows.where(F.col("draw") < part).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    counts = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    models = LanguageModels(counts)
    models.calibrate(rows.where((F.col("draw") >= part) & (F.col("draw") < 1)).select("lang", "text").toPandas())
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A text that is null or has no letter gets the language ``und``, score 0 and is not
    accepted; so does every text when there are no models. Every other text gets a
    learned language, accepted or not. Rows stay as they are, whatever else they hold;
    columns of the three names are replaced. An empty table gives an empty result.
    """
    has_letter = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))
    if models is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = [shared.value.classify(chunk) for chunk in _chunks(batch.fillna("").tolist())]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": [], "accepted": []})

    columns = [F.col(name) for name in docs.columns if name not in ("lang_pred", "score", "accepted")]
    found = docs.select(*columns, has_letter.alias("_has_letter"), classify(F.col(text)).alias("_found"))
    return found.select(
        *columns,
        F.when(F.col("_has_letter"), F.col("_found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_has_letter"), F.col("_found.score")).otherwise(0.0).alias("score"),
        (F.col("_has_letter") & F.col("_found.accepted")).alias("accepted"),
    )


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by the CRC-32 of the key, that models never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by models that three quarters of the documents teach."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    models = fit_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    found = identify_languages(docs.drop("lang"), models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
