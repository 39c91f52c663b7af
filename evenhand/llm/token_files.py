"""Token ids of a corpus in compressed shards, in a wanted order, and the way back.

Texts are dealt into ranges of that order. Each task encodes its texts, joins them with an end
id, and compresses about a million ids at a time by a pair grammar (Re-Pair). A shard
is a row of a Parquet table: the grammar, and for every document its key and where
its symbols end. A document can be read from its shard without expanding the others.
"""

from __future__ import annotations

import os
import re
import zlib
from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, product
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from evenhand.llm.pair_grammar import Grammar, compress
from evenhand.llm.words import TextChunk, text_chunks
from evenhand.session import scratch_folder
from evenhand.sources.tables import read_table

SHARD_IDS = 1 << 20
END_ID = 1
KNOWN_WORDS = 3_000_000
_SEPARATOR = "\0"
_MARKS = "!#$%&*,.:;?"
_ACCENTED = "".join(letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha())
#: Words of Latin letters, with at most four marks at their end.
_PLAIN = re.compile(f"([A-Za-z{_ACCENTED}]+)([{_MARKS}]{{0,4}})")
#: Texts are encoded in pieces of about this size: fewer pieces mean fewer insertions of new words.
PIECE_BYTES = 1 << 20

SHARD_SCHEMA = (
    "part int, part_offset long, n_ids long, first_rule int, rules binary, lengths binary, "
    "symbol_bytes int, symbols binary, keys array<long>, ends array<long>"
)


class WordEncoder:
    """Encodes words by a tokenizer that drops blanks, each different word once.

    What it knows is a sorted array of word hashes and one array with their ids. It
    starts anew after ``KNOWN_WORDS`` words, so its size is bounded.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.separator = self._ids(_SEPARATOR)
        self.by_word = self._ids("a b\n c") == self._ids("a") + self._ids("b") + self._ids("c")
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        pairs = [zip(letter.encode(), level.pre_tokenize_str(letter)[0][0]) for letter in ascii_letters + _ACCENTED]
        characters = dict(chain.from_iterable(pairs)) | {ord(" "): " "}
        self.characters = "".join(characters.get(byte, "\ufffd") for byte in range(256))
        self.marks: dict[str, list[int]] = {}
        marks = ["", *_MARKS, *map("".join, product(_MARKS, repeat=2)), *[4 * mark for mark in _MARKS]]
        probes = [word + mark for word in ("a", "Aqueducts", "zzxqj", ascii_letters, _ACCENTED) for mark in marks]
        self.by_model = self._model_ids([*map(_PLAIN.fullmatch, probes)]) == [self._ids(word) for word in probes]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _model_ids(self, words: list[re.Match]) -> list[list[int]]:
        """The ids of plain words, which need no splitting but for the marks at their end.

        The model knows each byte by a character.
        """
        normalizer, model = self.tokenizer.normalizer, self.tokenizer.model
        joined = " ".join(word[1] for word in words)
        joined = normalizer.normalize_str(joined) if normalizer else joined
        letters = charmap_decode(joined.encode(), "strict", self.characters)[0].split(" ")
        for mark in {word[2] for word in words} - self.marks.keys():
            self.marks[mark] = self._ids(mark)
        return [
            [token.id for token in model.tokenize(part)] + self.marks[word[2]]
            for part, word in zip(letters, words, strict=True)
        ]

    def _forget(self) -> None:
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; plain ones go straight to the model where that gives the same."""
        plain = [_PLAIN.fullmatch(word) if self.by_model else None for word in words]
        by_model = iter(self._model_ids([match for match in plain if match]) if any(plain) else [])
        others = [word for word, match in zip(words, plain, strict=True) if not match]
        joined = iter(self._encode_joined(others) if others else [])
        return [next(by_model if match else joined) for match in plain]

    def _encode_joined(self, words: list[str]) -> list[list[int]]:
        """Many words in one call: a separator that is a token of its own stands between them."""
        joined = self._ids(f" {_SEPARATOR} ".join(words))
        if len(self.separator) == 1 and not any(_SEPARATOR in word for word in words):
            cuts = [-1, *np.flatnonzero(np.array(joined) == self.separator[0]).tolist(), len(joined)]
            if len(cuts) == len(words) + 1:
                return [joined[a + 1 : b] for a, b in zip(cuts, cuts[1:])]
        return [self._ids(word) for word in words]

    def _learn(self, chunk: TextChunk, hashes: np.ndarray, places: np.ndarray) -> None:
        data, starts, ends = chunk.data.tobytes(), chunk.starts[places].tolist(), chunk.ends[places].tolist()
        words = [data[a:b].decode() for a, b in zip(starts, ends, strict=True)]
        counts, ids = np.zeros(len(words), np.int64), [self.ids]
        for low in range(0, len(words), 1000):
            some = self._encode_words(words[low : low + 1000])
            counts[low : low + 1000] = [len(word) for word in some]
            ids.append(np.fromiter(chain.from_iterable(some), np.uint32))
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.starts = np.insert(self.starts, places, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, places, counts)
        self.ids = np.concatenate(ids)

    def _is_known(self, words: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(words), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)] == words

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk, an end id after each text, and where each text ends."""
        if not self.by_word:
            texts = [chunk.data[a:b].tobytes().decode() for a, b in zip(chunk.offsets, chunk.offsets[1:])]
            encoded = [[*e.ids, END_ID] for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.concatenate(encoded).astype(np.uint32), np.cumsum([len(ids) for ids in encoded])
        words, places, which = np.unique(chunk.word_hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        new = ~self._is_known(words)
        if new.any():
            self._learn(chunk, words[new], places[new])
        known = np.searchsorted(self.hashes, words)
        starts, counts = self.starts[known][which], self.counts[known][which]
        ends = np.concatenate([[0], np.cumsum(counts)])[chunk.word_offsets[1:]] + np.arange(1, chunk.size + 1)
        out = np.full(int(counts.sum()) + chunk.size, END_ID, np.uint32)
        inside = np.ones(len(out), bool)
        inside[ends - 1] = False
        out[inside] = self.ids[np.arange(int(counts.sum())) + np.repeat(starts - np.cumsum(counts) + counts, counts)]
        return out, ends


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, which then know each other's words."""
    return WordEncoder(definition)


def _shard(ids: np.ndarray, ends: np.ndarray, keys: pa.Array, offset: int, first_rule: int) -> list:
    grammar = compress(ids, first_rule, END_ID)
    symbols = grammar.symbols.astype(np.min_scalar_type(int(grammar.symbols.max(initial=0))))
    symbol_ends = np.searchsorted(np.cumsum(grammar.sizes()), ends) + 1
    return [
        offset,
        len(ids),
        first_rule,
        grammar.rules.tobytes(),
        grammar.lengths.tobytes(),
        symbols.itemsize,
        symbols.tobytes(),
        keys.to_pylist(),
        symbol_ends.tolist(),
    ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    order: Sequence[str] | None = None,
) -> None:
    """Write the ids of all texts, each followed by the end id, as shards in the order of the columns ``order``.

    Without ``order`` that is the order of the key. ``tokenizer`` is the path of a
    tokenizers JSON file. A null text counts as empty. Rows equal in the order stay neighbours, in no fixed order unless their texts differ;
    nulls come first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    first_rule = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        names = [field.split()[0] for field in SHARD_SCHEMA.split(", ")[1:]]
        types = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 2, pa.int32(), pa.binary(), *[pa.list_(pa.int64())] * 2]
        offset, waiting, size = 0, [], 0

        def flush() -> pa.RecordBatch:
            ids, ends, keys = zip(*waiting, strict=True)
            before = np.cumsum([0, *map(len, ids)])
            ends = np.concatenate([e + b for e, b in zip(ends, before)])
            row = _shard(np.concatenate(ids), ends, pa.chunked_array(keys), offset, first_rule)
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for chunk in text_chunks(batch, limit=PIECE_BYTES):
                ids, ends = encoder.encode(chunk)
                waiting.append((ids, ends, batch.column("id").slice(chunk.first, chunk.size)))
                size += len(ids)
                if size >= SHARD_IDS:
                    yield flush()
                    offset, waiting, size = offset + size, [], 0
        if waiting:
            yield flush()

    rank = F.struct(*order) if order else F.col(key).cast("long")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), rank.alias("rank"))
    ordered = rows.repartitionByRange("rank").sortWithinPartitions("rank", F.xxhash64("text"))
    written = ordered.select("id", "text").mapInArrow(shards, SHARD_SCHEMA.partition(", ")[2])
    written.select(F.spark_partition_id().alias("part"), "*").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """A row per document of the shards in ``folder``: the key, ``start``, ``n_tokens``, ``ids`` and ``ids_crc32``.

    ``start`` is the number of ids of all documents before it, ``n_tokens`` counts the
    end id too, and the checksum is that of the ids as little-endian 32-bit numbers.
    With ``with_ids=False`` the column ``ids`` is left out.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each task that wrote
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    shards = shards.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("part_offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = Grammar(
                    row["first_rule"],
                    np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
                    np.frombuffer(row["lengths"], np.uint32),
                    np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}"),
                )
                ids = grammar.expand().astype("<u4", copy=False)
                ends = np.cumsum(grammar.sizes())[np.array(row["ends"]) - 1]
                bounds = np.concatenate([[0], ends])
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                columns = {
                    "id": pa.array(row["keys"], pa.int64()),
                    "start": pa.array(row["start"] + bounds[:-1]),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "ids_crc32": pa.array(crcs, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))
                yield pa.record_batch(columns)

    schema = "id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return shards.drop("part", "part_offset", "n_ids", "part_start").mapInArrow(documents, schema).withColumnRenamed("id", key)


def tokenized(docs: DataFrame, tokenizer: str | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Write ``docs`` as token files under the shared folder, and list what the files hold."""
    spark = docs.sparkSession
    folder = scratch_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order=order)
    return read_token_files(spark, folder, with_ids=False)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in the token files made of the corpus."""
    return tokenized(read_table(spark, root, "documents"))
