"""Documents linked by the Jaccard similarity of their word shingles.

The product of the document-by-shingle incidence matrix with its transpose holds
the overlap of every two documents. It is taken only where an overlap can be
large enough:

1. Equal sets are one row of the matrix, whatever the number of copies.
2. Two sets of similarity s share a shingle among the first n - ceil(s n) + 1 of
   each, in any common order. Shingles that are frequent in a sample come last in
   that order, so shared boilerplate hardly counts. Overlaps within the prefixes are
   counted, pairs that can't reach the bound are discarded, and the others fall into
   candidate groups.
3. Each group is cut into blocks of rows. The product of a block accumulates
   exact overlaps, and pairs under the bound that follows from the two set sizes
   are discarded. A block returns a spanning forest of its links, never all pairs.
4. Groups larger than a block are first cut by set size. Where such a part is still
   larger than a block, the sets outside its largest linked component then meet every
   other set of the part, block by block, so that no link is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.filters import filter_of, passes
from evenhand.llm.graphs import components, saved
from evenhand.llm.words import TextChunk, mix, text_chunks, window_hashes
from evenhand.sources.tables import read_table

#: The sample holds this many documents, or one of ``SAMPLE_EVERY`` if that is more.
SAMPLE_DOCS = 32768
SAMPLE_EVERY = 8
MOST_PAIRED = 64
MOST_HELD = 1 << 16
FREQUENT_SLOTS = 1 << 23
BLOCK_ROWS = 1024
BLOCK_COLUMNS = 8192
_HASH_BITS = 51


def shingle_sets(chunk: TextChunk, size: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: one array, and where each text's part starts.

    A text of fewer words than ``size`` has its whole sequence as one shingle.
    Shingles are 52-bit hashes in ascending order within a text; the top bit marks
    frequent ones.
    """
    words = chunk.word_hashes(fold_case=True)
    offsets = chunk.word_offsets
    counts = np.diff(offsets)
    text = np.repeat(np.arange(chunk.size, dtype=np.uint64), counts)
    shingles = window_hashes(words, size)
    inside = text[: len(shingles)] == text[size - 1 :][: len(shingles)]
    shingles, text = shingles[inside], text[: len(shingles)][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [window_hashes(words[offsets[i] : offsets[i + 1]], counts[i])[0] + np.uint64(counts[i]) for i in short]
        shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
        text = np.concatenate([text, short.astype(np.uint64)])
    shingles >>= np.uint64(64 - _HASH_BITS)
    if frequent is not None:
        shingles |= frequent[shingles & np.uint64(len(frequent) - 1)].astype(np.uint64) << np.uint64(_HASH_BITS)
    keys = np.sort(text << np.uint64(_HASH_BITS + 1) | shingles)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    starts = np.searchsorted(keys, np.arange(chunk.size + 1, dtype=np.uint64) << np.uint64(_HASH_BITS + 1))
    return (keys & np.uint64((1 << (_HASH_BITS + 1)) - 1)).astype(np.int64), starts


def _set_ids(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, equal for equal sets."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles.astype(np.uint64) + np.uint64(0x51ED27)), out=sums[1:])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def _frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Marks for the shingles that a sample of documents repeats.

    Only the order of shingles depends on them, so any sample gives the same links. It grows with
    the documents, so that a shingle with more than ``MOST_PAIRED`` of them is hardly ever missed.
    """
    share = min(1.0, max(SAMPLE_DOCS / max(1, docs.count()), 1 / SAMPLE_EVERY))
    sample = docs.where(F.xxhash64("id", F.lit(7)).bitwiseAND((1 << 30) - 1) < int(share * (1 << 30)))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                yield pa.record_batch([pa.array(shingle_sets(chunk, size)[0])], ["shingle"])

    found = sample.select("text").mapInArrow(shingles, "shingle long").groupBy("shingle").count().where("count >= 4")
    slots = found.select(F.col("shingle").bitwiseAND(FREQUENT_SLOTS - 1).alias("slot")).distinct()
    marks = np.zeros(FREQUENT_SLOTS, bool)
    marks[slots.toArrow().column(0).to_numpy()] = True
    return marks


def _sets_with_prefixes(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document the id and size of its set, and the set's prefix where a task meets it first."""
    marks = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(marks.value).view(bool)
        seen: set[int] = set()
        for batch in batches:
            for chunk in text_chunks(batch):
                shingles, starts = shingle_sets(chunk, size, frequent)
                ids, sizes = _set_ids(shingles, starts), np.diff(starts)
                new = np.zeros(chunk.size, bool)
                for i in np.flatnonzero(sizes):
                    if ids[i] not in seen:
                        seen.add(ids[i])
                        new[i] = True
                taken = np.where(new, sizes - (sizes * percent + 99) // 100 + 1, 0)
                ends = np.concatenate([[0], np.cumsum(taken)])
                places = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], taken)
                rows = batch.slice(chunk.first, chunk.size)
                yield pa.record_batch(
                    [
                        rows.column("id"),
                        rows.column("print"),
                        pa.array(ids, mask=sizes == 0),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(ends.astype(np.int32), shingles[places]),
                    ],
                    ["id", "print", "set_id", "n", "prefix"],
                )

    return docs.mapInArrow(prefixes, "id long, print long, set_id long, n long, prefix array<long>")


def _candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that may be similar, judged by the part of the matrix that prefixes cover.

    For every two sets that meet in a prefix, overlaps are counted. With c of them up to
    the places i and j of the last one, the whole overlap is at most c plus what is left
    of either set. It is also at most c plus what one of the two has behind its prefix: the
    one whose prefix ends first in the common order, as all it shares before that is counted.
    Pairs for which that is too little are discarded. Long texts that share a few shingles by
    chance are among them, and would otherwise join ever larger groups.

    Where more than ``MOST_PAIRED`` sets meet in one shingle, edges to the smallest set or
    to the one before take the place of pairs: they join the same sets in one group.
    """
    names = ["a", "b", "n_a", "n_b", "i", "j", "met"]

    def pairs(rows: np.ndarray, hot: bool) -> pa.RecordBatch:
        """``rows``: shingle, n, set id, place; ordered by the first three."""
        shingle, n, _, _ = rows
        first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        sizes = np.diff(np.append(first, len(shingle)))
        many = np.repeat((sizes > MOST_PAIRED) | hot, sizes)
        smallest = np.repeat(first, sizes)
        fits = 100 * n[smallest] >= percent * n
        later = np.flatnonzero(many & (np.arange(len(n)) > smallest))
        found = [(np.where(fits[later], smallest[later], later - 1), later, np.full(len(later), 1 << 40))]
        for distance in range(1, MOST_PAIRED):
            later = np.flatnonzero((shingle[distance:] == shingle[: len(shingle) - distance]) & ~many[distance:]) + distance
            if not len(later):
                break
            found.append((later - distance, later, np.ones(len(later), np.int64)))
        a, b, met = (np.concatenate(part) for part in zip(*found, strict=True))
        some = (100 * n[a] >= percent * n[b]) & (rows[2][a] != rows[2][b])
        a, b = a[some], b[some]
        a, b = np.where(rows[2][a] < rows[2][b], a, b), np.where(rows[2][a] < rows[2][b], b, a)
        columns = [rows[2][a], rows[2][b], n[a], n[b], rows[3][a], rows[3][b], met[some]]
        return pa.record_batch([pa.array(column) for column in columns], names)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, hot = np.zeros((4, 0), np.int64), False
        for batch in batches:
            held = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            start = np.searchsorted(held[0], held[0][-1])
            if start:  # all sets of the shingles before the last one are there
                same = np.searchsorted(held[0], held[0][0], "right") if hot else 0
                if same:
                    yield pairs(held[:, :same], True)
                yield pairs(held[:, same:start], False)
                held, hot = held[:, start:], False
            if held.shape[1] > MOST_HELD:
                yield pairs(held, True)
                held, hot = held[:, [0, -1]], True
        if held.shape[1]:
            yield pairs(held, hot)

    rows = sets.select("set_id", "n", F.posexplode("prefix").alias("place", "shingle"))
    ordered = rows.select("shingle", "n", "set_id", F.col("place").cast("long")).repartition("shingle")
    ordered = ordered.sortWithinPartitions("shingle", "n", "set_id")
    met = ordered.mapInArrow(meet, ", ".join(f"{name} long" for name in names)).groupBy("a", "b", "n_a", "n_b")
    met = met.agg(F.sum("met").alias("met"), F.max("i").alias("i"), F.max("j").alias("j"))
    behind = F.floor((percent * F.greatest("n_a", "n_b") + 99) / 100) - 1
    most = F.col("met") + F.least(F.expr("n_a - i - 1"), F.expr("n_b - j - 1"), behind)
    return met.where(most * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two of the sets are similar: the block's incidence matrix times its transpose, by slabs of columns."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    keep = shared[columns]
    rows, columns = rows[keep], place[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), BLOCK_COLUMNS):
        part = slice(*np.searchsorted(columns, [low, low + BLOCK_COLUMNS]))
        slab = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
        slab[rows[part], columns[part] - low] = 1
        overlap += slab @ slab.T
    sizes = np.array([len(s) for s in sets], np.float64)
    return overlap.astype(np.float64) * (100 + percent) >= percent * (sizes[:, None] + sizes)


def _forest(ids: np.ndarray, linked: np.ndarray) -> pa.Table:
    """An edge from each row to the first row of its linked part."""
    label = np.arange(len(ids))
    while True:
        low = np.where(linked, label, len(ids)).min(axis=1, initial=len(ids))
        low = np.minimum(low, label)
        low = low[low]
        if (low == label).all():
            break
        label = low
    other = label != np.arange(len(ids))
    return pa.table({"a": ids[other], "b": ids[label[other]]})


def _block_links(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each block of ``rows`` (block, slot, set_id, text)."""

    def links(block: pa.Table) -> pa.Table:
        ids, first = np.unique(block.column("set_id").to_numpy(), return_index=True)
        sets = []
        for batch in block.select(["text"]).take(first).to_batches():
            for chunk in text_chunks(batch):
                shingles, starts = shingle_sets(chunk, size)
                sets += np.split(shingles, starts[1:-1])
        return _forest(ids, _linked(sets, percent))

    return rows.groupBy("block", "slot").applyInArrow(links, "a long, b long")


def _member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The text of one document for each set in a candidate group, with the group and its size.

    Texts travel in place of their shingles, which take several times the room. A filter
    leaves out most other texts before the join shuffles them.
    """
    chosen = docs.sparkSession.sparkContext.broadcast(filter_of(members, "print"))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(chosen.value, batch.column("print").to_numpy().view(np.uint64))))

    filtered = docs.mapInArrow(some, docs.schema)
    same = filtered["id"].eqNullSafe(members["id"]) & (filtered["print"] == members["print"])
    return filtered.join(members, same).select("set_id", "component", "count", "text")


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Components of documents linked by similar sets of word shingles.

    Words are compared with A-Z in lower case. Two documents are linked when
    ``100 * intersection >= percent * union`` of their sets of ``size``-word
    shingles. Returns one row per row of ``docs``: the key, ``n_shingles`` and
    ``component_id``, the smallest key that links reach, itself included.

    A text that is null or has no word has no shingles, links with nothing and is
    its own component. Repeated rows are returned as often as they come; a row
    with a null key takes part and gets the smallest non-null key of its
    component, or null. Other columns are ignored. An empty table gives an empty
    result.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    sets = saved(_sets_with_prefixes(texts, size, percent, _frequent_shingles(texts, size)))
    groups = components(_candidate_edges(sets.where("set_id is not null"), percent))
    classes = _classes(texts, sets, groups, size, percent)

    smallest = (
        sets.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("id").alias("id"))
        .join(classes.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    lowest = smallest.groupBy("component").agg(F.min("id").alias("component_id"))
    named = smallest.join(lowest, "component").select("set_id", "component_id")
    return (
        sets.select("id", "n", "set_id")
        .join(named, "set_id", "left")
        .select(
            F.col("id").alias(key),
            F.col("n").alias("n_shingles"),
            F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )


def _classes(texts: DataFrame, sets: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact components of the sets in candidate groups; a set that is alone or the first of its component may be missing.

    A group that fits a block is done with it. Larger ones need the links of several blocks.
    """
    sizes = groups.groupBy("component").count()
    grouped = groups.withColumnRenamed("node", "set_id").join(sizes, "component")
    members = grouped.join(sets.select("set_id", "n", "id", "print"), "set_id").groupBy("set_id", "component", "count", "n")
    members = members.agg(F.min(F.struct("id", "print")).alias("doc")).select("set_id", "component", "count", "n", "doc.*")
    members = saved(members)
    whole = saved(_member_texts(texts, members))
    small = F.col("count") <= BLOCK_ROWS // 2
    bins = max(1, members.count() // BLOCK_ROWS)
    slot = F.pmod(F.xxhash64("component"), F.lit(bins))
    blocks = whole.where(small).select("set_id", "text", F.lit(None).cast("long").alias("block"), slot.alias("slot"))
    complete = _block_links(blocks, size, percent).toDF("node", "component")
    large = members.where(~small)
    if large.isEmpty():
        return complete
    whole = whole.where(~small).select("set_id", "text")
    bands = saved(_bands(large, percent))
    slot = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("count") / BLOCK_ROWS))
    links = _block_links(whole.join(bands.withColumn("slot", slot), "set_id"), size, percent)
    linked = saved(components(links))
    outside = _outside_links(whole, bands.where(F.col("count") > BLOCK_ROWS), linked, size, percent)
    return complete.union(components(linked.toDF("a", "b").union(outside)))


def _bands(members: DataFrame, percent: int) -> DataFrame:
    """Large groups cut by set size: ``set_id``, ``block`` and the ``count`` of sets in that block.

    Linked sets differ in size by a factor of at most 100 / percent. Size classes are a
    little wider than that, and a block holds two neighbouring ones, so that each link
    lies within a block.
    """
    size_class = F.floor(F.log("n") / (1.001 * math.log(100 / percent)))
    rows = members.select("set_id", "component", F.explode(F.array(size_class - 1, size_class)).alias("band"))
    rows = rows.select("set_id", F.xxhash64("component", "band").alias("block"))
    return rows.join(rows.groupBy("block").count(), "block")


def _outside_links(whole: DataFrame, large: DataFrame, linked: DataFrame, size: int, percent: int) -> DataFrame:
    """Links of the sets outside the largest linked part of each large block with all sets of that block."""
    parts = saved(large.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "part", F.coalesce("component", "set_id")
    ))
    main = (
        parts.groupBy("block", "part").count().groupBy("block").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    )
    parts = saved(parts.join(main, "block").withColumn("outside", F.col("part") != F.col("main")))
    outside = parts.where("outside").groupBy("block").agg(F.count("*").alias("n_outside"))
    tiles = F.ceil(F.col("count") / BLOCK_ROWS), F.ceil(F.col("n_outside") / BLOCK_ROWS)
    parts = parts.join(outside, "block")
    every = parts.select(
        "set_id",
        "block",
        F.pmod(F.xxhash64("set_id", F.lit(1)), tiles[0]).alias("row"),
        F.explode(F.sequence(F.lit(0).cast("long"), tiles[1] - 1)).alias("column"),
    )
    others = parts.where("outside").select(
        "set_id",
        "block",
        F.explode(F.sequence(F.lit(0).cast("long"), tiles[0] - 1)).alias("row"),
        F.pmod(F.xxhash64("set_id", F.lit(2)), tiles[1]).alias("column"),
    )
    met = every.union(others).select("set_id", "block", F.struct("row", "column").alias("slot"))
    return _block_links(whole.join(met, "set_id"), size, percent)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingles, similarity of 0.8 or more."""
    return similar_documents(read_table(spark, root, "documents"))
