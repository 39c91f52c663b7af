"""Score curves: running totals along the score, ROC points and threshold grids.

Two shapes of work appear here.

Exact curves (ROC at every distinct score, the threshold reaching a target
rate) need running totals of label counts in descending score order within a
key such as ``(model_id, priv)``. A window partitioned by that key alone would
put a whole group, possibly a third of the table, into one task, so
``running_totals`` sorts the rows over range partitions, adds up each partition
by itself, and adds what the partitions before it hold.

Grid curves (a fixed list of thresholds) never need a window: each row is
placed by a log-depth comparison tree at the number of grid points below its
score, counted per bucket with map-side partial aggregation, and the cells at
every grid point are sums over at most ``len(grid) + 1`` buckets per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evenhand.functions import count_at_or_below, count_below
from evenhand.operators.joins import MAX_BROADCAST_ROWS, join_small
from evenhand.session import checkpoint_root

def _with_local_totals(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows sorted within their partitions, with ``_in_<v>``: the sum of ``v`` over the
    rows of the same key up to this one, within the partition."""
    keys, values = list(keys), list(values)
    fractional = (T.FloatType, T.DoubleType)
    kinds = [T.DoubleType() if isinstance(rows.schema[v].dataType, fractional) else T.LongType() for v in values]
    schema = T.StructType([*rows.schema.fields, *[T.StructField(f"_in_{v}", k) for v, k in zip(values, kinds)]])
    types = [np.float64 if isinstance(k, T.DoubleType) else np.int64 for k in kinds]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, [0] * len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            for key in keys:
                codes = batch.column(key).dictionary_encode().indices.to_numpy()
                new[1:] |= codes[1:] != codes[:-1]
            first = [batch.column(key)[0].as_py() for key in keys]
            carried = carried if first == last else [0] * len(values)
            starts = np.concatenate([[0], np.flatnonzero(new)])
            lengths = np.diff(np.append(starts, batch.num_rows))
            sums = []
            for k, (value, kind) in enumerate(zip(values, types)):
                value = batch.column(value).fill_null(0).to_numpy(zero_copy_only=False).astype(kind)
                total = np.cumsum(value)
                before = (total - value)[starts]
                before[0] -= carried[k]
                sums.append(total - np.repeat(before, lengths))
            last, carried = [batch.column(key)[-1].as_py() for key in keys], [s[-1] for s in sums]
            yield pa.record_batch([*batch.columns, *map(pa.array, sums)], schema.fieldNames())

    return rows.mapInArrow(add, schema)


def running_totals(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                   buckets: int | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same key whose ``order``
    is at or above this row's. ``order`` must be distinct within a key (aggregate
    to distinct values first), unless ``tiebreak`` columns make ``(order,
    *tiebreak)`` distinct. Rows with a null key are left out.

    The rows are sorted over range partitions (``buckets`` of them, or as many as
    the session shuffles into), so a key with most of the rows is spread over most
    tasks. Each task adds up its own part; what the parts before it hold comes from
    a table with a row for every key and part. The input is read once."""
    keys = list(keys)
    place = [*map(F.col, keys), F.col(order).desc(), *[F.col(t).desc() for t in tiebreak]]
    ranges = df.dropna(subset=keys).repartitionByRange(*([buckets] if buckets else []), *place)
    local = _with_local_totals(ranges.sortWithinPartitions(*place), keys, values)
    checkpoint_root(df.sparkSession)
    # Range bounds are sampled anew in each run, so the parts have to be kept.
    local = local.withColumn("_part", F.spark_partition_id()).checkpoint()

    parts = local.groupBy(*keys, "_part").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, "_part", *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    out = join_small(local, offsets, [*keys, "_part"], salt_by=order)
    return out.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}") for v in values],
    )


def number_rows(df: DataFrame, segments: Sequence[str], order: str, out: str = "row_number",
                tiebreak: Sequence[str] = (), max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``out``: 1..n over the whole table in the order of ``(*segments, order,
    *tiebreak)``, which must be distinct and non-null in ``segments``.

    No window spans the table: ranks inside each segment come from
    ``running_totals``, and each segment is offset by the sizes of the segments
    before it, a window over the table of segments (one row each). That table
    is joined back with a size check: broadcast while small, a salted shuffle
    join beyond."""
    segments = list(segments)
    keyed = df.withColumn("_one", F.lit(1))
    sizes = keyed.groupBy(*segments).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*segments).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*segments, "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cum = running_totals(keyed, segments, order, ["_one"], tiebreak=tiebreak)
    placed = join_small(cum, offsets, segments, salt_by=order, max_rows=max_broadcast_rows)
    number = (F.col("_off") + F.col("_n") - F.col("cum__one") + 1).cast("bigint")
    return placed.select(*[F.col(c) for c in df.columns], number.alias(out))


def score_label_counts(scored: DataFrame, keys: Sequence[str], score: str = "score",
                       label: str = "label") -> DataFrame:
    """Rows per key and distinct score: ``pos`` (label 1) and ``neg`` (label 0)."""
    return scored.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def saved_counts(scored: DataFrame, keys: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """``score_label_counts`` computed once and saved to the shared checkpoint
    folder. The running totals read the counts in several branches (quantile
    bounds, bucket totals, the rows themselves, key sums), each pruned to other
    columns, so without the save every branch would re-read and re-aggregate
    the score rows."""
    checkpoint_root(scored.sparkSession)
    return score_label_counts(scored, keys, score, label).checkpoint()


def roc_points(scored: DataFrame, keys: Sequence[str], score: str = "score",
               label: str = "label", buckets: int | None = None) -> DataFrame:
    """Every ROC point per key: for each distinct score t, tp and fp of the rule
    ``score >= t``, with tpr and fpr, plus the key's positives ``p`` and negatives
    ``n_neg``. Keys lacking either label give no rows; no point is thinned or added."""
    keys = list(keys)
    counts = saved_counts(scored, keys, score, label)
    sums = counts.groupBy(*keys).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n_neg"))
    cum = running_totals(counts, keys, score, ["pos", "neg"], buckets)
    return cum.join(sums.filter((F.col("p") > 0) & (F.col("n_neg") > 0)), keys, "inner").select(
        *keys, F.col(score).alias("threshold"),
        F.col("cum_pos").cast("bigint").alias("tp"), F.col("cum_neg").cast("bigint").alias("fp"),
        (F.col("cum_pos") / F.col("p")).alias("tpr"), (F.col("cum_neg") / F.col("n_neg")).alias("fpr"),
        "p", "n_neg",
    )


def area_under_curve(scored: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per key, the share of pairs of a row with label 1 and one with label 0 in
    which the former has the higher score, equal scores counting half: ``auc``,
    null without both labels. Equal scores are counted first, and each then needs
    only the number of rows with label 0 below it."""
    keys = list(keys)
    counts = saved_counts(scored, keys, score, label)
    sums = counts.groupBy(*keys).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n_neg"))
    cum = running_totals(counts, keys, score, ["neg"]).join(sums, keys, "inner")
    won = F.col("pos") * (F.col("n_neg") - F.col("cum_neg") + F.col("neg") / 2)
    pairs = F.first("p").cast("double") * F.first("n_neg")
    return cum.groupBy(*keys).agg(F.try_divide(F.sum(won), pairs).alias("auc"))


def threshold_for_tpr(scored: DataFrame, keys: Sequence[str], target: float, score: str = "score",
                      label: str = "label", buckets: int | None = None) -> DataFrame:
    """Per key with rows: the largest distinct score t whose rule ``score >= t``
    reaches a true positive rate of at least ``target``, and that rate. Both are
    null when no score reaches it or the key has no positive row."""
    keys = list(keys)
    counts = saved_counts(scored, keys, score, label)
    sums = counts.groupBy(*keys).agg(F.sum("pos").alias("p"))
    cum = running_totals(counts, keys, score, ["pos"], buckets).join(sums, keys, "inner")
    rate = F.try_divide(F.col("cum_pos").cast("double"), F.col("p").cast("double"))
    best = F.max(F.when(rate >= F.lit(float(target)),
                        F.struct(F.col(score).alias("threshold"), rate.alias("tpr"))))
    found = cum.groupBy(*keys).agg(best.alias("_b"))
    return sums.select(*keys).join(found, keys, "left").select(
        *keys, F.col("_b.threshold").alias("threshold"), F.col("_b.tpr").alias("tpr"))


# ---------------------------------------------------------------- grid cells

def grid_cells(scored: DataFrame, keys: Sequence[str], grid: Sequence[float], strict: bool = True,
               score: str = "score", label: str = "label", group: str | None = "priv") -> DataFrame:
    """Confusion cells at every grid point, per key: one row per key and 0-based
    point ``i`` with tp, fp, tn, fn overall and, with ``group``, per group
    (suffixes ``_u`` for group 0 and ``_p`` for group 1).

    The prediction at point i is ``score > grid[i]`` (``strict``) or
    ``score >= grid[i]``. Each row is counted once, in the bucket k of grid points
    it passes; the cells at i are sums over buckets k > i. A key's bucket list has
    at most ``len(grid) + 1`` entries, so the per-key arrays stay small.
    """
    keys = list(keys)
    size = len(grid)
    k = count_below(grid, score) if strict else count_at_or_below(grid, score)
    groups = [("", None)] + ([("_u", 0), ("_p", 1)] if group is not None else [])
    per_bucket = []
    for suffix, g in groups:
        in_group = F.lit(True) if g is None else (F.col(group) == g)
        per_bucket += [
            F.count_if(in_group & (F.col(label) == 1)).alias(f"pos{suffix}"),
            F.count_if(in_group & (F.col(label) == 0)).alias(f"neg{suffix}"),
        ]
    buckets = scored.withColumn("_k", k).groupBy(*keys, "_k").agg(*per_bucket)
    fields = [c for s, _ in groups for c in (f"pos{s}", f"neg{s}")]
    entries = F.collect_list(F.struct(F.col("_k").alias("k"), *[F.col(f) for f in fields]))
    per_key = buckets.groupBy(*keys).agg(entries.alias("_e"))

    def above(field: str) -> Column:
        return F.aggregate(F.col("_e"), F.lit(0).cast("bigint"),
                           lambda acc, e: acc + F.when(e["k"] > F.col("_i"), e[field]).otherwise(0))

    def total(field: str) -> Column:
        return F.aggregate(F.col("_e"), F.lit(0).cast("bigint"), lambda acc, e: acc + e[field])

    cells = []
    for suffix, _ in groups:
        tp, fp = above(f"pos{suffix}"), above(f"neg{suffix}")
        cells += [
            tp.alias(f"tp{suffix}"), fp.alias(f"fp{suffix}"),
            (total(f"neg{suffix}") - fp).alias(f"tn{suffix}"),
            (total(f"pos{suffix}") - tp).alias(f"fn{suffix}"),
        ]
    points = per_key.select(*keys, "_e", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_i"))
    return points.select(*keys, F.col("_i").alias("i"), *cells)
