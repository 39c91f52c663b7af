"""Saved intermediate tables and connected components, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.session import scratch_folder, shuffles_removed


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet under the shared folder and read from there.

    Later jobs neither repeat the work nor depend on executors that did it. They read
    only the columns they use, and know the table's size when they choose a join.
    """
    folder = scratch_folder(df.sparkSession, "saved")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or links to larger ones only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return nodes.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph of edges ``a``, ``b`` (long ids): ``node``, ``component``.

    The component is the smallest id in it. Nodes without an edge to another node
    are left out. Each pass hangs every node's neighbours on the smallest of them
    (first those above the node, then those below), until only stars remain; that
    takes about log(longest path) passes. Group minima are aggregated before the
    shuffle, so a node with very many edges is no special case.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = saved(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        below = hung.join(lowest, "a").where("b <> low").select("b", "low")
        links = saved(lowest.union(below).distinct().toDF("a", "b"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
