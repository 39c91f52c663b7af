"""Joins of large record tables to small registries.

A registry such as ``models`` is joined on a key with very few values (the
dataset name), so a shuffle join would send each dataset's records to one task.
``join_small`` broadcasts the small side after counting it, and beyond the
bound falls back to a salted shuffle join that spreads every key over
``salts`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], salt_by: str,
               how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS, salts: int = 64) -> DataFrame:
    """``big`` joined to ``small`` on ``on``.

    Broadcast when ``small`` has at most ``max_rows`` rows; otherwise each small
    row is copied ``salts`` times and each big row picks one copy by a hash of
    ``salt_by``, so no join key lands in a single task."""
    on = list(on)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    keyed = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)).cast("int"))
    return keyed.join(copies, [*on, "_salt"], how).drop("_salt")
