"""Spreading work over more tasks than the input has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one group that are dealt to the same task at most: a range of this many order values.
PIECE = 1_000_000


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt out to ``partitions`` tasks, for inputs of few unsplittable files; as it is without
    the setting."""
    return df.repartition(partitions) if partitions else df


def deal_pieces(df: DataFrame, keys: Sequence[str], order: str = "seq", piece: int = PIECE) -> DataFrame:
    """``df`` dealt out by ``keys`` and range of the integral ``order`` column, for an aggregate by
    ``keys`` that follows.  An aggregate that keeps text sorts all rows of a task before it combines
    them; straight after a scan that is a whole input split, which a well compressed file makes many
    times larger in memory.  After this it is one shuffle partition, and a group that holds a large
    share of all rows is still combined by many tasks."""
    return df.repartition(*keys, F.floor(F.col(order) / F.lit(piece)))
