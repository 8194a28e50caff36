"""Limiting work to the members of a tracked index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict_to_universe(df: DataFrame, universe: DataFrame, column: str = "ticker") -> DataFrame:
    """Rows whose ``column`` equals a member ticker exactly; null tickers drop and repeats stay.  Spark
    broadcasts the members while they are below its own threshold."""
    members = universe.select(F.col("ticker").alias("_member"))
    return df.join(members, df[column] == members["_member"], "left_semi")
