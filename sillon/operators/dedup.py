"""Keep the current row per key.

``row_number() = 1`` over a key window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task already keeps only
its best row per key: a key holding a third of all rows sends one row per task
across the network, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_low(name: str) -> Column:
    """Descending order where NULL ranks lowest (so it loses every tie-break)."""
    return F.col(name).desc_nulls_last()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give a total order for determinism)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))
