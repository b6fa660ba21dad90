"""Dense 1..n numbering of a sorted table without funnelling it through one task.

A window with no partition key would move every row into a single task. Here
the table is range-partitioned by the sort (``orderBy``), each range numbers
its own rows, and the ranges' row counts (one small row per partition) give
each range its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.session import checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = position 1..n under ``order`` (make the order total for stable ranks)."""
    checkpoint_dir(df.sparkSession)
    # Reliable checkpoint: the range split is computed once and both uses below
    # read the same partitions, also after a lost executor.
    parts = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order globally and broadcast.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset")
