"""Replay a stored table through a stream, in the order in which its rows first arrived.

This builds a continuously kept table from history before live files take over.
The rows are written once, in folders by month of arrival, to storage that all
executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.sources.storage import Versions, child_names, date_in_order

ARRIVED = "arrived"


def landed(df: DataFrame, stamp: str, folder: str) -> str:
    """Where the rows of ``df`` lie as files, older arrivals first; they are written on the first call only.

    ``stamp`` names the column with the time of arrival. Rows without one come first.
    """
    spark = df.sparkSession
    versions = Versions(spark, folder)
    path = versions.current()
    if path is None:
        path = versions.new()
        month = F.coalesce(F.date_format(stamp, "yyyy-MM"), F.lit("0000-00"))
        (df.withColumn(ARRIVED, month).hint("rebalance", ARRIVED)
           .write.partitionBy(ARRIVED).parquet(f"{path}/files"))
        date_in_order(spark, [f"{path}/files/{name}" for name in child_names(spark, f"{path}/files")
                              if name.startswith(f"{ARRIVED}=")])
        versions.complete(path)
    return f"{path}/files"
