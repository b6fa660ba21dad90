"""Run a function over files as they land, in micro-batches that a restart resumes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def follow(spark: SparkSession, landing: str, schema: T.StructType, update: Callable[[DataFrame, int], None],
           checkpoint: str, files_per_trigger: int, available_now: bool) -> StreamingQuery:
    """Start ``update(rows, batch id)`` over new files below ``landing``.

    The checkpoint records which files are done. A batch that was interrupted
    runs again, so ``update`` must come to the same result when repeated.
    """
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing).select(*schema.names))
    writer = rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
