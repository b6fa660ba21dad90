"""Tables kept by streams, built from the stored history of their input.

The first run lands the history and streams it; a later run over the same input
resumes from the checkpoint and finds nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon.plans.farm import farm_folder, inputs_key
from sillon.sources.tables import read_raw
from sillon.streaming import payloads, weekly
from sillon.streaming.replay import landed


def _kept_table(spark: SparkSession, root: str, source: str, stamp: str, stream) -> DataFrame:
    base = farm_folder(spark, root, "streams", source, inputs_key(spark, root, [source]))
    landing = landed(read_raw(spark, root, source), stamp, f"{base}/landing")
    stream.start(spark, landing, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return stream.current(spark, f"{base}/table")


def stream_weekly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weekly station weather, kept up to date as daily rows arrive."""
    return _kept_table(spark, root, "weather_daily", "loaded_at", weekly)


def stream_payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The weather table that arriving payloads are merged into."""
    return _kept_table(spark, root, "weather_payloads", "fetched_at", payloads)
