"""Continuous ingest of weather payloads as they land.

Each micro-batch is parsed and validated exactly like the batch ingest. Its day
rows are merged into the weather table, which is kept by month: only months that
the batch touches are written again. Per station and day, the delivery with the
greatest ``fetched_at``, then ``payload_id`` stays, so a payload fetched long
after the days it covers still wins over older ones. Rejected payloads are kept
by batch. A batch that runs twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sillon.sources import payloads as pl
from sillon.sources.parts import PartedTable, month_of
from sillon.sources.schemas import WEATHER_PAYLOADS
from sillon.streaming.files import follow

DAYS_SCHEMA = ("station_id long, date date, temp_max double, temp_min double, temp_mean double, rain_mm double, "
               "rain_hours double, et_mm double, sunshine_h double, wind_max_kmh double, fetched_at timestamp, "
               "payload_id long")
QUARANTINE_SCHEMA = ("payload_id long, station_id long, fetched_at timestamp, start_date string, end_date string, "
                     "reason string")


def _merge_batch(table: str):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = pl.parse(batch).cache()
        try:
            PartedTable(spark, f"{table}/days").upsert(pl.day_rows(parsed), month_of("date"), pl.latest_days)
            PartedTable(spark, f"{table}/quarantine").publish(
                pl.quarantine(parsed), F.lit(str(batch_id)), [str(batch_id)], {})
        finally:
            parsed.unpersist()
    return update


def start(spark: SparkSession, landing: str, table: str, checkpoint: str,
          files_per_trigger: int = 12, available_now: bool = True) -> StreamingQuery:
    """Start merging payloads that land below ``landing`` into the weather table in folder ``table``."""
    return follow(spark, landing, WEATHER_PAYLOADS, _merge_batch(table), checkpoint, files_per_trigger, available_now)


def current(spark: SparkSession, table: str) -> DataFrame:
    """The weather table: one delivery per station and day, with indicators."""
    return pl.with_indicators(PartedTable(spark, f"{table}/days").read(DAYS_SCHEMA))


def quarantined(spark: SparkSession, table: str) -> DataFrame:
    """All rejected payloads with their reason, once each however often they were delivered."""
    return PartedTable(spark, f"{table}/quarantine").read(QUARANTINE_SCHEMA).distinct()
