"""Weekly station weather maintained from daily rows as they land.

Two tables are kept by the month in which a week starts: the latest delivery of
every station's day, and the weekly figures made from them. A micro-batch merges
its rows into the months they belong to and works out the weeks of these months
anew, with the same expressions as the weekly report. Late and corrected days
thus revise their week, however old it is, and other months are not touched. A
batch that runs twice changes nothing, so a restart neither loses nor
double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sillon.functions.calendar import week_start
from sillon.operators.cleaning import clamp_outliers, dedup_weather, with_daily_stress
from sillon.operators.reports import weekly_weather
from sillon.sources.parts import PartedTable
from sillon.sources.schemas import WEATHER_DAILY
from sillon.streaming.files import follow

WEEKS_SCHEMA = ("station_id long, week_start date, temp_mean double, temp_max double, temp_min double, "
                "rain_total_mm double, stress_days long, balance_mm double")


def _month(monday: Column) -> Column:
    return F.coalesce(F.date_format(monday, "yyyy-MM"), F.lit("undated"))


def _revise_weeks(table: str):
    def update(batch: DataFrame, batch_id: int) -> None:
        days = PartedTable(batch.sparkSession, f"{table}/days")
        batch = batch.cache()
        try:
            months = days.upsert(batch, _month(week_start(F.col("date"))), dedup_weather)
        finally:
            batch.unpersist()
        if months:
            PartedTable(batch.sparkSession, f"{table}/weeks").publish(
                _weeks(days.read(WEATHER_DAILY, months)), _month(F.col("week_start")), months, {})
    return update


def _weeks(latest_days: DataFrame) -> DataFrame:
    return weekly_weather(clamp_outliers(with_daily_stress(latest_days)))


def start(spark: SparkSession, landing: str, table: str, checkpoint: str,
          files_per_trigger: int = 12, available_now: bool = True) -> StreamingQuery:
    """Start keeping the weeks in folder ``table`` up to date with daily rows that land below ``landing``."""
    return follow(spark, landing, WEATHER_DAILY, _revise_weeks(table), checkpoint, files_per_trigger, available_now)


def current(spark: SparkSession, table: str) -> DataFrame:
    """The weekly figures as they stand."""
    return PartedTable(spark, f"{table}/weeks").read(WEEKS_SCHEMA)


def batch_equivalent(weather_raw: DataFrame) -> DataFrame:
    """What the stream converges to: weekly weather over deduplicated, capped days."""
    return _weeks(dedup_weather(weather_raw))
