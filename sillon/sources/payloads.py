"""Landed weather-service payloads: parse, validate, quarantine and flatten.

A payload body is a JSON object whose ``daily`` member holds parallel arrays:
``time`` (ISO dates) and eight measures. It is parsed against a declared
schema with ``from_json``; a payload is valid when the body parses, ``daily``
is present and all nine arrays are present with equal lengths. Valid payloads
are zipped into one row per day with ``inline(arrays_zip(...))``, a narrow
per-row expansion; the rest go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sillon.functions.calendar import iso_week, parse_iso_date, season_of_month
from sillon.functions.indicators import heat_stress, water_balance
from sillon.operators.dedup import desc_nulls_low, latest_per_key

# Payload array name -> weather column, in output order.
DAILY_ARRAYS = (
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_min", "temp_min"),
    ("temperature_2m_mean", "temp_mean"),
    ("precipitation_sum", "rain_mm"),
    ("precipitation_hours", "rain_hours"),
    ("et0_fao_evapotranspiration", "et_mm"),
    ("sunshine_duration", "sunshine_s"),
    ("windspeed_10m_max", "wind_max_kmh"),
)
CORRUPT = "_corrupt_record"

BODY_SCHEMA = T.StructType([
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(src, T.ArrayType(T.DoubleType())) for src, _ in DAILY_ARRAYS])),
    T.StructField(CORRUPT, T.StringType()),
])

DAY_COLUMNS = ("station_id", "date", "temp_max", "temp_min", "temp_mean", "rain_mm", "rain_hours",
               "et_mm", "sunshine_h", "wind_max_kmh", "fetched_at", "payload_id")
INGEST_COLUMNS = DAY_COLUMNS + ("heat_stress", "balance_mm", "month", "iso_week", "season")
QUARANTINE_COLUMNS = ("payload_id", "station_id", "fetched_at", "start_date", "end_date", "reason")


def parse(payloads: DataFrame) -> DataFrame:
    """Payloads (one row per payload_id) with the parsed body and a rejection reason or NULL."""
    once = payloads.dropDuplicates(["payload_id"])
    parsed = once.withColumn("_j", F.from_json(
        "body", BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}))
    daily = F.col("_j.daily")
    names = ["time"] + [src for src, _ in DAILY_ARRAYS]
    arrays = [daily[n] for n in names]
    missing = reduce_or([a.isNull() for a in arrays])
    size0 = F.size(arrays[0])
    unequal = reduce_or([F.size(a) != size0 for a in arrays[1:]])
    reason = (F.when(F.col("_j").isNull() | (daily.isNull() & F.col(f"_j.{CORRUPT}").isNotNull()),
                     "unparsable_json")
              .when(daily.isNull(), "missing_daily")
              .when(missing, "missing_array")
              .when(unequal, "unequal_lengths"))
    return parsed.withColumn("reason", reason)


def reduce_or(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected payloads with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def day_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per valid payload and real calendar date (all deliveries kept)."""
    names = ["time"] + [src for src, _ in DAILY_ARRAYS]
    valid = parsed.where(F.col("reason").isNull()).select(
        "station_id", "fetched_at", "payload_id", *[F.col(f"_j.daily.{n}").alias(n) for n in names])
    zipped = valid.select("station_id", "fetched_at", "payload_id",
                          F.inline(F.arrays_zip(*[F.col(n) for n in names])))
    out = zipped.select(
        "station_id", parse_iso_date(F.col("time")).alias("date"),
        *[F.col(src).alias(dst) for src, dst in DAILY_ARRAYS if dst != "sunshine_s"],
        (F.col("sunshine_duration") / F.lit(3600.0)).alias("sunshine_h"),
        "fetched_at", "payload_id")
    return out.where(F.col("date").isNotNull()).select(*DAY_COLUMNS)


def latest_days(days: DataFrame) -> DataFrame:
    """Per (station_id, date) the delivery with the greatest fetched_at, then payload_id."""
    return latest_per_key(days, ["station_id", "date"],
                          [desc_nulls_low("fetched_at"), desc_nulls_low("payload_id")])


def with_indicators(days: DataFrame) -> DataFrame:
    """Add heat stress, balance, month, ISO week and season computed on the payload values."""
    month = F.month("date")
    return days.select(
        *DAY_COLUMNS,
        heat_stress("temp_max", "temp_min").alias("heat_stress"),
        water_balance("rain_mm", "et_mm").alias("balance_mm"),
        month.alias("month"), iso_week(F.col("date")).alias("iso_week"),
        season_of_month(month).alias("season"))


def ingest(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(daily rows with indicators, quarantined payloads)."""
    parsed = parse(payloads)
    return with_indicators(latest_days(day_rows(parsed))), quarantine(parsed)
