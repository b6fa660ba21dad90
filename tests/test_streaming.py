"""Tables kept by streams: equal to the batch result, resumed after a stop, revised by late days."""

from __future__ import annotations

import datetime as dt
import os

from sillon.plans import streams
from sillon.sources.schemas import WEATHER_DAILY
from sillon.sources.tables import read_raw
from sillon.streaming import payloads, weekly


def _same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_weeks_equal_the_batch_report_and_a_second_run_finds_nothing_new(spark, mid_dir):
    weeks = streams.stream_weekly_weather(spark, mid_dir)
    expected = weekly.batch_equivalent(read_raw(spark, mid_dir, "weather_daily"))
    assert weeks.count() > 0 and _same(weeks, expected)
    again = streams.stream_weekly_weather(spark, mid_dir)
    assert sorted(again.inputFiles()) == sorted(weeks.inputFiles())  # no month was written anew


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, WEATHER_DAILY).coalesce(1).write.parquet(os.path.join(folder, f"arrived={name}"))


def _day(date, temp, loaded, station=1):
    return (station, date, temp, 10.0, temp - 5, 2.0, 1.0, 3.0, 8.0, 12.0, loaded)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    body = ('{"daily": {"time": ["2024-01-31", "2024-02-01"], "temperature_2m_max": [30.0, 31.0], '
            '"temperature_2m_min": [20.0, 20.0], "temperature_2m_mean": [25.0, 25.0], "precipitation_sum": [0.0, 1.0], '
            '"precipitation_hours": [0.0, 1.0], "et0_fao_evapotranspiration": [4.0, 4.0], '
            '"sunshine_duration": [3600.0, 7200.0], "windspeed_10m_max": [10.0, 12.0]}}')
    batch = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 2, 2), "2024-01-01", "2024-02-01", body),
         (2, 7, dt.datetime(2024, 2, 3), "2024-01-01", "2024-02-01", body[:40])],  # cut off on purpose
        "payload_id long, station_id long, fetched_at timestamp, start_date string, end_date string, body string")
    update = payloads._merge_batch(table)
    update(batch, 0)
    first = payloads.current(spark, table).collect(), payloads.quarantined(spark, table).collect()
    update(batch, 0)
    assert (payloads.current(spark, table).collect(), payloads.quarantined(spark, table).collect()) == first
    assert [len(rows) for rows in first] == [2, 1]
