"""Whole jobs: versions, saved state per input and settings, merged weather, refresh and its record."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os
import shutil

from sillon.config import AGRONOMY
from sillon.plans import queries
from sillon.plans.farm import Farm
from sillon.sources.storage import Versions


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _copy(source, target):
    """The tables of ``source`` as files that a test may change, whatever the modes of the originals."""
    for folder, _, files in os.walk(source):
        here = os.path.join(target, os.path.relpath(folder, source))
        os.makedirs(here, exist_ok=True)
        for name in files:
            shutil.copyfile(os.path.join(folder, name), os.path.join(here, name))
    return str(target)


def test_enrichment_rerun_gives_identical_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "enriched")
    first = queries.enrich_cycles(spark, small_dir, out)
    rows = _rows(first)
    again = queries.enrich_cycles(spark, small_dir, out)
    assert _rows(again) == rows
    assert _rows(first) == rows  # a result held over the second run still reads its own version
    current = Versions(spark, out).current()
    assert os.path.isdir(os.path.join(current, "cycles", "year=2020"))
    counts = {r.stage: r.n_rows for r in spark.read.parquet(os.path.join(current, "run_counts")).collect()}
    assert counts["enriched"] == len(rows) == counts["cycles_latest"]
    assert spark.read.parquet(os.path.join(current, "weekly_weather")).count() > 0


def test_saved_enrichment_depends_on_settings_and_inputs(spark, small_dir, tmp_path):
    root = _copy(small_dir, tmp_path / "farm")
    strict = dataclasses.replace(AGRONOMY, deficit_threshold_mm=-10.0)

    def deficits(cfg):
        return Farm(spark, root, cfg).enriched.where("deficit_alert = 1").count()

    fresh = deficits(strict)
    queries.enrich_cycles(spark, root)
    assert deficits(strict) == fresh > deficits(AGRONOMY)
    # The same tables by another path scheme have saved tables of their own.
    assert Farm(spark, "file://" + root).enriched.count() == Farm(spark, root).enriched.count()
    spark.read.parquet(f"{small_dir}/crop_cycles.parquet").limit(7).coalesce(1).write.mode("overwrite").parquet(
        str(tmp_path / "few"))
    part = next(f for f in os.listdir(tmp_path / "few") if f.endswith(".parquet"))
    shutil.copyfile(tmp_path / "few" / part, f"{root}/crop_cycles.parquet")
    assert Farm(spark, root).enriched.count() <= 7


def _payload(station, day, fetched, rain):
    """A weather-service delivery of one day, made up for the test."""
    names = ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_hours",
             "et0_fao_evapotranspiration", "sunshine_duration", "windspeed_10m_max")
    body = {"daily": {"time": [str(day)], "precipitation_sum": [rain], **{n: [20.0] for n in names}}}
    return (1, station, fetched, str(day), str(day), json.dumps(body))


def _deliver(spark, root, payload):
    """Add one payload to a copied farm, as a further file of the table."""
    table = f"{root}/weather_payloads.parquet"
    if os.path.isfile(table):
        os.rename(table, f"{root}/first.parquet")
        os.makedirs(table)
        os.rename(f"{root}/first.parquet", f"{table}/first.parquet")
    spark.createDataFrame([payload], spark.read.parquet(table).schema).write.mode("append").parquet(table)
