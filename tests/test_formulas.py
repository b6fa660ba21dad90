"""Indicator formulas on hand-made rows: golden enriched rows and boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sillon.functions.calendar import iso_week, parse_iso_date, sundays_after, week_start
from sillon.functions.indicators import (climate_risk, cycle_indicator_columns, deficit_flag,
                                         fertility_index, heat_flag, heat_stress, performance_band)

INPUT = ("ph double, nitrogen_ppm double, phosphorus_ppm double, potassium_ppm double, organic_pct double, "
         "yield_t_ha double, mean_price double, fertilizer_kg_ha double, irrigation_m3_ha double, "
         "pesticide_l_ha double, rain_total_mm double, balance_total_mm double, duration_days int, "
         "stress_days bigint, area_ha double")

GOLDEN = [
    # inputs ..., expected fertility, risk, water eff, fertiliser eff, revenue, cost, margin
    ((6.8, 48.7, 27.4, 107.0, 2.09, 22.3, 302.0, 138.6, 530.2, 2.19, 501.3, 117.1, 106, 0, 4.0),
     (0.8077, 0.1952, 4.4484, 16.0895, 6734600.0, 80495.0, 6654105.0)),
    ((6.7, 54.3, 44.4, 136.1, 4.13, 1.47, 123.0, 92.7, 445.6, 3.46, 344.6, 4.9, 90, 0, 4.0),
     (0.9445, 0.0082, 0.4266, 1.5858, 180810.0, 63375.0, 117435.0)),
    ((6.8, 48.7, 27.4, 107.0, 2.09, 13.16, 293.0, 139.3, 571.6, 4.37, 291.8, -67.3, 90, 0, 4.0),
     (0.8077, 0.1122, 4.5099, 9.4472, 3855880.0, 88260.0, 3767620.0)),
]


@pytest.mark.parametrize("inputs,expected", GOLDEN)
def test_golden_enriched_rows(spark, inputs, expected):
    row = spark.createDataFrame([inputs], INPUT).withColumns(cycle_indicator_columns()).first()
    got = (row.fertility_index, row.climate_risk, row.water_efficiency, row.fertilizer_efficiency,
           row.revenue_per_ha, row.cost_per_ha, row.margin_per_ha)
    assert got == expected
    assert (row.deficit_alert, row.heat_alert) == (0, 0)


def test_heat_stress_boundaries(spark):
    df = spark.createDataFrame([(35.0, 15.0), (35.1, 20.0), (30.0, 14.9), (None, 20.0)], "tmax double, tmin double")
    assert [r[0] for r in df.select(heat_stress("tmax", "tmin")).collect()] == [0, 1, 1, 0]


def test_fertility_missing_parts(spark):
    df = spark.createDataFrame([(7.0, None, None, None, 4.5), (None, 50.0, 40.0, 180.0, 4.5)],
                               "ph double, n double, p double, k double, om double")
    got = [r[0] for r in df.select(F.round(fertility_index("ph", "n", "p", "k", "om"), 4)).collect()]
    assert got == [1.0, None]


def test_climate_risk_and_zero_duration(spark):
    df = spark.createDataFrame([(11, 110, -450.0), (11, 0, -450.0), (3, 100, None)],
                               "s bigint, d int, b double")
    got = [r[0] for r in df.select(F.round(climate_risk("s", "d", "b"), 4)).collect()]
    assert got == [0.55, None, 0.515]


def test_efficiencies_do_not_divide_by_zero(spark):
    df = spark.createDataFrame([INPUT_ROW_ZERO], INPUT).withColumns(cycle_indicator_columns())
    r = df.first()
    assert r.water_efficiency is None and r.fertilizer_efficiency is None


INPUT_ROW_ZERO = (6.5, 30.0, 20.0, 100.0, 3.0, 5.0, 100.0, 0.0, 300.0, 3.0, 0.0, -10.0, 100, 2, 2.0)


def test_alert_flag_thresholds(spark):
    df = spark.createDataFrame([(-100.0, 10), (-100.1, 11), (None, None)], "b double, s bigint")
    got = [(r[0], r[1]) for r in df.select(deficit_flag("b"), heat_flag("s")).collect()]
    assert got == [(0, 0), (1, 1), (0, 0)]


def test_no_price_keeps_cost(spark):
    row = list(GOLDEN[0][0])
    row[6] = None
    r = spark.createDataFrame([tuple(row)], INPUT).withColumns(cycle_indicator_columns()).first()
    assert r.revenue_per_ha is None and r.margin_per_ha is None and r.cost_per_ha == 80495.0


def test_performance_bands(spark):
    df = spark.createDataFrame([(4.999,), (5.0,), (19.999,), (20.0,)], "y double")
    assert [r[0] for r in df.select(performance_band("y")).collect()] == ["Faible", "Moyen", "Moyen", "Élevé"]


def test_calendar_edges(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    got = df.select(iso_week(F.col("d")), week_start(F.col("d"))).collect()
    assert (got[0][0], got[0][1]) == (52, dt.date(2022, 12, 26))
    assert got[1][0] == 1


def test_strict_iso_dates(spark):
    df = spark.createDataFrame([("2023-02-28",), ("2023-02-30",), ("15/08/2023",), ("",), (None,), ("2023-2-3",)],
                               "t string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("t"))).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None, None, None]


def test_twenty_six_sundays(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 29),)], "d date")
    days = df.select(sundays_after(F.col("d"), 26)).first()[0]
    assert len(days) == 26 and days[0] == dt.date(2025, 1, 5) and days[-1] == dt.date(2025, 6, 29)
    assert all(d.weekday() == 6 for d in days)
