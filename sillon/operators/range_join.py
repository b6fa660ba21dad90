"""Weather each crop cycle faced: a range join of cycles to daily weather.

A cycle matches the days of its plot's station with
``sow_date <= date <= harvest_date``. Its sums, counts and maximum are read off
the station's running totals (``prefix_windows``): each cycle joins one row of
arrays instead of one row per day, so the work grows with cycles plus
station-days rather than with their product.

``window_days`` keeps the direct formulation (each window expanded into the
months it touches, equi-joined on ``(station_id, month)`` with the date range
as a residual filter); it states the same result one row per matched day and
serves as the reference the running-total plan is checked against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.numeric import clamp, exact_mean, exact_sum, half_up
from sillon.operators import prefix_windows as pw

WINDOW_KEY = ["station_id", "sow_date", "harvest_date"]

SUMMARY_MEASURES = (
    "cycle_temp_mean", "cycle_temp_max", "stress_days", "rain_total_mm", "rain_mean_mm",
    "balance_total_mm", "et_total_mm", "sunshine_mean_h",
)


def cycle_windows(cycles_with_station: DataFrame) -> DataFrame:
    """Distinct valid windows: station known, both dates known, harvest not before sowing."""
    return (cycles_with_station
            .where(F.col("station_id").isNotNull() & F.col("sow_date").isNotNull()
                   & F.col("harvest_date").isNotNull()
                   & (F.col("harvest_date") >= F.col("sow_date")))
            .select(*WINDOW_KEY)
            .distinct())


def window_days(windows: DataFrame, weather: DataFrame) -> DataFrame:
    """Every (window, weather day) pair with the day inside the window, both ends included."""
    months = windows.withColumn(
        "_month",
        F.explode(F.sequence(F.trunc("sow_date", "month"), F.trunc("harvest_date", "month"),
                             F.expr("INTERVAL 1 MONTH"))))
    wx = weather.withColumn("_month", F.trunc("date", "month"))
    return (months.join(wx, ["station_id", "_month"], "inner")
                  .where(F.col("date").between(F.col("sow_date"), F.col("harvest_date")))
                  .drop("_month"))


def summary_aggregates() -> list[Column]:
    """Weather measures of a cycle over its days, NULLs ignored, rounded half up."""
    return [
        half_up(exact_mean("temp_mean"), 2).alias("cycle_temp_mean"),
        half_up(F.max("temp_max"), 2).alias("cycle_temp_max"),
        F.sum(F.col("heat_stress").cast("long")).alias("stress_days"),
        half_up(exact_sum("rain_mm"), 1).alias("rain_total_mm"),
        half_up(exact_mean("rain_mm"), 2).alias("rain_mean_mm"),
        half_up(exact_sum("balance_mm"), 1).alias("balance_total_mm"),
        half_up(exact_sum("et_mm"), 1).alias("et_total_mm"),
        half_up(exact_mean("sunshine_h"), 2).alias("sunshine_mean_h"),
    ]


def summary_measures() -> dict[str, Column]:
    """The eight rounded cycle measures from a window's totals; all NULL without a day of weather."""
    return {
        "cycle_temp_mean": half_up(pw.mean("temp_mean"), 2),
        "cycle_temp_max": half_up(F.col("max_temp_max"), 2),
        "stress_days": pw.total("heat_stress").cast("long"),
        "rain_total_mm": half_up(pw.total("rain_mm"), 1),
        "rain_mean_mm": half_up(pw.mean("rain_mm"), 2),
        "balance_total_mm": half_up(pw.total("balance_mm"), 1),
        "et_total_mm": half_up(pw.total("et_mm"), 1),
        "sunshine_mean_h": half_up(pw.mean("sunshine_h"), 2),
    }


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """The measures of each window that saw weather."""
    return totals.where(F.col("cnt_heat_stress") > 0).select(
        *WINDOW_KEY, *[value.alias(name) for name, value in summary_measures().items()])


def window_summary_by_days(windows: DataFrame, weather: DataFrame) -> DataFrame:
    """The same summary from one joined row per (window, day): the direct formulation."""
    return window_days(windows, weather).groupBy(*WINDOW_KEY).agg(*summary_aggregates())


def attach_weather_summary(cycles_with_station: DataFrame, weather: DataFrame) -> DataFrame:
    """Add to each cycle the summary of its window; cycles without days get NULLs."""
    return pw.with_window_totals(cycles_with_station, weather).select(
        *cycles_with_station.columns, *[value.alias(name) for name, value in summary_measures().items()])


def attach_agronomic_scores(cycles_with_plot: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner version for the yield-factor scores: cycles with no weather day are dropped.

    rain_score = clip(mean rain / 5, 0.5, 1.3); stress_score = 1 - 0.4 * mean
    stress; soil_score = (pH / 7) * (organic matter / 3). Each is reported at
    3 dp; the yield factor is their unrounded product clipped to [0.5, 1.4].
    """
    scored = pw.with_window_totals(cycles_with_plot, weather, "inner").where(F.col("cnt_heat_stress") > 0).select(
        "*", pw.mean("rain_mm").alias("_rain_mean"), pw.mean("heat_stress").alias("_stress_mean"))
    rain = clamp(F.col("_rain_mean") / F.lit(5.0), 0.5, 1.3)
    stress = F.lit(1.0) - F.lit(0.4) * F.col("_stress_mean")
    soil = (F.col("ph") / F.lit(7.0)) * (F.col("organic_pct") / F.lit(3.0))
    return scored.select(
        "plot_id", "year", "season",
        half_up(rain, 3).alias("rain_score"),
        half_up(stress, 3).alias("stress_score"),
        half_up(soil, 3).alias("soil_score"),
        clamp(rain * stress * soil, 0.5, 1.4).alias("yield_factor"),
        half_up(F.col("yield_t_ha") * F.col("area_ha"), 2).alias("production_t"),
    )
