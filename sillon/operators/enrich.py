"""Cycle enrichment: plot soil, weather faced, yearly crop price and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.config import AGRONOMY, Agronomy
from sillon.functions.indicators import cycle_indicator_columns
from sillon.functions.numeric import half_up
from sillon.operators.range_join import SUMMARY_MEASURES, attach_weather_summary

CYCLE_COLUMNS = (
    "plot_id", "crop", "year", "season", "sow_date", "harvest_date", "duration_days",
    "yield_t_ha", "fertilizer_kg_ha", "irrigation_m3_ha", "pesticide_l_ha", "recorded_at",
)
PLOT_COLUMNS = (
    "station_id", "area_ha", "plot_crop", "soil_type", "ph", "nitrogen_ppm", "phosphorus_ppm",
    "potassium_ppm", "organic_pct", "water_retention", "analysis_year",
)
INDICATOR_COLUMNS = (
    "production_t", "fertility_index", "climate_risk", "water_efficiency",
    "fertilizer_efficiency", "revenue_per_ha", "cost_per_ha", "margin_per_ha",
    "deficit_alert", "heat_alert",
)
WEATHER_INDICATORS = ("climate_risk", "water_efficiency", "deficit_alert", "heat_alert")
ENRICHED_COLUMNS = CYCLE_COLUMNS + PLOT_COLUMNS + SUMMARY_MEASURES + ("mean_price",) + INDICATOR_COLUMNS


def yearly_crop_price(latest_quotes: DataFrame) -> DataFrame:
    """Mean positive price per crop and calendar year of the quote, over all markets."""
    return (latest_quotes
            .where(F.col("price_per_kg") > 0)
            .groupBy("crop", F.year("week_end").alias("year"))
            .agg(half_up(F.avg("price_per_kg"), 0).alias("mean_price"),
                 F.count("price_per_kg").alias("n_quotes")))


def cycles_with_plots(latest_cycles: DataFrame, latest_plots: DataFrame, how: str = "left") -> DataFrame:
    """Each cycle joined to its plot (``how``); the plot's crop is kept as ``plot_crop``."""
    plot_side = latest_plots.select(
        "plot_id", "station_id", "area_ha", F.col("crop").alias("plot_crop"), "soil_type", "ph",
        "nitrogen_ppm", "phosphorus_ppm", "potassium_ppm", "organic_pct", "water_retention",
        "analysis_year")
    return latest_cycles.join(plot_side, "plot_id", how)


def cycle_weather_summary(latest_cycles: DataFrame, latest_plots: DataFrame,
                          weather: DataFrame) -> DataFrame:
    """Per cycle key: the eight weather measures of its window (NULL without days)."""
    with_station = latest_cycles.join(latest_plots.select("plot_id", "station_id"), "plot_id", "left")
    return attach_weather_summary(with_station, weather).select(
        "plot_id", "year", "season", *SUMMARY_MEASURES)


def enrich_cycles(latest_cycles: DataFrame, latest_plots: DataFrame, weather: DataFrame,
                  crop_prices: DataFrame, cfg: Agronomy = AGRONOMY) -> DataFrame:
    """One row per current cycle with plot, weather summary, mean price and indicators.

    Every join is a left join, so cycles without plot, weather or price are
    kept with NULLs there and flags 0.
    """
    # One row per crop and year: small enough for every task, so that the cycles stay where they are.
    priced = cycles_with_plots(latest_cycles, latest_plots).join(
        F.broadcast(crop_prices.select("crop", "year", "mean_price")), ["crop", "year"], "left")
    # What needs no weather comes before it: reports then carry an indicator to the weather instead of its inputs,
    # and the step that reads the weather stays short enough for Java to compile.
    indicators = cycle_indicator_columns(cfg)
    later = {name: indicators.pop(name) for name in WEATHER_INDICATORS}
    return (attach_weather_summary(priced.withColumns(indicators), weather)
            .withColumns(later).select(*ENRICHED_COLUMNS))


def indicators_only(enriched: DataFrame) -> DataFrame:
    """The cycle key and its indicator columns."""
    return enriched.select("plot_id", "year", "season", *INDICATOR_COLUMNS)
