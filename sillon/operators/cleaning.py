"""Current-row selection and daily weather cleaning.

Order of the weather steps: deduplicate, derive daily stress and balance from
the delivered values, cap impossible values, then fill gaps with a global
median per measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.config import AGRONOMY, Agronomy
from sillon.functions.calendar import iso_week, parse_iso_date, season_of_month
from sillon.functions.indicators import heat_stress, water_balance
from sillon.operators.dedup import desc_nulls_low, latest_per_key
from sillon.sources.schemas import WEATHER_MEASURES

# Measures whose gaps are filled with the global median.
IMPUTED_MEASURES = ("temp_max", "temp_min", "temp_mean", "rain_mm", "et_mm")


def latest_plots(plots: DataFrame) -> DataFrame:
    """One row per plot: its latest soil analysis by ``created_at``."""
    order = [desc_nulls_low("created_at")] + [
        desc_nulls_low(c) for c in plots.columns if c not in ("plot_id", "created_at")]
    return latest_per_key(plots, ["plot_id"], order)


def latest_cycles(cycles: DataFrame) -> DataFrame:
    """One row per (plot_id, year, season): the latest entry, typed dates and duration.

    Ties on ``recorded_at`` go to the greater yield, fertiliser, irrigation,
    pesticide, crop, sowing and harvest text, NULL lowest.
    """
    order = [desc_nulls_low(c) for c in (
        "recorded_at", "yield_t_ha", "fertilizer_kg_ha", "irrigation_m3_ha", "pesticide_l_ha",
        "crop", "sow_date", "harvest_date")]
    # Dealt out by plot, the rows can be compared here and then meet their plots without moving again.
    latest = latest_per_key(cycles.repartition("plot_id"), ["plot_id", "year", "season"], order)
    sow = parse_iso_date(F.col("sow_date"))
    harvest = parse_iso_date(F.col("harvest_date"))
    return latest.select(
        "plot_id", "crop", "year", "season",
        sow.alias("sow_date"), harvest.alias("harvest_date"),
        F.datediff(harvest, sow).cast("int").alias("duration_days"),
        "yield_t_ha", "fertilizer_kg_ha", "irrigation_m3_ha", "pesticide_l_ha", "recorded_at",
    )


def latest_market_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (market_id, crop, week_end): the latest report, then greater price and demand."""
    order = [desc_nulls_low(c) for c in ("reported_at", "price_per_kg", "demand_index")]
    return latest_per_key(quotes, ["market_id", "crop", "week_end"], order)


def dedup_weather(weather: DataFrame) -> DataFrame:
    """One observation per (station_id, date): the latest delivery by ``loaded_at``."""
    order = [desc_nulls_low("loaded_at")] + [desc_nulls_low(m) for m in WEATHER_MEASURES]
    return latest_per_key(weather, ["station_id", "date"], order)


def merged_weather(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert payload days into the history: per (station, day) the later stamp wins, on equal stamps the payload."""
    cols = ["station_id", "date", *WEATHER_MEASURES]
    old = history.select(*cols, F.col("loaded_at").alias("updated_at"), F.lit("daily").alias("origin"))
    new = updates.select(*cols, F.col("fetched_at").alias("updated_at"), F.lit("payload").alias("origin"))
    # 'payload' sorts after 'daily'.
    best = latest_per_key(old.unionByName(new), ["station_id", "date"],
                          [desc_nulls_low("updated_at"), F.col("origin").desc()])
    return best.select(*cols, "updated_at", "origin")


def with_daily_stress(weather: DataFrame, cfg: Agronomy = AGRONOMY) -> DataFrame:
    """Add ``heat_stress`` and ``balance_mm`` computed from the values as they are."""
    return weather.withColumns({
        "heat_stress": heat_stress("temp_max", "temp_min", cfg),
        "balance_mm": water_balance("rain_mm", "et_mm"),
    })


def clamp_outliers(weather: DataFrame, cfg: Agronomy = AGRONOMY) -> DataFrame:
    """One-sided caps: temp_max <= 50, temp_min >= 0, rain_mm >= 0; NULL stays NULL."""
    tmax, tmin, rain = F.col("temp_max"), F.col("temp_min"), F.col("rain_mm")
    return weather.withColumns({
        "temp_max": F.when(tmax > F.lit(cfg.cap_temp_max_c), F.lit(cfg.cap_temp_max_c)).otherwise(tmax),
        "temp_min": F.when(tmin < F.lit(cfg.floor_temp_min_c), F.lit(cfg.floor_temp_min_c)).otherwise(tmin),
        "rain_mm": F.when(rain < F.lit(cfg.floor_rain_mm), F.lit(cfg.floor_rain_mm)).otherwise(rain),
    })


def median_fill_values(weather: DataFrame, exact: bool, measures=IMPUTED_MEASURES) -> DataFrame:
    """One row holding the fill value of each measure over all stations and days.

    ``exact`` takes the lower median (``percentile_disc``); otherwise an
    approximate median within 1/10000 of the median rank. Both aggregate
    partially on every task; the exact one keeps one counter per distinct
    value, which stays small for measures recorded at fixed precision.
    """
    if exact:
        aggs = [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{m}`)").alias(m) for m in measures]
    else:
        aggs = [F.percentile_approx(m, 0.5, 10000).alias(m) for m in measures]
    return weather.agg(*aggs)


def impute_median(weather: DataFrame, exact: bool = False, measures=IMPUTED_MEASURES,
                  fills: dict[str, float] | None = None) -> DataFrame:
    """Replace NULLs of each measure by its global median; an all-NULL measure stays NULL.

    The medians are one aggregate row, fetched once (or given as ``fills``) and inlined
    as literals, so the fill itself is a plain projection inside the scan's codegen stage.
    """
    fills = fills or median_fill_values(weather, exact, measures).first()
    return weather.withColumns({
        m: F.coalesce(F.col(m), F.lit(fills[m]).cast("double")) for m in measures})


def fill_values(deduped: DataFrame, cfg: Agronomy = AGRONOMY) -> dict[str, float]:
    """What ``clean_weather`` fills each measure's gaps with."""
    return median_fill_values(clamp_outliers(deduped, cfg), exact=True).first().asDict()


def clean_weather(deduped: DataFrame, cfg: Agronomy = AGRONOMY, fills: dict[str, float] | None = None) -> DataFrame:
    """Deduplicated weather, capped and median-filled, with raw-value stress and balance."""
    filled = impute_median(clamp_outliers(with_daily_stress(deduped, cfg), cfg), exact=True, fills=fills)
    return filled.select(
        "station_id", "date", *WEATHER_MEASURES, "heat_stress", "balance_mm", "loaded_at")


def daily_indicators(weather: DataFrame, cfg: Agronomy = AGRONOMY) -> DataFrame:
    """Heat-stress flag, water balance, month, ISO week and climatic season per day."""
    month = F.month("date")
    return weather.select(
        "station_id", "date",
        heat_stress("temp_max", "temp_min", cfg).alias("heat_stress"),
        water_balance("rain_mm", "et_mm").alias("balance_mm"),
        month.alias("month"),
        iso_week(F.col("date")).alias("iso_week"),
        season_of_month(month).alias("season"),
    )
