"""Report aggregations over enriched cycles, cleaned weather and market quotes.

Each report is one ``groupBy().agg()`` (partial aggregation on every task, so
a hot crop or plot is combined before the shuffle) or a filter/top-k.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.config import SEASON_WINDOWS
from sillon.functions.calendar import sundays_after, week_start
from sillon.functions.indicators import period_label
from sillon.functions.numeric import exact_mean, exact_sum, half_up
from sillon.operators.profiling import box_stats
from sillon.operators.ranking import number_rows
from sillon.sources.schemas import WEATHER_MEASURES


# ---------------------------------------------------------------- weather

def weekly_weather(weather: DataFrame) -> DataFrame:
    """Per station and Monday-start week: temperatures, rain, stress days and balance."""
    return (weather
            .groupBy("station_id", week_start(F.col("date")).alias("week_start"))
            .agg(half_up(exact_mean("temp_mean"), 2).alias("temp_mean"),
                 half_up(F.max("temp_max"), 2).alias("temp_max"),
                 half_up(F.min("temp_min"), 2).alias("temp_min"),
                 half_up(exact_sum("rain_mm"), 2).alias("rain_total_mm"),
                 F.sum(F.col("heat_stress").cast("long")).alias("stress_days"),
                 half_up(exact_sum("balance_mm"), 2).alias("balance_mm")))


def weather_kpis(weather: DataFrame) -> DataFrame:
    """Whole-period headline figures over all stations and days."""
    return weather.agg(
        exact_mean("temp_mean").alias("temp_mean"),
        exact_sum("rain_mm").alias("rain_total_mm"),
        F.sum(F.col("heat_stress").cast("long")).alias("stress_days"),
        exact_mean("balance_mm").alias("balance_mean_mm"),
        F.count(F.lit(1)).alias("n_days"))


def query_weather(weather: DataFrame, start: str | _dt.date | None = None,
                  end: str | _dt.date | None = None, station_id: int | None = None,
                  limit: int = 90, max_limit: int = 730) -> DataFrame:
    """Newest days within optional inclusive date bounds, at most ``limit`` rows (top-k)."""
    out = weather
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    if station_id is not None:
        out = out.where(F.col("station_id") == F.lit(station_id))
    n = max(0, min(int(limit), max_limit))
    return (out.orderBy(F.col("date").desc(), F.col("station_id").asc())
               .limit(n)
               .select("station_id", "date", "temp_max", "temp_min", "temp_mean", "rain_mm", "et_mm",
                       "sunshine_h", "heat_stress", "balance_mm"))


# ---------------------------------------------------------------- plots and cycles

def filter_crops(df: DataFrame, crops) -> DataFrame:
    """Rows whose crop is one of ``crops`` (exact text)."""
    return df.where(F.col("crop").isin(list(crops)))


def list_plots(plots: DataFrame, crop: str | None = None) -> DataFrame:
    """Plots, optionally only those whose crop text equals ``crop`` exactly."""
    return plots if crop is None else plots.where(F.col("crop") == F.lit(crop))


def query_production(cycles: DataFrame, year: int | None = None, crop: str | None = None,
                     plot_id: str | None = None, limit: int = 100, max_limit: int = 1000) -> DataFrame:
    """Filtered cycles, first ``limit`` rows by key, with the uncapped match count."""
    out = cycles
    if year is not None:
        out = out.where(F.col("year") == F.lit(year))
    if crop is not None:
        out = out.where(F.col("crop") == F.lit(crop))
    if plot_id is not None:
        out = out.where(F.col("plot_id") == F.lit(plot_id))
    n = max(0, min(int(limit), max_limit))
    # The match count is one scalar; it is fetched once and stamped on the capped rows.
    total = out.count()
    order = [F.col("plot_id").asc(), F.col("year").asc(), F.col("season").asc_nulls_last()]
    return out.orderBy(*order).limit(n).withColumn("total", F.lit(total).cast("long"))


def cycle_calendar(plots: DataFrame, first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """Planned season windows of every plot for each year in range."""
    seasons = F.array(*[
        F.struct(F.lit(name).alias("season"), F.lit(m0).alias("m0"), F.lit(d0).alias("d0"),
                 F.lit(m1).alias("m1"), F.lit(d1).alias("d1"))
        for name, (m0, d0), (m1, d1) in SEASON_WINDOWS])
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    base = (plots.select("plot_id").distinct()
            .withColumn("year", F.explode(years))
            .withColumn("_s", F.explode(seasons)))
    start = F.make_date(F.col("year"), F.col("_s.m0"), F.col("_s.d0"))
    end = F.make_date(F.col("year"), F.col("_s.m1"), F.col("_s.d1"))
    return base.select(
        "plot_id", "year", F.col("_s.season").alias("season"),
        start.alias("window_start"), end.alias("window_end"),
        (F.datediff(end, start) + 1).cast("int").alias("window_days"))


def distinct_crops(cycles: DataFrame) -> DataFrame:
    """Distinct non-NULL crops with their cycle counts and the number of crops."""
    per_crop = cycles.where(F.col("crop").isNotNull()).groupBy("crop").agg(
        F.count(F.lit(1)).alias("n_cycles"))
    # A whole-table count over the per-crop rows: a window with an empty
    # partition spec only ever sees one row per distinct crop.
    return per_crop.withColumn("n_crops", F.count(F.lit(1)).over(Window.partitionBy()))


# ---------------------------------------------------------------- enriched-cycle reports

def plot_performance(enriched: DataFrame) -> DataFrame:
    """Per plot, crop and year: mean yield, margin and fertility; alert sums; cycle count."""
    return enriched.groupBy("plot_id", "crop", "year").agg(
        F.avg("yield_t_ha").alias("yield_mean"),
        F.avg("margin_per_ha").alias("margin_mean"),
        F.avg("fertility_index").alias("fertility_mean"),
        F.sum(F.col("deficit_alert").cast("long")).alias("deficit_alerts"),
        F.sum(F.col("heat_alert").cast("long")).alias("heat_alerts"),
        F.count(F.lit(1)).alias("n_cycles"))


def rank_plot_performance(performance: DataFrame) -> DataFrame:
    """Performance groups ranked 1..n by mean yield (NULLs last), ties by key."""
    rounded = performance.withColumns({
        "yield_mean": half_up(F.col("yield_mean"), 2),
        "margin_mean": half_up(F.col("margin_mean"), 2),
        "fertility_mean": half_up(F.col("fertility_mean"), 2),
    })
    order = [F.col("yield_mean").desc_nulls_last(), F.col("plot_id").asc_nulls_last(),
             F.col("crop").asc_nulls_last(), F.col("year").asc_nulls_last()]
    return number_rows(rounded, order, "rank").select(
        "rank", "plot_id", "crop", "year", "yield_mean", "margin_mean", "fertility_mean",
        "deficit_alerts", "heat_alerts")


def farm_kpis(performance: DataFrame) -> DataFrame:
    """Headline figures as means of the plot-group means."""
    return performance.agg(
        half_up(F.avg("yield_mean"), 3).alias("yield_mean"),
        half_up(F.avg("margin_mean"), 0).alias("margin_mean"),
        F.count_distinct("plot_id").alias("n_plots"),
        F.sum(F.col("deficit_alerts") + F.col("heat_alerts")).alias("total_alerts"))


def overview_kpis(enriched: DataFrame) -> DataFrame:
    """Headline figures as row means over all cycles."""
    return enriched.agg(
        F.avg("yield_t_ha").alias("yield_mean"),
        (F.avg("margin_per_ha") / F.lit(1000.0)).alias("margin_mean_k"),
        F.sum(F.col("deficit_alert").cast("long")).alias("deficit_alerts"),
        F.sum(F.col("heat_alert").cast("long")).alias("heat_alerts"),
        exact_sum("production_t").alias("production_total_t"))


def yield_by_crop(enriched: DataFrame) -> DataFrame:
    """Mean yield per crop, ascending."""
    return (enriched.groupBy("crop").agg(F.avg("yield_t_ha").alias("yield_mean"))
                    .orderBy(F.col("yield_mean").asc(), F.col("crop").asc()))


def yield_by_season(enriched: DataFrame) -> DataFrame:
    """Mean yield per year and season, labelled '<year> — <season>'."""
    return (enriched.groupBy("year", "season").agg(F.avg("yield_t_ha").alias("yield_mean"))
                    .select("year", "season", period_label("year", "season").alias("period"), "yield_mean"))


def fertility_by_plot(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("plot_id").agg(F.avg("fertility_index").alias("fertility_mean"))


def crop_economics(enriched: DataFrame) -> DataFrame:
    """Mean margin, revenue and cost per crop, in thousands of FCFA."""
    k = F.lit(1000.0)
    return enriched.groupBy("crop").agg(
        (F.avg("margin_per_ha") / k).alias("margin_k"),
        (F.avg("revenue_per_ha") / k).alias("revenue_k"),
        (F.avg("cost_per_ha") / k).alias("cost_k"))


def profitability(enriched: DataFrame) -> DataFrame:
    """Per crop, year and season: yield, production and money, all to whole numbers."""
    return enriched.groupBy("crop", "year", "season").agg(
        half_up(F.avg("yield_t_ha"), 0).alias("yield_mean"),
        half_up(exact_sum("production_t"), 0).alias("production_t"),
        half_up(F.avg("revenue_per_ha"), 0).alias("revenue_mean"),
        half_up(F.avg("cost_per_ha"), 0).alias("cost_mean"),
        half_up(F.avg("margin_per_ha"), 0).alias("margin_mean"))


def margin_by_season(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("season", "year").agg(F.avg("margin_per_ha").alias("margin_mean"))


def alerts_by_plot(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("plot_id").agg(
        F.sum(F.col("deficit_alert").cast("long")).alias("deficit_alerts"),
        F.sum(F.col("heat_alert").cast("long")).alias("heat_alerts"))


def alert_breakdown(enriched: DataFrame) -> DataFrame:
    """Cycles with each alert, both, or neither, with their share of all cycles."""
    d, h = F.col("deficit_alert") == 1, F.col("heat_alert") == 1
    counts = enriched.agg(
        F.count_if(d).alias("deficit"), F.count_if(h).alias("heat"),
        F.count_if(d & h).alias("both"), F.count_if(~d & ~h).alias("none"),
        F.count(F.lit(1)).alias("_total"))
    stacked = counts.select(
        F.col("_total"),
        F.expr("stack(4, 'deficit', deficit, 'heat', heat, 'both', both, 'none', none)")
         .alias("category", "n_cycles"))
    return stacked.select(
        "category", F.col("n_cycles").cast("long").alias("n_cycles"),
        F.try_divide(F.lit(100.0) * F.col("n_cycles"), F.col("_total").cast("double")).alias("share_pct"))


def alerted_plots(enriched: DataFrame, max_ids: int = 50) -> DataFrame:
    """Per alert type: firing cycles, distinct plots and the first ``max_ids`` plot ids."""
    kinds = F.array(
        F.when(F.col("deficit_alert") == 1, F.lit("DEFICIT_HYDRIQUE")),
        F.when(F.col("heat_alert") == 1, F.lit("STRESS_THERMIQUE")))
    fired = enriched.select("plot_id", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("alert_type"))
    counts = fired.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("n_cycles"), F.count_distinct("plot_id").alias("n_plots"))
    # Distinct plots per type, then the smallest max_ids of each: the window limit
    # is applied on every task before the shuffle, so the list stays bounded.
    firsts = (fired.where(F.col("plot_id").isNotNull()).select("alert_type", "plot_id").distinct()
              .withColumn("_rn", F.row_number().over(Window.partitionBy("alert_type").orderBy("plot_id")))
              .where(F.col("_rn") <= max_ids)
              .groupBy("alert_type")
              .agg(F.array_join(F.array_sort(F.collect_list("plot_id")), ", ").alias("plot_ids")))
    types = enriched.sparkSession.createDataFrame(
        [("DEFICIT_HYDRIQUE",), ("STRESS_THERMIQUE",)], "alert_type string")
    return (types.join(counts, "alert_type", "left").join(firsts, "alert_type", "left")
            .select("alert_type",
                    F.coalesce("n_cycles", F.lit(0)).cast("long").alias("n_cycles"),
                    F.coalesce("n_plots", F.lit(0)).cast("long").alias("n_plots"),
                    F.coalesce("plot_ids", F.lit("")).alias("plot_ids")))


# ---------------------------------------------------------------- market

def price_series(quotes: DataFrame, crop: str, market_id: int | None = None) -> DataFrame:
    """One crop's weekly prices (non-NULL) in date order."""
    out = quotes.where((F.col("crop") == F.lit(crop)) & F.col("price_per_kg").isNotNull())
    if market_id is not None:
        out = out.where(F.col("market_id") == F.lit(market_id))
    return out.select("market_id", "week_end", "price_per_kg").orderBy("week_end", "market_id")


def forecast_calendar(quotes: DataFrame, horizon: int = 26) -> DataFrame:
    """The ``horizon`` Sundays after each crop's last positive quote."""
    last = (quotes.where(F.col("price_per_kg") > 0)
                  .groupBy("crop").agg(F.max("week_end").alias("_last")))
    return last.select(
        "crop", F.posexplode(sundays_after(F.col("_last"), horizon)).alias("_i", "date")
    ).select("crop", (F.col("_i") + 1).cast("int").alias("horizon"), "date")


def harvest_sale_margin(enriched: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Margin of each harvested cycle at the last weekly price known on its harvest date.

    The as-of lookup runs over distinct crop and harvest days beside the weekly
    prices, so its groups grow with the calendar, not with the cycles.
    """
    sold = enriched.where(F.col("harvest_date").isNotNull())
    weekly = (latest_quotes.where(F.col("price_per_kg") > 0).groupBy("crop", F.col("week_end").alias("day"))
              .agg(half_up(exact_mean("price_per_kg"), 0).alias("price")))
    asked = sold.where(F.col("crop").isNotNull()).select("crop", F.col("harvest_date").alias("day")).distinct()
    known = F.when(F.col("price").isNotNull(), F.struct(F.col("day").alias("week"), "price"))
    until = Window.partitionBy("crop").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (weekly.join(asked.withColumn("_asked", F.lit(True)), ["crop", "day"], "full")
              .withColumn("_known", F.last(known, ignorenulls=True).over(until)).where("_asked")
              .select("crop", F.col("day").alias("harvest_date"), F.col("_known.week").alias("price_week"),
                      F.col("_known.price").alias("harvest_price")))
    margin = half_up(F.col("yield_t_ha") * F.lit(1000.0) * F.col("harvest_price"), 0) - F.col("cost_per_ha")
    return sold.join(latest, ["crop", "harvest_date"], "left").withColumn("margin_at_harvest", margin).select(
        "plot_id", "year", "season", "crop", "harvest_date", "price_week", "harvest_price", "margin_at_harvest",
        (F.col("margin_at_harvest") - F.col("margin_per_ha")).alias("margin_gap"))


def plot_yield_spread(enriched: DataFrame, crops: Sequence[str] | None = None) -> DataFrame:
    """Spread of yields per plot and crop, with the plot's mean fertility; ``crops`` keeps only those named."""
    kept = enriched if crops is None else enriched.where(F.col("crop").isin(list(crops)))
    fertility = kept.groupBy("plot_id").agg(exact_mean("fertility_index").alias("fertility_mean"))
    return box_stats(kept, "yield_t_ha", "plot_id", "crop").drop("iqr").join(fertility, "plot_id")


def weather_backfill_plan(stations: DataFrame, merged: DataFrame) -> DataFrame:
    """Unbroken runs of days without weather per station, from its installation to the latest day of any station.

    Runs are the gaps between consecutive observed days; missing days are never listed one by one.
    """
    first, last = merged.agg(F.min("date"), F.max("date")).first()
    expected = stations.select("station_id", "latitude", "longitude",
                               F.greatest("installed_on", F.lit(first)).alias("_from"), F.lit(last).alias("_to")
                               ).where(F.col("_from") <= F.col("_to"))
    observed = merged.where(F.coalesce(*WEATHER_MEASURES).isNotNull()).select("station_id", "date")
    inside = observed.join(expected.select("station_id", "_from", "_to"), "station_id").where(
        F.col("date").between(F.col("_from"), F.col("_to"))).select("station_id", "date")
    edges = expected.select("station_id", F.explode(F.array(F.date_sub("_from", 1), F.date_add("_to", 1))).alias("date"))
    following = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    gaps = inside.unionByName(edges).select(
        "station_id", F.date_add("date", 1).alias("start_date"), F.date_sub(following, 1).alias("end_date"))
    return gaps.where(F.col("start_date") <= F.col("end_date")).join(expected, "station_id").select(
        "station_id", "latitude", "longitude", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("n_days"))
