"""Report and job entry points: each takes a session and a folder of raw tables.

Every function reads the raw tables of ``root`` through a :class:`Farm` and
returns a lazy DataFrame; nothing is collected. Optional parameters have the
defaults a caller of the service would get.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.config import CORRELATION_COLUMNS
from sillon.operators import cleaning, profiling, reports, validation
from sillon.operators.enrich import ENRICHED_COLUMNS, cycles_with_plots, indicators_only
from sillon.operators.range_join import SUMMARY_MEASURES, attach_agronomic_scores
from sillon.plans.farm import Farm
from sillon.session import run_timestamp
from sillon.sources.storage import Versions


# ---------------------------------------------------------------- cleaning

def latest_plots(spark: SparkSession, root: str) -> DataFrame:
    """The latest soil analysis of every plot."""
    return Farm(spark, root).latest_plots


def latest_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The current entry of every crop cycle, with typed dates and duration."""
    return Farm(spark, root).latest_cycles


def dedup_weather(spark: SparkSession, root: str) -> DataFrame:
    """One delivered observation per station and day, latest delivery winning."""
    return Farm(spark, root).weather_dedup


def clamp_weather_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated weather with impossible temperatures and rain capped."""
    return cleaning.clamp_outliers(Farm(spark, root).weather_dedup)


def impute_weather_median(spark: SparkSession, root: str) -> DataFrame:
    """Capped weather with gaps filled by each measure's approximate global median."""
    farm = Farm(spark, root)
    return cleaning.impute_median(cleaning.clamp_outliers(farm.weather_dedup), exact=False)


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, capped, median-filled weather with daily stress and balance."""
    return Farm(spark, root).weather_clean


def daily_weather_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Heat stress, water balance, month, ISO week and season of each station day."""
    return cleaning.daily_indicators(Farm(spark, root).weather_dedup)


def latest_market_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The current quote of every market, crop and week."""
    return Farm(spark, root).latest_quotes


# ---------------------------------------------------------------- enrichment

def cycle_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weather each cycle faced at its plot's station between sowing and harvest.

    Read from the enriched cycles, which carry these measures for every
    current cycle (and are read from the enrichment job's output when present).
    """
    return Farm(spark, root).enriched.select("plot_id", "year", "season", *SUMMARY_MEASURES)


def yearly_crop_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean positive market price per crop and calendar year."""
    return Farm(spark, root).crop_prices


def enrich_cycles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the enrichment job and return the enriched cycles it wrote.

    Each current cycle with its plot, weather summary, crop price and
    indicators is written as Parquet partitioned by year, with cleaned and
    weekly weather and per-stage row counts beside it, as a new version under
    ``out`` (default: the workspace, where later reports find it).
    """
    farm = Farm(spark, root, reuse=False)
    return spark.read.parquet(f"{publish_enrichment(farm, out)}/cycles").select(*ENRICHED_COLUMNS)


def publish_enrichment(farm: Farm, out: str | None = None) -> str:
    """Write the enrichment tables of ``farm`` as a new version; returns its folder.

    Each written table is read back and used downstream, so no step repeats an earlier one.
    """
    versions = Versions(farm.spark, out or farm.enrichment_folder)
    path = versions.new()

    def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        df.write.partitionBy(*partition_by).parquet(f"{path}/{name}")
        return farm.spark.read.schema(df.schema).parquet(f"{path}/{name}").select(*df.columns)

    farm.weather_dedup = written(farm.weather_dedup, "latest_weather")
    farm.weather_clean = written(farm.weather_clean, "clean_weather")
    farm.enriched = written(farm.enriched, "cycles", "year")
    written(reports.weekly_weather(farm.weather_clean), "weekly_weather")
    written(stage_counts(farm), "run_counts")
    return versions.complete(path)


def cycle_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Agronomic, climate and financial indicators of every cycle."""
    return indicators_only(Farm(spark, root).enriched)


def agronomic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rain, stress and soil scores and yield factor of cycles that saw weather."""
    farm = Farm(spark, root)
    with_plot = cycles_with_plots(farm.latest_cycles, farm.latest_plots, how="inner")
    return attach_agronomic_scores(with_plot, farm.weather_clean)


def weekly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weekly station weather over Monday-start weeks."""
    return reports.weekly_weather(Farm(spark, root).weather_clean)


def cycle_calendar(spark: SparkSession, root: str, first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """Planned long- and short-rains windows of every plot and year."""
    return reports.cycle_calendar(Farm(spark, root).tables.plots, first_year, last_year)


# ---------------------------------------------------------------- alerts


# ---------------------------------------------------------------- reports

def weather_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.weather_kpis(Farm(spark, root).weather_clean)


def plot_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.plot_performance(Farm(spark, root).enriched)


def farm_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.farm_kpis(reports.plot_performance(Farm(spark, root).enriched))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_kpis(Farm(spark, root).enriched)


def yield_by_crop(spark: SparkSession, root: str) -> DataFrame:
    return reports.yield_by_crop(Farm(spark, root).enriched)


def yield_by_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.yield_by_season(Farm(spark, root).enriched)


def fertility_by_plot(spark: SparkSession, root: str) -> DataFrame:
    return reports.fertility_by_plot(Farm(spark, root).enriched)


def crop_economics(spark: SparkSession, root: str) -> DataFrame:
    return reports.crop_economics(Farm(spark, root).enriched)


def profitability(spark: SparkSession, root: str) -> DataFrame:
    return reports.profitability(Farm(spark, root).enriched)


def margin_by_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.margin_by_season(Farm(spark, root).enriched)


def alerts_by_plot(spark: SparkSession, root: str) -> DataFrame:
    return reports.alerts_by_plot(Farm(spark, root).enriched)


def alert_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.alert_breakdown(Farm(spark, root).enriched)


def alerted_plots(spark: SparkSession, root: str, max_ids: int = 50) -> DataFrame:
    return reports.alerted_plots(Farm(spark, root).enriched, max_ids)


def rank_plot_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.rank_plot_performance(reports.plot_performance(Farm(spark, root).enriched))


def list_plots(spark: SparkSession, root: str, crop: str | None = None) -> DataFrame:
    return reports.list_plots(Farm(spark, root).latest_plots, crop)


def query_production(spark: SparkSession, root: str, year: int | None = None, crop: str | None = None,
                     plot_id: str | None = None, limit: int = 100) -> DataFrame:
    return reports.query_production(Farm(spark, root).latest_cycles, year, crop, plot_id, limit)


def query_weather(spark: SparkSession, root: str, start=None, end=None, station_id: int | None = None,
                  limit: int = 90) -> DataFrame:
    return reports.query_weather(Farm(spark, root).weather_clean, start, end, station_id, limit)


def price_series(spark: SparkSession, root: str, crop: str = "Maïs", market_id: int | None = None) -> DataFrame:
    return reports.price_series(Farm(spark, root).latest_quotes, crop, market_id)


def harvest_sale_margin(spark: SparkSession, root: str) -> DataFrame:
    """What each cycle earns when sold at the price known at harvest instead of the year's mean."""
    farm = Farm(spark, root)
    return reports.harvest_sale_margin(farm.enriched, farm.latest_quotes)


def plot_yield_spread(spark: SparkSession, root: str, crops: Sequence[str] | None = None) -> DataFrame:
    return reports.plot_yield_spread(Farm(spark, root).enriched, crops)


def weather_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Station and date ranges still missing from the merged weather, to request from the weather service."""
    farm = Farm(spark, root)
    return reports.weather_backfill_plan(farm.tables.stations, farm.merged_weather)


def distinct_crops(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_crops(Farm(spark, root).latest_cycles)


def forecast_calendar(spark: SparkSession, root: str) -> DataFrame:
    return reports.forecast_calendar(Farm(spark, root).latest_quotes)


# ---------------------------------------------------------------- profiles

def null_profile(spark: SparkSession, root: str, table: str = "crop_cycles") -> DataFrame:
    """Type and NULL count of every column of one raw table."""
    return profiling.null_profile(Farm(spark, root).tables.raw(table))


def describe_enriched(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe(Farm(spark, root).enriched)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profiling.correlation_matrix(Farm(spark, root).kept(*CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.top_correlations(correlation_matrix(spark, root))


def yield_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_stats(Farm(spark, root).enriched, "yield_t_ha", "crop")


def value_histogram(spark: SparkSession, root: str, column: str = "yield_t_ha", bins: int = 20) -> DataFrame:
    return profiling.histogram(Farm(spark, root).enriched, column, bins)


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts at each stage of the enrichment run."""
    return stage_counts(Farm(spark, root))


def stage_counts(farm: Farm) -> DataFrame:
    enriched = farm.enriched
    return profiling.stage_counts([
        ("weather_raw", farm.tables.weather_daily),
        ("weather_clean", farm.weather_clean),
        ("cycles_raw", farm.tables.crop_cycles),
        ("cycles_latest", farm.latest_cycles),
        ("plots_latest", farm.latest_plots),
        ("market_latest", farm.latest_quotes),
        ("enriched", enriched),
        ("deficit_alerts", enriched.where(F.col("deficit_alert") == 1)),
        ("heat_alerts", enriched.where(F.col("heat_alert") == 1)),
    ])


# ---------------------------------------------------------------- validation

def validate_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """What-if requests with defaults applied, accepted or rejected with reasons."""
    farm = Farm(spark, root)
    return validation.validate_scenarios(farm.tables.scenarios, farm.latest_cycles.select("crop"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key, reference and precision violations in the raw tables."""
    t = Farm(spark, root).tables
    return validation.constraint_violations(t.plots, t.stations, t.weather_daily, t.crop_cycles)
