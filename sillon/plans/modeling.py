"""Model entry points over a folder of raw tables: yield, segments, prices, anomalies.

Fitted models are saved under a key made from the input files and all settings,
so that reports reading the same model (hold-out metrics, importances, scenario
scoring) load it instead of refitting, and a change of either leads to a fresh fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.config import AGRONOMY, MODELS, YIELD_NUMERIC_FEATURES
from sillon.functions.indicators import climate_risk, fertility_index, performance_band
from sillon.functions.numeric import half_up
from sillon.models import forecast, isolation, segmentation, yield_model
from sillon.operators import profiling, validation
from sillon.operators.quantiles import exact_quantile
from sillon.plans.farm import Farm, farm_folder, inputs_key
from sillon.session import checkpoint_dir, run_timestamp
from sillon.sources import sinks
from sillon.sources.schemas import RAW_TABLES
from sillon.sources.storage import Versions, WorkTables

KEY = ["plot_id", "year", "season"]
FEATURE_INPUTS = (*KEY, "crop", *YIELD_NUMERIC_FEATURES, yield_model.TARGET)


def saved_models(farm: Farm, name: str) -> Versions:
    """Saved versions of a model for this farm's inputs and settings."""
    key = inputs_key(farm.spark, farm.root, RAW_TABLES, farm.cfg, farm.merged, MODELS)
    return Versions(farm.spark, farm_folder(farm.spark, farm.root, "models", key, name))


# ---------------------------------------------------------------- yield model

class YieldBundle:
    """Features, split, crop codes and the fitted (or reloaded) forest of one farm."""

    def __init__(self, farm: Farm, refit: bool = False):
        self.codes = yield_model.crop_codes(farm.latest_cycles)
        self.features = yield_model.yield_features(farm.kept(*FEATURE_INPUTS), self.codes)
        self.split = yield_model.with_split(self.features)
        saved = saved_models(farm, "yield")
        path = None if refit else saved.current()
        if path is None:
            train = self.split.where(F.col("split") == "train").drop("split").cache()
            try:
                model = yield_model.fit_forest(train, self.codes.count())
            finally:
                train.unpersist()
            path = saved.new()
            yield_model.save(model, self.codes, path)
            saved.complete(path)
        self.model, self.codes = yield_model.load(farm.spark, path)
        self.n_crops = self.codes.count()

    def holdout(self) -> DataFrame:
        test = self.split.where(F.col("split") == "test").drop("split")
        return yield_model.holdout_predictions(self.model, test, self.codes, self.n_crops)


def crop_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer code of each crop, in code-point order."""
    return yield_model.crop_codes(Farm(spark, root).latest_cycles)


def yield_features(spark: SparkSession, root: str) -> DataFrame:
    farm = Farm(spark, root)
    return yield_model.yield_features(farm.enriched, yield_model.crop_codes(farm.latest_cycles))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return yield_model.train_test_split(yield_features(spark, root))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    farm = Farm(spark, root)
    features = yield_model.yield_features(farm.kept(*FEATURE_INPUTS), yield_model.crop_codes(farm.latest_cycles))
    return yield_model.split_summary(yield_model.with_split(features))


def train_yield_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit (or reload) the yield forest and return its hold-out predictions."""
    return YieldBundle(Farm(spark, root)).holdout()


def yield_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    return yield_model.regression_metrics(YieldBundle(Farm(spark, root)).holdout())


def cross_validate_yield(spark: SparkSession, root: str) -> DataFrame:
    features = yield_features(spark, root)
    n_crops = crop_codes(spark, root).count()
    return yield_model.cross_validate(features, n_crops)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return yield_model.importance_table(spark, YieldBundle(Farm(spark, root)).model)


def prediction_trend_line(spark: SparkSession, root: str) -> DataFrame:
    return profiling.trend_line(YieldBundle(Farm(spark, root)).holdout())


def score_scenarios(spark: SparkSession, root: str, run_ts=None, quarantine: str | None = None) -> DataFrame:
    """Validate what-if requests, compute their indices and predict yield with the saved model.

    Rejected requests, with their reasons, are published to ``quarantine``
    (default: a workspace folder) in place of earlier ones.
    """
    ts = run_timestamp(run_ts)
    farm = Farm(spark, root)
    validated = validation.validate_scenarios(farm.tables.scenarios, farm.latest_cycles.select("crop"))
    accepted, rejected = validation.split_scenarios(validated)
    sinks.publish(rejected.withColumn("rejected_at", F.lit(ts).cast("timestamp")),
                  quarantine or farm_folder(spark, root, "scenario_quarantine"))
    bundle = YieldBundle(farm)
    fert = fertility_index("ph", "nitrogen_ppm", "phosphorus_ppm", "potassium_ppm", "organic_pct", AGRONOMY)
    risk = climate_risk("stress_days", "duration_days", "balance_total_mm", AGRONOMY)
    rows = (accepted.withColumn("fertility_index", fert).withColumn("climate_risk", risk)
            .join(bundle.codes.withColumnRenamed("code", "crop_code"), "crop", "inner"))
    scored = yield_model.predict(bundle.model, rows)
    pred = half_up(F.col("prediction"), 3)
    return scored.select(
        "scenario_id", "crop", pred.alias("predicted_yield"),
        half_up(F.col("fertility_index"), 4).alias("fertility_index"),
        half_up(F.col("climate_risk"), 4).alias("climate_risk"),
        performance_band(pred).alias("band"),
        F.lit(ts).cast("timestamp").alias("scored_at"))


# ---------------------------------------------------------------- segments

def plot_profile(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.plot_profile(Farm(spark, root).enriched)


def _written_profiles(enriched: DataFrame) -> DataFrame:
    """Plot profiles, written once for the many passes that scaling and clustering take over them."""
    return WorkTables(enriched.sparkSession, "profiles").save(segmentation.plot_profile(enriched), "plots")


def standardize_profiles(spark: SparkSession, root: str) -> DataFrame:
    prof = _written_profiles(Farm(spark, root).enriched)
    return segmentation.standardize(prof, segmentation.scaling_stats(prof))


def _saved_segments(spark: SparkSession, root: str, profiles: DataFrame, *settings) -> str:
    """The folder of the segments fitted on these profiles, with scaling and centroids; fitted now if they are new."""
    saved = Versions(spark, farm_folder(spark, root, "segments", segmentation.content_key(profiles, *settings)))
    path = saved.current()
    if path is None:
        path = saved.new()
        segmentation.fit_and_save(profiles, path)
        saved.complete(path)
    return path


def segment_plots(spark: SparkSession, root: str, farm: Farm | None = None) -> DataFrame:
    """Three k-means performance segments of the plots, 0 the best by mean yield.

    They are saved with their scaling and centroids, so that plots can be assigned to them later.
    """
    profiles = _written_profiles((farm or Farm(spark, root)).enriched)
    return spark.read.parquet(f"{_saved_segments(spark, root, profiles)}/plots")


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return segmentation.segment_summary(segment_plots(spark, root))


def segment_assignment(spark: SparkSession, root: str, fit_year: int = 2022) -> DataFrame:
    """Segments of plots that are new or changed since the segments were fitted.

    The segments come from the cycles up to ``fit_year`` and are saved with
    their scaling and centroids; they are fitted again only when that history
    itself changes, not when later cycles arrive.
    """
    cycles = Farm(spark, root).kept(
        *KEY, "crop", "yield_t_ha", "margin_per_ha", "fertility_index", "climate_risk", "deficit_alert")
    history = _written_profiles(cycles.where(F.col("year") <= fit_year))
    return segmentation.assign_changed(spark, _saved_segments(spark, root, history, fit_year),
                                       segmentation.plot_profile(cycles))


def _partitions(spark: SparkSession, root: str) -> str:
    """The folder of the k-means partitions for k = 2..7, fitted once per inputs and settings."""
    saved = saved_models(Farm(spark, root), "partitions")
    if saved.current() is None:
        path = saved.new()
        segmentation.fit_partitions(standardize_profiles(spark, root), path)
        saved.complete(path)
    return saved.current()


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{_partitions(spark, root)}/inertia")


def kmeans_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of each partition of ``kmeans_elbow``, computed once per inputs and settings."""
    saved = saved_models(Farm(spark, root), "silhouettes")
    if saved.current() is None:
        path = _partitions(spark, root)
        ks = [r.k for r in spark.read.parquet(f"{path}/inertia").orderBy("k").collect()]
        found = segmentation.silhouettes(spark.read.parquet(f"{path}/plots"), ks)
        sinks.publish(spark.createDataFrame(list(zip(ks, found)), "k int, silhouette double"), saved.folder)
    return spark.read.parquet(saved.current())


# ---------------------------------------------------------------- prices

def _price_parts(spark: SparkSession, root: str):
    """Weekly series and the fitted components of every crop."""
    series = forecast.weekly_series(Farm(spark, root).latest_quotes)
    coefs = forecast.fit_models(series)
    return series, forecast.components(coefs, series)


def forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_prices(_price_parts(spark, root)[1])


def forecast_components(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_components(_price_parts(spark, root)[1])


def forecast_mape(spark: SparkSession, root: str) -> DataFrame:
    series, parts = _price_parts(spark, root)
    return forecast.in_sample_mape(series, parts)


def query_forecasts(spark: SparkSession, root: str, crop: str | None = None) -> DataFrame:
    """Forecast prices (whole FCFA), optionally of one crop."""
    return forecast.query_forecasts(_price_parts(spark, root)[1], crop)


def price_timeline(spark: SparkSession, root: str, crop: str | None = None) -> DataFrame:
    series, parts = _price_parts(spark, root)
    return forecast.price_timeline(series, parts, crop)


def recent_crop_prices(spark: SparkSession, root: str, n: int = MODELS.horizon_weeks) -> DataFrame:
    """The latest ``n`` weekly mean prices of every crop, newest first by ``recency``."""
    weeks = forecast.weekly_series(Farm(spark, root).latest_quotes).select(
        "crop", F.col("week_end").alias("date"), F.col("value").alias("price"))
    return forecast.last_n_per_series(weeks, n).select("crop", "recency", "date", "price")


def price_bands_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Price forecasts with an 80% band that widens with the weeks ahead, as far as earlier forecasts missed."""
    series = forecast.weekly_series(Farm(spark, root).latest_quotes)
    return forecast.with_horizon_bands(forecast.components(forecast.fit_models(series), series), series)


def backtest_prices(spark: SparkSession, root: str, weeks: int = MODELS.horizon_weeks) -> DataFrame:
    """Forecast each crop's last ``weeks`` weeks from the history before them, beside what was paid."""
    return forecast.backtest(forecast.weekly_series(Farm(spark, root).latest_quotes), weeks)


# ---------------------------------------------------------------- anomalies

def _scored_cycles(farm: Farm) -> DataFrame:
    feats = list(MODELS.features_anomaly)
    rows = farm.kept(*KEY, "crop", *feats).na.drop(subset=feats)
    forest, psi = isolation.fit_forest(rows, feats, KEY)
    return isolation.score(rows, feats, forest, psi)


def anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Isolation score of every complete cycle, 4 dp; lower is more anomalous."""
    scored = _scored_cycles(Farm(spark, root))
    return scored.select(*KEY, "crop", *MODELS.features_anomaly,
                         half_up(F.col("anomaly_score"), 4).alias("anomaly_score"))


def _flags(farm: Farm) -> DataFrame:
    # The threshold takes several passes over the scores: write them once to the
    # shared checkpoint folder instead of scoring every cycle again per pass.
    checkpoint_dir(farm.spark)
    scored = _scored_cycles(farm).checkpoint(eager=True)
    threshold = exact_quantile(scored, "anomaly_score", MODELS.anomaly_share)
    return isolation.flag(scored, threshold)


def anomaly_flags(spark: SparkSession, root: str, farm: Farm | None = None) -> DataFrame:
    """Cycles with their unrounded score, the 5th-percentile threshold and a label."""
    flagged = _flags(farm or Farm(spark, root))
    status = F.when(F.col("is_anomaly") == 1, "Anomalie").otherwise("Normal")
    return flagged.select(*KEY, "crop", "yield_t_ha", "anomaly_score", "threshold", "is_anomaly",
                          status.alias("status"))


def anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    flagged = _flags(Farm(spark, root))
    return flagged.agg(F.sum(F.col("is_anomaly").cast("long")).alias("n_anomalies"),
                       F.count(F.lit(1)).alias("n_total")).select(
        "n_anomalies", "n_total",
        half_up(F.try_divide(F.lit(100.0) * F.col("n_anomalies"), F.col("n_total").cast("double")), 2)
        .alias("pct"))

