"""Validation of what-if requests and integrity checks of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.config import SCENARIO_FIELDS
from sillon.functions.calendar import is_bad_date_text

_INT_FIELDS = {"stress_days", "duration_days"}

SCENARIO_COLUMNS = ("scenario_id", "crop") + tuple(f.name for f in SCENARIO_FIELDS) + ("accepted", "reasons")


def validate_scenarios(scenarios: DataFrame, known_crops: DataFrame) -> DataFrame:
    """Fill defaults, check bounds and crop, and list every violated field (sorted).

    ``known_crops`` holds one ``crop`` column of the crops the yield model knows.
    Repeated request rows (same ``scenario_id``) count once.
    """
    base = scenarios.dropDuplicates(["scenario_id"])
    known = known_crops.where(F.col("crop").isNotNull()).select("crop").distinct() \
        .withColumn("_known", F.lit(True))
    checked = base.join(known, "crop", "left")
    filled, problems = {}, []
    for f in SCENARIO_FIELDS:
        kind = "int" if f.name in _INT_FIELDS else "double"
        v = F.coalesce(F.col(f.name), F.lit(f.default)).cast(kind)
        filled[f.name] = v
        bad = None
        if f.low is not None:
            bad = v < F.lit(f.low)
        if f.high is not None:
            bad = (v > F.lit(f.high)) if bad is None else (bad | (v > F.lit(f.high)))
        if bad is not None:
            problems.append(F.when(bad, F.lit(f.name)))
    problems.append(F.when(F.col("_known").isNull(), F.lit("crop")))
    reasons = F.array_sort(F.filter(F.array(*problems), lambda r: r.isNotNull()))
    return checked.select(
        "scenario_id", "crop", *[filled[f.name].alias(f.name) for f in SCENARIO_FIELDS],
        (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"))


def split_scenarios(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) requests; rejected rows keep their reasons."""
    return validated.where(F.col("accepted")), validated.where(~F.col("accepted"))


def _repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col("_n") > 1).cast("long").alias("violations"))


def constraint_violations(plots: DataFrame, stations: DataFrame, weather: DataFrame,
                          cycles: DataFrame) -> DataFrame:
    """Counts of key, reference and precision violations; every kind always reported."""
    plot_ids = plots.select("plot_id").distinct()
    station_ids = stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    checks = [
        ("plot_id_repeated", _repeated_keys(plots, ["plot_id"])),
        ("weather_key_repeated", _repeated_keys(weather, ["station_id", "date"])),
        ("cycle_key_repeated", _repeated_keys(cycles, ["plot_id", "year", "season"])),
        ("cycle_unknown_plot", cycles.select("plot_id").join(plot_ids, "plot_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))),
        ("plot_unknown_station", plots.select("station_id").join(station_ids, "station_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))),
        ("cycle_bad_date", cycles.agg(F.count_if(
            is_bad_date_text(F.col("sow_date")) | is_bad_date_text(F.col("harvest_date"))).alias("violations"))),
        ("yield_out_of_precision", cycles.agg(F.count_if(
            F.abs(F.col("yield_t_ha")) >= F.lit(100000.0)).alias("violations"))),
    ]
    parts = [df.select(F.lit(kind).alias("kind"), F.col("violations").cast("long")) for kind, df in checks]
    return reduce(DataFrame.unionByName, parts)
