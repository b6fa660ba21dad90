"""Profiles and summaries on small tables whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from sillon.operators import profiling, reports


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([(1, "", math.nan), (None, "x", None), (3, None, None)], "n long, `odd.name` string, v double")
    assert [tuple(r) for r in profiling.null_profile(df).orderBy("position").collect()] == [
        (1, "n", "bigint", 3, 1), (2, "odd.name", "string", 3, 1), (3, "v", "double", 3, 2)]


def test_top_correlations_rank_by_size_then_name(spark):
    pairs = [("y", "y", 1.0), ("y", "c", -0.9), ("y", "b", 0.5), ("y", "a", -0.5), ("y", "d", None), ("a", "b", 1.0),
             ("y", "e", 0.1235)]
    matrix = spark.createDataFrame(pairs, "x string, y string, corr double")
    got = profiling.top_correlations(matrix, "y", k=4).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, "c", -0.9), (2, "a", -0.5), (3, "b", 0.5), (4, "e", 0.124)]
    assert profiling.top_correlations(matrix, "y", k=2).count() == 2


def test_trend_line_is_the_least_squares_line(spark):
    x, y = [1.0, 2.0, 4.0, 7.0], [2.0, 2.5, 3.0, 9.0]
    line = profiling.trend_line(spark.createDataFrame(list(zip(x, y)), "actual double, predicted double")).first()
    assert np.allclose([line.slope, line.intercept], np.polyfit(x, y, 1))
    assert (line.low, line.high, line.n) == (1.0, 9.0, 4)
    flat = profiling.trend_line(spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "actual double, predicted double")).first()
    assert flat.slope is None and flat.n == 2


def test_crops_are_filtered_by_exact_name(spark):
    df = spark.createDataFrame([("Maïs",), ("maïs",), (None,), ("Riz",)], "crop string")
    assert sorted(r.crop for r in reports.filter_crops(df, ["Maïs", "Riz"]).collect()) == ["Maïs", "Riz"]
    assert reports.filter_crops(df, []).count() == 0
