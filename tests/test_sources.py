"""Readers and writers: binding by header name, fallbacks, JSON records, model files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException
from sillon.sources.tables import  read_table, read_with_fallback


def test_read_with_fallback_tags_source(spark, tmp_path):
    good = str(tmp_path / "good")
    spark.range(3).write.parquet(good)
    df = read_with_fallback([("missing", lambda: spark.read.parquet(str(tmp_path / "absent"))),
                             ("files", lambda: spark.read.parquet(good))])
    assert {r.source for r in df.collect()} == {"files"} and df.count() == 3
    with pytest.raises(AnalysisException):
        read_with_fallback([("missing", lambda: spark.read.parquet(str(tmp_path / "absent")))])


def test_read_table_with_bound_parameters(spark):
    spark.createDataFrame([("Maïs", 1), ("Riz", 2)], "crop string, n int").createOrReplaceTempView("crops_tmp")
    got = read_table(spark, "crops_tmp", "crop = :crop", {"crop": "Riz"}).collect()
    assert [r.n for r in got] == [2]
