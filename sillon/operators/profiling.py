"""Data profiles: missing values, summary statistics, correlations, box plots, histograms.

Each profile is a single aggregate pass (plus one join back for box-plot
whiskers); wide results are reshaped with ``inline`` of an array of structs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sillon.functions.numeric import half_up
from sillon.operators.quantiles import exact_quantiles, grouped_quantiles
from sillon.session import ship_python_code

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, DDL type, row count and NULL count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col("_n").alias("n_rows"), F.col(f"_c{i}").cast("long").alias("n_null"))
        for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe(df: DataFrame, columns: Sequence[str] | None = None, digits: int = 3) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    The quartiles are exact order statistics found without gathering any
    column's values in one task (``exact_quantiles``). The numeric columns
    are kept (memory, then disk) for the few passes this takes and released
    afterwards; the result is one small row per column.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    narrow = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quart = exact_quantiles(narrow, cols, [0.25, 0.5, 0.75])
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c)
            aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
        m = narrow.agg(*aggs).first()
    finally:
        narrow.unpersist()
    rows = [(c, int(m[f"n{i}"]), m[f"mean{i}"], m[f"sd{i}"], m[f"min{i}"], *quart[c], m[f"max{i}"])
            for i, c in enumerate(cols)]
    raw = spark.createDataFrame(rows, "column_name string, count bigint, mean double, std double, min double, "
                                      "q25 double, q50 double, q75 double, max double")
    return raw.select("column_name", "count", *[half_up(F.col(c), digits).alias(c) for c in
                                                ("mean", "std", "min", "q25", "q50", "q75", "max")])


def _pair_sums(columns: Sequence[str], means: list[float]):
    """Per ordered pair of columns: rows with both values, and over them the sums of x, x squared and x times y."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, len(columns), len(columns)))
        for batch in rows:
            values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns]) - means
            there = (~np.isnan(values)).astype(float)
            values = np.nan_to_num(values)
            sums += np.stack([there.T @ there, values.T @ there, (values ** 2).T @ there, values.T @ values])
        i, j = np.indices(sums.shape[1:]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, *sums)], ["i", "j", "n", "x", "xx", "xy"])

    return batches


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    NULL for fewer than 2 such rows or a deviation of zero. Each task multiplies
    its rows' matrix with its transpose, missing values masked, and sends one
    small matrix of sums for all pairs. Columns are centred first, so that the
    sums keep their precision.
    """
    ship_python_code()
    columns = list(columns)
    values = df.select(*(F.col(c).cast("double").alias(c) for c in columns))
    means = [m or 0.0 for m in values.agg(*(F.avg(c) for c in columns)).first()]
    sums = (values.mapInArrow(_pair_sums(columns, means), "i int, j int, n double, x double, xx double, xy double")
            .groupBy("i", "j").agg(*(F.sum(c).alias(c) for c in ("n", "x", "xx", "xy"))))
    there = {(r.i, r.j): r for r in sums.collect()}  # one row per pair of columns

    def spread(i: int, j: int) -> float:
        """Squared deviations of column i over its rows with j; what rounding leaves of none is none."""
        s = there[i, j]
        left = s.xx - s.x ** 2 / s.n
        return left if left > 1e-12 * (s.xx + s.n * means[i] ** 2 * 1e-16) else 0.0

    rows = []
    for (i, x), (j, y) in product(enumerate(columns), repeat=2):
        s = there.get((i, j))
        n, both = int(s.n) if s else 0, None
        if n >= 2 and (size := math.sqrt(spread(i, j)) * math.sqrt(spread(j, i))) > 0:
            both = (s.xy - s.x * there[j, i].x / s.n) / size
        rows.append((x, y, both, n))
    return df.sparkSession.createDataFrame(rows, "x string, y string, corr double, n_pairs bigint")


def top_correlations(matrix: DataFrame, target: str = "yield_t_ha", k: int = 8) -> DataFrame:
    """The k measures most correlated with ``target`` by absolute value."""
    cand = matrix.where((F.col("x") == target) & (F.col("y") != target) & F.col("corr").isNotNull())
    # At most one row per measure: a tiny table, ordered in one task.
    w = Window.orderBy(F.abs("corr").desc(), F.col("y").asc())
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select(F.col("rank").cast("int"), F.col("y").alias("feature"),
                        half_up(F.col("corr"), 3).alias("corr")))


def box_stats(df: DataFrame, value: str, *by: str) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier counts of ``value`` per group; a NULL key is a group like any other."""
    v = F.col(value)
    quart = grouped_quantiles(df, by, value, [0.25, 0.5, 0.75]).select(
        *[F.col(c).alias(f"_{c}") for c in by], "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"), (F.col("q")[2] - F.col("q")[0]).alias("iqr"))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    # One row of quartiles per group joins back to the group's values.
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
    stats = ("n", "q1", "median", "q3", "iqr")
    return df.where(v.isNotNull()).select(*by, value).join(quart, same).groupBy(*by).agg(
        *[F.first(c).alias(c) for c in stats],
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).cast("long").alias("n_outliers"))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over the non-NULL values; the maximum falls in the last bin.

    Bins are assigned so that each value lies inside its reported edges
    [lower, upper); a constant column gives a single bin.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    values = df.select(x.alias("v")).where(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    b = 1 if lo == hi else int(bins)
    width = (hi - lo) / b if b > 1 else 0.0

    def lower_of(i):
        return F.lit(lo) + (i - F.lit(1)).cast("double") * F.lit(width)

    def upper_of(i):
        return F.lit(lo) + i.cast("double") * F.lit(width)

    if b == 1:
        binned = values.withColumn("bin", F.lit(1))
    else:
        guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                                   F.lit(1)), F.lit(b))
        g = F.col("_g")
        fixed = (F.when((g > 1) & (F.col("v") < lower_of(g)), g - 1)
                 .when((g < b) & (F.col("v") >= lower_of(g + 1)), g + 1)
                 .otherwise(g))
        binned = values.withColumn("_g", guess).withColumn("bin", fixed)
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, b + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
                 .select("bin", lower_of(F.col("bin")).alias("lower"), upper_of(F.col("bin")).alias("upper"),
                         F.coalesce("count", F.lit(0)).cast("long").alias("count"))
                 .orderBy("bin"))


def trend_line(df: DataFrame, x: str = "actual", y: str = "predicted") -> DataFrame:
    """Least-squares line of y on x, the joint minimum and maximum, and the row count."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = both.agg(
        F.covar_pop(F.col(x), F.col(y)).alias("_cov"), F.var_pop(F.col(x)).alias("_var"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.least(F.min(x), F.min(y)).alias("low"), F.greatest(F.max(x), F.max(y)).alias("high"),
        F.count(F.lit(1)).alias("n"))
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
    return stats.select(slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                        "low", "high", "n")


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row and column count of each named stage, in one job over a union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("stage"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        for name, df in stages]
    return reduce(DataFrame.unionByName, parts)
