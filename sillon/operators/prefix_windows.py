"""Range aggregates of daily weather over many date windows, without a per-day fan-out.

Every station's days are packed into one row of arrays, its calendar: one
element per day from the first to the last observation (days without an
observation hold no values). The arrays hold, for each measure, the running
total in fixed point (so differences are exact) and the running count of its
values before each day, and the daily maxima. A calendar's size is bounded by
the time span, not by the number of plots or cycles.

A window [lo, hi], clipped to its station's calendar, then reads

    sum   = total[hi + 1] - total[lo]
    count = count[hi + 1] - count[lo]
    max   = greatest element of maxima[lo .. hi]

from the one calendar row that its station joins it to. Rows with a window thus
move once, by station, and the weather moves as arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM_MEASURES = ("temp_mean", "rain_mm", "balance_mm", "et_mm", "sunshine_h", "heat_stress")
WINDOW_KEY = ["station_id", "sow_date", "harvest_date"]
# Fixed point of the running totals: nine decimals. A station's whole history stays far below a long's range.
UNITS = 1e9


def calendars(weather: DataFrame) -> DataFrame:
    """Per station: its first day, and arrays of running totals ``s_``, running counts ``c_`` and maxima by day."""
    by_day = Window.partitionBy("station_id").orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until_next = F.datediff(F.lead("date").over(by_day), "date")
    totals = {}
    for m in SUM_MEASURES:
        value = F.round(F.col(m).cast("double") * F.lit(UNITS)).cast("long")
        totals[f"s_{m}"] = F.coalesce(F.sum(value).over(so_far), F.lit(0).cast("long"))
        totals[f"c_{m}"] = F.count(m).over(so_far).cast("int")
    days = weather.where(F.col("station_id").isNotNull() & F.col("date").isNotNull()).select(
        "station_id", "date", "temp_max", F.coalesce(until_next, F.lit(1)).alias("n_days"),
        *[c.alias(name) for name, c in totals.items()])
    # One list per station: a list per measure would repeat the dates and outgrow a task's memory on many stations.
    packed = days.groupBy("station_id").agg(
        F.min("date").alias("first_day"),
        F.array_sort(F.collect_list(F.struct("date", "n_days", "temp_max", *totals))).alias("days"))

    def running(name: str) -> Column:
        """The total before each day; it stays the same over days without an observation."""
        start = F.lit(0).cast("long" if name.startswith("s_") else "int")
        return F.concat(F.array(start), F.flatten(F.transform("days", lambda d: F.array_repeat(d[name], d["n_days"]))))

    maxima = F.flatten(F.transform("days", lambda d: F.concat(
        F.array(d["temp_max"]), F.array_repeat(F.lit(None).cast("double"), d["n_days"] - 1))))
    return packed.select("station_id", "first_day", maxima.alias("maxima"), *[running(name).alias(name) for name in totals])


def with_window_totals(rows: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Add to each row with a window: sum (fixed point) and count of each measure, and the max of temp_max.

    They are NULL for rows without a valid window, and for windows that fall outside their station's
    calendar or whose station has no weather; with ``how="inner"`` such rows are dropped.
    """
    # The second key makes Spark shuffle both sides for this join alone, so that it can
    # deal out the rows of a station with very many of them over several tasks.
    spread = F.pmod(F.xxhash64("station_id"), F.lit(1_000)).alias("_spread")
    joined = rows.select("*", spread).join(calendars(weather).select("*", spread), ["station_id", "_spread"], how)
    # Columns of their own: repeated in every total, these expressions make a method too long for Java to compile.
    lo, hi = F.col("_lo"), F.col("_hi")
    joined = joined.withColumns({
        "_lo": F.greatest(F.datediff("sow_date", "first_day"), F.lit(0)),
        "_hi": F.least(F.datediff("harvest_date", "first_day"), F.size("maxima") - 1),
    }).withColumn("_end", F.when((F.col("sow_date") <= F.col("harvest_date")) & (lo <= hi), hi + 1))
    end = F.col("_end")
    if how == "inner":
        joined = joined.where(end.isNotNull())
    # Without an end, every total is NULL.
    totals = [F.array_max(F.slice("maxima", lo + 1, end - lo)).alias("max_temp_max")]
    for m in SUM_MEASURES:
        for name, kind in (("sum", "s"), ("cnt", "c")):
            running = F.col(f"{kind}_{m}")
            totals.append((F.get(running, end) - F.get(running, lo)).alias(f"{name}_{m}"))
    return joined.select(*rows.columns, *totals)


def window_totals(windows: DataFrame, weather: DataFrame) -> DataFrame:
    """The totals of each window that meets its station's calendar."""
    return with_window_totals(windows.select(*WINDOW_KEY), weather, "inner")


def total(m: str) -> Column:
    """The window's exact sum of measure ``m`` as a double; NULL without values."""
    return F.when(F.col(f"cnt_{m}") > 0, F.col(f"sum_{m}") / F.lit(UNITS))


def mean(m: str) -> Column:
    """The window's mean of ``m`` (exact sum over the count); NULL without values."""
    return F.when(F.col(f"cnt_{m}") > 0, F.col(f"sum_{m}") / F.lit(UNITS) / F.col(f"cnt_{m}").cast("double"))
