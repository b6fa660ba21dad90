"""The first day of a date window on which a running total is below a limit.

Every series (one station's daily amounts of one kind) is laid on a dense
calendar with its running total. Each day also holds, for every level k, the
lowest totals of the eight blocks of 8^k days that start there. A window starts
at its first day on the highest level, moves to the first block whose lowest
total is below the limit, and repeats that one level down, until a block is a
single day. That takes one calendar lookup per level (three for windows of up to
512 days) instead of one joined row per day, and windows that never cross leave
after the first lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions.numeric import half_up
from sillon.operators.prefix_windows import UNITS, WINDOW_KEY

BLOCKS = 8
SERIES = ["station_id", "kind"]


def levels_for(max_days: int | None) -> int:
    """Number of levels whose blocks together cover the longest window."""
    levels = 1
    while BLOCKS ** levels < (max_days or 1):
        levels += 1
    return levels


def _spans(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*SERIES, "limit").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))


def _calendar(amounts: DataFrame, levels: int) -> DataFrame:
    """Per series and day: the running total before and after it, and the lowest totals of the blocks from it on."""
    days = _spans(amounts).select(*SERIES, F.explode(F.sequence("first_day", "last_day")).alias("date"))
    by_day = Window.partitionBy(*SERIES).orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Fixed point, so that a total does not depend on the order of additions.
    amount = F.coalesce(F.round(F.col("amount") * F.lit(UNITS)).cast("long"), F.lit(0))
    cal = (days.join(amounts.select(*SERIES, "date", amount.alias("amount")), [*SERIES, "date"], "left")
           .select(*SERIES, "date", F.coalesce("amount", F.lit(0)).alias("amount"))
           .withColumn("total", F.sum("amount").over(so_far))
           .withColumn("before", F.col("total") - F.col("amount"))
           .withColumn("lowest", F.col("total")))
    for k in range(levels):
        blocks = F.array(*[F.lead("lowest", j * BLOCKS ** k).over(by_day) for j in range(BLOCKS)])
        cal = cal.withColumn(f"lows_{k}", blocks).withColumn("lowest", F.array_min(f"lows_{k}"))
    return cal


def first_crossings(windows: DataFrame, amounts: DataFrame, max_window_days: int | None = None) -> DataFrame:
    """Per window and kind that crosses: ``onset_date``, ``onset_total`` and ``below_at_end``.

    ``amounts`` has one row per ``station_id, kind, date`` with an ``amount`` and
    its kind's ``limit``. Totals start with the window and are rounded half up to
    one decimal before they are compared. ``below_at_end`` tells whether the total
    is below the limit on the window's last day too. ``max_window_days`` is an
    upper bound of the window lengths; without it one aggregate over the windows
    measures the longest.
    """
    if max_window_days is None:
        max_window_days = windows.agg(F.max(F.datediff("harvest_date", "sow_date") + 1)).first()[0]
    levels = levels_for(max_window_days)
    cal = _calendar(amounts, levels)

    def since_start(total: Column) -> Column:
        return half_up((total - F.col("before")) / F.lit(UNITS), 1)

    at = (windows.join(_spans(amounts), "station_id")
          .select(*WINDOW_KEY, "kind", "limit", F.greatest("sow_date", "first_day").alias("date"),
                  F.least("harvest_date", "last_day").alias("last"))
          .where(F.col("date") <= F.col("last")))
    for k in reversed(range(levels)):
        start = ["before"] if k == levels - 1 else []
        crossing = F.array_position(F.transform("lows", lambda low: since_start(low) < F.col("limit")), True).cast("int")
        at = (at.join(cal.select(*SERIES, "date", F.col(f"lows_{k}").alias("lows"), *start), [*SERIES, "date"])
              .withColumn("block", crossing).where(F.col("block") > 0)
              .select(*WINDOW_KEY, "kind", "limit", "last", "before", F.get("lows", F.col("block") - 1).alias("low"),
                      F.date_add("date", (F.col("block") - 1) * BLOCKS ** k).alias("date"))
              .where(F.col("date") <= F.col("last")))
    ends = cal.select(*SERIES, F.col("date").alias("last"), "total")
    return at.join(ends, [*SERIES, "last"]).select(
        *WINDOW_KEY, "kind", F.col("date").alias("onset_date"), since_start(F.col("low")).alias("onset_total"),
        (since_start(F.col("total")) < F.col("limit")).alias("below_at_end"))
