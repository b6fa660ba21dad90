"""Running totals within groups of any size.

A window over a group moves the whole group into one task. Here the rows are
first dealt over the cluster in sorted ranges, so a group with a third of all
rows lies in many of them. Every range totals its own part of a group; what the
group's other ranges add comes from a table that has two rows per range at most,
because only the first and the last group of a range can go on elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.sources.storage import WorkTables

RANGE, TIE = "_range", "_tie"
#: How the totals of two parts of a group make one.
JOINED = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}


def dealt(rows: DataFrame, group: list[str], order: list[Column], work: WorkTables, name: str) -> DataFrame:
    """``rows`` written in sorted ranges; ``rows`` must come from stored tables, so that a repeated task sees them alike."""
    spread = rows.withColumn(TIE, F.monotonically_increasing_id()).repartitionByRange(*group, *order, TIE)
    return work.save(spread.withColumn(RANGE, F.spark_partition_id()), name)


def with_running(rows: DataFrame, group: list[str], order: list[Column], work: WorkTables, name: str,
                 **totals: tuple[str, Column]) -> DataFrame:
    """Dealt ``rows`` with two columns per total: ``x`` up to and with the row, ``x_all`` over its group.

    A total is ``("sum" or "bit_xor", integer column)``. NULL groups are groups.
    """
    own = Window.partitionBy(RANGE, *group)
    so_far = own.orderBy(*order, TIE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = rows.groupBy(RANGE, *group).agg(*(F.call_function(f, c).alias(x) for x, (f, c) in totals.items()))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    cut = work.save(
        parts.select(F.col(RANGE).alias("_in"), *(F.col(g).alias(f"_of_{g}") for g in group),
                     F.count(F.lit(1)).over(whole).alias("_parts"),
                     *(F.coalesce(F.call_function(f, F.col(x)).over(earlier), F.lit(0)).alias(f"_before_{x}")
                       for x, (f, _) in totals.items()),
                     *(F.call_function(f, F.col(x)).over(whole).alias(f"_all_{x}") for x, (f, _) in totals.items()))
        .where("_parts > 1").drop("_parts"), name)
    same = F.col(RANGE) == F.col("_in")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    found = rows.select("*", *(F.call_function(f, c).over(so_far).alias(x) for x, (f, c) in totals.items()),
                        *(F.call_function(f, c).over(own).alias(f"{x}_all") for x, (f, c) in totals.items()))
    # At most two rows per range, whatever the data.
    joined = found.join(F.broadcast(cut), same, "left")
    return joined.withColumns(
        {x: JOINED[f](F.col(x), F.coalesce(f"_before_{x}", F.lit(0))) for x, (f, _) in totals.items()}
        | {f"{x}_all": F.coalesce(f"_all_{x}", f"{x}_all") for x in totals}).drop(*cut.columns)
