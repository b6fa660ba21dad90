"""Connected components of a graph held as an edge table, and linking within buckets of candidates.

Components come from alternating star contraction: in each round every node's
larger neighbours are re-attached to its least neighbour, then every node and
its smaller neighbours to the least of those. The edge table never grows, and
the number of rounds grows with the logarithm of the longest path. Nothing is
gathered per node: minima are combined before the shuffle and joined back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.sources.storage import WorkTables


def connected_components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """``node, component`` for every node that has a smaller node in its component.

    ``edges`` has integer columns ``a, b`` in either order; loops, repeats and
    NULLs are ignored. ``component`` is the least node of the component; that
    node itself, and nodes without edges, have no row.
    """
    links = work.save(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                      .where("hi <> lo AND a IS NOT NULL AND b IS NOT NULL").distinct(), "links0")
    seen, rounds = _signature(links), 0
    while seen[0]:
        rounds += 1
        ends = links.select(F.inline(F.array(F.struct(F.col("hi").alias("node"), F.col("lo").alias("near")),
                                             F.struct(F.col("lo").alias("node"), F.col("lo").alias("near")))))
        # Larger neighbours cannot lower a minimum below the node itself, so each node's candidates are
        # its smaller neighbours and itself. Written first: the join below then shuffles both sides
        # afresh, and Spark can split a node that has very many edges.
        least = work.save(ends.groupBy("node").agg(F.min("near").alias("least")), f"least{rounds}")
        wide = work.save(links.join(least, links.lo == least.node)
                         .select("hi", F.col("least").alias("lo")).distinct(), f"wide{rounds}")
        lowest = work.save(wide.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least")), f"lowest{rounds}")
        moved = wide.join(lowest, wide.hi == lowest.node).select(F.inline(F.array(
            F.struct("hi", F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))))
        links = work.save(moved.where("hi <> lo").distinct(), f"links{rounds}")
        work.drop(f"least{rounds}", f"wide{rounds}", f"lowest{rounds}", f"links{rounds - 1}")
        now = _signature(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _signature(links: DataFrame) -> tuple:
    """Number of edges and a hash of them: equal when a round has changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def in_blocks(members: DataFrame, key: list[str], node: str, work: WorkTables, rows: int = 256) -> DataFrame:
    """Deal the members of every shared bucket to tasks in pairs of blocks.

    Buckets of one member go. A bucket of more than ``rows`` members is cut
    into blocks, and each pair of blocks becomes one group, so every two
    members of a bucket meet in exactly one group (``_own`` names a member's
    block; groups ``_a < _b`` compare across the two, groups ``_a = _b``
    within the one) and no group exceeds about two blocks, however large the
    bucket. Partitions come sorted by ``key, _a, _b``.
    """
    sizes = work.save(members.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "sizes")
    return (members.join(sizes, key)
            .withColumn("_blocks", F.ceil(F.col("_n") / rows).cast("int"))
            .withColumn("_own", F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_a", F.least("_own", "_other")).withColumn("_b", F.greatest("_own", "_other"))
            .drop("_n", "_blocks", "_other")
            .repartition(*key, "_a", "_b").sortWithinPartitions(*key, "_a", "_b"))


def least_linked(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The least node that each node reaches through a small symmetric link matrix."""
    reach = linked | np.eye(len(nodes), dtype=bool)
    label = nodes
    while True:
        lower = np.where(reach, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            return label
        label = lower
