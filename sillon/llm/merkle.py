"""A Merkle manifest of a dataset: one digest that vouches for every record, and a proof for each.

Records are the leaves of one tree per group (say, per language), in a given
order; ``arity`` consecutive nodes make a parent, the hash of their digests,
until one is left. The groups' roots, in the order of their keys, are the leaves
of a last tree with the dataset's root.

Every level is a self-join: a node works out the places of its siblings (an XOR
in binary trees, slot offsets in wider ones) and looks them up by an equijoin;
the node in slot zero then has the whole run and emits the parent. Nodes are
dealt to tasks by run, so a group with most of the records is spread like any
other. On the way down, each node's siblings go in front of its parent's path.

Defined cases: NULL fields count as such and differ from empty ones; a NULL group
is a group of its own, the first; records equal in the order column are ordered
by digest, and repeated records are leaves of their own; an empty table has an
empty manifest; extra columns pass through, save for names used here
(``subroot, root, path`` and names that start with an underscore).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm.running import RANGE, TIE, dealt, with_running
from sillon.sources.storage import WorkTables

STEP = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``length in bytes:value``, or ``-`` when NULL."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text)), 256)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of the siblings to the left and to the right, each joined to one text."""
    placed = nodes.withColumns({"_run": F.floor(F.col("_at") / arity), "_slot": (F.col("_at") % arity).cast("int")})
    placed = placed.repartition("_tree", "_run")  # the joins below all keep this layout
    shifts = placed.select("_tree", "_run", "_slot", F.explode(F.sequence(F.lit(1), F.lit(arity - 1))).alias("_shift"))
    sibling = F.col("_slot").bitwiseXOR(F.col("_shift")) if arity == 2 else (F.col("_slot") + F.col("_shift")) % arity
    others = placed.select("_tree", "_run", F.col("_slot").alias("_other"), F.col("_digest").alias("_theirs"))
    found = (shifts.withColumn("_other", sibling).join(others, ["_tree", "_run", "_other"])
             .groupBy("_tree", "_run", "_slot")
             .agg(F.sort_array(F.collect_list(F.struct("_other", "_theirs"))).alias("_siblings")))

    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter("_siblings", keep), lambda s: s["_theirs"]), "")

    return (placed.join(found, ["_tree", "_run", "_slot"], "left")
            .withColumns({"_left": side(lambda s: s["_other"] < F.col("_slot")),
                          "_right": side(lambda s: s["_other"] > F.col("_slot"))}).drop("_siblings"))


def _grow(nodes: DataFrame, arity: int, work: WorkTables, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees above ``nodes`` (``_tree, _at, _size, _digest``), and the single nodes at their tops."""
    size, levels = nodes.agg(F.max("_size")).first()[0] or 0, []
    while size > 1:
        level = work.save(_with_siblings(nodes, arity), f"{name}{len(levels)}")
        levels.append(level)
        # A tree that is down to one node waits for the others; a node without siblings in a larger tree is hashed.
        parent = F.when(F.col("_size") == 1, F.col("_digest")).otherwise(
            F.sha2(F.concat("_digest", F.coalesce("_right", F.lit(""))), 256))
        nodes = level.where("_slot = 0").select("_tree", F.col("_run").alias("_at"),
                                                F.ceil(F.col("_size") / arity).alias("_size"), parent.alias("_digest"))
        size = -(-size // arity)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level's nodes with the columns of their tree's top; ``path`` grows by the siblings met on the way."""
    above = tops.withColumn("_at", F.lit(0).cast("long"))
    for level in reversed(levels):
        step = F.when(F.col("_size") > 1, F.array(F.struct(
            F.coalesce("_left", F.lit("")).alias("left"), F.coalesce("_right", F.lit("")).alias("right"))))
        above = (level.join(above.drop("_digest").withColumnRenamed("_at", "_run"), ["_tree", "_run"])
                 .withColumn("path", F.concat(F.coalesce(step, F.array().cast(STEP)), "path"))
                 .drop("_run", "_slot", "_size", "_left", "_right"))
    return above


def _placed(nodes: DataFrame, order: list[Column], work: WorkTables, name: str) -> DataFrame:
    """``nodes`` with their place in the tree and the tree's size."""
    spread = dealt(nodes, ["_tree"], order, work, f"{name}_ranges")
    counted = with_running(spread, ["_tree"], order, work, f"{name}_cut", _at=("sum", F.lit(1)))
    return work.save(counted.withColumn("_at", F.col("_at") - 1).withColumnRenamed("_at_all", "_size").drop(RANGE, TIE), name)


def manifest(records: DataFrame, work: WorkTables, leaf: str = "leaf", group: str = "lang", order: str = "doc_id",
             arity: int = 8) -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``path``, the siblings from the leaf to the root."""
    # An array compares NULLs as equal and orders them first.
    leaves = work.save(records.withColumns({"_tree": F.array(F.col(group).cast("string")), "_digest": F.col(leaf)}), "records")
    placed = _placed(leaves, [F.col(order).asc_nulls_first(), F.col("_digest")], work, "leaves")
    levels, tops = _grow(placed, arity, work, "level")
    tops = work.save(tops.select(F.col("_tree").alias("_group"), F.array().cast("array<string>").alias("_tree"), "_digest"), "tops")
    upper, root = _grow(_placed(tops, [F.col("_group")], work, "subroots"), arity, work, "upper")
    root = root.select("_tree", F.col("_digest").alias("root"), F.array().cast(STEP).alias("path"))
    groups = (_descend(upper, root) if upper else tops.join(root, "_tree")).select(
        F.col("_group").alias("_tree"), F.col("_digest").alias("subroot"), "root", "path")
    found = _descend(levels, groups) if levels else placed.join(groups, "_tree")
    return found.select(*records.columns, "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to; it differs from the manifest's when the record was changed."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
