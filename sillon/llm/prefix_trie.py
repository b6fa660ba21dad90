"""A trie of conversations: every distinct opening, who shares it, and what sharing saves.

A node stands for the first ``depth`` turns of one or more conversations. Each
conversation first gets a digest of every prefix. A count-min sketch over all
prefix digests then screens them: its estimates are never too low, so a prefix
estimated at one belongs to a single conversation. Such tails become nodes where
they are, without a shuffle; only the prefixes that may be shared are grouped
exactly. The sketch is one bit per cell ("seen once"), broadcast, and of bounded
size; with more prefixes than cells it proves less, and results stay the same.

Prefix digests are 128 bits, the XOR of the turns' hashes with their places, so
they are running totals, and neither a very long conversation nor one copied
very often has to fit into a task.

Defined cases: turns are ordered by the order column, NULL first, ties by
content; NULL roles and texts are empty; repeated rows are turns of their own; a
conversation without turns (named only in ``ids``) ends at the root, which every
conversation shares; no conversation at all gives no node; rows without a
conversation id form one conversation; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.running import dealt, with_running
from sillon.session import ship_python_code
from sillon.sources.storage import WorkTables

NODE = ["depth", "key1", "key2"]
BITMAP = 32_768  # bits in one of Spark's bitmaps


def prefixes(turns: DataFrame, work: WorkTables, ids: DataFrame | None = None, conv_col: str = "conv_id",
             order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation and depth, the root included.

    ``conv, depth, n_turns, chars`` (of the last text), the digest ``key1, key2``,
    that of the prefix ``above``, and that of the whole conversation, ``end``.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    said = turns.select(F.col(conv_col).cast("long").alias("conv"), F.lit(1).alias("told"), F.col(order_col).alias("at"),
                        F.xxhash64(role, text).alias("said1"), F.xxhash64(text, role, F.lit(1)).alias("said2"), F.length(text).alias("chars"))
    named = turns.select(conv_col) if ids is None else turns.select(conv_col).union(ids.select(conv_col))
    starts = named.distinct().select(F.col(conv_col).cast("long").alias("conv"), F.lit(0).alias("told"),
                                     F.lit(None).cast(said.schema["at"].dataType).alias("at"), F.lit(0).cast("long").alias("said1"),
                                     F.lit(0).cast("long").alias("said2"), F.lit(0).alias("chars"))
    group, order = ["conv"], [F.col("told"), F.col("at").asc_nulls_first(), F.col("said1"), F.col("said2")]
    spread = dealt(work.save(said.union(starts), "turns"), group, order, work, "ranges")
    counted = (with_running(spread, group, order, work, "depths", depth=("sum", F.lit(1)))
               .withColumns({"depth": F.col("depth") - 1, "n_turns": F.col("depth_all") - 1}))
    own = {"own1": F.when(F.col("told") == 1, F.xxhash64("depth", "said1", "said2")).otherwise(F.lit(0)),
           "own2": F.when(F.col("told") == 1, F.xxhash64("said2", "depth", "said1")).otherwise(F.lit(0))}
    found = with_running(counted.withColumns(own), group, order, work, "digests",
                         key1=("bit_xor", F.col("own1")), key2=("bit_xor", F.col("own2")))
    return work.save(found.select(
        "conv", "depth", "n_turns", "chars", "key1", "key2", F.col("key1").bitwiseXOR(F.col("own1")).alias("above1"),
        F.col("key2").bitwiseXOR(F.col("own2")).alias("above2"), F.col("key1_all").alias("end1"), F.col("key2_all").alias("end2")),
        "prefixes")


class SeenOnce:
    """The cells of a count-min sketch that were counted once, a bitmap for each of its two rows."""

    def __init__(self, rows: DataFrame, max_cells: int):
        wanted = 8 * max(BITMAP, rows.count())
        self.cells = min(max_cells, 1 << (wanted - 1).bit_length())
        self.once = np.zeros((2, self.cells // 8), dtype=np.uint8)
        hit = rows.select(F.posexplode(F.array(*(F.pmod(F.col(k), F.lit(self.cells)) for k in ("key1", "key2")))))
        once = hit.groupBy("pos", "col").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
        bitmaps = (once.groupBy("pos", F.floor(F.col("col") / BITMAP).alias("bucket"))
                   .agg(F.bitmap_construct_agg(F.col("col") % BITMAP).alias("bits")))
        for r in bitmaps.toLocalIterator():  # at most ``max_cells`` bits for each row of the sketch
            self.once[r.pos, r.bucket * BITMAP // 8:(r.bucket + 1) * BITMAP // 8] = np.frombuffer(r.bits, dtype=np.uint8)

    def alone(self, key1: np.ndarray, key2: np.ndarray) -> np.ndarray:
        """True where the sketch proves that one conversation has the prefix."""
        seen = np.zeros(len(key1), dtype=bool)
        for row, key in enumerate((key1, key2)):
            cell = key % self.cells
            seen |= (self.once[row, cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return seen


def _screened(rows: DataFrame, sketch: SeenOnce) -> DataFrame:
    """``rows`` with ``alone``, ``above_alone`` and ``end_alone``: what the sketch proves of each row's three digests."""
    ship_python_code()
    shared = rows.sparkSession.sparkContext.broadcast(sketch)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for of, name in (("key", "alone"), ("above", "above_alone"), ("end", "end_alone")):
                keys = (batch.column(f"{of}{n}").to_numpy() for n in (1, 2))
                batch = batch.append_column(name, pa.array(shared.value.alone(*keys)))
            yield batch

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(batches, f"{types}, alone boolean, above_alone boolean, end_alone boolean")


def _id_hashes(ends: DataFrame, block: int = 4_096) -> DataFrame:
    """``depth, key1, key2, ends_sha256`` over the ascending ids of the conversations that end at each node.

    Ids are gathered in blocks of at most ``block``; a hash can only be computed
    in order, so the blocks of a node stream through one task, one at a time.
    """
    ship_python_code()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, digest = None, None
        for batch in found:
            done = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if node == open_node:
                    digest.update(b"," + ids.encode())
                    continue
                if open_node is not None:
                    done.append([*open_node, digest.hexdigest()])
                open_node, digest = node, hashlib.sha256(ids.encode())
            yield _id_batch(done)
        if open_node is not None:
            yield _id_batch([[*open_node, digest.hexdigest()]])

    blocks = (ends.groupBy(*NODE, F.floor(F.col("conv") / block).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")))
    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, F.col("block").asc_nulls_first()).select(*NODE, "ids")
            .mapInArrow(batches, "depth long, key1 long, key2 long, ends_sha256 string"))


def _id_batch(rows: list[list]) -> pa.RecordBatch:
    types = {"depth": pa.int64(), "key1": pa.int64(), "key2": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in enumerate(types.values())], list(types))


def _subtree_sums(shared: DataFrame, nodes: DataFrame, work: WorkTables) -> DataFrame:
    """``depth, key1, key2, n_leaves, saved``: each node's values, summed over its subtree.

    A node's values are booked on its smallest conversation, whose other prefixes
    are just the node's ancestors; running totals from a conversation's last turn
    to its first therefore hold what it brings to each ancestor.
    """
    booked = nodes.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("value"),
                          (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"))
    rows = shared.join(booked, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("depth") == F.col("_depth")), "left").select(
        *NODE, "conv", "end_alone", F.coalesce("value", F.lit(0)).alias("value"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    group, order = ["conv"], [F.col("depth").desc()]
    spread = dealt(work.save(rows, "booked"), group, order, work, "booked_ranges")
    brought = with_running(spread, group, order, work, "brought", saved=("sum", F.col("value")), leaves=("sum", F.col("leaf")))
    # A conversation that ends in a tail of its own brings that tail's one leaf.
    return brought.groupBy(*NODE).agg(F.sum("saved").alias("saved"),
                                      F.sum(F.when(F.col("end_alone"), 1).otherwise(F.col("leaves"))).alias("n_leaves"))


def prefix_trie(turns: DataFrame, work: WorkTables, ids: DataFrame | None = None, max_cells: int = 1 << 28,
                **columns: str) -> DataFrame:
    """One row per node of the trie.

    ``conv_id`` (the smallest conversation that has the prefix), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` in its subtree,
    ``saved_tokens`` (characters that need not be stored or computed again, over
    its subtree) and ``ends_sha256`` of the ids of conversations that end here.
    """
    rows = prefixes(turns, work, ids, **columns)
    rows = work.save(_screened(rows, SeenOnce(rows, max_cells)), "screened")
    shared, ending = rows.where("NOT alone"), F.col("depth") == F.col("n_turns")
    nodes = work.save(shared.groupBy(*NODE).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv_id"), F.max("chars").alias("chars"),
        F.count_if(ending).alias("n_ends"), F.max("above1").alias("above1"), F.max("above2").alias("above2"),
        F.bool_or("above_alone").alias("above_alone")), "nodes")
    tails = rows.where("alone").select(
        "depth", F.col("conv").alias("conv_id"), "above1", "above2", "above_alone", F.lit(1).cast("long").alias("n_convs"),
        F.when(ending, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(ending, F.coalesce(F.col("conv").cast("string"), F.lit(""))).otherwise(""), 256).alias("ends_sha256"))
    below = nodes.select("depth", "above1", "above2").union(rows.where("alone AND NOT above_alone").select("depth", "above1", "above2"))
    children = (below.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above1").alias("key1"),
                                                 F.col("above2").alias("key2")).agg(F.count(F.lit(1)).alias("n_children")))
    known = (nodes.join(_subtree_sums(shared, nodes, work), NODE).join(children, NODE, "left")
             .join(_id_hashes(shared.where(ending)), NODE, "left")
             .select("depth", "conv_id", "above1", "above2", "above_alone", "n_convs",
                     F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                     F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    every = known.union(tails.select(known.columns))
    parents = nodes.select((F.col("depth") + 1).alias("_depth"), F.col("key1").alias("_key1"), F.col("key2").alias("_key2"),
                           F.col("conv_id").alias("_parent"))
    up = (F.col("depth") == F.col("_depth")) & (F.col("above1") == F.col("_key1")) & (F.col("above2") == F.col("_key2"))
    return every.join(parents, up & ~F.col("above_alone"), "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.when(F.col("above_alone"), F.col("conv_id")).otherwise(F.col("_parent")))
        .alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
