"""Exact duplicates through an extendible-hash index kept in shared files.

Every distinct text has one index entry. A directory maps the leading bits of
the text's hash to a bucket. It doubles until no slot holds more entries than a
bucket may; neighbouring slots with few entries share a bucket. Buckets are
therefore consecutive key ranges. One task owns each bucket and writes its
file, in which different texts of equal hash are chained in the order of their
digests. A document finds its entry through the directory, in its bucket;
a bucket that many documents ask for is read by several tasks.

Copies meet by hash *and* bytes in one aggregation that Spark combines before
the shuffle, so a text that makes up a third of the corpus sends one row per
task. Everything here is DataFrame functions; no Python runs on executors.

Defined cases: a NULL text counts as empty; texts are equal when they are
identical after lower-casing A-Z only; the row with the largest id stays; of
equal texts with the same id, or all without one, ``without_copies`` keeps one;
different texts all stay, also when they share an id or have none; a NULL id
loses to any other. Other columns pass through untouched.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.sources.storage import WorkTables

# More leading bits than this do not fit a slot number; only equal hashes could still share a slot.
MAX_DEPTH = 30

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; a text of ASCII alone takes the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def normalised(text: Column) -> Column:
    return F.coalesce(ascii_lower(text), F.lit(""))


def directory(loads: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int, int]]:
    """``(first slot, last slot, depth)`` of every bucket, in key order.

    ``loads`` counts the entries in each slot of ``depth`` leading hash bits.
    A bucket starts as everything and is halved while it is overfull.
    """
    below = [0] * ((1 << depth) + 1)
    for slot in range(1 << depth):
        below[slot + 1] = below[slot] + loads.get(slot, 0)
    done, todo = [], [(0, 0)]
    while todo:
        prefix, bits = todo.pop()
        first, last = prefix << (depth - bits), ((prefix + 1) << (depth - bits)) - 1
        if bits < depth and below[last + 1] - below[first] > capacity:
            todo += [(2 * prefix + 1, bits + 1), (2 * prefix, bits + 1)]
        else:
            done.append((first, last, bits))
    return done


@dataclass(frozen=True)
class Index:
    """One row per distinct text, filed by bucket, and the directory that leads to the buckets.

    ``entries``: ``bucket, key_hash, chain, digest, keep_id, group_size``; ``chain``
    numbers different texts of equal hash, ``digest`` is the SHA-256 of the text.
    ``slots``: ``slot, bucket, readers`` for each value of the ``depth`` leading hash bits.
    """

    entries: DataFrame
    slots: DataFrame
    depth: int


def _slot(depth: int) -> Column:
    return F.shiftrightunsigned("key_hash", 64 - depth).cast("int")


def located(keyed: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    """Rows with a ``key_hash``, led to their bucket."""
    # The directory has a few slots for each full bucket, so it stays small beside the entries.
    return keyed.withColumn("slot", _slot(depth)).join(F.broadcast(slots), "slot").drop("slot")


def build_index(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = 100_000) -> Index:
    """Write the index of all texts, in buckets of at most ``capacity`` entries."""
    text = normalised(F.col(text_col))
    entries = work.save(
        docs.select(F.col(id_col).alias("id"), text.alias("body")).withColumn("key_hash", F.xxhash64("body"))
        .groupBy("key_hash", "body").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key_hash", F.sha2("body", 256).alias("digest"), "keep_id", "group_size"), "entries")
    depth = max(1, math.ceil(math.log2(max(entries.count(), 1) / capacity)))
    while True:
        loads = entries.groupBy(_slot(depth).alias("slot")).agg(
            F.count(F.lit(1)).alias("entries"), F.sum("group_size").alias("documents"))
        fullest = loads.agg(F.max("entries")).first()[0] or 0
        if fullest <= capacity or depth == MAX_DEPTH:
            break
        depth += 1
    found = {r.slot: r for r in loads.collect()}  # a few slots per full bucket
    slots = []
    for first, last, _ in directory({s: r.entries for s, r in found.items()}, depth, capacity):
        asked = sum(found[s].documents for s in range(first, last + 1) if s in found)
        slots += [(s, first, 1 + asked // (2 * capacity)) for s in range(first, last + 1)]
    slots = docs.sparkSession.createDataFrame(slots, "slot int, bucket int, readers long")
    chained = Window.partitionBy("bucket", "key_hash").orderBy("digest")
    index = (located(entries, slots, depth).repartition("bucket").withColumn("chain", F.row_number().over(chained))
             .select("key_hash", "chain", "digest", "keep_id", "group_size", "bucket"))
    path = work.path("index")
    index.write.partitionBy("bucket").parquet(path)
    return Index(docs.sparkSession.read.schema(index.schema).parquet(path), slots, depth)


def exact_copies(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 100_000) -> DataFrame:
    """Each row's id with ``keep_id, group_size, kept, digest``, found by looking its text up in the index."""
    index = build_index(docs, work, id_col, text_col, capacity)
    keyed = (docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_body"))
             .select("_id", F.xxhash64("_body").alias("key_hash"), F.sha2("_body", 256).alias("digest")))
    # Documents are dealt over the readers of their bucket, so copies of one text do not all meet in one task.
    asking = located(keyed, index.slots, index.depth).withColumn("reader", F.pmod(F.xxhash64("_id"), "readers")).drop("readers")
    readers = index.slots.select("bucket", "readers").distinct()
    read = index.entries.join(F.broadcast(readers), "bucket").withColumn(
        "reader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("readers") - 1))).drop("readers")
    return (asking.join(read, ["bucket", "reader", "key_hash", "digest"])
            .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                    F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def without_copies(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each group of equal texts, with all their columns."""
    index = build_index(docs, work, id_col, text_col).entries
    stays = index.select(F.col("key_hash").alias("_hash"), F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep"))
    body = normalised(F.col(text_col))
    keyed = docs.withColumns({"_text_hash": F.xxhash64(body), "_text_digest": F.sha2(body, 256)})
    same = ((F.col("_text_hash") == F.col("_hash")) & (F.col("_text_digest") == F.col("_digest"))
            & keyed[id_col].eqNullSafe(F.col("_keep")))
    return (keyed.join(stays, same, "left_semi").dropDuplicates(["_text_hash", "_text_digest"])
            .drop("_text_hash", "_text_digest"))
