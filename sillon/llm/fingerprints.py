"""Document fingerprints of 128 bits that stay alike when texts do, and a search among them.

Every distinct word of a text votes on each bit with its hash, for or against;
its vote weighs more the more often the text has it and the fewer documents do.
The fingerprint holds the bits that won. How many bits two fingerprints share
estimates the angle between the texts' weighted words.

To search within a radius, fingerprints are cut into blocks. Each table puts
some of the blocks first and buckets by them; at least as many blocks as a table
looks at stay free of differences within the radius, so some table has every
match in the query's own bucket. Large buckets are compared in parts of bounded size, and
only counts and least ids leave a part, not pairs.

Defined cases: a NULL text is empty, and one without words has fingerprint zero;
equal texts have equal fingerprints; words are cut at ASCII white space and
compared with A-Z lower-cased; texts are read whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm.arrow import key_groups, text_slices
from sillon.session import ship_python_code
from sillon.sources.storage import WorkTables

BITS = 128
PRINT = "struct<high:bigint,low:bigint>"
BUCKETS, PART = 1 << 16, 256


def _words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").lower().split() if text else []


def _digests(words: list[bytes]) -> np.ndarray:
    """One row of 16 hash bytes per word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), dtype=np.uint8).reshape(-1, BITS // 8)


def _bucket(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :2]).view("<u2").ravel()


def word_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency by hash bucket of words, counted over all documents.

    Rare words share buckets, which lowers their weights a little; frequent ones
    dominate theirs. The table has a fixed size, whatever the corpus.
    """
    ship_python_code()

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype="<i8")
        for batch in text_slices(rows, "text"):
            for text in batch.column("text").to_pylist():
                words = set(_words(text))
                if words:
                    counts[np.unique(_bucket(_digests(list(words))))] += 1
        parts = [p.tobytes() for p in counts.reshape(-1, PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["part", "counts"])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in rows:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype="<i8")
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["part", "counts"])

    schema = "part int, counts binary"
    counts = np.zeros((BUCKETS // PART, PART))
    for r in docs.select(F.col(text_col).alias("text")).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        counts[r.part] = np.frombuffer(r.counts, dtype="<i8")
    return np.log((docs.count() + 1) / (counts.ravel() + 0.5))


def fingerprint(text: str | None, weights: np.ndarray, chunk: int = 10_000) -> bytes:
    """The fingerprint of one text as 16 bytes."""
    counts = Counter(_words(text))
    words, votes, total = list(counts), np.zeros(BITS), 0.0
    for i in range(0, len(words), chunk):
        digests = _digests(words[i:i + chunk])
        times = np.fromiter(map(counts.__getitem__, words[i:i + chunk]), dtype=float, count=len(digests))
        # Whole numbers: their sums do not depend on the order of the words.
        weight = np.rint(1024 * (1 + np.log(times)) * weights[_bucket(digests)])
        votes += weight @ np.unpackbits(digests, axis=1).astype(float)
        total += weight.sum()
    return np.packbits(2 * votes > total).tobytes()


def fingerprints(docs: DataFrame, weights: np.ndarray, *text_cols: str) -> DataFrame:
    """``docs`` with the fingerprint of each text column in the place of its text."""
    ship_python_code()
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(rows, text_cols[0]):
            for name in text_cols:
                raw = b"".join(fingerprint(t.as_py(), shared.value) for t in batch.column(name))
                halves = np.frombuffer(raw, dtype=">i8").astype("<i8").reshape(-1, 2)
                prints = pa.StructArray.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["high", "low"])
                batch = batch.set_column(batch.schema.get_field_index(name), name, prints)
            yield batch

    types = ", ".join(f"`{f.name}` {PRINT if f.name in text_cols else f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(batches, types)


def as_hex(found: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(found[half]), 16, "0") for half in ("high", "low"))))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits: 1 for equal fingerprints, about a half for unrelated ones."""
    return 1 - sum(F.bit_count(a[half].bitwiseXOR(b[half])) for half in ("high", "low")) / BITS


def block_masks(radius: int, blocks: int) -> list[tuple[int, int]]:
    """For each table, the bits it buckets by, as the masks of both halves (signed)."""
    width, masks = BITS // blocks, []
    for chosen in combinations(range(blocks), blocks - radius):
        bits = sum(((1 << width) - 1) << (width * b) for b in chosen)
        masks.append(tuple(int(h) for h in np.array([bits >> 64, bits & (1 << 64) - 1], dtype=np.uint64).view(np.int64)))
    return masks


def _matches(masks: list[tuple[int, int]], radius: int, chunk: int = 256):
    """Per query of a part, how many documents are within the radius, and the least of their ids."""
    columns = ("asks", "high", "low", "copies", "id")
    high, low = (np.array(m) for m in zip(*masks))

    def arrays(table: pa.Table) -> dict[str, np.ndarray]:
        return {c: table.column(c).to_numpy() for c in columns} | {"table": table.column("table").to_numpy()}

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(rows, ["table", "key1", "key2", "_q", "_m"], arrays):
            asks, table = group["asks"], int(group["table"][0])
            q, m = ({c: group[c][side] for c in columns} for side in (asks, ~asks))
            for i in range(0, len(q["id"]) if len(m["id"]) else 0, chunk):
                one, two = (q[h][i:i + chunk, None] ^ m[h][None, :] for h in ("high", "low"))
                near = np.bitwise_count(one.view(np.uint64)).astype(int) + np.bitwise_count(two.view(np.uint64)) <= radius
                for earlier in range(table):  # a pair counts in the first table that brings it together
                    near &= ((one & high[earlier]) | (two & low[earlier])) != 0
                found = near.any(axis=1)
                least = np.where(near, m["id"][None, :], np.iinfo(np.int64).max).min(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q["high"][i:i + chunk][found]), pa.array(q["low"][i:i + chunk][found]),
                     pa.array((near @ m["copies"])[found]), pa.array(least[found])], ["high", "low", "n", "least"])

    return batches


def similar(prints: DataFrame, asks: Column, work: WorkTables, id_col: str = "doc_id", print_col: str = "fingerprint",
            radius: int = 7, blocks: int = 8, part: int = 4_096) -> DataFrame:
    """``id, n_similar, least_id`` of the rows for which ``asks`` holds.

    ``n_similar`` counts the other rows within ``radius`` bits among all of
    ``prints``; ``least_id`` is the smallest id there, its own included.
    More ``blocks`` than ``radius + 1`` make more tables with smaller buckets.
    """
    ship_python_code()
    rows = prints.select(F.col(id_col).cast("long").alias("id"), F.col(f"{print_col}.high"), F.col(f"{print_col}.low"), asks.alias("asks"))
    classes = work.save(rows.groupBy("high", "low").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"),
                                                        F.bool_or("asks").alias("asked")), "classes")
    masks = block_masks(radius, blocks)
    tables = F.array(*(F.struct(F.lit(n).alias("table"), F.lit(a).alias("_high"), F.lit(b).alias("_low")) for n, (a, b) in enumerate(masks)))
    keys = ["table", "key1", "key2"]
    placed = classes.where("id IS NOT NULL").select("*", F.inline(tables)).select(
        "table", F.col("high").bitwiseAND(F.col("_high")).alias("key1"), F.col("low").bitwiseAND(F.col("_low")).alias("key2"),
        "high", "low", "copies", "id", "asked")
    sizes = work.save(placed.groupBy(*keys).agg(F.ceil(F.count_if("asked") / part).alias("_qs"), F.ceil(F.count(F.lit(1)) / part).alias("_ms"))
                      .where("_qs > 0"), "sizes")
    # Each part of a bucket's queries meets each part of its members in one group.
    own_q, own_m = (F.pmod(F.xxhash64("id"), F.col(n)) for n in ("_qs", "_ms"))
    every_q, every_m = (F.sequence(F.lit(0).cast("long"), F.col(n) - 1) for n in ("_qs", "_ms"))
    met = placed.join(sizes, keys).select("*", F.explode(F.when(F.col("asked"), F.array(F.lit(True), F.lit(False)))
                                                         .otherwise(F.array(F.lit(False)))).alias("asks"))
    met = (met.withColumn("_q", F.explode(F.when(F.col("asks"), F.array(own_q)).otherwise(every_q)))
           .withColumn("_m", F.explode(F.when(F.col("asks"), every_m).otherwise(F.array(own_m)))).drop("_qs", "_ms", "asked"))
    order = [*keys, "_q", "_m"]
    counted = (met.repartition(*order).sortWithinPartitions(*order)
               .mapInArrow(_matches(masks, radius), "high long, low long, n long, least long")
               .groupBy("high", "low").agg((F.sum("n") - 1).alias("n_similar"), F.min("least").alias("least_id")))
    return rows.where("asks").join(counted, ["high", "low"]).select("id", "n_similar", "least_id")
