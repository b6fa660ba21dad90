"""Pack tokenised documents into as few fixed-length sequences as possible: best-two-fit.

A sequence is filled greedily with the longest pieces that still fit. Then its
smallest piece is taken out, and if two unpacked pieces fill the widened gap
more tightly, they take its place.

Only lengths matter for that, and there are at most ``capacity`` of them. So
the plan is made from the histogram of lengths: each pattern of lengths is used
as often as the counts allow, which makes the planning work independent of the
number of documents. Spark then numbers the pieces of each length, and a
piece's number says which sequence and place it gets. Long runs of one length
are numbered in chunks that balance with the corpus.

Defined cases: a NULL text is an empty document and has the end id alone;
documents longer than ``capacity`` are cut into pieces of exactly that length,
the first one shorter; repeated rows are packed as often as they occur; an
empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.llm.arrow import text_slices
from sillon.llm.tokens import ByteBpe, once_per_worker
from sillon.session import ship_python_code
from sillon.sources.storage import WorkTables


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """``id, piece, start, length, ids`` per piece; ``ids`` are little-endian unsigned 32-bit integers."""
    ship_python_code()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = once_per_worker(ByteBpe, tokenizer), np.uint32(end_id).astype("<u4").tobytes()
        for batch in text_slices(rows, "text"):
            out = []
            for id_, text in zip(batch.column("id").to_pylist(), bpe.encode(batch.column("text").to_pylist())):
                ids = text + end
                size = len(ids) // 4
                first = size % capacity or capacity
                for n, stop in enumerate(range(first, size + 1, capacity)):
                    start = max(0, stop - capacity) if n else 0
                    out.append((id_, n, start, stop - start, ids[4 * start:4 * stop]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(batches, "id long, piece int, start long, length long, ids binary"))


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(number of sequences, pieces of each length in one)`` for a histogram of lengths."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes, plan = np.arange(capacity + 1), []

    def longest(free: np.ndarray) -> np.ndarray:
        """For each gap, the longest piece that fits it; 0 if none does."""
        return np.maximum.accumulate(np.where(free > 0, sizes, 0))

    while left.any():
        free, gap, bin_ = left.copy(), capacity, {}
        fits = longest(free)
        while gap and fits[gap]:
            length = int(fits[gap])
            n = min(int(free[length]), gap // length)
            bin_[length], gap = n, gap - n * length
            free[length] -= n
            if gap >= length or not free[length]:
                fits = longest(free)
        if gap:
            small = min(bin_)
            wide = gap + small
            fits = longest(free)
            a = np.flatnonzero(free[:wide + 1])
            b = fits[wide - a]
            # The same length twice needs two pieces of it; else the next shorter one is tried.
            twice = (b == a) & (free[a] < 2)
            b = np.where(twice, fits[np.maximum(b - 1, 0)], b)
            filled = np.where(b > 0, a + b, 0)
            if len(a) and filled.max() > small:
                best = int(filled.argmax())
                bin_[small] -= 1
                for length in (int(a[best]), int(b[best])):
                    bin_[length] = bin_.get(length, 0) + 1
        bin_ = {length: n for length, n in bin_.items() if n}
        times = min(int(left[length]) // n for length, n in bin_.items())
        for length, n in bin_.items():
            left[length] -= times * n
        plan.append((times, bin_))
    return plan


def pack(pieces: DataFrame, work: WorkTables, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs the columns ``id, piece, length``."""
    spark = pieces.sparkSession
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, bin_ in best_two_fit(counts, capacity):
        offset = 0
        for length, n in bin_.items():
            places.append((length, used[length], used[length] + times * n, n, sequence, offset))
            used[length] += times * n
            offset += n * length
        sequence += times
    # Bounded by the number of lengths, not by the corpus: safe to broadcast.
    plan = F.broadcast(spark.createDataFrame(
        places, "_length long, _from long, _to long, _each long, _sequence long, _offset long"))

    chunks = max(1, round(sum(counts.values()) ** 0.5))
    chunked = pieces.withColumn("_chunk", F.pmod(F.xxhash64("id", "piece"), F.lit(chunks)))
    sizes = work.save(chunked.groupBy("length", "_chunk").agg(F.count(F.lit(1)).alias("_n")), "chunk_sizes")
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = work.save(sizes.select("length", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")),
                       "chunk_starts")
    within = Window.partitionBy("length", "_chunk").orderBy("id", "piece")
    numbered = (chunked.withColumn("_at", F.row_number().over(within) - 1).join(starts, ["length", "_chunk"])
                .withColumn("_at", F.col("_at") + F.col("_start")))
    turn = F.col("_at") - F.col("_from")
    return (numbered.join(plan, (F.col("length") == F.col("_length")) & (F.col("_at") >= F.col("_from"))
                          & (F.col("_at") < F.col("_to")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(turn / F.col("_each")))
            .withColumn("offset", F.col("_offset") + F.pmod(turn, F.col("_each")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_tokens(docs: DataFrame, work: WorkTables, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its token ids and its place in the packed sequences.

    ``doc_id, piece, start, length, ids, sequence_id, offset``. A sequence is
    the ``ids`` of its pieces, joined in the order of ``offset``.
    """
    pieces = work.save(token_pieces(docs, tokenizer, id_col, text_col, capacity), "pieces")
    return pack(pieces, work, capacity).withColumnRenamed("id", "doc_id")
