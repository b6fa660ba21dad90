"""Drop lines that repeat across documents, against levelled sorted runs of line hashes.

``LineRuns`` is the index: runs of line hashes, each bucketed and sorted by
hash, in levels. A new batch of lines is merge-anti-joined with the runs, one
after another; what is left is new and becomes a run of level 0. When a level
holds ``fanout`` runs they are merged into one run of the next level, so a
batch meets few runs and each hash is rewritten a logarithmic number of times.
Runs share no hash. Sorted buckets let Spark merge a run without shuffling it.

A line's key is the line without ASCII white space at both ends and with A-Z
lower-cased. Keys of at least ``min_length`` code points that occur in at least
``min_docs`` documents keep their lines only in the largest document id.

Defined cases: a NULL or empty text is one empty line; a key repeated within
one document counts once, and its lines stay or go together; ids are
expected to be unique; a row with a NULL id keeps its text; a document that loses every line
becomes empty; other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.arrow import text_slices
from sillon.session import ship_python_code
from sillon.sources.storage import WorkTables

KEY = ["key_high", "key_low"]  # 128 bits: collisions stay out of reach at any corpus size


class LineRuns:
    """Line hashes seen so far, with the documents and the largest id that held them when first met."""

    def __init__(self, work: WorkTables, fanout: int = 3):
        self.work, self.fanout, self.levels, self.made = work, fanout, [], 0
        self.buckets = int(work.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """A new run: one sorted file per bucket, known to Spark as a bucketed table."""
        self.made += 1
        name = f"run{self.made}"
        table = f"line_{name}_{self.work.root.rpartition('-')[2]}"
        (rows.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", self.work.path(name)).saveAsTable(table))
        return name, self.work.spark.table(table)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for _, run in level]

    def add(self, lines: DataFrame) -> DataFrame | None:
        """Add a batch of ``key_high, key_low, n_docs, top_id``, one row per key; returns its known keys, if any."""
        name, batch = self._write(lines)
        older = self.runs()
        if not older:
            self._place((name, batch), 0)
            return None
        run = self._write(reduce(lambda left, seen: left.join(seen, KEY, "left_anti"), older, batch))
        known = self.work.save(batch.join(run[1], KEY, "left_anti"), f"known_{name}")
        self.work.drop(name)
        self._place(run, 0)
        return known

    def _place(self, run: tuple[str, DataFrame], level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._place(self._write(reduce(DataFrame.unionByName, [r for _, r in full])), level + 1)
            for name, _ in full:
                self.work.drop(name)


def long_lines(docs: DataFrame, id_col: str, text_col: str, min_length: int) -> DataFrame:
    """``id, line_no, first, key_high, key_low`` of lines whose key is long enough."""
    ship_python_code()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(rows, "text"):
            ids, numbers, firsts, keys = [], [], [], []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                if not text or id_ is None:
                    continue
                seen = set()
                for n, line in enumerate(text.encode("utf-8").lower().split(b"\n")):
                    line = line.strip()
                    if len(line) < min_length or len(line.decode("utf-8")) < min_length:
                        continue
                    key = xxhash.xxh3_128_digest(line)
                    ids.append(id_), numbers.append(n), firsts.append(key not in seen), keys.append(key)
                    seen.add(key)
            halves = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(firsts, pa.bool_()),
                 pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["id", "line_no", "first", *KEY])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(batches, "id long, line_no int, first boolean, key_high long, key_low long"))


def without_repeated_lines(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text",
                           min_length: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines gone from the text, plus ``n_lines`` (before) and ``n_dropped``."""
    lines = work.save(long_lines(docs, id_col, text_col, min_length), "lines")
    index, known = LineRuns(work), []
    for n in range(batches):
        batch = lines.where(F.col("first") & (F.pmod(F.xxhash64("id"), F.lit(batches)) == n))
        known.append(index.add(batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"),
                                                       F.max("id").alias("top_id"))))
    common = work.save(reduce(DataFrame.unionByName, index.runs() + [k for k in known if k is not None]).groupBy(*KEY)
                       .agg(F.sum("n_docs").alias("n_docs"), F.max("top_id").alias("top_id"))
                       .where(F.col("n_docs") >= min_docs), "common")
    dropped = work.save(lines.join(common, KEY).where("id <> top_id").groupBy(F.col("id").alias("_id"))
                        .agg(F.collect_set("line_no").alias("_dropped")), "dropped")
    split = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    # Merged at every size: the documents with dropped lines are a share of the corpus, too many to broadcast.
    joined = docs.join(dropped.hint("merge"), docs[id_col] == F.col("_id"), "left").withColumn("_lines", split)
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    return (joined.withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
            .withColumn(text_col, F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text_col), F.lit("")))
                        .otherwise(F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")))
            .drop("_id", "_dropped", "_lines"))
