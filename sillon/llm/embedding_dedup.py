"""Near-duplicate vectors: random-hyperplane signs, exact cosine checks, connected components.

A table hashes a vector to the signs of its products with some random
hyperplanes. The number of hyperplanes grows with the logarithm of the corpus,
so buckets keep their size; the number of tables follows from it, so that a
pair exactly at the threshold is missed with probability ``miss`` at most
(closer pairs far more rarely). Every candidate is checked by cosine in double
precision, so no link is false.

Equal vectors are merged first and counted by their number. A pair is counted
in the first table where it meets, so link counts need no list of pairs.

Defined cases: vectors that are NULL, empty, all zero or hold NULL, NaN or
infinite components link with nothing; vectors of different length never link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.arrow import key_groups
from sillon.llm.components import connected_components, in_blocks, least_linked
from sillon.session import ship_python_code
from sillon.sources.storage import WorkTables


def table_plan(n_vectors: int, threshold: float, bucket_rows: int = 64, miss: float = 1e-4) -> tuple[int, int]:
    """Hyperplanes per table and number of tables for a corpus of ``n_vectors``."""
    planes = min(30, max(1, round(math.log2(max(2, n_vectors / bucket_rows)))))
    agree = (1 - math.acos(min(1.0, threshold)) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(miss) / math.log1p(-agree))) if agree < 1 else 1


def _signatures(planes: int, tables: int, seed: int):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(planes, dtype=np.int64)
        for batch in rows:
            out = []
            for vector in batch.column("vector"):
                v = vector.values.to_numpy()
                if len(v) not in normals:
                    normals[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((tables * planes, len(v)))
                out.append((((normals[len(v)] @ v) > 0).reshape(tables, planes) @ weights).astype(np.int32))
            column = pa.array(out, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "signature"])

    return batches


def _links_above(threshold: float):
    def arrays(table: pa.Table) -> dict[str, np.ndarray]:
        out = {c: table.column(c).to_numpy() for c in ("node", "copies", "table", "_own", "_a", "_b")}
        for c in ("vector", "signature"):
            out[c] = np.empty(table.num_rows, dtype=object)
            out[c][:] = [v.values.to_numpy() for v in table.column(c)]
        return out

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g in key_groups(rows, ["table", "dims", "bucket", "_a", "_b"], arrays):
            unit, signs, t = np.stack(g["vector"]), np.stack(g["signature"]), int(g["table"][0])
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            linked = np.triu(unit @ unit.T >= threshold, 1)
            if g["_a"][0] != g["_b"][0]:
                linked &= g["_own"][:, None] != g["_own"][None, :]
            i, j = np.nonzero(linked)
            if not len(i):
                continue
            new = ~(signs[i, :t] == signs[j, :t]).any(axis=1)  # not met in an earlier table
            i, j = i[new], j[new]
            links = (np.bincount(i, g["copies"][j], len(unit)) + np.bincount(j, g["copies"][i], len(unit))).astype(np.int64)
            both = np.zeros_like(linked)
            both[i, j] = both[j, i] = True
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(g["node"][some]), pa.array(least_linked(both, g["node"])[some]), pa.array(links[some])],
                ["a", "b", "links"])

    return batches


def near_duplicate_vectors(vectors: DataFrame, work: WorkTables, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95, seed: int = 7) -> DataFrame:
    """``id, n_links, component_id, kept`` per row; a component keeps the row of its least id."""
    ship_python_code()
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    # Sum of squares without a NULL, NaN or infinity is a positive finite number; scaled so that it stays one.
    top = F.array_max(F.transform("vector", F.abs))
    usable = (F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x))
              & (top > 0) & (top < float("inf")))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    scaled = F.transform("vector", lambda x: x / top)
    classes = work.save(rows.where("usable").groupBy("vector")
                        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "classes")
    planes, tables = table_plan(classes.count(), threshold)
    signed = work.save(classes.select("node", "copies", scaled.alias("vector"))
                       .mapInArrow(_signatures(planes, tables, seed),
                                   "node long, copies long, vector array<double>, signature array<int>"), "signed")
    members = (signed.select("*", F.size("vector").alias("dims"), F.posexplode("signature").alias("table", "bucket")))
    found = work.save(in_blocks(members, ["table", "dims", "bucket"], "node", work)
                      .mapInArrow(_links_above(threshold), "a long, b long, links long"), "found")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = work.save(classes.join(links, "node", "left").join(connected_components(found, work), "node", "left")
                       .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                               F.coalesce("component", "node").alias("component_id")), "labels")
    # A vector that links with nothing has no label: it is matched on NULL.
    return (rows.withColumn("vector", F.when(F.col("usable"), F.col("vector"))).join(labels, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
