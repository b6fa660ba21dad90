"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A 64-bit fingerprint has a bit set where more than half of the hashes of the
text's word shingles have it. Fingerprints within ``radius`` bits are linked.
To find them, each bit position gets a non-zero vector of ``radius + 1`` bits,
and every non-zero vector ``v`` of that size makes one table, whose mask keeps
the positions not orthogonal to ``v``. At most ``radius`` differing positions
always leave some ``v`` orthogonal to all of them, so every pair within the
radius agrees under at least one mask: no pair is missed, whatever the data.

Equal fingerprints are merged first. Members of a bucket are compared in
blocks of bounded size, and what leaves a block is one link per member to the
least fingerprint it reaches, not the pairs.

Defined cases: a text without words (or NULL) has fingerprint 0 and is linked
like any other; a text with fewer words than a shingle is one shingle; repeated
rows are linked with each other; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.arrow import key_groups
from sillon.llm.components import connected_components, in_blocks, least_linked
from sillon.session import ship_python_code
from sillon.sources.storage import WorkTables

BITS = 64


def fingerprint(text: str | None, shingle: int = 3, chunk: int = 100_000) -> int:
    """The SimHash of one text, over XXH64 (seed 42) of its A-Z-lower-cased word shingles."""
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    parts = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), chunk):
        bits = np.unpackbits(hashes[i:i + chunk].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) of every row."""
    ship_python_code()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), dtype="<u8",
                                 count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("<i8"))], ["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(batches, "id long, fingerprint long"))


def covering_masks(radius: int) -> list[int]:
    """The bit masks of all tables; any two fingerprints within ``radius`` agree under one of them."""
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _links_within(radius: int):
    def arrays(table: pa.Table) -> dict[str, np.ndarray]:
        return {c: table.column(c).to_numpy() for c in ("fingerprint", "node")}

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(rows, ["table", "bucket", "_a", "_b"], arrays):
            prints, node = group["fingerprint"].view(np.uint64), group["node"]
            least = least_linked(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius, node)
            far = least != node
            if far.any():
                yield pa.RecordBatch.from_arrays([pa.array(node[far]), pa.array(least[far])], ["a", "b"])

    return batches


def near_duplicates(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """``id, fingerprint, component_id`` per row; a component's id is its least document id."""
    prints = work.save(fingerprints(docs, id_col, text_col, shingle), "prints")
    classes = work.save(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "classes")
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("mask"))
                      for i, m in enumerate(covering_masks(radius))])
    members = (classes.where("node IS NOT NULL").select("fingerprint", "node", F.inline(masks))
               .select("table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint", "node"))
    links = in_blocks(members, ["table", "bucket"], "node", work).mapInArrow(_links_within(radius), "a long, b long")
    found = connected_components(links, work)
    labels = work.save(classes.join(found, "node", "left")
                       .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "labels")
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, work: WorkTables, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each component, that of the least id; documents without an id stay."""
    found = near_duplicates(docs, work, id_col, text_col, shingle, radius)
    gone = work.save(found.where("id <> component_id").select(F.col("id").alias("_gone")).distinct(), "gone")
    return docs.join(gone, docs[id_col] == F.col("_gone"), "left_anti")
