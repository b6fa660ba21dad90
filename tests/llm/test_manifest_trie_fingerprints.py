"""Merkle manifests, conversation tries and fingerprint searches against plain versions, on rows made up for the tests."""

from __future__ import annotations

import os
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from sillon.llm import fingerprints, merkle, prefix_trie
from sillon.llm.running import dealt, with_running
from sillon.sources.storage import WorkTables

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import brute


@pytest.fixture
def work(spark):
    return WorkTables(spark, "test")


@pytest.fixture
def many_ranges(spark):
    """Small tables stay in as many ranges as large ones."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_running_totals_of_a_group_that_spans_all_ranges(spark, work, many_ranges):
    rows = [("hot" if n % 10 else f"g{n}" if n % 20 else None, n % 97, n) for n in range(1_000)]
    df = work.save(spark.createDataFrame(rows, "g string, at int, x long").repartition(5), "rows")
    order = [F.col("at")]
    spread = dealt(df, ["g"], order, work, "ranges")
    got = with_running(spread, ["g"], order, work, "cut", s=("sum", F.col("x")), b=("bit_xor", F.col("x"))).collect()
    assert len(got) == 1_000 and len({r._range for r in got if r.g == "hot"}) > 2
    for g in {r.g for r in got}:
        total, bits = 0, 0
        mine = sorted((r for r in got if r.g == g), key=lambda r: (r.at, r._tie))
        for r in mine:
            total, bits = total + r.x, bits ^ r.x
            assert (r.s, r.b) == (total, bits)
        assert {(r.s_all, r.b_all) for r in mine} == {(total, bits)}


@pytest.mark.parametrize("arity", [2, 8])
def test_manifest(spark, arity):
    """A large group, one of a single record, one without a name, repeated records and records without an id."""
    texts = [(n, "en", f"text {n}") for n in range(150)] + [(n, None, None) for n in range(200, 209)] + [(300, "fr", "é")]
    texts += [(7, "en", "text 7"), (7, "en", "other"), (None, "en", ""), (None, None, "x"), (400, "", "")]
    records = spark.createDataFrame(texts, "doc_id long, lang string, text string").withColumn(
        "leaf", merkle.record_digest(F.col("doc_id"), F.col("text"))).withColumns({"size": F.lit(1), "digest": F.lit("x")})
    got = merkle.manifest(records, WorkTables(spark, "test"), arity=arity)
    assert got.columns == [*records.columns, "subroot", "root", "path"]
    want = brute.manifest([(i, g, brute.record((i, t))) for i, g, t in texts], arity)
    rows = got.withColumn("same", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path])) for r in rows)
    assert all(r.same == r.root for r in rows)


def test_manifest_exposes_a_changed_record(spark, work):
    records = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), merkle.record_digest(F.col("id")).alias("leaf"))
    found = merkle.manifest(records, work)
    fake = merkle.record_digest(F.when(F.col("doc_id") == 3, 30).otherwise(F.col("doc_id")))
    assert [r.doc_id for r in found.where(merkle.folded(fake, F.col("path")) != F.col("root")).collect()] == [3]


def _conversations():
    """Invented chats: copies, shared openings, an empty one, a long one that two share."""
    chats = {n: [("user", "hello"), ("assistant", f"hi {n % 7}"), ("user", f"question {n}")] for n in range(40)}
    chats |= {n: [("user", "hello"), ("assistant", "hi 3")] for n in range(100, 130)} | {200: [], 201: [("", "")], 202: [("user", "")]}
    chats |= {300: [("user", str(n)) for n in range(300)], 301: [("user", str(n)) for n in range(299)], 302: [("user", "once")]}
    return chats


@pytest.mark.parametrize("cells", [1 << 28, prefix_trie.BITMAP])
def test_trie(spark, work, many_ranges, cells):
    chats = _conversations()
    rows = [(c, n or None, role or None, text or None, "x") for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = prefix_trie.prefix_trie(turns, work, ids, max_cells=cells).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, got.collect())) == brute.trie(chats)


def test_full_sketch_proves_nothing_wrong(spark, work):
    """With more prefixes than cells, estimates are too high but never too low."""
    chats = {n: [("user", f"{n % 30_000}")] for n in range(60_000)}
    turns = spark.createDataFrame([(c, 0, r, t) for c, [(r, t)] in chats.items()], "conv_id long, turn int, role string, text string")
    rows = prefix_trie.prefixes(turns, work)
    sketch = prefix_trie.SeenOnce(rows, max_cells=prefix_trie.BITMAP)
    key = np.array([(r.key1, r.key2) for r in rows.collect()])
    assert not sketch.alone(key[:, 0], key[:, 1]).any()


def test_fingerprints_and_search(spark, work):
    rng = np.random.default_rng(2)
    words = [f"word{n}" for n in range(3_000)]
    texts = [" ".join(["the", *rng.choice(words, 120)]) for _ in range(60)]
    texts += [t.replace(t.split()[5], "other", 1) for t in texts[:20]] + [texts[0]] * 30 + [None, "", " \n", texts[1].upper(), "x" * 200_000]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, high int")
    weights = fingerprints.word_weights(docs)
    prints = work.save(fingerprints.fingerprints(docs.withColumnRenamed("text", "fingerprint"), weights, "fingerprint"), "prints")
    value = {r.doc_id: int(r.text, 16) for r in prints.select("doc_id", fingerprints.as_hex(F.col("fingerprint")).alias("text")).collect()}
    assert value[80] == value[0] and value[113] == value[1] and value[110] == value[111] == value[112] == 0
    for radius, blocks, part in ((7, 8, 4_096), (5, 8, 7)):
        near = {i: [j for j, w in value.items() if (v ^ w).bit_count() <= radius] for i, v in value.items()}
        got = fingerprints.similar(prints, F.col("doc_id") % 2 == 0, WorkTables(spark, "test"), radius=radius, blocks=blocks, part=part)
        assert {r.id: (r.n_similar, r.least_id) for r in got.collect()} == {
            i: (len(n) - 1, min(n)) for i, n in near.items() if i % 2 == 0}


def test_empty_tables(spark):
    def new():
        return WorkTables(spark, "test")

    records = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    docs = spark.createDataFrame([], "doc_id long, fingerprint string")
    prints = fingerprints.fingerprints(docs, fingerprints.word_weights(docs, "fingerprint"), "fingerprint")
    assert merkle.manifest(records, new()).count() == prefix_trie.prefix_trie(turns, new()).count() == 0
    assert fingerprints.similar(prints, F.lit(True), new()).count() == 0
