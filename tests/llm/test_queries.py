"""Reports and the pipeline over a whole folder of corpus tables: columns, and values where a plain version states them."""

from __future__ import annotations

import os
import sys
import zlib

import numpy as np
import pytest

import corpus_pipeline
from sillon.llm import queries
from sillon.llm.tokens import tokenizer_file

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import brute


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]


def by_id(df):
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("report, plain, columns", [
    (queries.line_dedup_report, brute.repeated_lines, ["doc_id", "n_lines", "n_dropped", "kept_sha256"]),
    (queries.simhash_groups, brute.near_copies, ["doc_id", "fingerprint", "component_id"]),
    (queries.exact_copy_groups, brute.exact_copies, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"])])
def test_reports_equal_plain_versions(spark, small_dir, texts, report, plain, columns):
    got = report(spark, small_dir)
    assert got.columns == columns and by_id(got) == plain(texts)


@pytest.mark.parametrize("report, parts, part", [(queries.quality_scores, 4, 2), (queries.language_predictions, 3, 1)])
def test_model_reports_hold_out_documents_by_id(spark, small_dir, texts, report, parts, part):
    rows = report(spark, small_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % parts == part for i, _ in texts}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)


def test_packed_sequences_report(spark, small_dir, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts}
    rows = queries.packed_sequences(spark, small_dir).collect()
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows)
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))


def test_pipeline_packs_masked_documents_without_copies(spark, small_dir, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids, ends = {}, {}
    for r in sorted(corpus_pipeline.run(spark, small_dir).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        ids.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    assert max(ends.values()) <= 2048
    kept = {i: library.decode([t for _, piece in sorted(parts.items()) for t in piece][:-1], skip_special_tokens=False)
            for i, parts in ids.items()}
    assert kept.keys() <= dict(texts).keys() and 0.1 * len(texts) < len(kept) < len(texts)
    assert len({t.lower() for t in kept.values()}) == len(kept)
    assert [i for i, t in kept.items() if brute.format_spans(t)] == []
