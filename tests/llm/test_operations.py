"""Corpus operations against plain versions, library round trips and held-out accuracy, on small odd tables."""

from __future__ import annotations

import os
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from sillon.llm import (embedding_dedup, exact_dedup, language, licenses, line_dedup, packing, personal_data, pieces,
                        quality, simhash)
from sillon.llm.components import connected_components
from sillon.llm.tokens import tokenizer_file
from sillon.sources.storage import WorkTables

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import brute

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"

LINE = "This line is long enough to be compared across documents."
BASE = " ".join(f"word{i}" for i in range(400))
#: Texts made up for the tests: copies, near copies, shared lines, odd white space, invented personal data.
TEXTS = [
    None, "", " ", "\n", "a", "A b", "a B", LINE, *(f"{LINE.upper()} \nown line {i}\n\t{LINE}" for i in range(6)),
    BASE, BASE, BASE.upper(), BASE + " more", BASE.replace("word7 ", "other "), "x" * 100_000, "1" * 30_000 + "@",
    "é ÀB  c　d ▁ ﬁ 😀\n\n\n e", "  two  spaces  ", "<|endoftext|> as text", "a\tb\x0bc\x1cd\r\n",
    "mail a.b@c.example.com, a@b.c_d@e.f.example or x@y; from 10.0.0.1 to 300.1.1.1 and 1.2.3.4.5.6.7.8",
    "cards 4111 1111 1111 1111 and 4111-1111-1111-1112, phones +1 (555) 555-0100 and +12, id 12345678",
    "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "1.2.3.4",
    "Released under the MIT License. This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0. mit license license mit license",
]


@pytest.fixture(scope="session")
def rows():
    return [(10 * n + 1, t) for n, t in enumerate(TEXTS)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The texts with columns that clash with names the operations could use."""
    wide = [(i, t, "x", 1, None) for i, t in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, id string, length int, node long").repartition(3)


@pytest.fixture
def work(spark):
    return WorkTables(spark, "test")


def found(df, key, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(key, *columns).collect()}


def test_repeated_lines(docs, rows, work):
    left = line_dedup.without_repeated_lines(docs, work)
    assert left.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert found(left, "doc_id", "n_lines", "n_dropped", F.sha2("text", 256)) == brute.repeated_lines(rows)


def test_line_runs_share_no_line_after_compaction(spark, work):
    index = line_dedup.LineRuns(work, fanout=2)
    for start in range(0, 50, 10):
        batch = spark.range(start, start + 20).selectExpr("id key_high", "id key_low", "1L n_docs", "id top_id")
        index.add(batch)
    keys = [r.key_high for run in index.runs() for r in run.collect()]
    assert sorted(keys) == list(range(60)) and len(index.runs()) <= 3


def test_near_copies(docs, rows, work):
    got = simhash.near_duplicates(docs, work)
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    assert found(got, "id", text, "component_id") == brute.near_copies(rows)


@pytest.mark.parametrize("radius", [1, 3])
def test_masks_cover_every_pair_within_the_radius(radius):
    rng, masks = np.random.default_rng(1), simhash.covering_masks(radius)
    for _ in range(2000):
        differing = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
        assert any(differing & m == 0 for m in masks)


def test_exact_copies(docs, rows, work):
    got = exact_dedup.exact_copies(docs, work)
    want = brute.exact_copies(rows)
    assert found(got, "doc_id", "keep_id", "group_size", "kept", "digest") == want


def test_without_copies_keeps_one_of_repeated_rows(docs, rows, work):
    left = exact_dedup.without_copies(docs.union(docs), work)
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, v in brute.exact_copies(rows).items() if v[2])


def test_without_copies_keeps_different_texts_that_share_an_id_or_have_none(spark, work):
    rows = [(None, "one"), (None, "two"), (None, "TWO"), (None, "five"), (5, "three"), (5, "four"), (5, "Four"), (6, "five"), (7, None)]
    left = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string"), work).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in left) == [
        (0, "one"), (0, "two"), (5, "four"), (5, "three"), (6, "five"), (7, "")]


def test_copies_are_found_through_small_buckets_with_several_readers(spark, docs, rows, work):
    hot = [(10_000 + i, "One text with Many copies") for i in range(300)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(hot, "doc_id long, text string"))
    got = exact_dedup.exact_copies(more, work, capacity=3)
    assert found(got, "doc_id", "keep_id", "group_size", "kept", "digest") == brute.exact_copies(rows + hot)


def test_index_buckets_are_key_ranges_within_their_capacity(docs, work):
    index = exact_dedup.build_index(docs, work, capacity=3)
    buckets = {}
    for r in index.entries.collect():
        buckets.setdefault(r.bucket, []).append(r.key_hash % 2 ** 64)
    assert len(buckets) > 4 and max(map(len, buckets.values())) <= 3
    ranges = [(min(hashes), max(hashes)) for _, hashes in sorted(buckets.items())]
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert len({os.path.dirname(f) for f in index.entries.inputFiles()}) == len(buckets)  # a folder for each


def test_directory_splits_only_overfull_buckets():
    buckets = exact_dedup.directory({0: 5, 1: 5, 6: 3}, depth=3, capacity=5)
    assert buckets == [(0, 0, 3), (1, 1, 3), (2, 3, 2), (4, 7, 1)]


def test_packing_round_trip(docs, rows, work):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file(BPE))
    tokens = packing.token_pieces(docs, tokenizer_file(BPE), capacity=256)
    ids = {}
    for r in sorted(tokens.collect(), key=lambda r: (r.id, r.piece)):
        assert r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 256)
        ids.setdefault(r.id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    placed = packing.pack(work.save(tokens.drop("ids"), "tokens"), work, capacity=256).collect()
    assert len(placed) == tokens.count()
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= sum(ends.values()) / 256 + 2


def test_packed_sequences_hold_the_tokens_of_every_document(docs, work):
    file = tokenizer_file(BPE)
    want = {(r.id, r.piece): r.ids for r in packing.token_pieces(docs, file, capacity=256).collect()}
    packed = packing.packed_tokens(docs, work, file, capacity=256).collect()
    assert {(r.doc_id, r.piece): r.ids for r in packed} == want and len(packed) == len(want)


def test_two_pieces_replace_the_smallest():
    plan = packing.best_two_fit({60: 1, 30: 1, 22: 1, 17: 1}, 100)
    assert plan[0] == (1, {60: 1, 22: 1, 17: 1})


def test_pieces_match_the_library_and_span_the_text(docs, rows):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    texts = dict(rows)
    for r in pieces.encode_pieces(docs, tokenizer_file(PIECES)).collect():
        text = texts[r.id] or ""
        assert r.ids == library.encode(text, add_eos=True) and r.decoded == library.decode(r.ids)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(r.begins, r.ends)) == source


def test_compiled_character_map_matches_the_library():
    """A model given the library's own Unicode map normalises and encodes as the library does with it."""
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

    settings = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    size, length = len(settings), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    with open(tokenizer_file(PIECES), "rb") as file:
        rest = b"".join(raw for n, _, raw in pieces._members(file.read()) if n != pieces.NORMALISER)
    model = rest + b"\x1a" + length + bytes([size]) + settings
    library, own = SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    texts = ["", "  ", " ＡＢ  ﬁ ① ½　x ", "é ä ガ", "plain text"]
    assert [ids.tolist() for ids, _, _ in own.encode(texts)] == library.encode(texts, add_eos=True)


def test_personal_data_formats(docs, rows, work):
    got = personal_data.personal_data(docs, work)
    for r in got.collect():
        assert [f"{personal_data.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.base] == brute.format_spans(dict(rows)[r.id])
        assert {tuple(s) for s in r.base} <= {tuple(s) for s in r.spans}


def test_contexts_reveal_identifiers_without_a_format(spark, work):
    """Invented numbers: after "call", phones with a country code teach that the others are phones too."""
    texts = [f"please call +1 555 010 {n:04d} today" for n in range(20)] + ["please call 555 010 7777 today", "item 555 010 8888 sold"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = found(personal_data.personal_data(docs, work), "id", "spans")
    assert [tuple(s) for s in got[20][0]] == [(3, 12, 24)] and got[21][0] == []
    masked = found(personal_data.without_personal_data(docs, WorkTables(spark, "test")), "doc_id", "text")
    assert masked[20][0] == masked[3][0] == "please call [PHONE] today" and masked[21][0] == texts[21]


def test_contexts_reveal_identifiers_written_digit_by_digit(spark, work):
    """Invented numbers, as above."""
    texts = [f"please call +1 555 010 {n:04d} today" for n in range(20)] + ["please call 5 5 5 0 1 0 7 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = found(personal_data.personal_data(docs, work), "id", "spans")
    assert [tuple(s) for s in got[20][0]] == [(3, 12, 25)]


def test_texts_without_an_id_or_with_a_shared_one_are_masked(spark, work):
    """Invented addresses and numbers."""
    texts = [(n, f"please call +1 555 010 {n:04d} today") for n in range(20)]
    odd = [(None, "mail a@b.example"), (None, "from 10.0.0.1"), (None, None), (50, "please call 555 010 7777 today"),
           (50, "some other text that has no number in it")]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string")
    got = [r.text for r in personal_data.without_personal_data(docs, work).collect()]
    want = ["please call [PHONE] today"] * 21 + ["mail [EMAIL]", "from [IP]", odd[4][1]]
    assert sorted(t for t in got if t is not None) == sorted(want) and got.count(None) == 1


def test_text_with_very_many_matches(spark):
    """Invented addresses and numbers: 100,000 addresses after as many numbers, in one text."""
    numbers, addresses = "".join(f"{10 + n % 90}, " for n in range(100_000)), "".join(f"é{n}@b.example " for n in range(100_000))
    docs = spark.createDataFrame([(1, numbers + addresses)], "doc_id long, text string")
    row = personal_data.personal_data(docs, WorkTables(spark, "test")).first()
    assert [f"email:{s.start}:{s.end}" for s in row.base] == brute.format_spans(numbers + addresses)
    left = personal_data.without_personal_data(docs, WorkTables(spark, "test")).first().text
    assert left == numbers + "é[EMAIL] " * 100_000


def test_contexts_reach_texts_without_an_id_and_hold_whole_words(spark, work):
    """Invented numbers: two context words that differ only far from the number are two patterns."""
    near, far = "n" + "x" * 120, "f" + "x" * 120
    texts = [(n, f"{near} +1 555 010 {n:04d} {near}") for n in range(20)] + [(None, f"{near} 555 010 7777 {near}"), (None, f"{far} 555 010 8888 {far}")]
    left = personal_data.without_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), work)
    assert {r.text for r in left.where("doc_id IS NULL").collect()} == {f"{near} [PHONE] {near}", texts[-1][1]}


def test_long_chains_of_contexts_are_followed_to_their_end(spark, work):
    """Each pattern is trusted only once the instances that the pattern before it reveals are known."""
    rows = [(f"known{p}-{n}", 3, [f"<{p}"]) for p in range(6) for n in range(20 if p else 30)]
    rows += [(f"new{p}-{n}", None, [f"<{p}", f"<{p + 1}"]) for p in range(6) for n in range(5)]
    candidates = spark.createDataFrame(rows, "instance string, known int, patterns array<string>")
    got = {r.instance: r.kind for r in personal_data.bootstrap(candidates, work).collect()}
    assert got == {f"new{p}-{n}": 3 for p in range(6) for n in range(5)}


def test_licenses(docs, rows):
    got = found(licenses.scan_licenses(docs), "id", "n_words", "places", "place_labels", "labels")
    for i, text in rows:
        n, places = brute.phrase_places(text, licenses.PHRASES)
        assert got[i][:3] == (n, [at for at, _ in places], sorted({label for _, label in places}))
    assert got[rows[-1][0]][3] == ["cc-by-nc", "mit"]


def test_similar_vectors(spark, work):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    near = [c + rng.normal(scale=0.05, size=16) for c in centres for _ in range(20)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0], [1.0, 2.0]]
    vectors = [*[v.tolist() for v in near], *[v.tolist() for v in near[:9]], *odd]
    rows = list(enumerate(vectors))
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), work)
    assert found(got, "id", "n_links", "component_id", "kept") == brute.similar_vectors(rows)


def test_components_of_long_paths_and_hubs(spark, work):
    path, hub = [(i, i + 1) for i in range(200)], [(1000, i) for i in range(1001, 1200)]
    got = connected_components(spark.createDataFrame(path + hub + [(5, 5), (None, 3)], "a long, b long"), work)
    want = {n: c for n, c in brute.components(range(1200), path + hub).items() if n != c}
    assert {r.node: r.component for r in got.collect()} == want


def test_language_of_held_out_texts(spark):
    words = {"en": "the house and of water", "de": "das haus und der wasser", "fr": "la maison et de eau"}
    rows = [(n, " ".join(np.random.default_rng(n).permutation(words[lang].split())), lang)
            for n, lang in enumerate(list(words) * 20)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, "waters and houses"), (2, "häuser und wasserhaus"), (3, "maisons et eaux"), (4, None), (5, "123 !"), (6, "")]
    got = found(language.predict(spark.createDataFrame(new, "doc_id long, text string"), model), "id", "lang_pred")
    assert [got[i][0] for i in range(1, 7)] == ["en", "de", "fr", "und", "und", "und"]


def test_rare_language_among_many_texts_of_another(spark):
    """Texts made up from numbered words: 3,000 of one language, 5 of the other."""
    rng = np.random.default_rng(3)

    def text(lang, size=20):
        return " ".join(lang + "".join(chr(97 + int(d)) for d in str(n)) for n in rng.zipf(1.3, size) % 5_000)

    rows = [(n, text("k"), "common") for n in range(3_000)] + [(n, text("r"), "rare") for n in range(3_000, 3_005)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(n, text("kr"[n % 2])) for n in range(100)], "doc_id long, text string")
    for limits in ({}, {"max_docs": 200, "max_words": 50}):
        got = found(language.predict(new, language.learn(docs, **limits)), "id", "lang_pred")
        assert [got[n][0] for n in range(100)] == ["common", "rare"] * 50


def test_unseen_words_do_not_favour_the_language_with_fewer_texts():
    counts = [("common", f"word{n}", 2) for n in range(3_000)] + [("rare", f"other{n}", 4) for n in range(100)]
    common, rare = language.WordModel(counts).score("word7")
    assert common > rare


def test_quality_of_held_out_texts(spark):
    good = [" ".join(f"{w} word{n}," for w in "some quite plain text here".split()) for n in range(60)]
    bad = [t.upper().replace(",", "!!") for t in good[:30]] + [f"same{n} " * 30 for n in range(30)]
    rows = [(n, t) for n, t in enumerate(good + bad)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(n, int(n < 60)) for n, _ in rows if n % 4], "doc_id long, quality int")
    model = quality.learn(docs, labels)
    kept = {r.doc_id for r in quality.accepted(docs, model).collect()}
    assert kept == set(range(60))
    odd = spark.createDataFrame([(1, None, None), (2, "", ""), (3, "x" * 50_000, "x")], docs.schema)
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())


def test_empty_table(spark, docs):
    none = docs.limit(0)

    def new():
        return WorkTables(spark, "test")

    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    empty = [line_dedup.without_repeated_lines(none, new()), simhash.without_near_duplicates(none, new()),
             exact_dedup.without_copies(none, new()), personal_data.without_personal_data(none, new()),
             packing.packed_tokens(none, new(), tokenizer_file(BPE)), licenses.scan_licenses(none),
             embedding_dedup.near_duplicate_vectors(vectors, new()), quality.accepted(none, quality.learn(none, labels)),
             language.predict(none, language.learn(none.withColumn("lang", F.lit("en"))))]
    assert [df.count() for df in empty] == [0] * len(empty)
