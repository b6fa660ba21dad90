"""Licence statements in files, by a positional index of rare words.

Each template is indexed by its rarest words, by document frequency over the
whole corpus, with their positions. A file's rarest indexed words are looked
up; postings that agree on where the template would start vote for that
alignment. An alignment that most of the template's indexed words support is
accepted if the template's key phrases stand within it.

Besides, places of fixed licence phrases are reported wherever they occur.

Defined cases: a NULL or empty text has no words, no labels and score 0;
overlapping phrases all count; repeated rows are scanned alike.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.arrow import text_slices
from sillon.session import ship_python_code

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    key_phrases: tuple[str, ...]


#: Opening statements of common licences and usual one-line notices.
TEMPLATES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction",
             ("permission is hereby granted", "without restriction")),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license", ("apache license", "may not use this file except in compliance")),
    Template("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation", ("free software", "general public license")),
    Template("gpl", "this work is licensed under the gnu general public license version 3", ("general public license",)),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
             "lesser general public license", ("lesser general public license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met", ("redistribution and use", "source and binary forms")),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
             "hereby granted", ("with or without fee",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
    Template("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
]

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_SPACED = bytes(b if b in _WORD_BYTES else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    return text.encode("utf-8").lower().translate(_SPACED).split() if text else []


def _find(words: list[bytes], phrase: list[bytes], start: int = 0, stop: int | None = None) -> list[int]:
    """Every place between ``start`` and ``stop`` where the phrase's words stand consecutively."""
    found, stop = [], len(words) if stop is None else stop
    while True:
        try:
            start = words.index(phrase[0], max(0, start), stop)
        except ValueError:
            return found
        if words[start:start + len(phrase)] == phrase:
            found.append(start)
        start += 1


class RareWordIndex:
    """Templates by their rarest words: ``word -> (template, position)``."""

    def __init__(self, templates: list[Template], doc_counts: dict[bytes, int], n_docs: int, keys: int = 8):
        self.templates, self.postings, self.size, self.idf = templates, defaultdict(list), [], {}
        self.phrases = [[words_of(p) for p in t.key_phrases] for t in templates]
        self.lengths = [len(words_of(t.text)) for t in templates]
        for n, template in enumerate(templates):
            places = defaultdict(list)
            for at, word in enumerate(words_of(template.text)):
                places[word].append(at)
            rare = sorted(places, key=lambda w: (doc_counts.get(w, 0), w))[:keys]
            for word in rare:
                self.idf[word] = math.log((n_docs + 1) / (doc_counts.get(word, 0) + 1)) + 1e-3
                self.postings[word] += [(n, at) for at in places[word]]
            self.size.append(sum(self.idf[w] * len(places[w]) for w in rare))

    def scan(self, words: list[bytes], present: set[bytes], min_share: float = 0.8) -> dict[str, float]:
        """Labels of the licences stated in a file, each with the share of its template that was found."""
        rare = present & self.postings.keys()
        if len(rare) < 2:
            return {}
        votes = Counter()
        for at, word in enumerate(words):
            if word in rare:
                for template, place in self.postings[word]:
                    votes[template, at - place] += self.idf[word]
        found: dict[str, float] = {}
        for (template, start), votes_for in votes.items():
            share, stop = votes_for / self.size[template], start + self.lengths[template]
            label = self.templates[template].label
            if share >= min_share and share > found.get(label, 0) and all(
                    _find(words, p, start, stop) for p in self.phrases[template]):
                found[label] = min(1.0, share)
        return found


def build_index(docs: DataFrame, text_col: str = "text", templates: list[Template] = TEMPLATES) -> RareWordIndex:
    """Count in how many documents each template word occurs, over the whole corpus, and index the rarest."""
    ship_python_code()
    vocabulary = frozenset(w for t in templates for w in words_of(t.text))

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = Counter(), 0
        for batch in rows:
            n += batch.num_rows
            for text in batch.column(0):
                counts.update(vocabulary.intersection(words_of(text.as_py())))
        counts[b""] = n  # documents in all
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         ["word", "n"])

    found = (docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .collect())  # one row per template word
    counts = {bytes(r.word): r.n for r in found}
    return RareWordIndex(templates, counts, counts.get(b"", 0))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[Template] = TEMPLATES) -> DataFrame:
    """``id, n_words, places, place_labels, labels, score`` per row.

    ``places`` are the first words of all fixed phrases with their licences in
    ``place_labels``; ``labels`` adds the licences found by template.
    """
    index = build_index(docs, text_col, templates)
    phrases = [(words_of(p), label) for p, label in PHRASES.items()]

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        present = set(words)
        places = sorted((at, label) for phrase, label in phrases if present.issuperset(phrase) for at in _find(words, phrase))
        found = index.scan(words, present)
        named = sorted({label for _, label in places})
        return (len(words), [at for at, _ in places], named, sorted({*named, *found}),
                max([*found.values(), 0.5 if places else 0.0]))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
        for batch in text_slices(rows, "text"):
            columns = zip(*(scan(t) for t in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["id", "n_words", "places", "place_labels", "labels", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        batches, "id long, n_words long, places array<long>, place_labels array<string>, labels array<string>, score double"))
