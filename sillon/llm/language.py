"""Language identification by words first, then ever shorter character n-grams.

A known word is scored by its log frequency in each language. An unseen word is
scored by its longest character n-grams that are known, falling back from four
characters to one. The model is learned from a bounded sample of each
language's documents and holds a bounded number of words of each, so a rare
language is learned as well as a common one, and the model's size depends on the
number of languages but not on the corpus.

Defined cases: a NULL text, or one without a letter, is ``und`` with score 0;
ties go to the language first in alphabetical order; texts are read whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm.arrow import text_slices
from sillon.llm.tokens import WordCache
from sillon.session import ship_python_code
from sillon.sources.storage import WorkTables

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"


def sampled(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows, spread evenly by a hash of ``key``; all of them if there are fewer."""
    total = rows.count()
    return rows if total <= most else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 48)) < (most << 48) // total)


def _share(room: Column, of: Column, *keys: str) -> Column:
    """True for about ``room`` of ``of`` rows, chosen by a hash of ``keys``; for all of them if there is room."""
    return F.pmod(F.xxhash64(*keys), F.lit(1_000_000)) * of < room.cast("long") * 1_000_000


def _most_frequent(words: DataFrame, each: int) -> DataFrame:
    """About ``each`` words of every language, the most frequent ones; ``words`` has ``lang, word, n``."""
    room, levels = defaultdict(lambda: each), []
    # One row per language and frequency, so few even for many words.
    for r in sorted(words.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("of")).collect(), key=lambda r: -r.n):
        if room[r.lang] > 0:
            levels.append((r.lang, r.n, room[r.lang], r.of))
        room[r.lang] -= r.of
    kept = words.sparkSession.createDataFrame(levels, "lang string, n long, room long, of long")
    return words.join(F.broadcast(kept), ["lang", "n"]).where(_share(F.col("room"), F.col("of"), "word"))


class WordModel:
    """Log frequencies of words and n-grams by language."""

    LONGEST = 4

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        tables = defaultdict(lambda: np.zeros(len(column)))
        for lang, word, n in counts:
            tables[word][column[lang]] += n
            for size in range(1, self.LONGEST + 1):
                for gram in self.grams(word, size):
                    tables[size, gram][column[lang]] += n
        # Words and the n-grams of each length are distributions of their own.
        sums, kinds = defaultdict(lambda: np.zeros(len(column))), Counter()
        for key, row in tables.items():
            sums[key[0] if isinstance(key, tuple) else 0] += row
            kinds[key[0] if isinstance(key, tuple) else 0] += 1
        self.known = {}
        for key, row in tables.items():
            table = key[0] if isinstance(key, tuple) else 0
            # Half a count for every entry, so each language's shares sum to one, however few its texts.
            logs = np.log((row + 0.5) / (sums[table] + 0.5 * kinds[table]))
            self.known[key] = (logs - logs.mean()).astype("<f8")

    @staticmethod
    def grams(word: str, size: int) -> list[str]:
        text = f"^{word}$" if size > 1 else word
        return [text[i:i + size] for i in range(len(text) - size + 1)]

    def score(self, word: str) -> np.ndarray:
        if word in self.known:
            return self.known[word]
        for size in range(self.LONGEST, 0, -1):
            found = [self.known[size, g] for g in self.grams(word, size) if (size, g) in self.known]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          max_docs: int = 5_000, max_words: int = 60_000) -> WordModel:
    """Fit on about ``max_docs`` documents of each language at most, keeping its ``max_words`` most frequent words."""
    ship_python_code()

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in rows:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counts.update((lang, word) for word in WORD.findall(text.lower()))
        if counts:
            langs, words = zip(*counts)
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(words), pa.array(list(counts.values()))],
                                             ["lang", "word", "n"])

    rows = (docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("of"))
    chosen = rows.join(F.broadcast(sizes), "lang").where(_share(F.lit(max_docs), F.col("of"), "id", "text"))
    work = WorkTables(docs.sparkSession, "language")
    words = work.save(chosen.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
                      .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    model = WordModel(sorted((r.lang, r.word, r.n) for r in _most_frequent(words, max_words).collect()))
    work.drop("words")
    return model


def predict(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` per row; the score is the language's posterior probability."""
    ship_python_code()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        width = len(model.languages)
        words = WordCache(lambda new: [model.score(w).tobytes() for w in new], 200_000)
        for batch in text_slices(rows, "text"):
            texts = [WORD.findall((t or "").lower()) for t in batch.column("text").to_pylist()]
            words.learn(texts)
            langs, scores = [], []
            for text in texts:
                if not text or not width:
                    langs.append(UNKNOWN), scores.append(0.0)
                    continue
                total = np.frombuffer(b"".join(map(words.known.__getitem__, text))).reshape(-1, width).sum(axis=0)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(batches, "id long, lang_pred string, score double"))
