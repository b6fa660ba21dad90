"""Text quality by attention-based multiple-instance learning.

Only whole documents are labelled, yet often a few passages decide. Every
passage of a document is encoded; gated attention, learned from the document
labels, weighs the passages; the weighted mean representation gives the score.
Passages are encoded by their form (capitals, symbols, repetition, word
lengths), not their words, so the model carries over to texts it has not seen.

Training uses a bounded sample of labelled documents; every document is scored
whole.

Defined cases: a NULL or empty text has one passage without words and gets a
score as well; repeated rows get equal scores; without any labelled document
every score is 1, so that nothing is rejected; an empty table has no scores;
other columns, whatever their names, are ignored and pass through ``accepted``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.arrow import text_slices
from sillon.llm.language import sampled
from sillon.session import ship_python_code

PASSAGE = 64  # words
CLASSES = [b"!", b"|", b"#$%&*", b".,;:?", b"0123456789", b"@/\\<>{}[]()=_~^+", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           bytes(range(128, 256))]


def encode(text: str | None) -> np.ndarray:
    """One row of form features per passage of a text."""
    words = text.encode("utf-8").split() if text else []
    rows = []
    for i in range(0, len(words) or 1, PASSAGE):
        part = words[i:i + PASSAGE]
        n, raw = max(1, len(part)), b" ".join(part)
        size = max(1, len(raw))
        rows.append([*((len(raw) - len(raw.translate(None, c))) / size for c in CLASSES),
                     sum(map(eq, part, part[1:])) / n, 1 - len(set(part)) / n, min(size / n, 40.0) / 10, n / PASSAGE])
    return np.array(rows)


@dataclass
class AttentionModel:
    """``tanh`` passage representations, gated attention over them, and a logistic output."""

    hidden: int = 16
    gates: int = 8
    seed: int = 3
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scale: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        s = (t * g) @ w["attend"]
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ w["out"] + w["bias"])))}

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        if not self.weights:
            return np.ones(len(bags))
        sizes = np.array([len(b) for b in bags])
        x = np.clip((np.concatenate(bags) - self.mean) / self.scale, -5, 5)
        return self._forward(x, np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)["p"]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.01,
            decay: float = 1e-4) -> AttentionModel:
        """Adam on the cross-entropy, both labels weighing the same."""
        if not bags:
            return self
        rng, every = np.random.default_rng(self.seed), np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 0.01
        width = every.shape[1]
        shapes = {"encode": (width, self.hidden), "shift": (self.hidden,), "value": (self.hidden, self.gates),
                  "gate": (self.hidden, self.gates), "attend": (self.gates,), "out": (self.hidden,), "bias": ()}
        self.weights = {k: rng.normal(0, 0.3, s) if s and k != "shift" else np.zeros(s) for k, s in shapes.items()}
        first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
        weight = np.where(labels == 1, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
        scaled, step = [np.clip((b - self.mean) / self.scale, -5, 5) for b in bags], 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                some, step = order[i:i + batch], step + 1
                grads = self._gradients([scaled[j] for j in some], labels[some], weight[some])
                for k, grad in grads.items():
                    grad = grad + decay * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * grad
                    second[k] = 0.999 * second[k] + 0.001 * grad ** 2
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _gradients(self, bags: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes, x = self.weights, np.array([len(b) for b in bags]), np.concatenate(bags)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        f = self._forward(x, starts, sizes)
        error = weight * (f["p"] - labels) / len(bags)
        to_z = np.repeat(error[:, None] * w["out"], sizes, axis=0)
        to_a = (to_z * f["h"]).sum(axis=1)
        to_s = f["a"] * (to_a - np.repeat(np.add.reduceat(f["a"] * to_a, starts), sizes))
        gated = to_s[:, None] * w["attend"]
        to_t, to_g = gated * f["g"] * (1 - f["t"] ** 2), gated * f["t"] * f["g"] * (1 - f["g"])
        to_h = (f["a"][:, None] * to_z + to_t @ w["value"].T + to_g @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ to_h, "shift": to_h.sum(axis=0), "value": f["h"].T @ to_t, "gate": f["h"].T @ to_g,
                "attend": (f["t"] * f["g"]).T @ to_s, "out": f["z"].T @ error, "bias": error.sum()}


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_docs: int = 4_000, max_passages: int = 64) -> AttentionModel:
    """Fit on about ``max_docs`` labelled documents, and on at most ``max_passages`` passages of each."""
    ship_python_code()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(rows, "text"):
            found = [encode(t) for t in batch.column("text").to_pylist()]
            # Of a longer text, passages at even distances.
            found = [f if len(f) <= max_passages else f[np.linspace(0, len(f) - 1, max_passages).astype(int)] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"),
                                              pa.array([f.astype("<f8").tobytes() for f in found])],
                                             ["id", "label", "passages"])

    marks = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    chosen = sampled(marks, F.col("_id"), max_docs)
    rows = (docs.join(F.broadcast(chosen), docs[id_col] == F.col("_id"))  # `max_docs` bounds what is broadcast
            .select(F.col(id_col).cast("long").alias("id"), F.col("_label").alias("label"), F.col(text_col).alias("text"))
            .mapInArrow(batches, "id long, label double, passages binary").collect())
    rows.sort(key=lambda r: (r.id, r.label, r.passages))
    width = encode(None).shape[1]
    return AttentionModel().fit([np.frombuffer(r.passages).reshape(-1, width) for r in rows],
                                np.array([r.label for r in rows]))


def score(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` per row; a higher score means good text."""
    ship_python_code()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(rows, "text"):
            scores = model.scores([encode(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(batches, "id long, score double"))


def accepted(docs: DataFrame, model: AttentionModel, text_col: str = "text", min_score: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, with all their columns."""
    ship_python_code()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(rows, text_col):
            scores = model.scores([encode(t) for t in batch.column(text_col).to_pylist()])
            yield batch.filter(pa.array(scores >= min_score))

    return docs.mapInArrow(batches, docs.schema)
