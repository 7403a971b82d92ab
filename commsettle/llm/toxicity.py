"""Severity of toxic text by cumulative-link ordinal regression.

One set of weights over sparse text features serves all grades; each grade has
a threshold of its own on the same scale:

    P(grade > k) = sigmoid(score - threshold[k])

Features are words and their beginnings, so that unseen forms of an abusive
word count too. A document's score is the sum over its different words, and so
costs one lookup a word. The expected severity is the sum of P(grade > k).

The model is fitted on at most `sample` labelled documents, those with the
smallest hash of their id. All documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import id_and_text, slices, written

SAMPLE = 10_000
MOST_FEATURES = 2_000
PREFIXES = (4, 5, 6)
#: Marked words that a toxic document needs for grades 2 and 3.
GRADE_STEPS = (3, 6)
_EDGES = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    word = word.strip(_EDGES).lower()
    parts = [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)] if word else []
    return [xxhash.xxh3_64_intdigest(p.encode()) >> 1 for p in parts]


@dataclass
class SeverityModel:
    """Shared weights by feature, and ascending thresholds between the grades."""

    weights: dict[int, float]
    thresholds: np.ndarray
    known: dict[str, float] = field(default_factory=dict)

    def score(self, text: str) -> float:
        words = set(text.split())
        new = words.difference(self.known)
        if len(self.known) + len(new) > 500_000:
            self.known.clear()
            new = words
        for w in new:
            self.known[w] = sum(self.weights.get(f, 0.0) for f in features(w))
        return sum(map(self.known.__getitem__, words))

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and k (columns)."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_thresholds(x: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.05, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by Adam on the whole sample.

    Thresholds are the running sum of a first one and positive gaps, which
    keeps them in order.
    """
    levels = int(grades.max(initial=1))
    free = np.zeros(x.shape[1] + levels)
    free[x.shape[1]] = 1.0
    mean, square = np.zeros_like(free), np.zeros_like(free)
    rows = np.arange(len(grades))
    # Most documents have no marked word at all and add nothing to the products.
    marked = x.any(axis=1)
    features_of = x[marked].astype(np.float64)
    scores = np.zeros(len(grades))
    for step in range(1, steps + 1):
        weights, raw = free[: x.shape[1]], free[x.shape[1] :]
        thresholds = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
        above = np.ones((len(grades), levels + 2))
        scores[marked] = features_of @ weights
        above[:, 1:-1] = _sigmoid(scores[:, None] - thresholds)
        above[:, -1] = 0
        slope = above * (1 - above)
        chance = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-12)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / chance
        by_threshold = np.zeros((len(grades), levels + 2))
        by_threshold[rows, grades] += slope[rows, grades] / chance
        by_threshold[rows, grades + 1] -= slope[rows, grades + 1] / chance
        down = by_threshold[:, 1:-1].mean(axis=0)
        later = np.cumsum(down[::-1])[::-1]
        gradient = np.concatenate([features_of.T @ by_score[marked] / len(grades) + ridge * weights, later[:1], later[1:] * np.exp(raw[1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        free -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    raw = free[x.shape[1] :]
    return free[: x.shape[1]], np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [np.array([f for w in set(t.split()) for f in features(w)], np.int64).tobytes() for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.binary())], ["toxic", "features"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature, toxic and all, added up within the batch."""
    for batch in slices(batches):
        sets = [np.unique(np.frombuffer(f, np.int64)) for f in batch["features"].to_pylist()]
        toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64), [len(s) for s in sets])
        values, places = np.unique(np.concatenate(sets), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.bincount(places, toxic, len(values)).astype(np.int64)), pa.array(np.bincount(places, minlength=len(values)))], ["feature", "toxic", "documents"])


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic") -> SeverityModel:
    """Fit on labelled documents (`labels`: id, 0 or 1).

    Labels only tell toxic from not. A toxic document's grade, 1 to 3, is read
    off the number of its features that hardly occur in other documents.
    Without any toxic document, the model finds nothing toxic.
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("doc_id"), (F.col(toxic_col) > 0).alias("toxic")).dropna().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = written(id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(_featured, "toxic boolean, features binary"), "labelled-features")
    toxic, total = rows.agg(F.sum(F.col("toxic").cast("long")), F.count(F.lit(1))).first()
    if not toxic or toxic == total:
        return SeverityModel({}, np.array([40.0, 41.0, 42.0]))

    counts = rows.mapInArrow(_counted, "feature long, toxic long, documents long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("documents") - F.col("toxic") + 0.5) / (total - toxic))
    marked = counts.where("toxic >= 3").withColumn("odds", odds).where("odds > 2").orderBy((F.col("odds") * F.sqrt("toxic")).desc(), "feature").limit(MOST_FEATURES)
    names = np.sort(np.array([r[0] for r in marked.select("feature").collect()], np.int64))
    if not len(names):
        return SeverityModel({}, np.array([40.0, 41.0, 42.0]))

    def only_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f, np.int64) for f in batch["features"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([np.searchsorted(names, f[np.isin(f, names)]).tolist() for f in found], pa.list_(pa.int32()))], ["toxic", "marked"])

    # Bounded by the sample and the number of features.
    table = rows.mapInArrow(only_marked, "toxic boolean, marked array<int>").collect()
    x = np.zeros((len(table), len(names)), np.float32)
    for i, row in enumerate(table):
        np.add.at(x[i], row["marked"], 1)
    is_toxic = np.array([r["toxic"] for r in table])
    grades = np.where(is_toxic, 1 + np.searchsorted(GRADE_STEPS, x.sum(axis=1) / (1 + len(PREFIXES)), "right"), 0)
    weights, thresholds = fit_thresholds(x, grades)
    return SeverityModel(dict(zip(names.tolist(), weights.tolist(), strict=True)), thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity of every document: doc_id, expected_severity (0 to 3), grade, toxic.

    `grade` counts the thresholds that the document more likely than not
    exceeds; `toxic` says whether there is one. A null or empty text has the
    severity of a text without marked words. Each row is scored on its own,
    repeated ones and those without an id included. An empty table gives an
    empty result. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            above = model.above(np.array([model.score(t) for t in batch["text"].to_pylist()], np.float64))
            grades = (above > 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(above.sum(axis=1)), pa.array(grades.astype(np.int32)), pa.array(grades > 0)], ["doc_id", "expected_severity", "grade", "toxic"])

    return id_and_text(docs, id_col, text_col).mapInArrow(score, "doc_id long, expected_severity double, grade int, toxic boolean")
