"""Toxic passages as maximum-scoring segments of token log-odds.

Every word gets the log-odds of occurring in toxic rather than clean text, with an
informative Dirichlet prior (Monroe, Colaresi and Quinn, "Fightin' Words", 2008); a
word's stem may speak for it.  The linear-time scan of Ruzzo and Tompa (1999) finds
all maximal segments of the word scores.  Long clean texts reach high scores by
chance, so scores are compared with the extreme-value distribution that Karlin and
Altschul give for such segments; what exceeds it is the evidence of the document.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.llm.blocks import text_bytes
from lakeshelf.llm.labels import fold, labelled_sample
from lakeshelf.sources.tables import read_input

#: Labelled documents that the model is learned from, at most.
TRAIN_ROWS = 8000
#: Standard errors that a word's log-odds must lie above zero.
MIN_Z = 3.5
#: Weight of the Dirichlet prior, as a share of all counted words.
PRIOR_SHARE = 0.05
STEM_BYTES = (5, 6, 7, 8)
CACHE_WORDS = 300_000

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters; A to Z in lower case."""
    return text.translate(_TO_WORDS).split()


def _units(word: bytes) -> list[bytes]:
    """The word, and its stems marked by a hyphen."""
    return [word] + [word[:n] + b"-" for n in STEM_BYTES if len(word) > n]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in order (Ruzzo and Tompa)."""
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, last one with a lesser sum before
    for i in np.flatnonzero(scores > 0).tolist():
        before, after, start = total[i], total[i + 1], i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= before:
                j = found[j][4]
            if j < 0 or found[j][1] >= after:
                found.append((before, after, start, i + 1, j))
                break
            before, start = found[j][0], found[j][2]
            del found[j:]
    return [(start, end, float(after - before)) for before, after, start, end, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value parameters and the calibration."""

    weights: dict[bytes, float]
    other: float
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    intercept: float = -3.0
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHE_WORDS:
                self.known.clear()
                new = set(words)
            for w in new:
                self.known[w] = max((self.weights[u] for u in _units(w) if u in self.weights), default=self.other)
        return np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))

    def passages(self, text: bytes) -> list[tuple[int, int, float]]:
        """Significant segments as (first word, end word, score above chance)."""
        words = words_of(text)
        chance = np.log(max(self.rate * len(words), 1e-9))
        segments = maximal_segments(self.word_scores(words))
        return [(a, b, excess) for a, b, s in segments if (excess := self.decay * s - chance) > 0]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.intercept, -30, 30)))


def _decay(scores: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1, by bisection; 1 if the scores have none."""
    low, high = 1e-3, 20.0
    if scores.mean() >= 0 or scores.max() <= 0:
        return 1.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (low, mid) if np.exp(np.minimum(mid * scores, 700)).mean() > 1 else (mid, high)
    return min(max(low, 0.1), 5.0)


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression with a small ridge penalty, by Newton's method."""
    design, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2) * 0.01
        beta = beta - np.linalg.solve(hessian, design.T @ (p - y) + 0.01 * beta)
    return float(beta[0]), float(beta[1])


def train(sample: pd.DataFrame) -> ToxicityModel:
    """Learn from columns ``text`` and ``label`` (1: toxic).  Without both labels, every score is the share of label 1."""
    sample = sample.drop_duplicates("text")
    toxic = sample["label"].to_numpy(int) == 1
    pool: dict[bytes, bytes] = {}  # equal words share one object, which keeps the driver's memory low
    texts = [[pool.setdefault(w, w) for w in words_of(t.encode("utf-8", "replace"))] for t in sample["text"]]
    if not toxic.any() or toxic.all():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel({}, -0.01, slope=0.0, intercept=float(np.log(share / (1 - share))))
    counts = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        counts[int(label)].update({u for w in set(words) for u in _units(w)})
    size = [sum(c.values()) for c in counts]
    weights, prior_words = {}, PRIOR_SHARE * sum(size)
    for unit, n in counts[1].items():
        m = counts[0][unit]
        prior = PRIOR_SHARE * (n + m)
        odds = np.log((n + prior) / (size[1] + prior_words - n - prior)) - np.log((m + prior) / (size[0] + prior_words - m - prior))
        if odds > MIN_Z * np.sqrt(1 / (n + prior) + 1 / (m + prior)):
            weights[unit] = float(odds)
    model = ToxicityModel(weights, 0.0)
    scores = [model.word_scores(w) for w in texts]
    marked = [np.mean(np.concatenate([s for s, t in zip(scores, toxic) if t == side] + [[0.0]]) > 0) for side in (False, True)]
    other = min(-0.005, float(np.log((1 - marked[1]) / (1 - marked[0]))))
    model = ToxicityModel(weights, other)
    scores = [model.word_scores(w) for w in texts]
    model.decay = _decay(np.concatenate([s for s, t in zip(scores, toxic) if not t] + [[other]]))
    best = np.array([max((s for _, _, s in maximal_segments(x)), default=0.0) for x in scores])
    lengths = np.array([max(len(x), 1) for x in scores])
    clean = ~toxic
    model.rate = float(clean.sum() / (lengths[clean] * np.exp(-model.decay * best[clean])).sum())
    evidence = np.array([sum(p[2] for p in model.passages(t.encode("utf-8", "replace"))) for t in sample["text"]])
    model.slope, model.intercept = _calibrate(np.log1p(evidence), toxic.astype(float))
    model.known = {}
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score (0 to 1) and toxic passages of a text column, as a struct of ``score`` and ``passages``.

    A passage has its first word, the word after its last, and its score above chance.
    Null and empty texts have no passage and a low score.
    """
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
        [("first", pa.int32()), ("end", pa.int32()), ("excess", pa.float64())])))])

    @F.arrow_udf("struct<score: double, passages: array<struct<first: int, end: int, excess: double>>>")
    def of(texts: pa.Array) -> pa.Array:
        data, bounds = text_bytes(texts)
        found = [model.passages(data[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
        scores = model.probability(np.array([sum(p[2] for p in x) for x in found], float))
        return pa.array([{"score": s, "passages": [dict(zip(("first", "end", "excess"), p)) for p in x]}
                         for s, x in zip(scores.tolist(), found)], kind)

    return of(text)


def train_on_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Learn from the labelled documents outside fold 0 of 5."""
    labels = read_input(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return train(labelled_sample(read_input(spark, tables_dir, "documents"), labels.filter(fold(F.col("doc_id"), 5) != 0), TRAIN_ROWS))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw fold 0 of 5."""
    scored = read_input(spark, tables_dir, "documents") \
        .select("doc_id", toxicity(F.col("text"), train_on_tables(spark, tables_dir)).alias("t"))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "t.score",
                         F.when(F.col("t.score") >= 0.5, 1).otherwise(0).alias("predicted"), "t.passages")
