"""A quality classifier on supervised subword embeddings.

Words and character n-grams are hashed to a table of vectors; a document is the mean
of its vectors, and a softmax layer tells its class.  Both are learned together by
stochastic gradient descent.  With two classes the softmax needs only the difference
of the logits, which is linear in the mean: for scoring, each vector is folded into
one number, so a document costs one table look-up for each n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.llm.blocks import byte_blocks, text_bytes, word_bounds
from lakeshelf.llm.labels import fold, labelled_sample
from lakeshelf.sources.tables import read_input

#: Labelled documents that the model is learned from, at most.
TRAIN_ROWS = 6000
BUCKET_BITS = 17
VECTOR_SIZE = 8
EPOCHS = 4
LEARNING_RATE = 0.5
#: Lengths of the character n-grams, in bytes.
NGRAMS = (3, 4)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all rows of a block, and the row of each: words, and n-grams of the running text."""
    found, rows = [], []
    wide = data.astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    shift = np.uint64(64 - BUCKET_BITS)
    for n in NGRAMS:
        size = max(len(data) - n + 1, 0)
        code = np.full(size, n, np.uint64)
        for k in range(n):
            code = code * np.uint64(257) + wide[k:k + size]
        inside = owner[:size] == owner[n - 1:n - 1 + size]
        found.append(((code * _FACTOR) >> shift)[inside])
        rows.append(owner[:size][inside])
    starts, ends, word_rows = word_bounds(data, bounds)
    if len(starts):
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else \
            np.concatenate([np.zeros(starts[0], int), np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
        powers = np.cumprod(np.concatenate([[1], np.full(int((ends - starts).max()), 1099511628211)]).astype(np.uint64))
        value = np.where((data != 32) & ((data < 9) | (data > 13)), wide * powers[np.minimum(place, len(powers) - 1)], np.uint64(0))
        found.append((np.add.reduceat(value, starts) * _FACTOR) >> shift)
        rows.append(word_rows)
    return np.concatenate(found).astype(np.int64), np.concatenate(rows)


@dataclass
class QualityModel:
    """The folded weight of every bucket, and the bias: the logit of label 1 is their mean over a text plus the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        ids, rows = features(data, bounds)
        n = len(bounds) - 1
        total = np.bincount(rows, self.weights[ids], n)
        logit = total / np.maximum(np.bincount(rows, minlength=n), 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(sample: pd.DataFrame, seed: int = 0) -> QualityModel:
    """Learn from columns ``text`` and ``label`` (1: good).  Repeated texts count once."""
    rng = np.random.default_rng(seed)
    sample = sample.drop_duplicates("text")
    labels = sample["label"].to_numpy(int)
    vectors = rng.uniform(-0.5, 0.5, (1 << BUCKET_BITS, VECTOR_SIZE)).astype(np.float32) / VECTOR_SIZE
    output, bias = np.zeros((VECTOR_SIZE, 2), np.float32), np.zeros(2, np.float32)
    data, bounds = text_bytes(pa.array(sample["text"], pa.string()))
    docs = []
    for a, b in zip(bounds, bounds[1:]):
        ids = features(data[a:b], np.array([0, b - a]))[0]
        docs.append((*np.unique(ids, return_counts=True), len(ids)))
    steps, done = EPOCHS * len(docs), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(docs)).tolist():
            ids, counts, size = docs[i]
            rate = np.float32(LEARNING_RATE * (1 - done / steps))
            done += 1
            share = (counts / max(size, 1)).astype(np.float32)
            hidden = share @ vectors[ids]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= rate * error
            # The mean spreads the gradient thinly over many vectors; scaled so that the text's mean moves by a full step.
            vectors[ids] -= rate * np.outer(share / max(float(share @ share), 1e-6), back) * np.float32(0.1)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability of label 1 for a text column.  Null and empty texts get the score of the bias alone."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        scores = [model.scores(data, bounds) for _, _, data, bounds in byte_blocks(texts, 1 << 18)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return of(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw fold 0 of 5.

    Good documents are the majority and losing one costs more, so 0.3 is enough to be kept.
    """
    docs = read_input(spark, tables_dir, "documents")
    labels = read_input(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(labelled_sample(docs, labels.filter(fold(F.col("doc_id"), 5) != 0), TRAIN_ROWS))
    scored = docs.select("doc_id", quality(F.col("text"), model).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
