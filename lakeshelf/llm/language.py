"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows, forwards and backwards, and gives every byte a
probability for each language; a document's probabilities are the mean over its
bytes.  It is trained in numpy by backpropagation through time with Adam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.llm.blocks import byte_blocks, has_letter, text_bytes
from lakeshelf.llm.labels import fold, labelled_sample
from lakeshelf.sources.tables import read_input

#: Documents that the network is trained on, at most.
TRAIN_ROWS = 3000
WINDOW = 64
HIDDEN = 8
STEPS = 400
BATCH = 256
LEARNING_RATE = 0.02
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial(classes: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Random parameters: for each direction a byte's input to the gates (z, r, candidate) and the recurrent weights."""
    scale = 1 / np.sqrt(HIDDEN)
    out = {f"{part}{side}": rng.normal(0, scale, shape) for side in "fb"
           for part, shape in (("in", (256, 3 * HIDDEN)), ("gates", (HIDDEN, 2 * HIDDEN)), ("cand", (HIDDEN, HIDDEN)))}
    out |= {"out": rng.normal(0, scale, (2 * HIDDEN, classes)), "bias": np.zeros(classes)}
    return {k: v.astype(np.float32) for k, v in out.items()}


def _read(p: dict, side: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte, for windows as columns of ``x``; the steps are kept for training."""
    h, n = np.zeros((x.shape[1], HIDDEN), np.float32), HIDDEN
    states = np.empty((*x.shape, HIDDEN), np.float32)
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        given = p["in" + side][x[t]]
        gates = _sigmoid(given[:, :2 * n] + h @ p["gates" + side])
        z, r = gates[:, :n], gates[:, n:]
        c = np.tanh(given[:, 2 * n:] + (r * h) @ p["cand" + side])
        if keep is not None:
            keep.append((t, h, z, r, c))
        h = h + z * (c - h)
        states[t] = h
    return states


def _probabilities(p: dict, states: np.ndarray) -> np.ndarray:
    logits = states @ p["out"] + p["bias"]
    odds = np.exp(logits - logits.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def loss_and_gradient(p: dict, x: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over all bytes of the windows (columns of ``x``), and its gradient."""
    kept: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate([_read(p, side, x, kept[side]) for side in "fb"], -1)
    probs = _probabilities(p, states)
    columns = np.arange(x.shape[1])
    loss = -np.log(probs[:, columns, labels] + 1e-12).mean()
    error = probs.copy()
    error[:, columns, labels] -= 1
    error /= x.size
    grad = {"out": np.einsum("tbh,tbk->hk", states, error), "bias": error.sum((0, 1))}
    back = error @ p["out"].T
    n = HIDDEN
    for side, part in (("f", slice(0, n)), ("b", slice(n, None))):
        inputs, gates, cand = (np.zeros_like(p[k + side]) for k in ("in", "gates", "cand"))
        carried = np.zeros((x.shape[1], n), np.float32)
        for t, h, z, r, c in reversed(kept[side]):
            d = back[t, :, part] + carried
            dc = d * z * (1 - c * c)
            through = dc @ p["cand" + side].T
            dg = np.concatenate([d * (c - h) * z * (1 - z), through * h * r * (1 - r)], 1)
            np.add.at(inputs, x[t], np.concatenate([dg, dc], 1))
            gates += h.T @ dg
            cand += (r * h).T @ dc
            carried = d * (1 - z) + through * r + dg @ p["gates" + side].T
        grad |= {"in" + side: inputs, "gates" + side: gates, "cand" + side: cand}
    return float(loss), grad


@dataclass
class LanguageModel:
    languages: list[str]
    parameters: dict[str, np.ndarray]

    def byte_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities for each place and window (column)."""
        return _probabilities(self.parameters, np.concatenate([_read(self.parameters, side, windows) for side in "fb"], -1))

    def pooled(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean probabilities of each row; rows without bytes get equal ones."""
        sizes = np.diff(bounds)
        parts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), parts)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * WINDOW
        place = np.arange(WINDOW)[:, None] + offset
        real = place < sizes[owner]
        padded = np.append(data, np.uint8(32))
        windows = padded[np.where(real, place + bounds[owner], len(data))]
        total = (self.byte_probabilities(windows) * real[..., None]).sum(0, dtype=np.float64) if len(owner) else np.zeros((0, len(self.languages)))
        pooled = np.stack([np.bincount(owner, total[:, k], len(sizes)) for k in range(len(self.languages))], 1)
        return np.where(sizes[:, None] > 0, pooled / np.maximum(sizes, 1)[:, None], 1 / len(self.languages))


def train(sample: pd.DataFrame, seed: int = 0, steps: int = STEPS) -> LanguageModel:
    """Learn from columns ``text`` and ``label`` (the language)."""
    sample = sample[sample["text"].map(has_letter).astype(bool)].drop_duplicates("text")
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([UNKNOWN], initial(1, np.random.default_rng(seed)))
    rng = np.random.default_rng(seed)
    labels = np.searchsorted(languages, sample["label"])
    data, bounds = text_bytes(pa.array(sample["text"], pa.string()))
    data = np.append(data, np.full(WINDOW, 32, np.uint8))
    by_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
    p = initial(len(languages), rng)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(languages), BATCH)
        docs = np.array([by_language[k][rng.integers(len(by_language[k]))] for k in chosen])
        starts = bounds[docs] + (rng.random(BATCH) * np.maximum(np.diff(bounds)[docs] - WINDOW, 1)).astype(int)
        _, grad = loss_and_gradient(p, data[starts + np.arange(WINDOW)[:, None]], chosen)
        rate = LEARNING_RATE * (1 - step / (steps + 1))
        for k, g in grad.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            p[k] = (p[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return LanguageModel(languages, p)


def language(text: Column, model: LanguageModel) -> Column:
    """Language and its probability for a text column, as a struct of ``lang`` and ``score``.

    Null texts and texts without a letter are ``und``, with score 0.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, bounds in byte_blocks(texts, 1 << 17):
            pooled = model.pooled(data, bounds)
            for best, score, a, b in zip(pooled.argmax(1).tolist(), pooled.max(1).tolist(), bounds, bounds[1:]):
                known = has_letter(data[a:b].tobytes().decode("utf-8", "replace"))
                out.append({"lang": model.languages[best], "score": min(score, 1.0)} if known else {"lang": UNKNOWN, "score": 0.0})
        return pa.array(out, kind)

    return of(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a network that never saw fold 2 of 4."""
    docs = read_input(spark, tables_dir, "documents")
    labels = docs.select("doc_id", F.col("lang").alias("label")).filter(fold(F.col("doc_id"), 4) != 2)
    model = train(labelled_sample(docs, labels, TRAIN_ROWS))
    found = docs.select("doc_id", language(F.col("text"), model).alias("l"))
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("l.lang").alias("lang_pred"), "l.score")
