"""Bounded samples of labelled documents that classifiers are trained on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, from 0: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> pd.DataFrame:
    """Up to ``rows`` labelled texts as columns ``text`` and ``label``, chosen by a hash of their ids.

    ``labels`` has columns ``doc_id`` and ``label``; rows without a label are ignored.  Only the sample,
    whose size the caller bounds, reaches the driver.
    """
    chosen = labels.select("doc_id", "label").filter("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    found = found.toPandas().sort_values("doc_id")
    return found.assign(text=found["text"].fillna(""))[["text", "label"]].reset_index(drop=True)
