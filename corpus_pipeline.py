"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and pack documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which :func:`run` writes as Parquet and reads
again as the next stage's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeshelf.llm import contamination, packing, personal, simhash, toxicity
from lakeshelf.session import new_workspace
from lakeshelf.sources.tables import read_input


#: A shorter benchmark item is a phrase that clean documents hold as well, such as an answer of one word.
LEAST_ITEM_WORDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic."""
    model = toxicity.train_on_tables(spark, sf_dir)
    return docs.filter(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the least doc_id.

    Rows are judged by their texts alone, so of a repeated row one copy stays, and different texts that share a
    doc_id don't stand for each other.  Documents without a doc_id are kept.
    """
    path, row = new_workspace(spark, "rows"), "row"
    while row in docs.columns:
        row += "_"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    kept = groups.join(rows.select(row, "doc_id"), row) \
        .groupBy("component_id", F.when(F.col("doc_id").isNull(), F.col(row))) \
        .agg(F.min(F.struct("doc_id", row))[row].alias(row)).select(row)
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item of eight words or more."""
    leaks = contamination.leaked_items(F.col("text"), read_input(spark, sf_dir, "benchmark"), least_words=LEAST_ITEM_WORDS)
    return docs.filter(F.size(leaks) == 0)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return docs.withColumn("text", personal.redact(F.col("text"), personal.train())) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences; the tokenizer lies in TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage's result is a table in the shared workspace."""
    docs, path = read_input(spark, sf_dir, "documents"), new_workspace(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}-{name}")
        docs = spark.read.parquet(f"{path}/{number}-{name}")
    return docs
