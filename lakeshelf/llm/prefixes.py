"""The trie of conversation prefixes: which opening turns conversations share, and what sharing them saves.

A node is a sequence of turns that some conversation starts with.  Turns are told apart by
a 128-bit digest of role and text, so texts never travel.  Each conversation becomes one
row for every block of four turns: the node that the block before ended at, then the digests
of its turns as columns.  ``ROLLUP`` over these columns aggregates all prefixes at once,
whatever the length of the conversations.

Sums over subtrees need no walk over the levels.  Each node counts for its member with
the least id, so a subtree's sum is a sum over members, which a second ``ROLLUP`` finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lakeshelf.session import new_workspace

#: Turns that one row of the rollup holds.
BLOCK_TURNS = 4
TURNS = [f"t{i}" for i in range(1, BLOCK_TURNS + 1)]
WORD = r"[^\x20\x09-\x0D]+"

_ROLLUP = f"""
SELECT block, before, {', '.join(TURNS)}, {BLOCK_TURNS} - bit_count(grouping_id()) AS level, %s
FROM {{blocks}} GROUP BY block, before, ROLLUP({', '.join(TURNS)})
"""


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Each turn as ``conv_id``, ``turn``, ``digest`` (of role and text) and ``words`` (of the text).

    A null role or text counts as empty.  Other columns are dropped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"))


def _mix(depth: Column, turn: Column) -> Column:
    """128 bits for a turn at a depth; a node's key is the exclusive or of its turns' bits."""
    return F.struct(*[F.when(turn.isNull(), 0).otherwise(F.xxhash64(F.lit(seed), depth, turn["digest"])).alias(name)
                      for seed, name in ((1, "a"), (2, "b"))])


def _xor(x: Column, y: Column) -> Column:
    return F.struct(*[x[name].bitwiseXOR(y[name]).alias(name) for name in "ab"])


def _with_key(rows: DataFrame) -> DataFrame:
    """Add ``key``, the node at the end of the row's turns, and ``parent``, the node one turn earlier."""
    key, parent = F.col("before"), F.col("before")
    for i, name in enumerate(TURNS):
        mixed = _mix(F.col("block") * BLOCK_TURNS + i + 1, F.col(name))
        parent = F.when(F.col(name).isNull(), parent).otherwise(key)
        key = _xor(key, mixed)
    return rows.withColumns({"key": key, "parent": parent})


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for every conversation and block: ``conv_id``, ``block``, ``before``, the turns, and whether it ``ends`` there."""
    order = Window.partitionBy("conv_id").orderBy(F.col("digest").isNull(), F.col("turn").asc_nulls_first(), "digest", "words")
    turn = F.when(F.col("digest").isNotNull(), F.struct("digest", "words"))
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", "digest", "words", turn.alias("t1")) \
        .withColumn("depth", F.row_number().over(order).cast("long"))
    mixed = _mix(F.col("depth"), F.col("t1"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"a": mixed["a"], "b": mixed["b"]})
    before = F.struct(*[F.coalesce(F.bit_xor(name).over(earlier), F.lit(0)).alias(name) for name in "ab"])
    later = {f"t{i + 1}": F.lead("t1", i).over(order) for i in range(1, BLOCK_TURNS)}
    return rows.withColumns({"before": before, **later, "next": F.lead("digest", BLOCK_TURNS).over(order)}) \
        .filter((F.col("depth") % BLOCK_TURNS == 1) & ((F.col("depth") == 1) | F.col("digest").isNotNull())) \
        .select("conv_id", F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block"), "before", *TURNS, F.col("next").isNull().alias("ends"))


def _rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """One row per node with ``key``, ``parent``, ``depth`` and the aggregates over its members."""
    rows = blocks.sparkSession.sql(_ROLLUP % aggregates, blocks=blocks)
    # Of longer blocks' rows, those past a conversation's end repeat its last node, and those without a turn the block before.
    last = F.get(F.array(*TURNS), F.col("level").cast("int") - 1)
    return _with_key(rows.withColumn("last", last).filter("last is not null or (level = 0 and block = 0)")) \
        .withColumns({"depth": F.col("block") * BLOCK_TURNS + F.col("level"), "words": F.coalesce(F.col("last.words"), F.lit(0))}) \
        .drop("block", "before", "level", "last", *TURNS)


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids from rows ``a``, ``b``, ``conv_id`` in that order; only the open hash is held."""
    node, state = None, None
    for batch in batches:
        done = []
        for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) == node:
                state.update(b",%d" % conv)
            else:
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(b"%d" % conv)
        yield _hash_rows(done)
    if state:
        yield _hash_rows([(*node, state.hexdigest())])


def _hash_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """All nodes of the trie over ``turns``, as :func:`turn_digests` returns them.

    Turns follow each other by ``turn``, null first; equal numbers by digest, so a repeated row is a repeated turn.
    A row without a digest only says that its conversation exists.  Rows without a ``conv_id`` are ignored,
    and no conversations give no nodes, not even the root.

    Returns per node: ``conv_id`` (its member with the least id), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that storing its subtree's turns once saves) and
    ``ends_sha256`` (of the ids of conversations that end there, ascending and joined by commas).
    """
    spark, path = turns.sparkSession, new_workspace(turns.sparkSession, "prefixes")
    _blocks(turns).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    _rolled_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))

    # What the nodes that count for a conversation save: from this node down, and in all.
    path_down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    saved = F.sum(F.expr("(n_convs - 1) * words"))
    nodes = nodes.join(children, "key", "left").na.fill(0, ["n_children"]) \
        .withColumns({"saved_below": saved.over(path_down), "saved_in_all": saved.over(Window.partitionBy("conv_id"))})
    nodes.write.parquet(f"{path}/linked")
    nodes = spark.read.parquet(f"{path}/linked")
    shares = nodes.groupBy("conv_id").agg(F.max("saved_in_all").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = _rolled_up(blocks.join(shares, "conv_id", "left"), "sum(saved) AS saved, sum(leaves) AS n_leaves").select("key", "saved", "n_leaves")

    ends = _with_key(blocks.filter("ends")).select("key.a", "key.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id") \
        .mapInArrow(_hash_members, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "key").join(ends, "key", "left") \
        .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).join(parents, "parent", "left") \
        .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (F.col("saved") - F.col("saved_in_all") + F.col("saved_below")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
