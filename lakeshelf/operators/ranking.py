"""Ranking: dense top-k per group, and positions in a global order.

A window without ``partitionBy`` moves every row into one task.  A global
position is instead computed the way a distributed sort works: range
partition on the ordering, count each partition, and add the partition's
offset to the row's index inside it.  The sorted data is checkpointed first
so both passes see identical partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from lakeshelf.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def top_k_dense(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows whose dense rank within their group is at most ``k`` (ties kept).

    Spark plans a per-group limit below the window, so only up to ``k``
    rank values per group are carried through the shuffle's sort.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w).cast("int")).filter(F.col(rank_col) <= k)


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Attach the 1-based position of each row in a total order.

    ``order`` must be total (end it with a unique key) for positions to be
    repeatable.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id()
                           .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    ordered = reliable_checkpoint(ordered)
    # One count per partition: a list as long as the partition count.
    counts = {r["_part"]: r["n"] for r in ordered.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    offsets, running = {}, 0
    for part in sorted(counts):
        offsets[part] = running
        running += counts[part]
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    return (ordered.withColumn(name, F.element_at(offset_map, F.col("_part")) + F.col("_idx") + 1)
            .drop("_part", "_idx"))
