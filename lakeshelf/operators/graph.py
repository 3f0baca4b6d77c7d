"""Graph algorithms on edge DataFrames, iterated as Spark jobs.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014):
each round is a group-by and a join over the edge list, and the number of
rounds grows with the logarithm of the component size, not its diameter.
PageRank is the power iteration of the weighted random walk with
teleportation.  Both checkpoint their state every few rounds so lineage
stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F
from lakeshelf.session import reliable_checkpoint


def _oriented(edges: DataFrame) -> DataFrame:
    """Every edge once, from its greater to its lesser node."""
    return edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct()


def _to_least(neighbours: DataFrame) -> DataFrame:
    """Join each ``(src, dst)`` with the least node among src and its neighbours, as ``m``.

    The least nodes are checkpointed first: the join then has plain shuffles on
    both sides, so the neighbours of a very large hub are split over tasks.
    """
    least = reliable_checkpoint(neighbours.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m")))
    return neighbours.join(least, on="src")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return _oriented(_to_least(both).filter("dst > src").select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    return _oriented(_to_least(edges).select(F.explode(F.array("src", "dst")).alias("src"), F.col("m").alias("dst")))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of an undirected graph with the least node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type.
    Returns ``(node, component)`` for every node that is in an edge.
    """
    edges = reliable_checkpoint(edges.select("src", "dst").distinct())
    current, state = reliable_checkpoint(_oriented(edges)), None
    for _ in range(max_rounds):
        before, state = state, _state(current)
        if before == state or not state[0]:
            break
        current = reliable_checkpoint(_small_star(reliable_checkpoint(_large_star(current))))
    else:
        raise RuntimeError("connected components did not converge")
    # Every node but the least of its component now has one edge, to that least node.
    loops = edges.filter("src = dst").select("src", "dst")
    return (current.unionByName(current.select(F.col("dst").alias("src"), "dst")).unionByName(loops)
            .groupBy("src").agg(F.min("dst").alias("component")).select(F.col("src").alias("node"), "component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 500,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank on an undirected graph given as ``(src, dst, w)`` pairs.

    score(i) = (1 - d) / N + d * sum_j score(j) * w(i, j) / W(j), with W(j)
    the total weight at j; scores sum to 1.  Iteration starts from the
    weighted degrees W(i) / sum(W), the answer without teleportation, and
    stops when the largest relative change over one step is below ``tol``
    (the remaining error is then about tol * d / (1 - d)).

    The flow table is partitioned by receiving node once; while Spark finds the
    score vector small enough to broadcast, each step is one map stage that
    sums inflows inside the existing partitions.  Raises if ``max_iter`` steps
    don't reach ``tol``.
    """
    spark = edges.sparkSession
    edges = reliable_checkpoint(edges.select("src", "dst", "w"))  # read several times below, and costly to count again
    both = (edges
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")))
    totals = reliable_checkpoint(both.groupBy("src").agg(F.sum("w").alias("total_w")))
    # Share of j's score that flows to i: w(i, j) / W(j), keyed by the giver j.
    flows = reliable_checkpoint(
        both.join(totals, on="src")
        .select(F.col("src").alias("giver"), F.col("dst").alias("node"),
                (F.col("w") / F.col("total_w")).alias("share"))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "node"))
    n = totals.count()
    weight_sum = totals.select(F.sum("total_w")).first()[0]
    scores = reliable_checkpoint(
        totals.select(F.col("src").alias("node"), (F.col("total_w") / F.lit(weight_sum)).alias("score")))
    base, d = (1 - damping) / n, damping
    for it in range(1, max_iter + 1):
        givers = scores.select(F.col("node").alias("giver"), F.col("score").alias("_s"))
        step = (flows.join(givers, on="giver")
                .groupBy("node").agg(F.sum(F.col("_s") * F.col("share")).alias("inflow"))
                .select("node", (F.lit(base) + F.lit(d) * F.col("inflow")).alias("score")))
        # Each step is materialized once: a checkpoint every few steps cuts the
        # lineage, otherwise the small score vector is cached.
        new = reliable_checkpoint(step) if it % check_every == 0 else step.persist(StorageLevel.MEMORY_AND_DISK)
        new.count()
        delta = None
        if it % check_every == 0 or it == max_iter:
            delta = (new.join(scores.withColumnRenamed("score", "old"), on="node")
                     .select(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0])
        if scores.is_cached:
            scores.unpersist()
        scores = new
        if (it % check_every == 0 or it == max_iter) and (delta is None or delta < tol):
            return scores
    raise RuntimeError("PageRank did not converge")
