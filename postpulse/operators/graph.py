"""Graph algorithms as iterative DataFrame jobs.

* ``connected_components``: the alternating large-star / small-star method
  (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC
  2014), which converges in O(log^2 n) rounds.  Each round is two group-bys
  and joins; the edge set is checkpointed every round to cut lineage.
* ``pagerank``: power iteration with dangling mass spread evenly, stopping
  when the L1 change of the rank vector falls below a tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import checkpointed as _checkpoint


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    to_low = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_low = low.select("u", F.col("m").alias("v"))
    out = to_low.union(self_low).where(F.col("u") != F.col("v"))
    return out.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)``: each node labelled with the smallest node of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``u`` and ``v`` of the same type.
    """
    current = _checkpoint(
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    for _ in range(max_rounds):
        nxt = _checkpoint(_small_star(_large_star(current)))
        # Both edge sets are distinct: equal sizes and an empty one-way difference mean equal sets.
        same = nxt.count() == current.count() and nxt.exceptAll(current).limit(1).count() == 0
        current = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every edge joins a node to its component's smallest node.
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels, nodes["node"] == labels["u"], "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def pagerank(
    links: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300, check_every: int = 5
) -> DataFrame:
    """``(node, rank)`` over distinct ``(src, dst)`` links; ranks sum to 1."""
    links = _checkpoint(links.select("src", "dst").distinct())
    nodes = _checkpoint(links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out = _checkpoint(links.groupBy("src").agg(F.count(F.lit(1)).alias("deg")))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    base = (1.0 - damping) / n
    for it in range(1, max_iter + 1):
        with_deg = ranks.join(out, ranks["node"] == out["src"], "left")
        dangling = with_deg.where(F.col("deg").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        share = with_deg.where(F.col("deg").isNotNull()).select("src", (F.col("rank") / F.col("deg")).alias("share"))
        incoming = links.join(share, "src").groupBy("dst").agg(F.sum("share").alias("incoming"))
        new = nodes.join(incoming, nodes["node"] == incoming["dst"], "left").select(
            "node",
            (F.lit(base) + F.lit(damping) * (F.coalesce("incoming", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
        )
        new = _checkpoint(new)
        if it % check_every == 0 or it == max_iter:
            delta = (
                new.join(ranks.withColumnRenamed("rank", "old"), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                .first()[0]
            )
            ranks = new
            if delta < tol:
                break
        else:
            ranks = new
    return ranks
