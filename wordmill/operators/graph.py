"""Graph algorithms as iterated DataFrame joins: connected components and weighted PageRank.

Both loops run on the driver but move only a convergence number there per
round; all graph data stays distributed. Each round's result is checkpointed
into the shared checkpoint folder, which cuts the lineage and survives the
loss of executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wordmill.workspace import setting, stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Large star: links every larger neighbour of a node with the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()


def _to_hub(edges: DataFrame) -> DataFrame:
    """Small star: links a node and its smaller neighbours with the least of them. ``a`` is the larger end."""
    least = edges.groupBy("a").agg(F.min("b").alias("_m"))
    moved = edges.join(least, "a").where("b <> _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return moved.unionByName(least.select("a", F.col("_m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of an undirected graph with its component's least node.

    ``edges`` has node columns ``a`` and ``b`` of any orderable type. Returns
    ``node`` and ``component``. Each round rewires the edges in two steps
    that keep the components and pull every node towards the least one it can
    reach; a chain shrinks by a factor per round, so rounds grow with the
    logarithm of the longest path. The loop ends when a round changes no edge:
    then each component is a star around its least node. Each round's edges
    are written to the shared folder, so no plan grows. Edges with a null end
    are ignored; a node linked only with itself is its own component.
    """
    edges = stored(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL"), "edges")
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        state = Observation()
        watched = _to_hub(_to_least(stars)).observe(
            state, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("edges")
        )
        stars = stored(watched, "stars")
        after = (state.get["n"], state.get["edges"])
        if after == before or not after[0]:
            break
        before = after
    linked = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = linked.select(F.col("component").alias("node"), "component")
    return linked.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank over an undirected weighted graph, to convergence.

    ``edges`` has ``src``, ``dst`` and ``w`` with both directions present.
    score(a) = (1 - d) / N + d * sum_b w(a, b) / W(b) * score(b), where W(b)
    is b's total edge weight. Every node has at least one edge, so no mass
    is lost. Edges are stored hash-partitioned and sorted by source, scores by
    node with the same partition count, so each round shuffles only the summed
    flows. As the graph is undirected, Chebyshev's method applies: a round steps
    a little beyond the formula's result, away from the scores before the last,
    and far fewer rounds are needed. Each round is one job: it checkpoints the new
    scores and, through an observed metric, sums the L1 change on the way, so the
    lineage never grows; the loop stops when the change falls below ``tol``.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.repartition(parts, "src").checkpoint()
    # Adaptive plans may change partitions between rounds, and then all edges would be shuffled again.
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        nodes = edges.groupBy("src").agg(F.sum("w").alias("_W")).withColumnRenamed("src", "node").checkpoint()
        shares = edges.join(nodes.withColumnRenamed("node", "src"), "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("share"))
        shares = shares.repartition(parts, "src").sortWithinPartitions("src").checkpoint()
        n, total = nodes.agg(F.count(F.lit(1)), F.sum("_W")).first()
        # Start from the fixed point without teleportation (weight share) blended
        # with the uniform teleport term: far closer to the answer than uniform.
        start = F.lit((1 - damping) / n) + F.lit(damping) * F.col("_W") / F.lit(total)
        scores = nodes.select("node", start.alias("score"), start.alias("_before")).repartition(parts, "node").sortWithinPartitions("node").checkpoint()
        step = 1.0
        for round_no in count():
            flow = shares.join(scores.select(F.col("node").alias("src"), "score"), "src").groupBy("dst").agg(
                F.sum(F.col("share") * F.col("score")).alias("_in")
            )
            by_formula = F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
            nxt = scores.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
                "node",
                (F.col("_before") + F.lit(step) * (by_formula - F.col("_before"))).alias("score"),
                F.col("score").alias("_before"),
            )
            change = Observation(f"pagerank-{round_no}")
            scores = nxt.observe(change, F.sum(F.abs(F.col("score") - F.col("_before"))).alias("delta")).checkpoint()
            delta = change.get.get("delta")
            if delta is None or delta < tol:
                return scores.select("node", "score")
            step = 1 / (1 - damping**2 * step / (4 if round_no else 2))
