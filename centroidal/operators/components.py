"""Connected components of an undirected graph held as an edge DataFrame.

Uses the large-star / small-star contraction of Kiveris et al. (2014),
which needs O(log² n) rounds instead of the diameter-many rounds of plain
minimum-label propagation. Every round is a few joins and aggregates on
edges; the edge set is stored each round so lineage stays short.
The edges of a hub, a node with very many, are never joined in one task.
Node ids may be any orderable type (numbers, strings or structs); each
node's component is the least node id in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.session import ensure_checkpoint_dir, fresh_dir

#: A node with more edges than this may be a hub, whose edges are not brought together.
HUB_EDGES = 1_000_000
#: Most hubs whose least neighbours are sent to all tasks.
MAX_HUBS = 10_000
#: Parts into which the edges of a hub are dealt.
HUB_PARTS = 100_000


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def with_least(edges: DataFrame, n_edges: int, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Add ``m``, the least ``dst`` of each edge's ``src``.

    Edges meet their node's least neighbour by node, but those of hubs are
    dealt to many tasks: the hubs' least neighbours are sent to all. A hub
    has more than ``hub_edges`` edges and more than one in ``MAX_HUBS`` of
    all ``n_edges``, so there are fewer than ``MAX_HUBS``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    mins = edges.groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("_n"))
    least = max(hub_edges, n_edges // MAX_HUBS)
    if n_edges <= least:
        return edges.join(mins.drop("_n").hint("merge"), "src")
    hubs = mins.where(F.col("_n") > least).select("src", F.col("m").alias("_hub_m")).checkpoint(eager=True)
    # Not a constant: Spark would drop it from the join's keys, and the edges of a hub would meet after all.
    others = mins.select("src", "m", F.when(F.col("_n") > least, -1).otherwise(0).alias("_part"))
    part = F.when(F.col("_hub_m").isNotNull(), 1 + F.pmod(F.hash("dst"), F.lit(HUB_PARTS))).otherwise(0)
    known = edges.join(F.broadcast(hubs), "src", "left").withColumn("_part", part)
    return known.join(others.hint("merge"), ["src", "_part"], "left").select("src", "dst", F.coalesce("_hub_m", "m").alias("m"))


def _large_star(edges: DataFrame, n_edges: int, hub_edges: int) -> DataFrame:
    return (
        with_least(_symmetric(edges), 2 * n_edges, hub_edges)
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least(F.col("m"), F.col("src")).alias("dst"))
    )


def _small_star(edges: DataFrame, n_edges: int, hub_edges: int) -> DataFrame:
    low = _symmetric(edges).where(F.col("dst") < F.col("src"))
    linked = with_least(low, 2 * n_edges, hub_edges).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = low.groupBy("src").agg(F.min("dst").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _stored(edges: DataFrame) -> DataFrame:
    """The edges, written and read back. Spark 4.1 can't always plan these joins over a checkpointed table."""
    path = fresh_dir(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and an order-independent hash of the edge set: equal sets give equal values."""
    h = F.xxhash64("src", "dst")
    row = edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")), F.sum(F.hash("src", "dst").cast("bigint"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 100, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Component of every node: ``node, component`` (the least node id of its component).

    ``edges`` has ``src`` and ``dst``; ``nodes`` (column ``node``) adds
    isolated nodes. Raises ``RuntimeError`` if no fixed point is reached
    within ``max_rounds``.
    """
    e = _stored(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    seen = _fingerprint(e)
    for _ in range(max_rounds):
        # The large star makes no more edges than it is given.
        nxt = _stored(_small_star(_large_star(e, seen[0], hub_edges), seen[0], hub_edges))
        now = _fingerprint(nxt)
        e = nxt
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = e.select(F.col("dst").alias("node")).distinct().withColumn("component", F.col("node"))
    found = labels.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
    if nodes is not None:
        found = (
            nodes.select("node")
            .distinct()
            .join(found.hint("merge"), "node", "left")
            .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
        )
    return found
