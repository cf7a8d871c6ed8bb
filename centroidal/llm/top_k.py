"""Exact search for the vectors with the highest inner products, over M-trees.

Vectors are stored in pages of metric trees. A node knows a centre, the
radius that covers all vectors below it and its distance to its parent's
centre. For a query q no vector below a node scores more than
``q·centre + |q| * radius``, and ``q·centre`` is at most
``q·parent + |q| * parent distance``, so many nodes are passed over without
computing anything for them. Nodes are visited best bound first.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.rows import with_row_key
from centroidal.session import fresh_dir
from centroidal.sources.tables import read_table

K = 5
SCALE = 256
QUERY_STEP = 50
TREE_ROWS = 4096
PAGE_ROWS = 128
FANOUT = 8
QUERY_BLOCK = 2048
NODES = pa.schema(
    [
        ("tree", pa.int64()),
        ("dims", pa.int32()),
        ("node", pa.int32()),
        ("parent", pa.int32()),
        ("radius", pa.float64()),
        ("parent_distance", pa.float64()),
        ("centre", pa.binary()),
        ("rows", pa.binary()),
        ("vectors", pa.binary()),
    ]
)
NODES_DDL = (
    "tree bigint, dims int, node int, parent int, radius double, parent_distance double, centre binary, rows binary, vectors binary"
)


def scaled(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; null if the vector or a component is null or not finite."""
    doubles = vector.cast("array<double>")
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(doubles, lambda x: F.floor(SCALE * x)))


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def build_tree(rows: np.ndarray, vectors: np.ndarray) -> list[dict]:
    """Nodes of an M-tree over the vectors; leaves are pages of at most 128 rows."""
    rng = np.random.default_rng(10)
    points = vectors.astype(np.float64)
    nodes: list[dict] = []
    todo = [(np.arange(len(rows)), -1)]
    while todo:
        members, parent = todo.pop()
        own = points[members]
        centre = own.mean(axis=0)
        distance = np.linalg.norm(own - centre, axis=1)
        node = {"node": len(nodes), "parent": parent, "radius": float(distance.max()), "centre": centre.tobytes(), "rows": None, "vectors": None}
        node["parent_distance"] = 0.0 if parent < 0 else float(np.linalg.norm(centre - np.frombuffer(nodes[parent]["centre"])))
        nodes.append(node)
        if len(members) <= PAGE_ROWS:
            node |= {"rows": rows[members].tobytes(), "vectors": vectors[members].tobytes()}
            continue
        pivots = own[rng.choice(len(own), FANOUT, replace=False)]
        near = (np.square(pivots).sum(axis=1) - 2 * own @ pivots.T).argmin(axis=1)
        if np.bincount(near).max() == len(near):  # equal vectors can't be told apart by distance
            near = np.arange(len(near)) * FANOUT // len(near)
        todo += [(members[near == i], node["node"]) for i in np.unique(near)]
    return nodes


def _plant(key: tuple, table: pa.Table) -> pa.Table:
    tree, dims = (k.as_py() for k in key)
    rows, vectors = table.column("_row").to_numpy(), _matrix(table.column("vector"), dims)
    return pa.Table.from_pylist([n | {"tree": tree, "dims": dims} for n in build_tree(rows, vectors)], NODES)


def search_tree(nodes: list[dict], row: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, -row)`` of a tree for one query, whose own row takes no part."""
    length = float(np.linalg.norm(query.astype(np.float64))) * (1 + 1e-9)
    best: list[tuple[int, int]] = []
    heap = [(-math.inf, 0, 0.0)]  # negative upper bound, node, q·parent's centre
    while heap:
        bound, at, above = heapq.heappop(heap)
        node = nodes[at]
        if len(best) == k and -bound < best[0][0]:
            break
        if node["rows"] is not None:
            scores = node["vectors"] @ query
            good = np.flatnonzero(scores >= best[0][0]) if len(best) == k else np.arange(len(scores))
            for i in good:
                found = (int(scores[i]), -int(node["rows"][i]))
                if node["rows"][i] != row:
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            continue
        dot = float(node["centre"] @ query)
        least = best[0][0] if len(best) == k else -math.inf
        # Stored distances to this centre rule children out before their own centres are looked at.
        for child in node["children"]:
            reach = dot + length * nodes[child]["reach"] + 1e-6 * (1 + abs(dot))
            if reach < least:
                break
            own = float(nodes[child]["centre"] @ query)
            bound = own + length * nodes[child]["radius"] + 1e-6 * (1 + abs(own))
            if bound >= least:
                heapq.heappush(heap, (-bound, child, own))
    return best


def _load(table: pa.Table, dims: int) -> list[dict]:
    """Nodes by number, with arrays in place of bytes and children in order of their reach from the parent's centre."""
    nodes = sorted(table.to_pylist(), key=lambda n: n["node"])
    for n in nodes:
        n |= {"centre": np.frombuffer(n["centre"]), "children": [], "reach": n["parent_distance"] + n["radius"]}
        if n["rows"] is not None:
            vectors = np.frombuffer(n["vectors"], np.int64).reshape(-1, dims)
            # Products of small integers are exact in floating point, which is much faster.
            small = float(np.abs(vectors).max(initial=0)) < 2**20 and dims < 2**12
            n |= {"rows": np.frombuffer(n["rows"], np.int64), "vectors": vectors.astype(np.float64) if small else vectors}
        if n["parent"] >= 0:
            nodes[n["parent"]]["children"].append(n["node"])
    for n in nodes:
        n["children"].sort(key=lambda c: -nodes[c]["reach"])
    return nodes


def _search(k: int):
    def search(key: tuple, pages: pa.Table, queries: pa.Table) -> pa.Table:
        dims = key[1].as_py()
        found = []
        if pages.num_rows and queries.num_rows:
            nodes = _load(pages, dims)
            for row, query in zip(queries.column("_row").to_pylist(), _matrix(queries.column("vector"), dims), strict=True):
                found += [(row, -near, score) for score, near in search_tree(nodes, row, query, k)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({name: pa.array(c) for name, c in zip(("query_row", "near_row", "score"), columns, strict=True)})

    return search


def highest_products(items: DataFrame, queries: Column, k: int = K) -> DataFrame:
    """For each row of ``items`` where ``queries`` holds, the ``k`` other rows with the highest inner product.

    ``items`` has ``vec_id`` and ``embedding``; components are turned into
    whole numbers first. Returns ``query_id, rank, vec_id, score``; equal
    scores are ranked by vec_id (nulls last). Rows without a usable vector
    take no part, and vectors are only compared with those of equal length.

    Every block of 2,048 queries meets every tree of 4,096 vectors in a task
    of its own, which returns ``k`` rows per query.
    """
    spark = items.sparkSession
    chosen = items.select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
    path = fresh_dir(spark, "scaled-vectors")
    vectors = with_row_key(chosen, "vec_id").select("_row", "vec_id", "asks", scaled(F.col("embedding")).alias("vector"))
    vectors.where("vector is not null and size(vector) > 0").withColumn("dims", F.size("vector")).write.parquet(path)
    stored = spark.read.parquet(path)
    rows, asking = stored.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    trees, blocks = max(1, math.ceil(rows / TREE_ROWS)), max(1, math.ceil(asking / QUERY_BLOCK))

    index = fresh_dir(spark, "metric-trees")
    (
        stored.select("_row", "dims", "vector", F.pmod(F.xxhash64("_row"), F.lit(trees)).alias("tree"))
        .groupBy("tree", "dims")
        .applyInArrow(_plant, NODES_DDL)
        .write.parquet(index)
    )
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    pages = spark.read.parquet(index).withColumn("block", every(blocks))
    asked = (
        stored.where("asks")
        .select("_row", "dims", "vector", F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("block"))
        .withColumn("tree", every(trees))
    )
    meeting = ["tree", "dims", "block"]
    found = (
        pages.groupBy(*meeting).cogroup(asked.groupBy(*meeting)).applyInArrow(_search(k), "query_row bigint, near_row bigint, score bigint")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "near_row")
    ids = stored.select("_row", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(ids.select(F.col("_row").alias("query_row"), F.col("vec_id").alias("query_id")), "query_row")
        .join(ids.select(F.col("_row").alias("near_row"), "vec_id"), "near_row")
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return highest_products(read_table(spark, base, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
