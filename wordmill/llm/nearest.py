"""Approximate nearest neighbours by collision counting.

Vectors are projected onto random directions, and each direction has its own
sorted array. A query looks at a window around its own projection in every
array. A vector that lies within a radius of the query falls into most of these
windows, one far away into fewer, so vectors are verified exactly once they
collide in enough arrays. The radius grows in steps, which widens the windows of
the same arrays (virtual rehashing), until the neighbours found are nearer than
the radius.

Vectors are dealt into shards of bounded size and queries into blocks; a task
indexes one shard and answers one block, and each query's best over all shards
are merged.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 64
#: Half a window's width, in radii.
WINDOW = 0.8
FIRST_RADIUS = 0.1
GROWTH = 1.4
#: Standard deviations by which a vector at the radius may miss its expected number of collisions.
SLACK = 2.0
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 5_000


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, unit: np.ndarray):
        self.unit = unit
        self.directions = np.random.default_rng(7).standard_normal((unit.shape[1], DIRECTIONS))
        places = (unit @ self.directions).T
        self.order = np.argsort(places, axis=1, kind="stable")
        self.places = np.take_along_axis(places, self.order, axis=1)
        chance = erf(WINDOW / sqrt(2))
        self.threshold = DIRECTIONS * chance - SLACK * sqrt(DIRECTIONS * chance * (1 - chance))

    def near(self, query: np.ndarray, k: int) -> np.ndarray:
        """The rows that were verified when the k-th nearest of them lay within the radius, or all rows."""
        centre = query @ self.directions
        low = high = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centre, strict=True)])
        hits = np.zeros(len(self.unit), np.int64)
        radius = FIRST_RADIUS
        while radius <= 2:
            reach = WINDOW * radius
            wider_low = [np.searchsorted(p, c - reach) for p, c in zip(self.places, centre, strict=True)]
            wider_high = [np.searchsorted(p, c + reach, "right") for p, c in zip(self.places, centre, strict=True)]
            new = [o[a:b] for o, a, b in zip(self.order, wider_low, low, strict=True)]
            new += [o[a:b] for o, a, b in zip(self.order, high, wider_high, strict=True)]
            hits += np.bincount(np.concatenate(new), minlength=len(hits))
            low, high = wider_low, wider_high
            rows = np.flatnonzero(hits >= self.threshold)
            if len(rows) >= k:
                distance = np.sqrt(np.maximum(0, 2 - 2 * (self.unit[rows] @ query)))
                if np.partition(distance, k - 1)[k - 1] <= radius:
                    return rows
            radius *= GROWTH
        return np.arange(len(self.unit))


_SCHEMA = "query_id {id}, vec_id {id}, score double"


def _answer(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            ids, query_ids = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            raw = [np.array(t.column("embedding").combine_chunks().flatten(), float).reshape(len(t), -1) for t in (vectors, queries)]
            norms = [np.sqrt((x * x).sum(axis=1)) for x in raw]
            index = CollisionIndex(raw[0] / norms[0][:, None])
            for query_id, query, norm in zip(query_ids, raw[1], norms[1], strict=True):
                rows = index.near(query / norm, k + int((ids == query_id).sum()))
                rows = rows[ids[rows] != query_id]
                score = (raw[0][rows] * query).sum(axis=1) / (norms[0][rows] * norm)
                best = np.lexsort((ids[rows], -score))[:k]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[rows][best].tolist()
                out["score"] += score[best].tolist()
        kind = vectors.schema.field("vec_id").type
        return pa.table({"query_id": pa.array(out["query_id"], kind), "vec_id": pa.array(out["vec_id"], kind), "score": pa.array(out["score"], pa.float64())})

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by cosine of every vector for which ``is_query`` holds.

    ``vectors`` has an integer ``vec_id`` and an array ``embedding``. Returns
    query_id, rank (from 1), vec_id and score (the cosine in double precision),
    nearest first, ties to the smaller ``vec_id``; all candidates if there are
    fewer. A query is never its own neighbour, nor is a row that repeats its id.
    Vectors that are null, empty or zero, or hold a null, NaN or infinite
    component, and rows without an id take no part. Only vectors of equal length
    are compared.
    """
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", values.alias("embedding"), is_query.alias("_asks")).where("vec_id IS NOT NULL AND size(embedding) > 0")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(sound & F.exists("embedding", lambda x: x != 0)).withColumn("_length", F.size("embedding"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("_asks")).first()
    shards, blocks = n // SHARD_VECTORS + 1, asked // BLOCK_QUERIES + 1
    part = lambda parts: F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    data = rows.select("vec_id", "embedding", "_length", part(shards).alias("_shard"), every(blocks).alias("_block"))
    queries = rows.where("_asks").select("vec_id", "embedding", "_length", every(shards).alias("_shard"), part(blocks).alias("_block")).dropDuplicates(["vec_id", "_shard"])
    keys = ["_length", "_shard", "_block"]
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_answer(k), _SCHEMA.format(id=kind))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
