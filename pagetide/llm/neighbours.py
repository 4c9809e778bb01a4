"""Nearest neighbours by largest inner product, with vantage-point trees.

Inner products become distances once every vector gets one more coordinate that
brings all of them to the same length.  The vectors are dealt into shards; each
shard is a tree whose nodes split their vectors by distance from a vantage
point.  A query skips a side of a node if the triangle inequality shows that it
holds nothing nearer than what it has already; ``reach`` scales the distance
that a side must lie within, so 1 is exact and less is faster.

Queries arrive in blocks at every shard, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.session import table_path

NEAREST = 20
REACH = 0.3  # of the exact search radius
SHARD = 16_384  # vectors per tree
LEAF = 256  # vectors compared at once
BLOCK = 16_384  # queries that visit a tree together


class VantageTree:
    """A shard's vectors, split at the median distance from one of them until ``LEAF`` or fewer remain."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lift: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.points = np.column_stack([self.vectors, lift[order]])
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= LEAF:
            return rows
        centre = self.points[rows[len(rows) // 2]]
        away = np.sqrt(np.maximum(((self.points[rows] - centre) ** 2).sum(axis=1), 0))
        radius = np.median(away)
        inner = away <= radius
        if inner.all():  # equal vectors
            inner = np.arange(len(rows)) < len(rows) // 2
        return centre, away[inner].max(), away[~inner].min(), self._split(rows[inner]), self._split(rows[~inner])

    def search(self, ids: np.ndarray, queries: np.ndarray, top: float, count: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each query's best ids and inner products, best first, without itself; missing ones have id -1."""
        found = np.full((len(ids), count), -1, np.int64)
        score = np.full((len(ids), count), -np.inf)
        squares = (queries ** 2).sum(axis=1)
        lifted = np.column_stack([queries, np.zeros(len(queries))])

        def visit(node: tuple | np.ndarray, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                products = queries[who] @ self.vectors[node].T
                products[self.ids[node] == ids[who, None]] = -np.inf
                every = np.concatenate([score[who], products], axis=1)
                names = np.concatenate([found[who], np.where(np.isneginf(products), -1, self.ids[node])], axis=1)
                best = np.lexsort((names, -every))[:, :count]
                found[who], score[who] = np.take_along_axis(names, best, 1), np.take_along_axis(every, best, 1)
                return
            centre, inner_edge, outer_edge, inner, outer = node
            away = np.sqrt(np.maximum(((lifted[who] - centre) ** 2).sum(axis=1), 0))
            inside = away <= (inner_edge + outer_edge) / 2
            visit(inner, who[inside])
            visit(outer, who[~inside])
            # the distance at which an inner product equals the worst one kept
            radius = reach * np.sqrt(np.maximum(squares[who] + top - 2 * score[who, -1], 0)) + 1e-9
            visit(outer, who[inside & (outer_edge - away <= radius)])
            visit(inner, who[~inside & (away - inner_edge <= radius)])

        visit(self.root, np.arange(len(ids)))
        return found, score


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEAREST, reach: float = REACH,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, the neighbour's identifier and score, for each query's ``count`` nearest vectors.

    ``queries`` has the columns of ``vectors``.  Scores are inner products in
    double precision; ties go to the smaller identifier.  A query never finds
    its own identifier.  Null, zero or non-finite vectors and null identifiers
    take no part; other columns are ignored; with fewer than ``count`` others a
    query finds them all.  All vectors must have one length.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")]
    base = usable(vectors, vector_col).select(*columns).filter("id is not null").dropDuplicates(["id"])
    asked = usable(queries, vector_col).select(*columns).filter("id is not null").dropDuplicates(["id"])
    squares = F.aggregate("v", F.lit(0.0), lambda t, x: t + x * x)
    size, top = base.agg(F.count("*"), F.max(squares)).first()
    shards, top = -(-size // SHARD) or 1, top or 0.0
    blocks = -(-asked.count() // BLOCK) or 1

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def search(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in rows if len(b)]
        ids = np.concatenate([b.column("id").to_numpy() for b in rows])
        values = np.concatenate([matrix(b.column("v")) for b in rows])
        asks = np.concatenate([b.column("asks").to_numpy(zero_copy_only=False) for b in rows]).astype(bool)
        if asks.all() or not asks.any():
            return
        own = values[~asks]
        tree = VantageTree(ids[~asks], own, np.sqrt(np.maximum(top - (own ** 2).sum(axis=1), 0)))
        found, score = tree.search(ids[asks], values[asks], top, count, reach)
        there = found >= 0 if ids.min() >= 0 else np.isfinite(score)
        yield pa.RecordBatch.from_pydict({
            "query_id": np.repeat(ids[asks], count)[there.ravel()], "id": found[there], "score": score[there],
        })

    # every block of queries meets every shard
    held = base.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "id", "v", F.lit(False).alias("asks"))
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = asked.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "v", F.lit(True).alias("asks"))
    sent = sent.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("id", T.LongType()),
                           T.StructField("score", T.DoubleType())])
    best = held.unionByName(sent).groupBy("shard", "block").applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def twentieth_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose identifier is divisible by 20."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
