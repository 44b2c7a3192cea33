"""Exact top-k search by tiled matrix products.

Queries and vectors are cut into blocks of bounded size.  Each pair of blocks
is one cell of a grid: its task multiplies tile by tile and keeps the best k of
every query.  The short lists of all cells are merged per query, first within
each task and then across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from podium.session import checkpoint_root
from podium.sources.tables import read_table

K = 5
SCALE = 256
QUERY_BLOCK = 8192
VECTOR_BLOCK = 8192
_TILE = 2048
_EXACT = float(1 << 53)


def quantised(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the integer vector floor(scale * x), without unusable rows.

    Rows with a null id, a null vector, or a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    floors = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("vec_id"), floors.alias("v"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = table.column("v").combine_chunks()
    flat = (column.flatten() if isinstance(column, pa.Array) else pa.array([], pa.int64())).to_numpy(zero_copy_only=False)
    ids = table.column("vec_id").to_numpy()
    return table.column("row").to_numpy(), ids, flat.reshape(len(ids), -1)


def _best(k: int):
    """A function that finds the k best vectors of one block for each query of another."""
    def products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
        widest = float(np.abs(queries).max(initial=0)) * float(np.abs(tile).max(initial=0)) * queries.shape[1]
        if widest < _EXACT:
            return (queries.astype(np.float64) @ tile.astype(np.float64).T).astype(np.int64)
        return queries @ tile.T

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        q_rows, q_ids, queries = _matrix(left)
        rows, ids, vectors = _matrix(right)
        order = np.argsort(ids, kind="stable")
        rows, ids, vectors = rows[order], ids[order], vectors[order]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q_rows)
        for a in range(0, len(q_rows), _TILE):
            block = slice(a, a + _TILE)
            for b in range(0, len(rows), _TILE):
                tile = slice(b, b + _TILE)
                score = products(queries[block], vectors[tile])
                own = q_rows[block][:, None] == rows[tile][None, :]
                # Only the k best can matter, and one more as the row itself may be among them.
                keep = min(k + 1, score.shape[1])
                least = np.partition(score, -keep, axis=1)[:, -keep]
                for i, one in enumerate(score):
                    at = np.flatnonzero((one >= least[i]) & ~own[i])
                    scores, found = (np.concatenate(x) for x in zip(best[a + i], (one[at], ids[tile][at])))
                    first = np.argsort(-scores, kind="stable")[:k]  # ids ascend, so ties keep the smaller
                    best[a + i] = scores[first], found[first]
        which = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        joined = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best)] or [np.zeros(0, np.int64)] * 2
        return pa.table({"query_row": q_rows[which], "query_id": q_ids[which], "vec_id": joined[1], "score": joined[0]})
    return cell


def nearest(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    ``vectors`` has vec_id and v (integers); ``is_query`` is a condition on
    vec_id.  Ties go to the smaller vec_id.  A row is compared with every row but
    itself, also with rows that repeat its id; rows of another length do not
    match.  Returns query_id, rank (from 1), vec_id and score.
    """
    checkpoint_root(vectors.sparkSession)
    stored = vectors.withColumn("dim", F.size("v")).checkpoint().withColumn("row", F.monotonically_increasing_id())
    total, asked = stored.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    down, across = -(-asked // QUERY_BLOCK) or 1, -(-total // VECTOR_BLOCK) or 1
    place = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = stored.where(is_query).withColumn("down", place(down)).withColumn("across", every(across))
    right = stored.withColumn("across", place(across)).withColumn("down", every(down))
    cells = left.groupBy("dim", "down", "across").cogroup(right.groupBy("dim", "down", "across")).applyInArrow(
        _best(k), "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), "vec_id")
    return (cells.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every embedding whose id is divisible by 50."""
    vectors = quantised(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
