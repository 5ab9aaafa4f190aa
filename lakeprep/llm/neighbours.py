"""Nearest neighbours by inner product, with quantised products and exact results.

Queries and candidates are cut into groups, and a task takes one group of each: a cell of the matrix
of all products. It goes over candidates in tiles of 8-bit integers. Their products, with a bound on
what rounding can have changed, show which candidates may be among the nearest; only these are computed
again from the original vectors in double precision and go into each query's heap. The cells' heaps
are merged by rank. No neighbour is lost: the bound holds for every pair.

Vectors that are null, of no length, of another length than most, or that hold a null or a value that is not finite take no
part. Ties go to the smaller id. Rows with a query's id are never its neighbours; other rows with its vector may be.

A query whose row is repeated is searched for once. An id with several vectors has ranks from 1 for each of them.
Candidates whose rows are repeated take a rank for each row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the queries' and of the candidates' vectors in a cell, at most.
_QUERIES, _CANDIDATES = 4 << 20, 64 << 20
_TILE = 4096


def _matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows, -1) if rows else np.empty((0, 0), flat.dtype)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each row, and the length of what rounding took from each."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit rows: up to 1,024 of them add up without rounding in single precision."""
    total = np.zeros((len(queries), len(tile)))
    for d in range(0, tile.shape[1], 1024):
        total += queries[:, d : d + 1024].astype(np.float32) @ tile[:, d : d + 1024].astype(np.float32).T
    return total


def nearest_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query the ``k`` largest (product, negated id), best first."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    small_q, scale_q, lost_q = quantised(queries)
    length_q = np.linalg.norm(queries, axis=1)
    least = np.full(len(queries), -np.inf)
    for start in range(0, len(ids), _TILE):
        tile, names = rows[start : start + _TILE], ids[start : start + _TILE]
        small, scale, lost = quantised(tile)
        kept = np.linalg.norm(small * scale[:, None], axis=1)
        for first in range(0, len(queries), 512):
            part = slice(first, first + 512)
            about = _products(small_q[part], small) * scale_q[part, None] * scale
            slack = (length_q[part, None] * lost + lost_q[part, None] * kept) * (1 + 1e-9) + 1e-12
            if len(names) > k:
                floor = about - slack
                floor[query_ids[part, None] == names] = -np.inf
                sure = np.partition(floor, -k, axis=1)[:, -k]
                least[part] = np.maximum(least[part], sure)
            query, row = np.nonzero(about + slack >= least[part, None])
            ends = np.searchsorted(query, np.arange(len(about) + 1))
            for i in np.flatnonzero(np.diff(ends)).tolist():
                near = row[ends[i] : ends[i + 1]]
                near = near[names[near] != query_ids[first + i]]
                exact = (tile[near] * queries[first + i]).sum(axis=1)
                best[first + i] = heapq.nlargest(k, [*best[first + i], *zip(exact.tolist(), (-names[near]).tolist(), strict=True)])
                if len(best[first + i]) == k:
                    least[first + i] = max(least[first + i], best[first + i][-1][0])
    return best


def _cell(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, float]] = []
        if len(queries) and len(rows):
            names = queries["id"].to_numpy()
            best = nearest_in_cell(names, _matrix(queries["vector"], len(queries)), rows["id"].to_numpy(), _matrix(rows["vector"], len(rows)), k)
            found = [(name, form, -row, score) for name, form, own in zip(names.tolist(), queries["form"].to_pylist(), best, strict=True) for score, row in own]
        columns = zip(*found, strict=True) if found else ([], [], [], [])
        kinds = {"query_id": pa.int64(), "form": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({n: pa.array(c, t) for (n, t), c in zip(kinds.items(), columns, strict=True)})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product with each row where ``is_query`` holds.

    Work grows with queries times rows. The slices of rows that a query meets are as few as a task's
    memory allows, or as keep the cluster busy.
    """
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    ordinary = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ordinary & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("dims")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"))
    most = sizes.orderBy(F.desc("rows"), "dims").first()
    spark = vectors.sparkSession
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("vector") == most["dims"])
    size = 8 * most["dims"]
    down = max(1, -(-most["queries"] * size // _QUERIES))
    across = max(-(-most["rows"] * size // _CANDIDATES), -(-2 * spark.sparkContext.defaultParallelism // down))
    spot = F.xxhash64("id", "vector")
    asked = usable.filter("asks").select("id", "vector").distinct()
    queries = asked.select("id", "vector", F.xxhash64("vector").alias("form"), F.pmod(spot, F.lit(down)).alias("y"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("x"))
    rows = usable.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("y"), F.pmod(F.shiftright(spot, 20), F.lit(across)).alias("x"))
    cells = [side.withColumn("cell", F.col("y") * across + F.col("x")).drop("x", "y").groupBy("cell") for side in (queries, rows)]
    found = cells[0].cogroup(cells[1]).applyInArrow(_cell(k), "query_id long, form long, vec_id long, score double")
    order = Window.partitionBy("query_id", "form").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
