"""Exact nearest neighbours by a block matrix join.

Queries are dealt into tiles, and every tile meets the candidates in blocks.
Vectors are rounded to 8-bit codes whose rounding error is known, so a product
of codes bounds the cosine from both sides. Only candidates whose upper bound
reaches the best lower bounds are recomputed in double precision, and a heap
per query merges the blocks.

The work is queries times candidates by definition. Each task holds one tile
of queries and one Arrow batch of candidates, and their products block by block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.embedding_duplicates import unit_rows, usable

TILE_QUERIES = 4096
BLOCK_CANDIDATES = 1024  # that meet a tile at once, which bounds the products held
_ROUNDING = 1e-5  # covers single-precision rounding of the code products


def _codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scale, and the length of what rounding took away."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes, scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


class _Tile:
    """The queries of one tile with the best candidates seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.codes, self.scale, self.lost = _codes(unit_rows(vectors))
        self.best: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.norm = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        codes, scale, lost = _codes(unit_rows(vectors))
        near = (self.codes.astype(np.float32) @ codes.astype(np.float32).T) * np.outer(self.scale, scale)
        error = self.lost[:, None] + (1 + self.lost[:, None]) * lost[None, :] + _ROUNDING
        same = self.ids[:, None] == ids[None, :]
        lower = np.where(same, -np.inf, near - error)
        floor = np.full(len(self.ids), -np.inf)
        if len(ids) >= self.k:
            floor = np.partition(lower, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
        held = np.array([best[0][0] if len(best) == self.k else -np.inf for best in self.best])
        query, candidate = np.nonzero((near + error >= np.maximum(floor, held)[:, None]) & ~same)
        norm = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for start in range(0, len(query), 1 << 16):
            q, c = query[start:start + (1 << 16)], candidate[start:start + (1 << 16)]
            score = np.einsum("ij,ij->i", self.vectors[q], vectors[c]) / (self.norm[q] * norm[c])
            for row, value, found in zip(q.tolist(), score.tolist(), ids[c].tolist(), strict=True):
                push = heapq.heappushpop if len(self.best[row]) == self.k else heapq.heappush
                push(self.best[row], (value, -found))

    def result(self) -> pa.RecordBatch:
        rows = [(q, -found, value) for q, best in zip(self.ids.tolist(), self.best, strict=True) for value, found in best]
        return pa.record_batch({name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells arrive one after the other, the queries of each before its candidates."""
        cell, waiting, tile = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in ("dim", "tile", "part", "side")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if start == end:
                    continue
                if tuple(keys[start, :3]) != cell:
                    if tile:
                        yield tile.result()
                    cell, waiting, tile = tuple(keys[start, :3]), [], None
                ids, vectors = batch.column("id")[start:end].to_numpy(), _matrix(batch.column("vector")[start:end])
                if keys[start, 3] == 0:
                    waiting.append((ids, vectors))
                elif waiting or tile:
                    if waiting:
                        tile = _Tile(np.concatenate([i for i, _ in waiting]), np.concatenate([v for _, v in waiting]), k)
                        waiting = []
                    for at in range(0, len(ids), BLOCK_CANDIDATES):
                        tile.meet(ids[at:at + BLOCK_CANDIDATES], vectors[at:at + BLOCK_CANDIDATES])
        if tile:
            yield tile.result()

    return search


def _numbers(count: int) -> Column:
    """One row for each number from 0 to `count` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` rows with the largest cosine to each query row.

    `vectors` has vec_id and embedding; `is_query` picks the queries, and every
    row but those with the query's own vec_id is a candidate. Equal cosines
    rank by the smaller vec_id. A query with fewer than `k` candidates gets all
    of them. Vectors that are null, empty or zero, or hold a null or non-finite
    component, take no part, and only vectors of one length are compared.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.size("embedding").cast("long").alias("dim"),
        F.coalesce(is_query, F.lit(False)).alias("asked"))
    tiles = max(1, -(-rows.where("asked").count() // TILE_QUERIES))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    spread = F.pmod(F.xxhash64("id"), F.lit(tiles))
    queries = rows.where("asked").select(
        "id", "vector", "dim", spread.alias("tile"), _numbers(parts).alias("part"),
        F.lit(0).cast("long").alias("side"))
    candidates = rows.select(
        "id", "vector", "dim", _numbers(tiles).alias("tile"),
        F.pmod(F.xxhash64("id", F.lit(7)), F.lit(parts)).alias("part"), F.lit(1).cast("long").alias("side"))
    cells = queries.union(candidates).repartition("dim", "tile", "part").sortWithinPartitions("dim", "tile", "part", "side", "id")
    found = cells.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
