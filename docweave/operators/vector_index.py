"""An inverted-file vector index: k-means partitions of chunk vectors, and
approximate search that probes the partitions nearest to each query.

K-means runs as Spark jobs: each iteration assigns every vector to its nearest
centroid in `mapInArrow` and returns one sum and count per partition and batch,
from which the centroids follow, so vectors stay where they are. Only centroids
reach the driver and are broadcast, MAX_CENTROID_BYTES at most by default.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.search import requests_of, top_k, vector_candidates
from docweave.config import VECTOR_DIM
from docweave.session import checkpoint_root

N_PARTITIONS = 64
MAX_ITERATIONS = 20
MIN_PROBE = 4
CANDIDATE_FACTOR = 8

# Calibration: how many of the index's own vectors are searched for, how many
# neighbours each, and the share of these that probing has to reach.
CALIBRATION_QUERIES = 128
CALIBRATION_K = 10
CALIBRATION_RECALL = 0.95

MAX_CENTROID_BYTES = 128 << 20
BLOCK_PRODUCTS = 1 << 21  # distances held at once

SUM_SCHEMA = "partition int, total array<double>, n long, mark long"
KEEP_SCHEMA = "id string, partition int, distance double, embedding array<float>"


def _nearest(vectors: np.ndarray, centroids: np.ndarray):
    """Index of the nearest centroid (ties to the lower index) and the distance.

    One matrix product per block of vectors compares all centroids; where
    several are as near as its rounding can tell, their distances are computed
    one by one.
    """
    parts = np.zeros(len(vectors), dtype=np.int64)
    squares = np.einsum("ij,ij->i", centroids, centroids)
    block = max(1, BLOCK_PRODUCTS // max(1, len(centroids)))
    for start in range(0, len(vectors), block):
        x = vectors[start:start + block]
        d = squares - 2 * (x @ centroids.T)
        rounding = 1e-12 * (np.einsum("ij,ij->i", x, x) + squares.max(initial=0))
        close = d <= (d.min(axis=1) + rounding)[:, None]
        parts[start:start + block] = close.argmax(axis=1)
        for row in np.flatnonzero(close.sum(axis=1) > 1):
            among = np.flatnonzero(close[row])
            parts[start + row] = among[np.argmin(np.linalg.norm(x[row] - centroids[among], axis=1))]
    return parts, np.linalg.norm(vectors - centroids[parts], axis=1) if len(vectors) else np.zeros(0)


def _unpack(batch) -> np.ndarray:
    """Vectors of a batch, which all have the same length, as rows of doubles."""
    return batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def _partition_sums(vecs: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per batch and partition: sum and number of the vectors nearest to its
    centroid, and a mark that changes when another vector joins or leaves."""
    bc = vecs.sparkSession.sparkContext.broadcast(centroids)

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _unpack(batch)
            nearest, _ = _nearest(x, bc.value)
            ids = pd.util.hash_array(np.array(batch.column("id").to_pylist(), dtype=object), categorize=False)
            found = np.unique(nearest)
            members = [nearest == p for p in found]
            marks = np.array([np.bitwise_xor.reduce(ids[m]) for m in members], np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array(found.astype(np.int32)), pa.array([x[m].sum(axis=0) for m in members], pa.list_(pa.float64())),
                pa.array([int(m.sum()) for m in members], pa.int64()), pa.array(marks.view(np.int64)),
            ], names=["partition", "total", "n", "mark"])

    return vecs.mapInArrow(run, SUM_SCHEMA)


def _assign(vecs: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Nearest centroid of every vector and the distance, beside the vector."""
    bc = vecs.sparkSession.sparkContext.broadcast(centroids)

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            p, d = _nearest(_unpack(batch), bc.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(p.astype(np.int32)), pa.array(d, pa.float64()), batch.column("embedding")],
                names=["id", "partition", "distance", "embedding"],
            )

    return vecs.mapInArrow(run, KEEP_SCHEMA)


def kmeans_partitions(chunks: DataFrame, n_partitions: int = N_PARTITIONS, max_iterations: int = MAX_ITERATIONS,
                      dim: int = VECTOR_DIM, keep_embedding: bool = False) -> tuple[DataFrame, np.ndarray]:
    """Partition the finite chunk vectors of length `dim` (others have no
    distance to the centroids and are left out; `audit_vectors` lists them).

    Start: the vectors of the `n_partitions` smallest ids, in that order.
    Each round assigns vectors to the nearest centroid (Euclidean) and moves
    each centroid to its members' mean (an empty partition keeps its centroid);
    rounds stop when no partition's members change. Returns (id, partition, distance), plus the vector
    with `keep_embedding`, and the centroids.
    """
    checkpoint_root(chunks.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("embedding").isNotNull() & (F.size("embedding") == dim) & finite
    vecs = chunks.filter(usable).select("id", "embedding").checkpoint(eager=True)
    seeds = vecs.orderBy("id").limit(n_partitions).collect()
    if not seeds:
        return vecs.sparkSession.createDataFrame([], "id string, partition int, distance double"), np.zeros((0, 0))
    centroids = np.stack([np.asarray(r["embedding"], dtype=np.float64) for r in seeds])
    previous = None
    for _ in range(max_iterations):
        stats = _partition_sums(vecs, centroids).groupBy("partition").agg(
            Summarizer.sum(array_to_vector(F.col("total"))).alias("total"), F.sum("n").alias("n"), F.bit_xor("mark").alias("mark"),
        ).collect()
        members = {r["partition"]: (r["n"], r["mark"]) for r in stats}
        if members == previous:
            break
        previous = members
        updated = centroids.copy()
        for r in stats:
            updated[r["partition"]] = r["total"].toArray() / r["n"]
        centroids = updated
    final = _assign(vecs, centroids)
    return (final if keep_embedding else final.select("id", "partition", "distance")), centroids


@dataclass
class VectorIndex:
    """Chunk vectors grouped by k-means partition, with the centroids, the
    partition sizes, and the number of partitions that a query has to visit for
    CALIBRATION_RECALL. Built once, then probed by queries."""

    vectors: DataFrame  # id, embedding, partition
    centroids: np.ndarray
    sizes: np.ndarray
    n_probe: int = MIN_PROBE


def probes_needed(vectors: DataFrame, centroids: np.ndarray) -> int:
    """Partitions to visit so that searches reach CALIBRATION_RECALL on this index.

    A bounded sample of the index's own vectors is searched for exactly, each
    without itself, in one pass over the index. How far down a query's list of
    partitions its true neighbours lie gives the number. Clustered vectors need
    few partitions, evenly spread ones many.
    """
    order = F.xxhash64("id")
    sample = vectors.select("id", "embedding", order.alias("_order")).orderBy("_order", "id").limit(CALIBRATION_QUERIES).collect()
    if not sample:
        return MIN_PROBE
    queries = np.array([r["embedding"] for r in sample], dtype=np.float64)
    bc = vectors.sparkSession.sparkContext.broadcast(([r["id"] for r in sample], queries / np.maximum(np.linalg.norm(queries, axis=1), 1e-300)[:, None]))

    def run(batches):
        ids, unit = bc.value
        place = {name: n for n, name in enumerate(ids)}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _unpack(batch)
            score = unit @ (x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]).T
            for n, name in enumerate(batch.column("id").to_pylist()):
                if name in place:
                    score[place[name], n] = -2
            best = np.argsort(-score, axis=1)[:, :CALIBRATION_K]
            query = np.repeat(np.arange(len(ids)), best.shape[1])
            yield pa.record_batch({
                "query": query, "score": score[query, best.ravel()], "partition": pa.array(batch.column("partition").to_numpy()[best.ravel()], pa.int32())})

    found = vectors.select("id", "embedding", "partition").mapInArrow(run, "query long, score double, partition int").where("score > -2")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "partition"))
    nearest = found.withColumn("rank", rank).where(F.col("rank") <= CALIBRATION_K).select("query", "partition").collect()
    if not nearest:
        return MIN_PROBE
    away = np.stack([np.linalg.norm(centroids - q, axis=1) for q in queries])
    visited = np.argsort(np.argsort(away, axis=1, kind="stable"), axis=1)
    depth = np.sort([visited[r["query"], r["partition"]] for r in nearest])
    return max(MIN_PROBE, int(depth[math.ceil(CALIBRATION_RECALL * len(depth)) - 1]) + 1)


def partitions_for(vectors: int, dim: int) -> int:
    """Partitions that keep both probing and scanning near the square root of
    the index, as far as the centroids fit MAX_CENTROID_BYTES."""
    return max(1, min(max(N_PARTITIONS, math.isqrt(vectors)), MAX_CENTROID_BYTES // (8 * dim)))


def build_vector_index(chunks: DataFrame, path: str | None = None, n_partitions: int | None = None,
                       max_iterations: int = MAX_ITERATIONS, dim: int = VECTOR_DIM) -> VectorIndex:
    """Partition the chunk vectors with k-means and, with `path`, store them
    partitioned by k-means partition, so a query reads only the partitions it
    probes (dynamic partition pruning on the probe join). The number of
    partitions grows with the index unless `n_partitions` is given."""
    n_partitions = n_partitions or partitions_for(chunks.filter(F.col("embedding").isNotNull()).count(), dim)
    assignments, centroids = kmeans_partitions(chunks, n_partitions, max_iterations, dim, keep_embedding=True)
    vectors = assignments.select("id", "embedding", "partition")
    if path and centroids.size:
        vectors.hint("rebalance", "partition").write.partitionBy("partition").parquet(path)
        vectors = chunks.sparkSession.read.parquet(path)
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for r in vectors.groupBy("partition").count().collect():
        sizes[r["partition"]] = r["count"]
    return VectorIndex(vectors, centroids, sizes, probes_needed(vectors, centroids))


def ann_topk(chunks: DataFrame, requests: DataFrame, n_probe: int | None = None,
             candidate_factor: int = CANDIDATE_FACTOR, chunk_block: int = 8192, mode: str | None = "vector",
             index: VectorIndex | None = None) -> DataFrame:
    """Approximate k nearest chunks per vector request.

    Each query visits its nearest partitions in order until they hold at least
    `candidate_factor * k` vectors, and at least `n_probe` partitions, by default
    as many as the index was calibrated to. Only probed partitions are read; candidates are scored exactly by cosine inside each (partition,
    sub-block) group, so a very large partition still splits into groups of
    about `chunk_block` chunks. Without a prebuilt `index`, one is built in
    memory for this query.
    """
    req = requests_of(requests, mode).filter(F.col("query_vector").isNotNull() & (F.col("k") > 0))
    index = index or build_vector_index(chunks)
    n_probe = n_probe or index.n_probe
    spark = chunks.sparkSession
    if index.centroids.size == 0:
        return spark.createDataFrame([], "request_id long, rank int, id string, score double")
    subs = max(1, -(-int(index.sizes.max()) // chunk_block))
    bc = spark.sparkContext.broadcast((index.centroids, index.sizes))

    def probes(frames):
        c, size = bc.value
        for pdf in frames:
            if pdf.empty:
                continue
            out_ids, out_parts = [], []
            for rid, vec, k in zip(pdf["request_id"], pdf["query_vector"], pdf["k"]):
                q = np.asarray(vec, dtype=np.float64)
                if q.shape[0] != c.shape[1]:
                    continue
                order = np.argsort(np.linalg.norm(c - q[None, :], axis=1), kind="stable")
                covered = np.cumsum(size[order])
                enough = int(np.searchsorted(covered, candidate_factor * int(k))) + 1
                take = order[:min(len(order), max(n_probe, enough))]
                out_ids += [rid] * len(take)
                out_parts += [int(p) for p in take]
            yield pd.DataFrame({"request_id": pd.Series(out_ids, dtype="int64"),
                                "partition": pd.Series(out_parts, dtype="int32")})

    probed = req.select("request_id", "query_vector", "k").mapInPandas(probes, "request_id long, partition int")
    q_keyed = req.join(probed, "request_id").withColumn("sub", F.explode(F.sequence(F.lit(0), F.lit(subs - 1))))
    wanted = probed.select("partition").distinct()
    c_keyed = index.vectors.join(wanted, "partition", "left_semi").withColumn(
        "sub", F.pmod(F.xxhash64("id"), F.lit(subs)).cast("int")
    )
    candidates = vector_candidates(c_keyed, q_keyed, keys=["partition", "sub"])
    return top_k(candidates.groupBy("request_id", "id").agg(F.max("score").alias("score")), req)


def recall_at_k(exact: DataFrame, approx: DataFrame) -> DataFrame:
    """Per request answered exactly: exact row count, how many of those ids the
    approximate answer has, and the ratio."""
    e = exact.select("request_id", "id")
    found = e.join(approx.select("request_id", "id"), ["request_id", "id"], "left_semi").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("found")
    )
    totals = e.groupBy("request_id").agg(F.count(F.lit(1)).alias("exact"))
    out = totals.join(found, "request_id", "left").fillna(0, ["found"])
    return out.select(
        F.col("request_id").cast("long"), F.col("exact").cast("int"), F.col("found").cast("int"),
        (F.col("found") / F.col("exact")).cast("double").alias("recall"),
    )
