"""Re-ranking each request's top results with a supplied model.

The model is any picklable callable from three lists (query texts, titles,
contents) to one relevance score per pair, such as a client for a hosted
semantic re-ranker or a local cross-encoder. It is called on the executors in
`mapInArrow`, on requests of at most `batch_size` pairs, each retried with
exponential backoff; a wrong number of scores fails the job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.config import RETRY_ATTEMPTS, RETRY_FIRST_DELAY, RETRY_JITTER, VECTOR_DIM
from docweave.functions.text import strip_ws
from docweave.functions.requests import ask
from docweave.operators.embedding import HashingEmbedder

RERANK_DEPTH = 50
RERANK_BATCH = 100


class HashingReranker:
    """A deterministic local re-ranker: cosine of the hashing embeddings of the
    query and of the chunk's title and content. A lexical stand-in where no
    semantic model is available."""

    def __init__(self, dim: int = VECTOR_DIM):
        self.embedder = HashingEmbedder(dim)

    def __call__(self, queries, titles, contents):
        q = self.embedder(list(queries)).astype(np.float64)
        d = self.embedder([f"{t or ''}\n{c or ''}" for t, c in zip(titles, contents)]).astype(np.float64)
        return (q * d).sum(axis=1)


def score_pairs(pairs: DataFrame, reranker, batch_size: int = RERANK_BATCH, attempts: int = RETRY_ATTEMPTS,
                first_delay: float = RETRY_FIRST_DELAY, jitter: float = RETRY_JITTER) -> DataFrame:
    """Add `rerank_score` to rows holding query_text, search_result_title and content; null where `asked` is false."""
    schema = T.StructType(pairs.schema.fields + [T.StructField("rerank_score", T.DoubleType())])

    def run(batches):
        for batch in batches:
            asked = batch.column("asked")
            aside = batch.filter(pc.invert(asked))
            if aside.num_rows:
                yield pa.RecordBatch.from_arrays(list(aside.columns) + [pa.nulls(aside.num_rows, pa.float64())],
                                                 schema=aside.schema.append(pa.field("rerank_score", pa.float64())))
            batch = batch.filter(asked)
            for start in range(0, batch.num_rows, batch_size):
                part = batch.slice(start, batch_size)
                q = part.column("query_text").to_pylist()
                t = part.column("search_result_title").to_pylist()
                c = part.column("content").to_pylist()
                scores = ask(lambda: reranker(q, t, c), attempts, first_delay, jitter).value
                scores = np.asarray(scores, dtype=np.float64)
                if scores.shape != (part.num_rows,):
                    raise ValueError(f"re-ranker returned {scores.shape} scores for {part.num_rows} pairs")
                yield pa.RecordBatch.from_arrays(list(part.columns) + [pa.array(scores, pa.float64())],
                                                 schema=part.schema.append(pa.field("rerank_score", pa.float64())))

    return pairs.mapInArrow(run, schema)


def rerank_topk(results: DataFrame, chunks: DataFrame, requests: DataFrame, reranker,
                depth: int = RERANK_DEPTH, batch_size: int = RERANK_BATCH) -> DataFrame:
    """Re-order each request's first `depth` results by the re-ranker's score.

    `results` holds (request_id, rank, id, ...). Results beyond `depth` follow
    in their order, and requests with blank query text keep theirs; both have a
    null score. Output: request_id, rank, id,
    score (the re-ranker's) and first_rank (the rank before re-ranking).
    """
    top = results.select("request_id", F.col("rank").alias("first_rank"), "id")
    texts = requests.select("request_id", "query_text")
    docs = chunks.select("id", "search_result_title", "content")
    pairs = top.join(texts, "request_id").join(docs, "id")
    has_text = F.length(strip_ws(F.coalesce(F.col("query_text"), F.lit("")))) > 0
    scored = score_pairs(pairs.withColumn("asked", has_text & (F.col("first_rank") <= depth)), reranker, batch_size)
    order = Window.partitionBy("request_id").orderBy(
        F.col("rerank_score").desc_nulls_last(), F.col("first_rank"), F.col("id")
    )
    return scored.select(
        F.col("request_id").cast("long"), F.row_number().over(order).cast("int").alias("rank"), "id",
        F.col("rerank_score").alias("score"), F.col("first_rank").cast("int"),
    )
