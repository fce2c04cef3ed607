"""Corpus reports: languages, link counts, company coverage, length quantiles
and run counts. Each is one pass of narrow expressions and one partial
aggregation, so hot groups (a company with a tenth of the rows) are combined
inside each task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.config import EMBED_BATCH, UPLOAD_BATCH
from docweave.functions.text import null_invalid, strip_ws

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def language_group(lang) -> "F.Column":
    """fr, FR and fr-FR as one group: stripped, lower-cased, cut before the
    first hyphen or underscore; null when the value is invalid."""
    valid = null_invalid(lang)
    return F.regexp_extract(F.lower(strip_ws(valid)), r"^[^-_]*", 0)


def language_summary(doc_stats: DataFrame) -> DataFrame:
    """Per language: documents, chunks and tokens. Input: one row per document
    with page_language and the chunker's per-document stats in `s`."""
    return doc_stats.groupBy(language_group(F.col("page_language")).alias("language")).agg(
        F.count(F.lit(1)).cast("long").alias("documents"),
        F.sum("s.n_chunks").cast("long").alias("chunks"),
        F.sum("s.n_tokens").cast("long").alias("tokens"),
    )


def approx_distinct_links(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per language: an estimate of distinct valid links (HyperLogLog++, about
    `rsd` relative error) and the exact row count."""
    valid = rows.filter(null_invalid(F.col("search_result_link")).isNotNull())
    return valid.groupBy(language_group(F.col("page_language")).alias("language")).agg(
        F.approx_count_distinct("search_result_link", rsd).cast("long").alias("links"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def company_coverage(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per company key: non-empty documents, their chunks, and whether the
    lookup knows the key. Input rows carry `key`, `content` and chunk stats `s`."""
    has_doc = F.length("content") > 0
    per_key = rows.groupBy("key").agg(
        F.count(F.when(has_doc, 1)).cast("long").alias("documents"),
        F.coalesce(F.sum(F.when(has_doc, F.col("s.n_chunks"))), F.lit(0)).cast("long").alias("chunks"),
    )
    known = lookup.select("key", F.lit(True).alias("_known"))
    return per_key.join(known, "key", "left").select(
        "key", "documents", "chunks", F.coalesce(F.col("_known"), F.lit(False)).alias("in_lookup")
    )


def ingest_counts(rows: DataFrame, lookup: DataFrame, embed_batch: int = EMBED_BATCH,
                  upload_batch: int = UPLOAD_BATCH) -> DataFrame:
    """One row of run counts: rows read, documents, chunks, request batches and
    lookup keys. The two inputs are aggregated separately and summed through a
    union, so nothing is joined."""
    has_doc = F.length("content") > 0
    from_rows = rows.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(has_doc, 1)).alias("documents"),
        F.coalesce(F.sum(F.when(has_doc, F.col("s.n_chunks"))), F.lit(0)).alias("chunks"),
        F.lit(0).cast("long").alias("lookup_keys"),
    )
    from_lookup = lookup.agg(
        F.lit(0).cast("long").alias("rows_read"), F.lit(0).cast("long").alias("documents"),
        F.lit(0).cast("long").alias("chunks"), F.count(F.lit(1)).alias("lookup_keys"),
    )
    total = from_rows.unionByName(from_lookup).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows_read", "documents", "chunks", "lookup_keys")]
    )
    return total.select(
        "rows_read", "documents", "chunks",
        F.ceil(F.col("chunks") / embed_batch).cast("long").alias("embed_batches"),
        F.ceil(F.col("chunks") / upload_batch).cast("long").alias("upload_batches"),
        "lookup_keys",
    )


def length_quantiles(doc_tokens: DataFrame, chunk_tokens: DataFrame, probs=QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (values that occur) of document and kept-chunk
    token counts, one row per probability."""
    p = F.array(*[F.lit(x) for x in probs])
    d = doc_tokens.agg(F.percentile_approx("n_tokens", p, accuracy).alias("q"))
    c = chunk_tokens.agg(F.percentile_approx("n_tokens", p, accuracy).alias("q"))
    both = d.select(F.lit(0).alias("_side"), "q").unionByName(c.select(F.lit(1).alias("_side"), "q"))
    exploded = both.select("_side", F.posexplode("q").alias("i", "v"))
    return exploded.groupBy("i").agg(
        F.max(F.when(F.col("_side") == 0, F.col("v"))).cast("int").alias("doc_tokens"),
        F.max(F.when(F.col("_side") == 1, F.col("v"))).cast("int").alias("chunk_tokens"),
    ).select(F.element_at(p, F.col("i") + 1).cast("double").alias("p"), "doc_tokens", "chunk_tokens")
