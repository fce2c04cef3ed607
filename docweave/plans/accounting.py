"""What an ingest of a folder makes of every file: records, documents, chunks and tokens, and what is lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.config import CHUNK_OVERLAP, CHUNK_SIZE, MAX_CHUNK_BYTES, MIN_CHUNK_TOKENS
from docweave.functions.tokens import BpeTokenizer, bpe_doc_stats, window_sizes
from docweave.operators.documents import assembled_content
from docweave.plans.ingest import spread
from docweave.sources.files import EXTENSIONS, extension, is_lookup_file, parse_csv_files, read_text_files, scan_corpus


def _records(files: DataFrame) -> DataFrame:
    """(path, content, rejected, malformed) of every record of the folder's CSV and text files."""
    selected = scan_corpus(spread(files))
    rows = parse_csv_files(selected.filter(F.col("kind") == "csv"))
    whole_file = F.col("row_num") < 0
    from_csv = rows.select(
        "path", F.when(F.col("problem").isNull(), assembled_content(rows)).alias("content"),
        F.when(whole_file, F.col("problem")).alias("rejected"), (F.col("problem").isNotNull() & ~whole_file).alias("malformed"))
    from_text = read_text_files(selected.filter(F.col("kind") == "text")).select(
        "path", "content", F.when(~F.col("valid_utf8"), "invalid_utf8_text").alias("rejected"), F.lit(False).alias("malformed"))
    return from_csv.unionByName(from_text)


def reconcile_ingest(files: DataFrame, tokenizer: BpeTokenizer | None = None, size: int = CHUNK_SIZE,
                     overlap: int = CHUNK_OVERLAP, min_tokens: int = MIN_CHUNK_TOKENS,
                     max_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """One row per file of the folder with what becomes of its content.

    `reason` tells why a file is rejected; it then counts nothing. Every record
    that can be read is in one of three columns: `empty_documents` without
    content, `short_documents` too short for a chunk, or `indexed_documents`.
    So these three add up to `records`, and `chunks` over all files to the rows
    of the index. `malformed` records are counted apart. `lost_tokens` are those
    of the `tokens` that stand in windows too short to keep.

    Each file is read and tokenized once, and counts are added up in its task
    before they are shuffled.
    """
    stats = bpe_doc_stats(tokenizer or BpeTokenizer.resolve(), size, overlap, min_tokens, max_bytes)
    records = _records(files).withColumn("s", stats(F.coalesce("content", F.lit("")))).withColumn(
        "lost", F.aggregate(window_sizes(F.col("s.n_tokens"), size, overlap), F.lit(0),
                            lambda total, n: total + F.when(n < min_tokens, n).otherwise(0)))
    good = F.col("rejected").isNull() & ~F.col("malformed")
    empty, indexed = F.length("content") == 0, F.col("s.n_chunks") > 0
    counts = records.groupBy("path").agg(
        F.max("rejected").alias("rejected"),
        F.count_if(good).alias("records"), F.count_if("malformed").alias("malformed"),
        F.count_if(good & empty).alias("empty_documents"), F.count_if(good & ~empty & ~indexed).alias("short_documents"),
        F.count_if(good & indexed).alias("indexed_documents"),
        *[F.sum(F.when(good, F.col(column)).cast("long")).alias(name)
          for column, name in (("s.n_chunks", "chunks"), ("s.n_tokens", "tokens"), ("lost", "lost_tokens"))])
    names = [name for name in counts.columns if name not in ("path", "rejected")]
    reason = F.when(is_lookup_file(F.col("path")), "lookup_file").when(
        ~extension(F.col("path")).isin(*EXTENSIONS), "unsupported_extension").otherwise(F.col("rejected"))
    return files.select("path").join(counts, "path", "left").select(
        "path", reason.alias("reason"), *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in names])
