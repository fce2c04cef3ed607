"""Cutting documents into token windows, dropping short ones, splitting
oversize ones, and naming the pieces.

Two tokenizers are offered. Word tokens run entirely as native expressions:
windows are sliced inside `transform` before `explode`, so a long document's
token array is never copied once per chunk. Byte-pair tokens run in one
`mapInArrow` pass per partition that encodes, windows, filters, decodes and
splits each document, so token ids never cross between the JVM and Python.
The step-by-step operators (`tokenize_documents`, `chunk_windows`, ...) expose
each stage's output on its own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from docweave.config import CHUNK_OVERLAP, CHUNK_SIZE, MAX_CHUNK_BYTES, MIN_CHUNK_TOKENS
from docweave.functions.batches import slices
from docweave.functions.text import NON_WS, WS
from docweave.operators.documents import normalize_whitespace_sql, strip_html_sql
from docweave.functions.tokens import (
    BpeTokenizer,
    bpe_decode,
    bpe_encode,
    check_window,
    split_to_fit,
    token_windows,
    window_offsets,
    word_pieces,
    word_tokens,
)

PIECE_FIELDS = [
    T.StructField("offset", T.IntegerType()),
    T.StructField("suffix", T.StringType()),
    T.StructField("n_tokens", T.IntegerType()),
    T.StructField("content", T.StringType()),
]


def flat_map_rows(df: DataFrame, source: str, fields, fn, drop=()) -> DataFrame:
    """One-to-many map of a column, in Arrow batches.

    `fn(value)` yields tuples matching `fields`; each is a new row carrying the
    input row's other columns (minus `source` and `drop`). Rows yielding
    nothing disappear.
    """
    gone = {source, *drop}
    kept = [f for f in df.schema.fields if f.name not in gone]
    out_schema = T.StructType(kept + list(fields))
    out_types = [to_arrow_type(f.dataType) for f in fields]
    kept_names = [f.name for f in kept]
    names = kept_names + [f.name for f in fields]

    def run(batches):
        for batch in slices(batches):
            values = batch.column(source).to_pylist()
            idx, cols = [], [[] for _ in fields]
            for i, value in enumerate(values):
                for rec in fn(value):
                    idx.append(i)
                    for j, x in enumerate(rec):
                        cols[j].append(x)
            taken = batch.select(kept_names).take(pa.array(idx, type=pa.int64()))
            arrays = list(taken.columns) + [pa.array(c, type=t) for c, t in zip(cols, out_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, out_schema)


# ----------------------------------------------------------------------------
# Byte-pair encoding, stage by stage.

def tokenize_documents(docs: DataFrame, tokenizer: BpeTokenizer, text: str = "content") -> DataFrame:
    """Add `tokens` (token ids of `text`) and `n_tokens`."""
    with_tokens = docs.withColumn("tokens", bpe_encode(tokenizer)(F.col(text)))
    return with_tokens.withColumn("n_tokens", F.size("tokens").cast("int"))


def chunk_windows(tokenized: DataFrame, tokenizer: BpeTokenizer, size: int = CHUNK_SIZE,
                  overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """One row per window of `tokens`: offset, window tokens, their count and
    decoded text. Documents without tokens give no row."""
    windows = tokenized.select(
        *[c for c in tokenized.columns if c not in ("tokens", "n_tokens", "content")],
        F.explode(token_windows(F.col("tokens"), size, overlap)).alias("_w"),
    )
    windows = windows.select(
        *[c for c in windows.columns if c != "_w"],
        F.col("_w.offset").alias("offset"),
        F.col("_w.tokens").alias("tokens"),
        F.size("_w.tokens").cast("int").alias("n_tokens"),
    )
    return windows.withColumn("content", bpe_decode(tokenizer)(F.col("tokens")))


def drop_short_chunks(windows: DataFrame, min_tokens: int = MIN_CHUNK_TOKENS) -> DataFrame:
    """Windows with at least `min_tokens` tokens; shorter ones are not merged."""
    return windows.filter(F.col("n_tokens") >= min_tokens)


def split_oversize(windows: DataFrame, tokenizer: BpeTokenizer, max_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """Replace each window by its pieces that fit in `max_bytes` UTF-8 bytes.

    A window that fits stays whole with an empty suffix and its text as is;
    only oversize windows are decoded again, piece by piece.
    """
    packed = windows.withColumn("_win", F.struct("tokens", "content")).drop("n_tokens", "content")

    def pieces(win):
        tokens, content = win["tokens"], win["content"]
        if len(content.encode("utf-8")) <= max_bytes:
            yield "", len(tokens), content
        else:
            yield from split_to_fit(tokenizer.load(), tokens, max_bytes)

    return flat_map_rows(packed, "_win", PIECE_FIELDS[1:], pieces, drop=("tokens",))


def chunk_bpe(docs: DataFrame, tokenizer: BpeTokenizer, text: str = "content", size: int = CHUNK_SIZE,
              overlap: int = CHUNK_OVERLAP, min_tokens: int = MIN_CHUNK_TOKENS,
              max_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """All chunking stages in one pass: each document becomes its kept pieces,
    with columns offset, suffix, n_tokens and content replacing `text`."""
    check_window(size, overlap)

    def chunks(value):
        if not value:
            return
        enc = tokenizer.load()
        tokens = enc.encode_ordinary(value)
        for offset in window_offsets(len(tokens), size, overlap):
            window = tokens[offset:offset + size]
            if len(window) < min_tokens:
                continue
            for suffix, n, piece in split_to_fit(enc, window, max_bytes):
                yield offset, suffix, n, piece

    return flat_map_rows(docs, text, PIECE_FIELDS, chunks)


# ----------------------------------------------------------------------------
# Word tokens, natively.

def chunk_words(docs: DataFrame, text: str = "content", size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                min_tokens: int = MIN_CHUNK_TOKENS, max_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """Word-token chunks of `text`: columns offset, suffix, n_tokens and content
    replace it. Pieces are the text's tokens joined with no separator."""
    others = [c for c in docs.columns if c != text]
    tokenized = docs.select(*others, word_tokens(F.col(text)).alias("_all"))
    windows = tokenized.select(*others, F.explode(token_windows(F.col("_all"), size, overlap)).alias("_w"))
    kept = windows.filter(F.size("_w.tokens") >= min_tokens)
    tok = F.col("_w.tokens")
    fits = F.octet_length(F.array_join(tok, "")) <= max_bytes
    whole = F.array(F.struct(F.lit(0).alias("start"), F.size(tok).alias("len"), F.lit("").alias("suffix")))
    pieces = kept.select(
        *others,
        F.col("_w.offset").alias("offset"),
        tok.alias("_tokens"),
        F.explode(F.when(fits, whole).otherwise(word_pieces(tok, max_bytes, size))).alias("_p"),
    )
    return pieces.select(
        *others,
        F.col("offset").cast("int"),
        F.col("_p.suffix").alias("suffix"),
        F.col("_p.len").cast("int").alias("n_tokens"),
        F.array_join(F.slice("_tokens", F.col("_p.start") + 1, F.col("_p.len")), "").alias("content"),
    )


def chunk_id(ordinal, offset, suffix) -> "F.Column":
    """doc_<ordinal>_<token offset><suffix>."""
    return F.concat(F.lit("doc_"), ordinal.cast("string"), F.lit("_"), offset.cast("string"), suffix)


# ----------------------------------------------------------------------------
# Word chunking written in DuckDB SQL, an independent reference for tests. It
# covers windows and the minimum size; it does not halve oversize windows.

def word_chunks_sql(source: str, key: str, text: str, extra: str = "", size: int = CHUNK_SIZE,
                    min_tokens: int = MIN_CHUNK_TOKENS) -> str:
    tokens = f"regexp_extract_all({text}, '{WS}*{NON_WS}+')"
    extra_cols = f", {extra}" if extra else ""
    return (
        f"WITH t AS (SELECT {key}{extra_cols}, {tokens} AS tok FROM {source}), "
        f"w AS (SELECT *, unnest(range(0, len(tok), {size})) AS off FROM t), "
        f"s AS (SELECT *, list_slice(tok, off + 1, off + {size}) AS wt FROM w) "
        f"SELECT 'doc_' || {key} || '_' || off AS id{extra_cols}, {key}, array_to_string(wt, '') AS content, "
        f"len(wt)::INTEGER AS n_tokens FROM s WHERE len(wt) >= {min_tokens}"
    )


CHUNK_DOCUMENTS_SQL = word_chunks_sql("documents", "doc_id", "text")
CHUNK_PAGES_SQL = (
    "SELECT id, search_result_link, content, n_tokens FROM ("
    + word_chunks_sql(
        f"(SELECT page_id, url AS search_result_link, {normalize_whitespace_sql(strip_html_sql('html'))} AS body "
        "FROM pages WHERE length(" + normalize_whitespace_sql(strip_html_sql("html")) + ") > 0)",
        "page_id", "body", "search_result_link",
    )
    + ")"
)
