"""Tokenizers for chunking: a native word tokenizer and byte-pair encodings.

Word tokens are runs of optional white space followed by non-white space, so a
text is exactly the concatenation of its tokens. They are computed with native
expressions. Byte-pair encodings come from `tiktoken`, run in Arrow batches on
the executors with one loaded vocabulary per Python worker.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.batches import mapped_slices
from docweave.functions.text import NON_WS, NON_WS_U, WS, WS_U

# Pre-tokenization pattern that goes with plain .tiktoken rank files (the
# byte-level BPE split rule: contractions, letter runs, number runs, other
# symbol runs, white space).
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_ENCODING = "cl100k_base"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_LOADED: dict = {}
_RESOLVED: dict = {}


@dataclass(frozen=True)
class BpeTokenizer:
    """A byte-pair encoding, named by tiktoken encoding or by rank file.

    Instances are small and picklable; the vocabulary is loaded once per Python
    worker on first use. Special-token text is always encoded as ordinary text.
    """

    encoding: str | None = None
    rank_file: str | None = None
    pattern: str = RANK_FILE_PATTERN

    @classmethod
    def resolve(cls, encoding: str = DEFAULT_ENCODING, tokenizer_dir: str | None = None) -> "BpeTokenizer":
        """The public rank file in `tokenizer_dir` (default: the TOKENIZER_DIR
        environment variable) where one is named, else the tiktoken encoding.

        Which vocabulary is used depends on these settings alone. One that
        cannot be loaded is an error, never a reason to take another, since
        chunk boundaries and ids follow from it.

        Call this once on the driver so every executor uses the same vocabulary.
        The answer is remembered for the process, so a vocabulary that cannot
        be fetched is not asked for again.
        """
        key = (cls, encoding, tokenizer_dir or os.environ.get("TOKENIZER_DIR"))
        if key not in _RESOLVED:
            spec = cls(rank_file=os.path.join(key[2], DEFAULT_RANK_FILE)) if key[2] else cls(encoding=encoding)
            spec.load()
            _RESOLVED[key] = spec
        return _RESOLVED[key]

    def load(self):
        enc = _LOADED.get(self)
        if enc is None:
            import tiktoken

            if self.encoding:
                enc = tiktoken.get_encoding(self.encoding)
            else:
                with open(self.rank_file, "rb") as fh:
                    ranks = {
                        base64.b64decode(tok): int(rank)
                        for tok, rank in (line.split() for line in fh if line.strip())
                    }
                name = os.path.basename(self.rank_file).split(".")[0]
                enc = tiktoken.Encoding(name, pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
            _LOADED[self] = enc
        return enc

    def encode(self, text: str) -> list[int]:
        return self.load().encode_ordinary(text)

    def decode(self, tokens) -> str:
        return self.load().decode(list(tokens))


def split_to_fit(enc, tokens, max_bytes: int, suffix: str = ""):
    """Pieces (suffix, n_tokens, text) of a token window whose decoded text fits
    in `max_bytes` UTF-8 bytes, halving at n // 2 until each piece fits."""
    text = enc.decode(tokens)
    if len(text.encode("utf-8")) <= max_bytes:
        yield suffix, len(tokens), text
        return
    if len(tokens) == 1:
        raise ValueError(f"one token decodes to more than {max_bytes} bytes")
    mid = len(tokens) // 2
    yield from split_to_fit(enc, tokens[:mid], max_bytes, suffix + "_a")
    yield from split_to_fit(enc, tokens[mid:], max_bytes, suffix + "_b")


def window_offsets(n: int, size: int, overlap: int) -> range:
    check_window(size, overlap)
    return range(0, n, size - overlap)


def check_window(size: int, overlap: int) -> None:
    if size <= 0 or overlap < 0 or overlap >= size:
        raise ValueError(f"need 0 <= overlap < size, got size={size}, overlap={overlap}")


def bpe_encode(tokenizer: BpeTokenizer):
    """An Arrow UDF: text to its token ids (null stays null), handed on a few rows at a time."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = tokenizer.load()
        for texts in batches:
            yield from mapped_slices(lambda t: np.asarray(enc.encode_ordinary(t), dtype=np.int32), texts, pa.list_(pa.int32()))

    return encode


def bpe_decode(tokenizer: BpeTokenizer):
    """An Arrow UDF: token ids to text, handed on a few rows at a time; a cut
    multi-byte character becomes U+FFFD."""

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = tokenizer.load()
        for tokens in batches:
            yield from mapped_slices(lambda ids: enc.decode(ids.tolist()), tokens, pa.string())

    return decode


# ----------------------------------------------------------------------------
# Word tokens, as native expressions.

WORD_TOKEN = f"{WS}*{NON_WS}+"


def word_tokens(text) -> Column:
    """Word tokens of a text column; their concatenation is the text without
    trailing white space.

    Computed as a split at every place where white space follows non-white
    space, after trailing white space is removed; this yields exactly the
    matches of WORD_TOKEN and is cheaper than extracting them.
    """
    trimmed = F.regexp_replace(text, f"(?U){WS_U}+$", "")
    return F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"(?U)(?<={NON_WS_U})(?={WS_U})")
    )


def token_windows(tokens, size: int, overlap: int) -> Column:
    """Windows of a token array: array<struct<offset, tokens>> at offsets 0,
    size - overlap, ... below the token count."""
    check_window(size, overlap)
    n = F.size(tokens)
    offsets = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(size - overlap))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(
        offsets,
        lambda o: F.struct(o.alias("offset"), F.slice(tokens, o + 1, F.lit(size)).alias("tokens")),
    )


def word_pieces(tokens, max_bytes: int, size: int) -> Column:
    """Pieces of a word window whose text fits in `max_bytes`: array<struct<
    start, len, suffix>>, halving at len // 2 as long as a piece is too large.

    The halving is unrolled to the depth a window of `size` tokens can need,
    so it stays a native expression; a single token over the cap fails.
    """
    tok_bytes = F.transform(tokens, lambda t: F.octet_length(t).cast("long"))

    def piece_bytes(p):
        return F.aggregate(F.slice(tok_bytes, p["start"] + 1, p["len"]), F.lit(0).cast("long"), lambda a, x: a + x)

    def halve(p):
        half = F.floor(p["len"] / 2).cast("int")
        return F.array(
            F.struct(p["start"].alias("start"), half.alias("len"), F.concat(p["suffix"], F.lit("_a")).alias("suffix")),
            F.struct((p["start"] + half).alias("start"), (p["len"] - half).alias("len"),
                     F.concat(p["suffix"], F.lit("_b")).alias("suffix")),
        )

    pieces = F.array(F.struct(F.lit(0).alias("start"), F.size(tokens).alias("len"), F.lit("").alias("suffix")))
    depth = max(1, int(np.ceil(np.log2(max(size, 2))))) + 1
    for _ in range(depth):
        pieces = F.flatten(F.transform(
            pieces,
            lambda p: F.when((piece_bytes(p) > max_bytes) & (p["len"] > 1), halve(p)).otherwise(F.array(p)),
        ))
    return F.transform(
        pieces,
        lambda p: F.when(
            piece_bytes(p) > max_bytes,
            F.raise_error(F.lit(f"one token is longer than {max_bytes} bytes")).cast("struct<start:int,len:int,suffix:string>"),
        ).otherwise(p),
    )


def bpe_doc_stats(tokenizer: BpeTokenizer, size: int, overlap: int, min_tokens: int, max_bytes: int):
    """A pandas UDF: per text, struct<n_tokens, n_windows, n_chunks> as the
    chunker would produce them. Windows are decoded only when the whole text
    could possibly overflow the byte cap."""
    check_window(size, overlap)
    schema = T.StructType([
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("n_windows", T.IntegerType()),
        T.StructField("n_chunks", T.IntegerType()),
    ])

    def stats(text):
        enc = tokenizer.load()
        tokens = enc.encode_ordinary(text or "")
        offsets = window_offsets(len(tokens), size, overlap)
        kept = [tokens[o:o + size] for o in offsets if len(tokens[o:o + size]) >= min_tokens]
        if len((text or "").encode("utf-8")) + 6 * len(offsets) <= max_bytes:
            chunks = len(kept)
        else:
            chunks = sum(1 for w in kept for _ in split_to_fit(enc, w, max_bytes))
        return {"n_tokens": len(tokens), "n_windows": len(offsets), "n_chunks": chunks}

    @F.pandas_udf(schema)
    def doc_stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([stats(t) for t in texts], columns=["n_tokens", "n_windows", "n_chunks"])

    return doc_stats


def window_sizes(n_tokens, size: int, overlap: int) -> Column:
    """Token counts of the windows of a document with `n_tokens` tokens."""
    check_window(size, overlap)
    offsets = F.when(n_tokens > 0, F.sequence(F.lit(0), n_tokens - 1, F.lit(size - overlap))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(offsets, lambda o: F.least(F.lit(size), n_tokens - o))
