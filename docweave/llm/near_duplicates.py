"""Near-duplicate documents by HyperMinHash.

A document is its set of word shingles. One hash per shingle picks one of 128
buckets, and each bucket keeps its smallest hash in a register of 16 bits: the
number of leading zeros and ten bits of what follows. Empty registers borrow
from others in a fixed order. Registers are banded into buckets to find
candidates, the share of equal registers, corrected for chance collisions,
estimates their Jaccard similarity, and links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.families import Likeness, families, link_families
from docweave.llm.samples import release
from docweave.llm.shingles import scatter_bits, shingle_sets
from docweave.llm.stored import join_few, store

REGISTERS = 128
MANTISSA = 10
BAND = 5
COLLISION = 0.4 / 2**MANTISSA  # chance that two unrelated registers agree
SLACK = 0.3  # how far below the asked similarity an estimate may lie within a family
_SHARED_COLUMNS = 2048


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For every register, the order in which it looks at others when it is empty."""
    return np.random.default_rng(17).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


def registers(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers of every set, from sorted hashes and where each set starts; all 0 for an empty set."""
    sets = len(bounds) - 1
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    bucket = (values >> np.uint64(57)).astype(np.int64)
    place = owner * REGISTERS + bucket
    first = np.ones(len(values), bool)
    first[1:] = place[1:] != place[:-1]
    rest = (values[first] << np.uint64(7)) | np.uint64(64)
    zeros = 64 - np.frexp(rest.astype(np.float64))[1]
    mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    out = np.zeros(sets * REGISTERS, np.uint16)
    out[place[first]] = (zeros.astype(np.uint64) << np.uint64(MANTISSA)) + mantissa + np.uint64(1)
    out = out.reshape(sets, REGISTERS)
    kept, lenders = out.copy(), _lenders()
    row, column = np.nonzero((out == 0) & (np.diff(bounds) > 0)[:, None])
    for turn in range(REGISTERS):
        if not len(row):
            break
        lent = kept[row, lenders[column, turn]]
        out[row, column] = lent
        row, column = row[lent == 0], column[lent == 0]
    return out


def _bands(found: np.ndarray) -> np.ndarray:
    bands = REGISTERS // BAND
    parts = found[:, : bands * BAND].reshape(-1, bands, BAND).astype(np.uint64)
    out = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(found), 1))
    for k in range(BAND):
        out = scatter_bits(out * np.uint64(0xA0761D6478BD642F) + parts[:, :, k])
    return out.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, same, sketch, buckets) of every document; `same` is equal where the sets are equal."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()  # workers are reused and may still keep a classifier
        for batch in batches:
            for first, values, bounds in shingle_sets(batch.column("text").to_pylist(), words):
                found = registers(values, bounds)
                yield pa.record_batch({
                    "id": batch.column("id").slice(first, len(found)),
                    "n_shingles": np.diff(bounds),
                    "same": pa.array([hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest()
                                      for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()),
                    "sketch": pa.array([row.tobytes() for row in found], pa.binary()),
                    "buckets": pa.array(list(_bands(found)), pa.list_(pa.int64())),
                })

    return docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(
        sign, "id long, n_shingles long, same binary, sketch binary, buckets array<long>")


def estimated_similarity(one: Column, other: Column) -> Column:
    """Jaccard similarity estimated from two documents' registers."""

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
        left = np.frombuffer(b"".join(a), np.uint16).reshape(-1, REGISTERS)
        right = np.frombuffer(b"".join(b), np.uint16).reshape(-1, REGISTERS)
        return pd.Series(((left == right).mean(axis=1) - COLLISION) / (1 - COLLISION))

    return estimate(one, other)


def _likeness(share: float) -> Likeness:
    """Distances of sets add up at most. A third of the slack is for that, the rest for the error of the estimates."""

    def matches(sketches: list, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, REGISTERS)
        equal = np.zeros((len(left), len(right)), np.uint8)
        for one, other in zip(found[left].T, found[right].T, strict=True):
            equal += one[:, None] == other[None, :]
        return equal >= (share - SLACK / 2) * REGISTERS

    return Likeness(estimated_similarity, matches, share - SLACK, 1 - SLACK / 3)


def _similar_sets(words: int, percent: int):
    """Exact comparison of texts: links where 100 * intersection >= percent * union."""

    def matches(texts: list, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        parts, sizes = [], []
        for _, values, bounds in shingle_sets(texts, words):
            parts.append(values)
            sizes.append(np.diff(bounds))
        values, size = np.concatenate(parts), np.concatenate(sizes)
        owner = np.repeat(np.arange(len(texts)), size)
        _, code, count = np.unique(values, return_inverse=True, return_counts=True)
        shared = count > 1
        column = np.cumsum(shared) - 1
        keep = shared[code]
        owner, column = owner[keep], column[code[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(left), len(right)))
        for start in range(0, int(shared.sum()), _SHARED_COLUMNS):
            a, b = np.searchsorted(column, [start, start + _SHARED_COLUMNS])
            has = np.zeros((len(texts), _SHARED_COLUMNS), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has[left] @ has[right].T
        union = size[left][:, None] + size[right][None, :] - common
        return (100 * common >= percent * union) & (common > 0)

    return matches


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least `percent` / 100. `component_id` is the smallest doc_id reachable
    through links, a document's own if it has none. Null, empty and blank
    texts have no shingles and link with nothing, not even with each other.
    Rows without a doc_id keep a null component. Other columns are not read.

    Documents with equal sets are joined by one hash first, so a group of
    copies of any size is compared as a single document.
    """
    signed = store(signatures(docs, words), "signatures")
    some = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = some.groupBy("same").agg(F.min("id").alias("id"))
    members = some.join(classes, ["same", "id"], "left_semi").dropDuplicates(["same", "id"])
    family = store(families(members, _likeness(percent / 100)), "families")
    texts = join_few(docs.select(F.col("doc_id").alias("id"), "text"), family, "id").withColumn("weight", F.lit(1))
    links = link_families(texts, "text", _similar_sets(words, percent))
    roots = classes.join(links.where("id != root").select("id", "root"), "id", "left").select(
        "same", F.coalesce("root", "id").alias("root"))
    return signed.join(roots, "same", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("root")).otherwise(F.col("id")).alias("component_id"))
