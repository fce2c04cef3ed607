"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations, each three rounds of sign
flips and a Hadamard transform. A rotation's hash is the axis, with its sign,
that the turned vector lies closest to; several rotations make the key of a
table. Besides its own bucket a vector also enters those of the axes it missed
most narrowly. Candidates from shared buckets are verified by their cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.families import Likeness, families, link_families
from docweave.llm.shingles import scatter_bits
from docweave.llm.stored import store

TABLES = 10  # at least
PROBES = 2  # further buckets per table
FOUND = 0.999  # wanted chance that a pair at the asked cosine shares a bucket
TRIED = 500  # made-up pairs from which that chance is measured
SLACK = 0.15  # how far below the asked cosine two members of a family may lie
ROUNDING = 1e-4  # more than the error of a cosine in single precision


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and a Walsh-Hadamard transform along the last axis."""
    size = x.shape[-1]
    for flip in signs:
        x = x * flip
        step = 1
        while step < size:
            pairs = x.reshape(-1, size // (2 * step), 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, size)
            step *= 2
        x = x / np.sqrt(size, dtype=x.dtype)
    return x


def rotations_for(rows: int) -> int:
    """Hashes in a table's key, so that unrelated vectors seldom meet: over 40 buckets a row at 128 axes, 3 hashes at least."""
    return max(3, math.ceil(math.log(40 * max(1, rows), 128)))


@lru_cache(maxsize=64)
def tables_for(rotations: int, dim: int, cosine: float) -> int:
    """Tables with which a pair at the asked cosine is found with a chance of FOUND.

    Longer keys and more dimensions make it less likely that a pair meets in one
    table. How likely is measured on random pairs at that cosine, in two tables.
    For vectors of fewer than 4 dimensions tables resemble each other, and about
    2 % of such pairs may be missed among billions of different vectors.
    """
    random = np.random.default_rng(31)
    one, other = random.normal(size=(2, TRIED, dim))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    pair = np.concatenate([one, cosine * one + math.sqrt(max(0.0, 1 - cosine * cosine)) * other]).astype(np.float32)
    keys = polytope_buckets(pair, rotations, 2).reshape(2, TRIED, 2, 1 + PROBES)
    met = float((keys[0][:, :, :, None] == keys[1][:, :, None, :]).any(axis=(2, 3)).mean())
    least = min(max(met - 2 * math.sqrt(met * (1 - met) / (2 * TRIED)), 1 / TRIED), FOUND)
    return max(TABLES, math.ceil(math.log(1 - FOUND) / math.log(1 - least)))


def polytope_buckets(vectors: np.ndarray, rotations: int, tables: int = TABLES) -> np.ndarray:
    """Bucket keys of every vector, 1 + PROBES of them for each table."""
    rows, dim = vectors.shape
    size = 1 << max(6, (dim - 1).bit_length())  # in fewer dimensions the rotations would be too much alike
    padded = np.zeros((rows, size), np.float32)
    padded[:, :dim] = vectors
    random = np.random.default_rng(29)
    keys = []
    for table in range(tables):
        nearest, second, gap = [], [], []
        for _ in range(rotations):
            turned = _rotate(padded, random.choice(np.array([-1, 1], np.float32), (3, size)))
            strength = np.abs(turned)
            top = np.argpartition(-strength, 1, axis=1)[:, :2]
            value = np.take_along_axis(strength, top, axis=1)
            swap = value[:, 0] < value[:, 1]
            top[swap] = top[swap][:, ::-1]
            axis = 2 * top + (np.take_along_axis(turned, top, axis=1) < 0)
            nearest.append(axis[:, 0])
            second.append(axis[:, 1])
            gap.append(np.abs(value[:, 0] - value[:, 1]))
        own = np.stack(nearest, axis=1)
        missed = np.argsort(np.stack(gap, axis=1), axis=1, kind="stable")
        variants = [own]
        for probe in range(PROBES):
            other = own.copy()
            at = missed[:, probe]
            other[np.arange(rows), at] = np.stack(second, axis=1)[np.arange(rows), at]
            variants.append(other)
        for variant in variants:
            key = np.full(rows, table + 1, np.uint64)
            for part in variant.T:
                key = scatter_bits(key * np.uint64(0xA0761D6478BD642F) + part.astype(np.uint64))
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, not empty, not all zeros, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _cosine(one: Column, other: Column) -> Column:
    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([
            float(np.frombuffer(x, np.float32) @ np.frombuffer(y, np.float32)) if len(x) == len(y) else -1.0
            for x, y in zip(a, b, strict=True)
        ], dtype="float64")

    return cosine(one, other)


def _similar_vectors(cosine: float):
    """Comparison of vectors of any lengths: links where the cosine is at least `cosine`."""

    def matches(contents: list, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.array([len(x) for x in contents])
        out = np.zeros((len(left), len(right)), bool)
        for dim in np.unique(lengths):
            a, b = np.flatnonzero(lengths[left] == dim), np.flatnonzero(lengths[right] == dim)
            if len(a) and len(b):
                first, second = (unit_rows([contents[k] for k in side]) for side in (left[a], right[b]))
                out[np.ix_(a, b)] = first @ second.T >= cosine
        return out

    return matches


def _likeness(cosine: float) -> Likeness:
    """Angles add up at most, so a vector within the spare angle of a third one brings its links into that one's reach."""
    exact = _similar_vectors(cosine - ROUNDING)
    loose = max(-1.0, cosine - SLACK)
    spare = math.acos(loose) - math.acos(min(1.0, cosine))
    return Likeness(
        _cosine, lambda sketches, left, right: exact([np.frombuffer(x, np.float32) for x in sketches], left, right),
        loose, math.cos(spare) + ROUNDING)


def _hashed(rotations: int, cosine: float):
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column("vector").to_pylist()], np.int64)
            for dim in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dim))
                unit = unit_rows(part.column("vector").to_pylist()).astype(np.float32)
                yield pa.record_batch({
                    "id": part.column("id"),
                    "sketch": pa.array([row.tobytes() for row in unit], pa.binary()),
                    "buckets": pa.array(list(polytope_buckets(unit, rotations, tables_for(rotations, int(dim), cosine))), pa.list_(pa.int64())),
                })

    return hash_vectors


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id) of every row.

    `vectors` has vec_id and embedding. Two vectors are linked if their cosine
    in double precision is at least `cosine`. `n_links` counts the other rows
    linked directly, equal vectors included; `component_id` is the smallest
    vec_id reachable through links. Vectors that are null, empty or zero, or
    hold a null or non-finite component, link with nothing, and vectors of
    different lengths do not link. Other columns are not read.

    Equal vectors are compared as one, weighted by their number.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    good = rows.where(usable("vector") & F.col("id").isNotNull())
    classes = store(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "vectors")
    hashed = _hashed(rotations_for(classes.count()), cosine)
    members = store(classes.select("id", "vector").mapInArrow(hashed, "id long, sketch binary, buckets array<long>"), "buckets")
    family = store(families(members, _likeness(cosine)), "families")
    links = link_families(classes.join(family, "id"), "vector", _similar_vectors(cosine))
    found = classes.join(links, "id", "left").select(
        "vector", F.coalesce("root", "id").alias("root"), (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    linked = good.join(found, "vector").select("id", "n_links", "root")
    rest = rows.where(~usable("vector") | F.col("id").isNull()).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("root"))
    return linked.union(rest).select(F.col("id").alias("vec_id"), "n_links", F.col("root").alias("component_id"))
