"""Linking similar rows without comparing all pairs.

Rows that share a hash bucket are candidates. Each is first held against the
smallest row of its bucket; those that are roughly alike form a family. In a
bucket that also holds other rows, all that are not close to the smallest one
are compared with each other by their sketches, so no two rows that share a
bucket are missed. All pairs inside a family are then compared exactly.

Both comparisons work on matrix blocks of bounded size, and only sums and one
root per row leave a block. A large group is spread over many blocks, so no
task holds it whole, and no pair of rows becomes a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.components import components
from docweave.llm.stored import sorted_groups, store

BLOCK_ROWS = 1024


class Likeness(NamedTuple):
    """How similar two sketches are, and what follows from it.

    `close` has to be so high that whatever links with a row this similar to a
    third one is itself at least `loose` similar to that one.
    """

    similarity: Callable[[Column, Column], Column]
    matches: Callable[[list, np.ndarray, np.ndarray], np.ndarray]  # which pairs of sketches may link, as in link_families
    loose: float
    close: float


def families(members: DataFrame, likeness: Likeness) -> DataFrame:
    """(id, family) for every row that may be similar to another one.

    `members` has id, buckets (array of long) and sketch. Two rows that share
    a bucket and may link are always in one family.
    """
    placed = members.select("id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = placed.join(shared, "bucket").where("id != first")
    sketches = members.select("id", "sketch")
    compared = pairs.select("id", "first").distinct().join(sketches, "id").join(
        sketches.select(F.col("id").alias("first"), F.col("sketch").alias("first_sketch")), "first")
    compared = store(compared.select(
        "id", "first", likeness.similarity(F.col("sketch"), F.col("first_sketch")).alias("similarity")), "compared")
    near = compared.where(F.col("similarity") >= likeness.loose).select("id", "first")

    # Rows close to the first one are settled, and so are buckets whose rows are all in its family.
    rest = store(pairs.where("n > 2").join(compared.where(F.col("similarity") < likeness.close), ["id", "first"])
                 .select("id", "bucket", "similarity"), "unsettled")
    mixed = rest.groupBy("bucket").agg(F.min("similarity").alias("least"), F.count("*").alias("n")).where(
        (F.col("least") < likeness.loose) & (F.col("n") > 1))
    rest = rest.join(mixed.select("bucket"), "bucket").select("id", F.col("bucket").alias("family"), F.lit(1).alias("weight"))
    others = _compare_blocks(rest.join(sketches, "id"), "sketch", likeness.matches).where("id != root")

    star = components(near.union(others.select("id", "root")), "id", "first")
    return star.select("id", F.col("root").alias("family")).union(
        star.select(F.col("root").alias("id"), F.col("root").alias("family")).distinct())


def _roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: the first row of each row's component."""
    root = np.arange(len(linked))
    while True:
        lowest = np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root))
        new = np.minimum(root, lowest)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare_blocks(rows: DataFrame, content: str, matches: Callable[[list, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(id, root, n_links) of every row in every block of its family; see link_families."""
    sizes = rows.groupBy("family").agg(F.count("*").alias("_n"))
    blocks = F.ceil(F.col("_n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    tiles = (
        rows.join(sizes, "family").withColumn("_blocks", blocks).withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select("family", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
                "block", "id", "weight", F.col(content).alias("content"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, ["family", "low", "high"]):
            ids = tile.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            block = tile.column("block").to_numpy()
            low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
            left, right = order[block[order] == low], order[block[order] == high]
            found = matches(tile.column("content").to_pylist(), left, right)
            linked = np.zeros((len(ids), len(ids)), bool)
            linked[np.ix_(left, right)] = found
            linked |= linked.T
            np.fill_diagonal(linked, False)
            linked = linked[np.ix_(order, order)]
            weight = tile.column("weight").to_numpy()[order].astype(np.float64)
            yield pa.record_batch({
                "id": ids[order], "root": ids[order][_roots(linked)],
                "n_links": (linked @ weight).astype(np.int64),
            })

    keys = ["family", "low", "high"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, root long, n_links long")


def link_families(rows: DataFrame, content: str, matches: Callable[[list, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(id, root, n_links) after comparing all pairs of each family.

    `rows` has id, family, weight and the column `content`. `matches(contents,
    left, right)` returns the matrix of links between two lists of positions.
    `n_links` sums the weights of the rows linked with a row. `root` is the
    smallest id reachable through links.
    """
    partial = store(_compare_blocks(rows, content, matches), "family-links")
    star = components(partial.where("id != root"), "id", "root")
    counts = partial.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(star, "id", "left").select("id", F.coalesce("root", "id").alias("root"), "n_links")
