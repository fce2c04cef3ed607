"""Connected components of a graph held as a table of links.

Two steps alternate until nothing changes: every node hands its larger
neighbours to its smallest neighbour, then its smaller ones. Paths fold up into
stars around the smallest node of each component in about as many rounds as
the logarithm of the longest path. Both steps group by node with partial
minima, so a node with very many links does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.stored import store


def _towards_smallest(links: DataFrame) -> DataFrame:
    """For rows (node, other): every `other` linked to the smallest of the node and its others."""
    smallest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return links.join(smallest, "node")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(20,0)"))).first())


def components(links: DataFrame, first: str, second: str) -> DataFrame:
    """(id, root) for every node that has a link to another; `root` is the smallest node of its component.

    The root itself has no row. Rows with a null or with twice the same node
    link nothing.
    """
    edges = store(
        links.select(F.greatest(first, second).alias("id"), F.least(first, second).alias("root"))
        .where("id != root").distinct(),
        "links",
    )
    before = None
    while (now := _fingerprint(edges)) != before and now[0]:
        before = now
        both = edges.select(F.col("id").alias("node"), F.col("root").alias("other")).union(
            edges.select(F.col("root").alias("node"), F.col("id").alias("other")))
        larger = _towards_smallest(both).where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        smaller = _towards_smallest(larger)
        edges = store(
            smaller.select(F.explode(F.array("node", "other")).alias("id"), "root")
            .where(F.col("id") != F.col("root")).distinct(),
            "links",
        )
    return edges
