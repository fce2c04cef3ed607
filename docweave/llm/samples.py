"""Helpers of the small classifiers: bounded, repeatable samples of labelled texts, and one fitted model per process."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HELD: dict[tuple, object] = {}


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int, max_labels: int = 200) -> dict[object, list[str]]:
    """Up to `per_label` different texts of every label, as {label: texts}.

    `docs` has doc_id and text, `labels` has doc_id and label; rows without a
    label or text, and texts of more than `max_chars` characters, are not
    learned from. Copies of a text count once, under the smallest of their
    labels. Texts are taken in the order of their hash, so the same rows give
    the same sample however they are partitioned.

    Only ids, hashes and labels are shuffled. At most `per_label` rows of each
    label reach the driver, each of at most `max_chars` characters. Of more
    than `max_labels` labels, those with the most texts are learned.
    """
    hashed = docs.where(F.length("text") <= max_chars).select("doc_id", F.xxhash64("text").alias("_hash"))
    marked = labels.where(F.col("label").isNotNull()).select("doc_id", "label")
    texts = hashed.join(marked, "doc_id").groupBy("_hash").agg(F.min("label").alias("label"), F.min("doc_id").alias("doc_id"))
    # Hashes are uniform, so a cut slightly above the wanted share leaves the ranking a bounded number of rows.
    sizes = texts.groupBy("label").agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), "label").limit(max_labels)
    place = F.col("_hash") / float(1 << 64) + 0.5
    texts = texts.join(F.broadcast(sizes), "label").where(place <= (1.2 * per_label + 100) / F.col("_n"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_hash"))
    chosen = texts.withColumn("_rank", rank).where(F.col("_rank") <= per_label).select("doc_id", "label", "_hash")
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    out: dict[object, dict[int, str]] = {}
    for row in picked.where(F.xxhash64("text") == F.col("_hash")).collect():
        out.setdefault(row["label"], {})[row["_hash"]] = row["text"]
    return {label: [found[h] for h in sorted(found)] for label, found in sorted(out.items())}


def fold(key: str, folds: int):
    """Column: the fold 0 to `folds` - 1 of a row, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def held(build: Callable, *model):
    """What `build` makes of a model, kept for the next batches of this Python process.

    A process keeps one classifier at a time. The one before goes first, so a
    worker that serves several jobs never has two in memory.
    """
    key = (build, *model)
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = build(*model)
    return _HELD[key]


def release() -> None:
    """Drop the model that this Python process keeps, to leave its memory to other heavy work."""
    _HELD.clear()
