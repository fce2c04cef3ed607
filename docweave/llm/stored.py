"""Intermediate tables in the cluster's shared folder, and sorted groups streamed through a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.session import work_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a new table in the shared folder and return the stored rows.

    What follows reads the table, so a lost executor costs a re-read instead
    of the work that made the rows.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(table: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until no column of the table has it."""
    taken = {column.lower() for column in table.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


BITMAP_BITS = 1 << 23


def _bitmap(ids: DataFrame, key: str, at: str, bits: str) -> tuple[Column, Column, DataFrame]:
    """The word and bit of a key, and the words (`at`, `bits`) that hold the bits of all `ids`: 131,072 rows at most."""
    spot = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    word, bit = F.shiftright(spot, 6), F.expr(f"shiftleft(1L, CAST(pmod(xxhash64({key}), 64) AS INT))")
    return word, bit, ids.select(word.alias(at), bit.alias(bits)).groupBy(at).agg(F.bit_or(bits).alias(bits))


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join of wide rows with the few of them that `few` names.

    A bitmap of bounded size first drops nearly all rows without a match where
    they lie, so that only the others are shuffled. With very many keys it
    fills up and drops less; the result is the same.
    """
    at, bits = free_names(rows, "_word", "_bits")
    word, bit, words = _bitmap(few, key, at, bits)
    likely = rows.join(F.broadcast(words), word == F.col(at)).where(F.col(bits).bitwiseAND(bit) != 0)
    return likely.drop(at, bits).join(few, key)


def drop_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """The wide rows whose key is not in `few`; only rows that the bitmap can't rule out are shuffled."""
    at, bits, likely = free_names(rows, "_word", "_bits", "_likely")
    word, bit, words = _bitmap(few, key, at, bits)
    marked = rows.join(F.broadcast(words), word == F.col(at), "left").withColumn(
        likely, F.coalesce(F.col(bits).bitwiseAND(bit) != 0, F.lit(False))).drop(at, bits)
    checked = marked.where(F.col(likely)).join(few.select(key), key, "left_anti").select(*marked.columns)
    return marked.where(~F.col(likely)).union(checked).drop(likely)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a partition that is sorted by `keys` into one table per group, holding one group at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = list(zip(*(batch.column(key).to_pylist() for key in keys), strict=True))
        start = 0
        for end in range(1, len(values) + 1):
            if end < len(values) and values[end] == values[start]:
                continue
            if held and values[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last, start = values[start], end
    if held:
        yield pa.Table.from_batches(held)
