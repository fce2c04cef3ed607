"""The prefix trie of a collection of conversations.

A node stands for a sequence of turns that conversations start with, so shared
openings show up as nodes with many members, and what a cache of shared
prefixes would save can be read off the tree.

Every prefix is named by a digest chained from turn to turn. Counts that belong
to one node come from ordinary aggregations. Sums over subtrees come from node
tables: each task takes whole conversations, gives the distinct prefixes on
their paths a slot each by a minimal perfect hash, scatters the nodes' values
into flat arrays, and adds them up through the array of parent slots, deepest
nodes first. A node's value is counted on the path of its smallest member
alone, so partial sums of different tasks simply add up, and conversations can
be dealt out freely: a prefix that a large part of them share burdens no task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.shingles import scatter_bits
from docweave.llm.stored import store

TABLE_ROWS = 1 << 18  # rows of one node table
MEMBERS = 1 << 16  # range of conversation ids that are listed in one value
_ROOT = bytes(16)
_STEPS = "conv_id long, depth long, node binary, parent binary, size long, last boolean"


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the digests of each conversation's turns; a turn is `last` when the next row starts another conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("size", pa.int64()), ("last", pa.bool_())])
    step = None
    for batch in batches:
        done = []
        for conv_id, content, size in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "content", "size")), strict=True):
            if step is None or conv_id != step[0]:
                if step:
                    done.append((*step, True))
                step = (conv_id, 0, _ROOT, None, 0)
            if content is not None:
                done.append((*step, False))
                step = (conv_id, step[1] + 1, hashlib.blake2b(step[2] + content, digest_size=16).digest(), step[2], size)
        yield _batch(done, schema)
    if step:
        yield _batch([(*step, True)], schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema)


class SlotTable:
    """A minimal perfect hash: distinct 128-bit keys, given as pairs of 64-bit words, to the slots 0 to n - 1.

    Keys that are alone at their place of a level stay there, and the others go
    on to the next, smaller level. The key of every slot is kept, so a key
    that is not in the table is recognised.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros_like(keys)
        left, taken = keys, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            self.levels.append(slots)
            settled = alone[place]
            self.keys[slots[place[settled]]] = left[settled]
            taken += int(settled.sum())
            left = left[~settled]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scatter_bits(keys[:, 0] + scatter_bits(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 for one that is not in the table."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            at = slots[self._place(keys[left], level, len(slots))]
            found[left[at >= 0]] = at[at >= 0]
            left = left[at < 0]
        inside = found >= 0
        inside[inside] = (self.keys[found[inside]] == keys[inside]).all(axis=1)
        return np.where(inside, found, -1)


def _words(digests: pa.Array) -> np.ndarray:
    """16-byte digests as pairs of 64-bit words; null counts as zeros followed by a one, which names no node."""
    return np.frombuffer(b"".join(d.as_py() or bytes(15) + b"\1" for d in digests), np.uint64).reshape(-1, 2)


def _subtree_sums(rows: pa.Table, carried: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct nodes of some paths, and their sums over the subtrees that these paths cover.

    `carried` is what deeper turns of the first row's conversation, dealt with before, hold.
    """
    node, parent = _words(rows.column("node").combine_chunks()), _words(rows.column("parent").combine_chunks())
    _, first = np.unique(node.view([("a", np.uint64), ("b", np.uint64)])[:, 0], return_index=True)
    table = SlotTable(node[first])
    slot, above, depth = table.find(node), np.full(len(first), -1), np.zeros(len(first), np.int64)
    above[slot[first]], depth[slot[first]] = table.find(parent[first]), rows.column("depth").to_numpy()[first]
    sums = np.zeros((len(first), 2), np.int64)
    np.add.at(sums, slot, np.stack([rows.column("leaf").to_numpy(), rows.column("saved").to_numpy()], axis=1))
    sums[slot[0]] += carried
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[above[level] >= 0]
        np.add.at(sums, above[level], sums[level])
    return table.keys, sums


def _accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, carried = [], 0, np.zeros(2, np.int64)
    open_conversation = None

    def flush() -> pa.RecordBatch:
        nonlocal held, size, carried, open_conversation
        rows = pa.Table.from_batches(held)
        conversations = rows.column("conv_id").to_numpy()
        keys, sums = _subtree_sums(rows, carried if conversations[0] == open_conversation else np.zeros(2, np.int64))
        # The last conversation may go on with its earlier turns, which hold all that lies below them.
        last = conversations == conversations[-1]
        below = np.array([rows.column(name).to_numpy()[last].sum() for name in ("leaf", "saved")])
        carried = below + (carried if last[0] and conversations[0] == open_conversation else 0)
        open_conversation = conversations[-1]
        held, size = [], 0
        return pa.record_batch({"node": pa.array([key.tobytes() for key in keys], pa.binary()), "n_leaves": sums[:, 0], "saved_tokens": sums[:, 1]})

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= TABLE_ROWS:
            yield flush()
    if held:
        yield flush()


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per node over its lists of members, which arrive in order."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, members in zip(batch.column("node").to_pylist(), batch.column("members").to_pylist(), strict=True):
            if key != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256()
            else:
                running.update(b",")
            running.update(members.encode())
        yield _batch(done, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
    if running:
        yield _batch([(node, running.hexdigest())], pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    `turns` has conv_id, turn, role and text. Turns follow each other by `turn`,
    a missing number first and equal numbers in an order that depends on role
    and text alone; null roles and texts are empty. `conversations` may name
    further conversations by conv_id, so that those without turns count too.
    Other columns are not read. Without conversations there are no rows.

    A node's members are the conversations that start with its turns:

    * conv_id, depth: the smallest member, and the number of turns
    * parent_conv_id: the parent node's conv_id, null for the root
    * n_convs, n_children, n_leaves: members, child nodes, and childless nodes in the subtree
    * saved_tokens: what sharing saves in the subtree, in bytes of UTF-8 text: a
      node's last text counts once for every member but the first
    * ends_sha256: checksum of the members that end here, their ids in ascending order joined by commas
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))).alias("content"),
        F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.union(conversations.select(
            F.col("conv_id").cast("long"), F.lit(None).cast("long"), F.lit(None).cast("binary"), F.lit(0).cast("long")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    steps = store(ordered.mapInArrow(_walk, _STEPS), "conversation-steps")

    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("size").alias("size"))
    nodes = store(nodes, "conversation-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))

    values = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    paths = steps.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").join(values, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "node", "parent", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("leaf", "saved")])
    sums = paths.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).mapInArrow(
        _accumulate, "node binary, n_leaves long, saved_tokens long").groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    # Members that end at a node are listed by ranges of ids, so one node's list never has to fit into a value.
    ends = steps.where("last").groupBy("node", F.floor(F.col("conv_id") / MEMBERS).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("members"))
    ends = ends.repartition("node").sortWithinPartitions("node", "range").select("node", "members").mapInArrow(
        _digest_members, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
