"""Best-fit packing of documents into training sequences.

Sequences (bins) hold a fixed number of tokens. Documents are placed by
decreasing length into the fullest bin that still has room for them and is
compatible: a bin takes no two copies of one text, and only a few documents of
one source. Bins are ordered by what is left in them and carry bitmaps of the
sources and duplicate clusters they hold; the search goes on from the tightest
bin to the next until one is compatible.

Rows are dealt at random into groups of bounded size, and every group is packed
on its own, so hot sources and groups of copies spread over all tasks. Only
lengths and hashes travel, no texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.stored import sorted_groups

CAPACITY = 2048
PER_SOURCE = 8
GROUP_ROWS = 8192
_PACKED = "doc_id long, piece int, start long, tokens long, bin long, position int"


class _Bins:
    """Open bins by remaining room; `levels` has a bit for every amount of room that some bin has."""

    def __init__(self, capacity: int):
        self.capacity, self.levels, self.count = capacity, 0, 0
        self.by_room: dict[int, dict[int, list[tuple[int, int, int]]]] = defaultdict(lambda: defaultdict(list))

    def place(self, tokens: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a document into the tightest compatible bin, or a new one; returns the bin and the position in it.

        `source` has all bits of the document's source; it takes the lowest that is free in the bin.
        """
        room, rest = tokens, self.levels >> tokens
        while rest:
            step = (rest & -rest).bit_length() - 1
            room, rest = room + step, rest >> step
            for sources, bins in self.by_room[room].items():
                if free := source & ~sources:
                    for k, (number, held, clusters) in enumerate(bins):
                        if not clusters & cluster:
                            bins[k] = bins[-1]
                            bins.pop()
                            self.tidy(room, sources)
                            self.keep(room - tokens, number, held + 1, sources | free & -free, clusters | cluster)
                            return number, held
            room, rest = room + 1, rest >> 1
        self.count += 1
        self.keep(self.capacity - tokens, self.count - 1, 1, source & -source, cluster)
        return self.count - 1, 0

    def tidy(self, room: int, sources: int) -> None:
        if not self.by_room[room][sources]:
            del self.by_room[room][sources]
            if not self.by_room[room]:
                self.levels &= ~(1 << room)

    def keep(self, room: int, number: int, held: int, sources: int, clusters: int) -> None:
        if room:
            self.by_room[room][sources].append((number, held, clusters))
            self.levels |= 1 << room


def _pack(capacity: int, per_source: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["group"]):
            number = group.column("group")[0].as_py() << 32
            copies = Counter(group.column("cluster").to_pylist())
            cluster_bits = {key: 1 << k for k, key in enumerate(sorted(key for key, n in copies.items() if n > 1))}
            source_bits: dict[int, int] = {}
            bins, out = _Bins(capacity), []
            pieces = []
            for row in group.select(["doc_id", "tokens", "source", "cluster"]).to_pylist():
                full, rest = divmod(row["tokens"], capacity)
                pieces += [(capacity, piece, row) for piece in range(full)]
                if rest or not full:
                    pieces.append((rest, full, row))
            pieces.sort(key=lambda piece: -piece[0])
            for tokens, piece, row in pieces:
                # Each source owns `per_source` bits, and every document of it in a bin holds one of them.
                source = source_bits.setdefault(row["source"], ((1 << per_source) - 1) << (len(source_bits) * per_source))
                at, position = bins.place(tokens, source, cluster_bits.get(row["cluster"], 0))
                out.append((row["doc_id"], piece, piece * capacity, tokens, number + at, position))
            names = (("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()),
                     ("bin", pa.int64()), ("position", pa.int32()))
            yield pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(names, zip(*out, strict=True), strict=True)})

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """(doc_id, piece, start, tokens, bin, position): where every piece of every document goes.

    `docs` has doc_id, text and source. A document's length is its number of
    words, split at white space. A document longer than `capacity` is cut into
    pieces; `start` is the first word of the piece, so no word is lost. Equal
    texts never share a bin, nor do more than `per_source` documents of one
    source. Null, empty and blank texts have length 0: they take no room and
    still get a bin. A null source counts as a source. Other columns are not read.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    rows = docs.select("doc_id", words.alias("tokens"), F.xxhash64("source").alias("source"), F.xxhash64("text").alias("cluster"))
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit("pack")), F.lit(groups)))
    return dealt.repartition(groups, "group").sortWithinPartitions("group", "doc_id", "cluster").mapInArrow(_pack(capacity, per_source), _PACKED)
