"""Grouping of spelling variants: each rare word is led back to the common word it is one letter away from.

Letters fall into groups, and a word's frequency vector counts its letters of
each group. One inserted, deleted or replaced letter raises one count by one at
most and lowers one by one at most. Words are therefore arranged in a trie by
length and successive counts, and a depth-first search goes down it with a
budget of one surplus and one deficit. Words that it reaches are verified
letter by letter.

The trie is cut into parts by length and its first counts. A part that has too
many words for one task is cut again, and every word is looked up in each part
that its budget can reach. Two words of one length meet once: the search starts
from the one with the smaller vector. Only counts and the best neighbour of
each word leave a part.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.stored import store

# Letters of about equal frequency in western European languages; all others are the last group.
GROUPS = ("e", "n", "i", "t", "a", "s", "r", "o", "hd", "lu", "cmg", "pbfvwkzqxyj")
PART_WORDS = 1 << 14  # wanted words in a part of the trie
PART_CHARS = 1 << 20  # letters that a task holds of a part, and of the words looked up in it
_FEW = 512  # word pairs that are verified at once instead of going further down
_NEAR = "word string, n_near long, form_n long, form string"


def words_of(text: Column) -> Column:
    """Array of the runs of Latin letters in a text, with A to Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    return F.transform(runs, lambda run: F.when(
        run.rlike("[A-Z]"), F.translate(run, string.ascii_uppercase, string.ascii_lowercase)).otherwise(run))


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def _vectors(letters: np.ndarray) -> np.ndarray:
    """Frequency vectors of words of one length."""
    group = np.full(256, len(GROUPS))
    for n, members in enumerate(GROUPS):
        group[[ord(c) for c in members]] = n
    groups = group[np.where(letters < 256, letters, 255)]
    return np.stack([(groups == n).sum(axis=1) for n in range(len(GROUPS))], axis=1)


class _Part:
    """The words of one part of the trie, all of one length."""

    def __init__(self, words: list[str], counts: np.ndarray, length: int):
        letters = _letters(words, length)
        vectors = _vectors(letters)
        order = np.lexsort(vectors.T[::-1])
        self.words, self.counts, self.length = np.array(words, object)[order], counts[order], length
        self.letters, self.vectors = letters[order], vectors[order]

    def candidates(self, vectors: np.ndarray, longer: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of looked-up words and of words here that the budget lets them reach.

        The state of a search is 0 before its surplus is spent, 1 while it still has a deficit, and 2 after that.
        """
        def descend(level: int, low: int, high: int, alive: np.ndarray, state: np.ndarray):
            if len(alive) * (high - low) <= _FEW or level == len(GROUPS):
                yield np.repeat(alive, high - low), np.tile(np.arange(low, high), len(alive))
                return
            column = self.vectors[low:high, level]
            cuts = [0, *(np.flatnonzero(np.diff(column)) + 1), high - low]
            wanted = vectors[alive, level]
            for start, end in zip(cuts, cuts[1:], strict=False):
                more = column[start] - wanted
                surplus, deficit = (more == 1) & (state == 0), (more == -1) & (state == 1)
                on = np.flatnonzero((more == 0) | surplus | deficit)
                if len(on):
                    spent = np.where(surplus[on], 2 if longer else 1, np.where(deficit[on], 2, state[on]))
                    yield from descend(level + 1, low + start, low + end, alive[on], spent)

        yield from descend(0, 0, len(self.words), np.arange(len(vectors)), np.zeros(len(vectors), np.int8))

    def look_up(self, words: list[str], counts: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
        """Near words of `words` here, counted for both sides."""
        letters, longer = _letters(words, length), self.length > length
        vectors, names = _vectors(letters), np.array(words, object)
        found, size = [], 0
        most = max(1, (PART_CHARS * 4) // self.length)
        verified = []
        for pair in self.candidates(vectors, longer):
            found.append(pair)
            size += len(pair[0])
            if size >= most:
                verified.append(self._verify(found, letters, vectors, names, longer, most))
                found, size = [], 0
        if found:
            verified.append(self._verify(found, letters, vectors, names, longer, most))
        if verified:
            one, other = (np.concatenate(side) for side in zip(*verified, strict=True))
            if len(one):
                yield _best(np.concatenate([names, self.words]), np.concatenate([counts, self.counts]), one, other + len(names))

    def _verify(self, found: list, letters, vectors, names, longer: bool, most: int) -> tuple[np.ndarray, np.ndarray]:
        one, other = (np.concatenate(side) for side in zip(*found, strict=True))
        kept = []
        for start in range(0, len(one), most):
            a, b = letters[one[start:start + most]], self.letters[other[start:start + most]]
            if longer:
                same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
                same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
                kept.append(same_start + same_end >= a.shape[1])
            else:
                kept.append((a != b).sum(axis=1) == 1)
        kept = np.concatenate(kept)
        one, other = one[kept], other[kept]
        if not longer and len(one):
            apart = self.vectors[other] - vectors[one]
            first = apart[np.arange(len(one)), (apart != 0).argmax(axis=1)]
            kept = (first > 0) | ((first == 0) & (names[one] < self.words[other]))
            one, other = one[kept], other[kept]
        return one, other


def _best(words: np.ndarray, counts: np.ndarray, one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """For all words of some pairs: how many they are near to, and the most frequent of these."""
    owner, near = np.concatenate([one, other]), np.concatenate([other, one])
    used, near = np.unique(near, return_inverse=True)
    rank = np.empty(len(used), np.int64)
    rank[np.argsort(words[used])] = np.arange(len(used))
    order = np.lexsort((rank[near], -counts[used[near]], owner))
    owner, near = owner[order], used[near[order]]
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    return pa.record_batch({
        "word": pa.array(words[owner[first]], pa.string()), "n_near": np.diff(np.append(first, len(owner))),
        "form_n": counts[near[first]], "form": pa.array(words[near[first]], pa.string())})


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts arrive one after the other, the words of each before those looked up in it, and these by length."""
    cell, part, held, size = None, None, [], 0

    def finish() -> Iterator[pa.RecordBatch]:
        nonlocal part, held, size
        if held:
            rows = pa.Table.from_batches(held)
            words, counts = rows.column("word").to_pylist(), rows.column("n").to_numpy()
            if cell[2] == 0:
                part = _Part(words, counts, cell[3])
            elif part:
                yield from part.look_up(words, counts, cell[3])
        held, size = [], 0

    for batch in batches:
        keys = list(zip(*(batch.column(name).to_pylist() for name in ("part", "piece", "side", "length")), strict=True))
        start = 0
        for end in range(1, len(keys) + 1):
            if end < len(keys) and keys[end] == keys[start]:
                continue
            if keys[start] != cell:
                yield from finish()
                if cell is None or keys[start][:2] != cell[:2]:
                    part = None
                cell = keys[start]
            held.append(batch.slice(start, end - start))
            size += (end - start) * cell[3]
            if cell[2] == 1 and size >= PART_CHARS:
                yield from finish()
            start = end
    yield from finish()


def _near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) of every word that has near words: their number and the most frequent one."""
    total = words.count()
    levels = min(len(GROUPS), max(1, math.ceil(math.log(max(total / PART_WORDS, 1), 3.5)) - 1))
    counts = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in GROUPS[:levels]]
    known = words.select("word", "n", F.length("word").alias("length"), F.array(*counts).alias("counts"))

    def part(longer: int, up: int | None = None, down: int | None = None) -> Column:
        moved = [F.get("counts", F.lit(k)) + (int(k == up) - int(k == down)) for k in range(levels)]
        return F.concat_ws(",", F.col("length") + longer, *moved)

    reached = [part(0), part(1), *(part(longer, up) for longer in (0, 1) for up in range(levels)),
               *(part(0, up, down) for up, down in combinations(range(levels), 2))]
    members = known.select(part(0).alias("part"), "word", "n", "length")
    sizes = members.groupBy("part").agg(F.ceil(F.sum("length") / PART_CHARS).alias("pieces"))
    members = members.join(sizes, "part").select(
        "part", F.pmod(F.xxhash64("word"), "pieces").alias("piece"), F.lit(0).alias("side"), "length", "word", "n")
    looked_up = known.select(F.explode(F.array(*reached)).alias("part"), "word", "n", "length").join(sizes, "part").select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), F.lit(1).alias("side"), "length", "word", "n")
    cells = members.union(looked_up).repartition("part", "piece").sortWithinPartitions("part", "piece", "side", "length")
    return cells.mapInArrow(_search, _NEAR).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of `min_length` letters or more that occurs `min_count` times or more.

    `words` has one row per occurrence in the column `word`; null words and
    other columns are not read. `n` counts the occurrences, and `n_near` the
    words one inserted, deleted or replaced letter away. `form` is the most
    frequent of these, the first in code-point order of equally frequent ones,
    if it occurs `ratio` times as often as the word; else it is null, and so is
    its count `form_n`. `root` is where the forms of forms end: the word itself
    if it has none.
    """
    known = store(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = _near_words(known)
    rows = store(known.join(near, "word", "left").withColumn("known", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))).select(
        "word", F.when(F.col("known"), F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("known"), F.col("form_n")).alias("form_n")), "near-words")

    # Every step to a form multiplies the count, so chains are short, and each round doubles the steps taken.
    steps = math.log(max(rows.agg(F.max("n")).first()[0] or 1, 1), ratio) + 1
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
