"""Document fingerprints by SimHash, and the search for close ones.

A text's terms are its pairs of neighbouring words. Each term hashes to 128
bits and votes for or against every bit of the fingerprint, with a weight that
grows with its length, since long words tell more about a text than short
ones. Texts that share most of their terms agree in most bits, and the share of
equal bits gives back the cosine between their weighted term counts.

Fingerprints within a Hamming radius r are found by block tables: the bits are
cut into r + 2 blocks, and r differing bits leave two blocks at least
untouched. There is one table for each pair of blocks, led by those two, so
close fingerprints meet under an equal key in one of them.

Everything is built from DataFrame functions. Votes are added up before
anything is shuffled, so only sums leave a task, never terms.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.stored import join_few, store

BITS = 128
GROUP = 512  # fingerprints that one row of a block table is compared with at once
_LANES = 0x0000000100000001  # two vote counters of 32 bits share one long
_LOW = 0xFFFFFFFF


def _terms(text: Column) -> tuple[Column, Column]:
    """The words of a text, and (hash, weight) of all pairs of neighbours in the column `_words`; the last word stands alone."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def term(word: Column, place: Column) -> Column:
        follower = F.get(F.col("_words"), place + 1)
        return F.struct(F.xxhash64(word, follower).alias("hash"),
                        F.least(F.length(word) + F.coalesce(F.length(follower), F.lit(0)), F.lit(15)).cast("long").alias("weight"))

    return words, F.transform("_words", term)


def _packed(counters: list[Column], total: Column) -> Column:
    """64 bits from 32 sums of paired counters: a bit is set where more than half of the weight voted for it."""
    bits = [F.shiftleft((c.bitwiseAND(F.lit(_LOW)) * 2 > total).cast("long"), k) for k, c in enumerate(counters)]
    bits += [F.shiftleft((F.shiftrightunsigned(c, 32) * 2 > total).cast("long"), k + 32) for k, c in enumerate(counters)]
    return reduce(Column.bitwiseOR, bits)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint): one fingerprint of 32 hexadecimal digits for each text.

    Equal texts have equal fingerprints. A null text and one without letters or
    digits have the fingerprint of all zeros. Upper and lower case count as the
    same. Rows with equal keys are taken as parts of one text. Other columns
    are not read.
    """
    named = [F.col(key).alias(f"_key{n}") for n, key in enumerate(keys)]
    words, terms = _terms(F.col(text))
    votes = texts.select(*named, words.alias("_words")).select(
        *[f"_key{n}" for n in range(len(keys))], F.explode_outer(terms).alias("_term")).select(
        *[f"_key{n}" for n in range(len(keys))], F.col("_term.hash").alias("_first"), F.col("_term.weight").alias("_weight"))
    votes = votes.withColumn("_second", F.xxhash64("_first"))
    counters = {f"_{half}{k}": F.sum(F.shiftrightunsigned(f"_{half}", k).bitwiseAND(F.lit(_LANES)) * F.col("_weight"))
                for half in ("first", "second") for k in range(32)}
    sums = votes.groupBy(*[f"_key{n}" for n in range(len(keys))]).agg(
        F.coalesce(F.sum("_weight"), F.lit(0)).alias("_total"), *[F.coalesce(c, F.lit(0)).alias(name) for name, c in counters.items()])
    halves = [F.lpad(F.hex(_packed([F.col(f"_{half}{k}") for k in range(32)], F.col("_total"))), 16, "0") for half in ("first", "second")]
    return sums.select(*[F.col(f"_key{n}").alias(key) for n, key in enumerate(keys)], F.lower(F.concat(*halves)).alias("fingerprint"))


def _half(fingerprint: Column, start: int) -> Column:
    return F.conv(F.substring(fingerprint, start, 16), 16, -10).cast("long")


def _distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their fingerprints: 1 for equal ones, about 0 for texts without common terms.

    The value estimates the cosine of the weighted term counts, give or take 0.1.
    """
    apart = _distance(_half(one, 1), _half(one, 17), _half(other, 1), _half(other, 17))
    return F.greatest(F.lit(0.0), F.cos(apart * F.lit(pi / BITS)))


def _tables(radius: int) -> list[tuple[int, int]]:
    """The leading bits of every block table, as a mask for each half of the fingerprint."""
    edges = [BITS * n // (radius + 2) for n in range(radius + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [tuple((half ^ (1 << 63)) - (1 << 63) for half in (mask >> 64, mask & ((1 << 64) - 1))) for mask in masks]


def close_fingerprints(rows: DataFrame, key: str, radius: int = 3) -> DataFrame:
    """(key, n_close, first_close): how many other rows lie within the radius, and the smallest key among them and the row itself.

    `rows` has the key and `fingerprint`, a null of which is close to nothing.
    `radius` is 20 at most.
    Rows with the same fingerprint are searched for once. No pair of rows
    becomes a row: members of a large bucket meet each other in groups, and
    only counts and smallest keys leave a comparison.
    """
    marked = rows.select(
        F.col(key).alias("_key"), _half(F.col("fingerprint"), 1).alias("_high"), _half(F.col("fingerprint"), 17).alias("_low"))
    texts = marked.where("_high IS NOT NULL").groupBy("_high", "_low").agg(F.count("*").alias("_n"), F.min("_key").alias("_least"))
    tables = _tables(radius)
    masks = F.array(*[F.struct(F.lit(high).alias("high"), F.lit(low).alias("low")) for high, low in tables])
    # A bucket is a table and the leading bits there, hashed into one number that keeps the table.
    lead = F.xxhash64(F.col("_high").bitwiseAND(F.col("_mask.high")), F.col("_low").bitwiseAND(F.col("_mask.low")))
    placed = texts.select("_high", "_low", F.posexplode(masks).alias("_table", "_mask")).select(
        "_high", "_low", F.shiftleft(lead, 8).bitwiseOR(F.col("_table").cast("long")).alias("_bucket"))
    shared = placed.groupBy("_bucket").agg(F.count("*").alias("_size")).where("_size > 1")
    members = join_few(placed, store(shared, "fingerprint-buckets"), "_bucket").join(texts, ["_high", "_low"])
    groups = members.groupBy("_bucket", F.pmod(F.xxhash64("_high", "_low"), F.ceil(F.col("_size") / GROUP)).alias("_group")).agg(
        F.collect_list(F.struct("_high", "_low", "_n", "_least")).alias("_others"))

    def found_here(other: Column) -> Column:
        """Close, unequal, and with equal leading bits in this table but in none before it."""
        high, low = F.col("_high").bitwiseXOR(other["_high"]), F.col("_low").bitwiseXOR(other["_low"])
        apart, table = F.bit_count(high) + F.bit_count(low), F.col("_bucket").bitwiseAND(F.lit(255)).cast("int")

        def meet(mask: Column) -> Column:
            return (high.bitwiseAND(mask["high"]) == 0) & (low.bitwiseAND(mask["low"]) == 0)

        return (apart > 0) & (apart <= radius) & meet(F.get(masks, table)) & ~F.exists(F.slice(masks, F.lit(1), table), meet)

    met = members.join(groups, "_bucket").select("_high", "_low", F.filter("_others", found_here).alias("_found")).where(F.size("_found") > 0)
    close = met.groupBy("_high", "_low").agg(
        F.sum(F.aggregate("_found", F.lit(0).cast("long"), lambda total, other: total + other["_n"])).alias("_near"),
        F.min(F.array_min(F.transform("_found", lambda other: other["_least"]))).alias("_first"))
    known = texts.join(close, ["_high", "_low"], "left").select(
        "_high", "_low", (F.col("_n") - 1 + F.coalesce("_near", F.lit(0))).alias("n_close"), F.least("_least", "_first").alias("first_close"))
    return marked.join(known.where("n_close > 0"), ["_high", "_low"], "left").select(
        F.col("_key").alias(key), F.coalesce("n_close", F.lit(0)).cast("long").alias("n_close"), F.coalesce("first_close", "_key").alias("first_close"))
