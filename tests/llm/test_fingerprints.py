"""Fingerprints against counted terms and all-pairs distances. All texts are made up for these tests."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from docweave.llm import fingerprints as simhash
from docweave.llm.fingerprints import close_fingerprints, fingerprints, likeness


def _cosine(one, other):
    def count(text):
        words = text.lower().split()
        found = Counter()
        for word, follower in zip(words, [*words[1:], ""], strict=True):
            found[word, follower] += min(len(word) + len(follower), 15)
        return found

    a, b = count(one), count(other)
    return sum(n * b[t] for t, n in a.items()) / math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))


def test_likeness_follows_the_cosine_of_terms(spark):
    chance = random.Random(1)
    words = [f"w{n}" * chance.randrange(1, 4) for n in range(400)]
    pairs = []
    for n in range(60):
        text = chance.choices(words, k=300)
        keep = 5 * n
        pairs.append((n, " ".join(text), " ".join([*text[:keep], *chance.choices(words, k=300 - keep)])))
    rows = spark.createDataFrame(pairs, "id long, one string, other string")
    found = fingerprints(rows, ["id"], "one").join(
        fingerprints(rows, ["id"], "other").withColumnRenamed("fingerprint", "second"), "id").select(
        "id", likeness(F.col("fingerprint"), F.col("second")).alias("near")).collect()
    errors = [abs(near - _cosine(*pairs[n][1:])) for n, near in map(tuple, found)]
    assert len(errors) == 60 and max(errors) < 0.45 and sum(errors) / 60 < 0.12


def test_equal_texts_and_odd_texts(spark):
    texts = [None, "", " !? ", "one", "One", "one two", "ONE, two", "é è", "x " * 50000, "x " * 50000]
    rows = spark.createDataFrame([(n, text, "clash", 1) for n, text in enumerate(texts)], "id long, text string, fingerprint string, _words int")
    found = dict(map(tuple, fingerprints(rows, ["id"]).collect()))
    assert len(found) == len(texts) and all(len(f) == 32 for f in found.values())
    assert found[0] == found[1] == found[2] == "0" * 32
    assert found[3] == found[4] != found[5] == found[6]
    assert found[8] == found[9]
    assert fingerprints(rows.limit(0), ["id"]).count() == 0


def _check_close(spark, values, radius):
    rows = spark.createDataFrame([(n, None if v is None else f"{v:032x}", 1) for n, v in enumerate(values)], "id long, fingerprint string, n_close int")
    near = [[m for m, w in enumerate(values) if m != n and v is not None and w is not None and (v ^ w).bit_count() <= radius] for n, v in enumerate(values)]
    want = [(n, len(found), min([n, *found])) for n, found in enumerate(near)]
    assert sorted(map(tuple, close_fingerprints(rows, "id", radius).collect())) == want


def test_close_fingerprints_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 16)  # so that the large family is met in several groups
    chance = random.Random(2)

    def changed(value, most):
        for bit in chance.sample(range(128), chance.randrange(most + 1)):
            value ^= 1 << bit
        return value

    base = [chance.getrandbits(128) for _ in range(40)]
    values = [None, 0, (1 << 128) - 1, *base, *(changed(v, 6) for v in base for _ in range(3)), *(changed(base[0], 3) for _ in range(120)), *[base[1]] * 30]
    _check_close(spark, values, 3)
    _check_close(spark, values, 0)
    _check_close(spark, values[:60], 6)
    _check_close(spark, [None], 3)
