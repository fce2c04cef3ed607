"""Spelling variants against comparisons of all pairs. All words are made up for these tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from docweave.llm import spelling_variants as variants
from docweave.llm.spelling_variants import spelling_variants, words_of


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def _expected(words, ratio=10):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n > 1}
    near = {w: sorted((v for v in counts if _near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: found[0] if found and counts[found[0]] >= ratio * counts[w] else None for w, found in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts)


def _check(spark, words):
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, part string")
    assert sorted(map(tuple, spelling_variants(rows).collect())) == _expected(words)


def test_variants_equal_brute_force(spark, monkeypatch):
    chance = random.Random(4)
    words = []
    for _ in range(40):
        word = "".join(chance.choices("entisarohé", k=chance.randrange(6, 12)))
        words += [word] * chance.choice([2, 30, 400])
        for _ in range(12):
            at = chance.randrange(len(word))
            near = chance.choice([word[:at] + word[at + 1:], word[:at] + chance.choice("enxÀ") + word[at:], word[:at] + chance.choice("enxÿ") + word[at + 1:]])
            words += [near] * chance.choice([1, 2, 3, 20])
    words += [None, "", "short", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa", "日本語日本語日", "日本語日本語日", "日本語日本語本", "日本語日本語本"]
    words += ["x" * 3000] * 40 + ["x" * 2999] * 3
    _check(spark, words)
    monkeypatch.setattr(variants, "PART_WORDS", 10)  # a trie in many parts
    monkeypatch.setattr(variants, "_FEW", 0)
    _check(spark, words)


def test_chains_of_forms_end_at_one_root(spark):
    _check(spark, ["letters"] * 2500 + ["letterz"] * 220 + ["letteez"] * 21 + ["letteeez"] * 2)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_a_text(spark):
    rows = spark.createDataFrame([("Über DAS große É-mail's x2y",), (None,)], "text string")
    assert [r[0] for r in rows.select(words_of(F.col("text"))).collect()] == [["Über", "das", "große", "É", "mail", "s", "x", "y"], []]
