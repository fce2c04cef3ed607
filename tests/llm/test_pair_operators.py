"""Near-duplicates and neighbours against brute force. All rows are made up for these tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from docweave.llm import families
from docweave.llm.components import components
from docweave.llm.embedding_duplicates import embedding_duplicates, polytope_buckets, rotations_for, tables_for
from docweave.llm.near_duplicates import near_duplicates
from docweave.llm.nearest_neighbours import nearest_neighbours


def _roots(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_paths_stars_and_loops(spark):
    links = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 140)] + [(50, 50), (60, None), (71, 70), (70, 71)]
    found = dict(components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {**{n: 0 for n in range(1, 31)}, **{n: 100 for n in range(101, 140)}, 71: 70}
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def _shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def _check_documents(spark, texts, words, percent):
    rows = spark.createDataFrame([(n, text, 5, "x") for n, text in enumerate(texts)], "doc_id long, text string, id int, same string")
    sets = [_shingles(text, words) for text in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = _roots(range(len(sets)), links)
    assert sorted(map(tuple, near_duplicates(rows, words, percent).collect())) == [(n, len(s), root[n]) for n, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(families, "BLOCK_ROWS", 16)  # so that the large group spans several blocks
    chance = random.Random(3)
    vocabulary = [f"w{n}" for n in range(3000)]
    texts = [None, "", " \n", "one", "ONE", "two words", "Two  words", "é x", "É x"]
    for copies in (60, 5, 2, 1):
        base = chance.choices(vocabulary, k=150)
        for _ in range(copies):
            words = list(base)
            for _ in range(chance.randrange(12)):
                words[chance.randrange(len(words))] = chance.choice(vocabulary)
            texts.append(" ".join(words))
    texts += texts[-9:]
    _check_documents(spark, texts, 3, 85)
    _check_documents(spark, texts, 5, 80)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _vectors(seed):
    chance = np.random.default_rng(seed)
    rows = chance.normal(size=(150, 24)).astype(np.float32)
    near = rows[:60] + 0.2 * chance.normal(size=(60, 24)).astype(np.float32)
    group = rows[0] + 0.1 * chance.normal(size=(40, 24)).astype(np.float32)
    return [row.tolist() for row in np.concatenate([rows, near, group, rows[:5], rows[:3] * 2])]


_BAD = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]


def test_vector_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(families, "BLOCK_ROWS", 16)
    good = _vectors(1)
    data = [*good, *_BAD, [1.0, 2.0]]
    rows = spark.createDataFrame([(n, v, 1) for n, v in enumerate(data)], "vec_id long, embedding array<float>, weight int")
    unit = np.array(good) / np.linalg.norm(np.array(good), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = _roots(range(len(data)), np.argwhere(linked).tolist())
    want = [(n, int(linked[n].sum()) if n < len(good) else 0, root[n]) for n in range(len(data))]
    assert sorted(map(tuple, embedding_duplicates(rows).collect())) == want
    assert embedding_duplicates(rows.limit(0)).count() == 0


def test_pairs_share_a_bucket_in_tables_of_any_size_and_dimension():
    chance = np.random.default_rng(9)
    for dim in (4, 64, 384):
        for rows in (10_000, 10_000_000, 10**10):
            one, other = chance.normal(size=(2, 400, dim))
            one /= np.linalg.norm(one, axis=1)[:, None]
            other -= (one * other).sum(axis=1)[:, None] * one
            other = 0.951 * one + (1 - 0.951**2) ** 0.5 * other / np.linalg.norm(other, axis=1)[:, None]
            rotations = rotations_for(rows)
            keys = polytope_buckets(np.concatenate([one, other]).astype(np.float32), rotations, tables_for(rotations, dim, 0.95))
            assert np.mean([bool(set(a) & set(b)) for a, b in zip(keys[:400], keys[400:], strict=True)]) >= 0.99


def test_duplicates_in_a_bucket_whose_smallest_row_is_unlike(spark, monkeypatch):
    """Of 400 loosely similar vectors that all share one bucket, each of the last 200 is a near copy of one before."""
    monkeypatch.setattr("docweave.llm.embedding_duplicates.polytope_buckets", lambda vectors, *_: np.zeros((len(vectors), 1), np.int64))
    monkeypatch.setattr(families, "BLOCK_ROWS", 64)
    chance = np.random.default_rng(4)
    rows = chance.normal(size=32) + 0.7 * chance.normal(size=(200, 32))
    data = np.concatenate([rows, rows + 0.1 * chance.normal(size=rows.shape)]).astype(np.float32)
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    root = _roots(range(len(data)), np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist())
    assert len(set(root.values())) > 150
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id long, embedding array<float>")
    found = embedding_duplicates(table).select("vec_id", "component_id").collect()
    assert dict(map(tuple, found)) == root


def test_documents_in_a_bucket_whose_smallest_one_is_unlike(spark, monkeypatch):
    monkeypatch.setattr("docweave.llm.near_duplicates._bands", lambda found: np.zeros((len(found), 1), np.int64))
    chance = random.Random(8)
    texts = []
    for _ in range(60):
        words = [f"w{chance.randrange(900)}" for _ in range(200)]
        texts += [" ".join(words), " ".join([*words[:-4], "other", "ending"])]
    _check_documents(spark, texts, 3, 85)


def test_neighbours_equal_brute_force_with_ties(spark):
    good = _vectors(2)
    rows = spark.createDataFrame([(n, v, 1) for n, v in enumerate([*good, *_BAD, [1.0, 2.0]])], "vec_id long, embedding array<float>, tile int")
    found = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 5 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    x = np.array(good)
    for query in range(0, len(good), 5):
        score = (x * x[query]).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (x[query] ** 2).sum())
        order = [n for n in np.lexsort((np.arange(len(x)), -score.round(12))) if n != query][:7]
        assert np.allclose([s for _, s in found[query]], score[order], atol=1e-12)
        assert {n for n, _ in found[query]} == set(order) or np.isclose(score[order[-1]], sorted(score)[-9], atol=1e-12)
    assert set(found) == set(range(0, len(good), 5))
    few = rows.where("vec_id < 3")
    assert nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(rows.limit(0), F.col("vec_id") == 0).count() == 0
