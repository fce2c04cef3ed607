"""Sharding, mixing and packing. All rows are made up for these tests."""

import random
from collections import Counter, defaultdict

import pytest

from docweave.llm.mixing import mix, mixing_plan, rake
from docweave.llm.packing import pack_documents
from docweave.llm.sharding import assign_shards
from docweave.llm.stored import drop_few


@pytest.mark.parametrize("rows", [0, 3, 8, 1003])
def test_shards_are_even_and_slots_gapless(spark, rows):
    table = spark.range(rows).selectExpr("IF(id < 200, NULL, id) AS key", "id", "'x' AS slot")
    slots = defaultdict(list)
    for r in assign_shards(table, "key").collect():
        slots[r.shard].append(r.slot)
    sizes = [len(slots[k]) for k in range(8)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_most_rows_keep_their_shard_when_some_go(spark):
    before = dict(assign_shards(spark.range(4000), "id").select("id", "shard").collect())
    after = dict(assign_shards(spark.range(4000).where("id % 20 != 3"), "id").select("id", "shard").collect())
    assert sum(before[k] == shard for k, shard in after.items()) > 0.85 * len(after)


def test_a_further_shard_moves_few_rows(spark):
    rows = spark.range(20_000)
    before = dict(map(tuple, assign_shards(rows, "id", 8).select("id", "shard").collect()))
    after = dict(map(tuple, assign_shards(rows, "id", 9).select("id", "shard").collect()))
    moved = [n for n in before if before[n] != after[n]]
    assert len(moved) < 0.2 * len(before) and sum(after[n] == 8 for n in moved) > len(moved) / 2


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.range(6000).selectExpr(
        "id AS doc_id", "repeat('word ', 20 + CAST(id % 7 AS INT)) || IF(id % 5 = 0, 'Copyright', '') AS text",
        "IF(id % 3 > 0, 'big', IF(id % 2 = 0, 'small', NULL)) AS source", "IF(id % 4 = 0, 'fr', 'en') AS lang", "1 AS tokens")


def test_kept_tokens_follow_the_wanted_shares(spark, corpus):
    shares = {
        "source": spark.createDataFrame([("big", 0.5), ("small", 0.3), ("(none)", 0.2)], "value string, share double"),
        "lang": spark.createDataFrame([("en", 0.6), ("fr", 0.4)], "value string, share double"),
        "topic": spark.createDataFrame([("general", 0.7), ("legal", 0.3)], "value string, share double"),
    }
    plan = mixing_plan(corpus, shares).toPandas()
    assert plan["_probability"].max() == pytest.approx(1)
    for margin, wanted in shares.items():
        expected = (plan["_tokens"] * plan["_probability"]).groupby(plan[f"_{margin}"]).sum()
        kept = plan[plan["_kept"]].groupby(f"_{margin}")["_tokens"].sum()
        for value, share in wanted.collect():
            assert expected[value] / expected.sum() == pytest.approx(share, abs=2e-3)
            assert kept[value] / kept.sum() == pytest.approx(share, abs=0.04)


def test_a_budget_is_met_and_columns_stay(corpus):
    kept = mix(corpus, budget=0.9)
    assert kept.columns == corpus.columns
    assert kept.count() == pytest.approx(0.9 * 6000, rel=0.03)


def test_mixing_texts_without_tokens(spark):
    empty = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en")], "doc_id long, text string, source string, lang string")
    assert mix(empty).count() == 2 and mix(empty, budget=0.5).count() == 2
    assert mix(empty.limit(0)).count() == 0


def test_packing_keeps_every_word_and_every_rule(spark):
    lengths = [0, 1, 5, 10, 11, 25, *([3] * 40), *range(1, 11)]
    rows = [(n, " ".join([f"w{n if k % 3 else 0}"] * k), "hot" if n % 2 else None) for n, k in enumerate(lengths)]
    rows += [(900 + n, "same text here", "hot") for n in range(30)] + [(990, None, "x"), (991, " ", "x")]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=10, per_source=2).collect()
    text, source = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    words, bins = Counter(), defaultdict(list)
    for r in packed:
        words[r.doc_id] += r.tokens
        bins[r.bin].append(r)
    assert words == {n: len((value or "").split()) for n, value in text.items()}
    for held in bins.values():
        assert sum(r.tokens for r in held) <= 10
        assert sorted(r.position for r in held) == list(range(len(held)))
        assert max(Counter(source[r.doc_id] for r in held).values()) <= 2
        assert len({text[r.doc_id] for r in held}) == len(held)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def _fits(held, row, tokens):
    """Whether a bin of ten words has room for the piece, fewer than two of its source, and no copy of its text."""
    return (sum(n for _, n in held) + tokens <= 10 and sum(other.source == row.source for other, _ in held) < 2
            and all(other.text != row.text for other, _ in held))


def test_every_piece_goes_to_the_tightest_bin_that_may_take_it(spark):
    chance = random.Random(4)
    texts = [" ".join([chance.choice("abcdef")] * chance.randint(1, 9)) for _ in range(300)]
    docs = spark.createDataFrame([(n, text, chance.choice("xxyz")) for n, text in enumerate(texts)], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in docs.collect()}
    bins = defaultdict(list)
    for r in sorted(pack_documents(docs, capacity=10, per_source=2).collect(), key=lambda r: (-r.tokens, r.doc_id)):
        row = rows[r.doc_id]
        room = {number: 10 - sum(n for _, n in held) for number, held in bins.items() if _fits(held, row, r.tokens)}
        assert room.get(r.bin) == min(room.values(), default=None)
        bins[r.bin].append((row, r.tokens))


def test_a_source_takes_any_free_place_of_a_bin(spark):
    docs = spark.createDataFrame([(n, " ".join([f"w{n}"] * k), "s") for n, k in enumerate((6, 5, 4))], "doc_id long, text string, source string")
    packed = {r.doc_id: r.bin for r in pack_documents(docs, capacity=10, per_source=2).collect()}
    assert packed[2] == packed[0] != packed[1]


def test_shares_that_cannot_hold_are_reported(spark):
    cells = spark.createDataFrame([("a", "en", 100), ("b", "fr", 100)], "source string, lang string, tokens long")
    shares = {"source": spark.createDataFrame([("a", 0.8), ("b", 0.2)], "value string, share double"),
              "lang": spark.createDataFrame([("en", 0.3), ("fr", 0.7)], "value string, share double")}
    with pytest.warns(UserWarning, match="source a gets 30.0% instead of 80.0%"):
        rake(cells, shares)


def test_helper_columns_do_not_clash_with_those_of_the_table(spark, corpus):
    named = corpus.selectExpr("*", "1 AS _source", "2 AS _kept", "3 AS row", "4 AS _WORD", "5 AS _likely", "6 AS _bits")
    kept = mix(named, budget=0.9)
    assert kept.columns == named.columns and kept.select("_source", "_kept", "row").distinct().collect() == [(1, 2, 3)]
    assert kept.count() == mix(corpus, budget=0.9).count()
    rest = drop_few(named, named.where("doc_id < 10").select("doc_id"), "doc_id")
    assert rest.columns == named.columns and rest.count() == 5990
