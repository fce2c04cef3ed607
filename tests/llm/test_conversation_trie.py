"""The conversation trie against a plain dictionary of prefixes. All turns are made up for these tests."""

import random
from hashlib import sha256

import numpy as np

from docweave.llm import conversation_trie as trie
from docweave.llm.conversation_trie import SlotTable, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def _expected(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for prefix, who in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = sorted(c for c in who if len(conversations[c]) == len(prefix))
        rows.append((
            min(who), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(who), sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def _check(spark, conversations, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, conversation_trie(turns, ids).collect()), key=str) == _expected(conversations)


def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch):
    monkeypatch.setattr(trie, "TABLE_ROWS", 7)  # so that conversations are cut between node tables
    monkeypatch.setattr(trie, "MEMBERS", 4)
    chance = random.Random(5)
    texts = ["", "é", "yes", "no, thanks", "why?"]
    conversations = {c: [(chance.choice(["user", ""]), chance.choice(texts[:2 + c % 4])) for _ in range(chance.randrange(6))] for c in range(-3, 60)}
    conversations[100] = [("user", "more")] * 40
    conversations |= {200 + n: conversations[100][:39] for n in range(12)}
    rows = [(c, n, role or None, text or None, 1, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        _check(spark, conversations, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_missing_and_equal_turn_numbers_and_no_rows(spark):
    rows = [(1, None, "user", "first", 1, "x"), (1, 0, "user", "b", 1, "x"), (1, 0, "user", "b", 1, "x")]
    _check(spark, {1: [("user", "first"), ("user", "b"), ("user", "b")]}, rows)
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_minimal_and_foreign_keys_are_recognised():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.find(keys[:4000]).tolist()) == list(range(4000))
    assert (table.find(keys[4000:]) == -1).all()
