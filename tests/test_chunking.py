import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docweave import jobs
from docweave.functions.tokens import BpeTokenizer, split_to_fit
from docweave.operators.chunking import chunk_bpe, chunk_id, chunk_words
from docweave.operators.numbering import number_rows


def _words(spark, n_tokens, word="w", doc=7):
    text = " ".join([word] * n_tokens)
    return spark.createDataFrame([(doc, text)], "doc string, content string")


@pytest.mark.parametrize("n,overlap,expected", [
    (0, 0, []), (49, 0, []), (50, 0, [(0, 50)]), (512, 0, [(0, 512)]),
    (562, 0, [(0, 512), (512, 50)]), (1100, 0, [(0, 512), (512, 512), (1024, 76)]),
    (512, 64, [(0, 512), (448, 64)]), (1000, 64, [(0, 512), (448, 512), (896, 104)]),
])
def test_word_windows(spark, n, overlap, expected):
    out = chunk_words(_words(spark, n), overlap=overlap).orderBy("offset").collect()
    assert [(r.offset, r.n_tokens) for r in out] == expected


def test_word_byte_cap(spark):
    exact = _words(spark, 1, word="x" * 32766)
    assert [r.suffix for r in chunk_words(exact, min_tokens=1).collect()] == [""]
    hundred = _words(spark, 512, word="y" * 99)
    got = chunk_words(hundred).orderBy("suffix").collect()
    assert [(r.suffix, r.n_tokens) for r in got] == [("_a", 256), ("_b", 256)]
    two_hundred = _words(spark, 512, word="z" * 199)
    got = chunk_words(two_hundred).orderBy("suffix").collect()
    assert [(r.suffix, r.n_tokens) for r in got] == [("_a_a", 128), ("_a_b", 128), ("_b_a", 128), ("_b_b", 128)]
    big = _words(spark, 51, word="q" * 699)
    got = chunk_words(big).orderBy("suffix").collect()
    assert [(r.suffix, r.n_tokens) for r in got] == [("_a", 25), ("_b", 26)]
    ids = chunk_words(big).select(chunk_id(F.col("doc"), F.col("offset"), F.col("suffix")).alias("id"))
    assert sorted(r.id for r in ids.collect()) == ["doc_7_0_a", "doc_7_0_b"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["a", "bb", " ", "\n", "é", "\t", "x y"]), min_size=0, max_size=80))
def test_word_chunks_rebuild_the_text(spark, parts):
    text = "".join(parts).strip()
    df = spark.createDataFrame([("d", text)], "doc string, content string")
    out = chunk_words(df, size=7, min_tokens=1).orderBy("offset").collect()
    assert "".join(r.content for r in out) == text
    assert all(r.n_tokens <= 7 for r in out)


def test_bpe_pieces_match_direct_calls(spark):
    tok = BpeTokenizer.resolve()
    enc = tok.load()
    text = "Bonjour à tous, <|endoftext|> voici un texte. " * 40
    df = spark.createDataFrame([("d", text)], "doc string, content string")
    got = [(r.offset, r.suffix, r.n_tokens, r.content) for r in chunk_bpe(df, tok, size=64, min_tokens=10).collect()]
    tokens = enc.encode_ordinary(text)
    expected = []
    for off in range(0, len(tokens), 64):
        window = tokens[off:off + 64]
        if len(window) >= 10:
            expected += [(off, s, n, c) for s, n, c in split_to_fit(enc, window, 32766)]
    assert got == expected


def test_bpe_split_small_cap():
    enc = BpeTokenizer.resolve().load()
    tokens = enc.encode_ordinary("abc def ghi jkl " * 10)
    pieces = list(split_to_fit(enc, tokens, 20))
    assert all(len(c.encode()) <= 20 for _, _, c in pieces)
    assert sum(n for _, n, _ in pieces) == len(tokens)


def test_numbering_is_positional_and_stable(spark):
    rows = [(f"f{i % 3}", i // 3) for i in range(60)] + [("f1", 5)] * 3
    df = spark.createDataFrame(rows, "file_path string, row_num long")
    a = number_rows(df.repartition(5), ["file_path", "row_num"], "n", partitions=4)
    b = number_rows(df.repartition(2), ["file_path", "row_num"], "n", partitions=3)
    ra = sorted((r.file_path, r.row_num, r.n) for r in a.collect())
    rb = sorted((r.file_path, r.row_num, r.n) for r in b.collect())
    assert ra == rb
    assert [r[2] for r in ra] == list(range(len(rows)))


def test_counts_on_shared_tables(spark, tables_dir):
    small = f"{tables_dir}/sf0.001"
    assert jobs.chunk_pages(spark, small).count() == 59
    assert jobs.chunk_documents(spark, small).count() == 251


def test_bpe_chunker_halves_under_a_small_cap(spark):
    tok = BpeTokenizer.resolve()
    enc = tok.load()
    text = "Übersicht: actionnaire Société Générale, données 2024 — été. " * 30
    df = spark.createDataFrame([("d", text)], "doc string, content string")
    pieces = chunk_bpe(df, tok, size=64, min_tokens=10, max_bytes=60).collect()
    assert all(len(p.content.encode("utf-8")) <= 60 for p in pieces)
    tokens = enc.encode_ordinary(text)
    by_offset = {}
    for p in pieces:
        by_offset.setdefault(p.offset, []).append(p)
    for offset, group in by_offset.items():
        window = tokens[offset:offset + 64]
        assert sum(p.n_tokens for p in group) == len(window)
        if len(group) == 1:
            assert group[0].suffix == "" or len(enc.decode(window).encode("utf-8")) > 60
        else:
            assert all(p.suffix and set(p.suffix.split("_")[1:]) <= {"a", "b"} for p in group)


def test_numbering_spreads_a_hot_group_of_copies(spark):
    rows = [(f"f{i % 7}", i) for i in range(2000)] + [("f3", 17)] * 1000
    df = spark.createDataFrame(rows, "file_path string, row_num long").repartition(4)
    numbered = number_rows(df, ["file_path", "row_num"], "n", partitions=8)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert max(sizes) < 0.25 * len(rows)
    got = sorted((r.file_path, r.row_num, r.n) for r in numbered.collect())
    assert [n for _, _, n in got] == list(range(len(rows)))
    hot = [n for f, r, n in got if (f, r) == ("f3", 17)]
    assert hot == list(range(hot[0], hot[0] + 1001))
