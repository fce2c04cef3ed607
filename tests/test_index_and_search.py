import codecs
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave import jobs
from docweave.config import CHUNK_SCHEMA
from docweave.operators import vector_index
from docweave.session import read_table
from docweave.sinks.delivery import deliver
from docweave.sources.files import decode_csv_bytes, parse_csv_text, read_text_files


def _chunks(spark, rows):
    return spark.createDataFrame(rows, CHUNK_SCHEMA)


def test_delivery_receipts(spark, tmp_path):
    marker = str(tmp_path)

    class Client:
        def __call__(self, chunks):
            with open(os.path.join(marker, "batches"), "a") as fh:
                fh.write(f"{len(chunks)}\n")
            if any(c["id"] == "bad" for c in chunks):
                raise ValueError("rejected")

    rows = [(str(i), None, None, None, None, None, "x", None) for i in range(1001)]
    receipts = deliver(_chunks(spark, rows).coalesce(1), Client, sleep=lambda s: None).collect()
    assert sorted(int(x) for x in open(os.path.join(marker, "batches")).read().split()) == [1, 500, 500]
    assert len(receipts) == 1001 and all(r.delivered and r.attempts == 1 for r in receipts)
    bad = deliver(_chunks(spark, [("bad",) + (None,) * 5 + ("x", None)]).coalesce(1), Client, sleep=lambda s: None).collect()
    assert (bad[0].delivered, bad[0].attempts) == (False, 6) and "rejected" in bad[0].error


def test_csv_and_text_decoding(spark):
    text = 'name,page_content,extra\n"A, Inc","line 1\nline ""2""",x\nB,NA,y\nC,only two\nD,x,y,z\n'
    for data in (text.encode("utf-8"), codecs.BOM_UTF8 + text.encode("utf-8"),
                 codecs.BOM_UTF16_LE + text.encode("utf-16-le"), codecs.BOM_UTF16_BE + text.encode("utf-16-be")):
        rows = list(parse_csv_text(decode_csv_bytes(data), ("name", "page_content", "page_language")))
        assert rows[0] == (0, ["A, Inc", 'line 1\nline "2"', None], None)
        assert rows[1] == (1, ["B", None, None], None)
        assert rows[2] == (2, ["C", "only two", None], None)
        assert rows[3][1] is None and rows[3][2]
    assert decode_csv_bytes("caf\xe9".encode("latin-1")) is None
    files = spark.createDataFrame([
        ("d/a.txt", b"  <b>x</b>\r\n\r\ny \n"), ("d/my notes.txt", b"x"), ("d/blank.txt", b" \n"), ("d/bad.txt", b"\xff\xfe\xfa"),
    ], "path string, content binary")
    got = {r.path: (r.filename, r.content, r.valid_utf8) for r in read_text_files(files).collect()}
    assert got["d/a.txt"] == ("a.txt", "<b>x</b>\n\ny", True)
    assert got["d/my notes.txt"] == ("my notes.txt", "x", True)
    assert got["d/blank.txt"] == ("blank.txt", "", True)
    assert got["d/bad.txt"][2] is False


def _vector_fixture(spark, n=60, dim=8, seed=3):
    rng = np.random.default_rng(seed)
    vecs = rng.normal(size=(n, dim)).astype(np.float32)
    langs = ["fr", "de", None]
    rows = [(f"c{i:03d}", None, None, langs[i % 3], None, None, f"word{i % 5} common", vecs[i].tolist()) for i in range(n)]
    rows.append(("zero", None, None, "fr", None, None, "common", [0.0] * dim))
    chunks = _chunks(spark, rows)
    queries = rng.normal(size=(5, dim)).astype(np.float32)
    req = spark.createDataFrame(
        [(i, "vector", "common word1", queries[i].tolist(), [3, None, 5, 0, 7][i], None if i % 2 else ("", None, "fr", None))
         for i in range(5)],
        "request_id long, mode string, query_text string, query_vector array<float>, k int, "
        "filters struct<search_result_title:string, search_result_link:string, page_language:string, filename:string>",
    ).withColumn("filters", F.when(F.col("request_id") % 2 == 0, F.struct(
        F.lit(None).cast("string").alias("search_result_title"), F.lit(None).cast("string").alias("search_result_link"),
        F.lit("fr").alias("page_language"), F.lit(None).cast("string").alias("filename"))))
    return rows, queries, chunks, req


def test_rerank_reorders_in_bounded_batches(spark, tmp_path):
    from docweave.operators.rerank import rerank_topk

    marker = str(tmp_path)

    class LongerIsBetter:
        def __call__(self, queries, titles, contents):
            with open(os.path.join(marker, "sizes"), "a") as fh:
                fh.write(f"{len(queries)}\n")
            return [float(len(c)) for c in contents]

    chunks = _chunks(spark, [(f"c{i}", "t", None, None, None, None, "x" * i, None) for i in range(1, 8)])
    results = spark.createDataFrame([(1, r, f"c{r}", 0.0) for r in range(1, 8)] + [(2, 1, "c7", 0.0), (2, 2, "c1", 0.0)],
                                    "request_id long, rank int, id string, score double")
    requests = spark.createDataFrame([(1, "find x"), (2, "  ")], "request_id long, query_text string")
    got = rerank_topk(results, chunks, requests.coalesce(1), LongerIsBetter(), depth=5, batch_size=2)
    rows = sorted((r.request_id, r.rank, r.id, r.first_rank) for r in got.collect())
    assert rows == [(1, 1, "c5", 5), (1, 2, "c4", 4), (1, 3, "c3", 3), (1, 4, "c2", 2), (1, 5, "c1", 1),
                    (1, 6, "c6", 6), (1, 7, "c7", 7), (2, 1, "c7", 1), (2, 2, "c1", 2)]
    assert all(int(x) <= 2 for x in open(os.path.join(marker, "sizes")).read().split())


def test_a_reset_is_made_only_when_asked_for(spark, tables):
    kept = jobs.reset_index_table(spark, tables, reset=False)
    assert kept.count() == read_table(spark, tables, "index_chunks").count()
    assert jobs.reset_index_table(spark, tables).count() == 0


def test_recall_holds_for_unclustered_vectors_of_any_number(spark):
    """Vectors without clusters, made up for this test: their neighbours lie in many partitions."""
    chance = np.random.default_rng(6)
    for size in (1500, 12000):
        data = chance.normal(size=(size, 16)).astype(np.float32)
        chunks = spark.createDataFrame([(f"c{n:06d}", row.tolist()) for n, row in enumerate(data)], "id string, embedding array<float>").repartition(8)
        index = vector_index.build_vector_index(chunks, n_partitions=64, max_iterations=4, dim=16)
        asked = chance.normal(size=(60, 16)).astype(np.float32)
        requests = spark.createDataFrame([(n, "vector", row.tolist(), 10) for n, row in enumerate(asked)], "request_id long, mode string, query_vector array<float>, k int")
        found = {}
        for r in vector_index.ann_topk(chunks, requests, index=index).collect():
            found.setdefault(r.request_id, set()).add(int(r.id[1:]))
        unit = data / np.linalg.norm(data, axis=1)[:, None]
        recall = [len(found[n] & set(np.argsort(-(unit @ q))[:10].tolist())) / 10 for n, q in enumerate(asked)]
        assert np.mean(recall) >= 0.9 and index.n_probe < 64
