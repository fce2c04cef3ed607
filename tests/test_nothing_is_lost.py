"""Inputs that are easily lost: each is either loaded or listed with a reason. All inputs are made up for these tests."""

import json
import os
import time

import pytest

from docweave.functions.tokens import BpeTokenizer
from docweave.operators.index_checks import duplicate_chunk_ids
from docweave.operators.rerank import HashingReranker, rerank_topk
from docweave.plans.corpus import rejected_records
from docweave.sinks.delivery import JsonFolderClient
from docweave.sources.files import parse_csv_files, scan_corpus


def test_csv_cells_of_any_length_and_uneven_records(spark):
    body = f"name,page_content\nA,{'x' * 300_000}\nB\nC,y,z,extra\nD,y\n".encode()
    files = spark.createDataFrame([("a.csv", body)], "path string, content binary")
    rows = {r.row_num: (r.name, len(r.page_content or ""), r.problem is None) for r in parse_csv_files(files).collect()}
    assert rows == {0: ("A", 300_000, True), 1: ("B", 0, True), 2: (None, 0, False), 3: ("D", 1, True)}
    assert [(r.path, r.row_num) for r in rejected_records(files).collect()] == [("a.csv", 2)]


def test_extensions_without_a_reader_are_an_error(spark):
    files = spark.createDataFrame([("a.md", b"x")], "path string, content binary")
    with pytest.raises(ValueError, match=".md"):
        scan_corpus(files, extensions=(".csv", ".md"))


def test_reranking_keeps_results_beyond_its_depth(spark):
    results = spark.range(80).selectExpr("1L AS request_id", "CAST(id + 1 AS INT) AS rank", "CAST(id AS STRING) AS id")
    chunks = spark.range(80).selectExpr("CAST(id AS STRING) AS id", "'t' AS search_result_title", "IF(id = 3, 'blue fish', 'x') AS content")
    requests = spark.createDataFrame([(1, "blue fish")], "request_id long, query_text string")
    rows = rerank_topk(results, chunks, requests, HashingReranker(64), depth=50).orderBy("rank").collect()
    assert len(rows) == 80 and rows[0].id == "3"
    assert [r.first_rank for r in rows[50:]] == list(range(51, 81)) and all(r.score is None for r in rows[50:])


def test_delivery_sends_changed_chunks_and_finishes_broken_files(tmp_path):
    client = JsonFolderClient(str(tmp_path))
    client([{"id": "a", "content": "old"}])
    client([{"id": "a", "content": "new"}])
    client([{"id": "a", "content": "new"}])
    stored = [json.loads(p.read_text())[0]["content"] for p in tmp_path.glob("*.json")]
    assert sorted(stored) == ["new", "old"] and not list(tmp_path.glob("*.part"))


def test_a_missing_vocabulary_is_an_error(tmp_path):
    with pytest.raises(FileNotFoundError):
        BpeTokenizer.resolve(tokenizer_dir=str(tmp_path))
