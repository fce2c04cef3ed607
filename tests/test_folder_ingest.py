"""Ingest of a folder: further formats, accounting and syncs. All files are made up for these tests."""

import pytest
from docweave.plans.accounting import reconcile_ingest
from docweave.plans.corpus import ingest_corpus, rejected_records
from docweave.plans.ingest import ingest_rows
from docweave.plans.sync import sync_folder
from docweave.sources.files import parse_csv_files
from docweave.sources.readers import json_field, read_utf8

LOOKUP = b"name,results\nacme,\"[{'snippet': 'actionnaire Alpha'}]\"\n"
ROW = "acme,{}\n"
SMALL = {"size": 8, "min_tokens": 3}


def _folder(spark, **files):
    rows = [(name.replace("__", "/").replace("_", "."), data if isinstance(data, bytes) else data.encode()) for name, data in files.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def _words(n, start=0):
    return " ".join(f"word{k}" for k in range(start, start + n))


def test_records_after_an_open_quote_are_kept(spark):
    open_to_the_end = 'name,page_content\nA,"never closed\nB,x\nC,y\n'
    closed_by_the_next = 'name,page_content\nA,"never closed\nB,"x"\nC,"two\nlines"\n'
    in_the_header = 'name,"page_content\nB,x\n'
    files = _folder(spark, a_csv=open_to_the_end, b_csv=closed_by_the_next, c_csv=in_the_header)
    found = {(r.path, r.row_num): (r.name, r.page_content) for r in parse_csv_files(files).where("problem IS NULL").collect()}
    assert found == {("a.csv", 1): ("B", "x"), ("a.csv", 2): ("C", "y"), ("b.csv", 1): ("B", "x"), ("b.csv", 2): ("C", "two\nlines"), ("c.csv", 0): ("B", "x")}
    assert {(r.path, r.row_num, r.reason) for r in rejected_records(files).collect()} == {(f, 0, "a quote is never closed") for f in ("a.csv", "b.csv")}
