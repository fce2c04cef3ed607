import contextlib
import io

import numpy as np
from pyspark.sql import functions as F

from docweave import jobs
from docweave.config import CHUNK_SCHEMA
from docweave.operators import vector_index
from docweave.operators.chunking import chunk_words
from docweave.operators.documents import serp_documents
from docweave.session import read_table, work_path


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_html_is_parsed_once_per_field(spark, tables):
    plan = plan_of(serp_documents(read_table(spark, tables, "serp_rows")))
    assert plan.count("ArrowEvalPython (") == 1
    assert "ReadSchema: struct<file_path:string,row_num:bigint,name:string," in plan


def test_page_texts_are_cleaned_without_regular_expressions(spark, tables):
    plan = plan_of(serp_documents(read_table(spark, tables, "serp_rows")))
    assert "regexp_replace" not in plan  # each would copy every page once more


def test_word_chunking_stays_in_the_jvm(spark, tables):
    docs = read_table(spark, tables, "documents").select("doc_id", F.col("text").alias("content"))
    plan = plan_of(chunk_words(docs))
    assert "Python" not in plan and "Arrow" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_top_k_is_cut_before_the_shuffle(spark, tables):
    plan = plan_of(jobs.keyword_topk(spark, tables), "simple")
    lines = plan.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(request_id" in line]
    assert limits and exchanges
    assert any(i > e for i in limits for e in exchanges)


def test_serving_searches_once(spark, tables):
    plan = plan_of(jobs.serve_search_requests(spark, tables), "simple")
    assert "MapInArrow" not in plan  # the rows that both searches found are read back, for direct and for fused answers


def test_vector_index_reads_only_probed_partitions(spark):
    rng = np.random.default_rng(5)
    rows = [(f"c{i}", None, None, None, None, None, "x", rng.normal(size=4).tolist()) for i in range(40)]
    chunks = spark.createDataFrame(rows, CHUNK_SCHEMA)
    requests = spark.createDataFrame([(1, "vector", None, rng.normal(size=4).tolist(), 3, None)],
                                     "request_id long, mode string, query_text string, query_vector array<float>, "
                                     "k int, filters struct<search_result_title:string, search_result_link:string, "
                                     "page_language:string, filename:string>")
    index = vector_index.build_vector_index(chunks, work_path(spark, "test-vectors"), n_partitions=8, dim=4)
    plan = plan_of(vector_index.ann_topk(chunks, requests, index=index))
    assert "dynamicpruningexpression(partition" in plan
