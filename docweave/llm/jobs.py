"""Ready-made jobs over a folder of Parquet tables: documents, labels, pages, conversations and embeddings.

Classifiers here learn from a fixed part of the rows and mark the others as
held out, so their results can be judged on rows they have not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.chat_format import conversation_digests, format_turns
from docweave.llm.embedding_duplicates import embedding_duplicates
from docweave.llm.html_text import extract_text
from docweave.llm.language_id import language, learn_languages
from docweave.llm.mixing import mixing_plan
from docweave.llm.near_duplicates import near_duplicates
from docweave.llm.nearest_neighbours import nearest_neighbours
from docweave.llm.packing import pack_documents
from docweave.llm.samples import fold
from docweave.llm.sharding import assign_shards
from docweave.llm.toxicity import REJECT_AT, learn_toxicity, toxicity_score
from docweave.session import read_table


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, tables, "pages")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Checksums of every conversation, read back from its formatted turns."""
    return conversation_digests(format_turns(turns))


def vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector with its number of near-duplicates, its group, and whether it is the one that stays."""
    found = embedding_duplicates(read_table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's cell in the mix, its probability and whether it is kept."""
    plan = mixing_plan(read_table(spark, tables, "documents").select("doc_id", "text", "source", "lang"))
    return plan.select("doc_id", F.col("_source").alias("source"), F.col("_lang").alias("lang"), F.col("_topic").alias("topic"),
                       F.col("_tokens").alias("tokens"), F.col("_probability").alias("probability"), F.col("_kept").alias("kept"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of eight and its place in it, with a size and a checksum to verify the written shards.

    The law `rows` holds: the row counts of any two shards differ by one at most.
    """
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, found among all others."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled rows."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold("doc_id", 4) == 2
    model = learn_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_AT).cast("int"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document goes among the training sequences."""
    return pack_documents(read_table(spark, tables, "documents"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near-duplicates on three-word shingles, and whether it is the one that stays."""
    found = near_duplicates(read_table(spark, tables, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of the rows that name one."""
    docs = read_table(spark, tables, "documents")
    held_out = fold("doc_id", 3) == 1
    model = learn_languages(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
