"""Ready-made jobs over a folder of tables.

Each job takes a session and the folder holding the input tables as Parquet
(`serp_rows`, `holder_lookup`, `drop_files`, `checkpoint_files`,
`index_chunks`, `search_requests`, `documents`, `pages`) and returns its
result as a DataFrame. Jobs that write (checkpoints, index versions, stream
output) write under the shared folder named by spark.checkpoint.dir.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.config import CHUNK_OVERLAP, CHUNK_SIZE, MAX_CHUNK_BYTES, METADATA_FIELDS, MIN_CHUNK_TOKENS, VECTOR_DIM, IndexField
from docweave.functions import snippets, text, tokens
from docweave.functions.tokens import BpeTokenizer
from docweave.operators import chunking, documents, embedding, index_checks, lookup, passages, reports, rerank, search, vector_index
from docweave.operators.numbering import number_rows
from docweave.plans import accounting, corpus, ingest, reload as reloading, service
from docweave.session import read_table, work_path
from docweave.sinks import checkpoints as checkpoint_sink
from docweave.sinks import delivery
from docweave.sinks.index_table import IndexTable
from docweave.sources import checkpoints as checkpoint_source
from docweave.sources import files as files_source
from docweave.sources import readers

SERP_TEXT = ("name", "search_result_title", "search_result_link", "search_result_snippet",
             "page_description", "page_content", "page_language")
log = logging.getLogger(__name__)
CHUNK_COLUMNS = ("id", "search_result_title", "search_result_link", "page_language", "actionnaires",
                 "filename", "content")


def _serp(spark, tables):
    return ingest.spread(read_table(spark, tables, "serp_rows"))


def _holders(spark, tables):
    return read_table(spark, tables, "holder_lookup")


# ----------------------------------------------------------------------------
# Cleaning search-result rows

def null_invalid(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid text cells of search-result rows set to null."""
    serp = read_table(spark, tables, "serp_rows")
    return serp.select("file_path", "row_num", *[text.null_invalid(c).alias(c) for c in SERP_TEXT])


def assemble_content(spark: SparkSession, tables: str) -> DataFrame:
    """Each search-result row's document text."""
    serp = _serp(spark, tables)
    return serp.select("file_path", "row_num", documents.assembled_content(serp).alias("content"))


def drop_empty_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Search-result rows with non-empty document text."""
    return documents.serp_documents(_serp(spark, tables), extra=()).select("file_path", "row_num", "content")


def project_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Valid title, link and language of each search-result row, unchanged."""
    serp = read_table(spark, tables, "serp_rows")
    return serp.select("file_path", "row_num", *[text.null_invalid(c).alias(c) for c in METADATA_FIELDS])


def strip_html(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of each row's page content."""
    serp = _serp(spark, tables)
    return serp.select("file_path", "row_num", text.strip_html("page_content").alias("text"))


def normalize_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Each row's snippet with white space collapsed and trimmed."""
    serp = read_table(spark, tables, "serp_rows")
    return serp.select("file_path", "row_num", text.normalize_whitespace("search_result_snippet").alias("text"))


# ----------------------------------------------------------------------------
# Shareholder lookup

def normalize_key(spark: SparkSession, tables: str) -> DataFrame:
    """Join key of each lookup row's company name."""
    return _holders(spark, tables).select("file_path", "row_num", "name", text.normalize_key("name").alias("key"))


def parse_snippets(spark: SparkSession, tables: str) -> DataFrame:
    """Snippets of each lookup row's stored hits."""
    return _holders(spark, tables).select("file_path", "row_num", parse_snippets_col("results").alias("snippets"))


def parse_snippets_col(c):
    return snippets.parse_snippets(F.col(c))


def extract_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Shareholder names after the keyword, per snippet of each lookup row."""
    parsed = _holders(spark, tables).select("file_path", "row_num", parse_snippets_col("results").alias("s"))
    exploded = parsed.select("file_path", "row_num", F.posexplode("s").alias("snippet_pos", "snippet"))
    return exploded.select("file_path", "row_num", F.col("snippet_pos").cast("int"),
                           extract_mentions_col("snippet").alias("mentions"))


def extract_mentions_col(c):
    return snippets.extract_mentions(F.col(c))


def collect_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """One shareholder string per lookup row."""
    return lookup.lookup_rows(_holders(spark, tables)).select("file_path", "row_num", "actionnaires")


def build_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Company key to shareholders, the last lookup row winning."""
    return lookup.build_lookup(lookup.lookup_rows(_holders(spark, tables)))


def enrich_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Shareholders of each search-result row's company."""
    serp = read_table(spark, tables, "serp_rows").select("file_path", "row_num", "name")
    return lookup.enrich_lookup(serp, lookup.build_lookup(lookup.lookup_rows(_holders(spark, tables))))


def lookup_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Company keys whose lookup rows disagree, with the winning value."""
    return lookup.lookup_conflicts(lookup.lookup_rows(_holders(spark, tables)))


def mentions_by_holder(spark: SparkSession, tables: str) -> DataFrame:
    """Number of companies listing each shareholder in their winning lookup row."""
    return lookup.mentions_by_holder(lookup.build_lookup(lookup.lookup_rows(_holders(spark, tables)), with_mentions=True))


# ----------------------------------------------------------------------------
# Chunking

def _bpe_documents(spark, tables):
    return documents.serp_documents(_serp(spark, tables), extra=()).select("file_path", "row_num", "content")


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-pair token ids and counts of each search-result document."""
    tokenized = chunking.tokenize_documents(_bpe_documents(spark, tables), BpeTokenizer.resolve())
    return tokenized.select("file_path", "row_num", "tokens", "n_tokens")


def _windows(spark, tables):
    tok = BpeTokenizer.resolve()
    return tok, chunking.chunk_windows(chunking.tokenize_documents(_bpe_documents(spark, tables), tok), tok)


def chunk_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed-size token windows of each search-result document, decoded."""
    _, windows = _windows(spark, tables)
    return windows.select("file_path", "row_num", "offset", "n_tokens", "content")


def drop_short_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Token windows with at least the minimum token count."""
    _, windows = _windows(spark, tables)
    return chunking.drop_short_chunks(windows).select("file_path", "row_num", "offset", "n_tokens", "content")


def split_oversize(spark: SparkSession, tables: str) -> DataFrame:
    """Kept windows split until every piece fits the byte cap."""
    tok, windows = _windows(spark, tables)
    pieces = chunking.split_oversize(chunking.drop_short_chunks(windows), tok)
    return pieces.select("file_path", "row_num", "offset", "suffix", "n_tokens", "content")


def assign_chunk_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk ids from document ordinals and token offsets."""
    docs = number_rows(_bpe_documents(spark, tables), ingest.DOC_ORDER, "doc_ordinal")
    chunks = chunking.chunk_bpe(docs, BpeTokenizer.resolve())
    return chunks.select(
        chunking.chunk_id(F.col("doc_ordinal"), F.col("offset"), F.col("suffix")).alias("id"),
        "doc_ordinal", "offset", "suffix", "n_tokens",
    )


def chunk_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Word-token chunks of the prose documents."""
    docs = ingest.spread(read_table(spark, tables, "documents")).select("doc_id", F.col("text").alias("content"))
    chunks = chunking.chunk_words(docs)
    return chunks.select(chunking.chunk_id(F.col("doc_id"), F.col("offset"), F.col("suffix")).alias("id"),
                         "doc_id", "content", "n_tokens")


def chunk_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Clean word chunks of raw web pages, ready to index."""
    pages = ingest.spread(read_table(spark, tables, "pages"))
    docs = pages.select("page_id", F.col("url").alias("search_result_link"), text.clean_text("html").alias("content"))
    chunks = chunking.chunk_words(docs.filter(F.length("content") > 0))
    return chunks.select(chunking.chunk_id(F.col("page_id"), F.col("offset"), F.col("suffix")).alias("id"),
                         "search_result_link", "content", "n_tokens")


# ----------------------------------------------------------------------------
# Ingest

def search_result_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Chunks of search-result rows enriched from the lookup (not loaded)."""
    return ingest.search_result_chunks(read_table(spark, tables, "serp_rows"), _holders(spark, tables))


def ingest_custom_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest search results into an index that can also be filtered by company
    and by the time a page was fetched."""
    company = IndexField("company", "string", text.normalize_key(text.null_invalid("name")))
    fetched = IndexField("fetched_at", "timestamp", F.col("fetched_at"))
    table, _ = ingest.ingest_rows(read_table(spark, tables, "serp_rows"), _holders(spark, tables), work_path(spark, "chunks"),
                                  work_path(spark, "index"), further=(company, fetched))
    return table.select(*CHUNK_COLUMNS, "company", "fetched_at")


def ingest_search_results(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk search results, checkpoint them as JSON Lines, reset the index
    and load it; returns the loaded index rows."""
    docs = ingest.search_result_documents(read_table(spark, tables, "serp_rows"), ingest.holder_lookup(_holders(spark, tables)))
    chunks = ingest.chunk_documents_bpe(docs, BpeTokenizer.resolve())
    index = IndexTable(spark, work_path(spark, "index"))
    table, report = ingest.checkpoint_and_load(chunks, work_path(spark, "chunks"), index, reset=True, documents=docs)
    log.info("ingested %s documents as %s chunks, %s rows loaded", report.documents, report.chunks, report.loaded)
    return table.select(*CHUNK_COLUMNS)


# ----------------------------------------------------------------------------
# Checkpoints and the index table

def _checkpoint_units(spark, tables):
    return checkpoint_source.parse_checkpoints(read_table(spark, tables, "checkpoint_files"))


def _index_rows(spark, tables):
    return read_table(spark, tables, "index_chunks").drop("loaded_at")


def _seeded_index(spark, tables) -> IndexTable:
    """A new index table that holds the current index rows."""
    index = IndexTable(spark, work_path(spark, "index"))
    index.replace(_index_rows(spark, tables))
    return index


RECORD_COLUMNS = ("path", "pos") + CHUNK_COLUMNS + ("embedding",)


def scan_chunks_json(spark: SparkSession, tables: str) -> DataFrame:
    """Records of JSON array checkpoints; a file that is not one array fails the job."""
    units = _checkpoint_units(spark, tables).filter(F.col("kind") == "json")
    return checkpoint_source.fail_on_bad_units(units).select(*RECORD_COLUMNS)


def scan_chunks_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Records of JSON Lines checkpoints; a malformed line fails the job."""
    units = _checkpoint_units(spark, tables).filter(F.col("kind") == "jsonl")
    return checkpoint_source.fail_on_bad_units(units).select(*RECORD_COLUMNS)


def quarantine_checkpoint_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Checkpoint lines, files and records that cannot be loaded, with the reason."""
    return checkpoint_source.quarantine(_checkpoint_units(spark, tables))


def checkpoint_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per checkpoint file: records, unparsable units, loadability, records set
    aside and distinct ids, to review checkpoints before a reload."""
    return index_checks.checkpoint_summary(_checkpoint_units(spark, tables))


def conform_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Checkpoint records of parsable files that fit the index schema."""
    return checkpoint_source.conform(checkpoint_source.loadable_records(_checkpoint_units(spark, tables))).select(*RECORD_COLUMNS)


def duplicate_chunk_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids repeated across checkpoints, with version counts and the kept file."""
    return index_checks.duplicate_chunk_ids(checkpoint_source.loadable_records(_checkpoint_units(spark, tables)))


def upsert_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """The index after loading the winning checkpoint records by id."""
    index = _seeded_index(spark, tables)
    files = read_table(spark, tables, "checkpoint_files")
    return index.upsert(reloading.winning_records(files)).select(*CHUNK_COLUMNS, "embedding")


def reload(spark: SparkSession, tables: str) -> DataFrame:
    """Reset the index and load it from every checkpoint file."""
    index = _seeded_index(spark, tables)
    table, _, _ = reloading.reload_checkpoints(read_table(spark, tables, "checkpoint_files"), index, reset=True)
    return table.select(*CHUNK_COLUMNS, "embedding")


def index_delta(spark: SparkSession, tables: str) -> DataFrame:
    """New, changed, unchanged and index-only chunk ids of a reload."""
    loaded = reloading.winning_records(read_table(spark, tables, "checkpoint_files"))
    return index_checks.index_delta(loaded, _index_rows(spark, tables))


def stale_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Index chunks that a reload of the checkpoints would leave behind."""
    loaded = reloading.winning_records(read_table(spark, tables, "checkpoint_files"))
    return index_checks.stale_chunks(_index_rows(spark, tables), loaded)


def audit_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Index chunks whose stored vector is missing or unusable."""
    return index_checks.audit_vectors(read_table(spark, tables, "index_chunks"))


def reset_index_table(spark: SparkSession, tables: str, reset: bool = True) -> DataFrame:
    """The index after a requested reset: empty, with the index schema. Without
    `reset` it keeps its rows."""
    index = _seeded_index(spark, tables)
    return index.reset() if reset else index.ensure()


def _write_and_read(spark, tables, fmt):
    rows = _index_rows(spark, tables)
    folder = work_path(spark, f"checkpoint-{fmt}")
    if fmt == "json":
        checkpoint_sink.write_chunks_json(rows, folder)
        units = checkpoint_source.parse_checkpoints(checkpoint_source.checkpoint_files(spark, folder, kind=fmt))
    else:
        checkpoint_sink.write_chunks_jsonl(rows, folder)
        units = checkpoint_source.parse_checkpoint_lines(checkpoint_source.checkpoint_lines(spark, folder))
    return checkpoint_source.fail_on_bad_units(units).select(*CHUNK_COLUMNS, "embedding")


def write_chunks_json(spark: SparkSession, tables: str) -> DataFrame:
    """Index rows saved as JSON array files, then read back."""
    return _write_and_read(spark, tables, "json")


def write_chunks_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Index rows saved as JSON Lines files, then read back."""
    return _write_and_read(spark, tables, "jsonl")


# ----------------------------------------------------------------------------
# Search over the index

def _search_inputs(spark, tables):
    return read_table(spark, tables, "index_chunks"), read_table(spark, tables, "search_requests")


def filter_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Index chunks matching each filtered request, without the vector."""
    return search.filter_chunks(*_search_inputs(spark, tables))


def term_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Document and collection frequency of every term of the index."""
    return search.term_statistics(read_table(spark, tables, "index_chunks"))


def _keyword_index(spark, chunks):
    return search.build_keyword_index(chunks, work_path(spark, "keyword-index"))


def keyword_topk(spark: SparkSession, tables: str) -> DataFrame:
    """BM25 top k per keyword request, from a keyword index built once."""
    chunks, requests = _search_inputs(spark, tables)
    return search.keyword_topk(chunks, requests, index=_keyword_index(spark, chunks))


def filtered_keyword_topk(spark: SparkSession, tables: str) -> DataFrame:
    """BM25 top k per keyword request among chunks matching its filters."""
    chunks, requests = _search_inputs(spark, tables)
    return search.keyword_topk(chunks, requests, filtered=True, index=_keyword_index(spark, chunks))


def vector_topk(spark: SparkSession, tables: str) -> DataFrame:
    """Exact cosine top k per vector request."""
    return search.vector_topk(*_search_inputs(spark, tables))


def filtered_vector_topk(spark: SparkSession, tables: str) -> DataFrame:
    """Exact cosine top k per vector request among chunks matching its filters."""
    return search.vector_topk(*_search_inputs(spark, tables), filtered=True)


def hybrid_topk(spark: SparkSession, tables: str) -> DataFrame:
    """Reciprocal rank fusion of keyword and vector lists per hybrid request."""
    chunks, requests = _search_inputs(spark, tables)
    return search.hybrid_topk(chunks, requests, index=_keyword_index(spark, chunks))


def text_query_topk(spark: SparkSession, tables: str) -> DataFrame:
    """Cosine top k per text request, its text embedded with the hashing model."""
    chunks, requests = _search_inputs(spark, tables)
    return search.text_query_topk(chunks, requests, embedding.HashingEmbedder(VECTOR_DIM), VECTOR_DIM)


def serve_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged request answered by its mode and filters."""
    chunks, requests = _search_inputs(spark, tables)
    return search.serve(chunks, requests, embedding.HashingEmbedder(VECTOR_DIM), VECTOR_DIM,
                        index=_keyword_index(spark, chunks))


def semantic_rerank_topk(spark: SparkSession, tables: str) -> DataFrame:
    """Every request's served top results re-ordered by a re-ranking model over
    title and content; here the local hashing re-ranker stands in for a
    hosted semantic model."""
    chunks, requests = _search_inputs(spark, tables)
    served = search.serve(chunks, requests, embedding.HashingEmbedder(VECTOR_DIM), VECTOR_DIM,
                          index=_keyword_index(spark, chunks))
    return rerank.rerank_topk(served, chunks, requests, rerank.HashingReranker(VECTOR_DIM))


def build_vector_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """K-means partitions of the index vectors."""
    assignments, _ = vector_index.kmeans_partitions(read_table(spark, tables, "index_chunks"))
    return assignments


def _vector_index(spark, chunks):
    return vector_index.build_vector_index(chunks, work_path(spark, "vector-index"))


def ann_topk(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate cosine top k per vector request, probing a stored k-means index."""
    chunks, requests = _search_inputs(spark, tables)
    return vector_index.ann_topk(chunks, requests, index=_vector_index(spark, chunks))


def ann_recall_at_k(spark: SparkSession, tables: str) -> DataFrame:
    """Share of the exact top k that the approximate search finds, per request."""
    chunks, requests = _search_inputs(spark, tables)
    approx = vector_index.ann_topk(chunks, requests, index=_vector_index(spark, chunks))
    return vector_index.recall_at_k(search.vector_topk(chunks, requests), approx)


def answer_contexts(spark: SparkSession, tables: str) -> DataFrame:
    """For every logged request, the passages that answer it: the served chunks
    with their neighbours, joined per document."""
    return passages.answer_contexts(serve_search_requests(spark, tables), read_table(spark, tables, "index_chunks"))


# ----------------------------------------------------------------------------
# Reports over search-result rows

def _row_stats(spark, tables):
    """Every search-result row with its lookup key, content and the chunker's
    per-document counts."""
    serp = _serp(spark, tables)
    stats = tokens.bpe_doc_stats(BpeTokenizer.resolve(), CHUNK_SIZE, CHUNK_OVERLAP, MIN_CHUNK_TOKENS, MAX_CHUNK_BYTES)
    rows = serp.select(
        lookup.document_key(F.col("name")).alias("key"),
        text.null_invalid("page_language").alias("page_language"),
        documents.assembled_content(serp).alias("content"),
    )
    return rows.withColumn("s", stats(F.col("content")))


def language_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Documents, chunks and tokens per page language."""
    rows = _row_stats(spark, tables)
    return reports.language_summary(rows.filter(F.length("content") > 0))


def approx_distinct_links(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct result links and exact rows per page language."""
    return reports.approx_distinct_links(read_table(spark, tables, "serp_rows"))


def company_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Documents, chunks and lookup presence per company."""
    return reports.company_coverage(_row_stats(spark, tables), lookup.build_lookup(lookup.lookup_rows(_holders(spark, tables))))


def ingest_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows read, documents, chunks, request batches and lookup keys of an ingest."""
    return reports.ingest_counts(_row_stats(spark, tables), lookup.build_lookup(lookup.lookup_rows(_holders(spark, tables))))


def chunk_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quantiles of document and kept-window token counts."""
    rows = _row_stats(spark, tables).filter(F.length("content") > 0).select(F.col("s.n_tokens").alias("n_tokens"))
    windows = rows.select(F.explode(tokens.window_sizes(F.col("n_tokens"), CHUNK_SIZE, CHUNK_OVERLAP)).alias("n_tokens"))
    return reports.length_quantiles(rows, windows.filter(F.col("n_tokens") >= MIN_CHUNK_TOKENS))


# ----------------------------------------------------------------------------
# Embedding, delivery and incremental loads

def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the shared folder and read it back, so the model
    or service behind it is not called again by later actions."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def embed_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """A vector per index chunk from the hashing model, stored once."""
    chunks = ingest.spread(read_table(spark, tables, "index_chunks")).select("id", "content")
    embedded = embedding.embed_column(chunks, embedding.HashingEmbedder(VECTOR_DIM), dim=VECTOR_DIM)
    return _stored(embedded.select("id", "embedding"), "embeddings")


def ingest_with_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest search results with a vector per chunk, checkpointed before loading."""
    chunks = search_result_chunks(spark, tables)
    embedded = embedding.embed_column(chunks, embedding.HashingEmbedder(VECTOR_DIM), dim=VECTOR_DIM)
    index = IndexTable(spark, work_path(spark, "index"))
    table, _ = ingest.checkpoint_and_load(embedded, work_path(spark, "chunks"), index, reset=True)
    return table


def reembed_changed_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors for freshly chunked search results, reusing stored vectors of
    unchanged chunks and embedding only the rest."""
    chunks = search_result_chunks(spark, tables).select("id", "content")
    stored = read_table(spark, tables, "index_chunks").select(
        "id", F.col("content").alias("_old"), F.col("embedding").alias("_vec")
    )
    joined = chunks.join(stored, "id", "left")
    same = F.col("_vec").isNotNull() & (F.col("_old") == F.col("content"))
    reused = joined.filter(same).select("id", F.col("_vec").alias("embedding"), F.lit(True).alias("reused"))
    fresh = embedding.embed_column(joined.filter(~same | same.isNull()).select("id", "content"),
                         embedding.HashingEmbedder(VECTOR_DIM), dim=VECTOR_DIM)
    fresh = fresh.select("id", "embedding", F.lit(False).alias("reused"))
    return _stored(reused.unionByName(fresh), "reembedded")


def deliver_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Send the index chunks in requests of 500 to a folder-backed client and
    return the receipts, written once."""
    folder = work_path(spark, "delivered")
    chunks = read_table(spark, tables, "index_chunks").drop("loaded_at")
    receipts = delivery.deliver(chunks, lambda: delivery.JsonFolderClient(folder))
    return _stored(receipts, "receipts")


def ingest_to_service(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk and embed the input folder, send every chunk to a folder-backed
    search service, and return the chunks with their receipts."""
    target = service.FolderService(work_path(spark, "service"))
    sent, _, report = service.ingest_to_service(_folder(spark, tables), target, embedding.HashingEmbedder(VECTOR_DIM))
    log.info("sent %s of %s chunks of %s documents; %s files rejected", report.delivered, report.chunks, report.read, report.set_aside)
    return sent.select(*CHUNK_COLUMNS, "embedding", "delivered", "attempts", "error")


def reload_to_service(spark: SparkSession, tables: str) -> DataFrame:
    """Send the saved checkpoints to a folder-backed search service and return
    each chunk's file, position and receipt."""
    target = service.FolderService(work_path(spark, "service"))
    sent, _, report = service.reload_to_service(read_table(spark, tables, "checkpoint_files"), target)
    log.info("sent %s of %s records; %s set aside", report.delivered, report.read, report.set_aside)
    return sent.select("id", "path", "pos", "delivered", "attempts", "error")


def incremental_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load fresh search-result chunks into the current index without a reset."""
    index = _seeded_index(spark, tables)
    return index.upsert(search_result_chunks(spark, tables)).select(*CHUNK_COLUMNS, "embedding")


# ----------------------------------------------------------------------------
# The input folder

def _folder(spark, tables):
    return read_table(spark, tables, "drop_files")


def scan_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Files of the input folder that ingest reads, with their kind."""
    return files_source.scan_corpus(_folder(spark, tables)).select("path", "kind")


def scan_csv(spark: SparkSession, tables: str) -> DataFrame:
    """String rows of the folder's CSV files. `rejected_files_report` lists
    undecodable files, `rejected_records_report` malformed records."""
    selected = files_source.scan_corpus(ingest.spread(_folder(spark, tables))).filter(F.col("kind") == "csv")
    rows = files_source.parse_csv_files(selected).filter(F.col("problem").isNull())
    return rows.select("path", "row_num", *files_source.SERP_COLUMNS)


def scan_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid UTF-8 text file of the folder as one stripped document."""
    selected = files_source.scan_corpus(_folder(spark, tables)).filter(F.col("kind") == "text")
    return files_source.read_text_files(selected).filter(F.col("valid_utf8")).select("path", "filename", "content")


def rejected_files_report(spark: SparkSession, tables: str) -> DataFrame:
    """Files of the folder that give no document, with the reason."""
    return corpus.rejected_files(_folder(spark, tables))


def rejected_records_report(spark: SparkSession, tables: str) -> DataFrame:
    """CSV records of the folder that cannot be read, with the reason."""
    return corpus.rejected_records(_folder(spark, tables))


def union_documents(spark: SparkSession, tables: str) -> DataFrame:
    """CSV-row and text-file documents of the folder in one shape."""
    return corpus.corpus_documents(_folder(spark, tables))


def number_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ordinal of every document of the folder by path and row position."""
    docs = corpus.number_corpus_documents(corpus.corpus_documents(_folder(spark, tables)))
    return docs.select("path", "row_num", "doc_ordinal")


def ingest_corpus_files(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the whole folder into a freshly reset index."""
    index = IndexTable(spark, work_path(spark, "index"))
    table, _, _ = corpus.ingest_corpus(_folder(spark, tables), work_path(spark, "chunks"), index, reset=True)
    return table.select(*CHUNK_COLUMNS)


def ingest_new_formats(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the whole folder, Markdown files and JSON notes included."""
    index = IndexTable(spark, work_path(spark, "index"))
    table, rejected, _ = corpus.ingest_corpus(
        _folder(spark, tables), work_path(spark, "chunks"), index, readers={".md": readers.read_utf8, ".json": readers.json_field("note")})
    log.info("%s files rejected", rejected.count())
    return table.select(*CHUNK_COLUMNS)


def reconcile_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """What an ingest makes of every file of the folder, and what it loses.
    `rejected_records_report` lists the malformed records."""
    return accounting.reconcile_ingest(_folder(spark, tables))
