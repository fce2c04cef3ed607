"""End-to-end ingestion: search-result rows and a lookup to loaded chunks.

The plan: clean and assemble documents (narrow, one Python pass for HTML),
number them in (file, row) order (one range shuffle, written once to the
checkpoint folder), attach shareholders (one join, broadcast when the lookup
turns out small), cut chunks (narrow, one Python pass for the tokenizer), write
the checkpoint, then load the index from the checkpoint so nothing upstream
runs twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docweave.config import CHUNK_OVERLAP, CHUNK_SIZE, MAX_CHUNK_BYTES, MIN_CHUNK_TOKENS, IndexField
from docweave.functions.tokens import BpeTokenizer
from docweave.operators.chunking import chunk_bpe, chunk_id
from docweave.operators.documents import serp_documents
from docweave.operators.lookup import build_lookup, enrich_lookup, lookup_rows
from docweave.operators.numbering import number_rows
from docweave.sinks.checkpoints import JSON_TIMES, write_chunks_json, write_chunks_jsonl
from docweave.sinks.index_table import IndexTable

DOC_ORDER = ("file_path", "row_num")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition a scan that yields fewer partitions than the cluster has
    cores (a few unsplittable files), so Python-heavy steps use every core."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)


def holder_lookup(holders: DataFrame) -> DataFrame:
    """The company-to-shareholders lookup of lookup rows (last row wins)."""
    return build_lookup(lookup_rows(holders))


def fill_fields(rows: DataFrame, further: Sequence[IndexField]) -> tuple[DataFrame, dict[str, str]]:
    """Source rows with the further index fields computed, and the name that each
    column of them gets in the index. A field that needs a column which the rows
    lack is an error."""
    names = {}
    for n, field in enumerate(further):
        column = f"_field{n}"
        names[column] = field.name
        try:
            rows = rows.withColumn(column, field.fill.cast(field.type))
        except AnalysisException as error:
            raise ValueError(f"the index field {field.name} cannot be filled: {error}") from error
    return rows, names


def search_result_documents(serp: DataFrame, lookup: DataFrame | None, extra: Sequence[str] = ()) -> DataFrame:
    """Numbered, enriched documents of search-result rows.

    Columns: file_path, row_num, doc_ordinal, name, `extra` columns of the
    rows, content, the metadata fields, actionnaires and a null filename.
    """
    docs = serp_documents(spread(serp), keys=DOC_ORDER, extra=("name", *extra))
    numbered = number_rows(docs, DOC_ORDER, "doc_ordinal")
    enriched = enrich_lookup(numbered, lookup)
    return enriched.withColumn("filename", F.lit(None).cast("string"))


def chunk_documents_bpe(docs: DataFrame, tokenizer: BpeTokenizer, size: int = CHUNK_SIZE,
                        overlap: int = CHUNK_OVERLAP, min_tokens: int = MIN_CHUNK_TOKENS,
                        max_bytes: int = MAX_CHUNK_BYTES, ordinal: str = "doc_ordinal") -> DataFrame:
    """Chunks of numbered documents with their ids; every other document
    column is copied onto each of its chunks."""
    chunks = chunk_bpe(docs, tokenizer, "content", size, overlap, min_tokens, max_bytes)
    return chunks.withColumn("id", chunk_id(F.col(ordinal), F.col("offset"), F.col("suffix")))


def search_result_chunks(serp: DataFrame, holders: DataFrame | None, tokenizer: BpeTokenizer | None = None,
                         **chunking) -> DataFrame:
    """Enriched, identified, token-bounded chunks of search-result rows."""
    tokenizer = tokenizer or BpeTokenizer.resolve()
    lookup = holder_lookup(holders) if holders is not None else None
    return chunk_documents_bpe(search_result_documents(serp, lookup), tokenizer, **chunking)


def ingest_rows(serp: DataFrame, holders: DataFrame | None, checkpoint: str, index_root: str,
                further: Sequence[IndexField] = (), reset: bool = True, tokenizer: BpeTokenizer | None = None,
                **chunking) -> tuple[DataFrame, LoadReport]:
    """Ingest search-result rows into an index with `further` fields of the caller's.

    The schema and every further field are checked before anything is written
    or reset. Returns the index table and the run's counts.
    """
    index = IndexTable(serp.sparkSession, index_root, further=further)
    rows, names = fill_fields(serp, further)
    docs = search_result_documents(rows, holder_lookup(holders) if holders is not None else None, tuple(names))
    chunks = chunk_documents_bpe(docs.drop("name"), tokenizer or BpeTokenizer.resolve(), **chunking)
    return checkpoint_and_load(chunks.withColumnsRenamed(names), checkpoint, index, reset=reset, documents=docs)


@dataclass
class LoadReport:
    documents: int | None
    chunks: int
    loaded: int
    checkpoint: str


def checkpoint_and_load(chunks: DataFrame, checkpoint: str, index: IndexTable, reset: bool = True,
                        fmt: str = "jsonl", documents: DataFrame | None = None) -> tuple[DataFrame, LoadReport]:
    """Write the chunk checkpoint, then reset (when asked) and load the index
    from the checkpoint by id. Returns the index table and the run's counts."""
    fields = index.schema.fieldNames()
    reader = chunks.sparkSession.read.schema(StructType([StructField(f.name, f.dataType) for f in index.schema])).options(**JSON_TIMES)
    if fmt == "jsonl":
        write_chunks_jsonl(chunks, checkpoint, fields)
        saved = reader.json(checkpoint)
    else:
        write_chunks_json(chunks, checkpoint, fields)
        saved = reader.option("multiLine", True).json(checkpoint)
    if reset:
        index.reset()
    else:
        index.ensure()
    table = index.upsert(saved)
    report = LoadReport(
        documents=documents.count() if documents is not None else None,
        chunks=saved.count(),
        loaded=table.count(),
        checkpoint=checkpoint,
    )
    return table, report
