"""Ingest of a whole input folder: CSV exports, text files and the lookup file
inside it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.config import METADATA_FIELDS
from docweave.functions.tokens import BpeTokenizer
from docweave.operators.documents import serp_documents
from docweave.operators.lookup import build_lookup, enrich_lookup, lookup_rows
from docweave.operators.numbering import number_rows
from docweave.plans.ingest import LoadReport, checkpoint_and_load, chunk_documents_bpe, spread
from docweave.session import stored
from docweave.sinks.index_table import IndexTable
from docweave.sources.files import (
    EXTENSION_SQL,
    EXTENSIONS,
    LOOKUP_COLUMNS,
    LOOKUP_SUFFIXES,
    extension,
    is_lookup_file,
    parse_csv_files,
    read_text_files,
    scan_corpus,
)
from docweave.sources.readers import Reader, by_extension, read_further_files

DOCUMENT_COLUMNS = ("path", "row_num", "content") + METADATA_FIELDS + ("actionnaires", "filename")


def folder_lookup(files: DataFrame, suffixes=LOOKUP_SUFFIXES) -> DataFrame:
    """The lookup built from the folder's lookup files, rows ordered by path
    then position."""
    rows = parse_csv_files(files.filter(is_lookup_file(F.col("path"), suffixes)), LOOKUP_COLUMNS)
    rows = rows.filter(F.col("problem").isNull()).withColumnRenamed("path", "file_path")
    return build_lookup(lookup_rows(rows))


def csv_documents(files: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """CSV rows with non-empty content, enriched from the lookup."""
    selected = scan_corpus(spread(files)).filter(F.col("kind") == "csv")
    rows = parse_csv_files(selected).filter(F.col("problem").isNull())
    docs = serp_documents(rows, keys=("path", "row_num"), extra=("name",))
    return enrich_lookup(docs, lookup).withColumn("filename", F.lit(None).cast("string"))


def text_documents(files: DataFrame) -> DataFrame:
    """Each valid UTF-8 text file as one document, empty ones included."""
    selected = scan_corpus(files).filter(F.col("kind") == "text")
    docs = read_text_files(selected).filter(F.col("valid_utf8"))
    return docs.select(
        "path", F.lit(0).cast("long").alias("row_num"), "content",
        *[F.lit(None).cast("string").alias(f) for f in METADATA_FIELDS],
        F.lit(None).cast("string").alias("actionnaires"), "filename",
    )


def further_documents(read: DataFrame) -> DataFrame:
    """Documents of files that `read_further_files` has read."""
    return read.filter(F.col("problem").isNull()).select("path", "row_num", "content", "filename")


def corpus_documents(files: DataFrame, further: DataFrame | None = None) -> DataFrame:
    """CSV documents and text documents of the folder, in one shape, and those of
    further formats (`further`, from `read_further_files`)."""
    csv_docs = csv_documents(files, folder_lookup(files)).select(*DOCUMENT_COLUMNS)
    docs = csv_docs.unionByName(text_documents(files).select(*DOCUMENT_COLUMNS))
    return docs.unionByName(further_documents(further), allowMissingColumns=True) if further is not None else docs


def number_corpus_documents(docs: DataFrame) -> DataFrame:
    """Ordinals 0, 1, ... by path (binary string order), then row position."""
    return number_rows(docs, ("path", "row_num"), "doc_ordinal")


def rejected_files(files: DataFrame, extensions=EXTENSIONS, lookup_suffixes=LOOKUP_SUFFIXES,
                   readers: dict[str, Reader] | None = None, further: DataFrame | None = None) -> DataFrame:
    """Every file that yields no document, with the reason: lookup_file,
    unsupported_extension, undecodable_csv or invalid_utf8_text, or what a
    reader of `readers` raised (`further` holds what these have read)."""
    lookup = files.filter(is_lookup_file(F.col("path"), lookup_suffixes)).select(
        "path", F.lit("lookup_file").alias("reason")
    )
    ext = extension(F.col("path"))
    unsupported = files.filter(
        ~is_lookup_file(F.col("path"), lookup_suffixes) & ~ext.isin(*[e.lower() for e in extensions], *by_extension(readers))
    ).select("path", F.lit("unsupported_extension").alias("reason"))
    selected = scan_corpus(spread(files), extensions, lookup_suffixes)
    bad_csv = parse_csv_files(selected.filter(F.col("kind") == "csv")).filter(
        F.col("problem") == "undecodable_csv"
    ).select("path", F.lit("undecodable_csv").alias("reason"))
    bad_text = read_text_files(selected.filter(F.col("kind") == "text")).filter(~F.col("valid_utf8")).select(
        "path", F.lit("invalid_utf8_text").alias("reason")
    )
    rejected = lookup.unionByName(unsupported).unionByName(bad_csv).unionByName(bad_text)
    if further is None:
        return rejected
    return rejected.unionByName(further.filter(F.col("problem").isNotNull()).select("path", F.col("problem").alias("reason")))


def rejected_records(files: DataFrame) -> DataFrame:
    """CSV records that cannot be read, in files that otherwise are: path, row_num and reason."""
    found = parse_csv_files(scan_corpus(spread(files)).filter(F.col("kind") == "csv"))
    return found.filter(F.col("problem").isNotNull() & (F.col("row_num") >= 0)).select(
        "path", "row_num", F.col("problem").alias("reason"))


@dataclass
class CorpusReport:
    files: int
    rejected: int
    rejected_records: int
    load: LoadReport


def ingest_corpus(files: DataFrame, checkpoint: str, index: IndexTable, reset: bool = True,
                  tokenizer: BpeTokenizer | None = None, readers: dict[str, Reader] | None = None,
                  **chunking) -> tuple[DataFrame, DataFrame, CorpusReport]:
    """Read, number, chunk, checkpoint and load a whole folder.

    `readers` has a reader for each further extension; every file is read by
    its reader once. Returns the loaded index table, the rejected files and the
    run's counts.
    """
    tokenizer = tokenizer or BpeTokenizer.resolve()
    further = stored(read_further_files(spread(files), readers), "further-files") if by_extension(readers) else None
    docs = number_corpus_documents(corpus_documents(files, further))
    chunks = chunk_documents_bpe(docs, tokenizer, **chunking)
    table, load = checkpoint_and_load(chunks, checkpoint, index, reset=reset, documents=docs)
    rejected = rejected_files(files, readers=readers, further=further)
    report = CorpusReport(files=files.count(), rejected=rejected.count(),
                          rejected_records=rejected_records(files).count(), load=load)
    return table, rejected, report


# The rejected-file report written in DuckDB SQL, an independent reference for
# tests. A CSV file is undecodable when it is neither UTF-8 nor starts with a
# UTF-16 byte-order mark.
REJECTED_FILES_REPORT_SQL = f"""
WITH f AS (SELECT path, content, {EXTENSION_SQL} AS ext, ends_with(lower(path), 'lookup/holders.csv') AS is_lookup
           FROM drop_files)
SELECT path, 'lookup_file' AS reason FROM f WHERE is_lookup
UNION ALL SELECT path, 'unsupported_extension' FROM f WHERE NOT is_lookup AND ext NOT IN ('.csv', '.txt')
UNION ALL SELECT path, 'undecodable_csv' FROM f WHERE NOT is_lookup AND ext = '.csv' AND try(decode(content)) IS NULL
  AND content[1:2] NOT IN ('\\xFF\\xFE'::BLOB, '\\xFE\\xFF'::BLOB)
UNION ALL SELECT path, 'invalid_utf8_text' FROM f WHERE NOT is_lookup AND ext = '.txt' AND try(decode(content)) IS NULL
"""
