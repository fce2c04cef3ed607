"""An input folder of CSV exports and text files, as DataFrames.

The folder is a DataFrame of whole files (path, modified_at, content bytes):
`folder_files` reads a real folder with Spark's binaryFile source, and a table
of the same shape works as well. Selection and text decoding are native
expressions. A CSV file is decoded and parsed by the standard library's csv
module inside `mapInArrow`, one file per input row: a quoted multi-line CSV
file cannot be split, so one task reads one file, and many files spread over
many tasks.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.config import CONTENT_FIELDS, METADATA_FIELDS, NULL_TOKENS
from docweave.functions.batches import SLICE_ROWS, slices
from docweave.functions.text import WS, strip_ws

EXTENSIONS = (".csv", ".txt")
LOOKUP_SUFFIXES = ("lookup/holders.csv",)
SERP_COLUMNS = ("name",) + METADATA_FIELDS[:2] + CONTENT_FIELDS + METADATA_FIELDS[2:]
LOOKUP_COLUMNS = ("name", "results")
_NULLS = frozenset(("",) + NULL_TOKENS)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under `folder`, recursively: path relative to it, modified_at, content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    prefix = folder.rstrip("/") + "/"
    return files.select(
        F.regexp_replace(F.col("path"), r"^.*?" + prefix.replace(".", r"\."), "").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def extension(path) -> "F.Column":
    """Lower-cased extension: the base name from its last dot ('' without one)."""
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(base, r"(\.[^.]*)$", 1))


def is_lookup_file(path, suffixes=LOOKUP_SUFFIXES) -> "F.Column":
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.lower(path).endswith(s.lower())
    return cond


def scan_corpus(files: DataFrame, extensions=EXTENSIONS, exclude=LOOKUP_SUFFIXES) -> DataFrame:
    """Files that ingest reads: path and kind (csv or text). An extension without a reader is an error."""
    if unread := {e.lower() for e in extensions} - set(EXTENSIONS):
        raise ValueError(f"no reader for files ending in {', '.join(sorted(unread))}")
    ext = extension(F.col("path"))
    kind = F.when(ext == ".csv", "csv").when(ext == ".txt", "text")
    accepted = ext.isin(*[e.lower() for e in extensions]) & ~is_lookup_file(F.col("path"), exclude)
    return files.filter(accepted).withColumn("kind", kind)


# ----------------------------------------------------------------------------
# CSV

def decode_csv_bytes(data: bytes):
    """Text of a CSV file: UTF-8 (a leading BOM dropped), else UTF-16 with a
    byte-order mark; None when it is neither."""
    try:
        return data.decode("utf-8-sig")
    except UnicodeDecodeError:
        pass
    if data[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        try:
            return data.decode("utf-16")
        except UnicodeDecodeError:
            return None
    return None


class _Lines:
    """Lines of a text from a given one on, counting how many were taken."""

    def __init__(self, lines: list[str], start: int):
        self.lines, self.next, self.over = lines, start, False

    def __iter__(self):
        return self

    def __next__(self) -> str:
        if self.next == len(self.lines):
            self.over = True
            raise StopIteration
        self.next += 1
        return self.lines[self.next - 1]


def _records(lines: list[str]):
    """Records of CSV lines, None for one whose quote is never closed.

    Such a quote swallows the lines after it: up to the end of the file, or up
    to the next quote, after which text follows that belongs to neither field.
    Reading then goes on at the line after the one that the record starts in.
    """
    start = 0
    while start < len(lines):
        taken = _Lines(lines, start)
        for record in csv.reader(taken, strict=False):
            several = taken.next - start > 1
            if taken.over or (several and not _well_quoted(lines[start:taken.next])):
                yield None
                start += 1
                break
            yield record
            start = taken.next
        else:
            return


def _well_quoted(lines: list[str]) -> bool:
    try:
        return bool(list(csv.reader(lines, strict=True)))
    except csv.Error:
        return False


def parse_csv_text(text: str, columns):
    """Records of a header CSV text: yields (row_num, values or None, problem).

    Columns bind by header name; absent ones are null. Empty cells and CSV
    null tokens are null, and so are cells missing at the end of a record. A
    record with more fields than the header, or with a quote that is never
    closed, is reported (values None) and the others are kept. A header with
    such a quote ends with its line. Cells may be of any length.
    """
    csv.field_size_limit(sys.maxsize)
    lines = list(io.StringIO(text, newline=""))
    records = _records(lines)
    header = next(records, ())
    if header == ():
        return
    if header is None:
        header = next(csv.reader([lines[0].rstrip("\r\n")]))
    where = {name: header.index(name) for name in columns if name in header}
    row_num = 0
    for record in records:
        if record is None:
            yield row_num, None, "a quote is never closed"
        elif not record:
            continue
        elif len(record) > len(header):
            yield row_num, None, f"record has {len(record)} fields, header has {len(header)}"
        else:
            yield row_num, [None if (i := where.get(c)) is None or i >= len(record) or record[i] in _NULLS else record[i] for c in columns], None
        row_num += 1


def _csv_schema(columns):
    return T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("row_num", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField("problem", T.StringType())]
    )


def parse_csv_files(files: DataFrame, columns=SERP_COLUMNS) -> DataFrame:
    """One row per CSV record of every file, plus problem rows.

    Columns: path, row_num, the wanted columns, problem. A good record has a
    null problem. A malformed record has its row_num and the problem. A file
    that decodes neither as UTF-8 nor as UTF-16 gives one row with row_num -1
    and problem 'undecodable_csv'. Files are parsed one after the other, and
    their records handed on a few at a time.
    """
    schema = _csv_schema(columns)
    arrow = pa.schema([pa.field(f.name, pa.int64() if f.name == "row_num" else pa.string()) for f in schema.fields])
    blank = [None] * len(columns)

    def records(batches):
        for file in slices(batches, 1):
            path, data = (file.column(name)[0].as_py() for name in ("path", "content"))
            text = decode_csv_bytes(data or b"")
            if text is None:
                yield path, -1, *blank, "undecodable_csv"
                continue
            for row_num, values, problem in parse_csv_text(text, columns):
                yield path, row_num, *(values or blank), problem

    def run(batches):
        rows = records(batches)
        while part := list(islice(rows, SLICE_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), arrow.types)], schema=arrow)

    return files.select("path", "content").mapInArrow(run, schema)


# ----------------------------------------------------------------------------
# Text

def clean_file_text(text) -> "F.Column":
    """Text of a file with CRLF and CR made LF, stripped of white space at both ends."""
    return strip_ws(F.regexp_replace(text, "\r\n?", "\n"))


def read_text_files(files: DataFrame) -> DataFrame:
    """Text files as documents: path, filename, content and valid_utf8.

    Content is the UTF-8 text with CRLF and CR made LF, stripped of white space
    at both ends; a BOM is kept. Decoding and cleaning are native expressions.
    """
    raw = F.col("content").cast("string")
    return files.select(
        "path",
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("filename"),
        F.is_valid_utf8(raw).alias("valid_utf8"),
        clean_file_text(raw).alias("text"),
    ).select("path", "filename", F.when(F.col("valid_utf8"), F.col("text")).alias("content"), "valid_utf8")


# File selection written in DuckDB SQL, an independent reference for tests.
SCAN_CORPUS_SQL = (
    "WITH f AS (SELECT path, lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1)) AS ext "
    "FROM drop_files) SELECT path, CASE ext WHEN '.csv' THEN 'csv' ELSE 'text' END AS kind FROM f "
    "WHERE ext IN ('.csv', '.txt') AND NOT ends_with(lower(path), 'lookup/holders.csv')"
)

# Lower-cased extension of `path`, in SQL.
EXTENSION_SQL = "lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1))"
_WS_SQL = WS

# Text files written in DuckDB SQL: valid UTF-8 only, CRLF and CR made LF,
# white space stripped at both ends.
SCAN_TEXT_SQL = (
    f"WITH f AS (SELECT path, try(decode(content)) AS txt FROM drop_files WHERE {EXTENSION_SQL} = '.txt' "
    "AND NOT ends_with(lower(path), 'lookup/holders.csv')) "
    "SELECT path, regexp_extract(path, '([^/]*)$', 1) AS filename, "
    f"regexp_replace(regexp_replace(txt, '\\r\\n?', chr(10), 'g'), '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS content "
    "FROM f WHERE txt IS NOT NULL"
)
