"""Readers for further file formats of an input folder.

A reader is a function of a file's bytes and base name that returns the file's
documents in order, each as its text and filename. Whatever it raises rejects
that file alone.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.sources.files import EXTENSIONS, LOOKUP_SUFFIXES, clean_file_text, extension, is_lookup_file

Reader = Callable[[bytes, str], Iterable[tuple[str, str]]]


def read_utf8(data: bytes, filename: str) -> list[tuple[str, str]]:
    """The whole file as one document."""
    return [(data.decode("utf-8"), filename)]


def json_field(key: str) -> Reader:
    """A reader for files that hold one JSON object: the text under `key` is the document."""
    def read(data: bytes, filename: str) -> list[tuple[str, str]]:
        value = json.loads(data.decode("utf-8-sig"))
        if not isinstance(value, dict) or not isinstance(value.get(key), str):
            raise ValueError(f"no text under {key!r} in one JSON object")
        return [(value[key], filename)]

    return read


def by_extension(readers: dict[str, Reader] | None) -> dict[str, Reader]:
    """The readers under their lower-cased extensions; one for a format that is read anyway is an error."""
    lowered = {name.lower(): reader for name, reader in (readers or {}).items()}
    if taken := sorted(set(lowered) & set(EXTENSIONS)):
        raise ValueError(f"files ending in {', '.join(taken)} have a reader already")
    return lowered


def read_further_files(files: DataFrame, readers: dict[str, Reader], exclude=LOOKUP_SUFFIXES) -> DataFrame:
    """(path, row_num, filename, content, problem) of every file whose extension has a reader.

    There is a row per document, numbered from 0 within its file, with line
    ends and outer white space treated as in text files. A file that its reader
    fails on has a single row with the reason as `problem`.
    """
    readers = by_extension(readers)
    schema = pa.schema([("path", pa.string()), ("row_num", pa.int64()), ("filename", pa.string()), ("content", pa.string()), ("problem", pa.string())])

    def documents(path: str, kind: str, data: bytes) -> list[tuple]:
        try:
            found = [(content, filename) for content, filename in readers[kind](data, path.rpartition("/")[2])]
            for content, _ in found:
                content.encode("utf-8")
        except Exception as error:
            return [(path, -1, None, None, f"unreadable{kind}: {type(error).__name__}: {error}"[:500])]
        return [(path, n, filename, content, None) for n, (content, filename) in enumerate(found)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, kind, data in zip(*(batch.column(name) for name in ("path", "kind", "content")), strict=True):
                rows = documents(path.as_py(), kind.as_py(), data.as_py() or b"")
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    chosen = files.withColumn("kind", extension(F.col("path"))).where(
        F.col("kind").isin(*readers) & ~is_lookup_file(F.col("path"), exclude)).select("path", "kind", "content")
    found = chosen.mapInArrow(read, "path string, row_num long, filename string, content string, problem string")
    return found.withColumn("content", clean_file_text(F.col("content")))
