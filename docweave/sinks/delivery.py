"""Sending chunks to an external search service.

`deliver` runs on the executors: each task opens one client, cuts its rows into
requests of at most `batch_size` chunks (never an empty one), retries each
request with exponential backoff, and yields one receipt per chunk. A failed
request is reported in its receipts and does not stop the others. Receipts are
meant to be written once; writing them is the action that sends the chunks.
A retried task sends its requests again, so clients should treat a load by id
as idempotent (an upsert), which search services do.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docweave.config import RETRY_ATTEMPTS, RETRY_FIRST_DELAY, RETRY_JITTER, UPLOAD_BATCH
from docweave.functions.batches import slices
from docweave.functions.requests import RequestFailed, ask

RECEIPT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("delivered", T.BooleanType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


class JsonFolderClient:
    """A client that stores each request as a JSON array file under a folder
    URI (local, HDFS or object store, as pyarrow.fs resolves it). The file name
    is a digest of the whole request, and a file gets that name only once it is
    complete. So a request whose file exists is stored, and a changed or half
    written one is sent again."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, chunks: list[dict]) -> None:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(self.folder if "://" in self.folder else
                                                  "file://" + os.path.abspath(self.folder.split("file:", 1)[-1]))
        filesystem.create_dir(root, recursive=True)
        payload = json.dumps(chunks, ensure_ascii=False).encode("utf-8", "surrogatepass")
        target = f"{root}/request-{hashlib.sha1(payload).hexdigest()}.json"
        if filesystem.get_file_info(target).type != fs.FileType.NotFound:
            return
        unfinished = f"{target}.{uuid.uuid4().hex}.part"
        with filesystem.open_output_stream(unfinished) as out:
            out.write(payload)
        filesystem.move(unfinished, target)


def _document(row: dict) -> dict:
    return {k: v for k, v in row.items() if v is not None}


def deliver(df: DataFrame, client_factory, batch_size: int = UPLOAD_BATCH, attempts: int = RETRY_ATTEMPTS,
            first_delay: float = RETRY_FIRST_DELAY, jitter: float = RETRY_JITTER, sleep=None) -> DataFrame:
    """Receipts (id, delivered, attempts, error), one per input row."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")

    def run(batches):
        import time

        client = client_factory()
        pending: list[dict] = []

        def send(rows):
            documents = [_document(r) for r in rows]
            try:
                used = ask(lambda: client(documents), attempts, first_delay, jitter, sleep or time.sleep).attempts
                ok, error = True, None
            except RequestFailed as failed:
                ok, used, error = False, len(failed.errors), str(failed)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([r.get("id") for r in rows], pa.string()),
                    pa.array([ok] * len(rows), pa.bool_()),
                    pa.array([used] * len(rows), pa.int32()),
                    pa.array([error] * len(rows), pa.string()),
                ],
                names=[f.name for f in RECEIPT_SCHEMA.fields],
            )

        for batch in slices(batches, batch_size):
            pending.extend(batch.to_pylist())
            while len(pending) >= batch_size:
                yield send(pending[:batch_size])
                pending = pending[batch_size:]
        if pending:
            yield send(pending)

    return df.mapInArrow(run, RECEIPT_SCHEMA)
