"""Loading chunks into an external search service, from an input folder or from saved checkpoints.

A service is any picklable object with `reset()`, called once on the driver,
and `client()`, called in every task for a callable that takes a list of
chunks. Chunks are complete and stored before the service is reset, so a
failure until then leaves it as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.config import CHUNK_FIELDS, VECTOR_DIM
from docweave.functions.tokens import BpeTokenizer
from docweave.operators.embedding import embed_column
from docweave.plans.corpus import corpus_documents, number_corpus_documents, rejected_files
from docweave.plans.ingest import chunk_documents_bpe
from docweave.session import work_path
from docweave.sinks.delivery import JsonFolderClient, deliver
from docweave.sources.checkpoints import conform, latest_per_id, loadable_records, parse_checkpoints, quarantine


class FolderService:
    """A service that keeps its chunks in a folder; a reset starts a new, empty subfolder."""

    def __init__(self, folder: str):
        self.folder, self.current = folder.rstrip("/"), "chunks"

    def reset(self) -> None:
        self.current = f"chunks-{uuid.uuid4().hex}"

    def client(self) -> JsonFolderClient:
        return JsonFolderClient(f"{self.folder}/{self.current}")


@dataclass
class ServiceReport:
    read: int
    set_aside: int
    chunks: int
    delivered: int


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _send(chunks: DataFrame, service, reset: bool) -> DataFrame:
    """The chunks with their receipts, which are written once."""
    if reset:
        service.reset()
    receipts = deliver(chunks.select(*[c for c in CHUNK_FIELDS if c in chunks.columns]), service.client)
    return chunks.join(_stored(receipts, work_path(chunks.sparkSession, "receipts")), "id")


def ingest_to_service(files: DataFrame, service, embedder=None, reset: bool = True, checkpoint: str | None = None,
                      tokenizer: BpeTokenizer | None = None, dim: int = VECTOR_DIM,
                      **chunking) -> tuple[DataFrame, DataFrame, ServiceReport]:
    """Chunk a folder and send every chunk to the service.

    Returns the chunks with vector and receipt, the rejected files, and the
    run's counts (`read` counts documents). Without an `embedder` vectors are
    null and not sent. Chunks are written to the new folder `checkpoint`, by
    default one under the shared folder, before anything is sent.
    """
    docs = number_corpus_documents(corpus_documents(files))
    chunks = chunk_documents_bpe(docs, tokenizer or BpeTokenizer.resolve(), **chunking).select(*CHUNK_FIELDS[:-1])
    if embedder:
        chunks = embed_column(chunks, embedder, dim=dim)
    else:
        chunks = chunks.withColumn("embedding", F.lit(None).cast("array<float>"))
    sent = _send(_stored(chunks, checkpoint or work_path(files.sparkSession, "chunks")), service, reset)
    rejected = rejected_files(files)
    return sent, rejected, ServiceReport(docs.count(), rejected.count(), sent.count(), sent.where("delivered").count())


def reload_to_service(files: DataFrame, service, reset: bool = True, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame, ServiceReport]:
    """Send saved checkpoints to the service, each id once in its newest version that can be loaded.

    Returns the chunks with their file, position and receipt, what was set
    aside with the reason, and the run's counts (`read` counts records).
    """
    units = _stored(parse_checkpoints(files), work_path(files.sparkSession, "units"))
    winners = _stored(latest_per_id(conform(loadable_records(units), dim)), work_path(files.sparkSession, "winners"))
    aside = quarantine(units, dim)
    sent = _send(winners, service, reset)
    return sent, aside, ServiceReport(units.where("ok").count(), aside.count(), sent.count(), sent.where("delivered").count())
