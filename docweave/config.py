"""Defaults of the ingestion pipeline and the schema of the search index.

Every job takes these as keyword arguments; the values below are the presets a
user gets when passing nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import types as T

# Chunking: window size and stride in tokens, shortest kept window, and the
# largest chunk text (UTF-8 bytes) the index accepts.
CHUNK_SIZE = 512
CHUNK_OVERLAP = 0
MIN_CHUNK_TOKENS = 50
MAX_CHUNK_BYTES = 32766

# Requests to external services: texts per embedding request, chunks per
# upload request, and the retry schedule (attempts, first wait in seconds,
# jitter as a share of the wait).
EMBED_BATCH = 250
UPLOAD_BATCH = 500
RETRY_ATTEMPTS = 6
RETRY_FIRST_DELAY = 5.0
RETRY_JITTER = 0.5

# Vector length of the index's embedding field.
VECTOR_DIM = 1536

# Value given to documents whose company has no shareholder entry.
NOT_FOUND = "Non trouvé"

# The three text fields that make a document's content, in this order, and the
# three metadata fields copied unchanged into each chunk.
CONTENT_FIELDS = ("search_result_snippet", "page_description", "page_content")
METADATA_FIELDS = ("search_result_title", "search_result_link", "page_language")

# Cells that CSV exports use for a missing value; they read as null.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Fields of a chunk as stored in checkpoints and in the index table.
TEXT_FIELDS = (
    "id", "search_result_title", "search_result_link", "page_language",
    "actionnaires", "filename", "content",
)
FILTER_FIELDS = ("search_result_title", "search_result_link", "page_language", "filename")
CHUNK_FIELDS = TEXT_FIELDS + ("embedding",)


@dataclass(frozen=True)
class IndexField:
    """A field that a caller adds to the index.

    `fill` computes it from the columns of the source row; all chunks of a
    document carry its document's value.
    """

    name: str
    type: str
    fill: Column
    filterable: bool = True


def index_schema(dim: int = VECTOR_DIM, further: Sequence[IndexField] = ()) -> T.StructType:
    """Schema of the index table, with each field's search role kept in its metadata.

    `further` fields follow the standard ones. One that repeats another field's
    name, in whatever case, is an error.
    """

    def text(name, nullable=True, **roles):
        return T.StructField(name, T.StringType(), nullable, metadata=roles)

    names = [f.lower() for f in CHUNK_FIELDS]
    for field in further:
        if field.name.lower() in names:
            raise ValueError(f"the index has a field named {field.name} already")
        names.append(field.name.lower())
    return T.StructType([
        text("id", False, key=True),
        text("search_result_title", filterable=True),
        text("search_result_link", filterable=True),
        text("page_language", filterable=True),
        text("actionnaires"),
        text("filename", filterable=True),
        text("content", searchable=True, retrievable=True),
        T.StructField(
            "embedding", T.ArrayType(T.FloatType()), True,
            metadata={"searchable": True, "retrievable": False, "dimensions": dim},
        ),
    ] + [
        T.StructField(field.name, T.DataType.fromDDL(field.type), True, metadata={"filterable": field.filterable})
        for field in further
    ])


CHUNK_SCHEMA = T.StructType([
    T.StructField(f, T.StringType()) for f in TEXT_FIELDS
] + [T.StructField("embedding", T.ArrayType(T.FloatType()))])
