"""Reports that compare loads with the index and check stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.config import TEXT_FIELDS, VECTOR_DIM
from docweave.sources.checkpoints import CHECKPOINT_UNITS_SQL, is_loadable


def index_delta(loaded: DataFrame, index: DataFrame) -> DataFrame:
    """Status of every id on either side: new, only_index, unchanged or changed.

    Both sides hold one row per id; the full outer join shuffles each once on id.
    """
    fields = [f for f in TEXT_FIELDS if f != "id"] + ["embedding"]
    left = loaded.select("id", *[F.col(f).alias(f"l_{f}") for f in fields], F.lit(True).alias("_l"))
    right = index.select("id", *[F.col(f).alias(f"r_{f}") for f in fields], F.lit(True).alias("_r"))
    both = left.join(right, "id", "full_outer")
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"l_{f}").eqNullSafe(F.col(f"r_{f}"))
    status = (
        F.when(F.col("_r").isNull(), "new")
        .when(F.col("_l").isNull(), "only_index")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return both.select("id", status.alias("status"))


def document_prefix(id_col):
    """A chunk id up to, not including, its second underscore (doc_12 of doc_12_1024_a)."""
    return F.regexp_extract(id_col, r"^[^_]*(_[^_]*)?", 0)


def stale_chunks(index: DataFrame, new_chunks: DataFrame) -> DataFrame:
    """Index chunks of documents present in `new_chunks` whose id is not there.

    A semi join on the document prefix and an anti join on the id; both only
    read the narrow id column of the new chunks.
    """
    new_ids = new_chunks.select("id").distinct()
    new_docs = new_ids.select(document_prefix(F.col("id")).alias("doc")).distinct()
    candidates = index.select("id", document_prefix(F.col("id")).alias("doc")).join(new_docs, "doc", "left_semi")
    return candidates.join(new_ids, "id", "left_anti").select("id", "doc")


def duplicate_chunk_ids(records: DataFrame, order=("written_at", "path", "pos")) -> DataFrame:
    """Ids found in two or more records: record count, distinct contents, and
    the file of the record a reload keeps (null if it sets all of them aside).

    Distinct contents are counted by aggregating (id, content) first, so no id
    gathers its records' texts in one place.
    """
    keyed = records.filter(F.col("id").isNotNull())
    rank = F.struct(*[F.col(c) for c in order])
    per_id = keyed.groupBy("id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.max_by("path", F.when(is_loadable(), rank)).alias("winner_path")
    ).filter(F.col("occurrences") >= 2)
    versions = keyed.groupBy("id", "content").agg(F.lit(1).alias("_one")) \
        .groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return per_id.join(versions, "id").select(
        "id", F.col("occurrences").cast("long"), F.col("versions").cast("long"), "winner_path"
    )


def audit_vectors(index: DataFrame, dim: int = VECTOR_DIM, tolerance: float = 1e-3) -> DataFrame:
    """One row per stored chunk and vector problem: missing, wrong_length,
    not_finite, not_unit."""
    vec = F.col("embedding")
    finite = F.forall(vec, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    problems = F.filter(
        F.array(
            F.when(vec.isNull(), F.lit("missing")),
            F.when(vec.isNotNull() & (F.size(vec) != dim), F.lit("wrong_length")),
            F.when(vec.isNotNull() & ~finite, F.lit("not_finite")),
            F.when(vec.isNotNull() & finite & (F.abs(norm - 1.0) > tolerance), F.lit("not_unit")),
        ),
        lambda p: p.isNotNull(),
    )
    return index.select("id", F.explode(problems).alias("problem"))


# The vector audit written in DuckDB SQL, an independent reference for tests.
AUDIT_VECTORS_SQL = f"""
WITH v AS (
  SELECT id, embedding,
         list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x))) AS finite,
         sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
  FROM index_chunks)
SELECT id, 'missing' AS problem FROM v WHERE embedding IS NULL
UNION ALL SELECT id, 'wrong_length' FROM v WHERE embedding IS NOT NULL AND len(embedding) <> {VECTOR_DIM}
UNION ALL SELECT id, 'not_finite' FROM v WHERE embedding IS NOT NULL AND NOT coalesce(finite, true)
UNION ALL SELECT id, 'not_unit' FROM v
  WHERE embedding IS NOT NULL AND coalesce(finite, true) AND abs(coalesce(norm, 0) - 1) > 0.001
"""


def checkpoint_summary(units: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """One row per checkpoint file: its kind and arrival time, parsed records,
    unparsable units, whether a reload would load it, records it would set
    aside (missing id or wrong vector length) and distinct ids."""
    ok = F.col("ok")
    bad_record = ok & (F.col("id").isNull() | (F.col("id") == "") |
                       (F.col("embedding").isNotNull() & (F.size("embedding") != dim)))
    per_file = units.groupBy("path", "kind").agg(
        F.max("written_at").alias("written_at"),
        F.count(F.when(ok, 1)).cast("long").alias("records"),
        F.count(F.when(~ok, 1)).cast("long").alias("unparsable"),
        F.count(F.when(bad_record, 1)).cast("long").alias("set_aside"),
    )
    ids = units.filter(ok & F.col("id").isNotNull()).groupBy("path", "id").agg(F.lit(1).alias("_one")) \
        .groupBy("path").agg(F.count(F.lit(1)).cast("long").alias("distinct_ids"))
    return per_file.join(ids, "path", "left").select(
        "path", "kind", "written_at", "records", "unparsable", (F.col("unparsable") == 0).alias("loadable"),
        "set_aside", F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
    )


# Checkpoint reports written in DuckDB SQL over checkpoint_files (and
# index_chunks), independent references for tests.
QUARANTINE_CHECKPOINT_LINES_SQL = f"""
WITH {CHECKPOINT_UNITS_SQL}
SELECT path, pos::BIGINT AS pos, CASE kind WHEN 'jsonl' THEN 'malformed_json' ELSE 'not_an_array' END AS reason
FROM units WHERE NOT ok
UNION ALL SELECT path, pos, 'missing_id' FROM records WHERE id IS NULL OR id = ''
UNION ALL SELECT path, pos, 'vector_length' FROM records WHERE emb_len IS NOT NULL AND emb_len <> {VECTOR_DIM}
"""

DUPLICATE_CHUNK_IDS_SQL = f"""
WITH {CHECKPOINT_UNITS_SQL},
kept AS (SELECT * FROM records WHERE loadable AND id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY id <> '' AND coalesce(emb_len, {VECTOR_DIM}) = {VECTOR_DIM} DESC,
                                           written_at DESC, path DESC, pos DESC) AS r FROM kept)
SELECT id, count(*)::BIGINT AS occurrences,
       (count(DISTINCT content) + max(CASE WHEN content IS NULL THEN 1 ELSE 0 END))::BIGINT AS versions,
       max(CASE WHEN r = 1 AND id <> '' AND coalesce(emb_len, {VECTOR_DIM}) = {VECTOR_DIM} THEN path END) AS winner_path
FROM ranked GROUP BY id HAVING count(*) >= 2
"""

STALE_CHUNKS_SQL = f"""
WITH {CHECKPOINT_UNITS_SQL},
loaded AS (SELECT DISTINCT id FROM records
           WHERE loadable AND id IS NOT NULL AND id <> '' AND (emb_len IS NULL OR emb_len = {VECTOR_DIM})),
docs AS (SELECT DISTINCT regexp_extract(id, '^[^_]*(_[^_]*)?', 0) AS doc FROM loaded)
SELECT c.id, regexp_extract(c.id, '^[^_]*(_[^_]*)?', 0) AS doc FROM index_chunks c
WHERE regexp_extract(c.id, '^[^_]*(_[^_]*)?', 0) IN (SELECT doc FROM docs) AND c.id NOT IN (SELECT id FROM loaded)
"""

_TEXT_SQL = ", ".join(
    f"CASE WHEN json_valid(item) THEN json_extract_string(item, '$.{f}') END AS {f}" for f in TEXT_FIELDS
)
WINNING_RECORDS_SQL = f"""
{CHECKPOINT_UNITS_SQL.replace("records AS (", "parsed AS (", 1)},
fields AS (
  SELECT u.path, u.written_at, u.pos, u.kind, {_TEXT_SQL},
         CASE WHEN json_valid(u.item) AND json_type(json_extract(u.item, '$.embedding')) = 'ARRAY'
              THEN json_extract(u.item, '$.embedding')::FLOAT[] END AS embedding
  FROM units u WHERE u.ok AND u.path NOT IN (SELECT path FROM bad_files)),
conformed AS (
  SELECT * FROM fields WHERE id IS NOT NULL AND id <> '' AND (embedding IS NULL OR len(embedding) = {VECTOR_DIM})),
winners AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, path DESC, pos DESC) AS r FROM conformed)
  WHERE r = 1)
"""
_CHUNK_COLUMNS_SQL = ", ".join(TEXT_FIELDS + ("embedding",))

RELOAD_SQL = f"WITH {WINNING_RECORDS_SQL} SELECT {_CHUNK_COLUMNS_SQL} FROM winners"

UPSERT_CHUNKS_SQL = f"""
WITH {WINNING_RECORDS_SQL}
SELECT {_CHUNK_COLUMNS_SQL} FROM index_chunks WHERE id NOT IN (SELECT id FROM winners)
UNION ALL SELECT {_CHUNK_COLUMNS_SQL} FROM winners
"""

INDEX_DELTA_SQL = f"""
WITH {WINNING_RECORDS_SQL}
SELECT coalesce(w.id, c.id) AS id,
       CASE WHEN c.id IS NULL THEN 'new' WHEN w.id IS NULL THEN 'only_index'
            WHEN {" AND ".join(f"w.{f} IS NOT DISTINCT FROM c.{f}" for f in TEXT_FIELDS + ("embedding",))}
            THEN 'unchanged' ELSE 'changed' END AS status
FROM winners w FULL OUTER JOIN index_chunks c ON w.id = c.id
"""

_RECORD_COLUMNS_SQL = "path, pos::BIGINT AS pos, " + _CHUNK_COLUMNS_SQL

CONFORM_CHUNKS_SQL = f"WITH {WINNING_RECORDS_SQL} SELECT {_RECORD_COLUMNS_SQL} FROM conformed"
SCAN_CHUNKS_JSON_SQL = f"WITH {WINNING_RECORDS_SQL} SELECT {_RECORD_COLUMNS_SQL} FROM fields WHERE kind = 'json'"
SCAN_CHUNKS_JSONL_SQL = f"WITH {WINNING_RECORDS_SQL} SELECT {_RECORD_COLUMNS_SQL} FROM fields WHERE kind = 'jsonl'"

# A checkpoint written and read back holds exactly the rows written; a reset
# index is empty.
WRITE_CHUNKS_SQL = f"SELECT {_CHUNK_COLUMNS_SQL} FROM index_chunks"
RESET_INDEX_TABLE_SQL = f"SELECT {_CHUNK_COLUMNS_SQL} FROM index_chunks WHERE false"
