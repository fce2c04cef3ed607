"""Keeping an index in line with a folder whose files come, change and go.

A sync compares the files' bytes with what the sync before has noted, chunks
only files that are new or changed, and writes the next state of the index as a
plain Parquet table in a folder of its own. The state before stays readable
until readers are switched over, and a failed sync leaves it as it was.

Each file keeps a number for as long as its bytes stay the same. A document's
number is made of its file's number and its position there, so chunk ids never
depend on what happens to other files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.config import TEXT_FIELDS
from docweave.functions.tokens import BpeTokenizer
from docweave.operators.numbering import number_rows
from docweave.plans.corpus import DOCUMENT_COLUMNS, csv_documents, folder_lookup, further_documents, text_documents
from docweave.plans.ingest import chunk_documents_bpe, spread
from docweave.session import stored
from docweave.sources.files import extension, is_lookup_file
from docweave.sources.readers import Reader, by_extension, read_further_files

FILE_SHIFT = 1 << 32  # document numbers: file number above, position in the file below
_FILES = "path string, digest string, lookup long, number long, run int"


@dataclass(frozen=True)
class SyncedFolder:
    """The result of a sync: the folders of the index and of the notes on its files."""

    index: str
    files: str

    def read(self, spark: SparkSession) -> DataFrame:
        """The index: the text fields of a chunk, the path of its file, and the run that wrote it."""
        return spark.read.parquet(self.index)


def file_changes(files: DataFrame, known: DataFrame) -> DataFrame:
    """(path, change, digest, lookup, number, run) of every file that is or was in the folder.

    `change` is added, changed, removed, same, or enriched: a CSV file whose
    bytes are the same, but not the folder's lookup that its rows are joined
    with. `number` and `run` are those noted before. Only digests are compared,
    never times.
    """
    now = stored(files.select("path", F.sha2("content", 256).alias("digest")), "file-digests")
    # One number that changes with any lookup file.
    lookup = now.where(is_lookup_file(F.col("path"))).agg(F.bit_xor(F.xxhash64("path", "digest"))).first()[0] or 0
    uses = F.when((extension(F.col("path")) == ".csv") & ~is_lookup_file(F.col("path")), F.lit(lookup)).otherwise(F.lit(0)).cast("long")
    before = known.where("path IS NOT NULL").select(
        "path", F.col("digest").alias("_digest"), F.col("lookup").alias("_lookup"), "number", "run")
    change = (
        F.when(F.col("_digest").isNull(), "added").when(F.col("digest").isNull(), "removed")
        .when(F.col("digest") != F.col("_digest"), "changed").when(F.col("lookup") != F.col("_lookup"), "enriched").otherwise("same")
    )
    return now.withColumn("lookup", uses).join(before, "path", "full_outer").select("path", change.alias("change"), "digest", "lookup", "number", "run")


def _documents(files: DataFrame, chosen: DataFrame, readers: dict[str, Reader]) -> DataFrame:
    """Documents of the chosen files, enriched from the lookup files of the whole folder."""
    some = files.join(chosen.select("path"), "path", "left_semi")
    docs = csv_documents(some, folder_lookup(files)).select(*DOCUMENT_COLUMNS).unionByName(text_documents(some).select(*DOCUMENT_COLUMNS))
    if readers:
        docs = docs.unionByName(further_documents(read_further_files(spread(some), readers)), allowMissingColumns=True)
    return docs


def sync_folder(files: DataFrame, target: str, previous: SyncedFolder | None = None,
                readers: dict[str, Reader] | None = None, tokenizer: BpeTokenizer | None = None,
                **chunking) -> tuple[SyncedFolder, DataFrame]:
    """Bring the index in line with a folder (path and content of every file).

    Writes the index and the notes on its files under the new folder `target`
    and returns them, with the list of file changes. Where no file has changed,
    nothing is written and the previous result is returned. Switch readers over
    with `publish` afterwards.
    """
    spark = files.sparkSession
    readers = by_extension(readers)
    known = spark.read.schema(_FILES).parquet(previous.files) if previous else spark.createDataFrame([], _FILES)
    changes = stored(file_changes(files, known), "file-changes")
    if previous and changes.where("change != 'same'").isEmpty():
        return previous, changes

    # The row without a path keeps the highest number and the last run, whatever files go.
    last = known.where("path IS NULL").first()
    run, highest = (last["run"] + 1, last["number"]) if last else (1, -1)
    fresh = number_rows(changes.where("change IN ('added', 'changed')").select("path", "digest", "lookup"), ("path",), "number")
    fresh = fresh.withColumn("number", F.col("number") + highest + 1)
    redone = stored(fresh.unionByName(changes.where("change = 'enriched'").select("path", "digest", "lookup", "number")), "redone-files")

    docs = _documents(files, redone, readers).join(redone.select("path", "number"), "path").withColumn(
        "doc_ordinal", F.col("number") * FILE_SHIFT + F.col("row_num"))
    chunks = chunk_documents_bpe(docs, tokenizer or BpeTokenizer.resolve(), **chunking).select(*TEXT_FIELDS, "path", F.lit(run).alias("run"))
    if previous:
        outdated = changes.where("change NOT IN ('same', 'added')").select("path")
        chunks = previous.read(spark).join(outdated, "path", "left_anti").select(*chunks.columns).unionByName(chunks)

    result = SyncedFolder(f"{target.rstrip('/')}/index", f"{target.rstrip('/')}/files")
    chunks.write.parquet(result.index)
    kept = changes.where("change = 'same'").select("path", "digest", "lookup", "number", "run")
    notes = kept.unionByName(redone.withColumn("run", F.lit(run)))
    top = redone.agg(F.greatest(F.max("number"), F.lit(highest)).alias("number")).select(
        *[F.lit(None).cast(kind).alias(name) for name, kind in (("path", "string"), ("digest", "string"), ("lookup", "long"))],
        F.coalesce("number", F.lit(highest)).alias("number"), F.lit(run).alias("run"))
    notes.unionByName(top).write.parquet(result.files)
    return result, changes


def publish(spark: SparkSession, table: str, synced: SyncedFolder) -> None:
    """Let the catalog table `table` show this index; until then its readers see the one before."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{synced.index}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=synced.index, source="parquet")
