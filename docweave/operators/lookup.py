"""The shareholder lookup: built from stored search hits, joined to documents.

The lookup holds one row per company key, so it grows with the number of
companies, not with the documents. The enrichment join is written unhinted:
adaptive execution sees the lookup's real size after its aggregation and
broadcasts it when it is under spark.sql.autoBroadcastJoinThreshold, and keeps
a sort-merge join (splitting skewed company partitions) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.config import NOT_FOUND, NULL_TOKENS
from docweave.functions.snippets import MENTION_PATTERN, holders_string, parse_snippets, row_mentions
from docweave.functions.text import normalize_key


def lookup_rows(
    holders: DataFrame,
    name: str = "name",
    results: str = "results",
    pattern: str = MENTION_PATTERN,
    default: str = NOT_FOUND,
    keep=("file_path", "row_num"),
) -> DataFrame:
    """Per lookup row: its key, its sorted distinct mentions (null when the
    hits cannot be read) and its shareholder string."""
    parsed = holders.select(
        *keep,
        F.col(name).alias("name"),
        normalize_key(F.col(name)).alias("key"),
        parse_snippets(F.col(results)).alias("snippets"),
    )
    with_mentions = parsed.withColumn("mentions", row_mentions(F.col("snippets"), pattern))
    return with_mentions.withColumn("actionnaires", holders_string(F.col("mentions"), default))


def build_lookup(rows: DataFrame, order=("file_path", "row_num"), with_mentions: bool = False) -> DataFrame:
    """One row per non-null key: the value of the key's last row in `order`.

    `max_by` aggregates partially before the shuffle, so a company with very
    many lookup rows costs one partial result per task, not one hot task.
    """
    rank = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by("actionnaires", rank).alias("actionnaires")]
    if with_mentions:
        aggs.append(F.max_by("mentions", rank).alias("mentions"))
    return rows.filter(F.col("key").isNotNull()).groupBy("key").agg(*aggs)


def document_key(name_col) -> "F.Column":
    """Lookup key of a document's company name; null for a null token."""
    return F.when(~name_col.isin(*NULL_TOKENS), normalize_key(name_col))


def enrich_lookup(docs: DataFrame, lookup: DataFrame | None, name: str = "name",
                  out: str = "actionnaires", default: str = NOT_FOUND) -> DataFrame:
    """Attach the lookup value of each document's company, or the default.

    A left join on the normalised key; the lookup is unique on its key, so rows
    are neither added nor removed.
    """
    if lookup is None:
        return docs.withColumn(out, F.lit(default))
    keyed = docs.withColumn("_key", document_key(F.col(name)))
    right = lookup.select(F.col("key").alias("_key"), F.col("actionnaires").alias("_value"))
    joined = keyed.join(right, "_key", "left")
    return joined.withColumn(out, F.coalesce(F.col("_value"), F.lit(default))).drop("_key", "_value")


def lookup_conflicts(rows: DataFrame, order=("file_path", "row_num")) -> DataFrame:
    """Keys whose lookup rows disagree: row count, distinct values, the winning
    value and the distinct name spellings.

    Distinct values and spellings are counted by aggregating (key, value) and
    (key, name) first, so no group gathers raw rows.
    """
    keyed = rows.filter(F.col("key").isNotNull())
    per_key = build_lookup(keyed, order).join(
        keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")), "key"
    )
    values = keyed.groupBy("key", "actionnaires").agg(F.lit(1).alias("_one")).groupBy("key").agg(
        F.count(F.lit(1)).alias("values")
    )
    names = keyed.filter(F.col("name").isNotNull()).groupBy("key", "name").agg(F.lit(1).alias("_one")) \
        .groupBy("key").agg(F.array_sort(F.collect_list("name")).alias("names"))
    out = per_key.join(values.filter(F.col("values") >= 2), "key").join(names, "key", "left")
    return out.select(
        "key", F.col("rows").cast("long"), F.col("values").cast("long"),
        F.col("actionnaires").alias("winner"),
        F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("names"),
    )


def mentions_by_holder(lookup_with_mentions: DataFrame) -> DataFrame:
    """For each non-empty mention of a winning lookup row, the number of keys
    listing it."""
    holders = lookup_with_mentions.select("key", F.explode("mentions").alias("holder"))
    return holders.filter(F.length("holder") > 0).groupBy("holder").agg(
        F.count(F.lit(1)).cast("long").alias("companies")
    )
