"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of equal source, language and topic. The token
weights of the cells are scaled to the wanted shares of each source, then of
each language, then of each topic, again and again until all three hold. The
ratio of fitted to present tokens says how much of a cell to take. A common
factor turns the ratios into probabilities: the largest that keeps all of them
at 1 or less, or the one that makes the expected tokens meet a budget. Each
document is then kept or left by comparing a hash of its id with its cell's
probability.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from docweave.llm.stored import store

MARGINS = ("source", "lang", "topic")
# Topics by phrases that a text mentions anywhere, the first match wins; texts without a match are general.
TOPIC_PHRASES = {
    "legal": ("icense", "opyright", "ll rights reserved"),
    "technical": ("http", "token = ", "import ", "return "),
    "contact": ("@", "+1 ("),
}
FLATTENING = 0.95
SWEEPS = 25
TOLERANCE = 1e-3


def topic_of(text: Column, phrases: Mapping[str, tuple[str, ...]] = TOPIC_PHRASES) -> Column:
    """The first topic with a phrase that occurs in the text, else `general`."""
    found = F.lit("general")
    for topic, wanted in reversed(phrases.items()):
        mentions = [text.contains(phrase) for phrase in wanted]
        found = F.when(reduce(or_, mentions), F.lit(topic)).otherwise(found)
    return found


def flattened_shares(cells: DataFrame, margin: str, power: float = FLATTENING) -> DataFrame:
    """(value, share): shares proportional to the present tokens to a power below 1, so small groups gain."""
    tokens = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    total = tokens.agg(F.sum("size")).first()[0]
    return tokens.select("value", F.coalesce(F.try_divide("size", F.lit(total)), F.lit(0.0)).alias("share"))


def rake(cells: DataFrame, shares: Mapping[str, DataFrame]) -> DataFrame:
    """Add `weight` to cells of tokens, so that its sums follow the shares of every margin.

    `shares` has (value, share) for each margin column. A value without a share
    is left out of the mix (weight 0). The weights sum to 1. Shares that cannot
    all hold, such as those of two margins that split the same documents, give
    a compromise, and a warning names the share that is missed most.
    """
    fitted = store(cells.withColumn("weight", F.col("tokens").cast("double")), "raking")
    for _ in range(SWEEPS):
        worst = F.lit(0.0)
        for margin, wanted in shares.items():
            present = fitted.groupBy(F.col(margin).alias("value")).agg(F.sum("weight").alias("present"))
            factor = present.join(wanted, "value", "left").select(
                F.col("value").alias(margin),
                F.when(F.col("present") > 0, F.coalesce("share", F.lit(0.0)) / F.col("present")).otherwise(0.0).alias("factor"))
            before = F.col("change") if "change" in fitted.columns else worst
            fitted = fitted.join(factor, margin).withColumn("weight", F.col("weight") * F.col("factor")).withColumn(
                "change", F.greatest(before, F.when(F.col("weight") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0))).drop("factor")
        fitted = store(fitted, "raking")
        change = fitted.agg(F.max("change")).first()[0]
        fitted = fitted.drop("change")
        if change is None or change < TOLERANCE:
            return fitted
    missed = [_most_missed(fitted, margin, wanted) for margin, wanted in shares.items()]
    worst = max(filter(None, missed), key=lambda row: abs(row["present"] - row["share"]))
    if abs(worst["present"] - worst["share"]) >= TOLERANCE:
        warnings.warn(f"the wanted shares cannot all hold: {worst['margin']} {worst['value']} "
                      f"gets {worst['present']:.1%} instead of {worst['share']:.1%}", stacklevel=2)
    return fitted


def _most_missed(fitted: DataFrame, margin: str, wanted: DataFrame) -> Row | None:
    """The value of a margin whose present share is farthest from the wanted one."""
    present = fitted.groupBy(F.col(margin).alias("value")).agg(F.sum("weight").alias("present"))
    both = present.join(wanted, "value", "full_outer").select(
        F.lit(margin).alias("margin"), "value", F.coalesce("present", F.lit(0.0)).alias("present"), F.coalesce("share", F.lit(0.0)).alias("share"))
    return both.orderBy(F.desc(F.abs(F.col("present") - F.col("share"))), "value").first()


def _probabilities(cells: DataFrame, budget: float | None) -> DataFrame:
    """Add `probability`: least(1, factor * weight / tokens)."""
    ratio = cells.where("tokens > 0").withColumn("ratio", F.col("weight") / F.col("tokens"))
    if budget is None:
        factor = ratio.agg(F.try_divide(F.lit(1.0), F.max("ratio"))).first()[0]
    else:
        levels = ratio.groupBy("ratio").agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight"))
        above = Window.orderBy(F.desc("ratio")).rowsBetween(Window.unboundedPreceding, -1)
        tokens, weight = levels.agg(F.sum("tokens"), F.sum("weight")).first()
        # Groups of higher ratio taken whole leave the rest of the budget, which fixes the factor for the others.
        cuts = levels.select(
            "ratio", F.try_divide(F.lit(float(tokens or 0) * budget) - F.coalesce(F.sum("tokens").over(above), F.lit(0)),
                                  F.lit(weight) - F.coalesce(F.sum("weight").over(above), F.lit(0.0))).alias("factor"))
        factor = cuts.where("ratio > 0 AND ratio * factor <= 1").agg(F.max_by("factor", "ratio")).first()[0]
    share = F.least(F.lit(1.0), F.coalesce(F.lit(factor).cast("double") * F.col("weight") / F.col("tokens"), F.lit(1.0)))
    return cells.withColumn("probability", F.when(F.col("tokens") > 0, share).otherwise(1.0))


def _cell(docs: DataFrame) -> list[Column]:
    """Source, language and topic of a document as columns _source, _lang and _topic."""
    named = [F.coalesce(F.col(name).cast("string"), F.lit("(none)")).alias(f"_{name}") for name in ("source", "lang")]
    return [*named, topic_of(F.coalesce("text", F.lit(""))).alias("_topic")]


def mixing_plan(docs: DataFrame, shares: Mapping[str, DataFrame] | None = None, budget: float | None = None) -> DataFrame:
    """`docs` with _source, _lang, _topic, _tokens, _probability and _kept added.

    `docs` has doc_id, text, source and lang. Tokens are estimated as a quarter
    of the UTF-8 bytes, rounded up. `shares` gives the wanted shares per margin
    as (value, share); by default present shares are flattened a little.

    Without a `budget` the kept tokens follow the shares, and as many are kept
    as that allows. With one, the share of all tokens to keep, groups too small
    for their share are kept whole, since documents are never repeated. A
    missing source or language is a group of its own, `(none)`. Null and empty
    texts have no tokens, and stay. An empty table stays empty. Columns of
    `docs` that are named like an added one are replaced.
    """
    docs = docs.drop("_source", "_lang", "_topic", "_tokens", "_probability", "_kept")
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)
    cells = store(docs.select(*_cell(docs), tokens.alias("tokens")).groupBy("_source", "_lang", "_topic").agg(
        F.sum("tokens").alias("tokens")).toDF(*MARGINS, "tokens"), "cells")
    wanted = shares or {margin: store(flattened_shares(cells, margin), "shares") for margin in MARGINS}
    chosen = store(_probabilities(rake(cells, wanted), budget), "probabilities").select(
        *(F.col(margin).alias(f"_{margin}") for margin in MARGINS), F.col("probability").alias("_probability"))
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    return docs.select("*", *_cell(docs), tokens.alias("_tokens")).join(
        chosen, ["_source", "_lang", "_topic"]).withColumn("_kept", draw < F.col("_probability"))


def mix(docs: DataFrame, shares: Mapping[str, DataFrame] | None = None, budget: float | None = None) -> DataFrame:
    """The documents that the mixing plan keeps, with the columns they had."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))
    return mixing_plan(rows, shares, budget).where("_kept").select("row.*")
