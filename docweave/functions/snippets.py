"""Column functions for the shareholder lookup: stored search hits to mentions."""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.config import NOT_FOUND
from docweave.functions.text import WS, strip_ws

# A shareholder mention: the French keyword actionnaire(s) in any letter case,
# one space, an optional colon, hyphen or en dash, one optional white-space
# character, then the name as a run of ASCII letters, digits, comma, period,
# parentheses and space. Group 1 is the name.
MENTION_PATTERN = r"(?i)actionnaires? [:\-–]?" + WS + r"?([A-Za-z0-9,.() ]+)"


def snippets_of(value):
    """Snippets of a Python-literal list of hit dicts, in item order.

    An item without a snippet gives the empty string. The whole value gives
    None when it is unreadable, not a list, or holds an item that is not a dict
    or whose snippet is not a string.
    """
    if value is None:
        return None
    try:
        hits = ast.literal_eval(value)
    except Exception:
        return None
    if not isinstance(hits, list):
        return None
    out = []
    for hit in hits:
        if not isinstance(hit, dict):
            return None
        snippet = hit.get("snippet", "")
        if not isinstance(snippet, str):
            return None
        out.append(snippet)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def parse_snippets(values: pd.Series) -> pd.Series:
    """Snippets of each row's stored hits; null when the row cannot be read."""
    return values.map(snippets_of, na_action="ignore")


def extract_mentions(snippet, pattern: str = MENTION_PATTERN) -> Column:
    """Every name captured after the keyword in one snippet, left to right,
    each stripped of white space (and possibly empty)."""
    found = F.regexp_extract_all(snippet, F.lit(pattern), 1)
    return F.transform(found, lambda m: strip_ws(m))


def row_mentions(snippets, pattern: str = MENTION_PATTERN) -> Column:
    """Distinct mentions across a row's snippets, sorted by code point.

    Null when the snippets are null.
    """
    per_snippet = F.transform(snippets, lambda s: extract_mentions(s, pattern))
    return F.array_sort(F.array_distinct(F.flatten(per_snippet)))


def holders_string(mentions, default: str = NOT_FOUND) -> Column:
    """Mentions joined by a semicolon and a space; the default when there are none."""
    return F.when(F.size(mentions) > 0, F.array_join(mentions, "; ")).otherwise(F.lit(default))
