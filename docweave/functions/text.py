"""Column functions for cleaning text cells.

All but `strip_html` and `clean_text` are native Spark expressions and stay inside
whole-stage code generation. These two need a real HTML tokenizer and run the standard
library's parser in an Arrow UDF.
"""

from __future__ import annotations

import html.parser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.config import NULL_TOKENS
from docweave.functions.batches import map_values

# White space as Python's str.split and str.strip see it: the Unicode
# White_Space characters plus the separators U+001C to U+001F.
WS_SET = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = f"[{WS_SET}]"
NON_WS = f"[^{WS_SET}]"
# The same set through Java's Unicode White_Space class, which its regex engine
# matches much faster than the spelled-out class; valid in patterns that start
# with the (?U) flag.
WS_U = r"[\s\x1c-\x1f]"
NON_WS_U = r"[^\s\x1c-\x1f]"
WS_CHARS = "".join(
    chr(c) for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def normalize_whitespace(c) -> Column:
    """Collapse each run of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), f"(?U){WS_U}+", " "))


def null_invalid(c) -> Column:
    """Null for a missing value: null, a CSV null token, blank, or `nan` in any case.

    The pattern fails at the first other character, so a long text is not copied to be judged.
    """
    c = _col(c)
    invalid = c.isNull() | c.isin(*NULL_TOKENS) | c.rlike(rf"(?U)\A{WS_U}*+(?:[nN][aA][nN]{WS_U}*+)?\z")
    return F.when(~invalid, c)


def null_tokens(c) -> Column:
    """Null for an empty cell or a CSV null token, as a CSV reader would give."""
    c = _col(c)
    return F.when(~(c.isin("", *NULL_TOKENS)), c)


def normalize_key(c) -> Column:
    """Join key of a company name: trimmed of white space and upper-cased.

    Upper-casing uses full Unicode case mapping, so ß becomes SS. A null name
    gives a null key, which matches nothing in a join.
    """
    return F.upper(strip_ws(_col(c).cast("string")))


class _VisibleText(html.parser.HTMLParser):
    """Collects text nodes in document order, leaving out script and style."""

    hidden = ("script", "style")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in self.hidden:
            self.depth += 1

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        if tag in self.hidden and self.depth:
            self.depth -= 1

    def handle_data(self, data):
        if not self.depth:
            self.parts.append(data)


def html_to_text(value):
    """Visible text of one HTML string; the value itself when it has no markup
    or cannot be parsed."""
    if value is None or ("<" not in value and "&" not in value):
        return value
    try:
        parser = _VisibleText()
        parser.feed(value)
        parser.close()
        return "".join(parser.parts)
    except Exception:
        return value


@F.arrow_udf(T.StringType())
def _strip_html(values: pa.Array) -> pa.Array:
    return map_values(html_to_text, values, pa.string())


# Text nodes of an HTML column, joined with no separator; entities decoded,
# comments, scripts and styles left out. Declared non-deterministic only so
# that Catalyst never copies the call into a pushed-down filter, which would
# parse every page twice.
strip_html = _strip_html.asNondeterministic()


@F.arrow_udf(T.StringType())
def _clean_text(values: pa.Array) -> pa.Array:
    return map_values(lambda value: " ".join(html_to_text(value).split()), values, pa.string())


_clean_text = _clean_text.asNondeterministic()  # for the same reason


def clean_text(c) -> Column:
    """HTML to visible text, then white space collapsed as by `normalize_whitespace`."""
    return _clean_text(_col(c))
