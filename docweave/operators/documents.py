"""Search-result rows to documents: validity, content assembly, metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.config import CONTENT_FIELDS, METADATA_FIELDS, NULL_TOKENS
from docweave.functions.text import WS, clean_text, null_invalid, strip_ws


def _field(df: DataFrame, name: str):
    """A column of the frame, or a null string when the frame lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def null_invalid_fields(df: DataFrame, fields) -> DataFrame:
    """Replace invalid cells of the given text columns by null."""
    return df.withColumns({f: null_invalid(_field(df, f)) for f in fields})


def assembled_content(df: DataFrame, fields=CONTENT_FIELDS):
    """Column expression of a row's document text.

    Each valid field is cleaned (HTML to text, white space collapsed); the
    cleaned fields are joined with a newline, invalid fields skipped, and the
    result stripped. A valid field that cleans to nothing keeps its place.
    """
    parts = [clean_text(null_invalid(_field(df, f))) for f in fields]
    return strip_ws(F.concat_ws("\n", *parts))


def assemble_content(df: DataFrame, fields=CONTENT_FIELDS, out: str = "content") -> DataFrame:
    return df.withColumn(out, assembled_content(df, fields))


def drop_empty_documents(df: DataFrame, content: str = "content") -> DataFrame:
    """Keep rows whose content has at least one character."""
    return df.filter(F.length(F.col(content)) > 0)


def project_metadata(df: DataFrame, fields=METADATA_FIELDS, keep=()) -> DataFrame:
    """The metadata fields, unchanged when valid and null otherwise, after the
    columns in `keep`."""
    return df.select(*keep, *[null_invalid(_field(df, f)).alias(f) for f in fields])


def serp_documents(rows: DataFrame, keys=("file_path", "row_num"), extra=("name",)) -> DataFrame:
    """Documents of search-result rows: keys, content, metadata, and `extra`
    columns, for rows whose content is non-empty. Repeated rows are kept."""
    docs = rows.select(
        *keys,
        *[_field(rows, c).alias(c) for c in extra],
        assembled_content(rows).alias("content"),
        *[null_invalid(_field(rows, f)).alias(f) for f in METADATA_FIELDS],
    )
    return drop_empty_documents(docs)


# ----------------------------------------------------------------------------
# The same rules written in DuckDB SQL over the search-result rows, used as
# independent references in tests. The HTML rule here is a regular-expression
# strip plus the entities that occur in the exports; it agrees with the parser
# on those exports, not on arbitrary HTML.

WS_SQL = WS
_HTML_TAGS_SQL = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>"


def valid_sql(col: str) -> str:
    """SQL for a cell that is null when invalid and unchanged otherwise."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in ("",) + NULL_TOKENS)
    stripped = f"regexp_replace({col}, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')"
    return f"CASE WHEN {col} IS NULL OR {col} IN ({tokens}) OR lower({stripped}) IN ('', 'nan') THEN NULL ELSE {col} END"


def strip_html_sql(col: str) -> str:
    text = f"regexp_replace({col}, '{_HTML_TAGS_SQL}', '', 'g')"
    for entity, char in (("&copy;", "'©'"), ("&middot;", "'·'"), ("&quot;", "'\"'"), ("&nbsp;", "chr(160)")):
        text = f"replace({text}, '{entity}', {char})"
    return f"regexp_replace({text}, '&amp;?', '&', 'g')"


def normalize_whitespace_sql(col: str) -> str:
    return f"trim(regexp_replace({col}, '{WS_SQL}+', ' ', 'g'), ' ')"


def assembled_content_sql(fields=CONTENT_FIELDS) -> str:
    parts = [f"CASE WHEN {valid_sql(f)} IS NOT NULL THEN {normalize_whitespace_sql(strip_html_sql(f))} END"
             for f in fields]
    return f"regexp_replace(concat_ws(chr(10), {', '.join(parts)}), '^{WS_SQL}+|{WS_SQL}+$', '', 'g')"


SERP_TEXT_COLUMNS = ("name", "search_result_title", "search_result_link", "search_result_snippet",
                     "page_description", "page_content", "page_language")
NULL_INVALID_SQL = (
    "SELECT file_path, row_num, " + ", ".join(f"{valid_sql(c)} AS {c}" for c in SERP_TEXT_COLUMNS)
    + " FROM serp_rows"
)
PROJECT_METADATA_SQL = (
    "SELECT file_path, row_num, " + ", ".join(f"{valid_sql(c)} AS {c}" for c in METADATA_FIELDS)
    + " FROM serp_rows"
)
STRIP_HTML_SQL = f"SELECT file_path, row_num, {strip_html_sql('page_content')} AS text FROM serp_rows"
NORMALIZE_WHITESPACE_SQL = (
    f"SELECT file_path, row_num, {normalize_whitespace_sql('search_result_snippet')} AS text FROM serp_rows"
)
ASSEMBLE_CONTENT_SQL = f"SELECT file_path, row_num, {assembled_content_sql()} AS content FROM serp_rows"
DROP_EMPTY_DOCUMENTS_SQL = f"SELECT * FROM ({ASSEMBLE_CONTENT_SQL}) WHERE length(content) > 0"
