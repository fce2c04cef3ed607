from pyspark.sql import functions as F

from docweave.functions.text import WS_CHARS, html_to_text, normalize_key, normalize_whitespace, null_invalid
from docweave.operators.documents import assembled_content, project_metadata


def test_html_to_text_cases():
    assert html_to_text("<p>a</p><p>b</p>") == "ab"
    assert html_to_text("x &amp; y&nbsp;z") == "x & y\xa0z"
    assert html_to_text('<script>t="</p>"</script><!-- c -->ok') == "ok"
    assert html_to_text("<style>p{}</style><title>T</title><nav>n</nav>") == "Tn"
    assert html_to_text("a &amp b") == "a & b"
    assert html_to_text("plain text") == "plain text"
    assert html_to_text(None) is None


def test_whitespace_set_matches_python():
    expected = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert set(WS_CHARS) == expected


def test_whitespace_and_validity(spark):
    rows = [(" a\t\n b ",), ("x 　y\x1c",), (" NAN ",), ("   ",), ("N/A",), ("ok ",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    out = df.select(normalize_whitespace("v").alias("w"), null_invalid("v").alias("n")).collect()
    assert [r.w for r in out] == ["a b", "x y", "NAN", "", "N/A", "ok", None]
    assert [r.n for r in out] == [" a\t\n b ", "x 　y\x1c", None, None, None, "ok ", None]


def test_normalize_key(spark):
    df = spark.createDataFrame([(" acme ",), ("Straße",), (None,), ("a  b",)], "name string")
    keys = [r.k for r in df.select(normalize_key("name").alias("k")).collect()]
    assert keys == ["ACME", "STRASSE", None, "A  B"]


def test_assembled_content_cases(spark):
    rows = [
        ("a", "b", "c"), ("a", None, "c"), ("a", "<br>", "c"), (" NAN ", "   ", "c"),
        ("<p>a</p><p>b</p>", None, None), ("x &amp; y&nbsp;z", None, None),
        ('<script>t="</p>"</script><!-- c -->ok', None, None), (" a\t\n b ", None, None), ("<br>", None, None),
    ]
    df = spark.createDataFrame(rows, "search_result_snippet string, page_description string, page_content string")
    got = [r.c for r in df.select(assembled_content(df).alias("c")).collect()]
    assert got == ["a\nb\nc", "a\nc", "a\n\nc", "c", "ab", "x & y z", "ok", "a b", ""]


def test_metadata_kept_unchanged(spark):
    df = spark.createDataFrame([(" <b>T</b> ", "  ", "fr")], "search_result_title string, search_result_link string, page_language string")
    row = project_metadata(df).first()
    assert row.search_result_title == " <b>T</b> "
    assert row.search_result_link is None
    assert row.page_language == "fr"


def test_missing_content_column_is_null(spark):
    df = spark.createDataFrame([("a",)], "search_result_snippet string")
    assert df.select(assembled_content(df).alias("c")).first().c == "a"
    assert df.select(F.lit(1)).count() == 1


def test_unicode_class_form_matches_spelled_out_class(spark):
    from docweave.functions.text import NON_WS, NON_WS_U, WS, WS_U

    chars = [chr(c) for c in range(0x3100) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = df.select(
        "c",
        F.col("c").rlike(f"^{WS}$").alias("a"), F.col("c").rlike(f"(?U)^{WS_U}$").alias("b"),
        F.col("c").rlike(f"^{NON_WS}$").alias("x"), F.col("c").rlike(f"(?U)^{NON_WS_U}$").alias("y"),
    ).collect()
    assert all(r.a == r.b and r.x == r.y and r.a == r.c.isspace() for r in got)
