from pyspark.sql import functions as F

from docweave.config import NOT_FOUND
from docweave.functions.snippets import extract_mentions, snippets_of
from docweave.operators.lookup import build_lookup, enrich_lookup, lookup_conflicts, lookup_rows, mentions_by_holder


def test_extract_mentions_cases(spark):
    cases = [
        ("actionnaire : Alpha", ["Alpha"]),
        ("Actionnaires : Alpha SA, Beta (40%)", ["Alpha SA, Beta (40"]),
        ("actionnaires: Alpha", []),
        ("actionnaire Société Générale", ["Soci"]),
        ("actionnaire - Jean-Luc", ["Jean"]),
        ("actionnaire : État", [""]),
        ("actionnaire majoritaire de X", ["majoritaire de X"]),
        ("ACTIONNAIRE – Gamma Corp. et actionnaire Delta", ["Gamma Corp. et actionnaire Delta"]),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r.m for r in df.select(extract_mentions(F.col("s")).alias("m")).collect()]
    assert got == [m for _, m in cases]


def test_snippets_of():
    assert snippets_of("[{'snippet': 'a'}, {'title': 't'}]") == ["a", ""]
    assert snippets_of("[{'snippet': 'a'}, {'snippet': None}]") is None
    assert snippets_of("[{'snippet': 'a'}, 3]") is None
    assert snippets_of("[]") == []
    assert snippets_of("not a list") is None
    assert snippets_of("[{'snippet': true}]") is None
    assert snippets_of("{'snippet': 'a'}") is None


def _holders(spark, rows):
    return spark.createDataFrame(
        [(f"f{i // 10}", i % 10, n, r) for i, (n, r) in enumerate(rows)],
        "file_path string, row_num long, name string, results string",
    )


def test_collect_mentions_rows(spark):
    rows = [
        ("a", "[{'snippet': 'actionnaire B'}, {'snippet': 'actionnaire A'}, {'snippet': 'actionnaire B'}]"),
        ("b", "[{'snippet': 'actionnaire A', 'rank': None}, {'title': 't'}]"),
        ("c", "[{'snippet': 'actionnaire A'}, {'snippet': None}]"),
        ("d", "[{'snippet': 'actionnaire : État'}]"),
        ("e", "[]"), ("f", None), ("g", "not a list"),
    ]
    got = [r.actionnaires for r in lookup_rows(_holders(spark, rows)).orderBy("row_num").collect()]
    assert got == ["A; B", "A", NOT_FOUND, "", NOT_FOUND, NOT_FOUND, NOT_FOUND]


def test_last_row_wins_and_enrichment(spark):
    hit = "[{'snippet': 'actionnaire %s'}]"
    rows = [(" acme ", hit % "A"), ("ACME", hit % "B"), ("beta", hit % "C"), ("BETA ", "[]"), (None, hit % "Z")]
    lookup = build_lookup(lookup_rows(_holders(spark, rows)))
    assert {r.key: r.actionnaires for r in lookup.collect()} == {"ACME": "B", "BETA": NOT_FOUND}
    docs = spark.createDataFrame([("Acme",), ("other",), (None,), ("NA",), ("acme",)], "name string")
    got = [r.actionnaires for r in enrich_lookup(docs, lookup).collect()]
    assert sorted(got) == sorted(["B", NOT_FOUND, NOT_FOUND, NOT_FOUND, "B"])
    assert {r.actionnaires for r in enrich_lookup(docs, None).collect()} == {NOT_FOUND}


def test_conflicts_and_holders(spark):
    hit = "[{'snippet': 'actionnaire %s'}]"
    rows = [("acme", hit % "A"), ("Acme ", hit % "B"), ("beta", hit % "A"), ("beta", hit % "A")]
    lr = lookup_rows(_holders(spark, rows))
    conflicts = lookup_conflicts(lr).collect()
    assert len(conflicts) == 1
    c = conflicts[0]
    assert (c.key, c.rows, c.values, c.winner, c.names) == ("ACME", 2, 2, "B", ["Acme ", "acme"])
    holders = {r.holder: r.companies for r in mentions_by_holder(build_lookup(lr, with_mentions=True)).collect()}
    assert holders == {"A": 1, "B": 1}
