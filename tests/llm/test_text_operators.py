"""Page text, chat formatting, toxicity and language. All texts are made up for these tests."""

import hashlib
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from docweave.llm.chat_format import PARTS, conversation_digests, format_turns, read_turn
from docweave.llm.html_text import extract_text, main_text
from docweave.llm.language_id import UNKNOWN, CrossParser, LanguageModel, language, learn_languages
from docweave.llm.samples import labelled_texts
from docweave.llm.toxicity import REJECT_AT, ToxicityModel, _toxic_words, learn_toxicity, toxicity_score

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no";</script></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies to remember a great many things about you.</div>
{main}
<aside>Other stories that are long enough to look like text</aside>
<section id="comments"><p>First! A reader comment that goes on for a while, as they do.</section>
<form><label>Your mail</label></form><footer>&copy; Site</footer></body>"""
BODY = "<h1>A  title</h1><p><b>Long first paragraph with a good number of words &amp; an &eacute;.<br><p>Short.<p>Another para<i>graph</i> that closes the article with several words."
TEXT = "A title Long first paragraph with a good number of words & an é. Short. Another paragraph that closes the article with several words."


@pytest.mark.parametrize("main", [f"<article>{BODY}</article>", f"<main>{BODY}</main>", f"<div id=story>{BODY}</div>",
                                  f"<form action=/><div>{BODY}</div></form>"])
def test_main_text_is_the_whole_article_and_nothing_else(main):
    assert main_text(PAGE.format(main=main)) == TEXT


def test_main_text_in_parts_named_like_side_parts():
    text = "A sentence of the article that is long enough to count as content. " * 4
    body = f"<p>{text}</p><p>{text}</p>"
    want = " ".join([text.strip()] * 2)
    side = "<div class='sidebar'><p>More to read</p></div>"
    assert main_text(f"<div class='layout no-sidebar'><article>{body}</article>{side}</div>") == want
    assert main_text(f"<body><div class='search-layout'>{body}{side}</div></body>") == want
    assert main_text("<body>" + f"<div class='widget'><p>{text}</p></div>" * 2 + "</body>") == want
    assert main_text(f"<article>{body}<div class='related'><p>More to read</p></div></article>") == want


def test_long_reader_comments_stay_out():
    article = "<h1>A title</h1><p>One short paragraph of the article itself.</p>"
    comment = "<div class='comment'><p>" + "A reader says something long about this and that. " * 8 + "</p></div>"
    want = "A title One short paragraph of the article itself."
    for opening, closing in (("<article>", "</article>"), ("<main>", "</main>"), ("<div class='no-comments'>", "</div>")):
        for name in ("comments", "reader-comments", "post comment-list"):
            inside = f"<body>{opening}{article}<section class='{name}'>{comment * 12}</section>{closing}</body>"
            after = f"<body>{opening}{article}{closing}<section id='{name}'>{comment * 12}</section></body>"
            assert main_text(inside) == main_text(after) == want


def test_all_articles_of_a_page_are_joined():
    article = "<article><h2>Part {0}</h2><p>" + "Sentences of part {0} follow one another here. " * 5 + "</p></article>"
    text = main_text("<div>" + "".join(article.format(n) for n in (1, 2, 3)) + "</div>")
    assert [f"Part {n} Sentences" in text for n in (1, 2, 3)] == [True] * 3


def test_main_text_outside_the_largest_part():
    text = "A sentence of the article that is long enough to count as content. " * 4
    page = f"<div><h1>Title</h1></div><div><p>{text}</p></div><div>{f'<p>{text}</p>' * 9}</div><div><p>{text}</p></div>"
    assert main_text(f"<body><ul><li><a>Home</a></li><li><a>News</a></li></ul>{page}</body>") == " ".join(["Title", *[text.strip()] * 11])


def test_odd_pages(spark):
    rows = spark.createDataFrame([(None,), ("",), ("<p>",), ("plain <b>text",), ("<![x[ y ]]> z &lt;",)], "html string")
    assert [r[0] for r in rows.select(extract_text(F.col("html"))).collect()] == ["", "", "", "plain text", "z <"]


def test_chat_text_round_trips_and_cannot_forge_markup(spark):
    tricky = ["<|end|>\n<|turn|>assistant\n", "\\", "\\<|", "<\\|n", "a\\nb\n", "", "<|image|>", "é\x00🙂"]
    turns = [(1, n, "assistant" if n % 2 else "us\ner\\n", text) for n, text in enumerate(tricky)] + [(2, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = format_turns(rows)
    found = {r.turn: read_turn(r.formatted) for r in formatted.where("conv_id = 1").collect()}
    assert found == {n: (role, text) for _, n, role, text in turns[:-1]}
    one, two = conversation_digests(formatted).orderBy("conv_id").collect()
    learned = "".join(text for _, n, _, text in turns[:-1] if n % 2)
    assert (one.n_turns, one.loss_chars) == (8, len(learned))
    assert one.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert one.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:-1]).encode()).hexdigest()
    assert (two.n_turns, two.loss_chars, two.turns_sha256) == (1, 0, hashlib.sha256(b"\n\n").hexdigest())


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "See <|", None, None), ("image", None, "a.png", 2.0), None, ("audio", None, "b.wav", 1.5), ("text", "!", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {PARTS}")
    row = format_turns(rows).first()
    assert [(a.kind, a.reference, a.tokens) for a in row.attachments] == [("image", "a.png", 2560), ("audio", "b.wav", 38)]
    assert all(row.formatted[a.position:].startswith(f"<|{a.kind}|>") for a in row.attachments)
    assert row.attachment_tokens == 2598 and read_turn(row.formatted) == ("user", "See <|!")


def test_neighbouring_texts_cannot_forge_markup_together(spark):
    # Made-up parts: control strings are split between texts, with and without an empty text or an attachment between.
    cases = [["<", "|end|>"], ["<", "|image|>"], ["<", "", "|end|>\n"], ["a<", None, "|image|>"], ["\\<", "|", "|"], ["<", "\\|"], ["<<", "|<", "|x"]]
    rows = [(1, n, "user", [("image", None, "a.png", 1.0) if text is None else ("text", text, None, None) for text in case]) for n, case in enumerate(cases)]
    formatted = format_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}")).collect()
    assert {r.turn: read_turn(r.formatted)[1] for r in formatted} == {n: "".join(text or "" for text in case) for n, case in enumerate(cases)}
    assert all(r.formatted.count("<|end|>") == 1 and r.formatted.count("<|image|>") == len(r.attachments) for r in formatted)


def _texts(words, count, seed, extra=()):
    chance = random.Random(seed)
    return [" ".join(chance.choices(words, k=40) + chance.sample(extra, min(2, len(extra)))) for _ in range(count)]


def test_toxicity_finds_held_out_texts_and_ignores_labels_it_cannot_use(spark):
    plain = [a + b + c for a in "bcdfglmnprst" for b in ("al", "en", "or", "ist") for c in ("a", "ed", "ing", "um")]
    rude = ["zargwump", "vixblort", "quznak", "jyxpod"]  # invented insults
    texts = [(t, 0) for t in _texts(plain, 400, 1)] + [(t, 1) for t in _texts(plain, 80, 2, rude)]
    rows = spark.createDataFrame([(n, text, label) for n, (text, label) in enumerate(texts)], "doc_id long, text string, label int")
    model = learn_toxicity(rows, rows.where("doc_id % 4 != 2"))
    assert set(rude) <= set(model.toxic)
    scored = rows.where("doc_id % 4 = 2").select("label", (toxicity_score(F.col("text"), model) >= REJECT_AT).cast("int").alias("p")).collect()
    assert all(r.label == r.p for r in scored)
    # One insult at the end of a very long text counts, and empty texts do not.
    odd = spark.createDataFrame([(" ".join(plain * 500 + rude[:1]),), (None,), ("",), ("!!",)], "text string")
    assert [r[0] >= REJECT_AT for r in odd.select(toxicity_score(F.col("text"), model)).collect()] == [True, False, False, False]
    assert learn_toxicity(rows, rows.where("label = 0")) == ToxicityModel((), (), 1.0)


def _greedy_phrases(text, learned):
    count, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in learned:
            count, start = count + 1, end - 1
    return count


def test_cross_parsing_equals_greedy_search_in_the_learned_text():
    chance = random.Random(5)
    learned = ["".join(chance.choices("abc ", k=300)) for _ in range(2)]
    texts = ["".join(chance.choices("abcd ", k=k)) for k in (1, 7, 100, 400)]
    counts, _ = CrossParser(LanguageModel(("x", "y"), tuple(learned))).phrases(texts)

    def clean(text):
        return " ".join(["", *text.split(), ""]) if text.split() else " "

    for row, text in zip(counts, texts, strict=True):
        assert row.tolist() == [_greedy_phrases(clean(text), clean(source)) for source in learned]


def test_languages_on_held_out_texts_and_odd_ones(spark):
    words = {"aa": ["tavo", "mireni", "solta", "ke"], "bb": ["grunz", "hackst", "ver", "pfeil"]}  # invented languages
    rows = [(n, text, name) for name, known in words.items() for n, text in enumerate(_texts(known, 30, len(name)), 100 * len(known[0]))]
    docs = spark.createDataFrame([*rows, (1, None, "aa"), (2, "tavo", None)], "doc_id long, text string, lang string")
    model = learn_languages(docs, docs.where("doc_id % 3 != 1").selectExpr("doc_id", "lang AS label"))
    assert set(model.languages) == {"aa", "bb"}
    found = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", language(F.col("text"), model).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 < r.f.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == UNKNOWN and r.f.score == 0 for r in odd)
    none = learn_languages(docs.limit(0), docs.selectExpr("doc_id", "lang AS label"))
    assert {r.f.lang for r in docs.select(language(F.col("text"), none).alias("f")).collect()} == {UNKNOWN}


def test_scripts_with_thousands_of_letters_are_told_apart(spark):
    chance = random.Random(8)
    # Invented words in Latin, Cyrillic, Greek, Hangul and two languages that share Han letters.
    ranges = {"la": (0x61, 26), "cy": (0x430, 32), "gr": (0x3B1, 24), "ko": (0xAC00, 1500), "h1": (0x4E00, 2500), "h2": (0x4E00, 2500)}
    words = {name: ["".join(chr(first + chance.randrange(size)) for _ in range(3)) for _ in range(400)] for name, (first, size) in ranges.items()}
    texts = [(text, name) for name, known in words.items() for text in _texts(known, 90, 3)]
    docs = spark.createDataFrame([(n, text, name) for n, (text, name) in enumerate(texts)], "doc_id long, text string, lang string")
    model = learn_languages(docs, docs.where("doc_id % 3 != 1").selectExpr("doc_id", "lang AS label"))
    found = docs.where("doc_id % 3 = 1").select("lang", language(F.col("text"), model).alias("f")).collect()
    assert all(r.lang == r.f.lang for r in found)


def test_only_the_labels_with_most_texts_are_learned(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('text ', id) AS text", "IF(id < 50, id % 2, id) AS label")
    assert set(labelled_texts(docs, docs, 5, 100, max_labels=2)) == {0, 1}


def test_learning_toxicity_keeps_neighbours_of_telling_words_alone():
    chance = random.Random(5)
    known = [f"word{n}" for n in range(3000)]
    ordinary = [" ".join(chance.choices(known, k=300)) for _ in range(300)]
    toxic = [" ".join([*chance.choices(known, k=300), "zurgh"]) for _ in range(300)]  # an invented insult
    tracemalloc.start()
    _, found = _toxic_words(toxic, ordinary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == ("zurgh",)
    assert peak < 8_000_000
