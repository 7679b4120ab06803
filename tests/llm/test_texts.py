"""Languages, page text, personal data, mixing and neighbours on small made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpfacts.llm.languages import (fit, landmark_bits, landmark_rows, learn_languages, letters, predict,
                                      predict_languages, regression_sums)
from corpfacts.llm.main_text import extract_main_text, main_text, minimum_cut
from corpfacts.llm.mixing import mix_rows, mix_sources
from corpfacts.llm.neighbours import nearest_neighbours
from corpfacts.llm.personal_data import disguised_spans, find_personal_data, plain_spans
from corpus_pipeline import keep_known_languages
from tests.conftest import data_dir


def test_languages_of_unseen_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 4 <> 0"))
    unseen = docs.where("doc_id % 4 = 0 and lang is not null")
    found = predict_languages(unseen, model).join(unseen.select(F.col("doc_id").alias("id"), F.col("lang").alias("known")), "id")
    assert found.where("lang = known").count() >= 0.95 * unseen.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the end of it")], "doc_id long, text string")
    rows = {row["id"]: row for row in predict_languages(odd, model).collect()}
    assert [rows[at]["lang"] for at in (1, 2, 3)] == ["und"] * 3 and rows[4]["lang"] != "und"
    nothing = learn_languages(odd.withColumn("lang", F.lit(None).cast("string")))
    assert {row["lang"] for row in predict_languages(odd, nothing).collect()} == {"und"}


def test_long_texts_of_many_words_keep_their_language():
    # Two made-up languages use the same letters, each half of them more often.
    draw, alphabet = random.Random(5), "abcdefghijklmnopqrstuvwxyz"
    weights = {"aa": [2] * 13 + [1] * 13, "zz": [1] * 13 + [2] * 13}

    def text(lang, words):
        return " ".join("".join(draw.choices(alphabet, weights[lang], k=6)) for _ in range(words))

    labels = ["aa", "zz"] * 60
    texts = [letters(text(lang, 300)) for lang in labels]
    landmarks = landmark_rows([landmark_bits(data) for data in texts])
    model = fit(["aa", "zz"], landmarks, regression_sums(landmarks, ["aa", "zz"], labels, texts), len(texts))
    found = predict(model, [text("aa", 60_000), text("zz", 300), text("zz", 60_000), "", text("aa", 300)])
    assert [lang for lang, _ in found] == ["aa", "zz", "zz", "und", "aa"]
    assert found[0][1] == pytest.approx(found[4][1], abs=0.2)


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_stay_with_and_without_labels(spark, lang):
    docs = spark.createDataFrame([(1, None, lang), (2, "", lang), (3, "12 !?", lang), (4, "the end of it", lang),
                                  (5, "é\n", None), (6, "日本語", None)], "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [4, 5, 6]


# A made-up page with the usual parts around an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies.</p></div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>
 line<br>goes on.<p>Second, with a <a href="#">link</a>.<div class="ad">Buy now</div>
<form><input name="x">Your name</form><script>var a = "<p>no</p>";</script><p>Short.</p>
<section id="comments"><p>Nice article, really!</p></section></article>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("name", ["has-comments", "post comments-open", "related-story-text", "story-body"])
def test_names_that_mention_comments_keep_the_article(name):
    body = "".join(f"<p>{text}</p>" for text in LONG)
    comments = "".join(f"<p>Reader {at}: {'so true, and well said. ' * 9}</p>" for at in range(9))
    page = (f"<article><p>{LONG[0]} lead</p><div class='{name}'>{body}</div>"
            f"<div id='comments' class='comments-area'>{comments}</div></article>")
    assert main_text(f"<html><body>{page}</body></html>").split("\n") == [f"{LONG[0]} lead", *LONG]


def test_formulas_stay_in_their_paragraph():
    page = f"<article><p>{LONG[0]} <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert main_text(f"<html><body>{page}</body></html>") == f"{LONG[0]} x=2 holds."


def test_main_text_leaves_out_the_parts_around(spark):
    expected = "A & B\nFirst bold line goes on.\nSecond, with a link.\nShort."
    assert main_text(PAGE) == expected
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", " ")], "page_id long, url string, html string")
    assert [row["text"] for row in extract_main_text(pages).orderBy("page_id").collect()] == [expected, "", ""]


# Made-up paragraphs and the parts around them.
LONG = [f"Paragraph {at} tells at some length what happened " + "and what came of it, " * 8 + "in the end." for at in range(4)]
TOP = '<header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies.</p></div>'
SIDE = f'<div class="sidebar"><h3>About</h3><p>{"We write about many things. " * 6}</p><p>{"Since 1999. " * 20}</p></div>'
COMMENTS = f'<div id="comments"><h3>Replies</h3>{"<p>" + "I do not agree with this at all. " * 20 + "</p>"}</div>' * 3


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("layout", [
    "<form id='aspnetForm'>{top}<{tag}>{plain}</{tag}>{rest}</form>",
    "{top}<div class='has-sidebar'><{tag}>{plain}</{tag}>{side}</div>{comments}",
    "{top}<div class='social-layout'><{tag}>{plain}</{tag}>{rest}</div>",
    "{top}<{tag}>{widgets}</{tag}>{rest}"])
def test_articles_in_forms_and_named_elements_stay_whole(layout, tag):
    texts = ["The title", *LONG[:2], "Short.", *LONG[2:], "The end."]
    parts = [f"<h1>{texts[0]}</h1>", *(f"<p>{text}</p>" for text in texts[1:])]
    page = layout.format(tag=tag, top=TOP, side=SIDE, comments=COMMENTS, rest=SIDE + COMMENTS + "<footer>Us</footer>",
                         plain="".join(parts), widgets="".join(f'<div class="text-widget">{part}</div>' for part in parts))
    assert main_text(f"<html><body>{page}</body></html>").split("\n") == texts


def test_a_named_paragraph_follows_its_neighbours():
    page = f'<article><p>{LONG[0]}</p><p>{LONG[1]}</p><div class="widget"><p>{LONG[2]}</p></div><p>{LONG[3]}</p></article>'
    assert main_text(page).split("\n") == LONG


def test_the_cut_is_the_cheapest_labelling():
    draw = random.Random(2)
    for _ in range(60):
        size = draw.randrange(1, 7)
        gains = [draw.uniform(-2, 2) for _ in range(size)]
        edges = [(a, b, draw.uniform(0, 1)) for a, b in itertools.combinations(range(size), 2) if draw.random() < .6]

        def cost(labels):
            return (sum(max(gain, 0) if not kept else max(-gain, 0) for gain, kept in zip(gains, labels))
                    + sum(weight for a, b, weight in edges if labels[a] != labels[b]))

        best = min(map(cost, itertools.product([True, False], repeat=size)))
        assert cost(minimum_cut(gains, edges)) == pytest.approx(best)


def test_personal_data_plain_and_disguised(spark):
    # All identifiers are made up.
    text = "é a.b@mail.example.org, 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111; +1 (555) 010-9999."
    assert [text[start:end] for _, start, end in plain_spans(text)] == [
        "a.b@mail.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    hidden = "write bob [at] mail (dot) org or call plus one five five five zero one zero nine nine"
    assert [(kind, hidden[start:end]) for kind, start, end in disguised_spans(hidden, plain_spans(hidden))] == [
        ("email", "bob [at] mail (dot) org"), ("phone", hidden[hidden.index("plus"):])]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = find_personal_data(docs).orderBy("id").collect()
    assert [tuple(row)[1:5] for row in rows] == [(1, 1, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert rows[0]["plain"] == rows[0]["spans"] and rows[1]["spans"] == ""


@pytest.mark.parametrize("address", [
    "jоhn@example.com", "john [dot] smith@example.com", "a@mail.example [dot] com", "bob [at] 10.0.0.1"])
def test_partly_disguised_addresses_are_found_whole(address):
    # All addresses are made up; the first has a Cyrillic о.
    text = f"Write to {address}, or to plain@example.com (оr call)."
    plain = plain_spans(text)
    assert [text[start:end] for _, start, end in disguised_spans(text, plain)] == [address]
    assert "plain@example.com" in [text[start:end] for _, start, end in plain]


@pytest.mark.parametrize("text, kind, hidden", [
    ("host one nine two dot one six eight dot zero dot one is up", "ip", "one nine two dot one six eight dot zero dot one"),
    ("к bоb [at] mail dot org, затем", "email", "bоb [at] mail dot org"),
    ("one dot two dot three", None, None)])
def test_places_stay_right_behind_replaced_signs(text, kind, hidden):
    # Made-up identifiers behind and between look-alikes, read-out digits and spelled dots.
    long = "погода хорошая [dot] " * 3 + text
    assert [(found, long[start:end]) for found, start, end in disguised_spans(long, plain_spans(long))] == (
        [(kind, hidden)] if kind else [])


def test_mix_meets_its_weights_and_uses_every_document(spark):
    rows = [(at, "w " * (at % 7 + 1), "big" if at % 10 else f"small{at % 4}", 1) for at in range(3000)]
    docs = spark.createDataFrame(rows + [(-1, None, None, 0), (-2, "", "blank", 0)],
                                 "doc_id long, text string, source string, tokens int")
    mixed = mix_rows(docs, evenness=0.9, most_repeats=3.0)
    shares = mixed.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.first("weight").alias("weight")).toPandas()
    total = shares["tokens"].sum()
    assert (abs(shares["tokens"] - shares["weight"] * total) <= 40).all()
    result = mix_sources(docs, most_repeats=3.0)
    assert result.columns == docs.columns
    assert result.select("doc_id").distinct().count() == len(rows) + 2
    assert mix_sources(docs.limit(0)).count() == 0
    cut = mix_rows(docs, budget=1000).agg(F.sum("tokens")).first()[0]
    assert 960 <= cut <= 1000


def test_neighbours_match_brute_force_and_skip_unusable_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((300, 8))
    vectors[10] = vectors[20] = vectors[30]
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    rows += [(400, None), (450, []), (500, [0.0] * 8), (550, [float("nan")] * 8), (600, [None] * 8), (650, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 30, k=3).orderBy("query_id", "rank").collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = []
    for query in range(30, 300, 50):
        scores = np.round(units @ units[query], 12)
        order = [at for at in np.lexsort((np.arange(300), -scores)) if at != query][:3]
        expected += [(query, rank + 1, int(at)) for rank, at in enumerate(order)]
    assert [tuple(row)[:3] for row in found] == expected


def test_fractions_and_raised_digits_are_no_letters():
    assert [letters(text) for text in ("½ ² ①", "12", None, "½ a")] == [b"", b"", b"", " ½ a ".encode()]
