"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random

from corpfacts.llm.spelling import near_words, spelling_variants, word_counts
from tests.conftest import rows_of


def variants(word, letters):
    """All texts one letter away from a word."""
    cuts = [(word[:at], word[at:]) for at in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute(counts, shortest=5, fewest=3):
    """(word, form, root, n, n_near, form_n) by word."""
    used = {word: n for word, n in counts.items() if len(word) >= shortest and n >= fewest}
    letters = sorted({letter for word in used for letter in word})
    form, n_near = {}, {}
    for word, n in used.items():
        near = sorted((-used[other], other) for other in variants(word, letters) & used.keys())
        n_near[word] = len(near)
        form[word] = near[0][1] if near and -near[0][0] >= 2 * n else None

    def root(word):
        return word if form[word] is None else root(form[word])
    return sorted(((word, form[word], root(word), n, n_near[word], used.get(form[word]))
                   for word, n in used.items()), key=lambda row: tuple("" if v is None else str(v) for v in row))


def made_up_counts():
    draw = random.Random(8)
    words = {"".join(draw.choices("aabeÀé", k=draw.randrange(4, 9))) for _ in range(700)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "x" * 3000, "x" * 2999, "straße", "strasse"}
    return {word: draw.choice([1, 3, 3, 4, 6, 7, 12, 30, 90]) for word in sorted(words)}


def test_variants_match_all_pairs(spark):
    counts = made_up_counts()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows_of(spelling_variants(words)) == brute(counts)


def test_large_groups_are_dealt_over_parts(spark):
    words = spark.createDataFrame(list(made_up_counts().items()), "word string, n long")
    assert rows_of(near_words(words, group_words=7)) == rows_of(near_words(words))


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Über ÜBER über2uber", "naïve-naïve ×÷ Ālpha", "word " * 900_000 + "end"]
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int")
    expected = {"Über": 2, "über": 1, "uber": 1, "naïve": 2, "×÷": 1, "lpha": 1, "word": 900_000, "end": 1}
    assert dict(rows_of(word_counts(docs))) == expected


def test_no_words(spark):
    assert rows_of(spelling_variants(spark.createDataFrame([], "word string, n long"))) == []
