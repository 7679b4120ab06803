"""Whole jobs over small stored documents and vectors, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from corpfacts.llm.exact_duplicates import document_exact_duplicates
from corpfacts.llm.neighbours import embedding_neighbours
from corpfacts.llm.personal_data import document_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def store(spark, folder, texts):
    """Texts as stored documents, numbered from 0, with columns whose names the jobs use themselves."""
    rows = [(at, text, "x", at) for at, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, id long").write.parquet(
        f"{folder}/documents.parquet")
    return str(folder)


def luhn(digits):
    doubled = [int(digit) * (1 + at % 2) for at, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in found.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_the_plain_patterns(spark, tmp_path):
    # Random strings of the signs that identifiers consist of; none is real.
    draw = random.Random(5)
    parts = ["a", "b.c", "@", ".", "-", "+", " ", "(", ")", "é", "1", "25", "256", "10.0.0.1", "4111111111111111", "+1 555 0100 99"]
    texts = [None, ""] + ["".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(1500)]
    found = {row["doc_id"]: row for row in document_personal_data(spark, store(spark, tmp_path, texts)).collect()}
    assert len(found) == len(texts)
    for at, text in enumerate(texts):
        spans = [(kind, *match.span()) for kind, pattern in PATTERNS.items()
                 for match in re.finditer(pattern, text or "") if valid(kind, match[0])]
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        row = found[at]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(span[0] == kind for span in spans) for kind in PATTERNS], text
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), text
        assert set(joined.split(",")) - {""} <= set(row["spans"].split(",")), text


def test_exact_duplicates_equal_a_dictionary(spark, tmp_path):
    draw = random.Random(6)
    texts = [draw.choice([None, "", "Ä", "ä", " a", "A b", "a B", "long " * 30_000, str(draw.randrange(300))])
             for _ in range(800)]
    keys = [re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "") for text in texts]
    last, sizes = {key: at for at, key in enumerate(keys)}, {key: keys.count(key) for key in set(keys)}
    found = document_exact_duplicates(spark, store(spark, tmp_path, texts)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, found)) == [
        (at, last[key], sizes[key], last[key] == at, hashlib.sha256(key.encode()).hexdigest())
        for at, key in enumerate(keys)]


def test_the_search_finds_nine_of_ten_neighbours_among_many_vectors(spark, tmp_path):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((60, 32))
    vectors = centres[draw.integers(0, 60, 6000)] + 0.6 * draw.standard_normal((6000, 32))
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {(row["query_id"], row["vec_id"]) for row in embedding_neighbours(spark, str(tmp_path)).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = units[::50] @ units.T
    scores[np.arange(len(scores)), np.arange(0, 6000, 50)] = -2
    expected = {(50 * query, int(at)) for query, row in enumerate(scores) for at in np.argsort(-row)[:5]}
    assert len(found) == len(expected) and len(found & expected) >= 0.9 * len(expected)
