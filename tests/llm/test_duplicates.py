"""Exact and near duplicates against brute force, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpfacts.llm.near_duplicates as near_duplicates_module
from corpfacts.llm.components import connected_components
from corpfacts.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from corpfacts.llm.near_duplicates import exact_links, first_chunks, near_duplicates, open_chunks
from corpfacts.llm.shingles import PIECE_BYTES, shingle_set, word_hashes
from corpfacts.llm.sketches import sketch_sets
from tests.conftest import rows_of

SCHEMA = "doc_id long, text string, kept string, component_id string, digest int"


def docs_of(spark, texts):
    """Documents with further columns named like results."""
    return spark.createDataFrame([(at, text, "x", "y", at) for at, text in enumerate(texts)], SCHEMA)


def varied_texts():
    """Groups of texts that differ in some words, and odd ones."""
    draw = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "two words", "two  words", "é É"]
    for _ in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([8, 60, 150]))]
        for edits in (0, 0, 1, 2, 3, 6):
            changed = list(words)
            for _ in range(edits):
                changed[draw.randrange(len(words))] = f"e{draw.randrange(9999)}"
            texts.append(" ".join(changed))
    return texts


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split() if (text or "").isascii() else text.split()
        sets.append({tuple(words[at:at + width]) for at in range(max(1, len(words) - width + 1))}
                    if words else set())
    labels = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, first in enumerate(sets):
            for b, second in enumerate(sets[:a]):
                if first and second and 100 * len(first & second) >= percent * len(first | second):
                    low = min(labels[a], labels[b])
                    changed |= labels[a] != low or labels[b] != low
                    labels[a] = labels[b] = low
    return [(at, len(one), label) for at, (one, label) in enumerate(zip(sets, labels))]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    texts = varied_texts()
    found = near_duplicates(docs_of(spark, texts), width, percent)
    assert sorted(map(tuple, found.collect())) == brute_components(texts, width, percent)


def test_groups_of_many_chunks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "CHUNK_SHINGLES", 40_000)  # twenty texts
    draw = random.Random(9)
    words = [f"w{at}" for at in range(400)]
    texts = []
    for _ in range(150):  # copies of one template
        copy = words[:80]
        copy[draw.randrange(80)] = f"e{draw.randrange(9999)}"
        texts.append(" ".join(copy))
    # Each text of this path is linked with its neighbours only.
    texts += [" ".join(words[at:at + 80]) for at in range(100, 320, 4)]
    draw.shuffle(texts)
    found = near_duplicates(docs_of(spark, texts), 3, 85)
    assert sorted(map(tuple, found.collect())) == brute_components(texts, 3, 85)


def test_work_on_a_large_group_grows_with_its_members(spark):
    for size in (5_000, 50_000):
        members = spark.range(size).select(F.lit(1).cast("long").alias("group"), "id",
                                           F.lit(near_duplicates_module.LEAST_WEIGHT).alias("weight"))
        groups = spark.createDataFrame([(1, size, size // 1000)], "group long, size long, chunks long")
        compared = first_chunks(members, groups)
        assert compared.select("id").distinct().count() == size and compared.count() < 1.1 * size + 50 * size // 1000
        # All but three are connected: only those three meet the others.
        linked = spark.range(3, size).select(F.col("id").alias("node"), F.lit(3).cast("long").alias("component"))
        left = open_chunks(members, groups, linked)
        assert left.where("id < 3").select("low", "high", "id").distinct().count() >= 3 * size // 1000
        assert left.select("id").distinct().count() == size and left.count() < 1.1 * size
        assert open_chunks(members, groups, linked.union(spark.createDataFrame(
            [(at, 3) for at in range(3)], "node long, component long"))).isEmpty()


def test_tables_without_rows_or_links(spark):
    for texts in ([], [None, ""], ["a b c d", "e f g h"]):
        docs = docs_of(spark, texts)
        assert [row[0] for row in rows_of(near_duplicates(docs))] == list(range(len(texts)))
        assert exact_duplicates(docs).count() == len(texts)


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ["Same", "same", "É", "é", None, "", "same "]
    rows = {row["id"]: (row["keep_id"], row["group_size"])
            for row in exact_duplicates(docs_of(spark, texts)).collect()}
    assert rows == {0: (1, 2), 1: (1, 2), 2: (2, 1), 3: (3, 1), 4: (5, 2), 5: (5, 2), 6: (6, 1)}
    docs = docs_of(spark, texts)
    kept = drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 2, 3, 5, 6]


def test_components_of_a_long_path_and_a_star(spark):
    path = [(at, at + 1) for at in range(1, 40)]
    star = [(100, at) for at in range(101, 130)]
    links = spark.createDataFrame(path + star + [(7, 7), (None, 3)], "a long, b long")
    labels = dict(map(tuple, connected_components(links).collect()))
    assert labels == {**{at: 1 for at in range(1, 41)}, **{at: 100 for at in range(100, 130)}}


def test_words_do_not_depend_on_where_a_long_text_is_cut():
    text = " ".join(f"word{at}" for at in range(PIECE_BYTES // 6)).encode()
    data = np.frombuffer(text, dtype=np.uint8)
    assert len(data) > PIECE_BYTES
    whole = word_hashes(data)
    assert len(whole) == PIECE_BYTES // 6 == len(np.unique(whole))
    assert (whole[-3:] == word_hashes(data[-60:])[-3:]).all()


def test_equal_registers_follow_the_similarity():
    shared = [shingle_set(np.frombuffer(f"s{at}".encode(), np.uint8), 1) for at in range(900)]
    own = [[shingle_set(np.frombuffer(f"{side}{at}".encode(), np.uint8), 1) for at in range(50)]
           for side in "ab"]
    sets = [np.unique(np.concatenate(shared + part)) for part in own]
    first, second = sketch_sets(sets, 4096)
    assert abs((first == second).mean() - 0.9) < 0.03
    merged = sketch_sets([np.union1d(*sets)], 4096)[0]
    assert (merged == np.maximum(first, second)).all()


def test_exact_links_of_larger_groups_match_pairs():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 60, 50).astype(np.uint64)) for _ in range(20)]
    linked = exact_links(sets, 50)
    for a, first in enumerate(sets):
        for b, second in enumerate(sets):
            assert linked[a, b] == (100 * len(np.intersect1d(first, second))
                                    >= 50 * len(np.union1d(first, second)))
