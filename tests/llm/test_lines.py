"""Repeated lines against brute force, with documents added in parts and taken back."""

from __future__ import annotations

import hashlib
import random

from corpfacts.llm.repeated_lines import (BUCKET_SLOTS, BUCKETS, add_documents, delete, document_lines,
                                          drop_repeated_lines, empty_index, insert, load_index,
                                          remove_documents, save_index)
from tests.conftest import rows_of

SCHEMA = "doc_id long, text string, key string, keys int, id string"


def frame(spark, texts):
    """Documents with further columns named like results."""
    return spark.createDataFrame([(doc_id, text, "x", 1, "y") for doc_id, text in texts.items()], SCHEMA)


def brute(texts):
    """Kept text, lines and dropped lines by document."""
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(char.lower() if char.isascii() else char for char in line)

    holders = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    found = []
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == doc_id]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=lambda row: tuple(map(str, row)))


def made_up_texts():
    draw = random.Random(3)
    pool = [f"line number {at} of the pool" for at in range(30)] + ["short", "", "  ", "Ä Ö Ü ß é", "ééééé ééééé"]
    texts = {at: "\n".join(draw.choice([str.upper, str, " {}\t".format])(draw.choice(pool))
                           for _ in range(draw.randrange(12))) for at in range(60)}
    return texts | {60: None, 61: "", 62: "\n\n", 63: "the same here\nthe same here", 64: "THE SAME HERE ",
                    65: "a line with\rreturns and \x85", 66: "x" * 2_000_000 + "\nthe same here\n"}


def test_lines_match_brute_force_as_documents_come_and_go(spark, tmp_path):
    texts = made_up_texts()
    first = {at: text for at, text in texts.items() if at % 3}
    rest = {at: text for at, text in texts.items() if not at % 3}
    index = add_documents(empty_index(spark), frame(spark, first))
    assert rows_of(drop_repeated_lines(frame(spark, first), index)) == brute(first)
    both = add_documents(index, frame(spark, rest))
    assert rows_of(drop_repeated_lines(frame(spark, texts), both)) == brute(texts)
    save_index(remove_documents(both, frame(spark, rest).select("doc_id")), str(tmp_path / "index"))
    again = load_index(spark, str(tmp_path / "index"))
    assert rows_of(again.counts) == rows_of(index.counts)
    assert rows_of(drop_repeated_lines(frame(spark, first), again)) == brute(first)


def test_rows_without_id_and_rows_that_share_one_keep_their_lines(spark):
    rows = [(None, "one shared line"), (1, "one shared line"), (1, "one shared line"), (2, "one shared line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = drop_repeated_lines(docs, add_documents(empty_index(spark), docs))
    assert rows_of(found.select("id", "n_dropped")) == [(None, 0), (1, 0), (1, 0), (2, 1)]


def test_filter_finds_all_it_holds_and_forgets_what_leaves():
    draw = random.Random(1)
    marks = [(draw.randrange(1, 1 << 15), draw.randrange(BUCKETS)) for _ in range(1900)]
    slots = [0] * (BUCKETS * BUCKET_SLOTS)
    assert all(insert(slots, *mark) for mark in marks)
    assert sorted(filter(None, slots)) == sorted(mark for mark, _ in marks)
    for mark in marks:
        delete(slots, *mark)
    assert not any(slots)


def test_document_lines_returns_digests(spark, tmp_path):
    texts = made_up_texts()
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(doc_id, n_lines, dropped, hashlib.sha256(text.encode()).hexdigest())
                for doc_id, text, n_lines, dropped in brute(texts)]
    assert rows_of(document_lines(spark, str(tmp_path))) == sorted(expected, key=lambda row: tuple(map(str, row)))
    empty = tmp_path / "empty"
    frame(spark, {}).write.parquet(str(empty / "documents.parquet"))
    assert rows_of(document_lines(spark, str(empty))) == []
