"""Token counts, token files and pieces against the libraries and brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpfacts.llm.encoding import TextEncoder, read_definition
from corpfacts.llm.pieces import PieceEncoder, encode_pieces, vocabulary_of
from corpfacts.llm.token_counts import create_cache, token_counts
from corpfacts.llm.token_files import frame, read_index, read_token_files, unframe, write_token_files

TEXTS = ["Hello, world!", "it's  two   spaces ", "\n\nline\n end", "don't,a,b 12²5 x́y", "caféś naïve",
         "a <|endoftext|>  b", "\x1c odd \x85 blanks here", "日本語 テキスト 😀", "PARTİSİ.", "", None, "z" * 3000]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_give_the_ids_of_the_whole_text(name):
    encoder = TextEncoder(read_definition(tokenizer(name)))
    for text in TEXTS:
        expected = encoder.library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text
        assert encoder.count(text) == len(expected)


def test_counts_come_from_the_cache_once_known(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS + TEXTS)), "doc_id long, text string")
    docs = docs.withColumn("n_tokens", F.lit("taken")).union(docs.limit(1).withColumn("n_tokens", F.lit("")))
    cache = create_cache(spark, str(tmp_path / "cache"))
    first = sorted(map(tuple, token_counts(docs, tokenizer("byte_bpe_50k.json"), cache).collect()))
    encoder = TextEncoder(read_definition(tokenizer("byte_bpe_50k.json")))
    expected = [(at, len((text or "").encode()), len(encoder.encode(text)) // 4)
                for at, text in enumerate(TEXTS + TEXTS)]
    assert first == sorted(expected + expected[:1])
    known = spark.read.parquet(cache).count()
    assert known == len({text or "" for text in TEXTS})
    assert sorted(map(tuple, token_counts(docs, tokenizer("byte_bpe_50k.json"), cache).collect())) == first
    assert spark.read.parquet(cache).count() == known


def test_token_files_round_trip_in_any_order(spark, tmp_path):
    docs = spark.createDataFrame([(9 - at, text) for at, text in enumerate(TEXTS)], "doc_id long, text string")
    folder = str(tmp_path / "ids")
    write_token_files(docs, tokenizer("word_bpe_49k.json"), folder, end_id=2)
    index = read_index(spark, folder)
    found = read_token_files(index.orderBy(F.rand(3)), folder).orderBy("id").collect()
    encoder, start = TextEncoder(read_definition(tokenizer("word_bpe_49k.json"))), 0
    for row, (doc_id, text) in zip(found, sorted((9 - at, text) for at, text in enumerate(TEXTS))):
        ids = encoder.encode(text) + b"\2\0\0\0"
        assert (row["id"], row["start"], row["n_tokens"], bytes(row["token_ids"])) == (
            doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4
    assert len(found) == len(TEXTS)


def test_a_damaged_record_is_refused():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    for at in range(len(record)):
        # One bit is flipped on purpose.
        with pytest.raises(ValueError):
            unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])


def brute_score(text, scores, unknown):
    """Best total score over every way to split a text."""
    best = [0.0] + [-1e18] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            part = text[start:end]
            if part in scores or end - start == 1:
                best[end] = max(best[end], best[start] + scores.get(part, unknown))
    return best[-1]


def test_pieces_have_the_best_score_and_decode_to_the_text():
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.6, "ab": -3.5, "▁ab": -6.0, "bab": -4.0, "é": -5.0}
    pieces = [("<unk>", 0.0), *((f"<0x{value:02X}>", 0.0) for value in range(256)), *scores.items()]
    encoder = PieceEncoder(vocabulary_of(pieces, list(range(1, 257)), {0}))
    for text in ["ab", "abab bab", "  a é", "ñab\nba", "aaaabbbbabab", "x"]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert encoder.decode(encoder.encode(text)) == text
        marked = "▁" + text.replace(" ", "▁")
        unknown = sum(char not in scores for char in marked)
        total = sum(pieces[at][1] for at in ids) + unknown * encoder.unknown_score
        assert total == pytest.approx(brute_score(marked, scores, encoder.unknown_score))


def test_pieces_of_stored_model(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = encode_pieces(docs, tokenizer("piece_bpe_32k.model")).orderBy("id").collect()
    assert all(row["restored"] for row in rows)
    assert all(row["n_pieces"] == len(row["piece_ids"]) for row in rows)
    assert [row["n_pieces"] for row in rows if not TEXTS[row["id"]]] == [0, 0]
