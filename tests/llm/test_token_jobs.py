"""Token and language jobs over small stored documents, against the tokenizers library and known labels."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from corpfacts.llm.languages import document_languages
from corpfacts.llm.token_counts import document_token_counts
from corpfacts.llm.token_files import document_token_files


def texts():
    """Odd, repeated, long and random texts."""
    draw = random.Random(4)
    signs = ["a", "B", "é", "İ", " ", "  ", "\n", ".", ",", "'s", "12", "日本", "👩‍👧", "</s>", "<|endoftext|>", "[SEP]"]
    return ([None, "", " ", "one", "one", "PARTİSİ. <unk>", "word, " * 4000, "x" * 3000]
            + ["".join(draw.choices(signs, k=draw.randrange(1, 40))) for _ in range(400)])


def library_ids(name, held):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in held]


def store(spark, folder, rows):
    spark.createDataFrame([(*row, "taken", -1) for row in rows],
                          "doc_id long, text string, lang string, n_tokens string, id long").write.parquet(
        f"{folder}/documents.parquet")
    return str(folder)


def test_token_counts_equal_the_library(spark, tmp_path):
    held = texts()
    found = document_token_counts(spark, store(spark, tmp_path, [(at, text, None) for at, text in enumerate(held)]))
    assert sorted(map(tuple, found.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect())) == [
        (at, len((text or "").encode()), len(ids), len(ids) > 1024)
        for at, (text, ids) in enumerate(zip(held, library_ids("byte_bpe_50k.json", held)))]


def test_token_files_equal_the_library(spark, tmp_path):
    held, expected, start = texts(), [], 0
    for at, ids in enumerate(library_ids("word_bpe_49k.json", held)):
        ids = np.array([*ids, 2], dtype="<u4")
        expected.append((3 * at, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    rows = [(3 * at, text, None) for at, text in enumerate(held)]
    random.Random(1).shuffle(rows)
    found = document_token_files(spark, store(spark, tmp_path, rows))
    assert sorted(map(tuple, found.select("doc_id", "start", "n_tokens", "ids_crc32").collect())) == expected


def test_languages_are_learned_from_the_other_documents_only(spark, tmp_path):
    # Three made-up languages that prefer different letters; labels of held-out documents are wrong.
    draw, alphabet = random.Random(3), "abcdefghijklmnopqr"
    weights = {lang: [5 if at // 6 == place else 1 for at in range(18)] for place, lang in enumerate(("aa", "bb", "cc"))}
    known, rows = {}, []
    for at in range(400):
        known[at] = lang = draw.choice(["aa", "bb", "cc"])
        text = " ".join("".join(draw.choices(alphabet, weights[lang], k=6)) for _ in range(draw.choice([40, 4000])))
        held_out = zlib.crc32(str(at).encode()) % 5 == 0
        rows.append((at, text, "wrong" if held_out else None if at % 7 == 0 else lang))
    rows += [(400, None, "aa"), (401, "", "bb"), (402, "12 ½ ²!", "cc")]
    found = {row["doc_id"]: row for row in document_languages(spark, store(spark, tmp_path, rows)).collect()}
    assert len(found) == 403 and all(0 <= row["score"] <= 1 for row in found.values())
    assert all(row["held_out"] == (zlib.crc32(str(at).encode()) % 5 == 0) for at, row in found.items())
    assert [found[at]["lang_pred"] for at in (400, 401, 402)] == ["und"] * 3
    assert {found[at]["lang_pred"] for at in known} == {"aa", "bb", "cc"}
    held_out = [at for at in known if found[at]["held_out"]]
    assert sum(found[at]["lang_pred"] == known[at] for at in held_out) >= 0.98 * len(held_out)
