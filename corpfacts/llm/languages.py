"""Language identification with a string kernel and kernel ridge regression.

Two texts are as similar as the number of byte n-grams (one to four bytes, of letters
and the gaps between words) that both contain, normalised by their own numbers.  Some
sampled texts are landmarks; Nyström's method turns similarities to them into features,
and one ridge regression per language separates it from the rest.  Since all of this is
linear in the n-grams present, a batch of texts is scored by one matrix product.  Long
texts hold n-grams of all kinds, so they are scored in parts and their scores averaged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.jobs import documents, map_batches, reach_package, small_batches, stored

LONGEST = 4
GRAMS = 1 << 15
ROWS_AT_ONCE = 64
# Bytes of text scored together; more would fill the slots of the n-grams.
PART_SIZE = 1 << 13
# Most texts to learn from: so many of each language, of so many languages.
SAMPLE_PER_LANGUAGE = 600
MOST_LANGUAGES = 200
LANDMARKS = 400
LEARNING_TASKS = 16
RIDGE = 1e-2
UNDETERMINED = "und"
_OTHERS = re.compile(r"[\W\d_]+")


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-grams by languages


def letters(text: str | None) -> bytes:
    """Lower-cased letters of a text with one space around each run; empty without letters."""
    found = _OTHERS.sub(" ", (text or "").lower()).strip()
    return f" {found} ".encode(errors="replace") if any(map(str.isalpha, found)) else b""


def mark_grams(data: bytes, present: np.ndarray) -> None:
    """Set the entries of ``present`` that the n-grams of ``data`` fall on."""
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    held = np.zeros(len(codes), dtype=np.uint32)
    for size in range(1, min(LONGEST, len(codes)) + 1):
        held = (held[:len(codes) - size + 1] << np.uint32(8)) | codes[size - 1:]
        present[(held + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(17)] = 1


def parts_of(data: bytes) -> list[bytes]:
    """A text in parts of about equal size that together hold all of its n-grams."""
    size = -(-len(data) // max(1, -(-len(data) // PART_SIZE)))
    return [data[start:start + size + LONGEST - 1] for start in range(0, len(data), size or 1)] or [data]


def presence(texts: Sequence[bytes]) -> np.ndarray:
    marked = np.zeros((len(texts), GRAMS), dtype=np.float32)
    for row, data in zip(marked, texts):
        mark_grams(data, row)
    return marked


def normalised_products(texts: Sequence[bytes], weights: np.ndarray) -> np.ndarray:
    """Each text's normalised n-grams times ``weights`` (n-grams by columns), averaged over its parts."""
    parts = [(at, part) for at, text in enumerate(texts) for part in parts_of(text)]
    products = np.zeros((len(texts), weights.shape[1]), dtype=np.float32)
    for first in range(0, len(parts), ROWS_AT_ONCE):
        rows, held = zip(*parts[first:first + ROWS_AT_ONCE])
        marked = presence(held)
        np.add.at(products, list(rows),
                  marked @ weights / np.sqrt(np.maximum(marked.sum(axis=1, keepdims=True), 1)))
    return products / np.bincount([at for at, _ in parts])[:, None].astype(np.float32)


def landmark_bits(text: bytes) -> bytes:
    """Packed n-gram bits of a landmark: the middle part of its text."""
    parts = parts_of(text)
    return np.packbits(presence([parts[len(parts) // 2]]) > 0).tobytes()


def landmark_rows(packed: Sequence[bytes]) -> np.ndarray:
    """Landmarks by normalised n-grams."""
    bits = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(len(packed), -1)
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def regression_sums(landmarks: np.ndarray, languages: Sequence[str], labels: Sequence[str],
                    texts: Sequence[bytes]) -> np.ndarray:
    """What the regressions need of some texts: landmark similarities times themselves and the targets."""
    total = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for start in range(0, len(texts), ROWS_AT_ONCE):
        near = normalised_products(texts[start:start + ROWS_AT_ONCE], landmarks.T).astype(np.float64)
        known = np.array(labels[start:start + ROWS_AT_ONCE])
        total += near.T @ np.hstack([near, known[:, None] == np.array(languages)[None, :]])
    return total


def fit(languages: Sequence[str], landmarks: np.ndarray, sums: np.ndarray, texts: int) -> LanguageModel:
    """Solve one ridge regression per language from the sums over ``texts`` texts."""
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    squares, targets = np.split(sums, [len(landmarks)], axis=1)
    ridge = whiten.T @ squares @ whiten + RIDGE * texts / kept.sum() * np.eye(kept.sum())
    solved = np.linalg.solve(ridge, whiten.T @ targets)
    return LanguageModel(list(languages), (landmarks.T @ (whiten @ solved)).astype(np.float32))


def _landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        bits = [landmark_bits(letters(text.as_py())) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary())], ["grams"])


def _sums(packed: list[bytes], languages: list[str]) -> Callable:
    """A task's sums over its texts, as one row."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks, total, texts = landmark_rows(packed), 0, 0
        for batch in small_batches(batches):
            total += regression_sums(landmarks, languages, batch.column(0).to_pylist(),
                                     [letters(text.as_py()) for text in batch.column(1)])
            texts += batch.num_rows
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([texts], pa.int64())],
                                             ["sums", "texts"])
    return add


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of the rows that have a text and a language.

    About ``SAMPLE_PER_LANGUAGE`` whole texts, drawn by a hash of their ids, stand for each
    of the ``MOST_LANGUAGES`` most frequent languages.  ``LANDMARKS`` of them are landmarks.
    Tasks add up the regressions' matrices, so that only the n-gram bits of the landmarks
    and ``LEARNING_TASKS`` matrices come to the driver.  Without labelled rows the model
    knows no language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = (labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
              .limit(MOST_LANGUAGES).collect())
    if not counts:
        return LanguageModel([], np.zeros((GRAMS, 0), dtype=np.float32))
    rates = F.create_map(*(F.lit(part) for row in counts
                           for part in (row["lang"], SAMPLE_PER_LANGUAGE / row["count"])))
    drawn = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 40)) / float(1 << 40)
    sample = stored(labelled.where(drawn < rates[F.col("lang")]), "labelled-texts")
    chosen = sample.select("id", F.xxhash64("id", F.lit(12)).alias("place")).orderBy("place", "id").limit(LANDMARKS)
    landmarks = sorted(bytes(row["grams"]) for row in map_batches(
        sample.join(chosen, "id", "left_semi").select("text"), _landmarks, "grams binary").collect())
    languages = sorted(row["lang"] for row in counts)
    parts = map_batches(sample.select("lang", "text").repartition(LEARNING_TASKS),
                        _sums(landmarks, languages), "sums binary, texts long").collect()
    sums = sum(np.frombuffer(part) for part in sorted(bytes(row["sums"]) for row in parts))
    return fit(languages, landmark_rows(landmarks), sums.reshape(len(landmarks), -1),
               sum(row["texts"] for row in parts))


def predict(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and score (0 to 1) of each text; ``und`` and 0 without a letter."""
    found = []
    for start in range(0, len(texts), ROWS_AT_ONCE):
        data = [letters(text) for text in texts[start:start + ROWS_AT_ONCE]]
        if not model.languages:
            found.extend([(UNDETERMINED, 0.0)] * len(data))
            continue
        scores = normalised_products(data, model.weights)
        best = scores.argmax(axis=1)
        top = np.clip(scores[np.arange(len(data)), best], 0, 1)
        found.extend((model.languages[at], float(score)) if text else (UNDETERMINED, 0.0)
                     for at, score, text in zip(best, top, data))
    return found


def language_column(text: Column, model: LanguageModel) -> Column:
    """(lang, score) of a text column, as a struct."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(predict(model, texts.tolist()), columns=["lang", "score"])

    return F.pandas_udf(score, "lang string, score double")(text)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, lang, score) for every row of ``docs``; only id and text are read.

    A null or empty text, or one without a letter, is ``und`` with score 0.
    """
    reach_package(docs.sparkSession)
    return (docs.select(F.col(id_col).alias("id"), language_column(F.col(text_col), model).alias("found"))
            .select("id", "found.lang", "found.score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select(F.col("id").alias("doc_id"),
                        (F.crc32(F.col("id").cast("string")) % 5 == 0).alias("held_out"),
                        F.col("lang").alias("lang_pred"), "score")
