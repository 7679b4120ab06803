"""From raw documents to token ids: the corpus operators as one chain of stages.

Each stage takes (spark, docs, folder of the raw tables) and returns the documents it
keeps, with their columns; the last returns their piece ids.  ``run`` writes each result
to the shared work folder and starts the next stage from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.exact_duplicates import drop_exact_duplicates
from corpfacts.llm.jobs import documents, reach_package, stored
from corpfacts.llm.languages import UNDETERMINED, language_column, learn_languages
from corpfacts.llm.mixing import mix_sources
from corpfacts.llm.near_duplicates import near_duplicates
from corpfacts.llm.pieces import encode_pieces


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language; null, empty and letterless ones go.

    The model learns from the documents' own labels; without any, languages cannot be told
    apart and every text with a letter stays.
    """
    reach_package(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_column(F.col("text"), model)
    return docs.where(found["lang"] != UNDETERMINED)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, that of the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, for each group of near copies.

    Near copies share 80 % of their five-word shingles.  Documents with a null id stay.
    """
    found = near_duplicates(docs).where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(stored(found, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def mix_to_even_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document in the mix."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_to_even_sources),
    ("piece ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
