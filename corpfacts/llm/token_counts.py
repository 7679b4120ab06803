"""Token counts with a cache of digests: only texts never counted before are encoded."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.encoding import read_definition, text_digest, worker_encoder
from corpfacts.llm.jobs import documents, map_batches, small_batches, stored
from corpfacts.session import fresh_folder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
TOKEN_LIMIT = 1024


def _count(definition: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in small_batches(batches):
            sizes = [encoder.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())],
                                             ["digest", "n_tokens"])
    return count


def create_cache(spark: SparkSession, folder: str) -> str:
    """An empty cache table in ``folder``, which must not exist yet."""
    spark.createDataFrame([], CACHE_SCHEMA).write.parquet(folder)
    return folder


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``; a null text counts as empty.

    ``cache`` is a table made by ``create_cache``.  Contents are known by their digest
    and the tokenizer's; one row of each unknown text is encoded, and its count is added
    to the cache.  Repeated rows and ids keep a result each; other columns are not read.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_file)
    version = text_digest(definition)
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = docs.select(F.col(id_col).alias("id"), text).select("id", "text", digest)
    rows = stored(texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"),
                  "text-digests")

    def known() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache)
                .where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    owners = (rows.groupBy("digest").agg(F.min("id").alias("owner"))
              .join(known(), "digest", "left_anti").withColumnRenamed("digest", "missing"))
    misses = texts.join(owners, F.col("id").eqNullSafe(F.col("owner"))
                        & (F.col("digest") == F.col("missing")), "left_semi")
    counted = map_batches(misses.select("digest", "text"), _count(definition),
                          "digest binary, n_tokens long").dropDuplicates(["digest"])
    (counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache))
    return rows.join(stored(known(), "known-counts"), "digest").select("id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, counted afresh."""
    cache = create_cache(spark, fresh_folder(spark, "token-counts"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(documents(spark, folder), tokenizer, cache)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
