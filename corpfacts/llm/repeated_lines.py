"""Line dedup that can take documents back: cuckoo filters over exact reference counts.

A line's key is the line without white space at its ends, with A-Z in lower case.  Of all
documents that hold a key, the one of the smallest id keeps its lines; the others lose them.

1. An index keeps one row for each key of each document (``holders``) and, for each key,
   its number of documents and the smallest id among them (``counts``).
2. Keys of two documents or more also stand in cuckoo filters, one for each shard of the
   key space.  A key enters its filter when its count reaches two and leaves it when the
   count falls below, so removing documents undoes what adding them did.
3. To clean documents, their keys ask the filters first.  Only those that may be repeated
   are looked up in the counts, and only keys to drop go back to the texts.

A filter takes 4 KB and more shards are made as keys grow in number, so no task holds more
than one filter at a time, and Spark joins them by broadcast only while they are small.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.jobs import documents, map_batches, reach_package, small_batches, stored

WHITE_SPACE = b" \t\n\v\f\r"
SHORTEST_KEY = 10

# A shard's filter: buckets of four slots, each with a 15-bit fingerprint or 0.  Shards are made
# to hold 800 keys on average, and made anew in larger number once they hold 1,600.
BUCKETS = 512
BUCKET_SLOTS = 4
SHARD_KEYS = 800
FULLEST_SHARD_KEYS = 1600
MOST_MOVES = 500
# Spreads fingerprints over the distances between their two buckets.
SPREAD = 23497

HOLDERS = "doc_id long, key binary"
FILTERS = "shard long, slots array<smallint>"


class LineIndex(NamedTuple):
    """Which documents hold which lines; ``shards`` is the number of filters."""

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: bytes) -> bytes | None:
    """Digest of a line's key; none for keys under ten characters."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < SHORTEST_KEY or (not key.isascii() and len(key.decode(errors="replace")) < SHORTEST_KEY):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, key) for each distinct key of each row."""
    for batch in small_batches(batches):
        keys = [{line_key(line) for line in set(text.split(b"\n"))} - {None}
                for text in batch.column(1).to_pylist()]
        ids = np.repeat(batch.column(0).to_numpy(), [len(found) for found in keys])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([key for found in keys for key in found], pa.binary())],
            ["doc_id", "key"])


def _hash() -> Column:
    return F.xxhash64("key")


def _shard(hashed: Column, shards: int) -> Column:
    return F.pmod(hashed, F.lit(shards))


def _fingerprint(hashed: Column) -> Column:
    return (F.shiftrightunsigned(hashed, 20).bitwiseAND(0xFFFFF) % 0x7FFF + 1).cast("int")


def _buckets(hashed: Column) -> tuple[Column, Column]:
    first = F.shiftrightunsigned(hashed, 40).bitwiseAND(BUCKETS - 1).cast("int")
    return first, first.bitwiseXOR((_fingerprint(hashed) * SPREAD).bitwiseAND(BUCKETS - 1))


def _may_hold(hashed: Column) -> Column:
    """Whether the filter in ``slots`` may hold a key; one without slots may hold all."""
    mark, held = _fingerprint(hashed), F.lit(False)
    for bucket in _buckets(hashed):
        for slot in range(BUCKET_SLOTS):
            held = held | (F.get("slots", bucket * BUCKET_SLOTS + slot) == mark)
    return F.coalesce(held, F.lit(True))


def insert(slots: list[int], mark: int, bucket: int) -> bool:
    """Put a fingerprint into one of its buckets, moving others; False if there is no room."""
    for move in range(MOST_MOVES):
        for place in (bucket, bucket ^ (mark * SPREAD & BUCKETS - 1)):
            start = place * BUCKET_SLOTS
            for slot in range(start, start + BUCKET_SLOTS):
                if not slots[slot]:
                    slots[slot] = mark
                    return True
        slot = bucket * BUCKET_SLOTS + (move * 7 + mark) % BUCKET_SLOTS
        slots[slot], mark = mark, slots[slot]
        bucket ^= mark * SPREAD & BUCKETS - 1
    return False


def delete(slots: list[int], mark: int, bucket: int) -> None:
    """Take out one copy of a fingerprint that was put in."""
    for place in (bucket, bucket ^ (mark * SPREAD & BUCKETS - 1)):
        start = place * BUCKET_SLOTS
        for slot in range(start, start + BUCKET_SLOTS):
            if slots[slot] == mark:
                slots[slot] = 0
                return


def _changed_filter(stored_filter: pa.Table, changes: pa.Table) -> pa.Table:
    """One shard's filter after deletions and insertions; without slots once it has no room."""
    shard = (stored_filter if stored_filter.num_rows else changes).column("shard")[0].as_py()
    slots = (stored_filter.column("slots")[0].as_py() if stored_filter.num_rows
             else [0] * (BUCKETS * BUCKET_SLOTS))
    for enters, mark, bucket in sorted(zip(*(changes.column(name).to_pylist()
                                             for name in ("enters", "mark", "bucket")))):
        if slots is None:
            break
        if not enters:
            delete(slots, mark, bucket)
        elif not insert(slots, mark, bucket):
            slots = None
    return pa.table({"shard": pa.array([shard], pa.int64()),
                     "slots": pa.array([slots], pa.list_(pa.int16()))})


def _change_filters(filters: DataFrame, keys: DataFrame, shards: int) -> DataFrame:
    """``filters`` after the ``keys`` (key, enters) went in or out."""
    reach_package(filters.sparkSession)
    changes = keys.select(_shard(_hash(), shards).alias("shard"), "enters",
                          _fingerprint(_hash()).alias("mark"), _buckets(_hash())[0].alias("bucket"))
    return stored(filters.groupBy("shard").cogroup(changes.groupBy("shard"))
                  .applyInArrow(_changed_filter, FILTERS), "line-filters")


def _counted(holders: DataFrame) -> DataFrame:
    return holders.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))


def _with_filters(index: LineIndex, before: DataFrame) -> LineIndex:
    """``index`` with filters brought from the counts in ``before`` to its own."""
    repeated = index.counts.where("documents > 1")
    total = repeated.count()
    if total > index.shards * FULLEST_SHARD_KEYS or not index.shards:
        shards = total // SHARD_KEYS + 1
        empty = index.holders.sparkSession.createDataFrame([], FILTERS)
        entering = repeated.select("key", F.lit(True).alias("enters"))
        return index._replace(filters=_change_filters(empty, entering, shards), shards=shards)
    was = before.where("documents > 1").select("key", F.lit(True).alias("was"))
    moved = (repeated.select("key", F.lit(True).alias("enters")).join(was, "key", "full")
             .where("was is null or enters is null")
             .select("key", F.coalesce("enters", F.lit(False)).alias("enters")))
    return index._replace(filters=_change_filters(index.filters, moved, index.shards))


def empty_index(spark: SparkSession) -> LineIndex:
    """An index of no documents."""
    holders = spark.createDataFrame([], HOLDERS)
    return LineIndex(holders, _counted(holders), spark.createDataFrame([], FILTERS), 0)


def add_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> LineIndex:
    """``index`` with the lines of further documents.

    Rows without an id or text hold no lines.  Documents that the index has already must be
    removed first.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text")).dropna()
    new = stored(map_batches(rows, _keys_of_documents, HOLDERS), "line-holders")
    counts = (index.counts.unionByName(_counted(new)).groupBy("key")
              .agg(F.sum("documents").alias("documents"), F.min("first_doc").alias("first_doc")))
    return _with_filters(index._replace(holders=index.holders.unionByName(new),
                                        counts=stored(counts, "line-counts")), index.counts)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """``index`` without the documents in the first column of ``ids``, as if never added."""
    gone = ids.toDF(*["doc_id", *ids.columns[1:]]).select(F.col("doc_id").cast("long").alias("doc_id"))
    holders = stored(index.holders.join(gone, "doc_id", "left_anti").select("doc_id", "key"),
                     "line-holders")
    touched = stored(index.holders.join(gone, "doc_id", "left_semi").select("key").distinct(),
                     "touched-lines")
    counts = (index.counts.join(touched, "key", "left_anti")
              .unionByName(_counted(holders.join(touched, "key", "left_semi"))))
    return _with_filters(index._replace(holders=holders, counts=stored(counts, "line-counts")),
                         index.counts)


def save_index(index: LineIndex, folder: str) -> None:
    """Write an index to a new folder."""
    for name in ("holders", "counts", "filters"):
        getattr(index, name).write.parquet(os.path.join(folder, name))
    index.holders.sparkSession.createDataFrame([(index.shards,)], "shards long").write.parquet(
        os.path.join(folder, "shards"))


def load_index(spark: SparkSession, folder: str) -> LineIndex:
    """An index written by :func:`save_index`."""
    tables = [spark.read.parquet(os.path.join(folder, name)) for name in ("holders", "counts", "filters")]
    return LineIndex(*tables, spark.read.parquet(os.path.join(folder, "shards")).first()["shards"])


def lines_to_drop(index: LineIndex, holders: DataFrame) -> DataFrame:
    """(doc_id, keys): which of the lines in ``holders`` a document of smaller id has too."""
    hashed = holders.withColumn("hash", _hash()).withColumn("shard", _shard(F.col("hash"), max(index.shards, 1)))
    possible = hashed.join(index.filters, "shard").where(_may_hold(F.col("hash"))).select("doc_id", "key")
    return (possible.join(index.counts.where("documents > 1"), "key").where("doc_id <> first_doc")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, n_lines, n_dropped) of rows (id, text, keys to drop or none)."""
    for batch in small_batches(batches):
        texts, n_lines, n_dropped = [], [], []
        for text, keys in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            n_lines.append(text.count(b"\n") + 1)
            n_dropped.append(0)
            if keys:
                dropped = set(keys)
                kept = [line for line in text.split(b"\n") if line_key(line) not in dropped]
                text, n_dropped[-1] = b"\n".join(kept), n_lines[-1] - len(kept)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], ["id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """(id, text, n_lines, n_dropped) for every row of ``docs``, which ``index`` must hold.

    Keeps the other lines in their order.  Null counts as an empty text, which is one empty
    line; rows without an id keep all lines, and so do rows that share the smallest id of a
    key.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    drops = lines_to_drop(index, index.holders).withColumnRenamed("doc_id", "id")
    cleaned = map_batches(rows.join(drops, "id", "left").select("id", "text", "keys"), _kept_lines,
                          "id long, text binary, n_lines long, n_dropped long")
    return cleaned.withColumn("text", F.col("text").cast("string"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many other documents had first, and a digest of the rest."""
    docs = documents(spark, folder)
    cleaned = drop_repeated_lines(docs, add_documents(empty_index(spark), docs))
    return cleaned.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped",
                          F.sha2("text", 256).alias("kept_sha256"))
