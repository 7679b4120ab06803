"""Exact duplicates by two-pass Bloom filtering, in DataFrame functions only.

The first pass counts how many rows hit each bit of a blocked Bloom filter and keeps the
bits hit more than once.  In the second pass a row whose bits are all kept may be
repeated and goes on to be grouped by its full digest; every other row is unique for
certain and passes straight through.  The filter has a fixed size (``FILTER_BLOCKS``
bitmaps of 4 KB), so broadcasting it is safe at any scale; over more rows it lets more
unique ones through to the grouping, which changes the work but not the result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.jobs import documents, stored

FILTER_BLOCKS = 4096
BLOCK_BITS = 32768
HASHES = 2


def normalised_text(text: Column) -> Column:
    """Text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _block(digest: Column) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(FILTER_BLOCKS))


def _bits(digest: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(BLOCK_BITS)) for seed in range(HASHES)]


def bits_hit(digests: DataFrame, times: int) -> DataFrame:
    """First pass: (block, bitmap) of the bits that at least so many rows hit."""
    bit = F.explode(F.array_distinct(F.array(*_bits(F.col("digest"))))).alias("bit")
    return (digests.select(_block(F.col("digest")).alias("block"), bit)
            .groupBy("block", "bit").agg(F.count("*").alias("hits")).where(F.col("hits") >= times)
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))


def split_by_filter(rows: DataFrame, bits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Second pass: rows whose ``digest`` may be in the filter, and rows that certainly are not."""
    def hit(bit: Column) -> Column:
        byte = F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1)))
        return F.getbit(F.conv(byte, 16, 10).cast("int"), (bit % 8).cast("int")) == 1

    marked = (rows.withColumn("block", _block(F.col("digest")))
              .join(F.broadcast(bits), "block", "left"))
    first, *others = map(hit, _bits(F.col("digest")))
    for other in others:
        first = first & other
    possible = F.coalesce(first, F.lit(False))
    return (marked.where(possible).select(*rows.columns),
            marked.where(~possible).select(*rows.columns))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, text_sha256) for every row of ``docs``.

    Texts are equal if identical after lower-casing A-Z; null and empty texts are one
    group.  ``keep_id`` is the group's largest id (null only if all are), so rows that
    share that id are all named as staying.  Other columns are not read.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"),
                              F.sha2(normalised_text(F.col(text_col)), 256).alias("digest")),
                  "text-digests")
    possible, unique = split_by_filter(rows, stored(bits_hit(rows, 2), "repeated-bits"))
    groups = stored(possible.groupBy("digest").agg(F.max("id").alias("keep_id"),
                                                   F.count("*").alias("group_size")), "copies")
    grouped = possible.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    alone = unique.select("id", F.col("id").alias("keep_id"),
                          F.lit(1).cast("long").alias("group_size"), "digest")
    return grouped.unionByName(alone).withColumnRenamed("digest", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: that of the largest id.

    Keeps all columns as they are.  Rows without a copy are not shuffled; of the others,
    each task passes on one row for each text.  Rows equal in text and id leave one.
    """
    digest = F.sha2(normalised_text(F.col(text_col)), 256).alias("digest")
    bits = stored(bits_hit(docs.select(digest), 2), "repeated-bits")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), digest)
    possible, unique = split_by_filter(rows, bits)
    stays = F.max_by("row", F.struct(F.col(f"row.`{id_col}`"))).alias("row")
    return (possible.groupBy("digest").agg(stays).select("row.*")
            .unionByName(unique.select("row.*")))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its text and the number of copies."""
    found = exact_duplicates(documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
