"""Near-duplicate documents: SetSketch banding, likelihood estimates, exact checks.

1. Each text becomes its set of word shingles and a row of SetSketch registers.
   Documents with the same set are one class, stood for by the smallest id.
2. Four registers at a time form a band; classes that agree in a band share a bucket.
   With 28 bands a pair of similarity 0.85 is missed once in 10**9 (0.8: 4 * 10**7).
3. Within a bucket, registers give the likely similarity of classes.  Classes joined by
   likely links, a little below the threshold, form a cluster.
4. The texts of a cluster come together once; full shingle sets decide its links.

Buckets and clusters of any size are cut into chunks, and a task sees at most two chunks
at a time.  It returns a spanning forest of what it found, never pairs.  Chunks of near
copies are connected by a few shared members instead of being compared with each other,
so work and output grow with the documents, not with the square of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.components import connected_components
from corpfacts.llm.exact_duplicates import bits_hit, split_by_filter
from corpfacts.llm.jobs import documents, map_batches, small_batches, stored
from corpfacts.llm.shingles import shingle_set, text_bytes
from corpfacts.llm.sketches import plausible_pairs, plausibly_similar, sketch_sets

BANDS = 28
BAND_REGISTERS = 4
# Five standard errors of an estimate from 112 registers near similarity 0.8.
ESTIMATE_SLACK = 0.19
# A chunk holds texts of so many shingles; a text counts for at least LEAST_WEIGHT of them.
CHUNK_SHINGLES = 2_000_000
LEAST_WEIGHT = 2000
# About so many members of a group go into each of its chunks.
GO_BETWEENS = 32
COLUMNS_AT_ONCE = 4096
SMALL_GROUP = 64
PAIRS_AT_ONCE = 20_000


def _sketches(width: int) -> Callable:
    """A task's documents as set size, set digest and registers."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(data, width) for data in text_bytes(batch.column(1))]
            registers = sketch_sets(sets, BANDS * BAND_REGISTERS)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(one) for one in sets], pa.int64()),
                pa.array([hashlib.blake2b(one.tobytes(), digest_size=16).digest() for one in sets],
                         pa.binary()),
                pa.array([row.tobytes() for row in registers], pa.binary())],
                ["id", "n_shingles", "set_key", "registers"])
    return sketch


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of equal (cluster, low, high) of a sorted partition, one table each."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        keys = np.stack([batch.column(at).to_numpy() for at in range(3)])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            key = tuple(keys[:, start])
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            held_key = key
    if held:
        yield pa.Table.from_batches(held)


def _forest(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every member to the smallest id of its component."""
    order = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(order, order)]
    np.fill_diagonal(linked, True)
    labels = np.arange(len(ids))
    while True:
        spread = np.where(linked, labels[None, :], len(ids)).min(axis=1)
        spread = spread[spread]
        if (spread == labels).all():
            break
        labels = spread
    away = labels != np.arange(len(ids))
    return ids[order][away], ids[order][labels[away]]


def _edges(first: np.ndarray, second: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(first):
        yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in (first, second)],
                                         ["a", "b"])


def _links(decide: Callable[[pa.Table], np.ndarray]) -> Callable:
    """A task that decides which members of each group are linked."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if group.num_rows > 1:
                yield from _edges(*_forest(group.column("id").to_numpy(), decide(group)))
    return link


def _small_group_links(groups: list[pa.Table], similarity: float) -> Iterator[pa.RecordBatch]:
    """Likely links of many small groups at once, as a forest for each."""
    sizes = np.array([group.num_rows for group in groups])
    ids, registers, shingles = _sketch_arrays(pa.concat_tables(groups))
    order = np.lexsort((ids, np.repeat(np.arange(len(groups)), sizes)))
    ids, registers, shingles = ids[order], registers[order], shingles[order]
    ends = np.repeat(np.cumsum(sizes), sizes)
    partners = ends - np.arange(len(ids)) - 1
    first = np.repeat(np.arange(len(ids)), partners)
    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    likely = np.concatenate([
        plausible_pairs(registers[first[at:at + PAIRS_AT_ONCE]], shingles[first[at:at + PAIRS_AT_ONCE]],
                        registers[second[at:at + PAIRS_AT_ONCE]], shingles[second[at:at + PAIRS_AT_ONCE]],
                        similarity) for at in range(0, len(first), PAIRS_AT_ONCE)])
    first, second = first[likely], second[likely]
    roots = np.arange(len(ids))
    while True:
        lowest = np.minimum(roots[first], roots[second])
        if (lowest == roots[first]).all() and (lowest == roots[second]).all():
            break
        np.minimum.at(roots, first, lowest)
        np.minimum.at(roots, second, lowest)
    away = roots != np.arange(len(ids))
    yield from _edges(ids[away], ids[roots[away]])


def _sketch_arrays(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    registers = np.frombuffer(b"".join(group.column("registers").to_pylist()), dtype=np.uint16)
    return (group.column("id").to_numpy(), registers.reshape(group.num_rows, -1),
            group.column("n_shingles").to_numpy().astype(np.float64))


def _likely_links(similarity: float) -> Callable:
    """A task that links members whose estimated similarity is at least ``similarity``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small, pairs = [], 0
        for group in _groups(batches):
            if group.num_rows > SMALL_GROUP:
                ids, registers, shingles = _sketch_arrays(group)
                yield from _edges(*_forest(ids, plausibly_similar(registers, shingles, similarity)))
            elif group.num_rows > 1:
                small.append(group)
                pairs += group.num_rows ** 2 // 2
                if pairs > 10 * PAIRS_AT_ONCE:
                    yield from _small_group_links(small, similarity)
                    small, pairs = [], 0
        if small:
            yield from _small_group_links(small, similarity)
    return link


def exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix: 100 * intersection >= percent * union, from sparse incidence blocks."""
    sizes = np.array([len(one) for one in sets], dtype=np.int64)
    if len(sets) == 2:
        common = np.zeros((2, 2), dtype=np.int64)
        common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        elements, owner = elements[order], owner[order]
        column = np.cumsum(np.concatenate(([0], elements[1:] != elements[:-1])))
        shared = np.bincount(column)[column] > 1
        owner, column = owner[shared], column[shared]
        column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1]))) if len(column) else column
        total = np.zeros((len(sets), len(sets)), dtype=np.float64)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
            low, high = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
            block = np.zeros((len(sets), COLUMNS_AT_ONCE), dtype=np.float32)
            block[owner[low:high], column[low:high] - start] = 1
            total += block @ block.T
        common = np.rint(total).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _true_links(width: int, percent: int) -> Callable:
    def decide(group: pa.Table) -> np.ndarray:
        texts = (data for chunk in group.column("text").chunks for data in text_bytes(chunk))
        return exact_links([shingle_set(data, width) for data in texts], percent)
    return decide


def _by_chunk(members: DataFrame, contents: DataFrame, link: Callable) -> DataFrame:
    """Links found by one task for each (group, low, high) of ``members``."""
    keys = ["group", "low", "high"]
    rows = members.join(contents, "id").select(*keys, "id", *[name for name in contents.columns if name != "id"])
    return map_batches(rows.repartition(*keys).sortWithinPartitions(*keys), link, "a long, b long")


def _chunk(count: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(7)), count)


def _every(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def first_chunks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(group, low, high, id): each member in one chunk of its group, go-betweens in all."""
    between = F.pmod(F.xxhash64("id", F.lit(13)),
                     F.greatest("chunks", F.ceil(F.col("size") / GO_BETWEENS))) == 0
    places = F.when(between, _every(F.col("chunks"))).otherwise(F.array(_chunk(F.col("chunks"))))
    return members.join(groups, "group").select("group", F.explode(places).alias("low"),
                                                F.lit(0).cast("long").alias("high"), "id")


def open_chunks(members: DataFrame, groups: DataFrame, components: DataFrame) -> DataFrame:
    """(group, low, high, id): what is left to compare in groups of several chunks.

    Members of a group's largest component are connected already.  Every other member
    still has to meet all members of its group, so chunks of others meet chunks of all.
    """
    placed = stored(members.join(groups.where("chunks > 1"), "group")
                    .join(components.select(F.col("node").alias("id"), "component"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")), "large-groups")
    largest = (placed.groupBy("group", "component").agg(F.sum("weight").alias("weight"))
               .groupBy("group").agg(F.max_by("component", F.struct("weight", "component")).alias("largest"),
                                     (F.sum("weight") - F.max("weight")).alias("others"))
               .where("others > 0")
               .select("group", "largest", F.ceil(F.col("others") / CHUNK_SHINGLES).alias("other_chunks")))
    placed = placed.join(largest, "group")
    return stored(
        placed.select("group", _chunk(F.col("chunks")).alias("low"),
                      F.explode(_every(F.col("other_chunks"))).alias("high"), "id")
        .union(placed.where("component <> largest")
               .select("group", F.explode(_every(F.col("chunks"))), _chunk(F.col("other_chunks")), "id")),
        "open-chunks")


def grouped_components(members: DataFrame, contents: DataFrame, link: Callable) -> DataFrame:
    """(node, component) over the links that ``link`` finds between members of a group.

    ``members`` holds (group, id, weight), ``contents`` what ``link`` reads of each id.
    Large groups are cut into chunks.  The first pass links within chunks, and a few
    go-betweens in every chunk connect near copies of different chunks.  Only members
    outside a group's largest component are then compared with the rest of the group, so
    a large group of near copies costs in proportion to its members, and no link is lost.
    """
    groups = stored(members.groupBy("group").agg(F.count("*").alias("size"), F.sum("weight").alias("weight"))
                    .where("size > 1")
                    .select("group", "size", F.ceil(F.col("weight") / CHUNK_SHINGLES).alias("chunks")), "groups")
    found = connected_components(_by_chunk(first_chunks(members, groups), contents, link))
    if groups.where("chunks > 1").isEmpty():
        return found
    left = open_chunks(members, groups, found)
    if left.isEmpty():
        return found
    return connected_components(found.toDF("a", "b").union(_by_chunk(left, contents, link)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if their sets of distinct ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    id reached over links.  A null, empty or blank text has no shingles and no links.
    Ids are whole numbers and expected to be unique: rows that share one are linked as
    one document.  A row with a null id gets a null component.  Other columns are not
    read, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(map_batches(texts, _sketches(words),
                                  "id long, n_shingles long, set_key binary, registers binary"),
                      "sketches")
    classes = stored(sketches.where("n_shingles > 0 and id is not null").groupBy("set_key")
                     .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                          F.first("registers").alias("registers")), "shingle-classes")

    width = 2 * BAND_REGISTERS
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                                    lambda at: F.substring("registers", at * width + 1, F.lit(width))))
    bands = (classes.select("id", band.alias("band", "levels"))
             .select("id", F.xxhash64("band", "levels").alias("group")))
    likely = grouped_components(bands.withColumn("weight", F.lit(LEAST_WEIGHT)),
                                classes.select("id", "n_shingles", "registers"),
                                _likely_links(percent / 100 - ESTIMATE_SLACK))
    clusters = stored(likely.join(classes.select(F.col("id").alias("node"), "n_shingles"), "node")
                      .select(F.col("component").alias("group"), F.col("node").alias("id"),
                              F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight")), "clusters")

    # A Bloom filter of the members keeps nearly all other texts out of the shuffle.
    in_clusters = stored(bits_hit(clusters.select(F.col("id").alias("digest")), 1), "member-bits")
    wanted, _ = split_by_filter(texts.withColumn("digest", F.col("id")), in_clusters)
    components = grouped_components(clusters, wanted.select("id", "text"), _links(_true_links(words, percent)))

    roots = stored(classes.select("set_key", F.col("id").alias("node"))
                   .join(components, "node", "left")
                   .select("set_key", F.coalesce("component", "node").alias("component_id")),
                   "class-components")
    return (sketches.join(roots, "set_key", "left")
            .select("id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
                    .alias("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies (three-word shingles, 0.85) it is in."""
    found = near_duplicates(documents(spark, folder), words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
