"""Mixing sources to target weights by temperature, in DataFrame functions only.

A source's weight is its share of all tokens to the power of an exponent, normalised.
An exponent of 1 keeps the shares, 0 makes all sources equal.  The smallest exponent is
taken whose mix is neither more even than ``evenness`` nor repeats a source more than
``most_repeats`` times as often as the least repeated one.

The weights are realised exactly to within a document.  A source is cut into blocks at
random; each pass over it takes blocks, and the documents of a block, in a new order.
The last pass stops when the source's token budget is used up, so only the documents of
one block per source have to be put in order to find the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.llm.jobs import documents, stored

BLOCK_DOCUMENTS = 5000
SECTIONS = 16
ROUNDS = 6


def word_count(text: Column) -> Column:
    """Words of a text, as a measure of its tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(totals: DataFrame, evenness: float, most_repeats: float) -> float:
    """The smallest exponent from 0 to 1 that meets both limits.

    ``totals`` has the ``tokens`` of each source.  Both the entropy of the weights (as a
    share of its maximum) and the largest ratio of repeats fall as the exponent grows, so
    each round measures some exponents in one aggregation and keeps one interval.
    """
    spread = totals.where("tokens > 0").agg(
        F.sum("tokens").alias("all"), F.min("tokens").alias("least"), F.max("tokens").alias("most"),
        F.count("*").alias("sources")).first()
    if not spread["sources"] or spread["least"] == spread["most"]:
        return 1.0
    low = max(0.0, 1 - math.log(most_repeats) / math.log(spread["most"] / spread["least"]))
    high = 1.0
    share = F.col("tokens") / F.lit(spread["all"])
    for _ in range(ROUNDS):
        tried = [low + (high - low) * at / SECTIONS for at in range(SECTIONS)]
        sums = totals.where("tokens > 0").agg(*(
            part for at, exponent in enumerate(tried)
            for part in (F.sum(F.pow(share, F.lit(exponent))).alias(f"sum{at}"),
                         F.sum(F.pow(share, F.lit(exponent)) * F.log(share)).alias(f"log{at}")))).first()
        allowed = [(math.log(sums[f"sum{at}"]) - exponent * sums[f"log{at}"] / sums[f"sum{at}"])
                   <= evenness * math.log(spread["sources"]) for at, exponent in enumerate(tried)]
        if allowed[0]:
            return low
        first = allowed.index(True) if True in allowed else SECTIONS
        low, high = tried[first - 1], tried[first] if first < SECTIONS else high
    return high


def _order(seed: int, *parts) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def mix_rows(docs: DataFrame, evenness: float = 0.95, most_repeats: float = 2.0,
             budget: int | None = None, seed: int = 1, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(row, source, tokens, weight, pass, block_order, place): one row per use of a document.

    ``row`` holds all columns of the document.  Sorted by pass, block order and place, the
    result is the mix.  ``budget`` is its number of words; without one it is the smallest
    that uses every document at least once.  A null source is a source of its own; one
    without words is used once as it is.  Repeated rows are documents of their own.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
                       source.alias("source_key"), word_count(F.col(text_col)).alias("tokens"),
                       _order(seed, F.col(id_col), F.crc32(F.coalesce(text_col, F.lit("")))).alias("draw"))
    totals = stored(rows.groupBy("source_key").agg(F.sum("tokens").alias("tokens"),
                                                   F.count("*").alias("documents")), "source-tokens")
    exponent = find_exponent(totals, evenness, most_repeats)
    raised = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    scale = totals.where("tokens > 0").agg(
        F.sum(raised).alias("all"), F.max(F.col("tokens") / raised).alias("whole")).first()
    words = (budget if budget is not None else (scale["whole"] or 0) * (scale["all"] or 0))
    weight = F.when(F.col("tokens") > 0, raised / F.lit(scale["all"] or 1.0)).otherwise(0.0)
    passes = F.when(F.col("tokens") > 0, weight * F.lit(float(words)) / F.col("tokens")).otherwise(1.0)
    # A budget that ends within a millionth of a pass ends with the pass.
    full = F.floor(F.col("passes") + 1e-6)
    plans = (totals.withColumn("weight", weight).withColumn("passes", passes)
             .select("source_key", "weight", full.alias("full"),
                     F.greatest((F.col("passes") - full) * F.col("tokens"), F.lit(0.0)).alias("rest"),
                     F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks")))

    block = F.pmod(_order(seed + 1, F.col("draw")), F.col("blocks"))
    block_order = _order(seed + 2, F.col("source_key"), F.col("block"), F.col("full") + 1)
    placed = (rows.join(plans, "source_key").withColumn("block", block)
              .withColumn("last_order", block_order))
    in_source = Window.partitionBy("source_key").orderBy("last_order")
    ends = stored(placed.where("rest > 0").groupBy("source_key", "last_order", "rest")
                  .agg(F.sum("tokens").alias("block_tokens"))
                  .withColumn("before", F.sum("block_tokens").over(in_source) - F.col("block_tokens"))
                  .where("before < rest and before + block_tokens >= rest")
                  .groupBy("source_key").agg(F.min("last_order").alias("end_order"),
                                             F.min(F.col("rest") - F.col("before")).alias("left")),
                  "budget-ends")
    placed = placed.join(ends, "source_key", "left")
    open_block = F.coalesce(F.col("last_order") == F.col("end_order"), F.lit(False))
    place = _order(seed + 3, F.col("draw"), F.col("full") + 1)
    in_block = (Window.partitionBy("source_key", "last_order").orderBy("place")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = (placed.where(open_block).withColumn("place", place)
               .withColumn("extra", (F.sum("tokens").over(in_block) <= F.col("left")).cast("int"))
               .drop("place"))
    others = placed.where(~open_block).withColumn(
        "extra", F.coalesce(F.col("last_order") < F.col("end_order"), F.lit(False)).cast("int"))
    uses = (closing.unionByName(others)
            .withColumn("uses", (F.col("full") + F.col("extra")).cast("int")).where("uses > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("uses")))))
    return uses.select("row", F.expr("substring(source_key, 2)").alias("source"), "tokens", "weight", "pass",
                       _order(seed + 2, F.col("source_key"), F.col("block"), F.col("pass").cast("long"))
                       .alias("block_order"),
                       _order(seed + 3, F.col("draw"), F.col("pass").cast("long")).alias("place"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` mixed to even weights: same columns, documents repeated as often as used.

    The rows are in the order of the mix, so that files written from them keep it.
    """
    return mix_rows(docs, **settings).orderBy("pass", "block_order", "place").select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in a mix of the sources, with its place in the mix."""
    return mix_rows(documents(spark, folder)).select(
        F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"), "tokens", "weight",
        "pass", "block_order", "place")
