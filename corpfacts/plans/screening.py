"""The flagship screening table: one row per company of every headline figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.operators.reshape import pivot_metrics
from corpfacts.plans.common import universe
from corpfacts.plans.companies import company_profile
from corpfacts.plans.earnings import earnings_latest_from, earnings_series, primary_basis
from corpfacts.plans.indicators import dupont_snapshot, long_term_indicators
from corpfacts.plans.ratios import ratio_history, ratio_latest_from, ratio_series_from
from corpfacts.session import materialize

BLOCKS = ("long_term", "earnings", "ratios", "dupont")


def screening_table_from(long_term: DataFrame, earnings: DataFrame, ratios: DataFrame,
                         dupont: DataFrame, profile: DataFrame) -> DataFrame:
    """Long screening rows for companies that have every block and a profile.

    Measures keep their block's naming: long-term measures as they are,
    earnings as item + block, ratios as item + ' _' + slot, DuPont items as
    they are.  Completeness is one combinable count per company, not a chain
    of inner joins.
    """
    parts = [
        long_term.select("code", "measure", "value", F.lit(BLOCKS[0]).alias("block")),
        earnings.select("code", F.concat("item", "block").alias("measure"), "value",
                        F.lit(BLOCKS[1]).alias("block")),
        ratios.select("code", F.concat("item", F.lit(" _"), "slot").alias("measure"), "value",
                      F.lit(BLOCKS[2]).alias("block")),
        dupont.select("code", F.col("item").alias("measure"), "value",
                      F.lit(BLOCKS[3]).alias("block")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    complete = (rows.groupBy("code").agg(F.count_distinct("block").alias("_blocks"))
                .where(F.col("_blocks") == len(BLOCKS)).select("code"))
    named = profile.select("code", "name", "industry")
    return (rows.join(complete, "code", "left_semi").join(named, "code", "inner")
            .select("code", "name", "industry", "measure", "value"))


def screening_table(spark: SparkSession, root: str) -> DataFrame:
    """Screening rows built straight from the raw tables.

    The primary basis feeds both the earnings and the ratio blocks; it is
    built once and shared.  Each block is checkpointed, so the final join
    plans over five small stored tables rather than one very deep plan.
    """
    tracked = universe(spark, root)
    series = earnings_series(spark, root)
    primary = materialize(primary_basis(spark, root))
    ratios = materialize(ratio_latest_from(
        ratio_series_from(ratio_history(spark, root), primary, tracked)))
    return screening_table_from(materialize(long_term_indicators(spark, root)),
                                materialize(earnings_latest_from(series, primary)), ratios,
                                materialize(dupont_snapshot(spark, root)),
                                materialize(company_profile(spark, root)))


def screening_wide(rows: DataFrame) -> DataFrame:
    """One row per company, one column per measure with a value."""
    company = rows.select(F.struct("code", "name", "industry").alias("company"), "measure", "value")
    wide = pivot_metrics(company, ["company"], "measure", "value")
    return wide.select("company.*", *[f"`{c}`" for c in wide.columns if c != "company"])
