"""Earnings series with forecasts, the primary accounting basis, latest blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.functions.labels import CONSOLIDATED, SEPARATE, canonical_basis, cut_before
from corpfacts.operators.history import LOAD_ORDER, pick_per_key, rows_of_newest_load
from corpfacts.operators.joins import keep_primary_basis
from corpfacts.operators.reshape import rank_periods
from corpfacts.plans.common import universe
from corpfacts.plans.facts import metric_source, monthly, with_parsed_value
from corpfacts.sources.tables import read_table

ANNUAL, QUARTERLY, TRAILING = "연간", "분기", "연환산"

# Earnings items given in percent: ROE, rates (률/율) and payout ratio.
EARNINGS_PERCENT_WORDS = ["ROE", "률", "율", "배당성향"]

# Items left out of the latest-earnings blocks: debt ratio, quick ratio,
# reserve ratio, dividend yield, payout ratio.
LATEST_DROPPED_ITEMS = ["부채비율", "당좌비율", "유보율", "시가배당률", "배당성향"]
# Dividend per share, dropped from the quarterly blocks only.
DIVIDEND_PER_SHARE = "주당배당금"

# Block names: (frequency, is forecast, rank) -> suffix.
LATEST_BLOCKS = {
    (ANNUAL, False, 1): "_Y", (ANNUAL, False, 2): "_LY", (ANNUAL, True, 1): "_Y (E)",
    (QUARTERLY, False, 1): "_Q", (QUARTERLY, False, 2): "_LQ", (QUARTERLY, True, 1): "_Q (E)",
}

SERIES_KEY = ["code", "basis_raw", "frequency", "period"]


def contains_any(col, words) -> F.Column:
    cond = None
    for w in words:
        c = col.contains(w)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def earnings_series(spark: SparkSession, root: str) -> DataFrame:
    """Annual and quarterly earnings where the newest load of a period wins whole.

    A period's items all come from its newest load, so a reported actual
    replaces every item of the forecast it follows.
    """
    return earnings_series_from(earnings_history_from(earnings_rows(spark, root)),
                                universe(spark, root))


def earnings_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loaded earnings rows with parsed values, months and estimate flags."""
    rows = (with_parsed_value(metric_source(spark, root, "earnings"))
            .withColumn("basis_raw", F.trim("basis")))
    return monthly(rows).select(*SERIES_KEY, "item", "is_estimate", "num", "loaded_at",
                                "batch_id", "ordinal")


def earnings_history_from(rows: DataFrame) -> DataFrame:
    """The raw earnings history: all items of each period's newest load, one row per item."""
    newest_items = pick_per_key(rows, SERIES_KEY + ["item"], LOAD_ORDER,
                                ["is_estimate", "num", "loaded_at", "batch_id", "ordinal"])
    return rows_of_newest_load(newest_items, SERIES_KEY)


def earnings_series_from(history: DataFrame, tracked: DataFrame) -> DataFrame:
    """Earnings of tracked companies with canonical basis and percent items scaled."""
    scaled = F.when(contains_any(F.col("item"), EARNINGS_PERCENT_WORDS),
                    F.col("num") / 100).otherwise(F.col("num"))
    return (history.join(tracked, "code", "left_semi")
            .select("code", canonical_basis("basis_raw").alias("basis"), "basis_raw",
                    "frequency", "period", "is_estimate", "item",
                    scaled.alias("value"), "loaded_at"))


def primary_basis_from(series: DataFrame) -> DataFrame:
    """Basis of each company's newest earnings row, forecasts included.

    On a tie annual beats quarterly, then consolidated beats separate.
    """
    rank = F.struct(F.col("period"), (F.col("frequency") == ANNUAL),
                    (F.col("basis") == "연결"))
    return (series.where(F.col("basis").isNotNull())
            .groupBy("code").agg(F.max_by("basis", rank).alias("basis")))


def primary_basis(spark: SparkSession, root: str) -> DataFrame:
    """The accounting basis each company reports first.

    Which load of a period is newest does not matter here: every period key
    with a parsed value keeps at least one row in the series, and the choice
    depends only on (basis, frequency, period).  So the basis is one
    map-side-combined aggregation over the loaded rows, without resolving
    loads first.
    """
    rows = earnings_rows(spark, root).select(
        "code", canonical_basis("basis_raw").alias("basis"), "frequency", "period")
    return primary_basis_from(rows).join(universe(spark, root), "code", "left_semi")


def earnings_latest_from(series: DataFrame, primary: DataFrame) -> DataFrame:
    """Latest, previous and forecast blocks per company, item and frequency.

    Where several spellings of the basis report a block's period, the one loaded last
    supplies all its items; of several loaded then, the first in order.
    """
    on_basis = keep_primary_basis(series, primary)
    items = (on_basis.withColumn("full_item", F.col("item")).withColumn("item", cut_before(F.col("item"), "("))
             .where(~F.col("item").isin(LATEST_DROPPED_ITEMS))
             .where(~((F.col("frequency") == QUARTERLY) & (F.col("item") == DIVIDEND_PER_SHARE)))
             .where(F.col("frequency").isin(ANNUAL, QUARTERLY)))
    ranked = rank_periods(items, ["code", "frequency", "is_estimate"], max_rank=2)
    block_map = F.create_map(*[F.lit(x) for (f, e, r), b in LATEST_BLOCKS.items()
                               for x in (f"{f}|{e}|{r}", b)])
    key = F.concat_ws("|", "frequency", F.when(F.col("is_estimate"), "True").otherwise("False"),
                      F.col("period_rank").cast("string"))
    blocks = ranked.withColumn("block", F.try_element_at(block_map, key)).where(F.col("block").isNotNull())
    with_actual = (items.where(~F.col("is_estimate"))
                   .select("code", "frequency").distinct())
    spellings = Window.partitionBy("code", "block").orderBy(F.col("loaded_at").desc(), "basis_raw")
    blocks = (blocks.join(with_actual, ["code", "frequency"], "left_semi")
              .withColumn("spelling", F.dense_rank().over(spellings)).where(F.col("spelling") == 1))
    return (blocks.groupBy("code", "block", "item")
            .agg(F.max("period").alias("period"), F.min_by("value", "full_item").alias("value"))
            .select("code", "block", "item", "period", "value"))


def earnings_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest, prior and forecast annual and quarterly earnings per company."""
    series = earnings_series(spark, root)
    return earnings_latest_from(series, primary_basis_from(series))


def crawled_figures(crawls: DataFrame) -> DataFrame:
    """Archived earnings figures with canonical basis, month, estimate flag and scaled value.

    Rows whose value is missing are left out.
    """
    basis = F.when(F.col("basis").contains(CONSOLIDATED), CONSOLIDATED).otherwise(SEPARATE)
    return monthly(with_parsed_value(crawls).withColumn("basis", basis)).select(
        "code", "basis", "frequency", "period", "item", "loaded_at", "batch_id", "ordinal", "is_estimate",
        F.when(contains_any(F.col("item"), EARNINGS_PERCENT_WORDS), F.col("num") / 100)
         .otherwise(F.col("num")).alias("value"))


def earnings_surprises_from(crawls: DataFrame) -> DataFrame:
    """First reported figures with the last forecast loaded before them.

    The rows of one figure are its loads, so a window finds the first report and
    the forecasts before it; nothing is joined by time.
    """
    load = ["loaded_at", "batch_id"]
    key = ["code", "basis", "frequency", "period", "item"]
    rows = crawled_figures(crawls)
    reported = F.when(~F.col("is_estimate"), F.struct(*load, "ordinal", "value"))
    known = (F.struct(*load) < F.struct(*[F.col("first_report")[name] for name in load])) & F.col("is_estimate")
    newest_first = F.struct(*load, (-F.col("ordinal")).alias("order"), "value")
    actual, forecast = F.col("first_report")["value"], F.col("forecast_row")["value"]
    return (rows.withColumn("first_report", F.min(reported).over(Window.partitionBy(*key)))
            .where(known).groupBy(*key)
            .agg(F.max(newest_first).alias("forecast_row"), F.first("first_report").alias("first_report"))
            .select(*key, forecast.alias("forecast"), actual.alias("actual"),
                    F.when(forecast != 0, (actual - forecast) / F.abs(forecast)).alias("surprise"),
                    F.col("forecast_row")["loaded_at"].alias("forecast_loaded_at"),
                    F.col("first_report")["loaded_at"].alias("actual_loaded_at")))


def earnings_surprises(spark: SparkSession, root: str) -> DataFrame:
    """How far reported earnings missed the last forecast loaded before them."""
    return earnings_surprises_from(read_table(spark, root, "earnings_crawls"))
