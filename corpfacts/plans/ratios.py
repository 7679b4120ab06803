"""Ratio pages and other per-company metric pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.functions.labels import canonical_basis, clean_item_label, strip_units
from corpfacts.functions.periods import is_estimate, slash_month
from corpfacts.functions.values import parse_value
from corpfacts.operators.history import LOAD_ORDER, pick_per_key
from corpfacts.operators.joins import keep_primary_basis
from corpfacts.operators.reshape import pivot_metrics, rank_periods, steady_mean
from corpfacts.plans.common import universe
from corpfacts.plans.earnings import ANNUAL, QUARTERLY, contains_any, primary_basis
from corpfacts.plans.facts import metric_source, with_parsed_value

# Ratio items given in percent: returns (RO..) and rates (률/율), but not
# annualised figures (연율화).
RATIO_PERCENT_WORDS = ["RO", "률", "율"]
RATIO_NOT_PERCENT = "연율화"

# Suffix of an item that holds the prior year's value.
PRIOR_YEAR_SUFFIX = "(-1Y)"

# Slots of the latest-ratio table: (frequency, period rank) -> slot name.
# Quarterly: latest quarter and the same quarter a year earlier (rank 5).
# Annual: year to date (rank 1) and the last full year (rank 2).
RATIO_SLOTS = {(QUARTERLY, 1): "분기", (QUARTERLY, 5): "전년분기",
               (ANNUAL, 1): "분기누적", (ANNUAL, 2): "연간"}

# Investment items given in percent: payout ratio.
INVESTMENT_PERCENT_WORDS = ["배당성향"]

# Cost page items: cost-of-sales ratio and SG&A ratio.
COST_ITEMS = {"매출원가율": "cost_of_sales_ratio", "판관비율": "sga_ratio"}

# Export page channels: domestic, export.
EXPORT_CHANNELS = {"내수": "domestic_share", "수출": "export_share"}

# Sales-mix line that closes the product list ("other, total").
SALES_MIX_END = "기타(계)"

# Market-share line holding the total.
MARKET_SHARE_TOTAL = "전체"


def _primary(spark: SparkSession, root: str) -> DataFrame:
    return primary_basis(spark, root)


# ---------------------------------------------------------------- ratios

RATIO_KEY = ["code", "basis_raw", "frequency", "period", "item"]
INVESTMENT_KEY = ["code", "basis_raw", "period", "item"]
LOAD_COLUMNS = ["num", "loaded_at", "batch_id", "ordinal"]


def ratio_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loaded ratio rows with clean labels, parsed values and months (all loads)."""
    return (with_parsed_value(metric_source(spark, root, "ratio"))
            .withColumn("period", slash_month("period"))
            .where(F.col("period").isNotNull())
            .withColumn("item", clean_item_label("item"))
            .withColumn("basis_raw", F.trim("basis"))
            .select(*RATIO_KEY, *LOAD_COLUMNS))


def ratio_history_from(rows: DataFrame) -> DataFrame:
    """Newest load per ratio key; ``rows`` are loaded rows or a stored history."""
    newest = pick_per_key(rows, RATIO_KEY, LOAD_ORDER, LOAD_COLUMNS)
    return newest.select(*RATIO_KEY, F.col("num").alias("value"), "loaded_at")


def ratio_history(spark: SparkSession, root: str) -> DataFrame:
    """Parsed long ratio rows, newest load per (code, raw basis, frequency, period, item)."""
    return ratio_history_from(ratio_rows(spark, root))


def ratio_series_from(history: DataFrame, primary: DataFrame, tracked: DataFrame) -> DataFrame:
    """Ratios on the primary basis, prior-year items restated, zeros dropped, scaled."""
    rows = (history.withColumn("basis", canonical_basis("basis_raw"))
            .transform(lambda d: keep_primary_basis(d, primary))
            .join(tracked, "code", "left_semi")
            .where(F.col("value") != 0))
    prior = F.col("item").endswith(PRIOR_YEAR_SUFFIX)
    restated = rows.select(
        "code", "basis", "frequency",
        F.when(prior, F.add_months("period", -12)).otherwise(F.col("period")).alias("period"),
        F.when(prior, F.expr(f"left(item, length(item) - {len(PRIOR_YEAR_SUFFIX)})"))
         .otherwise(F.col("item")).alias("item"),
        "value")
    mean = (restated.groupBy("code", "basis", "frequency", "period", "item")
            .agg(steady_mean("value").alias("value")))
    percent = contains_any(F.col("item"), RATIO_PERCENT_WORDS) & ~F.col("item").contains(RATIO_NOT_PERCENT)
    return mean.withColumn("value", F.when(percent, F.col("value") / 100).otherwise(F.col("value")))


def ratio_series(spark: SparkSession, root: str) -> DataFrame:
    """Ratio series on each company's primary basis."""
    return ratio_series_from(ratio_history(spark, root), _primary(spark, root),
                             universe(spark, root))


def ratio_wide(spark: SparkSession, root: str) -> DataFrame:
    """The ratio series as one row per company, basis, frequency and period."""
    return pivot_metrics(ratio_series(spark, root), ["code", "basis", "frequency", "period"], "item", "value")


def ratio_latest_from(series: DataFrame) -> DataFrame:
    """Latest and comparison-slot ratio values per company, basis and item."""
    ranked = rank_periods(series, ["code", "basis", "frequency"], max_rank=5)
    slot_map = F.create_map(*[F.lit(x) for (f, r), s in RATIO_SLOTS.items()
                              for x in (f"{f}|{r}", s)])
    slot = F.try_element_at(slot_map, F.concat_ws("|", "frequency",
                                                  F.col("period_rank").cast("string")))
    return (ranked.withColumn("slot", slot).where(F.col("slot").isNotNull())
            .select("code", "basis", "item", "slot", "period", "value"))


def ratio_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest-quarter, year-ago-quarter, year-to-date and last-full-year ratio
    values per company, basis and item (see ``RATIO_SLOTS``)."""
    return ratio_latest_from(ratio_series(spark, root))


# ------------------------------------------------------- other metric pages

def investment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loaded investment-ratio rows with unit-free labels and parsed values."""
    return (with_parsed_value(metric_source(spark, root, "investment"))
            .withColumn("item", strip_units("item"))
            .withColumn("period", slash_month("period"))
            .withColumn("basis_raw", F.trim("basis"))
            .select(*INVESTMENT_KEY, *LOAD_COLUMNS))


def investment_history_from(rows: DataFrame) -> DataFrame:
    """The raw investment history: newest load per (code, raw basis, period, item)."""
    return pick_per_key(rows, INVESTMENT_KEY, LOAD_ORDER, LOAD_COLUMNS)


def investment_ratios_from(history: DataFrame, primary: DataFrame, tracked: DataFrame) -> DataFrame:
    """Investment ratios on the primary basis for tracked companies, payout scaled."""
    scaled = F.when(contains_any(F.col("item"), INVESTMENT_PERCENT_WORDS),
                    F.col("num") / 100).otherwise(F.col("num"))
    out = (history.withColumn("basis", canonical_basis("basis_raw"))
           .transform(lambda d: keep_primary_basis(d, primary))
           .join(tracked, "code", "left_semi"))
    return out.select("code", "basis", "basis_raw", "period", "item", scaled.alias("value"))


def investment_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per-share values and multiples on the primary basis, payout scaled."""
    return investment_ratios_from(investment_history_from(investment_rows(spark, root)),
                                  _primary(spark, root), universe(spark, root))


def highlights(spark: SparkSession, root: str) -> DataFrame:
    """Highlights keyed by the raw period label, so estimates and actuals coexist."""
    rows = (with_parsed_value(metric_source(spark, root, "highlight"))
            .withColumn("basis", canonical_basis("basis"))
            .withColumn("period_label", F.col("period")))
    key = ["code", "basis", "frequency", "period_label", "item"]
    newest = pick_per_key(rows, key, LOAD_ORDER, ["num", "loaded_at", "batch_id", "ordinal"])
    scaled = F.when(F.col("item").contains("%"), F.col("num") / 100).otherwise(F.col("num"))
    out = keep_primary_basis(newest, _primary(spark, root))
    return out.select("code", "basis", "frequency", "period_label",
                      slash_month("period_label").alias("period"),
                      is_estimate("period_label").alias("is_estimate"),
                      "item", scaled.alias("value"))


def cost_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Cost-of-sales and SG&A ratios per company and period on the primary basis."""
    rows = (with_parsed_value(metric_source(spark, root, "cost"))
            .withColumn("period", slash_month("period"))
            .withColumn("basis", canonical_basis("basis")))
    key = ["code", "basis", "period", "item"]
    newest = pick_per_key(rows, key, LOAD_ORDER, ["num", "loaded_at", "batch_id", "ordinal"])
    kept = keep_primary_basis(newest, _primary(spark, root))
    return (kept.where(F.col("item").isin(list(COST_ITEMS)))
            .groupBy("code", "basis", "period")
            .agg(*[F.max(F.when(F.col("item") == item, F.col("num") / 100)).alias(name)
                   for item, name in COST_ITEMS.items()]))


def export_split(spark: SparkSession, root: str) -> DataFrame:
    """Domestic and export shares by sales type and product on the primary basis.

    A load whose values are all blank still says which products exist: it
    keeps one zero row per product, period and channel.
    """
    rows = (metric_source(spark, root, "export")
            .withColumn("num", parse_value("value")))
    per_load = Window.partitionBy("code", "batch_id")
    rows = rows.withColumn("_all_blank", F.max(F.col("num").isNotNull()).over(per_load) == F.lit(False))
    present = rows.where(F.col("num").isNotNull())
    cell = ["code", "batch_id", "group_label", "item", "period", "channel"]
    blank = pick_per_key(rows.where(F.col("_all_blank")), cell, (("ordinal", "asc"),),
                         ["basis", "loaded_at", "ordinal"]).withColumn("num", F.lit(0.0))
    both = present.select(*cell, "basis", "loaded_at", "ordinal", "num").unionByName(blank)
    prepared = (both.withColumn("period", slash_month("period"))
                .withColumn("basis", canonical_basis("basis")))
    key = ["code", "basis", "period", "group_label", "item", "channel"]
    newest = pick_per_key(prepared, key, LOAD_ORDER, ["num", "loaded_at", "batch_id", "ordinal"])
    kept = keep_primary_basis(newest, _primary(spark, root))
    return (kept.where(F.col("channel").isin(list(EXPORT_CHANNELS)))
            .groupBy("code", "basis", "period", F.col("group_label").alias("sales_type"),
                     F.col("item").alias("product"))
            .agg(*[F.max(F.when(F.col("channel") == ch, F.col("num") / 100)).alias(name)
                   for ch, name in EXPORT_CHANNELS.items()]))


def sales_mix(spark: SparkSession, root: str) -> DataFrame:
    """Latest revenue share by product; products missing from newer pages keep theirs.

    Within each load only the latest period counts, and only the lines above
    the closing "other, total" line.
    """
    rows = metric_source(spark, root, "sales_mix").withColumn("period", slash_month("period"))
    per_load = Window.partitionBy("code", "batch_id")
    rows = rows.withColumn("_latest", F.max("period").over(per_load)).where(
        F.col("period") == F.col("_latest"))
    end_at = F.min(F.when(F.col("item") == SALES_MIX_END, F.col("ordinal"))).over(per_load)
    rows = rows.withColumn("_end", end_at).where(
        F.col("_end").isNull() | (F.col("ordinal") < F.col("_end")))
    rows = with_parsed_value(rows)
    newest = pick_per_key(rows, ["code", "item"], LOAD_ORDER,
                          ["num", "period", "loaded_at", "batch_id", "ordinal"])
    return newest.select("code", F.col("item").alias("product"),
                         (F.col("num") / 100).alias("share"), F.col("period").alias("as_of"))


def market_share(spark: SparkSession, root: str) -> DataFrame:
    """Market share by product, without blanks or the total line."""
    rows = (with_parsed_value(metric_source(spark, root, "market_share"))
            .where(F.col("item") != MARKET_SHARE_TOTAL))
    newest = pick_per_key(rows, ["code", "item"], LOAD_ORDER,
                          ["num", "loaded_at", "batch_id", "ordinal"])
    return newest.select("code", F.col("item").alias("product"),
                         (F.col("num") / 100).alias("share"))
