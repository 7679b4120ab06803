"""Long-term indicators: history, cleaned series, trimmed means, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.functions.periods import korean_month
from corpfacts.functions.values import parse_value
from corpfacts.operators.history import LOAD_ORDER, pick_per_key
from corpfacts.operators.reshape import rank_periods, steady_mean, trimmed_mean
from corpfacts.plans.common import universe
from corpfacts.plans.earnings import ANNUAL, QUARTERLY, TRAILING, contains_any
from corpfacts.plans.facts import metric_source, with_parsed_value
from corpfacts.functions.values import digits_number
from corpfacts.sources.tables import read_table

# Indicator items renamed to their full names: dividend yield, dividend per
# share, EPS (separate), EPS (controlling interest), BPS (equity method).
INDICATOR_RENAMES = {
    "시가": "시가배당률",
    "주당": "주당배당금",
    "주당순이익(EPS,개별)": "EPS (개별)",
    "주당순이익(EPS,연결지배)": "EPS (연결지배)",
    "주당순자산(지분법)": "BPS (지분법)",
}

# Indicator items given in percent: ROE and rates (률).
INDICATOR_PERCENT_WORDS = ["ROE", "률"]

# The eight long-term metrics: PER, PBR, ROE, net margin, operating margin,
# two EPS and BPS.
LONG_TERM_METRICS = ["PER", "PBR", "ROE", "순이익률", "영업이익률",
                     "EPS (개별)", "EPS (연결지배)", "BPS (지분법)"]

# Measure suffixes: trimmed means of trailing-twelve-month and annual rows.
TRIMMED_SUFFIX = {TRAILING: "_10Q", ANNUAL: "_10Y"}
# Measure suffixes of the latest values per frequency.
LATEST_SUFFIX = {TRAILING: "_최근연환산", ANNUAL: "_최근Y", QUARTERLY: "_최근Q"}

# Text form of the DuPont split: ROE = ROS x S/A x A/E.
DUPONT_ITEM = "DuPont ROE"
DUPONT_PATTERN = r"^\s*([^=]+)=\(([^)]*)\)\*\(([^)]*)\)\*\(([^)]*)\)\s*$"
DUPONT_FACTORS = [("ROE_r", 1, True), ("ROS_r", 2, False), ("S/A_r", 3, False), ("A/E_r", 4, False)]

SNAPSHOT_ITEM_SUFFIX = "_r"


INDICATOR_KEY = ["code", "frequency", "period_label", "item"]
LOAD_COLUMNS = ["num", "loaded_at", "batch_id", "ordinal"]


def indicator_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loaded indicator rows with parsed values, keyed by the trimmed raw label."""
    return (with_parsed_value(metric_source(spark, root, "indicator"))
            .withColumn("period_label", F.trim("period"))
            .select(*INDICATOR_KEY, *LOAD_COLUMNS))


def indicator_history_from(rows: DataFrame) -> DataFrame:
    """Newest load per indicator key; ``rows`` are loaded rows or a stored history."""
    newest = pick_per_key(rows, INDICATOR_KEY, LOAD_ORDER, LOAD_COLUMNS)
    return newest.select("code", "frequency", "period_label",
                         korean_month("period_label").alias("period"), "item",
                         F.col("num").alias("value"), "loaded_at")


def indicator_history(spark: SparkSession, root: str) -> DataFrame:
    """Trailing, annual and quarterly indicators by raw period label, newest load wins."""
    return indicator_history_from(indicator_rows(spark, root))


def fiscal_months(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal month per code from the newest corporate-list row."""
    corp = (read_table(spark, root, "listings")
            .where((F.col("source") == "corp_list") & F.col("code").isNotNull()))
    newest = pick_per_key(corp, ["code"], LOAD_ORDER, ["fiscal_month", "batch_id", "ordinal", "loaded_at"])
    return newest.select("code", digits_number("fiscal_month").cast("int").alias("fiscal_month"))


def indicator_series_from(history: DataFrame, months: DataFrame) -> DataFrame:
    """Indicator series without partial years, renamed and scaled.

    Among each company's two newest annual periods, a period whose month is
    not the fiscal month is a partial year and is dropped (all of them when
    the fiscal month is unknown but the company is listed).
    """
    rows = history.where(F.col("period").isNotNull())
    annual = rows.where(F.col("frequency") == ANNUAL)
    newest_two = (rank_periods(annual.select("code", "period").distinct(), ["code"], max_rank=2)
                  .join(months, "code", "inner")
                  .where(F.col("fiscal_month").isNull()
                         | (F.month("period") != F.col("fiscal_month")))
                  .select("code", "period", F.lit(ANNUAL).alias("frequency")))
    kept = rows.join(newest_two, ["code", "frequency", "period"], "left_anti")
    rename = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in INDICATOR_RENAMES.items() for x in kv]),
                         F.col("item")),
        F.col("item"))
    renamed = kept.withColumn("item", rename)
    one = pick_per_key(renamed, ["code", "frequency", "period", "item"],
                       (("loaded_at", "desc"), ("period_label", "desc")), ["value"])
    percent = contains_any(F.col("item"), INDICATOR_PERCENT_WORDS)
    return one.select("code", "frequency", "period", "item",
                      F.when(percent, F.col("value") / 100).otherwise(F.col("value")).alias("value"))


def indicator_series(spark: SparkSession, root: str) -> DataFrame:
    """Indicator series per company, frequency and month: partial years and
    month-less labels removed, items renamed to full names, percents scaled."""
    return indicator_series_from(indicator_history(spark, root), fiscal_months(spark, root))


def _snapshot_rows(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, "indicator_snapshots").where(F.col("kind") == kind)


def five_year_latest(spark: SparkSession, root: str) -> DataFrame:
    """Five-year figures per company and item, parsed and scaled.

    Each comes from the newest saved run that has a figure for it, so a company
    missing from the newest run keeps its older ones.
    """
    rows = with_parsed_value(_snapshot_rows(spark, root, "five_year"))
    newest = pick_per_key(rows, ["code", "item"], (("snapshot_id", "desc"), ("num", "desc")), ["num"])
    percent = contains_any(F.col("item"), INDICATOR_PERCENT_WORDS)
    return newest.select("code", F.col("item").alias("measure"),
                         F.when(percent, F.col("num") / 100).otherwise(F.col("num")).alias("value"))


def _metric_rows(series: DataFrame) -> DataFrame:
    return series.where(F.col("item").isin(LONG_TERM_METRICS))


def _suffixed(suffixes: dict) -> F.Column:
    mapping = F.create_map(*[F.lit(x) for kv in suffixes.items() for x in kv])
    return F.concat(F.col("item"), F.try_element_at(mapping, F.col("frequency")))


def long_term_from(series: DataFrame, five_year: DataFrame) -> DataFrame:
    """Trimmed means, latest values per frequency and five-year figures, long."""
    metrics = _metric_rows(series)
    trimmed = (trimmed_mean(metrics.where(F.col("frequency").isin(list(TRIMMED_SUFFIX))),
                            ["code", "frequency", "item"])
               .select("code", _suffixed(TRIMMED_SUFFIX).alias("measure"), "value"))
    newest = rank_periods(series.where(F.col("frequency").isin(list(LATEST_SUFFIX))),
                          ["code", "frequency"], max_rank=1)
    latest = (newest.where(F.col("item").isin(LONG_TERM_METRICS))
              .select("code", _suffixed(LATEST_SUFFIX).alias("measure"), "value"))
    return trimmed.unionByName(latest).unionByName(five_year)


def long_term_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Long-run trimmed means, latest values and five-year figures per company."""
    tracked = universe(spark, root)
    series = indicator_series(spark, root).join(tracked, "code", "left_semi")
    five = five_year_latest(spark, root).join(tracked, "code", "left_semi")
    return long_term_from(series, five)


def trimmed_mean_last10_from(series: DataFrame, periods: int = 10) -> DataFrame:
    """Trimmed means over each company's newest ``periods`` periods per metric."""
    metrics = _metric_rows(series).where(
        F.col("frequency").isin(list(TRIMMED_SUFFIX)) & F.col("value").isNotNull())
    w = Window.partitionBy("code", "frequency", "item").orderBy(F.col("period").desc())
    recent = (metrics.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= periods).drop("_rn"))
    return (trimmed_mean(recent, ["code", "frequency", "item"])
            .select("code", _suffixed(TRIMMED_SUFFIX).alias("measure"), "value"))


def trimmed_mean_last10(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed means of the eight long-term metrics over each company's ten
    newest periods (trailing and annual), for tracked companies."""
    series = indicator_series(spark, root).join(universe(spark, root), "code", "left_semi")
    return trimmed_mean_last10_from(series)


def dupont_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Recent indicators of the newest snapshot, with the DuPont ROE split apart.

    ``12.0%=(8.0%)*(0.75)*(2.00)`` gives ROE 0.12 (a fraction), ROS 8,
    S/A 0.75 and A/E 2; the factors are read, not recomputed.
    """
    rows = _snapshot_rows(spark, root, "recent")
    newest = pick_per_key(rows, ["code", "item"], (("snapshot_id", "desc"), ("value", "desc")),
                          ["value"])
    plain = (newest.where(F.col("item") != DUPONT_ITEM)
             .select("code", F.concat("item", F.lit(SNAPSHOT_ITEM_SUFFIX)).alias("item"),
                     parse_value("value").alias("value")))
    dupont = newest.where((F.col("item") == DUPONT_ITEM) & F.col("value").rlike(DUPONT_PATTERN))
    factors = F.array(*[
        F.struct(F.lit(name).alias("item"),
                 (parse_value(F.regexp_extract("value", DUPONT_PATTERN, group)) /
                  (100 if percent else 1)).alias("value"))
        for name, group, percent in DUPONT_FACTORS])
    split = dupont.select("code", F.inline(factors))
    return plain.unionByName(split).where(F.col("value").isNotNull())


def snapshot_mean_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Five-year indicators averaged over the distinct values of all snapshots."""
    rows = (_snapshot_rows(spark, root, "five_year")
            .select("code", "item", parse_value("value").alias("num"))
            .where(F.col("num").isNotNull())
            .distinct())
    mean = rows.groupBy("code", "item").agg(steady_mean("num").alias("value"))
    percent = contains_any(F.col("item"), INDICATOR_PERCENT_WORDS)
    return mean.select("code", "item",
                       F.when(percent, F.col("value") / 100).otherwise(F.col("value")).alias("value"))
