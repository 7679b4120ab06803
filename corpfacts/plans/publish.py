"""Write-side steps: stored histories, labelled snapshots, wide tables and exports.

Every stored table is versioned (see ``sources.sinks``): a step reads the
current version, merges what was loaded, and writes the next version, so
the version being read is never overwritten and a repeated step is
harmless.  Histories keep the load-order columns so later loads can be
merged with the same newest-wins rule.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.operators.history import LOAD_ORDER, pick_per_key
from corpfacts.operators.reshape import pivot_metrics
from corpfacts.plans import (companies, company_pages, downloads, earnings, indicators, market, pages, ratios,
                             statements, texts)
from corpfacts.plans.common import universe
from corpfacts.plans.facts import prepare_statement_rows, statement_rows
from corpfacts.sources.schemas import RAW_SCHEMAS
from corpfacts.sources.sinks import (buckets_in, current_version, export_table, read_buckets, read_current,
                                     write_buckets, write_snapshot, write_table)
from corpfacts.sources.tables import read_snapshots, read_table


def merge_into(spark: SparkSession, path: str, loaded: DataFrame, keys: Sequence[str],
               order=LOAD_ORDER) -> DataFrame:
    """Upsert ``loaded`` into the stored history at ``path``; returns all of it.

    Only the buckets of companies in the load are read and written anew.
    """
    return _merge(spark, path, loaded, lambda rows: pick_per_key(rows, keys, order, spread=True))


def _merge(spark: SparkSession, path: str, loaded: DataFrame,
           reduce_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store what ``reduce_rows`` keeps of the loaded rows and those of the same buckets."""
    touched = buckets_in(loaded)
    stored = read_buckets(spark, path, touched)
    rows = loaded if stored is None else loaded.unionByName(stored, allowMissingColumns=True)
    write_buckets(reduce_rows(rows), path, touched)
    return read_current(spark, path)


def publish_wide(long: DataFrame, index: Sequence[str], name, value: str, path: str) -> DataFrame:
    """Write ``long`` as one column per measure name with a value."""
    named = long.select(F.struct(*index).alias("_index"), F.col(value), name.alias("_name"))
    wide = pivot_metrics(named, ["_index"], "_name", value)
    write_table(wide.select("_index.*", *[f"`{c}`" for c in wide.columns if c != "_index"]), path)
    return read_current(long.sparkSession, path)


# ---------------------------------------------------------------- companies

def store_company_tables(spark: SparkSession, root: str, out: str) -> None:
    """Write the listings, registry, master, industry peers, classes and profile tables."""
    write_table(companies.listings_master(spark, root), os.path.join(out, "listings"))
    write_table(companies.registry_companies(spark, root), os.path.join(out, "registry_companies"))
    write_table(companies.company_master(spark, root), os.path.join(out, "company_master"))
    write_table(companies.industry_peers(spark, root), os.path.join(out, "industry_peers"))
    write_table(companies.industry_classes(spark, root), os.path.join(out, "industry_classes"))
    write_table(companies.company_profile(spark, root), os.path.join(out, "company_profile"))


def upsert_texts(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Upsert descriptions, summaries and narratives into their stored histories."""
    loaded = read_table(spark, root, "company_texts")
    published = {}
    for kind, build in (("description", texts.company_descriptions_from),
                        ("summary", texts.business_summary_from),
                        ("narrative", texts.narratives_from)):
        path = os.path.join(out, f"{kind}_history")
        history = merge_into(spark, path, texts.text_history_from(loaded, kind), texts.TEXT_KEYS[kind],
                             texts.TEXT_ORDER)
        published[kind] = build(history)
    return published


# --------------------------------------------------------------- fact pages

def upsert_statement_history(spark: SparkSession, root: str, path: str,
                             loaded: DataFrame | None = None) -> DataFrame:
    """Merge statement lines into the stored history; returns its tracked companies.

    ``loaded`` are lines as crawled, the stored ones if not given.
    """
    rows = prepare_statement_rows(statement_rows(spark, root) if loaded is None else loaded)
    history = merge_into(spark, path, rows, statements.STATEMENT_KEY)
    return (history.join(universe(spark, root), "code", "left_semi").select(*statements.HISTORY_COLUMNS))


def upsert_ratio_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    stored = merge_into(spark, path, ratios.ratio_rows(spark, root), ratios.RATIO_KEY)
    return ratios.ratio_history_from(stored)


def upsert_indicator_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    stored = merge_into(spark, path, indicators.indicator_rows(spark, root), indicators.INDICATOR_KEY)
    return indicators.indicator_history_from(stored)


def upsert_investment_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    return merge_into(spark, path, ratios.investment_rows(spark, root), ratios.INVESTMENT_KEY)


def upsert_earnings_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Merge loaded earnings; each period keeps all items of its newest load."""
    return _merge(spark, path, earnings.earnings_rows(spark, root), earnings.earnings_history_from)


# ------------------------------------------------------------------ market

def store_price_batches(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store each price batch under its label, then export the combined history.

    Writing with dynamic partition overwrite replaces exactly the batches
    being reloaded; other labels stay as they were.
    """
    snapshots = os.path.join(out, "price_batches")
    bars = read_table(spark, root, "price_bars")
    (bars.withColumn("snapshot_id", F.format_string("%012d", F.col("batch_id")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").parquet(snapshots))
    stored = read_snapshots(spark, snapshots, RAW_SCHEMAS["price_bars"]).drop("snapshot_id")
    combined = market.price_history_from(stored, universe(spark, root))
    export_table(combined, os.path.join(out, "price_history_export"))
    return combined


def store_price_batch(bars: DataFrame, out: str, label: str) -> None:
    """Store one delivered batch under ``label`` (a reload of the label replaces it)."""
    write_snapshot(bars, os.path.join(out, "price_batches"), label)


def update_valuations(spark: SparkSession, root: str, out: str) -> DataFrame:
    """List days still to download, upsert valuations, export the table for BI."""
    write_table(market.missing_trade_days(spark, root), os.path.join(out, "missing_trade_days"))
    lines = market.market_lines(spark, root, "valuation")
    loaded = market.valuation_rows(lines).join(universe(spark, root), "code", "left_semi")
    history = merge_into(spark, os.path.join(out, "valuation_history"), loaded,
                         ["trade_date", "code", "name"], (("file_name", "desc"), ("line_no", "desc")))
    table = history.select(*market.VALUATION_COLUMNS)
    export_table(table, os.path.join(out, "valuation_export"))
    return table


def append_new_highs(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Add supplied new highs to the stored history without repeats."""
    path = os.path.join(out, "new_high_history")
    rows = market.new_highs(spark, root)
    if current_version(spark, path) is not None:
        rows = rows.unionByName(read_current(spark, path))
    write_table(rows.distinct(), path)
    return read_current(spark, path)


def write_flow_history(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the investor-flow history read from the downloaded lines."""
    path = os.path.join(out, "investor_flows")
    write_table(market.investor_flows(spark, root), path)
    return read_current(spark, path)


# ------------------------------------------------------------------- pages

def store_page_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every cell of parseable pages, and unparseable pages to the rejects table."""
    stored = read_table(spark, root, "web_pages")
    write_table(pages.page_rejects_from(stored), os.path.join(out, "page_rejects"))
    write_table(pages.page_cells_from(stored), os.path.join(out, "page_cells"))
    return read_current(spark, os.path.join(out, "page_cells"))


def load_company_pages(spark: SparkSession, root: str, out: str) -> None:
    """Load stored company pages: statements into their history, five-year and recent
    indicators as labelled snapshots, and pages that cannot be read into the rejects table.

    A page counts as one batch.  The label of a snapshot is the time of its newest page.
    """
    stored = company_pages.company_pages(spark, root)
    write_table(pages.page_rejects_from(stored), os.path.join(out, "company_page_rejects"))
    rows = company_pages.statement_page_rows_from(stored).withColumnRenamed("page_id", "batch_id")
    upsert_statement_history(spark, root, os.path.join(out, "statement_history"), rows)
    metrics = company_pages.metric_page_rows_from(stored).withColumnRenamed("page_id", "batch_id")
    write_table(metrics, os.path.join(out, "metric_rows"))
    found = company_pages.indicator_page_rows_from(stored)
    write_table(found, os.path.join(out, "indicator_rows"))
    listed = read_current(spark, os.path.join(out, "indicator_rows")).where("kind <> 'series'")
    newest = listed.agg(F.date_format(F.max("loaded_at"), "yyyyMMdd_HHmm").alias("label")).first()["label"]
    if newest is not None:
        current = pick_per_key(listed, ["kind", "code", "item"], (("loaded_at", "desc"), ("page_id", "desc")),
                               ["value"])
        write_snapshot(current, os.path.join(out, "indicator_snapshots"), newest)


def load_market_files(spark: SparkSession, root: str, files: DataFrame, out: str) -> None:
    """Load whole CSV files (see ``downloads.read_download_folder``) into flows and valuations.

    Broken lines go to a table of their own.
    """
    write_table(downloads.market_file_import_from(files), os.path.join(out, "market_lines"))
    write_table(downloads.market_file_rejects_from(files), os.path.join(out, "market_line_rejects"))
    lines = read_current(spark, os.path.join(out, "market_lines"))
    write_table(market.investor_flows_from(lines.where("kind = 'flows'")), os.path.join(out, "investor_flows"))
    write_table(market.daily_valuation_from(lines.where("kind = 'valuation'"), universe(spark, root)),
                os.path.join(out, "daily_valuation"))


def store_market_panel(panel: DataFrame, path: str) -> None:
    """Store the daily panel by month, so that a date range reads only its months."""
    write_by = F.date_format("trade_date", "yyyy-MM")
    panel.withColumn("month", write_by).hint("rebalance", "month").write.partitionBy("month").parquet(path)


def read_market_panel(spark: SparkSession, path: str, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Days of a stored panel from one date to another, both included."""
    months = F.col("month").between(f"{from_date:%Y-%m}", f"{to_date:%Y-%m}")
    schema = "code string, trade_date date, " + ", ".join(
        f"{name} {kind}" for name, kind in market.PANEL_COLUMNS.items()) + ", month string"
    return (spark.read.schema(schema).parquet(path)
            .where(months & F.col("trade_date").between(F.lit(from_date), F.lit(to_date))).drop("month"))
