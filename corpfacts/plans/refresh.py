"""Refresh every fundamentals table in dependency order, resumably.

Each step merges what was loaded into its stored tables (see ``publish``)
and then records a marker for the run; a refresh that stopped half-way is
restarted with the same ``run_id`` and skips the steps already marked.
Later steps read earlier outputs back from storage instead of recomputing
them, which also keeps every plan short.  The screening table is built
once, last, and exported as Parquet and CSV.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.plans import earnings, indicators, ratios, publish
from corpfacts.plans.common import universe
from corpfacts.plans.screening import screening_table_from, screening_wide
from corpfacts.session import work_root
from corpfacts.sources.files import fingerprint
from corpfacts.sources.schemas import RAW_SCHEMAS
from corpfacts.sources.sinks import export_table, has_table, read_current, write_table
from corpfacts.sources.tables import table_path

STEPS = ("companies", "texts", "earnings", "indicators", "statements", "investment", "ratios",
         "highlights", "dupont", "screening")


def refresh_fundamentals_into(spark: SparkSession, root: str, out: str,
                              run_id: str = "current") -> DataFrame:
    """Run every job into ``out`` (skipping steps this run already finished).

    Returns the screening table as stored.
    """
    markers = os.path.join(out, "_steps", run_id)

    def table(name):
        return read_current(spark, os.path.join(out, name))

    def write(df, name):
        write_table(df, os.path.join(out, name))

    def run(step, action):
        marker = os.path.join(markers, step)
        if not has_table(spark, marker):
            action()
            spark.createDataFrame([(step,)], "step string").write.mode("overwrite").parquet(marker)

    tracked = universe(spark, root)

    run("companies", lambda: publish.store_company_tables(spark, root, out))
    run("texts", lambda: publish.upsert_texts(spark, root, out))

    def earnings_step():
        history = publish.upsert_earnings_history(spark, root, os.path.join(out, "earnings_history"))
        write(earnings.earnings_series_from(history, tracked), "earnings_series")
        series = table("earnings_series")
        write(earnings.primary_basis_from(series), "primary_basis")
        write(earnings.earnings_latest_from(series, table("primary_basis")), "earnings_latest")
        publish.publish_wide(table("earnings_latest"), ["code"], F.concat("item", "block"), "value",
                             os.path.join(out, "earnings_latest_wide"))
        master = table("company_master").select("code", "company_key", "name", "market", "industry")
        publish.publish_wide(series.join(master, "code"),
                             ["code", "company_key", "name", "market", "industry", "basis",
                              "basis_raw", "frequency", "period", "is_estimate"],
                             F.col("item"), "value", os.path.join(out, "earnings_series_wide"))
    run("earnings", earnings_step)

    def indicator_step():
        history = publish.upsert_indicator_history(spark, root, os.path.join(out, "indicator_history"))
        write(indicators.indicator_series_from(history, indicators.fiscal_months(spark, root)),
              "indicator_series")
        series = table("indicator_series").join(tracked, "code", "left_semi")
        five = indicators.five_year_latest(spark, root).join(tracked, "code", "left_semi")
        write(indicators.long_term_from(series, five), "long_term_indicators")
        publish.publish_wide(table("long_term_indicators"), ["code"], F.col("measure"), "value",
                             os.path.join(out, "long_term_indicators_wide"))
    run("indicators", indicator_step)

    run("statements", lambda: publish.upsert_statement_history(
        spark, root, os.path.join(out, "statement_history")))

    def investment_step():
        history = publish.upsert_investment_history(spark, root, os.path.join(out, "investment_history"))
        write(ratios.investment_ratios_from(history, table("primary_basis"), tracked),
              "investment_ratios")
        profile = table("company_profile").select("code", "name", "market", "industry")
        publish.publish_wide(table("investment_ratios").join(profile, "code"),
                             ["code", "name", "market", "industry", "basis", "period"],
                             F.col("item"), "value", os.path.join(out, "investment_ratios_wide"))
    run("investment", investment_step)

    def ratio_step():
        history = publish.upsert_ratio_history(spark, root, os.path.join(out, "ratio_history"))
        write(ratios.ratio_series_from(history, table("primary_basis"), tracked), "ratio_series")
        publish.publish_wide(table("ratio_series"), ["code", "basis", "frequency", "period"],
                             F.col("item"), "value", os.path.join(out, "ratio_series_wide"))
        write(ratios.ratio_latest_from(table("ratio_series")), "ratio_latest")
        publish.publish_wide(table("ratio_latest"), ["code", "basis"],
                             F.concat("item", F.lit(" _"), "slot"), "value",
                             os.path.join(out, "ratio_latest_wide"))
    run("ratios", ratio_step)

    def highlight_step():
        write(ratios.highlights(spark, root), "highlights")
        publish.publish_wide(table("highlights"),
                             ["code", "basis", "frequency", "period_label", "period", "is_estimate"],
                             F.col("item"), "value", os.path.join(out, "highlights_wide"))
    run("highlights", highlight_step)

    run("dupont", lambda: write(indicators.dupont_snapshot(spark, root), "dupont_snapshot"))

    def screening_step():
        write(screening_table_from(table("long_term_indicators"), table("earnings_latest"),
                                   table("ratio_latest"), table("dupont_snapshot"),
                                   table("company_profile")), "screening_table")
        export_table(screening_wide(table("screening_table")), os.path.join(out, "screening_export"))
    run("screening", screening_step)
    return table("screening_table")


def unfinished_run(spark: SparkSession, root: str, out: str) -> str:
    """Id of the run to go on with: one stopped over the same raw files, else a new one."""
    inputs = fingerprint(spark, [table_path(root, name) for name in sorted(RAW_SCHEMAS)])
    number = 0
    while has_table(spark, os.path.join(out, "_steps", f"{inputs}-{number}", STEPS[-1])):
        number += 1
    return f"{inputs}-{number}"


def refresh_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the tables kept for ``root`` in the session's shared work folder.

    A refresh that was stopped continues after its last finished step, unless the
    raw files have changed since.  Run one refresh of a ``root`` at a time.
    """
    kept = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    out = os.path.join(work_root(spark), f"refresh-{kept}")
    return refresh_fundamentals_into(spark, root, out, unfinished_run(spark, root, out))
