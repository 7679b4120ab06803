"""Entering statement crawls into the stored history, with a log of what each one did."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.functions.values import parse_value
from corpfacts.operators.history import pick_per_key
from corpfacts.plans.common import universe
from corpfacts.plans.facts import prepare_statement_rows, statement_rows
from corpfacts.plans.publish import merge_into
from corpfacts.plans.statements import HISTORY_COLUMNS, STATEMENT_KEY
from corpfacts.session import fresh_folder
from corpfacts.sources.sinks import buckets_in, has_table, read_buckets, read_current

HISTORY, LOG = "statement_history", "statement_load_log"
LOG_COLUMNS = ["batch_id", "code", "loaded_at", "rows", "missing", "added", "changed", "unchanged", "history_rows"]


def load_log_entries(crawls: DataFrame, stored: DataFrame) -> DataFrame:
    """What each crawl adds to, changes in and confirms of the ``stored`` history.

    Each account line is compared with the same line's crawl before, or with the stored
    history if there is none, so crawls of one delivery count as if entered one by one.
    Repeats within a crawl count once and missing values not at all.
    """
    load = ["batch_id", "code"]
    sizes = crawls.groupBy(*load).agg(F.max("loaded_at").alias("loaded_at"), F.count("*").alias("rows"),
                                      F.count_if(parse_value("value").isNull()).alias("missing"))
    crawled = prepare_statement_rows(crawls)
    both = (crawled.withColumn("is_new", F.lit(True))
            .unionByName(stored.select(*crawled.columns, F.lit(False).alias("is_new"))))
    # Shuffled once by account line: dropping repeats and comparing with the crawl before both work on that.
    lines = pick_per_key(both.repartition(*STATEMENT_KEY), [*STATEMENT_KEY, "batch_id", "is_new"],
                         (("ordinal", "asc"),), ["value", "loaded_at"])
    before = F.lag("value").over(Window.partitionBy(*STATEMENT_KEY).orderBy("loaded_at", "batch_id"))
    paired = lines.withColumn("before", before).where("is_new")
    known, same = F.col("before").isNotNull(), F.col("before") == F.col("value")
    effects = paired.groupBy(*load).agg(F.count_if(~known).alias("added"), F.count_if(known & ~same).alias("changed"),
                                        F.count_if(known & same).alias("unchanged"))
    held = stored.groupBy("code").agg(F.count("*").alias("held"))
    so_far = Window.partitionBy("code").orderBy("loaded_at", "batch_id")
    return (sizes.join(effects, load, "left").join(held, "code", "left").fillna(0)
            .withColumn("history_rows", F.col("held") + F.sum("added").over(so_far)).select(*LOG_COLUMNS))


def load_statement_crawls(spark: SparkSession, crawls: DataFrame, tracked: DataFrame, out: str) -> None:
    """Enter crawls of tracked companies into the history and the log below ``out``.

    Only buckets of the crawled companies are read and written.  Crawls that the log knows
    are not logged again, and entering their rows once more changes nothing, so a load cut
    short is finished by repeating it.  Deliver crawls in the order of their load times.
    """
    history, log = os.path.join(out, HISTORY), os.path.join(out, LOG)
    crawls = crawls.join(tracked, "code", "left_semi")
    touched = buckets_in(crawls)
    stored = read_buckets(spark, history, touched)
    fresh = crawls
    if has_table(spark, log):
        fresh = crawls.join(spark.read.parquet(log).select("batch_id", "code"), ["batch_id", "code"], "left_anti")
    lines = prepare_statement_rows(crawls)
    entries = load_log_entries(fresh, lines.limit(0) if stored is None else stored)
    entries.write.mode("append").parquet(log)
    merge_into(spark, history, lines, STATEMENT_KEY)


def statement_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Load all stored statement crawls into a new history and report what each one did.

    Crawls arrive in yearly deliveries, each entered by one write.  A crawl counts as
    loaded when its last row was.
    """
    rows = statement_rows(spark, root)
    out, tracked = fresh_folder(spark, "statement-loads"), universe(spark, root)
    # Stored, this small table has a known size, so that joining it need not shuffle the rows.
    times = os.path.join(out, "load_times")
    rows.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at")).write.parquet(times)
    loaded = spark.read.parquet(times)
    crawls = rows.drop("loaded_at").join(loaded, "batch_id")
    year = F.date_trunc("year", "loaded_at")
    years = sorted(row[0] for row in loaded.select(year).distinct().collect())
    for start in years or [None]:
        load_statement_crawls(spark, crawls.where(year == F.lit(start)), tracked, out)
    return spark.read.parquet(os.path.join(out, LOG)).select(*LOG_COLUMNS)


def stored_statement_history(spark: SparkSession, out: str) -> DataFrame:
    """The history kept below ``out`` by :func:`load_statement_crawls`."""
    return read_current(spark, os.path.join(out, HISTORY)).select(*HISTORY_COLUMNS)
