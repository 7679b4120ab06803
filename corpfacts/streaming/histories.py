"""Histories kept current by Structured Streaming.

Each micro-batch cleans the arriving rows, reduces them to the winning row per
business key and writes those to ``changes/batch=<id>``.  The current table is
the winner of all batches by the same order, so a row that arrives late with an
older load time never displaces a newer one.  Nothing is held in a state store,
however many keys there are; the log never has more rows than the input.

A batch replayed after a failure rewrites its own folder instead of adding a
copy; the checkpoint records which input files were consumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.operators.history import LOAD_ORDER, pick_per_key
from corpfacts.plans.common import universe
from corpfacts.plans.facts import prepare_statement_rows
from corpfacts.plans.market import PRICE_COLUMNS, VALUATION_COLUMNS, valuation_rows
from corpfacts.plans.statements import HISTORY_COLUMNS, STATEMENT_KEY
from corpfacts.sources.files import is_folder
from corpfacts.sources.schemas import RAW_SCHEMAS
from corpfacts.sources.tables import table_path

CHANGES = "changes"
BATCH = "batch"
NO_BATCH = -1


def stream_source(spark: SparkSession, path: str, table: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """A file stream with the raw table's declared schema.

    ``path`` is a landing folder whose new Parquet files are picked up as
    they arrive, or a single stored table file (a path ending in
    ``.parquet`` that is not a folder), which is read from its folder with
    a file-name filter.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_keyed_stream(rows: DataFrame, keys, order, payload, target: str,
                     checkpoint: str, available_now: bool = True):
    """Start logging the newest row per key of each batch; returns the streaming query.

    The log keeps the order columns too, so it can be merged with the same rule.
    """
    changes = os.path.join(target, CHANGES)
    columns = list(dict.fromkeys([*payload, *(name for name, _ in order)]))

    def write(batch: DataFrame, batch_id: int) -> None:
        (pick_per_key(batch, keys, order, columns, spread=True)
         .write.mode("overwrite").parquet(f"{changes}/{BATCH}={batch_id}"))

    # A batch without rows names the columns, so a stream that got none reads as empty.
    no_rows = rows.sparkSession.createDataFrame([], rows.schema)
    write(no_rows, NO_BATCH)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_keyed_result(spark: SparkSession, target: str, keys, order, payload) -> DataFrame:
    """The current table: the newest change of every key across micro-batches."""
    changes = spark.read.parquet(os.path.join(target, CHANGES))
    return pick_per_key(changes, keys, order, list(payload), spread=True).select(*keys, *payload)


# ------------------------------------------------------------ statements

def statement_stream(spark: SparkSession, source_path: str, universe_df: DataFrame,
                     target: str, checkpoint: str, files_per_batch: int | None = None,
                     available_now: bool = True):
    """Maintain the statement history from statement lines arriving as files."""
    rows = prepare_statement_rows(stream_source(spark, source_path, "statement_rows",
                                                files_per_batch))
    rows = rows.join(universe_df, "code", "left_semi")
    payload = [c for c in HISTORY_COLUMNS if c not in STATEMENT_KEY]
    return run_keyed_stream(rows, STATEMENT_KEY, LOAD_ORDER, payload, target, checkpoint,
                            available_now)


def statement_stream_result(spark: SparkSession, target: str) -> DataFrame:
    payload = [c for c in HISTORY_COLUMNS if c not in STATEMENT_KEY]
    return read_keyed_result(spark, target, STATEMENT_KEY, LOAD_ORDER, payload).select(
        *HISTORY_COLUMNS)


def statement_stream_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the statement stream over the stored lines to completion; return the history."""
    from corpfacts.session import fresh_folder
    work = work or fresh_folder(spark, "statement-stream")
    query = statement_stream(spark, table_path(root, "statement_rows"), universe(spark, root),
                             os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return statement_stream_result(spark, os.path.join(work, "table"))


# ---------------------------------------------------------------- prices

PRICE_ORDER = (("batch_id", "desc"),) + tuple((c, "desc") for c in PRICE_COLUMNS)
PRICE_PAYLOAD = PRICE_COLUMNS + ["batch_id"]


def price_stream(spark: SparkSession, source_path: str, universe_df: DataFrame, target: str,
                 checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Maintain the daily price history from price batches arriving as files."""
    bars = (stream_source(spark, source_path, "price_bars", files_per_batch)
            .join(universe_df, "code", "left_semi"))
    return run_keyed_stream(bars, ["code", "trade_date"], PRICE_ORDER, PRICE_PAYLOAD,
                            target, checkpoint, available_now)


def price_stream_result(spark: SparkSession, target: str) -> DataFrame:
    return read_keyed_result(spark, target, ["code", "trade_date"], PRICE_ORDER, PRICE_PAYLOAD)


def price_stream_latest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the price stream over the stored bars to completion; return the history."""
    from corpfacts.session import fresh_folder
    work = work or fresh_folder(spark, "price-stream")
    query = price_stream(spark, table_path(root, "price_bars"), universe(spark, root),
                         os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return price_stream_result(spark, os.path.join(work, "table"))


# ------------------------------------------------------------- valuations

VALUATION_KEY = ["trade_date", "code", "name"]
VALUATION_ORDER = (("file_name", "desc"), ("line_no", "desc"))
VALUATION_PAYLOAD = [c for c in VALUATION_COLUMNS if c not in VALUATION_KEY]


def valuation_stream(spark: SparkSession, source_path: str, universe_df: DataFrame, target: str,
                     checkpoint: str, files_per_batch: int | None = None,
                     available_now: bool = True):
    """Maintain the daily valuation table from downloaded lines arriving as files."""
    lines = (stream_source(spark, source_path, "market_files", files_per_batch)
             .where(F.col("kind") == "valuation"))
    rows = valuation_rows(lines).join(universe_df, "code", "left_semi")
    return run_keyed_stream(rows, VALUATION_KEY, VALUATION_ORDER, VALUATION_PAYLOAD, target,
                            checkpoint, available_now)


def valuation_stream_result(spark: SparkSession, target: str) -> DataFrame:
    return (read_keyed_result(spark, target, VALUATION_KEY, VALUATION_ORDER, VALUATION_PAYLOAD)
            .select(*VALUATION_COLUMNS))


def valuation_stream_table(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the valuation stream over the stored lines to completion; return the table."""
    from corpfacts.session import fresh_folder
    work = work or fresh_folder(spark, "valuation-stream")
    query = valuation_stream(spark, table_path(root, "market_files"), universe(spark, root),
                             os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return valuation_stream_result(spark, os.path.join(work, "table"))
