"""Stream-maintained histories equal their batch jobs, whatever the arrival order."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from corpfacts.plans import market, statements
from corpfacts.plans.common import universe
from corpfacts.sources.schemas import RAW_SCHEMAS
from corpfacts.streaming import histories
from tests.conftest import data_dir, rows_of


def land_in_pieces(spark, df, folder, pieces, seed):
    """Write ``df`` as ``pieces`` Parquet files; return their paths shuffled."""
    parts = df.withColumn("_piece", (F.rand(seed) * pieces).cast("int"))
    staged = os.path.join(folder, "staged")
    parts.write.partitionBy("_piece").parquet(staged)
    files = []
    for piece in sorted(os.listdir(staged)):
        if piece.startswith("_piece="):
            sub = os.path.join(staged, piece)
            files += [os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet")]
    random.Random(seed).shuffle(files)
    return files


def deliver(files, landing):
    """Place files into the landing folder (hard links keep it cheap)."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(files):
        os.link(path, os.path.join(landing, f"part-{i:05d}.parquet"))


def test_statement_stream_any_order_and_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    raw = spark.read.schema(RAW_SCHEMAS["statement_rows"]).parquet(
        os.path.join(root, "statement_rows.parquet"))
    files = land_in_pieces(spark, raw, str(tmp_path), pieces=6, seed=7)
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    tracked = universe(spark, root)

    deliver(files[:3], landing)
    histories.statement_stream(spark, landing, tracked, table, checkpoint,
                               files_per_batch=1).awaitTermination()
    # Stopped; more files arrive; the query restarts from its checkpoint.
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(files[3:], start=3):
        os.link(path, os.path.join(landing, f"part-{i:05d}.parquet"))
    histories.statement_stream(spark, landing, tracked, table, checkpoint,
                               files_per_batch=2).awaitTermination()
    # A replay of the same checkpoint with nothing new changes nothing.
    histories.statement_stream(spark, landing, tracked, table, checkpoint).awaitTermination()

    streamed = histories.statement_stream_result(spark, table)
    batch = statements.statement_history_from(raw, tracked)
    assert rows_of(streamed) == rows_of(batch)


def test_late_older_row_never_wins(spark, tmp_path):
    schema = RAW_SCHEMAS["price_bars"]
    import datetime as dt
    day = dt.date(2024, 1, 2)
    newer = spark.createDataFrame([(5, "000001", day, 1.0, 1.0, 1.0, 1.0, 10.0)], schema)
    older = spark.createDataFrame([(4, "000001", day, 9.0, 9.0, 9.0, 9.0, 90.0)], schema)
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    tracked = spark.createDataFrame([("000001",)], "code string")
    newer.coalesce(1).write.parquet(os.path.join(landing, "a"))
    histories.price_stream(spark, os.path.join(landing, "*"), tracked, table, checkpoint).awaitTermination()
    older.coalesce(1).write.parquet(os.path.join(landing, "b"))
    histories.price_stream(spark, os.path.join(landing, "*"), tracked, table, checkpoint).awaitTermination()
    assert rows_of(histories.price_stream_result(spark, table).select("batch_id", "close")) == [(5, 1.0)]


def test_valuation_stream_equals_batch(spark, tmp_path):
    root = data_dir("odd")
    streamed = histories.valuation_stream_table(spark, root, str(tmp_path / "work"))
    assert rows_of(streamed) == rows_of(market.daily_valuation(spark, root))


def test_streams_without_rows_give_empty_tables(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    spark.createDataFrame([], RAW_SCHEMAS["price_bars"]).write.parquet(landing)
    tracked = spark.createDataFrame([("000001",)], "code string")
    histories.price_stream(spark, landing, tracked, table, checkpoint).awaitTermination()
    result = histories.price_stream_result(spark, table)
    assert result.columns[:2] == ["code", "trade_date"] and result.isEmpty()
