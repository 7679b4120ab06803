"""Versioned tables, labelled snapshots, exports, CSV folders and the refresh job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpfacts.plans import publish, refresh, screening, statements
from corpfacts.sources.sinks import (buckets_in, current_version, export_table, read_current, stale_folders,
                                     write_snapshot, write_table)
from corpfacts.sources.tables import read_snapshots
from tests.conftest import data_dir, rows_of


def test_versions_never_overwrite_the_table_being_read(spark, tmp_path):
    path = str(tmp_path / "t")
    assert current_version(spark, path) is None
    write_table(spark.createDataFrame([(1,)], "x int"), path)
    current = read_current(spark, path)
    write_table(current.withColumn("x", F.col("x") + 1), path)
    assert current_version(spark, path) == 1
    assert rows_of(read_current(spark, path)) == [(2,)]


def test_an_empty_result_becomes_the_current_version(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1,)], "x int"), path)
    write_table(spark.createDataFrame([], "x int"), path)
    assert read_current(spark, path).schema.names == ["x"]
    assert rows_of(read_current(spark, path)) == []


def test_a_version_cut_short_is_ignored_and_not_reused(spark, tmp_path):
    path = tmp_path / "t"
    write_table(spark.createDataFrame([(1,)], "x int"), str(path))
    (path / "version=1").mkdir()
    assert rows_of(read_current(spark, str(path))) == [(1,)]
    assert write_table(spark.createDataFrame([(2,)], "x int"), str(path)) == 2
    assert rows_of(read_current(spark, str(path))) == [(2,)]


def test_snapshot_labels_replace_only_themselves(spark, tmp_path):
    path = str(tmp_path / "snaps")
    write_snapshot(spark.createDataFrame([(1,)], "x int"), path, "001")
    write_snapshot(spark.createDataFrame([(2,)], "x int"), path, "002")
    write_snapshot(spark.createDataFrame([(3,)], "x int"), path, "001")
    schema = spark.createDataFrame([], "x int").schema
    assert rows_of(read_snapshots(spark, path, schema)) == [(2, "002"), (3, "001")]
    write_snapshot(spark.createDataFrame([], "x int"), path, "001")
    assert rows_of(read_snapshots(spark, path, schema)) == [(2, "002")]


def test_a_small_load_leaves_other_buckets_as_they_are(spark, tmp_path):
    path, rows = tmp_path / "history", "code string, x int, at int"
    order = (("at", "desc"),)
    many = spark.createDataFrame([(f"{code:06}", code, 1) for code in range(300)], rows)
    publish.merge_into(spark, str(path), many, ["code"], order)
    few = spark.createDataFrame([("000007", -7, 2), ("000008", -8, 0), ("999999", 9, 2)], rows)
    merged = publish.merge_into(spark, str(path), few, ["code"], order)
    assert len(list((path / "version=1").glob("bucket=*"))) == len(buckets_in(few)) <= 3
    expected = {f"{code:06}": code for code in range(300)} | {"000007": -7, "999999": 9}
    assert {row.code: row.x for row in merged.collect()} == expected
    assert len(stale_folders(spark, str(path))) == len(set(buckets_in(few)) & set(buckets_in(many)))
    assert rows_of(publish.merge_into(spark, str(path), few.limit(0), ["code"], order)) == rows_of(merged)


def test_export_writes_parquet_and_csv_with_header(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.5)], "code string, value double")
    export_table(df, str(tmp_path / "out"))
    assert rows_of(spark.read.parquet(str(tmp_path / "out" / "parquet"))) == [("a", 1.5)]
    csv = spark.read.option("header", True).csv(str(tmp_path / "out" / "csv"))
    assert csv.columns == ["code", "value"]


def test_refresh_resumes_and_builds_the_screening_table_once(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "refresh")
    first = rows_of(refresh.refresh_fundamentals_into(spark, root, out, run_id="r1"))
    tables = [n for n in os.listdir(out) if not n.startswith("_") and "export" not in n
              and n != "price_batches"]
    versions = {n: current_version(spark, os.path.join(out, n)) for n in tables}
    again = rows_of(refresh.refresh_fundamentals_into(spark, root, out, run_id="r1"))
    assert first == again
    assert all(current_version(spark, os.path.join(out, n)) == v for n, v in versions.items())
    assert first == rows_of(screening.screening_table(spark, root))
    # A new run merges the same loads into the stored histories: nothing changes.
    third = rows_of(refresh.refresh_fundamentals_into(spark, root, out, run_id="r2"))
    assert third == first
    assert current_version(spark, os.path.join(out, "statement_history")) == 1


class Stopped(Exception):
    """Stands for a refresh that ends between two steps."""


def test_a_stopped_refresh_continues_after_its_last_step(spark, tmp_path, monkeypatch):
    # A path of its own keeps these tables apart from those of other refreshes.
    root = str(tmp_path / "raw")
    os.symlink(data_dir("sf0.001"), root)
    done = []

    def stop(*_):
        raise Stopped

    monkeypatch.setattr(publish, "store_company_tables", lambda *_: done.append("companies"))
    monkeypatch.setattr(publish, "upsert_texts", stop)
    for _ in range(2):
        with pytest.raises(Stopped):
            refresh.refresh_fundamentals(spark, root)
    assert done == ["companies"]


def test_a_finished_run_or_changed_files_start_a_new_run(spark, tmp_path):
    root, out = str(tmp_path / "raw"), str(tmp_path / "out")
    rows = spark.createDataFrame([("000001",)], "code string")
    rows.write.parquet(os.path.join(root, "price_bars.parquet"))
    first = refresh.unfinished_run(spark, root, out)
    assert refresh.unfinished_run(spark, root, out) == first
    rows.write.parquet(os.path.join(out, "_steps", first, refresh.STEPS[-1]))
    second = refresh.unfinished_run(spark, root, out)
    rows.write.mode("append").parquet(os.path.join(root, "price_bars.parquet"))
    assert len({first, second, refresh.unfinished_run(spark, root, out)}) == 3


def test_statement_history_upsert_adds_a_version(spark, tmp_path):
    root = data_dir("sf0.001")
    path = str(tmp_path / "statements")
    first = rows_of(publish.upsert_statement_history(spark, root, path))
    assert rows_of(publish.upsert_statement_history(spark, root, path)) == first
    assert current_version(spark, path) == 1
    assert first == rows_of(statements.statement_history(spark, root))
