"""DataFrame operators: newest-wins, upsert, pivots, trimmed means, slots, text."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpfacts.operators.history import pick_per_key, rows_of_newest_load, upsert
from corpfacts.operators.reshape import pivot_metrics, rank_periods, trimmed_mean
from corpfacts.operators.text import explode_bullets, join_labels, split_name_detail
from tests.conftest import rows_of

LOAD = "k string, v long, loaded_at timestamp, batch_id long, ordinal long"
T0 = dt.datetime(2024, 1, 1)


def test_upsert_replaces_whole_rows_and_keeps_old_keys(spark):
    old = spark.createDataFrame([("a", 1, T0, 1, 0), ("b", 2, T0, 1, 1)], LOAD)
    new = spark.createDataFrame([("a", None, T0.replace(day=2), 2, 0),
                                 ("c", 3, T0.replace(day=2), 2, 1)], LOAD)
    merged = upsert(new, old, ["k"]).select("k", "v")
    assert rows_of(merged) == [("a", None), ("b", 2), ("c", 3)]


def test_upsert_with_empty_batch_leaves_history(spark):
    old = spark.createDataFrame([("a", 1, T0, 1, 0), ("b", 2, T0, 1, 1)], LOAD)
    empty = spark.createDataFrame([], LOAD)
    assert rows_of(upsert(empty, old, ["k"]).select("k", "v")) == [("a", 1), ("b", 2)]


def test_first_row_within_a_batch_wins_and_null_keys_group(spark):
    rows = spark.createDataFrame([("a", 1, T0, 1, 5), ("a", 2, T0, 1, 3),
                                  (None, 7, T0, 1, 0), (None, 8, T0, 2, 0)], LOAD)
    assert rows_of(pick_per_key(rows, ["k"]).select("k", "v")) == [(None, 8), ("a", 2)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-5, 5), st.integers(0, 3),
                          st.integers(0, 3)), min_size=0, max_size=12))
def test_upsert_is_idempotent(spark, batch):
    rows = [(k, v, T0 + dt.timedelta(days=d), b, i) for i, (k, v, d, b) in enumerate(batch)]
    new = spark.createDataFrame(rows, LOAD)
    old = spark.createDataFrame([("a", 100, T0, 0, 0)], LOAD)
    once = upsert(new, old, ["k"])
    twice = upsert(new, once, ["k"])
    assert rows_of(once) == rows_of(twice)


def test_rows_of_newest_load_drops_items_of_older_loads(spark):
    schema = "key string, item string, v long, loaded_at timestamp, batch_id long"
    rows = spark.createDataFrame([
        ("p", "x", 1, T0, 1), ("p", "y", 2, T0, 1),
        ("p", "x", 3, T0.replace(day=2), 2)], schema)
    assert rows_of(rows_of_newest_load(rows, ["key"]).select("item", "v")) == [("x", 3)]


def test_pivot_averages_and_drops_null_keys(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 3.0), (None, "x", 5.0), ("b", "y", None)],
                               "k string, item string, value double")
    assert rows_of(pivot_metrics(df, ["k"], "item", "value", ["x", "y"])) == [("a", 2.0, None)]


def test_trimmed_mean_cases(spark):
    groups = {"g1": [1, 2, 3, 100], "g2": [5, 5, 5], "g3": [1, 1, 4, 9, 9], "g4": [1, None, 2], "g5": [7]}
    data = [(g, None if v is None else float(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(data, "g string, value double")
    got = dict(rows_of(trimmed_mean(df, ["g"])))
    assert got["g1"] == 2.5 and got["g2"] == 5.0 and abs(got["g3"] - 14 / 3) < 1e-12
    assert got["g4"] is None and got["g5"] is None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 2)), min_size=3, max_size=15))
def test_trimmed_mean_lies_between_min_and_max(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, value double")
    mean = trimmed_mean(df, ["g"]).first()["value"]
    assert min(values) - 1e-6 <= mean <= max(values) + 1e-6


def test_period_slots_ignore_gaps_and_missing_slots(spark):
    quarters = ["2019-06-01", "2019-09-01", "2019-12-01", "2020-03-01", "2020-06-01"]
    rows = [("A", dt.date.fromisoformat(q), 1.0) for q in quarters]
    rows += [("B", dt.date.fromisoformat(q), 1.0) for q in quarters[-3:]]
    df = spark.createDataFrame(rows, "code string, period date, value double")
    ranked = rank_periods(df, ["code"], max_rank=5).where(F.col("period_rank").isin(1, 5))
    got = rows_of(ranked.select("code", "period", "period_rank"))
    assert got == [("A", dt.date(2019, 6, 1), 5), ("A", dt.date(2020, 6, 1), 1),
                   ("B", dt.date(2020, 6, 1), 1)]


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(k, i % 7, T0 + dt.timedelta(hours=i), i % 3, i) for i, k in enumerate("abcdefgh" * 20)]
    df = spark.createDataFrame(rows, LOAD)
    assert rows_of(pick_per_key(df, ["k"])) == rows_of(pick_per_key(df.repartition(13), ["k"]))


def test_labels_join_in_row_order_with_repeats(spark):
    df = spark.createDataFrame([("c", "b", 0), ("c", "a", 1), ("c", "b", 2), ("c", None, 3)],
                               "code string, theme string, ordinal long")
    assert rows_of(join_labels(df, ["code"], "theme", ["ordinal"])) == [("c", "b, a, b")]


def test_bullets_and_name_detail_split(spark):
    df = spark.createDataFrame([("x", "▷ 패널: TV용 ▷ 필름(30%) ▷ a ▷ 칩")], "code string, body string")
    bullets = explode_bullets(df, "body")
    assert rows_of(bullets) == [("x", 0, "패널: TV용"), ("x", 1, "필름(30%)"), ("x", 2, "a"), ("x", 3, "칩")]
    split = split_name_detail(bullets, "bullet").select("position", "name", "detail")
    assert rows_of(split) == [(0, "패널", "TV용"), (1, "필름", "30%)")]


def test_previous_row_across_buckets_matches_a_plain_window(spark):
    from pyspark.sql import Window
    from corpfacts.operators.history import with_previous
    rows = [("k" if i % 5 else "j", i, T0 + dt.timedelta(hours=7 * i)) for i in range(60)]
    df = spark.createDataFrame(rows, "key string, v long, ts timestamp")
    got = rows_of(with_previous(df, ["key"], ["ts", "v"], ["v"]).select("key", "v", "prev_v"))
    w = Window.partitionBy("key").orderBy("ts", "v")
    want = rows_of(df.withColumn("prev_v", F.lag("v").over(w)).select("key", "v", "prev_v"))
    assert got == want


def test_conform_and_except_rows(spark):
    from corpfacts.operators.columns import conform
    from corpfacts.operators.joins import except_rows
    df = spark.createDataFrame([("a", 1, "x"), ("b", None, "y")], "code string, n int, junk string")
    shaped = conform(df, {"n": "count", "code": "code"}, {"source": "exchange"})
    assert shaped.columns == ["count", "code", "source"]
    other = spark.createDataFrame([(None, "b", "exchange")], shaped.schema)
    assert rows_of(except_rows(shaped, other)) == [(1, "a", "exchange")]


def test_top_k_and_unpivot(spark):
    from corpfacts.operators.reshape import top_k_per_group, unpivot_metrics
    df = spark.createDataFrame([("a", 1.0, None), ("a", 3.0, 2.0), ("b", 2.0, 5.0)],
                               "k string, x double, y double")
    top = top_k_per_group(df, ["k"], [F.col("x").desc()], 1)
    assert rows_of(top.select("k", "x")) == [("a", 3.0), ("b", 2.0)]
    long = unpivot_metrics(df.where("k = 'a'"), ["k"], drop_nulls=True)
    assert rows_of(long) == [("a", "x", 1.0), ("a", "x", 3.0), ("a", "y", 2.0)]


def test_trimmed_mean_takes_very_large_values(spark):
    rows = spark.createDataFrame([("a", 1e30), ("a", 2.0), ("a", 4.0), ("a", 1.0), ("b", 1.0)],
                                 "code string, value double")
    assert rows_of(trimmed_mean(rows, ["code"])) == [("a", 3.0), ("b", None)]
