"""Keeping one row per business key: newest load wins, upserts, first rows.

Rows as loaded are reduced by aggregation, not by a window.  ``groupBy`` with
``max``/``min`` of a struct is combined on the map side, so a key that was
re-crawled thousands of times is reduced to one row inside each input task
before anything is shuffled; a window would ship every copy of a hot key to
one task.  That reduction sorts all rows of an input task, which only pays if keys
repeat there; ``spread`` sends the rows to their keys' tasks first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The order that decides which load of a key is current: latest load time,
# then the latest batch, then the earliest line within the batch.
LOAD_ORDER = (("loaded_at", "desc"), ("batch_id", "desc"), ("ordinal", "asc"))


def pick_per_key(df: DataFrame, keys: Sequence[str],
                 order: Sequence[tuple[str, str]] = LOAD_ORDER,
                 columns: Sequence[str] | None = None, spread: bool = False) -> DataFrame:
    """One whole row per key: the first row under ``order``.

    ``order`` is a list of ``(column, 'asc'|'desc')``.  Mixed directions
    need numeric ascending columns (they are negated).  Null keys form a
    group of their own, as in an upsert.  The winning row is kept whole:
    its nulls are not filled from other rows.  Order columns travel once in
    the aggregation buffer and are read back from it.

    With ``spread`` rows are shuffled before they are reduced.  It suits keys with few
    rows each, such as account lines: no task then sorts more than its part of the keys,
    however many rows an input task reads.
    """
    keys = list(keys)
    payload = [c for c in (columns or df.columns) if c not in keys]
    directions = {d for _, d in order}
    if not directions <= {"asc", "desc"}:
        raise ValueError(f"directions must be 'asc' or 'desc', got {sorted(directions)}")
    use_min = directions == {"asc"}
    fields, read_back = [], {}
    for i, (name, direction) in enumerate(order):
        negate = direction == "asc" and not use_min
        fields.append((-F.col(name) if negate else F.col(name)).alias(f"_rank{i}"))
        read_back[name] = (f"_rank{i}", negate)
    fields += [F.col(c).alias(c) for c in payload if c not in read_back]
    best = F.min(F.struct(*fields)) if use_min else F.max(F.struct(*fields))
    rows = df.repartition(*keys) if spread else df
    winners = rows.groupBy(*keys).agg(best.alias("_best"))

    def value(c):
        if c in read_back:
            field, negate = read_back[c]
            return -F.col("_best")[field] if negate else F.col("_best")[field]
        return F.col("_best")[c]
    return winners.select(*keys, *[value(c).alias(c) for c in payload])


def newest_wins(df: DataFrame, keys: Sequence[str],
                order: Sequence[tuple[str, str]] = LOAD_ORDER) -> DataFrame:
    """Newest load per key (greatest loaded_at, batch_id; smallest ordinal)."""
    return pick_per_key(df, keys, order)


def upsert(new: DataFrame, old: DataFrame, keys: Sequence[str],
           order: Sequence[tuple[str, str]] = LOAD_ORDER) -> DataFrame:
    """Merge a batch into a history: the newer row replaces the older whole.

    Keys only in the history stay.  Running it twice with the same batch
    gives the same history.  An empty batch returns the history unchanged.
    """
    both = old.unionByName(new, allowMissingColumns=True)
    return pick_per_key(both, keys, order)


def rows_of_newest_load(df: DataFrame, keys: Sequence[str],
                        load: Sequence[str] = ("loaded_at", "batch_id")) -> DataFrame:
    """All rows of the newest load of each key; older loads' rows are dropped.

    The rows of a key meet in one task, so reduce them first, as with
    ``newest_wins`` per key and item.
    """
    newest = F.max(F.struct(*load)).over(Window.partitionBy(*keys))
    same = [F.col("_newest")[c] == F.col(c) for c in load]
    return df.withColumn("_newest", newest).where(reduce(and_, same)).select(*df.columns)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: str = "day") -> DataFrame:
    """Adds ``prev_<c>`` for each ``carry`` column: the same key's previous row.

    Rows are ordered by ``order`` (ascending; its first column is a
    timestamp).  A plain window partitioned by key would send every row of a
    hot key to one task, so rows are first split by key and ``bucket`` of
    the first order column: pairs inside a bucket come from a window over
    (key, bucket), and the first row of a bucket takes the last row of the
    key's previous non-empty bucket, found from one summary row per
    (key, bucket).  Only the summaries are windowed by key.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    with_bucket = df.withColumn("_bucket", F.date_trunc(bucket, F.col(order[0])))
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    inside = with_bucket.select(
        "*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last_in_bucket"))
    # The summaries come from the windowed rows, so both branches share the
    # one shuffle of the input.
    last = inside.where("_last_in_bucket").select(
        *part, F.struct(*[F.col(c) for c in carry]).alias("_last"))
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    bridges = (last.withColumn("_prev_last", F.lag("_last").over(by_key))
               .where(F.col("_prev_last").isNotNull())
               .select(*[F.col(k).alias(f"_b_{k}") for k in part], "_prev_last"))
    cond = [inside[k].eqNullSafe(bridges[f"_b_{k}"]) for k in part]
    out = inside.join(bridges, cond, "left")
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col("_prev_last")[c])
                             .otherwise(F.col(f"prev_{c}")))
    return out.select(*df.columns, *[f"prev_{c}" for c in carry])
