"""Joins used across the jobs: universe, exclusions, primary basis, keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join where null keys match null keys, keeping one copy of the keys.

    The right side's key columns are renamed first, so the two sides may
    come from the same source table without ambiguous references.
    """
    on = list(on)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                           *[c for c in right.columns if c not in on])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in on])


def restrict_to(df: DataFrame, allowed: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key appears in ``allowed`` (a semi join)."""
    return df.join(allowed.select(*on).where(
        F.coalesce(*[F.col(c).isNotNull() for c in on])), list(on), "left_semi")


def exclude(df: DataFrame, excluded: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop rows whose key appears in ``excluded`` (an anti join)."""
    return df.join(excluded.select(*on).where(
        F.coalesce(*[F.col(c).isNotNull() for c in on])), list(on), "left_anti")


def keep_primary_basis(facts: DataFrame, primary: DataFrame,
                       code: str = "code", basis: str = "basis") -> DataFrame:
    """Keep facts whose (company, canonical basis) is the company's primary one."""
    return facts.join(primary.select(code, basis), [code, basis], "left_semi")


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` that do not occur in ``right`` (whole-row, nulls equal).

    ``EXCEPT DISTINCT``: both sides are hashed on every column, so it runs as
    one shuffle join rather than a comparison of all pairs.
    """
    return left.subtract(right.select(*left.columns))
