"""Column conforming: pick, rename, order and tag columns in one projection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, mapping: Mapping[str, str], constants: Mapping[str, object] | None = None,
            ) -> DataFrame:
    """Select ``mapping`` (source -> output name) in its order, then add constants.

    Columns not named are dropped; the result is a single projection, so
    Catalyst prunes the unused columns from the scan.
    """
    cols = [F.col(f"`{source}`").alias(target) for source, target in mapping.items()]
    cols += [F.lit(value).alias(name) for name, value in (constants or {}).items()]
    return df.select(*cols)
