"""Shared fixtures: a local session and helpers to build small raw tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from corpfacts.sources.schemas import RAW_SCHEMAS


def data_dir(name: str) -> str:
    """A folder of stored tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[*]")
               .appName("corpfacts-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    configured = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture()
def make_root(spark, tmp_path):
    """Write small raw tables (name -> list of dicts) into a fresh folder.

    Columns missing from a row are null; every table of the package's raw
    schema that is not given is written empty, so any job can run on it.
    """
    def build(tables: dict) -> str:
        root = tmp_path / "tables"
        root.mkdir(exist_ok=True)
        for name, schema in RAW_SCHEMAS.items():
            rows = tables.get(name, [])
            data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
            (spark.createDataFrame(data, schema).coalesce(1)
             .write.mode("overwrite").parquet(str(root / f"{name}.parquet")))
        return str(root)
    return build


def rows_of(df, order=None):
    """Collected rows as plain tuples, sorted for comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple("" if v is None else str(v) for v in t))
