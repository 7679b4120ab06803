"""The shared work folder is found or made without changing core settings."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent("""
    import sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession
    from corpfacts.session import materialize, work_root
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .getOrCreate())
    assert spark.conf.get("spark.checkpoint.dir", None) is None
    root = work_root(spark)
    assert root and spark.sparkContext.getCheckpointDir() is not None
    assert materialize(spark.range(5)).count() == 5
    print("ok")
""")


def test_work_root_without_checkpoint_setting(tmp_path):
    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(empty_conf))
    done = subprocess.run([sys.executable, "-c", SCRIPT, REPO], env=env, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")
