"""The shared work folder: read from the session, or a local fallback when nothing is configured."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from haulstream.session import join_path, shared_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

FALLBACK_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from haulstream.session import shared_root
from haulstream.plans import telemetry
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = shared_root(spark)
assert root and spark.sparkContext.getCheckpointDir()
print(telemetry.moving_speed_stats(spark, sys.argv[2]).count())
spark.stop()
"""


def test_configured_folder_is_used(spark):
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_local_session_without_a_folder_gets_one(small_dir):
    empty_conf = tempfile.mkdtemp(prefix="no-spark-conf-")
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf)
    out = subprocess.run([sys.executable, "-c", FALLBACK_SCRIPT, REPO, small_dir], env=env, capture_output=True,
                         text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert int(out.stdout.strip().splitlines()[-1]) > 0


def test_join_path_keeps_uri_schemes():
    assert join_path("s3a://b/x/", "y", "/z") == "s3a://b/x/y/z"
    assert join_path("/tmp/a/", "b") == "/tmp/a/b"
