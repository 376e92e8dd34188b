"""The folder that jobs resume from is the same in every application."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

CODE = """
import sys
from pyspark.sql import SparkSession
from riskpanel.session import workspace
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false") \\
    .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
print(workspace(spark, "/data/landed"), workspace(spark, "hdfs://name/landed"))
"""


def test_two_applications_share_a_workspace():
    shared = tempfile.mkdtemp(prefix="run-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    seen = {subprocess.run([sys.executable, "-c", CODE, shared], cwd=root, check=True, text=True,
                           capture_output=True).stdout for _ in range(2)}
    assert len(seen) == 1 and seen.pop().startswith(f"{shared}/riskpanel/")
