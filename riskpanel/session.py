"""Session-level helpers: where shared tables live, reading landed tables, writing stages.

Written tables go under the folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system on a cluster).  Only a local-mode session without that setting gets a fresh
temporary folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``: the same one in every application.

    Spark puts each application's own checkpoints into a new folder below it; tables, models and
    stream progress that a later run resumes from must not go there.  Only a local-mode session
    without that setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured is None and current:
        configured = current.rstrip("/").rsplit("/", 1)[0]
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
            )
        configured = tempfile.mkdtemp(prefix="riskpanel-")
    if not current:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def workspace(spark: SparkSession, source_root: str) -> str:
    """Folder for tables derived from one input folder; stable across runs so jobs resume."""
    from riskpanel import __version__
    root = source_root if "://" in source_root else os.path.abspath(source_root)
    key = f"{root.rstrip('/')}|{__version__}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/riskpanel/{tag}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder for one run's intermediate table."""
    return f"{shared_dir(spark)}/riskpanel/scratch/{name}-{uuid.uuid4().hex}"


def table_path(spark: SparkSession, source_root: str, name: str) -> str:
    return f"{workspace(spark, source_root)}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed Parquet table of the input folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table version as Parquet and return it read back (which also cuts the lineage).

    Each call writes a new version folder under ``path`` (time-ordered names), so a DataFrame
    read from an earlier version stays valid while later runs write theirs.
    """
    version = f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return df.sparkSession.read.parquet(version)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    The driver zips the package into its own temporary folder and Spark's file server hands the
    zip to every executor, whatever file system the shared folder is on.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="riskpanel-package-"), "riskpanel.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder (eager).

    Used after model scoring: the scored rows are small, and without the cut the optimizer
    would inline large closed-form score expressions into every later filter and join.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written with ``write_table``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(path)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)
                   if s.isDirectory() and s.getPath().getName().startswith("v")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not names:
        raise FileNotFoundError(path)
    return spark.read.parquet(f"{path}/{names[-1]}")


def input_fingerprint(spark: SparkSession, root: str, tables: list[str]) -> str:
    """Hash of the file listing (path, size, modification time) of the named tables.

    One Spark job over file metadata; no file content is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{root.rstrip('/')}/{t}.parquet" for t in tables])
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    row = files.agg(F.bit_xor("h").alias("x"), F.count("h").alias("n")).first()
    return f"{(row.x or 0) & (2**64 - 1):016x}-{row.n}"


def cached_stage(spark: SparkSession, root: str, name: str, tables: list[str], build) -> DataFrame:
    """A derived table built once per state of the tables it reads and reused afterwards.

    The stage lives under the workspace, keyed by the input fingerprint, so newly landed data
    gives a new key and a fresh build; ``build()`` returns the DataFrame to write.
    """
    path = f"{workspace(spark, root)}/stages/{name}-{input_fingerprint(spark, root, tables)}"
    try:
        return latest_version(spark, path)
    except FileNotFoundError:
        return write_table(build(), path)
