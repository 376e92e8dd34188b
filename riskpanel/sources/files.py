"""Readers for landed files: header CSV, zipped tab-separated exports, per-sensor CSV, saved pages.

Network fetchers are replaced by readers of payloads that have already landed in a folder; each
file is read by the task that owns it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.operators.frames import union_sources


def read_events_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Header CSV with an explicit schema; quoted fields may span lines; bad values are null."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("mode", "PERMISSIVE").option("encoding", "UTF-8")
            .csv(path))


def read_zipped_tsv(spark: SparkSession, path: str, columns: list[str],
                    glob: str = "*.zip") -> DataFrame:
    """First member of every ZIP file as headerless TSV, naming the first ``len(columns)`` fields.

    Each ZIP is decoded by one task (ZIPs cannot be split) and yields lines in batches; fields
    are split and named in Spark.  Unreadable files give no rows.  ``file_name`` is the ZIP name.
    """
    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io
        import zipfile
        for pdf in batches:
            for name, content in zip(pdf["path"], pdf["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        members = zf.namelist()
                        if not members:
                            continue
                        text = zf.read(members[0]).decode("utf-8", errors="replace")
                except (zipfile.BadZipFile, OSError, KeyError):
                    continue
                lines = [ln.removesuffix("\r") for ln in text.split("\n") if ln.strip("\r")]
                for i in range(0, len(lines), 10000):
                    chunk = lines[i:i + 10000]
                    yield pd.DataFrame({"file_name": [name.rsplit("/", 1)[-1]] * len(chunk),
                                        "line": chunk})

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path) \
        .select("path", "content")
    lines = files.mapInPandas(unzip, "file_name string, line string")
    fields = F.split(F.col("line"), "\t", -1)
    return lines.select(*[F.get(fields, i).alias(c) for i, c in enumerate(columns)], "file_name")


def read_hotspots(spark: SparkSession, paths: dict[str, str], schema: T.StructType | str,
                  box=None, first_day: str | None = None, last_day: str | None = None
                  ) -> DataFrame:
    """Per-sensor detection CSVs stacked with a ``source`` tag, optionally boxed and dated."""
    frames = {sensor: read_events_csv(spark, p, schema) for sensor, p in paths.items()}
    out = union_sources(frames, "source")
    if box is not None:
        _, lat_min, lat_max, lon_min, lon_max = box
        out = out.filter(F.col("latitude").between(lat_min, lat_max)
                         & F.col("longitude").between(lon_min, lon_max))
    if first_day is not None:
        out = out.filter(F.col("acq_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        out = out.filter(F.col("acq_date") <= F.lit(last_day).cast("date"))
    return out


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One saved page per row: (path, text)."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def load_curated_incidents(spark: SparkSession, records: list[tuple], source: str = "curated"
                           ) -> DataFrame:
    """A short hand-curated incident list with parsed dates and a constant source."""
    schema = ("fecha string, vessel string, tipo string, actor string, lat double, lon double, "
              "region string, severidad int, descripcion string")
    df = spark.createDataFrame(records, schema)
    return df.withColumn("fecha", F.try_to_date("fecha", "yyyy-MM-dd")) \
        .withColumn("source", F.lit(source))
