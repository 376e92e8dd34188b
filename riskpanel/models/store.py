"""Fitted recipes saved whole, with their preprocessing, and loaded again to score rows."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskpanel.session import input_fingerprint, latest_version, workspace, write_table


def save_recipe(spark: SparkSession, fitted, path: str) -> None:
    """Save a fitted recipe: tables as Parquet, MLlib models in their format, the rest pickled.

    Each save gets a new folder.  The table that names it is written last, so a reader never sees
    half a recipe.
    """
    folder = f"{path}/{uuid.uuid4().hex}"
    plain, tables, models = {}, [], []
    for name, value in vars(fitted).items():
        if isinstance(value, DataFrame):
            value.write.parquet(f"{folder}/{name}")
            tables.append(name)
        elif isinstance(value, Model):
            PipelineModel([value]).save(f"{folder}/{name}")
            models.append(name)
        else:
            plain[name] = value
    row = (folder, bytearray(pickle.dumps((type(fitted), plain))), tables, models)
    write_table(spark.createDataFrame(
        [row], "folder string, recipe binary, tables array<string>, models array<string>"),
        f"{path}/saved")


def load_recipe(spark: SparkSession, path: str):
    """The recipe last saved under ``path``, which must be a folder that this library wrote."""
    saved = latest_version(spark, f"{path}/saved").first()
    kind, fields = pickle.loads(saved.recipe)
    for name in saved.tables:
        fields[name] = spark.read.parquet(f"{saved.folder}/{name}")
    for name in saved.models:
        fields[name] = PipelineModel.load(f"{saved.folder}/{name}").stages[0]
    return kind(**fields)


def saved_recipe(spark: SparkSession, root: str, name: str, tables: list[str], fit: Callable):
    """A recipe fitted once for each state of the tables behind it, then loaded by every job."""
    path = f"{workspace(spark, root)}/recipes/{name}-{input_fingerprint(spark, root, tables)}"
    try:
        return load_recipe(spark, path)
    except FileNotFoundError:
        save_recipe(spark, fit(), path)
        return load_recipe(spark, path)
