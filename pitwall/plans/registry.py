"""Published models, each with the data it was trained on.

A version is a folder of its own with the fitted model, its metrics, the
predictions for the rows held out of its training and the state of its
training rows.  An entry in the store's list comes last, so a job that is
stopped while publishing leaves the version before it in use.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitwall.session import exists

ENTRY = (
    "entry string, model string, status string, path string, inputs string, settings string, "
    "features array<string>, rows bigint, tracks bigint"
)


def current(spark: SparkSession, store: str, model: str) -> Row | None:
    """The newest entry of a model, or None where nothing was published yet."""
    if not exists(spark, f"{store}/published"):
        return None
    entries = spark.read.schema(ENTRY).parquet(f"{store}/published").where(F.col("model") == model)
    return next(iter(entries.orderBy(F.desc("entry")).take(1)), None)


def add_entry(spark: SparkSession, store: str, **entry) -> None:
    """Make an entry the newest of its model."""
    row = {"entry": f"{time.time_ns():020d}-{uuid.uuid4().hex}", **entry}
    names = [field.split()[0] for field in ENTRY.split(", ")]
    spark.createDataFrame([tuple(row.get(n) for n in names)], ENTRY).coalesce(1).write.mode("append").parquet(f"{store}/published")


def save_version(store: str, name: str, model: PipelineModel, **tables: DataFrame) -> str:
    """Store a model and the tables that belong to it in a new folder; returns the folder."""
    path = f"{store}/models/{name}/{uuid.uuid4().hex}"
    for kind, table in tables.items():
        table.write.parquet(f"{path}/{kind}")
    model.write().save(f"{path}/model")
    return path


def load_model(spark: SparkSession, store: str, name: str) -> PipelineModel | None:
    """The newest published model, or None where there is none; a model that can't be read is an error."""
    entry = current(spark, store, name)
    return PipelineModel.load(f"{entry.path}/model") if entry and entry.path else None
