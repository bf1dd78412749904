"""Folders for tables that a job writes and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run, in the folder that driver and executors share."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once as compressed columns and read back.

    Later steps neither compute them again nor depend on the executors that
    made them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
