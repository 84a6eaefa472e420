"""Document outputs: JSON documents, one per row, replaced as a whole by the next run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sinks import state


def write_documents(df: DataFrame, target: str, value_as_text: str | None = "value") -> None:
    """Make the rows of ``df`` the current documents of ``target``; ``value`` is stored as text.

    A rerun replaces the documents that readers see.  Earlier versions stay in
    their own folders, so nothing in ``target`` is deleted.
    """
    if value_as_text and value_as_text in df.columns:
        df = df.withColumn(value_as_text, F.col(value_as_text).cast("string"))
    state.commit_state(df.sparkSession, target, uuid.uuid4().hex, df, fmt="json")


def read_documents(spark: SparkSession, target: str, schema) -> DataFrame:
    """The current documents of ``target``."""
    return state.read_state(spark, target, schema, fmt="json")
