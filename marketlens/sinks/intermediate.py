"""Intermediate results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder for intermediate results and return it as read back.

    Later steps then start from the files: a lost executor costs a read, not the work before it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
