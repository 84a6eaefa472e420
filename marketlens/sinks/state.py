"""Versioned state tables and append-only batch tables with a commit log.

A state table lives under a root folder as immutable versions, each in its
own folder, plus a log ``<root>/_batches`` of ``(batch_id, version, path)``
records.  Applying a batch writes the new state into a fresh folder and then
appends the log record; readers only see logged folders.  A batch id that is
already logged is skipped, so a retried task, a restarted stream or a rerun
job cannot apply the same increment twice.  Nothing is ever overwritten or
deleted: an attempt that died before its log record leaves a folder that no
reader looks at.

Append tables (``append_batch``) use the same log: every batch adds one
folder, and the table is the union of the logged folders.  A batch may be laid
out by columns such as the day, so that readers who filter by these skip the rest.

Everything is written with Spark to the shared folder, so the state survives
the loss of any executor or of the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "_batches"
_LOG_SCHEMA = "batch_id string, version bigint, path string"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).json(f"{root}/{_LOG}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class _Position(NamedTuple):
    """Where a state table stands: its latest version, and the version that holds a given batch."""

    version: int | None = None
    path: str | None = None
    applied: int | None = None


def _position(spark: SparkSession, root: str, batch_id: str | None = None) -> _Position:
    """One row from the log, however many batches it holds."""
    log = _log(spark, root)
    if log is None:
        return _Position()
    of_batch = F.when(F.col("batch_id") == F.lit(batch_id), F.col("version"))
    return _Position(*log.agg(F.max("version"), F.max_by("path", "version"), F.max(of_batch)).first())


def _record(spark: SparkSession, root: str, batch_id: str, version: int, path: str) -> None:
    record = spark.createDataFrame([(batch_id, version, path)], _LOG_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root}/{_LOG}")


def _fresh_folder(root: str, version: int) -> str:
    return f"{root}/version-{version:08d}-{uuid.uuid4().hex[:12]}"


#: Partition column of append tables: the folder that a batch was written to.
_BATCH = "_batch"


def latest_version(spark: SparkSession, root: str) -> int | None:
    return _position(spark, root).version


def read_state(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The latest committed state, or None if nothing was committed yet."""
    path = _position(spark, root).path
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(fmt).load(path)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """A committed version of the state."""
    log = _log(spark, root)
    found = log.where(F.col("version") == version).first() if log is not None else None
    if found is None:
        raise ValueError(f"version {version} is not committed under {root}")
    return spark.read.parquet(found["path"])


def is_applied(spark: SparkSession, root: str, batch_id: str) -> bool:
    return _position(spark, root, batch_id).applied is not None


def _commit(spark: SparkSession, root: str, batch_id: str, rows: DataFrame, latest: int | None, fmt: str = "parquet") -> int:
    version = (latest or 0) + 1
    path = _fresh_folder(root, version)
    rows.write.format(fmt).save(path)
    _record(spark, root, batch_id, version, path)
    return version


def commit_state(spark: SparkSession, root: str, batch_id: str, new_state: DataFrame, fmt: str = "parquet") -> int:
    """Write ``new_state`` as the next version unless ``batch_id`` was applied; return the version."""
    position = _position(spark, root, batch_id)
    return position.applied or _commit(spark, root, batch_id, new_state, position.version, fmt)


def seed_state(spark: SparkSession, root: str, initial: DataFrame, batch_id: str = "initial") -> int:
    """Copy an existing table in as version 1 (once)."""
    return commit_state(spark, root, batch_id, initial)


def apply_batch(spark: SparkSession, root: str, batch_id: str,
                update: Callable[[DataFrame], DataFrame], initial: DataFrame | None = None) -> int:
    """Apply ``update`` to the latest state as batch ``batch_id``, at most once.

    An empty root is first seeded from ``initial`` (the stored table the
    state starts from).  Returns the version holding the batch's result.
    """
    position = _position(spark, root, batch_id)
    if position.version is None:
        if initial is None:
            raise ValueError(f"no state under {root} and no initial table to seed it")
        seed_state(spark, root, initial)
        position = _position(spark, root, batch_id)
    if position.applied:
        return position.applied
    return _commit(spark, root, batch_id, update(spark.read.parquet(position.path)), position.version)


def append_batch(spark: SparkSession, root: str, batch_id: str, rows: DataFrame, *partition_by: str) -> bool:
    """Add ``rows`` to the append table at ``root`` once per ``batch_id``; False if already added.

    Every batch must have the same columns and be laid out by the same ``partition_by``.
    """
    position = _position(spark, root, batch_id)
    if position.applied:
        return False
    version = (position.version or 0) + 1
    path = f"{root}/{_BATCH}={version:08d}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*partition_by).parquet(path)
    _record(spark, root, batch_id, version, path)
    return True


def read_appended(spark: SparkSession, root: str, schema=None, batch_id: str | None = None) -> DataFrame | None:
    """Every committed batch of an append table, or only ``batch_id``; None if nothing was committed.

    Folders are matched with the log in Spark, however many there are.  Give the ``schema`` of tables that are laid out by
    columns: their batches have no files while they have no rows.
    """
    log = _log(spark, root)
    if log is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(T.StructType([*schema.fields, T.StructField(_BATCH, T.StringType())]))
    rows = reader.option("basePath", root).parquet(f"{root}/{_BATCH}=*")
    wanted = log if batch_id is None else log.where(F.col("batch_id") == batch_id)
    folders = wanted.select(F.substring_index("path", f"/{_BATCH}=", -1).alias(_BATCH))
    return rows.join(folders, _BATCH, "left_semi").drop(_BATCH)


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    """The commit log, for audits."""
    log = _log(spark, root)
    if log is None:
        return spark.createDataFrame([], _LOG_SCHEMA)
    return log.orderBy("version")
