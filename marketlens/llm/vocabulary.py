"""A fixed public vocabulary of byte pieces, read from a rank file."""

from __future__ import annotations

import base64
from functools import lru_cache

from pyspark import SparkFiles
from pyspark.sql import SparkSession


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a file to every executor and return its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ranks from lines of a base64 piece and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def shipped_ranks(name: str) -> dict[bytes, int]:
    """The ranks of a file sent by :func:`ship_file`, read once per worker."""
    return read_ranks(SparkFiles.get(name))
