"""Names that are nearly, but not quite, a known name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: From this length on, names may differ in two characters.
LONG_NAME = 5


def _shorter(name: Column) -> Column:
    """All texts that lack one character of ``name``."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def deletions(name: Column) -> Column:
    """``name`` without none, one or, if it is long, two of its characters."""
    once = F.array_distinct(_shorter(name))
    twice = F.when(F.length(name) >= LONG_NAME, F.flatten(F.transform(once, _shorter))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(name), once, twice))


def close_names(names: DataFrame, known: DataFrame, *group: str) -> DataFrame:
    """``(*group, name, stored_name, distance)``: known names that differ from a name in one character, or two if both are long.

    A difference is a character inserted, deleted or replaced.  Names that close have a text in
    common once up to as many characters are deleted from each, so the join is on such texts and never
    compares all names; the distance of what it finds is then computed.  ``names`` and ``known`` have ``name``; both
    are compared within equal ``group`` columns.
    """
    names, known = (x.select(*group, "name").where("name is not null").distinct() for x in (names, known))
    # No longer name can be close to a known one, and a junk name of many characters would have many deletions.
    most = known.agg(F.max(F.length("name")) + 2).scalar()
    left = names.where(F.length("name") <= most).select(*group, "name", F.explode(deletions(F.col("name"))).alias("_rest"))
    right = known.select(*group, F.col("name").alias("stored_name"), F.explode(deletions(F.col("name"))).alias("_rest"))
    pairs = left.join(right, [*group, "_rest"]).select(*group, "name", "stored_name").distinct()
    long = F.least(F.length("name"), F.length("stored_name")) >= LONG_NAME
    measured = pairs.withColumn("distance", F.levenshtein("name", "stored_name"))
    return measured.where((F.col("distance") > 0) & (F.col("distance") <= F.when(long, 2).otherwise(1)))
