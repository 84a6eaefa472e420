"""Evaluate expressions once per row.

Catalyst pushes filters below the projections that define the columns they
test, by copying each column's defining expression into the filter.  For
the raw-line parsers this is costly: a parsed price is a pattern match plus
a cast, and a filter on ``price`` or on a band or revenue derived from it
would repeat that work, and would also be pushed below a rebalancing
exchange back into the scan task.  Columns produced by a generator are
plain attributes to the optimizer: filters on them stay above the
generator, so each expression runs once per row, where the generator is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated(df: DataFrame, *columns: Column, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) plus ``columns``, each computed once per row.

    Each column must carry an alias; the result has one row per input row.
    """
    kept = df.columns if keep is None else keep
    return df.select(*kept, F.inline(F.array(F.struct(*columns))))
