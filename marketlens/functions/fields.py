"""Field splitting with the semantics of Java's ``String.split``.

Raw listing, catalog and category lines are delimited text with no quoting.
The jobs split them the way Java does: every separator splits, and empty
fields at the end of the line are dropped (``a,b,,`` has two fields), while
empty fields in the middle are kept.  Spark's ``split`` keeps trailing empty
fields, so the helpers below remove them.

Everything here is a plain Column expression, so it stays inside Spark's
generated code and runs in the scan stage without a Python round trip.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(col: Column, sep: str) -> Column:
    """Split on a one-character separator, dropping trailing empty fields.

    Stripping a run of the separator at the very end (``\\z``, not ``$``,
    which would also match before a final ``\\r``) and then splitting with no
    limit gives Java's field list for every input except an all-separator
    line, which yields ``['']`` where Java yields ``[]``.  Both have fewer
    fields than any consumer asks for.
    """
    if len(sep) != 1:
        raise ValueError("split_fields takes a one-character separator; use split_levels")
    quoted = re.escape(sep)
    return F.split(F.regexp_replace(col, quoted + "+\\z", ""), quoted, -1)


def split_levels(col: Column, sep: str = "--") -> Column:
    """Split on a multi-character separator, dropping trailing empty parts.

    Stripping trailing separators first is wrong here (``a--b---`` must give
    ``[a, b, -]``), so split everything and cut the array after its last
    non-empty element.
    """
    parts = F.split(col, re.escape(sep), -1)
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x == "", F.lit(0)).otherwise(i + 1)))
    return F.when(col.isNull(), F.lit(None)).otherwise(F.slice(parts, 1, F.coalesce(last, F.lit(0))))


def field(arr: Column, index: int) -> Column:
    """0-based element, NULL when the array is shorter."""
    return F.get(arr, index)


def field_from_right(arr: Column, offset: int) -> Column:
    """``offset``-th element from the right (1 is the last), NULL when absent."""
    return F.try_element_at(arr, F.lit(-offset))
