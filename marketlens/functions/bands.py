"""Price bands: uneven half-open ranges ``lo <= price < hi``.

The bands are a small fixed list, so assigning one is a generated ``CASE``
expression evaluated in the scan stage (a range join against a table of
bands would need a shuffle or a broadcast for no gain).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Band edges used by the price reports; band i is [edges[i], edges[i+1]).
#: The fourth edge is 101, not 100, and the last band ends at 1000000.
DEFAULT_EDGES = (
    0, 20, 50, 101, 150, 200, 300, 400, 500, 600, 700, 800,
    1000, 1500, 2000, 3000, 4000, 5000, 6000, 7000, 8000, 10000, 15000, 1000000,
)


def _edge_text(edge) -> str:
    return str(int(edge)) if float(edge).is_integer() else str(edge)


def band_labels(edges: Sequence = DEFAULT_EDGES) -> list[str]:
    """Labels ``lo-hi`` in band order."""
    return [f"{_edge_text(lo)}-{_edge_text(hi)}" for lo, hi in zip(edges[:-1], edges[1:])]


def band_index(price: Column, edges: Sequence = DEFAULT_EDGES) -> Column:
    """0-based band of a price; NULL for NULL, NaN, negative or out-of-range prices.

    The price is bound once (as the single element of an array) and the band
    comparisons run on that bound value.  A parsed price is a sizeable
    expression, and the optimizer copies a derived column's expression into
    every filter pushed below it; written as a plain ``CASE`` over the price,
    the band test would repeat the parse for every bound of every band.
    Both bounds are tested, so NaN (which Spark orders above every number)
    gets no band.
    """
    if list(edges) != sorted(edges) or len(edges) < 2:
        raise ValueError("edges must be ascending with at least two values")

    def chain(p: Column) -> Column:
        expr = None
        for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
            cond = (p >= F.lit(float(lo))) & (p < F.lit(float(hi)))
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return expr

    return F.get(F.transform(F.array(price.cast("double")), chain), 0)


def band_label(index: Column, edges: Sequence = DEFAULT_EDGES) -> Column:
    """Label of a band index, NULL for a NULL index."""
    labels = F.array(*[F.lit(s) for s in band_labels(edges)])
    return F.when(index.isNotNull(), F.get(labels, index))


def bands_frame(spark: SparkSession, edges: Sequence = DEFAULT_EDGES) -> DataFrame:
    """The band table ``(band_index, band, lo, hi)``; as many rows as bands."""
    rows = [
        (i, label, float(lo), float(hi))
        for i, (label, lo, hi) in enumerate(zip(band_labels(edges), edges[:-1], edges[1:]))
    ]
    schema = T.StructType([
        T.StructField("band_index", T.IntegerType(), False),
        T.StructField("band", T.StringType(), False),
        T.StructField("lo", T.DoubleType(), False),
        T.StructField("hi", T.DoubleType(), False),
    ])
    return spark.createDataFrame(rows, schema)
