"""What was valid, or on sale, on which day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bands import DEFAULT_EDGES, band_labels

#: Band edges by the day from which they are in force.
EDGE_HISTORY = {
    date(2026, 9, 1): tuple(100 if edge == 101 else edge for edge in DEFAULT_EDGES),
    date(2026, 10, 16): DEFAULT_EDGES,
}


def as_of(days: DataFrame, history: DataFrame, day: str = "day", valid_from: str = "valid_from") -> DataFrame:
    """``(day, *history)``: for each distinct day the row of ``history`` with the latest ``valid_from`` not after it.

    Both are sorted together once and each day takes the last history row before it, so no day is
    compared with the whole history.  Days before the history begins are left out.  The rows sorted
    are days, not the facts of these days.  ``valid_from`` must be unique and not null.
    """
    known = F.struct(*history.columns)
    both = days.select(day).where(F.col(day).isNotNull()).distinct().select(day, F.lit(None).alias("_known"), F.lit(1).alias("_late")).unionByName(
        history.select(F.col(valid_from).alias(day), known.alias("_known"), F.lit(0).alias("_late"))
    )
    latest = F.last("_known", ignorenulls=True).over(Window.orderBy(day, "_late").rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_known", latest).where("_late = 1 and _known is not null")
    return found.select(day, "_known.*")


def dated_band_sales(goods: DataFrame, history: Mapping[date, Sequence] = EDGE_HISTORY) -> DataFrame:
    """``(valid_from, band_index, band, sales)``: units sold per band, with the edges in force on each row's ``day``.

    ``history`` gives ascending edges, of any number, by the day from which they hold.
    """
    for edges in history.values():
        if len(edges) < 2 or list(edges) != sorted(edges):
            raise ValueError("edges must be ascending with at least two values")
    rows = [(day, [float(e) for e in edges], band_labels(edges)) for day, edges in history.items()]
    table = goods.sparkSession.createDataFrame(rows, "valid_from date, edges array<double>, bands array<string>")
    # Few rows per day are left after counting, so the edges are looked up for these only.
    sold = goods.where("price is not null and sales is not null").groupBy("day", "price").agg(F.sum("sales").alias("sales"))
    bands = as_of(goods, table).select("day", "valid_from", "edges", F.posexplode("bands").alias("band_index", "band"))
    bands = bands.select("day", "valid_from", "band_index", "band", F.expr("edges[band_index]").alias("low"), F.expr("edges[band_index + 1]").alias("high"))
    banded = sold.join(bands, "day").where("low <= price and price < high")
    return banded.groupBy("valid_from", "band_index", "band").agg(F.sum("sales").alias("sales"))


def unbroken_periods(seen: DataFrame, *key: str, day: str = "day", most_days_apart: int = 7) -> DataFrame:
    """``(*key, first_day, last_day, days)``: the periods in which a key was seen again within ``most_days_apart`` days.

    A key's days are gathered as a set, which the calendar bounds, so one shuffle serves however often
    it was seen.  Rows may come in any order and repeat; rows without a day are ignored.
    """
    days = seen.where(F.col(day).isNotNull()).groupBy(*key).agg(F.sort_array(F.collect_set(day)).alias("_days"))
    apart = lambda later, earlier: F.coalesce(F.date_diff(later, earlier) > most_days_apart, F.lit(True))
    periods = F.arrays_zip(
        F.filter("_days", lambda d, i: apart(d, F.get("_days", i - 1))).alias("first_day"),
        F.filter("_days", lambda d, i: apart(F.get("_days", i + 1), d)).alias("last_day"),
    )
    within = F.size(F.filter("_days", lambda d: d.between(F.col("_period.first_day"), F.col("_period.last_day"))))
    return days.select(*key, "_days", F.explode(periods).alias("_period")).select(
        *key, "_period.first_day", "_period.last_day", within.cast("long").alias("days")
    )
