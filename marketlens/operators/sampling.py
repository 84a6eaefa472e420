"""Small samples that favour large amounts and still give unbiased totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sinks.intermediate import written

#: Ranks are logarithms of amounts in so many parts.
_PARTS = 2.0**50
#: Rows without an amount rank below this.
_NOTHING = -(2**60)


def _rank_at(rows: DataFrame, place: int, bits: int = 12) -> int | None:
    """The ``place``-th largest ``rank``; None if there are fewer rows.

    Rows are counted by the leading bits of their rank, and only those that share the bits of the
    one sought are counted again by the next bits.
    """
    shift = 63
    while shift > 0:
        shift = max(0, shift - bits)
        groups = rows.groupBy(F.shiftright("rank", shift).alias("lead")).count()
        upto = F.sum("count").over(Window.orderBy(F.col("lead").desc()))
        found = groups.withColumn("upto", upto).where(F.col("upto") >= place).orderBy("upto").first()
        if found is None:
            return None
        rows, place = rows.where(F.shiftright("rank", shift) == found.lead), place - (found.upto - found["count"])
    return found.lead


def priority_sample(rows: DataFrame, amount: str, percent: int = 1, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of ``rows``, rounded up, large amounts first, with an ``estimate`` of what each stands for.

    A row's priority is its absolute amount divided by a random number up to 1, and the highest
    priorities are drawn.  Each drawn row stands for its amount or, if that is larger, the first priority not
    drawn, with the amount's sign; sums of these over any group are right on average.  Rows that repeat are drawn
    each on their own.  Amounts of 0 are drawn last and stand for 0.
    """
    chance = 1.0 - F.rand(seed)
    size = F.abs(F.col(amount).cast("double"))
    rank = F.when(size > 0, (F.log(size) - F.log("_chance")) * _PARTS).otherwise(_NOTHING * (1 + F.col("_chance")))
    # Random numbers are drawn once: a repeated task must not change them between the steps.
    ranked = written(rows.withColumn("_chance", chance).withColumn("rank", rank.cast("long")).drop("_chance"), "sampling_ranks")
    wanted = -(-ranked.count() * percent // 100)
    first_left = _rank_at(ranked, wanted + 1)
    if first_left is None:
        drawn, least = ranked, F.lit(0.0)
    else:
        drawn, least = ranked.where(F.col("rank") > first_left), F.exp(F.lit(first_left / _PARTS)) if first_left > _NOTHING else F.lit(0.0)
    return drawn.withColumn("estimate", F.signum(F.col(amount).cast("double")) * F.greatest(size, least)).drop("rank")
