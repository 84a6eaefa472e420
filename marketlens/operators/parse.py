"""Typed goods rows from raw listing lines.

A goods line is ``category_path,title,address,price,comments,sales`` with no
quoting.  Two parsers exist because the jobs disagree on titles containing
commas:

* **strict** keeps lines with exactly six fields;
* **lenient** keeps six or more fields, reads address, price, comments and
  sales from the right and joins the middle back into the title.

Unparsable prices and counts become NULL and the row stays; each analysis
drops only the rows missing a value it needs.  All columns of the input other
than ``value`` are carried through, and Catalyst prunes the ones a query never
uses from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.evaluate import evaluated
from marketlens.functions.fields import field, field_from_right, split_fields, split_levels
from marketlens.functions.numbers import parse_count, parse_price, finite_price, truncated_revenue

GOODS_FIELDS = ("category_path", "title", "address", "price", "comments", "sales")

#: Reject reasons in the order they are tested; the first that applies wins.
REASON_FIELD_COUNT = "field_count"
REASON_CATEGORY_DEPTH = "category_depth"
REASON_BAD_PRICE = "bad_price"
REASON_BAD_SALES = "bad_sales"

_FIELDS = "_fields"


def _carry(lines: DataFrame, value_col: str) -> list[str]:
    return [c for c in lines.columns if c != value_col]


def _typed_exprs(
    category_path: Column, title: Column, address: Column, price: Column, comments: Column, sales: Column
) -> list[Column]:
    return [category_path, title, address, parse_price(price), parse_count(comments), parse_count(sales)]


def _typed(*fields: Column, wanted=GOODS_FIELDS) -> list[Column]:
    unknown = set(wanted) - set(GOODS_FIELDS)
    if unknown:
        raise ValueError(f"unknown goods fields: {sorted(unknown)}")
    return [e.alias(name) for e, name in zip(_typed_exprs(*fields), GOODS_FIELDS) if name in wanted]


def _finite(goods: DataFrame, price: str = "price") -> DataFrame:
    return goods.withColumn(price, finite_price(F.col(price))) if price in goods.columns else goods


def _split(lines: DataFrame, value_col: str, keep_value: bool = False) -> DataFrame:
    keep = lines.columns if keep_value else _carry(lines, value_col)
    return lines.select(*keep, split_fields(F.col(value_col), ",").alias(_FIELDS))


def _stop_at_unreadable(goods: DataFrame, on_error: str) -> DataFrame:
    """With ``on_error='fail'``, reading a price or sales number that could not be parsed stops the job."""
    if on_error not in ("null", "fail"):
        raise ValueError("on_error must be 'null' or 'fail'")
    wanted = [c for c in ("price", "sales") if on_error == "fail" and c in goods.columns]
    return goods.withColumns({
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"unreadable {c} in a goods line"))).otherwise(F.col(c)) for c in wanted
    }) if wanted else goods


def parse_goods_strict(lines: DataFrame, value_col: str = "value", fields=GOODS_FIELDS, on_error: str = "null") -> DataFrame:
    """Lines with exactly six comma fields, typed; other lines give nothing.

    ``fields`` limits the goods columns produced (and so the parsing done)
    to those a caller uses.  An unreadable price or sales number becomes null, or stops
    the job if ``on_error`` is ``fail``.
    """
    f = F.col(_FIELDS)
    parsed = evaluated(
        _split(lines, value_col),
        F.size(f).alias("_n"),
        *_typed(field(f, 0), field(f, 1), field(f, 2), field(f, 3), field(f, 4), field(f, 5), wanted=fields),
        keep=_carry(lines, value_col),
    )
    return _stop_at_unreadable(_finite(parsed.where(F.col("_n") == 6).drop("_n")), on_error)


def parse_goods_lenient(lines: DataFrame, value_col: str = "value", fields=GOODS_FIELDS, on_error: str = "null") -> DataFrame:
    """Lines with six or more comma fields; the title absorbs extra commas.

    ``fields`` limits the goods columns produced to those a caller uses; ``on_error`` is as for strict lines.
    """
    f = F.col(_FIELDS)
    n = F.size(f)
    title = F.array_join(F.slice(f, F.lit(2), F.greatest(n - 5, F.lit(0))), ",")
    parsed = evaluated(
        _split(lines, value_col),
        n.alias("_n"),
        *_typed(
            field(f, 0), title, field_from_right(f, 4), field_from_right(f, 3),
            field_from_right(f, 2), field_from_right(f, 1),
            wanted=fields,
        ),
        keep=_carry(lines, value_col),
    )
    return _stop_at_unreadable(_finite(parsed.where(F.col("_n") >= 6).drop("_n")), on_error)


def with_levels(goods: DataFrame, path_col: str = "category_path") -> DataFrame:
    """Keep rows whose path has exactly three ``--`` levels; add ``l1, l2, l3``."""
    split = evaluated(goods, F.split(F.col(path_col), "--", -1).alias("_levels"))
    lv = F.col("_levels")
    # Trailing empty parts do not count as levels.
    three = (field(lv, 2) != "") & (F.array_join(F.slice(lv, 4, F.greatest(F.size(lv), F.lit(0))), "") == "")
    return split.where(three).select(
        *goods.columns, field(lv, 0).alias("l1"), field(lv, 1).alias("l2"), field(lv, 2).alias("l3")
    )


def three_level_goods(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Strict goods rows with a three-level path, levels split out as written."""
    return with_levels(parse_goods_strict(lines, value_col))


def line_revenue(goods: DataFrame) -> DataFrame:
    """Add ``revenue = trunc(price) * sales`` and keep rows that have one."""
    return goods.withColumn("revenue", truncated_revenue(F.col("price"), F.col("sales"))).where(
        F.col("revenue").isNotNull()
    )


def validate_listings(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every line once, with typed fields (when it has six) and its first failure.

    ``reason`` is NULL for a valid line.  Valid plus rejected rows are exactly
    the input, so the result can be split into a goods table and a quarantine
    table without losing or duplicating a line.
    """
    f = F.col(_FIELDS)
    six = F.size(f) == 6
    typed = evaluated(
        _split(lines, value_col, keep_value=True),
        six.alias("_six"),
        F.size(split_levels(field(f, 0), "--")).alias("_depth"),
        *[F.when(six, e).alias(name) for e, name in zip(_typed_exprs(*(field(f, i) for i in range(6))), GOODS_FIELDS)],
        keep=lines.columns,
    )
    typed = _finite(typed)
    reason = (
        F.when(~F.col("_six"), F.lit(REASON_FIELD_COUNT))
        .when(F.col("_depth") != 3, F.lit(REASON_CATEGORY_DEPTH))
        .when(F.col("price").isNull(), F.lit(REASON_BAD_PRICE))
        .when(F.col("sales").isNull(), F.lit(REASON_BAD_SALES))
    )
    return typed.withColumn("reason", reason).drop("_six", "_depth")


def rejected_goods(lines: DataFrame, mode: str = "strict", value_col: str = "value") -> DataFrame:
    """Lines a family of jobs cannot use, with the first reason: ``(.., value, reason)``.

    ``strict``: not six fields, path not three levels, bad price, bad sales.
    ``lenient``: fewer than six fields, bad price, bad sales (depth unchecked).
    """
    if mode == "strict":
        checked = validate_listings(lines, value_col)
        return checked.where(F.col("reason").isNotNull()).select(*_carry(lines, value_col), value_col, "reason")
    if mode != "lenient":
        raise ValueError("mode must be 'strict' or 'lenient'")
    f = F.col(_FIELDS)
    split = evaluated(
        _split(lines, value_col, keep_value=True),
        F.size(f).alias("_n"),
        parse_price(field_from_right(f, 3)).alias("_price"),
        parse_count(field_from_right(f, 1)).alias("_sales"),
        keep=lines.columns,
    )
    split = _finite(split, "_price")
    reason = (
        F.when(F.col("_n") < 6, F.lit(REASON_FIELD_COUNT))
        .when(F.col("_price").isNull(), F.lit(REASON_BAD_PRICE))
        .when(F.col("_sales").isNull(), F.lit(REASON_BAD_SALES))
    )
    return split.select(*_carry(lines, value_col), value_col, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
