"""Word and staging helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.session import run_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared run folder and return it as read back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation,
    and gives the planner the measured size of the data.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash(text: Column) -> Column:
    """Tells apart rows that share an id; only ever compared between rows with the same id."""
    return F.xxhash64(text)


def apply_verdicts(docs: DataFrame, verdicts: DataFrame, single: bool = True) -> DataFrame:
    """Keep the rows of ``docs`` that ``verdicts`` (``doc_id``, ``text_hash``, ``kept``) keeps.

    With ``single``, rows equal in id and text count as one document: one of them stays.
    Ids and texts may be null.
    """

    def same(left: str, right: str) -> Column:
        return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (
            text_hash(F.col(f"{left}.text")) == F.col(f"{right}.text_hash")
        )

    dropped = verdicts.where("not kept").select("doc_id", "text_hash")
    rest = docs.alias("d").join(dropped.alias("v"), same("d", "v"), "left_anti")
    if not single:
        return rest
    repeated = staged(verdicts.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1"), "repeated-rows")
    if repeated.isEmpty():
        return rest
    singles = rest.alias("d").join(repeated.alias("r"), same("d", "r"), "left_anti")
    copies = rest.alias("d").join(repeated.alias("r"), same("d", "r"), "left_semi")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    first = copies.groupBy("doc_id", text_hash(F.col("text"))).agg(
        F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias("row")
    )
    return singles.unionByName(first.select("row.*"))
