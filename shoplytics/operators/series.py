"""Trailing means over ordered per-key series, and sentinel imputation.

Each row looks back at up to ``capacity`` earlier rows of its key (all rows,
or only valid ones).  A plain ``Window.partitionBy(key).orderBy(order)`` puts a
whole key in one task, which stalls when one shop holds a large share of the
table.  The default ``method="split"`` keeps every task bounded instead: rows
are cut into buckets of ``bucket_width`` consecutive order values (the order
column is unique within a key, so a bucket holds at most that many rows), and
each bucket also gets copies of the few earlier rows that its own look back at.
Windows inside the buckets then give the same results as one over the whole key.

``method="window"`` is the one-window form, for callers who know that no key is
large.  Nothing chooses it for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_WIDTH = 1 << 20


def in_buckets(df: DataFrame, keys: list[str], order: str, needs: list[tuple[Column, int]],
               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``df`` with each row's ``_bucket``, plus copies of earlier rows, marked ``_copy``.

    For each condition and count in ``needs``, a bucket gets the last so many rows
    before it that meet the condition.  Only the last rows of each bucket are moved to find them."""
    rows = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    starts = rows.select(*keys, "_bucket").distinct().withColumn("_found", F.lit(0))
    from_end = Window.partitionBy(*keys, "_bucket").orderBy(F.desc(order))
    in_turn = Window.partitionBy(*keys).orderBy("_bucket", "_found", F.col("_row")[order]).rowsBetween(Window.unboundedPreceding, 0)
    copies = []
    for condition, count in needs:
        last = (rows.where(condition).withColumn("_place", F.row_number().over(from_end)).where(F.col("_place") <= count)
                .select(*keys, "_bucket", F.lit(1).alias("_found"), F.struct(*df.columns).alias("_row")))
        recent = Window.partitionBy(*keys).orderBy("_nth").rangeBetween(1 - count, 0)
        before = (last.unionByName(starts, allowMissingColumns=True).withColumn("_nth", F.sum("_found").over(in_turn))
                  .withColumn("_rows", F.collect_list("_row").over(recent)).where(F.col("_found") == 0))
        copies.append(before.select("_bucket", F.explode("_rows").alias("_row")).select("_row.*", "_bucket"))
    copied = copies[0] if len(copies) == 1 else reduce(DataFrame.unionByName, copies).distinct()
    return rows.withColumn("_copy", F.lit(False)).unionByName(copied.withColumn("_copy", F.lit(True)))


def without_copies(df: DataFrame) -> DataFrame:
    """The rows that ``in_buckets`` was given, with what was computed since."""
    return df.where(~F.col("_copy")).drop("_bucket", "_copy")


def trailing_mean(df: DataFrame, col: str, keys: list[str], order: str,
                  capacity: int = 3, out: str = "trailing_mean", method: str = "split",
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Mean of the non-NULL ``col`` of the up to ``capacity`` rows right before
    each row (NULLs take a slot but no weight); 0.0 when there are none.  A NaN
    among them gives NaN."""
    if method == "window":
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-capacity, -1)
        return df.withColumn(out, F.coalesce(F.avg(col).over(w), F.lit(0.0)))
    parts = in_buckets(df, keys, order, [(F.lit(True), capacity)], bucket_width)
    return without_copies(trailing_mean(parts, col, [*keys, "_bucket"], order, capacity, out, "window"))


def above_trailing_mean(value: Column, mean: Column) -> Column:
    """True when ``value`` is strictly above ``mean``; false when either is NaN;
    NULL when ``value`` is NULL.  (Spark orders NaN above every number, so NaN
    is tested first.)"""
    return (F.when(value.isNull(), F.lit(None).cast("boolean"))
            .when(F.isnan(value) | F.isnan(mean), F.lit(False))
            .otherwise(value > mean))


def is_reading(col: str, sentinel: float = -1.0) -> Column:
    """Whether a value is neither NULL nor the sentinel."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(sentinel))


def impute_sentinel(df: DataFrame, col: str, keys: list[str], order: str,
                    sentinel: float = -1.0, default: float = 0.0, capacity: int = 3,
                    out: str = "pv_filled", flag: str = "imputed", method: str = "split",
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Replace ``sentinel`` and NULL readings with the mean of the last
    ``capacity`` valid readings of the same key (imputed values never count),
    or ``default`` before any.  NaN is a valid reading unless it is the sentinel."""
    valid = is_reading(col, sentinel)
    if method == "window":
        n = F.sum(valid.cast("int")).over(Window.partitionBy(*keys).orderBy(order)
                                           .rowsBetween(Window.unboundedPreceding, 0))
        d = df.withColumn("_n", n).withColumn("_valid", valid)
        frame = Window.partitionBy(*keys).orderBy("_n").rangeBetween(1 - capacity, 0)
        mean = F.avg(F.when(F.col("_valid"), F.col(col))).over(frame)
        return (d.withColumn(out, F.when(F.col("_valid"), F.col(col)).otherwise(F.coalesce(mean, F.lit(float(default)))))
                .withColumn(flag, ~F.col("_valid")).drop("_n", "_valid"))
    parts = in_buckets(df, keys, order, [(valid, capacity)], bucket_width)
    return without_copies(impute_sentinel(parts, col, [*keys, "_bucket"], order, sentinel, default, capacity, out, flag, "window"))
