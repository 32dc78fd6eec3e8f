"""Data-quality checks on raw traffic, orders and channels.

All checks are aggregations with map-side partial aggregation; none gathers a
whole group into one task.  Exact repeats are counted by first grouping on all
columns, which collapses copies before the shuffle even when one group of
copies is a large share of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.minutes import is_calendar_minute, minute_key_date
from ..functions.page_types import page_type_int
from ..sources.tables import TRAFFIC_COLUMNS


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("long")


def traffic_quality_profile(traffic: DataFrame) -> DataFrame:
    """Per ds: rows, exact repeats, blank and NULL shops, junk page types,
    blank trackers, invalid minute keys and rows tracked on another date."""
    distinct_rows = traffic.groupBy(*TRAFFIC_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    pt = F.col("page_type_id")
    valid_tm = is_calendar_minute("track_tm")
    return (distinct_rows.groupBy("ds").agg(
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        _count_if(F.col("shop_id") == "").alias("blank_shop"),
        _count_if(F.col("shop_id").isNull()).alias("null_shop"),
        _count_if(pt.isNotNull() & (pt != "") & page_type_int(pt).isNull()).alias("bad_page_type"),
        _count_if(F.coalesce(F.col("tracker_id"), F.lit("")) == "").alias("blank_tracker"),
        _count_if(~valid_tm).alias("bad_track_tm"),
        _count_if(valid_tm & (minute_key_date("track_tm") != F.col("ds"))).alias("late_rows"),
    ))


def late_rows(traffic: DataFrame) -> DataFrame:
    """Rows with a valid minute key whose date differs from ``ds``, with the
    tracked date and how many days later the row was filed."""
    track_date = minute_key_date("track_tm")
    return (traffic.where(is_calendar_minute("track_tm") & (track_date != F.col("ds")))
            .withColumn("track_date", track_date)
            .withColumn("days_late", F.datediff(F.to_date("ds"), F.to_date("track_date")).cast("int")))


def heavy_sessions(traffic: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sessions with most rows (ties by session_id), with their dates,
    shops and share of all rows."""
    total = traffic.select(F.count(F.lit(1))).scalar()
    shop = F.when(F.length("shop_id") > 0, F.col("shop_id"))
    per = (traffic.groupBy("session_id")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("ds").alias("dates"),
                F.count_distinct(shop).alias("shops")))
    top = per.orderBy(F.col("rows").desc(), F.col("session_id").asc()).limit(n)
    # The rank window runs over the n rows left after the limit only.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rows").desc(), F.col("session_id").asc())).cast("int"))
    return ranked.select("rank", "session_id", "rows", "dates", "shops",
                         (F.col("rows") / total).alias("share"))


def ingest_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule (shop, page_type, track_tm) or NULL."""
    reason = (F.when(F.coalesce(F.col("shop_id"), F.lit("")) == "", F.lit("shop"))
              .when(page_type_int("page_type_id").isNull(), F.lit("page_type"))
              .when(~is_calendar_minute("track_tm"), F.lit("track_tm")))
    return df.withColumn("reason", reason)


def order_flag_conflicts(orders: DataFrame) -> DataFrame:
    """Parent codes seen on several dates or with several flag values."""
    flag = F.coalesce(F.col("ordr_activ_flg").cast("string"), F.lit("null"))
    per = orders.groupBy("parnt_ordr_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ds").alias("n_dates"),
        F.count_distinct(flag).alias("_n_flags"),
        F.count_distinct(F.when(F.col("ordr_activ_flg") == 1, F.col("ds"))).alias("active_dates"),
        F.count_distinct(F.when(F.coalesce(F.col("ordr_activ_flg"), F.lit(0)) == 0, F.col("ds"))).alias("inactive_dates"),
    )
    return (per.where((F.col("n_dates") > 1) | (F.col("_n_flags") > 1))
            .select("parnt_ordr_code", "n_rows", "n_dates", "active_dates", "inactive_dates"))


def channel_fanout(channels: DataFrame) -> DataFrame:
    """(session_id, shop_id) pairs with two or more channel rows."""
    variant = F.struct("pltfm_id", "refer_page_id", "chanl_id")
    return (channels.groupBy("session_id", "shop_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(variant).alias("n_variants"))
            .where(F.col("n_rows") >= 2))


def shop_daily_reach(traffic: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct views and sessions per (ds, shop) with HyperLogLog++;
    ``rsd`` 0.01 keeps the error well inside 5%."""
    tracker = F.when(F.length("tracker_id") > 0, F.col("tracker_id"))
    return (traffic.where(F.length("shop_id") > 0)
            .groupBy("ds", "shop_id")
            .agg(F.approx_count_distinct(tracker, rsd).alias("views"),
                 F.approx_count_distinct("session_id", rsd).alias("sessions")))
