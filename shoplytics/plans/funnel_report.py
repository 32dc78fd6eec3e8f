"""The shop funnel report and the jobs around it.

Input tables (Parquet, one folder): ``traffic_log`` (page views),
``order_dim`` (order status per date) and ``session_channel`` (traffic source
of a session in a shop).  The report answers, per shop session: how many
views reached home, user-defined and category pages, how many moved on to
product pages, and how many carts, orders and valid orders followed shop-page
navigation, with the session's platform and channel attached.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import funnel as fn
from ..session import fresh_dir
from ..sources import sinks
from ..sources.catalog import fill_report
from ..sources.tables import read_table, read_traffic

REPORT_DATE = "2016-06-01"

REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in fn.SESSION_KEY]
    + [T.StructField(m, T.LongType()) for m in fn.METRICS]
    + [T.StructField("upt_time", T.TimestampType())]
    + [T.StructField(c, T.IntegerType()) for c in fn.CHANNEL_COLUMNS]
)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_dim")


def _channels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_channel")


def page_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every traffic row with its page types as INT and their classes under both profiles."""
    return fn.classify_pages(read_traffic(spark, folder))


def shop_scope(spark: SparkSession, folder: str, profile: str = "A", ds=...) -> DataFrame:
    """One profile's page views in real shops on its date (``ds=None``: all dates)."""
    return fn.scope_traffic(read_traffic(spark, folder), profile, ds)


def blank_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic with empty tracker, cart and order ids turned into NULL."""
    return fn.blanks_to_null(read_traffic(spark, folder))


def active_order_codes(spark: SparkSession, folder: str, ds: "str | None" = None) -> DataFrame:
    """Distinct parent order codes active on each date."""
    return fn.active_orders(_orders(spark, folder), ds)


def valid_order_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Each page view once, with ``valid_code`` when its order is active that day."""
    return fn.tag_valid_orders(read_traffic(spark, folder), fn.active_orders(_orders(spark, folder)))


def _scoped_metrics(spark, folder, profile, ds, metrics):
    p = fn.profile_of(profile)
    day = p.default_ds if ds is ... else ds
    active = None
    if "vaild_order_num" in metrics:
        active = fn.active_orders(_orders(spark, folder), day)
    m = fn.profile_session_metrics(read_traffic(spark, folder), active, {p.name: day}, metrics)
    return m.select(*fn.SESSION_KEY, *metrics)


def session_page_views(spark: SparkSession, folder: str, profile: str = "A", ds=...) -> DataFrame:
    """Distinct views of home, user-defined and category pages per shop session."""
    return _scoped_metrics(spark, folder, profile, ds, ["hp_pv", "ud_pv", "cls_pv"])


def session_page_transitions(spark: SparkSession, folder: str, profile: str = "A", ds=...) -> DataFrame:
    """Distinct views reached from each shop page class, by target class."""
    return _scoped_metrics(spark, folder, profile, ds,
                           ["hp_2", "hp_dtl", "dtl_pv", "ud_2", "ud_dtl", "cls_2", "cls_dtl"])


def session_conversions(spark: SparkSession, folder: str, profile: str = "A", ds=...) -> DataFrame:
    """Distinct carts, orders and valid orders credited to shop-page navigation."""
    return _scoped_metrics(spark, folder, profile, ds, ["cart_pv", "order_num", "vaild_order_num"])


def profile_metrics(traffic: DataFrame, orders: DataFrame, dates: "dict[str, str | None]") -> DataFrame:
    """Both profiles' session metrics stacked, each profile on its own date
    (``None``: every date); a session kept by both profiles appears twice.
    Both profiles are computed in one pass over the traffic."""
    days = set(dates.values())
    active = fn.active_orders(orders, None)
    if None not in days:
        active = active.where(F.col("ds").isin(sorted(days)))
    m = fn.profile_session_metrics(traffic, active, dates)
    return m.select(*fn.SESSION_KEY, *fn.METRICS)


def profile_metrics_union(spark: SparkSession, folder: str) -> DataFrame:
    """Per-profile session metrics over every date, stacked without re-aggregation."""
    return profile_metrics(read_traffic(spark, folder), _orders(spark, folder), {"A": None, "B": None})


def report_rows(spark: SparkSession, folder: str, dates: "dict[str, str | None]",
                as_of: "_dt.datetime | None" = None) -> DataFrame:
    """Report rows: metrics per profile, load time, then every channel row attached."""
    metrics = profile_metrics(read_traffic(spark, folder), _orders(spark, folder), dates)
    stamped = fn.stamp_load_time(metrics, as_of)
    return fn.attach_channel(stamped, _channels(spark, folder)).select(*fn.REPORT_COLUMNS)


def report_all_dates_rows(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return report_rows(spark, folder, {"A": None, "B": None}, as_of)


def shop_session_report(spark: SparkSession, folder: str, table: "str | None" = None,
                        as_of: "_dt.datetime | None" = None, report_date: str = REPORT_DATE) -> DataFrame:
    """The funnel report: profile A on its date, profile B on the report date.

    The rows overwrite partition ``ds=report_date`` of the report table (static
    overwrite; other partitions untouched).  Each row keeps its own date in a
    ``stat_date`` column.  Returns the rows read back, with ``ds`` = own date.
    """
    table = table or fresh_dir(spark, "shop_session_report")
    rows = report_rows(spark, folder, {"A": fn.PROFILE_A.default_ds, "B": report_date}, as_of)
    stored = rows.withColumnRenamed("ds", "stat_date")
    sinks.overwrite_partition(stored, table, "ds", report_date)
    schema = T.StructType([T.StructField("stat_date", T.StringType())]
                          + [f for f in REPORT_SCHEMA.fields if f.name != "ds"]
                          + [T.StructField("ds", T.StringType())])
    back = sinks.read_partitioned(spark, table, schema).where(F.col("ds") == report_date)
    return back.drop("ds").withColumnRenamed("stat_date", "ds").select(*fn.REPORT_COLUMNS)


def shop_session_report_all_dates(spark: SparkSession, folder: str, table: "str | None" = None,
                                  as_of: "_dt.datetime | None" = None) -> DataFrame:
    """The report over every date, written partitioned by ``ds`` (a rerun
    replaces only the partitions it writes).  Returns the table read back."""
    table = table or fresh_dir(spark, "shop_session_report_all_dates")
    sinks.write_partitioned(report_all_dates_rows(spark, folder, as_of), table, "ds")
    return sinks.read_partitioned(spark, table, _stored_schema()).select(*fn.REPORT_COLUMNS)


def _stored_schema() -> T.StructType:
    return T.StructType([f for f in REPORT_SCHEMA.fields if f.name != "ds"] + [T.StructField("ds", T.StringType())])


def report_load_stamp(spark: SparkSession, folder: str, as_of: "_dt.datetime | None" = None) -> DataFrame:
    """All-dates report rows stamped with one load time (``as_of`` or now)."""
    return report_all_dates_rows(spark, folder, as_of)


def write_report_table(spark: SparkSession, folder: str, table: str, as_of=None) -> None:
    """Write the all-dates report partitioned by ``ds`` (dynamic overwrite)."""
    sinks.write_partitioned(report_all_dates_rows(spark, folder, as_of), table, "ds")


def rewrite_report_partition(spark: SparkSession, folder: str, table: str, partition: str = REPORT_DATE,
                             as_of=None) -> None:
    """Static overwrite of one date partition from the inputs; no other
    partition folder is opened, and empty input leaves the partition empty."""
    day_rows = report_all_dates_rows(spark, folder, as_of).where(F.col("ds") == partition)
    sinks.overwrite_partition(day_rows, table, "ds", partition)


def read_report_table(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_partitioned(spark, table, _stored_schema()).select(*fn.REPORT_COLUMNS)


def report_partition_overwrite(spark: SparkSession, folder: str, table: "str | None" = None,
                               partition: str = REPORT_DATE) -> DataFrame:
    """Write the all-dates report partitioned by ``ds``, then rewrite one
    partition twice from the same inputs (static overwrite).  Returns the table
    read back: reruns add no rows and leave other partitions untouched."""
    table = table or fresh_dir(spark, "report_partition_overwrite")
    write_report_table(spark, folder, table)
    for _ in range(2):
        rewrite_report_partition(spark, folder, table, partition)
    return read_report_table(spark, table)


def session_channel_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop session seen in traffic with each of its channel rows."""
    sessions = (read_traffic(spark, folder)
                .where(F.col("shop_id").isNotNull() & (F.length("shop_id") > 0))
                .select(*fn.SESSION_KEY).distinct())
    return fn.attach_channel(sessions, _channels(spark, folder)).select(*fn.SESSION_KEY, *fn.CHANNEL_COLUMNS)


def shop_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per shop and profile from the session metrics (no channels)."""
    cols = ["hp_pv", "dtl_pv", "cls_pv", "cart_pv", "order_num", "vaild_order_num"]
    m = fn.profile_session_metrics(read_traffic(spark, folder), fn.active_orders(_orders(spark, folder)),
                                   {"A": None, "B": None}, cols)
    return (m.groupBy("ds", "shop_id", "profile")
            .agg(F.count(F.lit(1)).alias("sessions"), *[F.sum(c).cast("long").alias(c) for c in cols]))


def channel_funnel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All-dates report rows (fan-out included) rolled up by date, platform and channel."""
    rows = report_all_dates_rows(spark, folder)
    return (rows.groupBy("ds", "pltfm_id", "chanl_id")
            .agg(F.count(F.lit(1)).alias("report_rows"),
                 F.count_distinct("session_id", "shop_id").alias("sessions"),
                 F.sum("order_num").cast("long").alias("order_num"),
                 F.sum("vaild_order_num").cast("long").alias("vaild_order_num")))


def channel_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and paid amount per date, platform and channel: which traffic sources bring money."""
    return fn.order_revenue(read_table(spark, folder, "traffic_log"), read_table(spark, folder, "order_dim"),
                            read_table(spark, folder, "session_channel"))


def shop_funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, shop and profile: how shop-page traffic converts.

    ``shop_views`` = home + user-defined + category page views;
    ``detail_rate`` = product views reached from shop pages per shop view;
    ``cart_session_rate`` and ``order_session_rate`` = share of sessions with
    a cart or an order after shop navigation; ``valid_order_share`` = valid
    orders per order.  Rates are NULL when their denominator is 0.
    """
    cols = ["hp_pv", "ud_pv", "cls_pv", "dtl_pv", "cart_pv", "order_num", "vaild_order_num"]
    m = fn.profile_session_metrics(read_traffic(spark, folder), fn.active_orders(_orders(spark, folder)),
                                   {"A": None, "B": None}, cols)
    per = m.groupBy("ds", "shop_id", "profile").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("hp_pv") + F.col("ud_pv") + F.col("cls_pv")).cast("long").alias("shop_views"),
        F.sum("dtl_pv").cast("long").alias("detail_views"),
        F.count_if(F.col("cart_pv") > 0).alias("_cart_sessions"),
        F.count_if(F.col("order_num") > 0).alias("_order_sessions"),
        F.sum("order_num").alias("_orders"), F.sum("vaild_order_num").alias("_valid"))
    return per.select(
        "ds", "shop_id", "profile", "sessions", "shop_views", "detail_views",
        F.try_divide(F.col("detail_views").cast("double"), F.col("shop_views")).alias("detail_rate"),
        F.try_divide(F.col("_cart_sessions").cast("double"), F.col("sessions")).alias("cart_session_rate"),
        F.try_divide(F.col("_order_sessions").cast("double"), F.col("sessions")).alias("order_session_rate"),
        F.try_divide(F.col("_valid").cast("double"), F.col("_orders")).alias("valid_order_share"))


SESSIONS_SQL = ("select shop_id, count(distinct session_id) as sessions, count(distinct nullif(ordr_code, '')) as orders, "
                "GetDateTime() as upt_time from traffic_log where ds = '${ds}' group by shop_id")


def sql_report_backfill(spark: SparkSession, folder: str, table: "str | None" = None, sql: str = SESSIONS_SQL,
                        dates: "list[str] | None" = None) -> DataFrame:
    """Fill a named table, one partition for each date, by caller SQL: by default
    each shop's sessions and orders.  Without ``table``, a new one is made."""
    if dates is None:
        found = read_traffic(spark, folder).select("ds").distinct().where(F.col("ds").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
        dates = sorted(r.ds for r in found.collect())
    path = None if table else fresh_dir(spark, "report")
    return fill_report(spark, table or f"shop_report_{path[-12:]}", sql, dates, folder, path)
