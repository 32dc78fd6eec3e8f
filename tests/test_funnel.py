import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import funnel as fn
from shoplytics.plans import funnel_report as fr
from shoplytics.sqltext import load_sql
from shoplytics.sources.tables import TRAFFIC_COLUMNS

from .oracle import assert_matches

SQL_DIR = "funnel_report_sql"

TRAFFIC = """\
2015-06-01,s1,7,16,,,t1,,
2015-06-01,s1,7,16,,,t1,,
2015-06-01,s1,7,221,16,,t2,,
2015-06-01,s1,7,15,221,221,t3,c1,o1
2015-06-01,s1,7,123,16,16,t4,,o2
2015-06-01,s1,7,223,16,,,,
2015-06-01,s1,7,224,,,t5,,
2015-06-01,s1,7,295,224,,t6,,
2015-06-01,s1,7,15,225,,t13,,
2015-06-01,s1,,16,,,t7,,
2016-06-01,s2,8,314,,,t8,,
2016-06-01,s2,8,354,315,,t9,,
2016-06-01,s2,8,104,314,314,t10,c2,o3
2016-06-01,s3,8,314,,,t11,,
2016-06-01,s2,8,16,,,t12,,"""

EXPECTED = {
    ("2015-06-01", "s1", "7", 1, 2, 1, 4, 0, 1, 1, 1, 1, 1, 1, 1, 2, 1, 1, 10, 100),
    ("2016-06-01", "s2", "8", 1, 1, 1, 1, 0, 0, 0, 0, 1, 1, 1, 1, 1, 0, 2, 20, 200),
    ("2016-06-01", "s2", "8", 1, 1, 1, 1, 0, 0, 0, 0, 1, 1, 1, 1, 1, 0, 2, 20, 201),
}


def small_inputs(spark):
    rows = [tuple(line.split(",")) + ("201506011200",) for line in TRAFFIC.splitlines()]
    traffic = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRAFFIC_COLUMNS))
    orders = spark.createDataFrame(
        [("2015-06-01", "o1", 1), ("2015-06-01", "o1", 1), ("2015-06-01", "o2", 0), ("2015-06-01", "o3", 1)],
        "ds string, parnt_ordr_code string, ordr_activ_flg int")
    channels = spark.createDataFrame(
        [("s1", "7", 1, 10, 100), ("s1", "", 1, 10, 100), ("s2", "8", 2, 20, 200), ("s2", "8", 2, 20, 201)],
        "session_id string, shop_id string, pltfm_id int, refer_page_id int, chanl_id int")
    return traffic, orders, channels


def test_report_worked_example(spark):
    traffic, orders, channels = small_inputs(spark)
    metrics = fr.profile_metrics(traffic, orders, {"A": "2015-06-01", "B": "2016-06-01"})
    as_of = dt.datetime(2016, 6, 5, tzinfo=dt.timezone.utc)
    rows = fn.attach_channel(fn.stamp_load_time(metrics, as_of), channels).select(*fn.REPORT_COLUMNS)
    got = {tuple(r[c] for c in fn.SESSION_KEY + fn.METRICS + fn.CHANNEL_COLUMNS) for r in rows.collect()}
    assert got == EXPECTED
    assert {r.upt_time for r in rows.collect()} == {dt.datetime(2016, 6, 5)}


def test_blank_order_code_can_be_valid(spark):
    traffic, orders, _ = small_inputs(spark)
    extra = spark.createDataFrame([("2015-06-01", "", 1)], orders.schema)
    tagged = fn.tag_valid_orders(traffic, fn.active_orders(orders.unionByName(extra)))
    assert tagged.count() == traffic.count()
    blank_2015 = tagged.where((F.col("ds") == "2015-06-01") & (F.col("ordr_code") == ""))
    assert blank_2015.where(F.col("valid_code") == "").count() == blank_2015.count() > 0
    assert tagged.where((F.col("ds") == "2016-06-01") & F.col("valid_code").isNotNull()).count() == 0


def test_hot_session_gives_same_counts(spark):
    # A single made-up session holding most rows must not change results.
    traffic, orders, _ = small_inputs(spark)
    hot = [("2015-06-01", "hot", "7", "221", "16", "16", f"t{i % 50}", f"c{i % 7}", f"o{i % 3}", "201506011200")
           for i in range(3000)]
    big = traffic.unionByName(spark.createDataFrame(hot, traffic.schema))
    m = fn.session_metrics(fn.scope_traffic(big, "A"), fn.active_orders(orders), "A")
    r = m.where(F.col("session_id") == "hot").collect()[0]
    assert (r.hp_2, r.cls_pv, r.cart_pv, r.order_num, r.vaild_order_num) == (50, 50, 7, 3, 1)


def _file_digests(folder):
    import hashlib
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            path = os.path.join(root, f)
            with open(path, "rb") as fh:
                out[os.path.relpath(path, folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_report_stamp_is_one_instant(spark, sf001):
    as_of = dt.datetime(2016, 6, 5, tzinfo=dt.timezone.utc)
    stamps = {r.upt_time for r in fr.report_load_stamp(spark, sf001, as_of).select("upt_time").distinct().collect()}
    assert stamps == {dt.datetime(2016, 6, 5)}
    report = fr.shop_session_report(spark, sf001)
    assert report.select("upt_time").distinct().count() == 1
    assert {r.ds for r in report.select("ds").distinct().collect()} <= {"2015-06-01", "2016-06-01"}


def test_metrics_unchanged_by_repartitioning(spark, odd):
    from .oracle import rows_of
    traffic = spark.read.parquet(os.path.join(odd, "traffic_log.parquet"))
    orders = spark.read.parquet(os.path.join(odd, "order_dim.parquet"))
    dates = {"A": None, "B": None}
    once = rows_of(fr.profile_metrics(traffic, orders, dates))
    spread = rows_of(fr.profile_metrics(traffic.repartition(13, "tracker_id"), orders.repartition(3), dates))
    assert once == spread


def test_channel_revenue_matches_duckdb_sql(spark, sf001, odd):
    sql = load_sql(fr.__file__, SQL_DIR, "channel_order_revenue")
    for folder in (sf001, odd):
        assert_matches(fr.channel_order_revenue(spark, folder), folder, sql)
