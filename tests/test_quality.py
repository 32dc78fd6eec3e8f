import os

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import quality as q
from shoplytics.plans import data_quality as dq
from shoplytics.sqltext import load_sql

from .oracle import assert_matches, duck


@pytest.mark.parametrize("name,job", [
    ("traffic_quality_profile", dq.traffic_quality_profile),
    ("traffic_late_rows", dq.traffic_late_rows),
    ("traffic_heavy_sessions", dq.traffic_heavy_sessions),
    ("traffic_ingest_validate", dq.traffic_ingest_validate),
    ("order_flag_conflicts", dq.order_flag_conflicts),
    ("session_channel_fanout", dq.session_channel_fanout),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb_sql(spark, name, job, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, path), path, load_sql(dq.__file__, "data_quality_sql", name))


def test_reach_estimates_within_five_percent(spark, odd):
    got = {(r.ds, r.shop_id): (r.views, r.sessions) for r in dq.shop_daily_reach_approx(spark, odd).collect()}
    _, exact = duck(odd, """
        SELECT ds, shop_id, count(DISTINCT CASE WHEN length(tracker_id) > 0 THEN tracker_id END),
               count(DISTINCT session_id)
        FROM traffic_log WHERE length(shop_id) > 0 GROUP BY ds, shop_id""")
    assert set(got) == {(d, s) for d, s, _, _ in exact}
    for d, s, views, sessions in exact:
        gv, gs = got[(d, s)]
        assert abs(gv - views) <= max(1, 0.05 * views)
        assert abs(gs - sessions) <= max(1, 0.05 * sessions)


def test_ingest_writes_clean_partitions(spark, odd, scratch):
    out = os.path.join(scratch, "ingest")
    quarantine = dq.traffic_ingest_validate(spark, odd, out)
    clean = spark.read.parquet(os.path.join(out, "clean"))
    total = spark.read.parquet(os.path.join(odd, "traffic_log.parquet")).count()
    assert clean.count() + quarantine.count() == total
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_quality_profile_counts_repeats(spark):
    # Made-up rows: three copies of one view and one other view.
    row = ("2016-06-01", "s", "1", "16", "", "", "t", "", "", "201606011200")
    other = ("2016-06-01", "s", "", "abc", "", "", "", "", "", "201602301200")
    df = spark.createDataFrame([row, row, row, other], ", ".join(f"c{i} string" for i in range(10)))
    df = df.toDF("ds", "session_id", "shop_id", "page_type_id", "ref_page_type_id", "nav_page_type_id",
                 "tracker_id", "cart_page_track_id", "ordr_code", "track_tm")
    r = q.traffic_quality_profile(df).collect()[0]
    assert (r.rows, r.repeat_rows, r.blank_shop, r.bad_page_type, r.blank_tracker, r.bad_track_tm) == (4, 2, 1, 1, 1, 1)
