"""The live shop monitor: any order, repeats and restarts give the same table."""

import os
import random

import pytest

from shoplytics.sources.tables import TRAFFIC_SCHEMA, read_traffic
from shoplytics.sqltext import load_sql
from shoplytics.streaming import activity
from shoplytics.streaming.activity import hourly_activity, hourly_activity_stream
from shoplytics.streaming.sources import read_traffic_files

from .oracle import assert_matches

SQL = load_sql(activity.__file__, "activity_sql", "shop_hourly_activity")


def count(spark, src, scratch, **settings):
    query = hourly_activity_stream(read_traffic_files(spark, src, 1), f"{scratch}/out", f"{scratch}/state", {"availableNow": True}, **settings)
    query.awaitTermination()
    assert query.exception() is None
    return hourly_activity(spark, f"{scratch}/out")


@pytest.mark.parametrize("seed", [1, 2])
def test_order_repeats_and_restarts_change_nothing(spark, scratch, seed):
    # Made-up views: one shop twice in an hour, a view filed a day late, blank ids and odd minutes.
    def view(shop, minute, tracker="", cart="", order="", ds="2016-06-01"):
        return (ds, "s", shop, "1", "", "", tracker, cart, order, minute)

    rows = [view("1", "201606010859", "t1"), view("1", "201606010800", "t2", "c1", "o1"), view("1", "201606010801", "t2", "c2", "o1", "2016-06-02"),
            view("1", "201606010900", "t1"), view("2", "201606010900"), view("2", "201606010901", None, None, None), view("3", "201602300900", "t"),
            view("", "201606010900", "t"), view(None, "201606010900", "t"), view("3", "2016060109001", "t"), view("3", "201606010900\n", "t"), view("3", None, "t")]
    rows += rows[:5]
    random.Random(seed).shuffle(rows)
    for start in range(0, len(rows), 6):
        spark.createDataFrame(rows[start:start + 6], TRAFFIC_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch}/in")
        found = count(spark, f"{scratch}/in", scratch)
    assert sorted((str(r.hour_start), *r[1:]) for r in found.collect()) == [
        ("2016-06-01 08:00:00", "1", 2, 2, 1), ("2016-06-01 09:00:00", "1", 1, 0, 0), ("2016-06-01 09:00:00", "2", 0, 0, 0)]


def test_activity_of_the_whole_log(spark, sf001, scratch):
    read_traffic(spark, sf001).repartition(3).write.parquet(f"{scratch}/in")
    assert_matches(count(spark, f"{scratch}/in", scratch), sf001, SQL)


def test_hours_beyond_the_lateness_stay(spark, scratch):
    for i, minute in enumerate(["201606010800", "201606100800", "201606100801", "201606010801", "201606100802"]):
        spark.createDataFrame([("d", "s", "1", "1", "", "", f"t{i}", "", "", minute)], TRAFFIC_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        found = count(spark, f"{scratch}/in", scratch, lateness="1 day")
    assert sorted((r.hour_start.day, r.views) for r in found.collect()) == [(1, 1), (10, 3)]
    assert os.path.isdir(f"{scratch}/out/batch_id=0")
