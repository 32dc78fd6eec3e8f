import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplytics.operators import pairs as P
from shoplytics.operators import windows as W
from shoplytics.plans import kv_reports as kv

MSG_SCHEMA = "msg_id long, topic string, kpartition int, msg_offset long, ts timestamp, value string"


def ts(sec):
    import datetime as dt
    return dt.datetime(2016, 6, 1) + dt.timedelta(seconds=sec)


def test_pair_examples(spark):
    msgs = ["a-1,5\t", "a,1 noise b,-2", "a,1,9", ",5", "", None, "a, a,x a,1.5 a,2147483648 a,+4"]
    df = spark.createDataFrame([(i, "t", 0, i, ts(i), m) for i, m in enumerate(msgs)], MSG_SCHEMA)
    got = sorted((r.msg_id, r.pos, r.k, r.v) for r in P.extract_pairs(df).collect())
    assert got == [(0, 1, "a-1", 5), (1, 1, "a", 1), (1, 2, "b", -2), (2, 1, "a", 1), (3, 1, "", 5), (6, 5, "a", 4)]
    bad = sorted((r.msg_id, r.pos, r.token) for r in P.rejected_tokens(df).collect())
    assert bad == [(6, 1, "a,"), (6, 2, "a,x"), (6, 3, "a,1.5"), (6, 4, "a,2147483648")]
    with pytest.raises(Exception):
        P.extract_pairs(df, on_error="fail").collect()


def kv_frame(spark, rows):
    return spark.createDataFrame([(ts(s), k, v) for s, k, v in rows], "ts timestamp, k string, v long")


LEFT = [(0, "a", 1), (1, "b", 2), (3, "a", 3), (3, "a", 3), (10, "c", 5)]
RIGHT = [(1, "a", 100), (3, "b", 200), (5, "a", 300), (5, "d", 400)]


def end(e):
    return ts(e)


def test_window_sql_example(spark):
    got = W.window_sql(kv_frame(spark, LEFT), "select k, sum(v) as s from kv group by k", 4, 2).collect()
    # windows are aligned to the epoch, and 2016-06-01 00:00 is a multiple of 2 s
    want = {(end(2), "a", 1), (end(2), "b", 2), (end(4), "a", 7), (end(4), "b", 2), (end(6), "a", 6),
            (end(12), "c", 5), (end(14), "c", 5)}
    assert {tuple(r) for r in got} == want
    assert W.window_sql(kv_frame(spark, LEFT), "\nselect 1", 4, 2).count() == 0
    assert W.window_sql(kv_frame(spark, LEFT), "select count(*) from kv", 4, 2).count() == 5


def test_cogroup_and_join_example(spark):
    co = W.cogroup(kv_frame(spark, LEFT), kv_frame(spark, RIGHT), 4, 2, 2).collect()
    got = {(r.window_end, r.k): (tuple(r.left_values), tuple(r.right_values)) for r in co}
    assert got[(end(2), "a")] == ((1,), (100,))
    assert got[(end(4), "a")] == ((1, 3, 3), ())
    assert got[(end(6), "a")] == ((3, 3), (300,))
    assert got[(end(6), "d")] == ((), (400,))
    assert not any(e in (end(8), end(10)) for e, _ in got)
    js = {(r.window_end, r.k): r.total for r in W.join_sum(kv_frame(spark, LEFT), kv_frame(spark, RIGHT), 4, 2, 2).collect()}
    assert js == {(end(2), "a"): 101, (end(4), "b"): 202, (end(6), "a"): 306}


def test_slide_longer_than_window_leaves_gaps(spark):
    rows = W.sliding_rows(kv_frame(spark, [(1, "a", 1), (3, "a", 2)]), "ts", 2, 4).collect()
    assert [(r.window_end, r.v) for r in rows] == [(end(4), 2)]


def test_result_lines_write_null(spark):
    df = spark.createDataFrame([(ts(2), "a,b", None)], "window_end timestamp, k string, total long")
    assert W.result_lines(df).collect()[0].line == "a,b,null"


def test_replay_copies(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "replay_lines.parquet"))
    out = kv.replay_lines(lines, copies=3)
    nonempty = lines.where(F.length("line") > 0).count()
    assert out.count() == 3 * nonempty
    assert Counter(r.copy for r in out.collect()) == {1: nonempty, 2: nonempty, 3: nonempty}


def test_publish_round_trip(spark, sf001):
    pairs = kv.kv_extract_pairs(spark, sf001)
    msgs = kv.encode_pairs(pairs, "t").select(F.monotonically_increasing_id().alias("msg_id"), "topic",
                                               F.lit(0).alias("kpartition"), F.lit(0).cast("long").alias("msg_offset"),
                                               F.current_timestamp().alias("ts"), "value")
    back = Counter((r.k, r.v) for r in P.extract_pairs(msgs).collect())
    assert back == Counter((r.k, r.v) for r in pairs.collect())


def test_strict_validation_fails(spark, sf001):
    with pytest.raises(ValueError):
        kv.kv_extract_pairs_validate(spark, sf001, strict=True)


def test_read_delimited_file_as_view(spark, scratch):
    from shoplytics.sources.delimited import read_delimited
    path = os.path.join(scratch, "people.txt")
    # Made-up roster lines, including a line without a comma and extra fields.
    with open(path, "w") as fh:
        fh.write("Ann, 29\nBob,  41 ,x\nno comma here\n, 7\n")
    read_delimited(spark, path, ["name", "age"], view="people", trim=("age",))
    got = [tuple(r) for r in spark.sql("SELECT name, age FROM people").collect()]
    assert sorted(got, key=str) == sorted([("Ann", "29"), ("Bob", "41"), ("no comma here", None), ("", "7")], key=str)


def test_folder_publish_round_trip(spark, sf001, scratch):
    sink = os.path.join(scratch, "topics")
    msgs = kv.kv_pairs_publish(spark, sf001, sink=sink)
    back = spark.read.json(sink)
    assert Counter(r.value for r in back.collect()) == Counter(r.value for r in msgs.collect())
    assert {r.topic for r in back.select("topic").distinct().collect()} == {"pairs_out"}
    lines = kv.replay_lines_publish(spark, sf001, sink=os.path.join(scratch, "replay"), copies=2)
    assert spark.read.json(os.path.join(scratch, "replay")).count() == lines.count()


def test_window_sql_first_line_and_errors(spark):
    df = kv_frame(spark, LEFT)
    plain = W.window_sql(df, "select k, sum(v) as s from kv group by k", 4, 2).collect()
    semi = W.window_sql(df, "select k, sum(v) as s from kv group by k;\nselect 1", 4, 2).collect()
    assert sorted(plain) == sorted(semi)
    for wrong in ("select k, sum(v) from kv group by rollup(x)", "select from from", "select * from other"):
        with pytest.raises(ValueError):
            W.window_sql(df, wrong, 4, 2)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 500)), min_size=1, max_size=40))
def test_running_max_matches_list_model(spark, events):
    # Made-up offsets and event times in three topic partitions; tiny buckets
    # force the carried maximum across many bucket boundaries.
    rows, next_offset = [], {}
    for i, (part, sec) in enumerate(events):
        off = next_offset.get(part, 10) + (i % 3) + 1
        next_offset[part] = off
        rows.append((i, "t", part, off, ts(sec), "x"))
    df = spark.createDataFrame(rows, MSG_SCHEMA)
    got = {r.msg_id: r.prior for r in P.running_max_before(df, ["topic", "kpartition"], "msg_offset", "ts", "prior",
                                                           bucket_width=3).collect()}
    for part in {r[2] for r in rows}:
        seen = None
        for r in sorted((r for r in rows if r[2] == part), key=lambda r: r[3]):
            assert got[r[0]] == seen
            seen = r[4] if seen is None else max(seen, r[4])


@pytest.mark.parametrize("sql", [
    "with big as (select k, v from kv where v > 1) select k, sum(v) as total from big group by k",
    "select k, sum(v) as total from kv where v > 1 group by k -- sums",
])
def test_window_sql_takes_with_and_comments(spark, sql):
    pairs = spark.sql("select timestamp'2020-01-01 00:00:01' as ts, k, v from values ('a', 2), ('a', 3), ('b', 1) as t(k, v)")
    rows = W.window_sql(pairs, sql, 2, 2).collect()
    assert [(r.k, r.total) for r in rows] == [("a", 5)]


# Queries that one plan over all windows cannot hold.
EACH_WINDOW = {
    "select k, sum(v) as n from kv group by rollup(k)": lambda kv: [(k, sum(v for x, v in kv if x == k)) for k in {k for k, _ in kv}] + [(None, sum(v for _, v in kv))],
    "select k, v as n from kv where v = (select max(v) from kv)": lambda kv: [(k, v) for k, v in kv if v == max(v for _, v in kv)],
    "select k, v as n from kv where k in (select max(k) from kv)": lambda kv: [(k, v) for k, v in kv if k == max(k for k, _ in kv)],
    "select 'all' as k, (select count(*) from kv) as n": lambda kv: [("all", len(kv))],
    "with t as (select max(v) as m from kv) -- the top\nselect k, (select m from t) as n\nfrom kv order by k limit 1;": lambda kv: [(min(k for k, _ in kv), max(v for _, v in kv))],
}


@pytest.mark.parametrize("sql", EACH_WINDOW)
def test_any_query_runs_on_each_window(spark, monkeypatch, sql):
    monkeypatch.setattr(W, "WINDOWS_PER_JOB", 3)
    events = [(0, "a", 1), (1, "b", 2), (1, "b", 2), (3, "a", 3), (5, "", 9), (3700, "c", 4), (3701, "a", 4)]
    pairs = spark.createDataFrame([(ts(s), k, v) for s, k, v in events], "ts timestamp, k string, v bigint")
    want = Counter()
    for end in range(2, 3708, 2):
        kv = [(k, v) for s, k, v in events if end - 4 <= s < end]
        want.update([(ts(end), *r) for r in EACH_WINDOW[sql](kv)] if kv else [])
    assert Counter((r.window_end, r.k, r.n) for r in W.window_sql(pairs, sql, 4, 2, whole=True).collect()) == want
    assert W.window_sql(pairs.limit(0), sql, 4, 2, whole=True).count() == 0


def test_rows_shared_by_windows_are_written_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(W, "remove_fresh_dir", lambda _, path: written.append(path))
    rows = W.window_sql(kv_frame(spark, LEFT), "select k, sum(v) as n from kv group by rollup(k)", 60, 20, whole=True)
    assert {(r.window_end, r.n) for r in rows.where("k is null").collect()} == {(ts(end), 14) for end in (20, 40, 60)}
    assert [spark.read.parquet(path).count() for path in written] == [len(LEFT)]
