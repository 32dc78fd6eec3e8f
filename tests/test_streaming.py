import datetime as dt
import glob
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import pairs as P
from shoplytics.operators import windows as W
from shoplytics.sources.tables import KV_MESSAGE_SCHEMA
from shoplytics.streaming import jobs as J
from shoplytics.streaming.sources import read_message_files, with_clock

NOW = {"availableNow": True}


def t(s):
    return dt.datetime(2016, 6, 1) + dt.timedelta(seconds=s)


# Made-up messages for the tests: the worked example of the window jobs, a
# late message, a message without pairs and a malformed token.
CHUNKS = [
    [(1, "pairs_a", 0, 1, t(0), "a,1"), (2, "pairs_a", 0, 2, t(1), "b,2 noise"), (3, "pairs_b", 0, 1, t(1), "a,100")],
    [(4, "pairs_a", 0, 3, t(3), "a,3\ta,3 a,x"), (5, "pairs_b", 0, 2, t(3), "b,200"), (6, "pairs_b", 0, 3, t(5), "a,300 d,400")],
    [(7, "pairs_a", 0, 4, t(10), "c,5"), (8, "pairs_a", 0, 5, t(2), "e,9"), (9, "pairs_b", 0, 4, t(11), None)],
]
# A bounded replay ends with two far-future messages without payload: the
# first moves event time past every window, the second lets Spark emit them.
END = [[(-1, "end", 0, 0, dt.datetime(2200, 1, 1), None)], [(-2, "end", 0, 1, dt.datetime(2200, 1, 1), None)]]


def write_chunk(spark, folder, rows):
    spark.createDataFrame(rows, KV_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def staged(spark, scratch, with_end=True):
    folder = os.path.join(scratch, "in")
    for rows in CHUNKS + (END if with_end else []):
        write_chunk(spark, folder, rows)
    return folder


def batch_pairs(spark, topics=None):
    msgs = spark.createDataFrame([r for c in CHUNKS for r in c], KV_MESSAGE_SCHEMA)
    if topics:
        msgs = msgs.where(F.col("topic").isin(topics))
    return P.extract_pairs(msgs)


def bag(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_join_and_cogroup_streams_equal_batch(spark, scratch):
    src = staged(spark, scratch)
    run(J.join_sum_stream(read_message_files(spark, src, 1), f"{scratch}/j", f"{scratch}/jc", left_len=4, right_len=2, trigger=NOW))
    run(J.cogroup_stream(read_message_files(spark, src, 1), f"{scratch}/c", f"{scratch}/cc", left_len=4, right_len=2, trigger=NOW))
    left, right = batch_pairs(spark, ["pairs_a"]), batch_pairs(spark, ["pairs_b"])
    assert bag(spark.read.parquet(f"{scratch}/j")) == bag(W.join_sum(left, right, 4, 2, 2))
    assert bag(spark.read.parquet(f"{scratch}/c")) == bag(W.cogroup(left, right, 4, 2, 2))
    got = {(r.window_end, r.k): r.total for r in spark.read.parquet(f"{scratch}/j").collect()}
    assert got[(t(2), "a")] == 101 and got[(t(6), "a")] == 306


def test_window_sql_stream_equals_batch_and_writes_lines(spark, scratch):
    src = staged(spark, scratch)
    sql = "select k, sum(v) as s from kv group by k"
    run(J.window_sql_stream(read_message_files(spark, src, 1), sql, f"{scratch}/o", f"{scratch}/oc", length_s=4,
                            trigger=NOW, lines_out=f"{scratch}/l"))
    out = spark.read.parquet(f"{scratch}/o").select("window_end", "k", "s")
    assert bag(out) == bag(W.window_sql(batch_pairs(spark, ["pairs_a"]), sql, 4, 2))
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/l").collect())
    assert lines == sorted(f"{r.k},{r.s}" for r in out.collect())


def test_pairs_are_held_once_for_all_their_windows(spark, scratch):
    # Made-up messages: windows close while later ones still need their pairs, and the stream restarts each time.
    src, sql, rows = f"{scratch}/in", "select * from kv", 0
    chunks = [[(i, "pairs_a", 0, i, t(i), f"a,{i} a,{i} b,1") for i in range(start, start + 10)] for start in (0, 10, 40, 50)]
    for chunk in chunks + END:
        write_chunk(spark, src, chunk)
        query = J.window_sql_stream(read_message_files(spark, src, 1), sql, f"{scratch}/o", f"{scratch}/c", length_s=20, trigger=NOW, watermark="1 second")
        run(query)
        rows = max([rows] + [p.stateOperators[0].numRowsTotal for p in query.recentProgress])
    pairs = P.extract_pairs(spark.createDataFrame([m for c in chunks for m in c], KV_MESSAGE_SCHEMA))
    assert bag(spark.read.parquet(f"{scratch}/o").select("window_end", "k", "v")) == bag(W.window_sql(pairs, sql, 20, 2))
    assert 0 < rows <= 60


@pytest.mark.parametrize("sql", ["select k, sum(v) as n from kv\ngroup by rollup(k)", "select k, v as n from kv where v = (select max(v) from kv)",
                                 "select k, v as n from kv where k in (select max(k) from kv)"])
def test_stream_runs_queries_that_need_a_run_for_each_window(spark, scratch, sql):
    src = staged(spark, scratch)
    run(J.window_sql_stream(read_message_files(spark, src, 1), sql, f"{scratch}/o", f"{scratch}/oc", length_s=4, trigger=NOW, whole=True))
    out = bag(spark.read.parquet(f"{scratch}/o").select("window_end", "k", "n"))
    assert out and out == bag(W.window_sql(batch_pairs(spark, ["pairs_a"]), sql, 4, 2, whole=True))


def test_live_sql_switches_text_by_window_end(spark, scratch):
    src = staged(spark, scratch)
    versions = spark.createDataFrame(
        [(1, t(0), "select count(*) as n from kv"), (2, t(5), ""), (3, t(9), "select k from kv\nselect 1")],
        "version_id long, valid_from timestamp, sql_text string")
    run(J.live_window_sql_stream(read_message_files(spark, src, 1), lambda: versions, f"{scratch}/v", f"{scratch}/vc",
                                 length_s=4, trigger=NOW))
    got = sorted((r.window_end, r.version_id, r.line) for r in spark.read.parquet(f"{scratch}/v").collect())
    assert got == [(t(2), 1, "2"), (t(4), 1, "5"), (t(12), 3, "c"), (t(14), 3, "c")]


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, scratch):
    src, out, cp = f"{scratch}/in", f"{scratch}/j", f"{scratch}/jc"
    for i, rows in enumerate(CHUNKS + END):
        write_chunk(spark, src, rows)
        run(J.join_sum_stream(read_message_files(spark, src, 1), out, cp, left_len=4, right_len=2, trigger=NOW))
    once = bag(W.join_sum(batch_pairs(spark, ["pairs_a"]), batch_pairs(spark, ["pairs_b"]), 4, 2, 2))
    assert bag(spark.read.parquet(out)) == once


def test_key_sums_and_archive(spark, scratch):
    src = staged(spark, scratch)
    run(J.key_sums_stream(read_message_files(spark, src, 1), f"{scratch}/k", f"{scratch}/kc", length_s=4, trigger=NOW))
    latest = J.latest_updates(spark.read.parquet(f"{scratch}/k"), ["window_end", "topic", "k"], ["pairs", "total"])
    assert bag(latest) == bag(W.key_counts(batch_pairs(spark), 4, 2).select("window_end", "topic", "k", "pairs", "total"))
    run(J.archive_stream(read_message_files(spark, src, 1), f"{scratch}/a", f"{scratch}/ac", trigger=NOW))
    want = Counter(r[5] for c in CHUNKS for r in c if r[5] is not None)
    assert Counter(r.value for r in spark.read.text(f"{scratch}/a").collect()) == want


def test_query_file_is_reread_every_batch(spark, scratch):
    src = os.path.join(scratch, "in")
    qfile = os.path.join(scratch, "query.sql")
    with open(qfile, "w") as fh:
        fh.write("select count(*) as n from kv\nignored second line\n")
    for rows in CHUNKS + END:
        write_chunk(spark, src, rows)
    run(J.live_window_sql_stream(read_message_files(spark, src, 1), J.query_file_versions(spark, qfile),
                                 f"{scratch}/f", f"{scratch}/fc", length_s=4, trigger=NOW))
    got = sorted((r.window_end, r.line) for r in spark.read.parquet(f"{scratch}/f").collect())
    assert got == [(t(2), "2"), (t(4), "5"), (t(6), "3"), (t(12), "1"), (t(14), "1")]


def test_archive_restart_neither_loses_nor_repeats(spark, scratch):
    src, out, cp = f"{scratch}/in", f"{scratch}/a", f"{scratch}/ac"
    for rows in CHUNKS:
        write_chunk(spark, src, rows)
        run(J.archive_stream(read_message_files(spark, src, 1), out, cp, trigger=NOW))
    want = Counter(r[5] for c in CHUNKS for r in c if r[5] is not None)
    assert Counter(r.value for r in spark.read.text(out).collect()) == want


def test_query_file_change_applies_after_restart(spark, scratch):
    src, out, cp = f"{scratch}/in", f"{scratch}/f", f"{scratch}/fc"
    qfile = os.path.join(scratch, "query.sql")
    with open(qfile, "w") as fh:
        fh.write("select count(*) as n from kv")
    write_chunk(spark, src, CHUNKS[0] + CHUNKS[1])
    write_chunk(spark, src, [(20, "pairs_a", 1, 1, t(200), None)])
    write_chunk(spark, src, [(21, "pairs_a", 1, 2, t(200), None)])
    run(J.live_window_sql_stream(read_message_files(spark, src, 1), J.query_file_versions(spark, qfile), out, cp,
                                 length_s=4, watermark="10 seconds", trigger=NOW))
    first = {r.window_end for r in spark.read.parquet(out).collect()}
    with open(qfile, "w") as fh:
        fh.write("select k from kv where v > 4")
    write_chunk(spark, src, [(30, "pairs_a", 1, 3, t(300), "z,7")])
    for rows in END:
        write_chunk(spark, src, rows)
    run(J.live_window_sql_stream(read_message_files(spark, src, 1), J.query_file_versions(spark, qfile), out, cp,
                                 length_s=4, watermark="10 seconds", trigger=NOW))
    rows = spark.read.parquet(out).collect()
    early = sorted(r.line for r in rows if r.window_end in first)
    late = sorted(r.line for r in rows if r.window_end not in first)
    assert early and all(line.isdigit() for line in early)
    assert late == ["z", "z"]


def test_append_key_sums_equal_batch(spark, scratch):
    src = staged(spark, scratch)
    run(J.key_sums_stream(read_message_files(spark, src, 1), f"{scratch}/k", f"{scratch}/kc", length_s=4, trigger=NOW,
                          output_mode="append"))
    got = spark.read.parquet(f"{scratch}/k").select("window_end", "topic", "k", "pairs", "total")
    assert bag(got) == bag(W.key_counts(batch_pairs(spark), 4, 2).select("window_end", "topic", "k", "pairs", "total"))


def test_windows_with_gaps_equal_batch(spark, scratch):
    src, sql = staged(spark, scratch), "select k, count(*) as n from kv group by k"
    left, right = batch_pairs(spark, ["pairs_a"]), batch_pairs(spark, ["pairs_b"])
    run(J.window_sql_stream(read_message_files(spark, src, 1), sql, f"{scratch}/w", f"{scratch}/wc", length_s=2, slide_s=6, trigger=NOW))
    assert bag(spark.read.parquet(f"{scratch}/w").select("window_end", "k", "n")) == bag(W.window_sql(left, sql, 2, 6)) != Counter()
    sums = bag(W.key_counts(batch_pairs(spark), 2, 6).select("window_end", "topic", "k", "pairs", "total"))
    for mode in ("append", "update"):
        run(J.key_sums_stream(read_message_files(spark, src, 1), f"{scratch}/{mode}", f"{scratch}/{mode}c", length_s=2, slide_s=6, trigger=NOW, output_mode=mode))
        assert bag(J.latest_updates(spark.read.parquet(f"{scratch}/{mode}"), ["window_end", "topic", "k"], ["pairs", "total"])) == sums
    run(J.cogroup_stream(read_message_files(spark, src, 1), f"{scratch}/g", f"{scratch}/gc", left_len=4, right_len=2, slide_s=6, trigger=NOW))
    assert bag(spark.read.parquet(f"{scratch}/g")) == bag(W.cogroup(left, right, 4, 2, 6))
    run(J.join_sum_stream(read_message_files(spark, src, 1), f"{scratch}/j", f"{scratch}/jc", left_len=4, right_len=2, slide_s=6, trigger=NOW))
    assert bag(spark.read.parquet(f"{scratch}/j")) == bag(W.join_sum(left, right, 4, 2, 6))


def test_an_idle_stream_closes_its_last_window(spark, scratch):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    write_chunk(spark, f"{scratch}/in", [(1, "pairs_a", 0, 1, now, "a,1"), (2, "pairs_a", 0, 2, now, "a,2")])
    query = J.window_sql_stream(with_clock(read_message_files(spark, f"{scratch}/in")), "select k, sum(v) as s from kv group by k", f"{scratch}/o", f"{scratch}/c",
                                length_s=2, watermark="3 seconds", trigger={"processingTime": "1 second"})
    found, until = [], time.time() + 60
    while not found and time.time() < until:
        time.sleep(1)
        found = [r.s for f in glob.glob(f"{scratch}/o/batch_id=*/_SUCCESS") for r in spark.read.parquet(os.path.dirname(f)).collect()]
    query.stop()
    assert found == [3]


def test_messages_later_than_the_watermark_are_dropped(spark, scratch):
    # Made-up messages: event time jumps ahead, then one message comes 50 seconds late and one 5.
    for i, (sec, value) in enumerate([(0, "a,1"), (60, "a,2"), (61, None), (10, "a,10"), (56, "a,4")]):
        write_chunk(spark, f"{scratch}/in", [(i, "pairs_a", 0, i, t(sec), value)])
    for rows in END:
        write_chunk(spark, f"{scratch}/in", rows)
    run(J.key_sums_stream(read_message_files(spark, f"{scratch}/in", 1), f"{scratch}/k", f"{scratch}/kc", length_s=20, slide_s=20, watermark="10 seconds",
                          trigger=NOW, output_mode="append"))
    assert sorted((r.window_end, r.pairs, r.total) for r in spark.read.parquet(f"{scratch}/k").collect()) == [(t(20), 1, 1), (t(60), 1, 4), (t(80), 1, 2)]


def test_a_repeated_batch_is_not_sent_again(spark, scratch):
    src, sent = staged(spark, scratch), []

    def start():
        run(J.window_sql_stream(read_message_files(spark, src, 1), "select k, sum(v) as s from kv group by k", f"{scratch}/o", f"{scratch}/oc",
                                length_s=4, trigger=NOW, send=lambda rows: sent.extend(map(tuple, rows.collect()))))

    start()
    want = bag(W.window_sql(batch_pairs(spark, ["pairs_a"]), "select k, sum(v) as s from kv group by k", 4, 2))
    assert Counter(sent) == want
    # As if the stream had died before it noted that its last batch was done.
    last = max(int(os.path.basename(f)) for f in glob.glob(f"{scratch}/oc/commits/[0-9]*"))
    os.remove(f"{scratch}/oc/commits/{last}")
    os.remove(f"{scratch}/oc/commits/.{last}.crc")
    start()
    assert Counter(sent) == want == bag(spark.read.parquet(f"{scratch}/o").select("window_end", "k", "s"))
