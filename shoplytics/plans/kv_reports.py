"""Batch jobs over the key/value message log.

``kv_messages`` holds two topics of messages whose payloads are
whitespace-separated ``key,int`` tokens.  These jobs parse the pairs, check
the log (malformed tokens, hot keys, late and re-delivered messages), place
pairs in sliding windows, run caller SQL per window, co-group and join the
two topics over windows of different lengths, and publish pairs and text
lines as producer messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pairs as P
from ..operators import windows as W
from ..session import fresh_dir
from ..sources import sinks
from ..sources.delimited import split_fields
from ..sources.tables import read_table

ROLLUP_SQL = "select k, count(*) as pairs, sum(v) as total from kv where v >= (select avg(v) from kv) group by rollup(k)"
DEFAULT_SQL = "select * from kv"
LEFT_TOPIC, RIGHT_TOPIC = "pairs_a", "pairs_b"
LEFT_LEN, RIGHT_LEN, SLIDE = 60, 4, 2


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kv_messages")


def _pairs(spark: SparkSession, folder: str, topics: "tuple[str, ...] | None" = None) -> DataFrame:
    m = _messages(spark, folder)
    if topics:
        m = m.where(F.col("topic").isin(list(topics)))
    return P.extract_pairs(m)


def kv_extract_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per well-formed token of every message."""
    return _pairs(spark, folder)


def kv_extract_pairs_validate(spark: SparkSession, folder: str, strict: bool = False,
                              quarantine: "str | None" = None) -> DataFrame:
    """Rejected tokens with their message id.  They are stored in the
    folder ``quarantine``, or one of their own under the shared folder; in ``strict`` mode the job raises when any token is rejected."""
    bad = P.rejected_tokens(_messages(spark, folder))
    quarantine = quarantine or fresh_dir(spark, "kv_rejected_tokens")
    bad.write.parquet(quarantine)
    bad = spark.read.parquet(quarantine)
    if strict:
        n = bad.count()
        if n:
            raise ValueError(f"{n} malformed tokens in the message log")
    return bad


def kv_hot_key_share(spark: SparkSession, folder: str) -> DataFrame:
    return P.hot_key_share(_pairs(spark, folder))


def kv_late_messages(spark: SparkSession, folder: str, delay_s: float = 0.0) -> DataFrame:
    return P.late_messages(_messages(spark, folder), delay_s)


def kv_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return P.drop_redeliveries(_messages(spark, folder))


def kv_sliding_rows(spark: SparkSession, folder: str, length_s: int = 60, slide_s: int = 2) -> DataFrame:
    pairs = _pairs(spark, folder).select("msg_id", "pos", "topic", "ts", "k", "v")
    return W.sliding_rows(pairs, "ts", length_s, slide_s).select(
        "window_start", "window_end", "msg_id", "pos", "topic", "k", "v")


def kv_window_sql(spark: SparkSession, folder: str, sql: str = DEFAULT_SQL,
                  topics: "tuple[str, ...]" = (LEFT_TOPIC,), length_s: int = 60, slide_s: int = 2) -> DataFrame:
    """Caller SQL over each non-empty window of the topics' pairs as ``kv(k, v)``."""
    return W.window_sql(_pairs(spark, folder, topics), sql, length_s, slide_s)


def kv_window_sql_rollup(spark: SparkSession, folder: str, sql: str = ROLLUP_SQL, topics: "tuple[str, ...]" = (LEFT_TOPIC,),
                         length_s: int = 60, slide_s: int = 2) -> DataFrame:
    """Caller SQL with subtotals and subqueries over each non-empty window: by
    default the pairs at or above the window's mean value, per key and in all."""
    return W.window_sql(_pairs(spark, folder, topics), sql, length_s, slide_s, whole=True)


def window_result_lines(spark: SparkSession, folder: str, sink: "str | None" = None,
                        sql: str = "select k, sum(v) as total, max(v) as top from kv group by k") -> DataFrame:
    """Windowed query results as comma-joined text lines, written to a new text
    folder ``sink``."""
    lines = W.result_lines(kv_window_sql(spark, folder, sql))
    sink = sink or fresh_dir(spark, "window_result_lines")
    lines.select(F.col("line").alias("value")).write.text(sink)
    return lines


def kv_window_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    left, right = _pairs(spark, folder, (LEFT_TOPIC,)), _pairs(spark, folder, (RIGHT_TOPIC,))
    return W.cogroup(left, right, LEFT_LEN, RIGHT_LEN, SLIDE)


def kv_window_join_sum(spark: SparkSession, folder: str) -> DataFrame:
    left, right = _pairs(spark, folder, (LEFT_TOPIC,)), _pairs(spark, folder, (RIGHT_TOPIC,))
    return W.join_sum(left, right, LEFT_LEN, RIGHT_LEN, SLIDE)


def kv_window_top_keys(spark: SparkSession, folder: str, length_s: int = 60, slide_s: int = 2, n: int = 3) -> DataFrame:
    return W.top_keys(_pairs(spark, folder), length_s, slide_s, n)


def kv_window_distinct_pairs_approx(spark: SparkSession, folder: str, length_s: int = 60, slide_s: int = 2) -> DataFrame:
    return W.distinct_pairs_approx(_pairs(spark, folder), length_s, slide_s)


def kv_window_value_quantiles_approx(spark: SparkSession, folder: str, length_s: int = 60, slide_s: int = 2) -> DataFrame:
    return W.value_quantiles_approx(_pairs(spark, folder), length_s, slide_s)


def encode_pairs(pairs: DataFrame, topic: str) -> DataFrame:
    """Producer messages ``k,v`` plus a tab, with no message key."""
    value = F.concat(F.col("k"), F.lit(","), F.col("v").cast("string"), F.lit("\t"))
    return pairs.select(F.lit(topic).alias("topic"), value.alias("value"))


def kv_pairs_publish(spark: SparkSession, folder: str, topic: str = "pairs_out",
                     sink: "str | None" = None, servers: "str | None" = None) -> DataFrame:
    """Encode every pair as a message and publish it (Kafka or a folder sink)."""
    msgs = encode_pairs(_pairs(spark, folder), topic)
    sinks.publish(msgs, sink or fresh_dir(spark, "kv_pairs_publish"), topic, servers)
    return msgs


def replay_lines(lines: DataFrame, copies: int = 1) -> DataFrame:
    """Non-empty lines (white space only counts as non-empty), ``copies`` times each."""
    if copies < 1:
        raise ValueError("copies must be at least 1")
    return (lines.where(F.length("line") > 0)
            .select("file_name", "line_no", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"),
                    F.col("line").alias("value")))


def replay_lines_publish(spark: SparkSession, folder: str, topic: str = "pairs_replay", copies: int = 1,
                         sink: "str | None" = None, servers: "str | None" = None) -> DataFrame:
    """Bulk-load text lines into a topic an exact number of times."""
    out = replay_lines(read_table(spark, folder, "replay_lines"), copies)
    sinks.publish(out.withColumn("topic", F.lit(topic)), sink or fresh_dir(spark, "replay_lines_publish"), topic, servers)
    return out


def roster_delimited_sql(spark: SparkSession, folder: str, sql: str = "SELECT name, age FROM people") -> DataFrame:
    """``name, age`` lines as string columns, registered as view ``people``."""
    split_fields(read_table(spark, folder, "roster_lines"), ["name", "age"], trim=("age",)).createOrReplaceTempView("people")
    return spark.sql(sql)
