"""Key/value pairs out of message payloads, and checks on the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.pairs import comma_tokens, token_key, token_value

PAIR_COLUMNS = ["msg_id", "pos", "topic", "ts", "k", "v"]


def tokens(messages: DataFrame, keep: "list[str] | None" = None) -> DataFrame:
    """One row per comma-holding token: ``pos`` (from 1) and ``token``."""
    keep = keep if keep is not None else ["msg_id", "topic", "ts"]
    return (messages.select(*keep, F.posexplode(comma_tokens("value")).alias("pos", "token"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def extract_pairs(messages: DataFrame, on_error: str = "drop", keep: "list[str] | None" = None) -> DataFrame:
    """``(k, v)`` rows from payloads; malformed tokens keep their ``pos`` but
    give no row (``on_error="drop"``) or fail the job (``"fail"``)."""
    t = tokens(messages, keep).withColumn("k", token_key("token")).withColumn("v", token_value("token"))
    if on_error == "fail":
        t = t.withColumn("v", F.when(F.col("v").isNotNull(), F.col("v")).otherwise(
            F.raise_error(F.concat(F.lit("malformed token: "), F.col("token"))).cast("long")))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    ordered = ["msg_id", "pos", "topic", "ts"] if keep is None else [*keep, "pos"]
    return t.where(F.col("v").isNotNull()).select(*ordered, "k", "v")


def rejected_tokens(messages: DataFrame) -> DataFrame:
    """Comma-holding tokens whose value is not a 32-bit integer, exactly as sent."""
    t = tokens(messages, ["msg_id", "topic"])
    return t.where(token_value("token").isNull()).select("msg_id", "pos", "topic", "token")


def hot_key_share(pairs: DataFrame) -> DataFrame:
    """Per (topic, k): pair count, value total and share of the topic's pairs.

    Topic totals come from the per-key counts and are joined back; the totals
    hold one row per topic, so adaptive execution broadcasts them once their
    real size is known, instead of sending a whole topic to one task."""
    per = pairs.groupBy("topic", "k").agg(F.count(F.lit(1)).alias("pairs"), F.sum("v").cast("long").alias("total"))
    totals = per.groupBy("topic").agg(F.sum("pairs").alias("_topic_pairs"))
    return (per.join(totals, "topic")
            .select("topic", "k", "pairs", "total", (F.col("pairs") / F.col("_topic_pairs")).alias("share")))


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                       bucket_width: int = 1 << 20) -> DataFrame:
    """``out`` = greatest ``value`` of the rows before each row within ``keys``
    in ``order`` (NULL for the first).  ``order`` must be unique within a key.

    Rows are cut into buckets of ``bucket_width`` order values: the maximum
    carried in from earlier buckets comes from a window over the small
    per-bucket table, so no task holds a whole key.
    """
    d = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_width)))
    per_bucket = d.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", F.max("_bmax").over(earlier).alias("_carry"))
    within = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (d.join(carry, [*keys, "_b"])
            .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(within)))
            .drop("_b", "_carry"))


def late_messages(messages: DataFrame, delay_s: float = 0.0) -> DataFrame:
    """Messages whose ts is more than ``delay_s`` before the greatest ts of the
    earlier messages of the same topic partition (in offset order)."""
    m = running_max_before(messages, ["topic", "kpartition"], "msg_offset", "ts", "max_prior_ts")
    lag = (F.unix_micros("max_prior_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (m.withColumn("lag_s", lag).where(F.col("lag_s") > F.lit(float(delay_s)))
            .select("msg_id", "topic", "kpartition", "msg_offset", "ts", "max_prior_ts", "lag_s"))


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """One message per group of copies (same topic, partition, ts and value;
    NULL value equal to NULL): the one with the smallest offset."""
    first = (messages.groupBy("topic", "kpartition", "ts", "value")
             .agg(F.min(F.struct("msg_offset", "msg_id")).alias("_first")))
    return first.select(F.col("_first.msg_id").alias("msg_id"), "topic", "kpartition",
                        F.col("_first.msg_offset").alias("msg_offset"), "ts", "value")
