"""Streaming sources: Kafka topics, or a folder of message files.

Both give the columns ``msg_id, topic, kpartition, msg_offset, ts, value``
(``ts`` is the event time; ``value`` the payload text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import KV_MESSAGE_SCHEMA, TRAFFIC_SCHEMA


def read_topics(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest",
                group: "str | None" = None) -> DataFrame:
    """Comma-separated Kafka topics as one stream of string payloads, read under
    the consumer group ``group`` if one is given; the message key is not used.
    ``msg_id`` is a hash of topic, partition and offset."""
    raw = (spark.readStream.format("kafka")
           .options(**({"kafka.group.id": group} if group else {}))
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        "topic", F.col("partition").alias("kpartition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"))


def with_clock(messages: DataFrame) -> DataFrame:
    """A live message stream and, once a second, a message of its own without
    payload that carries the current time.  It moves event time on when nothing
    else arrives, so the last windows close.  Not for replays of old messages,
    which would all count as late."""
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    values = {"msg_id": -1 - F.col("value"), "topic": F.lit("clock"), "kpartition": F.lit(0), "msg_offset": F.col("value"), "ts": F.col("timestamp")}
    return messages.unionByName(ticks.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in KV_MESSAGE_SCHEMA]))


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: "int | None" = None, fmt: str = "parquet") -> DataFrame:
    """Message files dropped into a folder, read as a stream in arrival order.
    A micro-batch takes all files that wait, or ``max_files_per_trigger`` of them."""
    reader = spark.readStream.schema(KV_MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_traffic_files(spark: SparkSession, path: str, max_files_per_trigger: "int | None" = None) -> DataFrame:
    """Page-view files dropped into a folder, read as a stream."""
    reader = spark.readStream.schema(TRAFFIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
