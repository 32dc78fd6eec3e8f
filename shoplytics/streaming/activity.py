"""Live shop monitor: views, carts and orders of each shop and hour.

Every page view counts in the hour it was tracked in, however late it arrives.
Spark's state holds each distinct id once and lets only new ones through, so a
repeated row or another order of arrival changes nothing.  Each micro-batch adds
its new ids as counts in a folder of its own, which a repeated batch replaces.
The sum over these folders is the result, and can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.minutes import is_calendar_minute, minute_key_epoch
from .jobs import DEFAULT_TRIGGER

COUNTS = {"views": "tracker_id", "carts": "cart_page_track_id", "orders": "ordr_code"}
_SCHEMA = "hour_start timestamp, shop_id string, " + ", ".join(f"{name} bigint" for name in COUNTS)


def tracked_ids(traffic: DataFrame) -> DataFrame:
    """One row for each id of each usable page view: ``hour_start``, ``shop_id``,
    ``kind`` and ``id``.  A view without ids gives one row without a kind, so that
    its shop and hour show up; these are spread over a few ids, as one shop may
    have very many."""
    hour = F.timestamp_seconds(F.floor(minute_key_epoch("track_tm") / 3600) * 3600)
    ids = F.filter(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in COUNTS.items()]), lambda x: x["id"] != "")
    none = F.array(F.struct(F.lit("").alias("kind"), F.pmod(F.xxhash64("session_id", "track_tm"), F.lit(16)).cast("string").alias("id")))
    return traffic.where((F.col("shop_id") != "") & is_calendar_minute("track_tm")) \
        .select(hour.alias("hour_start"), "shop_id", F.inline(F.when(F.size(ids) > 0, ids).otherwise(none)))


def hourly_activity_stream(traffic: DataFrame, out: str, checkpoint: str, trigger: "dict | None" = None,
                           lateness: "str | None" = None) -> StreamingQuery:
    """Keep counting a stream of page views into ``out``; read it with
    ``hourly_activity``.  All ids are remembered, which suits the RocksDB state
    store, unless ``lateness`` (such as ``"3 days"``) bounds them; hours that lie
    further back then change no more."""
    ids = tracked_ids(traffic)
    if lateness:
        ids = ids.withWatermark("hour_start", lateness)
    traffic.sparkSession.createDataFrame([], _SCHEMA).write.mode("ignore").parquet(f"{out}/batch_id=-1")

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in COUNTS]
        batch.groupBy("hour_start", "shop_id").agg(*counts).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    new = ids.dropDuplicates(["hour_start", "shop_id", "kind", "id"])
    return new.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def hourly_activity(spark: SparkSession, out: str) -> DataFrame:
    """The counts so far: ``hour_start``, ``shop_id``, ``views``, ``carts`` and ``orders``."""
    return spark.read.schema(_SCHEMA).parquet(out).groupBy("hour_start", "shop_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
