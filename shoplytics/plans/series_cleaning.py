"""Cleaning the per-shop metric series.

``shop_metric_series`` holds readings per shop in ``seq`` order: page views
with -1.0 as the sentinel for a missing reading, minute keys as compact
``yyyyMMddHHmm`` text, and amounts exported as text.  These jobs parse the
text leniently, convert minute keys, fill sentinel readings from recent valid
ones and flag spikes above the recent mean.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.minutes import minute_key_epoch, minute_key_timestamp, timestamp_minute_key
from ..functions.numbers import coerce_double, coerce_int
from ..operators import series as S
from ..session import fresh_dir
from ..sources.tables import read_table

log = logging.getLogger(__name__)

KEYS = ["shop_id"]
ORDER = "seq"


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_metric_series")


def series_coerce_doubles(spark: SparkSession, folder: str, default: float = 0.0) -> DataFrame:
    """Amount text read as double; non-numbers and NULL give ``default``."""
    return _series(spark, folder).select("series_id", "amt_text", coerce_double("amt_text", default).alias("amt"))


def series_coerce_ints(spark: SparkSession, folder: str, default: int = 0) -> DataFrame:
    """Amount text read as a saturating, truncating 32-bit integer."""
    return _series(spark, folder).select("series_id", "amt_text", coerce_int("amt_text", default).alias("amt_int"))


def minute_keys_to_timestamps(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Minute keys to instants and epoch seconds, rolling impossible dates over.
    With ``strict`` the job fails on the first key that does not convert."""
    epoch = minute_key_epoch("stat_minute")
    if strict:
        epoch = F.when(epoch.isNotNull(), epoch).otherwise(
            F.raise_error(F.concat(F.lit("minute key does not convert: "),
                                   F.coalesce(F.col("stat_minute"), F.lit("NULL")))).cast("long"))
    return _series(spark, folder).select(
        "series_id", "stat_minute", F.timestamp_seconds(epoch).alias("stat_ts"), epoch.alias("epoch_s"))


def timestamps_to_minute_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Message event times as UTC minute keys, seconds dropped."""
    return read_table(spark, folder, "kv_messages").select("msg_id", timestamp_minute_key("ts").alias("minute_key"))


def minute_key_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Converted minute keys written back; ``same`` is false where the digits
    named no real minute and were rolled over."""
    ts = minute_key_timestamp("stat_minute")
    return (_series(spark, folder).where(ts.isNotNull())
            .select("series_id", "stat_minute", timestamp_minute_key(ts).alias("normalized"))
            .withColumn("same", F.col("normalized") == F.substring("stat_minute", 1, 12)))


def series_trailing_mean(spark: SparkSession, folder: str, capacity: int = 3, method: str = "split") -> DataFrame:
    s = _series(spark, folder).select("series_id", "shop_id", "seq", "pv")
    return S.trailing_mean(s, "pv", KEYS, ORDER, capacity, method=method).select(
        "series_id", "shop_id", "seq", "pv", "trailing_mean")


def series_above_trailing_mean(spark: SparkSession, folder: str, capacity: int = 3, method: str = "split") -> DataFrame:
    s = _series(spark, folder).select("series_id", "shop_id", "seq", "pv")
    m = S.trailing_mean(s, "pv", KEYS, ORDER, capacity, method=method)
    return m.select("series_id", "shop_id", "seq", "pv",
                    S.above_trailing_mean(F.col("pv"), F.col("trailing_mean")).alias("above"))


def series_impute_sentinel(spark: SparkSession, folder: str, sentinel: float = -1.0, default: float = 0.0,
                           capacity: int = 3, method: str = "split") -> DataFrame:
    s = _series(spark, folder).select("series_id", "shop_id", "seq", "pv")
    return S.impute_sentinel(s, "pv", KEYS, ORDER, sentinel, default, capacity, method=method).select(
        "series_id", "shop_id", "seq", "pv", "pv_filled", "imputed")


def clean_series(series: DataFrame, sentinel: float = -1.0, default: float = 0.0, capacity: int = 3,
                 method: str = "split", bucket_width: int = S.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One pass of every cleaning step over a series frame.

    Recent means look back at ``capacity`` filled values, and filling the first of
    them looks back at as many readings again, so buckets get copies of both."""
    s = series.select("series_id", "shop_id", "seq", "pv", "amt_text", "stat_minute")
    keys = KEYS
    if method == "split":
        keys = [*KEYS, "_bucket"]
        s = S.in_buckets(s, KEYS, ORDER, [(F.lit(True), capacity), (S.is_reading("pv", sentinel), 2 * capacity)], bucket_width)
    s = S.impute_sentinel(s, "pv", keys, ORDER, sentinel, default, capacity, method="window")
    s = S.trailing_mean(s, "pv_filled", keys, ORDER, capacity, out="_recent", method="window")
    s = S.without_copies(s) if method == "split" else s
    spike = F.coalesce(S.above_trailing_mean(F.col("pv_filled"), F.col("_recent")), F.lit(False))
    return s.select("series_id", "shop_id", "seq", coerce_double("amt_text", 0.0).alias("amt"),
                    minute_key_timestamp("stat_minute").alias("stat_ts"), "pv_filled", "imputed", spike.alias("spike"))


def series_clean(spark: SparkSession, folder: str, out: "str | None" = None, method: str = "split") -> DataFrame:
    """Clean the series, write the cleaned table to the new folder ``out`` and
    log how many minute keys did not convert.  Returns the cleaned table read
    back."""
    out = out or fresh_dir(spark, "series_clean")
    clean_series(_series(spark, folder), method=method).write.parquet(out)
    cleaned = spark.read.parquet(out)
    bad = cleaned.where(F.col("stat_ts").isNull()).count()
    log.info("series_clean: %d minute keys did not convert", bad)
    return cleaned
