"""Data-quality jobs over raw traffic, orders and channels.

They expose what distorts the funnel report: repeated rows, junk page types,
rows filed under the wrong date, crawler sessions, orders whose status
changes between dates, and channel rows that multiply report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality as q
from ..session import fresh_dir
from ..sources.tables import TRAFFIC_COLUMNS, TRAFFIC_SCHEMA, read_table, read_traffic


def traffic_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return q.traffic_quality_profile(read_traffic(spark, folder))


def traffic_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return q.late_rows(read_traffic(spark, folder))


def traffic_heavy_sessions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return q.heavy_sessions(read_traffic(spark, folder), n)


def traffic_ingest_validate(spark: SparkSession, folder: str, out: "str | None" = None) -> DataFrame:
    """Read traffic with the declared all-string schema, write rows passing every
    rule to ``<out>/clean`` partitioned by ds and the rest with their reason to
    ``<out>/quarantine``; ``out`` must not exist yet.  Returns the quarantine
    read back."""
    out = out or fresh_dir(spark, "traffic_ingest")
    checked = q.ingest_reason(read_traffic(spark, folder))
    checked.where(F.col("reason").isNull()).drop("reason").write.partitionBy("ds").parquet(f"{out}/clean")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    schema = T.StructType(TRAFFIC_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out}/quarantine").select(*TRAFFIC_COLUMNS, "reason")


def order_flag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return q.order_flag_conflicts(read_table(spark, folder, "order_dim"))


def session_channel_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return q.channel_fanout(read_table(spark, folder, "session_channel"))


def shop_daily_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    return q.shop_daily_reach(read_traffic(spark, folder))
