"""Reading the shop's Parquet tables from a folder.

Each table lives in ``<folder>/<name>.parquet``.  Readers only declare the
scan; Catalyst prunes columns and pushes filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRAFFIC_COLUMNS = [
    "ds", "session_id", "shop_id", "page_type_id", "ref_page_type_id",
    "nav_page_type_id", "tracker_id", "cart_page_track_id", "ordr_code", "track_tm",
]

# Declared schema of raw traffic: every column is text, as exported.
TRAFFIC_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRAFFIC_COLUMNS])

KV_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("kpartition", T.IntegerType(), True),
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the columns are declared, not taken from the files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Raw page-view traffic with the declared all-string schema."""
    return read_table(spark, folder, "traffic_log", TRAFFIC_SCHEMA)


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register tables as temporary views under their own names, for caller SQL."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
