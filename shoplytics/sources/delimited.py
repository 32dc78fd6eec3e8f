"""Comma-delimited text read into named string columns, for caller SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_fields(lines: DataFrame, names: list[str], col: str = "line", trim: "tuple[str, ...]" = ()) -> DataFrame:
    """One row per line: field i is the text between comma i and i+1 (the last
    name takes no text beyond the next comma); missing fields are NULL.  Names in
    ``trim`` are trimmed of spaces.  Nothing is parsed or unquoted."""
    parts = F.split(F.col(col), ",", -1)
    out = []
    for i, name in enumerate(names):
        field = F.get(parts, i)
        out.append((F.trim(field) if name in trim else field).alias(name))
    return lines.select(*out)


def read_delimited(spark: SparkSession, path: str, names: list[str], view: "str | None" = None,
                   trim: "tuple[str, ...]" = ()) -> DataFrame:
    """Read text files line by line into named string columns; optionally
    register them as a temporary view for SQL."""
    df = split_fields(spark.read.text(path).withColumnRenamed("value", "line"), names, trim=trim)
    if view:
        df.createOrReplaceTempView(view)
    return df
