"""Small helpers that the operators of this package share."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.session import fresh_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(identifier: str = "doc_id", text: str = "text") -> Column:
    """Names a row by its id and text.  Rows that agree in both are one document."""
    return F.xxhash64(F.col(identifier), F.col(text))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as no column of ``df`` has."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries started inside remove their shuffle files as soon as they end."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.
    Nothing needs the shuffle files behind it any more, so they go."""
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, label)
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, else from the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once for all tasks of a Python worker.  Only
    for what speeds tasks up: a new worker starts without it."""
    kept = sys.modules.setdefault("_kept_by_worker", ModuleType("_kept_by_worker"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


def list_array(parts: list, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array for each row."""
    import numpy as np

    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))
