"""Token counts of texts, kept in a cache that later runs go on with.

The cache is a Parquet folder of counts by the digest of a text and that of the
tokenizer file.  A run looks all texts up there, encodes each text that is
missing once, and appends its count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.rows import free_name
from shoplytics.llm.token_files import file_encoder
from shoplytics.session import path_exists

CACHE_SCHEMA = "content binary, tokenizer binary, n_tokens bigint"


def _encoded(texts: DataFrame, tokenizer_file: bytes) -> DataFrame:
    version = hashlib.sha256(tokenizer_file).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_file)
        for batch in batches:
            counts = [len(encoder.ids(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([version] * len(counts), pa.binary()), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"])

    return texts.mapInArrow(run, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: bytes, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, in place of any column of that name.

    A null text counts as empty, with no tokens.  Equal texts, also within one
    run, are encoded once.  ``cache`` is a folder that all executors share; it
    may not exist yet.  Runs that append at the same time may store a count
    twice, which does no harm."""
    spark = docs.sparkSession
    version = F.lit(hashlib.sha256(tokenizer_file).digest())
    content = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return rows.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select(content.alias("content"), F.coalesce(F.col(text), F.lit("")).alias("text")).dropDuplicates(["content"])
    if path_exists(spark, cache):
        texts = texts.join(stored(), "content", "left_anti")
    _encoded(texts, tokenizer_file).write.mode("append").parquet(cache)
    kept = docs.drop("n_tokens")
    key = free_name(docs, "_content")
    counts = stored().select(F.col("content").alias(key), "n_tokens")
    return kept.withColumn(key, content).join(counts, key, "left").drop(key)
