"""Training sequences without padding: documents cut at powers of two.

A document of n tokens gives as many full sequences as fit, then one for each
set bit of the rest, longest first.  No sequence holds two documents.  A batch
is filled from sequences of one length, so ``write_by_length`` keeps each
length in a folder of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.llm.rows import list_array
from shoplytics.llm.token_files import file_encoder
from shoplytics.llm.words import text_chunks, without_nulls


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, none above ``longest``, that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: bytes, end_id: int, longest: int = 2048,
         identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents, each a sequence: the identifier, ``start``
    (its document's ids before it), ``length``, ``doc_tokens`` (with the end),
    ``sequence_id``, ``offset`` (always 0) and ``token_ids``.

    Each document ends with ``end_id``, so a null or empty text gives one
    sequence of one id.  ``longest`` must be a power of two.  Rows that share an
    identifier are packed one by one; ``sequence_id`` tells them apart."""
    if longest < 1 or longest & longest - 1:
        raise ValueError("longest must be a power of two")
    numbers = ["start", "length", "doc_tokens"]
    schema = T.StructType([T.StructField("name", docs.schema[identifier].dataType),
                           *[T.StructField(n, T.LongType(), False) for n in numbers],
                           T.StructField("token_ids", T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer_file)
        for batch in batches:
            texts = without_nulls(batch.column("text"))
            for first, last in text_chunks(texts):
                rows, starts, pieces, totals = [], [], [], []
                for row, value in enumerate(texts.slice(first, last - first).to_pylist(), first):
                    ids, start = np.append(encoder.ids(value), np.int32(end_id)), 0
                    for length in piece_lengths(len(ids), longest):
                        rows.append(row)
                        starts.append(start)
                        pieces.append(ids[start:start + length])
                        totals.append(len(ids))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [batch.column("name").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array([len(p) for p in pieces], pa.int64()), pa.array(totals, pa.int64()),
                     list_array(pieces, pa.int32())], schema.names)

    pieces = docs.select(F.col(identifier).alias("name"), F.col(text).alias("text")).mapInArrow(run, schema)
    return pieces.select(F.col("name").alias(identifier), "start", "length", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "token_ids")


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new folder, those of each length in a folder of their own."""
    sequences.write.partitionBy("length").parquet(path)
