"""From raw documents to training sequences: filter, deduplicate, clean, pack.

Each stage takes the session, the documents kept so far and the folder of the
source tables.  ``run`` writes each stage's result to the shared folder, so a
lost executor never repeats more than one stage.  The sequences lie there in a
folder for each length, from which batches of one length can be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.jobs import GOOD_QUALITY, GPT_END, GPT_FILE
from shoplytics.llm.near_duplicates import near_duplicates
from shoplytics.llm.packing import pack, write_by_length
from shoplytics.llm.quality_rules import learn_quality, quality_scores
from shoplytics.llm.repeated_text import remove_repeats
from shoplytics.llm.rows import row_key, saved, tokenizer_file
from shoplytics.llm.secret_scan import redact
from shoplytics.session import fresh_dir
from shoplytics.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _resized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    scored = quality_scores(docs.withColumn("whole", F.col("text")), model)
    return scored.where(F.col("score") >= GOOD_QUALITY).withColumnRenamed("whole", "text").select(DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    found = near_duplicates(docs).where("kept")
    first = found.where("n_shingles > 0 and component_id is not null").groupBy("component_id").agg(F.min("row_key").alias("key"))
    others = found.where("n_shingles = 0 or component_id is null").select(F.col("row_key").alias("key"))
    keys = first.select("key").union(others).distinct()
    return docs.withColumn("key", row_key()).join(keys, "key", "left_semi").dropDuplicates(["key"]).select(DOCUMENT_COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left empty go."""
    left = remove_repeats(docs)
    return _resized(left.where((F.size("removed") == 0) | (F.trim("text") != "")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked."""
    return _resized(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training."""
    return pack(docs, tokenizer_file(GPT_FILE), GPT_END)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    name, stage = STAGES[-1]
    sequences, path = stage(spark, docs, folder), fresh_dir(spark, name)
    write_by_length(sequences, path)
    return spark.read.schema(sequences.schema).parquet(path).select(sequences.columns)
