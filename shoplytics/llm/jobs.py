"""The package's jobs over a folder of tables, with their usual parameters.

Each takes a session and the folder, reads whole tables and returns one row per
document, page, piece or match.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.byte_bpe import decode, encode
from shoplytics.llm.lexical_search import search_documents
from shoplytics.llm.near_duplicates import near_duplicates
from shoplytics.llm.packing import pack
from shoplytics.llm.quality_rules import learn_quality, quality_scores
from shoplytics.llm.repeated_text import remove_repeats
from shoplytics.llm.rows import tokenizer_file
from shoplytics.llm.secret_scan import find_secrets
from shoplytics.llm.source_mix import mix_sources
from shoplytics.llm.token_counts import count_tokens
from shoplytics.llm.url_filter import judge_urls
from shoplytics.llm.vector_search import largest_products, nearest_by_angle
from shoplytics.session import fresh_dir
from shoplytics.sources.tables import read_table

SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
GPT_FILE, GPT_END = "byte_bpe_50k.json", 1
GOOD_QUALITY = 0.3
TOKEN_LIMIT = 512


def held_out(identifier: str = "doc_id") -> Column:
    """A fifth of the documents, by their id's checksum, that training leaves out."""
    return F.coalesce(F.crc32(F.col(identifier).cast("string")) % 5 == 0, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both sides."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = decode(encode(docs, ranks).drop("text"), ranks)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth id."""
    return nearest_by_angle(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0, 5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; labels of the held-out fifth are not learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), 4, 80).drop("row_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were."""
    return remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))


def token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document.  Counts are looked up in the folder
    ``cache`` and added to it, so later runs encode new texts only; without one
    the cache is new."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), "text")
    counted = count_tokens(docs, tokenizer_file(GPT_FILE), cache or fresh_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences of a power of two, with checksums of their ids."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file(GPT_FILE), GPT_END)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        import numpy as np

        for batch in batches:
            lists = batch.column("token_ids")
            ids, ends = np.asarray(lists.flatten()).astype("<u4"), np.cumsum(np.asarray(lists.value_lengths()))
            sums = [crc32(ids[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)] if len(ends) else []
            named = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"ids_crc32": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_arrays([named[n] for n in columns], columns)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pieces.mapInArrow(run, ", ".join(f"{c} bigint" for c in columns))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest products of whole-number vectors for every hundredth id."""
    ends = [F.lit(float(x)) for x in ("inf", "-inf", "nan")]
    whole = F.transform("embedding", lambda x: F.when(~x.cast("double").isin(ends), F.floor(x.cast("double") * 1024)))
    return largest_products(read_table(spark, folder, "embeddings").select("vec_id", whole.alias("vector")), F.col("id") % 100 == 0, 10)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, how many of each kind, and which are copied examples."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "owned")
    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"),
                        listed(F.filter("secrets", lambda s: s["copied"])).alias("copied_spans"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by their terms."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(read_table(spark, folder, "documents"))
