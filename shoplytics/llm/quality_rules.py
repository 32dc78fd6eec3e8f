"""Text quality by a weighted set of readable rules.

Small trees are grown on statistics of labelled texts.  Each path from a root
becomes a rule, such as ``symbols > 0.1 and capitals <= 0.4``.  A logistic
regression with a lasso penalty weighs the rules and drops most of them.  The
rest is one Spark expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.llm.rows import saved
from shoplytics.llm.words import find_words, text_chunks, without_nulls

STATISTICS = ["word_count", "word_length", "capitals", "symbols", "digits", "marks", "repeats", "line_words"]


class RuleModel(NamedTuple):
    """``weights`` by rule (a SQL condition on the statistics), and the ``base`` they add to."""

    weights: dict[str, float]
    base: float

    def score(self) -> Column:
        """Chance that a text is good, from 0 to 1."""
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total = total + F.when(F.expr(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with STATISTICS of each whole text in place of the text column and
    of any columns of those names.  They are 0 for a null or empty text.

    ``capitals``, ``symbols`` and ``digits`` are shares of the bytes, ``marks``
    (words that end in punctuation) and ``repeats`` (words equal to the one
    before) shares of the words."""
    kept = docs.drop(*STATISTICS)
    others = [f for f in kept.schema.fields if f.name != text]
    schema = T.StructType([*others, *[T.StructField(s, T.DoubleType(), False) for s in STATISTICS]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.zeros(256, np.uint8)
        kind[65:91], kind[48:58] = 1, 3
        kind[list(b"#$%&*+<=>@[\\]^_`{|}~!/")] = 2
        marks = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
        for batch in batches:
            texts = without_nulls(batch.column(text))
            for start, end in text_chunks(texts):
                words = find_words(texts.slice(start, end - start))
                kinds = kind[words.data]

                def by_text(found: np.ndarray, edges: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(found)])[edges]).astype(float)

                size = np.maximum(np.diff(words.offsets), 1)
                count = np.diff(words.first)
                some = np.maximum(count, 1)
                again = np.zeros(len(words.hash), bool)
                again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
                found = [count.astype(float), by_text(words.end - words.start, words.first) / some,
                         *[by_text(kinds == k, words.offsets) / size for k in (1, 2, 3)],
                         by_text(marks[words.data[words.end - 1]], words.first) / some, by_text(again, words.first) / some,
                         count / (by_text(words.data == 10, words.offsets) + 1)]
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in others], *map(pa.array, found)], schema.names)

    return kept.mapInArrow(run, schema)


def tree_rules(description: str, names: list[str]) -> list[str]:
    """The conditions on the way to each node of the trees that a Spark tree
    model's ``toDebugString`` describes, without repeats."""
    rules, path = {}, []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{names[int(found[2])]} {found[3]} {float(found[4])!r}D")]
            rules[" and ".join(p[1] for p in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = 12, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Grow trees on STATISTICS and ``label`` (0 or 1), and weigh their rules.
    With fewer than two classes there are no rules, and every score is the share
    of ones (one half without rows)."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *STATISTICS)
    count, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not count or good in (0, count):
        share = min(max((good or 0) / count, 1e-6), 1 - 1e-6) if count else 0.5
        return RuleModel({}, float(np.log(share / (1 - share))))
    points = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.6").fit(points)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleModel({}, float(np.log(good / (count - good))))
    held = rows.select("label", *[F.expr(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False).fit(held)
    return RuleModel({r: float(w) for r, w in zip(rules, model.coefficients, strict=True) if w}, float(model.intercept))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> RuleModel:
    """Fit rules to ``labels.quality`` of documents, by ``doc_id``.

    Uses at most ``most`` labelled documents, those whose ids come first in hash
    order.  A document labelled both ways counts as good."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_rules(saved(text_statistics(texts), "quality-sample"))


def quality_scores(docs: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` in place of the text column and any column of that name."""
    return text_statistics(docs.drop("score"), text).withColumn("score", model.score()).drop(*STATISTICS)
