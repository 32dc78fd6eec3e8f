"""Churn features, seeded splits and random-forest scoring.

Forests are those of ``pyspark.ml``, which also trains them on small tables; on
large ones they grow from counts (``forest``).  For a majority vote, tasks send
many rows at a time down each tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import is_finite_decimal_text, parse_java_double
from .forest import count_votes, grow_forest, voting_trees

# The 31 churn features in table order; the last table column is the label.
FEATURES = [
    "buy_days", "first_ordr_days", "creat_days", "phone_flag", "last_ordr_days", "shanghai_flag", "pm_wght",
    "shpmt_amt", "mphone_flag", "import_milk_flag", "ordr_num_y", "categ_lvl3_num_y", "sku_num_y", "pm_num_y",
    "discount_pct_y", "shpmt_amt_y", "import_food_ordr_y", "kitch_bath_ordr_y", "kitch_bath_pct_y",
    "clothes_pct_y", "visit_day_num", "elpsed_time", "categ_page_pv", "colct_shop_num", "non_foods_categ_num",
    "non_foods_kw_num", "foods_categ_num", "sku_vis_num_p3", "ordr_num_p3", "ordr_num_p2", "ordr_num_p1",
]
LABEL = "loss_3mon_flag"
ID = "cust_id"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def lenient_cell(df: DataFrame, c: str) -> Column:
    """A cell as double: numbers keep their value, text is read like an
    exported number; NULL, non-numbers, NaN and infinities give 0.0."""
    is_text = isinstance(df.schema[c].dataType, T.StringType)
    x = parse_java_double(c) if is_text else F.col(c).cast("double")
    return F.when(_finite(x), x).otherwise(F.lit(0.0))


def labeled_features(df: DataFrame, features=FEATURES, label: str = LABEL, key: str = ID) -> DataFrame:
    """``key, label, features`` (array of doubles in table order), read leniently."""
    return df.select(key, lenient_cell(df, label).alias("label"),
                     F.array(*[lenient_cell(df, c) for c in features]).alias("features"))


def features_before_label(df: DataFrame) -> DataFrame:
    """``label, features`` of any table: its last column is the label, all others
    are features, read leniently."""
    names = [f"c{i}" for i in range(len(df.columns))]
    df = df.toDF(*names)
    return df.select(lenient_cell(df, names[-1]).alias("label"), F.array(*[lenient_cell(df, c) for c in names[:-1]]).alias("features"))


def _strict_bad(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, T.StringType):
        return F.col(c).isNull() | ~is_finite_decimal_text(c)
    return ~_finite(F.col(c).cast("double"))


def _strict_value(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, T.StringType):
        return F.trim(F.col(c)).try_cast("double")
    return F.col(c).cast("double")


def strict_features(df: DataFrame, features=FEATURES, label: str = LABEL, key: str = ID) -> "tuple[DataFrame, DataFrame]":
    """Strict layout: ``(passing, rejected)``.  A cell is bad when NULL, a
    non-finite number, or text that is not a plain finite decimal.  Passing
    rows give ``key, label`` (truncated toward zero) and ``features``;
    rejected rows keep their columns plus ``bad_column``, the first bad one."""
    cols = list(features) + [label]
    first_bad = F.coalesce(*[F.when(_strict_bad(df, c), F.lit(c)) for c in cols])
    tagged = df.withColumn("bad_column", first_bad)
    y = _strict_value(df, label)
    passing = tagged.where(F.col("bad_column").isNull()).select(
        key, F.when(y >= 0, F.floor(y)).otherwise(F.ceil(y)).cast("double").alias("label"),
        F.array(*[_strict_value(df, c) for c in features]).alias("features"))
    return passing, tagged.where(F.col("bad_column").isNotNull())


def split_side(key: "str | Column", fraction: float, seed: int) -> Column:
    """'train' or 'test' from a hash of the key and seed: the same for every
    rerun and partitioning, about ``fraction`` of keys on the training side."""
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(k, F.lit(int(seed))), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(round(fraction * 1_000_000))), F.lit("train")).otherwise(F.lit("test"))


def split_rows(rows: DataFrame, fraction: float, seed: int, copies_together: int = 10_000) -> DataFrame:
    """``rows`` with ``copy`` and ``side``, for rows without an id: each row is put
    on the training side with a chance of ``fraction``, equal rows one by one.

    Equal rows are counted, and each copy's side follows from its number, so a
    rerun or another partitioning gives the same rows on each side.  Copies are
    written out ``copies_together`` at a time by different tasks."""
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    parts = counted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / copies_together))))
    last = F.least(F.col("_copies"), (F.col("_part") + 1) * copies_together) - 1
    copies = parts.repartition(F.xxhash64(*rows.columns), "_part").withColumn("copy", F.explode(F.sequence(F.col("_part") * copies_together, last)))
    return copies.select(*rows.columns, "copy", split_side(F.xxhash64(*rows.columns, "copy"), fraction, seed).alias("side"))


def with_vector(df: DataFrame, num_classes: int = 2) -> DataFrame:
    """Features as an ML vector; the label carries its class count as metadata."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes)}}
    return df.withColumn("features_vec", array_to_vector("features")).withColumn(
        "label", F.col("label").alias("label", metadata=meta))


# Split statistics each training task may hold: small enough for eight tasks in a heap of 1 GB.
STATS_MB = 64


# Tasks that a training set is spread over unless the caller says otherwise.
TRAINING_PARTITIONS = 16

# Above this many rows, a forest grows from counts of binned rows, which takes a small part of the time.
ROWS_FOR_ALL_TREES = 50_000
# Counts are kept for all nodes of a level, so deeper forests are left to Spark: in parts of a few trees,
# some side by side, as Spark keeps two numbers for each row and tree and goes through them for each group of nodes.
DEEPEST_COUNTED = 10
TREES_TOGETHER = 32
PARTS_AT_ONCE = 4


def train_forest(train: DataFrame, num_trees: int = 1000, impurity: str = "gini", max_depth: int = 8,
                 max_bins: int = 100, seed: int = 7, num_classes: int = 2,
                 partitions: int = TRAINING_PARTITIONS) -> RandomForestClassificationModel:
    """Fit a random forest on ``label, features`` rows; every feature is
    continuous and the feature subset per split is chosen automatically.

    Node ids are cached between levels (``cacheNodeIds``), which halves the
    training time of deep forests; the cache is checkpointed into the shared
    checkpoint folder.  Rows are placed in ``partitions`` tasks by customer id, or
    by their values and the number of their ``copy``, and ordered there, so a seed
    gives the same trees on any machine; another number of partitions gives other
    trees.  On large tables tasks count binned rows instead (``grow_forest``), each
    tree on all rows, so that memory and time grow with the rows only.
    """
    order = [ID] if ID in train.columns else [c for c in ("label", "features", "copy") if c in train.columns]
    rows = train.repartition(partitions, *order).sortWithinPartitions(*order, "label").select("label", "features").persist()
    data = with_vector(rows, num_classes).select("label", "features_vec")

    def grow(part: "tuple[int, int]") -> RandomForestClassificationModel:
        number, trees = part
        rf = RandomForestClassifier(featuresCol="features_vec", labelCol="label", numTrees=trees,
                                    impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed + number * 1_000_003,
                                    featureSubsetStrategy="auto", cacheNodeIds=True, checkpointInterval=10,
                                    maxMemoryInMB=STATS_MB)
        return rf.fit(data)

    try:
        num_rows = rows.count()
        if num_rows > ROWS_FOR_ALL_TREES and 0 < max_depth <= DEEPEST_COUNTED:
            return grow_forest(rows, num_rows, num_trees, impurity, max_depth, max_bins, seed, num_classes)
        parts = tree_parts(num_trees, num_rows)
        with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
            return joined_forest(list(pool.map(grow, enumerate(parts))))
    finally:
        rows.unpersist()


def tree_parts(num_trees: int, rows: int) -> "list[int]":
    """How many trees of a forest grow together: all on a small table, else parts of
    nearly equal size.  No part has a single tree, which would see every feature."""
    parts = 1 if rows <= ROWS_FOR_ALL_TREES else -(-num_trees // TREES_TOGETHER)
    return [num_trees // parts + (i < num_trees % parts) for i in range(parts)]


def joined_forest(forests: "list[RandomForestClassificationModel]") -> RandomForestClassificationModel:
    """One forest with the trees of several, in their order."""
    first = forests[0]
    if len(forests) == 1:
        return first
    context = SparkContext._active_spark_context
    models = context._jvm.org.apache.spark.ml.classification
    trees, at = context._gateway.new_array(models.DecisionTreeClassificationModel, sum(f.getNumTrees for f in forests)), 0
    for forest in forests:
        context._jvm.java.lang.System.arraycopy(forest._java_obj.trees(), 0, trees, at, forest.getNumTrees)
        at += forest.getNumTrees
    joined = RandomForestClassificationModel(models.RandomForestClassificationModel(first.uid, trees, first.numFeatures, first.numClasses))
    return joined.copy({joined.numTrees: at, joined.featuresCol: first.getFeaturesCol()})


def tree_summary(model: RandomForestClassificationModel) -> "list[tuple[int, int, int]]":
    """``(tree_id, depth, num_nodes)`` for each tree of a fitted forest."""
    return [(i, t.depth, t.numNodes) for i, t in enumerate(model.trees)]


def hard_votes(rows: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``rows`` with ``votes`` in place of ``features``: how many trees vote for
    each class.  Rows are spread evenly over the tasks first, as each goes through
    all trees and one file may hold most of them."""
    (cuts, trees), kinds = voting_trees(model), model.numClasses
    kept = [f for f in rows.schema.fields if f.name != "features"]
    names = [f.name for f in kept]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.asarray(batch.column("features").flatten()).reshape(batch.num_rows, len(cuts))
            votes = count_votes(features, cuts, trees, kinds)
            column = pa.ListArray.from_arrays(np.arange(len(votes) + 1, dtype=np.int32) * kinds, pa.array(votes.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], column], [*names, "votes"])

    spread = rows.select(*names, "features").repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(count, T.StructType([*kept, T.StructField("votes", T.ArrayType(T.IntegerType()))]))


def majority(votes: str = "votes") -> Column:
    """The class with the most votes, the lowest of equal ones."""
    return (F.array_position(votes, F.array_max(votes)) - 1).cast("double")


def score_hard(model: RandomForestClassificationModel, rows: DataFrame, key: str = ID) -> DataFrame:
    """``key, label, votes_1, prediction``: the class that most trees vote for
    (ties go to the lowest), and the votes for class 1."""
    voted = hard_votes(rows.select(key, "label", "features"), model)
    return voted.select(key, "label", F.col("votes")[1].alias("votes_1"), majority().alias("prediction"))


def score_soft(model: RandomForestClassificationModel, rows: DataFrame, key: str = ID) -> DataFrame:
    """``key, label, prob_1, prediction`` from the forest's averaged class
    probabilities; class 1 exactly when ``prob_1 > 0.5``."""
    scored = model.setFeaturesCol("features_vec").transform(rows.withColumn("features_vec", array_to_vector("features")))
    prob = vector_to_array("probability")[1]
    return scored.select(key, "label", prob.alias("prob_1"),
                         F.when(prob > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def metrics(scored: DataFrame) -> DataFrame:
    """One row: ``n``, ``accuracy`` (integer parts of label and prediction
    equal) and ``mse`` (mean squared difference), in one aggregate."""
    hit = (F.col("label").cast("int") == F.col("prediction").cast("int")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"),
                      F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"))
