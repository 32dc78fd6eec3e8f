import os

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import churn as C
from shoplytics.plans import churn_model as cm
from shoplytics.sqltext import load_sql

from .oracle import assert_matches
from .oracle import rows_of as bag


def test_metrics_example(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (2.0, 0.0), (1.0, 0.0)], "label double, prediction double")
    r = C.metrics(df).collect()[0]
    assert (r.n, r.accuracy, r.mse) == (4, 0.5, 1.25)


def test_lenient_and_strict_cells(spark):
    # Made-up rows: one clean, one with junk text, one with a NULL feature.
    cols = ["cust_id", "a", "t", "loss_3mon_flag"]
    df = spark.createDataFrame([(1, 5, " 12.5 ", 1), (2, 6, "3.0d", 0), (3, None, "1e3", None), (4, 7, "inf", 1)],
                               "cust_id long, a int, t string, loss_3mon_flag int")
    lenient = {r.cust_id: (r.label, list(r.features)) for r in C.labeled_features(df, ["a", "t"]).collect()}
    assert lenient == {1: (1.0, [5.0, 12.5]), 2: (0.0, [6.0, 3.0]), 3: (0.0, [0.0, 1000.0]), 4: (1.0, [7.0, 0.0])}
    passing, rejected = C.strict_features(df, ["a", "t"])
    assert [(r.cust_id, r.label, list(r.features)) for r in passing.collect()] == [(1, 1.0, [5.0, 12.5])]
    assert sorted((r.cust_id, r.bad_column) for r in rejected.collect()) == [(2, "t"), (3, "a"), (4, "t")]
    assert cols == df.columns


def test_split_is_repeatable_and_balanced(spark):
    keys = spark.range(5000).withColumnRenamed("id", "cust_id")
    a = keys.select("cust_id", C.split_side("cust_id", 0.7, 7).alias("side"))
    b = keys.repartition(13).select("cust_id", C.split_side("cust_id", 0.7, 7).alias("side"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("side") == "train").count() / 5000
    assert abs(share - 0.7) <= 0.02
    other = keys.select("cust_id", C.split_side("cust_id", 0.7, 8).alias("side"))
    assert sorted(a.collect()) != sorted(other.collect())


def test_equal_rows_are_split_one_by_one(spark):
    # Made-up rows: half of them are one row repeated.
    rows = spark.range(8000).select(F.when(F.col("id") < 4000, 0.0).otherwise(F.col("id") % 3).cast("double").alias("label"),
                                    F.array(F.when(F.col("id") < 4000, 7.0).otherwise(F.col("id").cast("double"))).alias("features"))
    split = C.split_rows(rows, 0.7, 5, copies_together=300)
    assert bag(split.select("label", "features")) == bag(rows)
    held_out = split.where("side = 'test'")
    assert abs(held_out.count() / 8000 - 0.3) <= 0.02 and abs(held_out.where("features[0] = 7").count() / 4000 - 0.3) <= 0.02
    assert bag(split) == bag(C.split_rows(rows.repartition(13), 0.7, 5)) != bag(C.split_rows(rows, 0.7, 6))
    assert C.split_rows(rows.limit(0), 0.7, 5).count() == 0


def test_a_seed_gives_the_same_forest_twice(spark, sf01):
    split = C.split_rows(C.labeled_features(spark.read.parquet(os.path.join(sf01, "churn_features.parquet"))).drop("cust_id"), 0.7, 3)
    forests = [C.train_forest(rows, num_trees=5, max_depth=5, seed=seed).toDebugString.split("\n", 1)[1]
               for rows, seed in ((split, 3), (split.repartition(5), 3), (split, 4))]
    assert forests[0] == forests[1] != forests[2]


def test_large_tables_grow_the_forest_in_parts(spark, sf01, scratch, monkeypatch):
    assert C.tree_parts(1000, C.ROWS_FOR_ALL_TREES) == [1000]
    for trees in (1, 2, 33, 1000):
        parts = C.tree_parts(trees, 10_000_000)
        assert sum(parts) == trees and max(parts) <= C.TREES_TOGETHER and (trees == 1 or min(parts) > 1)
    monkeypatch.setattr(C, "ROWS_FOR_ALL_TREES", 100)
    monkeypatch.setattr(C, "TREES_TOGETHER", 4)
    rows = C.labeled_features(spark.read.parquet(os.path.join(sf01, "churn_features.parquet")))
    forest, again = (C.train_forest(rows, num_trees=10, max_depth=4, seed=3) for _ in range(2))
    trees = [t.toDebugString.split("\n", 1)[1] for t in forest.trees]
    assert len(set(trees)) == 10 and trees == [t.toDebugString.split("\n", 1)[1] for t in again.trees]
    forest.save(scratch + "/forest")
    loaded = C.RandomForestClassificationModel.load(scratch + "/forest")
    assert trees == [t.toDebugString.split("\n", 1)[1] for t in loaded.trees]
    votes = [r.votes for r in C.hard_votes(rows, loaded).collect()]
    assert votes == [r.votes for r in C.hard_votes(rows, forest).collect()] and all(sum(v) == 10 for v in votes)


def test_large_tables_grow_forests_from_counts(spark, sf01, monkeypatch):
    x = F.col("id") % 50
    bands = spark.range(3000).select(F.col("id").alias("cust_id"), F.when(x < 15, 0.0).when(x < 35, 1.0).otherwise(2.0).alias("label"),
                                     F.array((F.col("id") % 7).cast("double"), x.cast("double"), F.lit(1.0)).alias("features"))
    table = C.labeled_features(spark.read.parquet(os.path.join(sf01, "churn_features.parquet")))
    by_spark = C.train_forest(table, num_trees=20, max_depth=5, seed=3)
    monkeypatch.setattr(C, "ROWS_FOR_ALL_TREES", 100)
    monkeypatch.delattr(C, "RandomForestClassifier")  # large tables are not left to Spark's own training
    for impurity in ("gini", "entropy"):
        tree = C.train_forest(bands, num_trees=1, impurity=impurity, max_depth=2, num_classes=3)
        assert "feature 1 <= 14.5" in tree.toDebugString and "feature 1 <= 34.5" in tree.toDebugString
        voted = C.hard_votes(bands, tree).select("label", C.majority().alias("prediction"))
        assert C.metrics(voted).first().accuracy == 1.0
    counted = C.train_forest(table, num_trees=20, max_depth=5, seed=3)
    theirs, ours = (C.metrics(C.score_soft(f, table)).first().accuracy for f in (by_spark, counted))
    assert ours == pytest.approx(theirs, abs=0.03)


def test_main_jobs_score_the_held_out_customers(spark, sf01):
    table = spark.read.parquet(os.path.join(sf01, "churn_features.parquet"))
    held_out = {r.cust_id for r in cm.churn_train_test_split(spark, sf01).where("side = 'test'").collect()}
    labels = {r.cust_id: float(r.loss_3mon_flag or 0) for r in table.collect()}
    scored = cm.churn_forest_train_evaluate(spark, sf01, num_trees=12).collect()
    assert {r.cust_id for r in scored} <= held_out and all(r.label == labels[r.cust_id] for r in scored)
    direct = {r.cust_id: r.prediction for r in cm.churn_forest_score_hard(spark, sf01, num_trees=12).collect()}
    assert sum(r.prediction == direct[r.cust_id] for r in scored) >= 0.95 * len(scored) > 0
    strict = cm.churn_forest_train_strict(spark, sf01, num_trees=12).collect()
    passing = {r.cust_id for r in cm.churn_labeled_features_strict(spark, sf01).collect()}
    assert {r.cust_id for r in strict} == held_out & passing
    for rows in (scored, strict):
        right = sum(r.label == r.prediction for r in rows)
        assert right >= max(sum(r.label == x for r in rows) for x in (0.0, 1.0))
    grid = cm.churn_forest_param_grid(spark, sf01, trees=(12,), depths=(8,), impurities=("gini",)).collect()
    assert [(r.num_trees, r.max_depth, r.impurity) for r in grid] == [(12, 8, "gini")]
    assert grid[0].accuracy == pytest.approx(sum(direct[i] == labels[i] for i in direct) / len(direct)) == pytest.approx(1 - grid[0].mse)


def test_strict_mode_fails_on_bad_rows(spark, sf001):
    with pytest.raises(ValueError):
        cm.churn_labeled_features_strict(spark, sf001, strict=True)


def test_hard_votes_match_each_tree(spark, sf01):
    rows = C.labeled_features(spark.read.parquet(os.path.join(sf01, "churn_features.parquet")))
    model = C.train_forest(rows, num_trees=7, max_depth=5, max_bins=32, seed=3)
    votes = {r.cust_id: r.votes[1] for r in C.hard_votes(rows, model).collect()}
    vec = rows.withColumn("features_vec", __import__("pyspark.ml.functions", fromlist=["x"]).array_to_vector("features"))
    brute = {}
    for tree in model.trees:
        for r in tree.setFeaturesCol("features_vec").transform(vec).select("cust_id", "prediction").collect():
            brute[r.cust_id] = brute.get(r.cust_id, 0) + int(r.prediction == 1.0)
    assert votes == brute


def test_rows_of_one_file_vote_in_many_tasks(spark):
    # Made-up rows: limits themselves, values between them, NaN and infinities.
    values = F.array((F.col("id") % 9 / 2).cast("double"), F.when(F.col("id") % 50 == 0, float("nan")).when(F.col("id") % 50 == 1, float("inf"))
                     .when(F.col("id") % 50 == 2, float("-inf")).otherwise((F.col("id") % 7).cast("double")))
    rows = spark.range(2000).select(F.col("id").alias("cust_id"), (F.col("id") % 9 > F.col("id") % 7).cast("double").alias("label"), values.alias("features"))
    finite = rows.where(F.forall("features", lambda x: ~F.isnan(x) & (F.abs(x) < 10)))
    model = C.train_forest(finite, num_trees=9, max_depth=6, seed=5)
    limits, trees = C.voting_trees(model)
    on_limits = spark.createDataFrame([(-i, 0.0, [float(x) for x in pair]) for i, pair in enumerate(
        [(a, b) for a in limits[0] for b in limits[1]], 1)], rows.schema)
    rows = rows.union(on_limits).coalesce(1)
    voted = C.hard_votes(rows, model)
    assert len(trees) == 9 and voted.select(F.spark_partition_id()).distinct().count() > 1
    brute = {}
    for tree in model.trees:
        for r in tree.setFeaturesCol("vec").transform(rows.select("cust_id", C.array_to_vector("features").alias("vec"))).collect():
            brute[r.cust_id] = brute.get(r.cust_id, 0) + int(r.prediction)
    assert {r.cust_id: r.votes[1] for r in voted.collect()} == brute


def test_three_classes_from_any_query(spark, sf01):
    scored = cm.order_band_forest(spark, sf01, num_trees=20)
    counts = {r.label: r["count"] for r in scored.groupBy("label").count().collect()}
    assert set(counts) == {0.0, 1.0, 2.0} == {r.prediction for r in scored.select("prediction").distinct().collect()}
    assert C.metrics(scored).first().accuracy >= max(counts.values()) / sum(counts.values())
    named_alike = "select buy_days as x, sku_num_y as x, loss_3mon_flag from churn_features"
    assert cm.order_band_forest(spark, sf01, named_alike, 2, num_trees=3).columns == ["label", "prediction"]


def test_forest_laws(spark, sf01):
    fit = cm.churn_forest_fit(spark, sf01, num_trees=30)
    trees = fit.collect()
    assert [r.tree_id for r in trees] == list(range(30))
    assert all(r.depth <= 8 and r.num_nodes % 2 == 1 and r.num_nodes <= 2 ** (r.depth + 1) - 1 for r in trees)
    hard = cm.churn_forest_score_hard(spark, sf01, num_trees=30)
    soft = cm.churn_forest_score_soft(spark, sf01, num_trees=30)
    for scored in (hard, soft):
        m = C.metrics(scored).collect()[0]
        counts = [r["count"] for r in scored.groupBy("label").count().collect()]
        assert m.accuracy >= max(counts) / sum(counts)
        assert m.mse == pytest.approx(1 - m.accuracy)
    h = hard.collect()
    assert all(r.prediction == (1.0 if r.votes_1 * 2 > 30 else 0.0) for r in h)
    assert sorted(h) == sorted(cm.churn_forest_score_hard(spark, sf01, num_trees=30).collect())
    assert all(r.prediction == (1.0 if r.prob_1 > 0.5 else 0.0) for r in soft.collect())
    test_share = hard.count() / spark.read.parquet(os.path.join(sf01, "churn_features.parquet")).count()
    assert abs(test_share - 0.3) <= 0.03


def test_feature_profile_counts(spark, sf001):
    prof = {r.feature: r for r in cm.churn_feature_profile(spark, sf001).collect()}
    assert list(prof) == C.FEATURES
    n = spark.read.parquet(os.path.join(sf001, "churn_features.parquet")).count()
    assert all(r.n_null + r.n_bad + r.n_ok == n for r in prof.values())


def test_feature_profile_matches_duckdb_sql(spark, sf001):
    assert_matches(cm.churn_feature_profile(spark, sf001), sf001, load_sql(cm.__file__, "churn_model_sql", "churn_feature_profile"))
