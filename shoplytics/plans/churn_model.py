"""Churn classification: features to random forest to held-out metrics.

``churn_features`` has one row per customer: 31 features, some exported as
text, and the label ``loss_3mon_flag`` (lost within three months).  The jobs
select and lay out features, split customers by a seeded hash of their id,
train a random forest, score held-out customers by majority vote or averaged
probabilities, and report accuracy and squared error.

Fitted forests are saved under the shared folder, keyed by the input table
(path, size, file count and modification time), layout, split and forest
settings; later scoring jobs with the same settings load the saved forest
instead of training again.
"""

from __future__ import annotations

import hashlib
import json
import logging

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import churn as C
from ..operators.rows import cap_rows
from ..session import fresh_dir, path_exists, path_signature, shared_dir
from ..sources.tables import read_table, table_path

log = logging.getLogger(__name__)

SEED = 7
FRACTION = 0.7
# Forest settings of the churn job, and of its strict variant.
FOREST = {"num_trees": 1000, "impurity": "gini", "max_depth": 8, "max_bins": 100}
STRICT_FOREST = {"num_trees": 1000, "impurity": "gini", "max_depth": 4, "max_bins": 32}
# Default caller SQL: the 31 features and the label, in table order.
DEFAULT_SQL = "SELECT " + ", ".join(C.FEATURES + [C.LABEL]) + " FROM churn_features"
# Predict how often a customer ordered last month (0, 1 or 2, more) from the other features.
ORDER_BAND_SQL = ("SELECT " + ", ".join(C.FEATURES[:-1]) + ", CASE WHEN ordr_num_p1 < 1 THEN 0 WHEN ordr_num_p1 < 3 THEN 1 ELSE 2 END AS band "
                  "FROM churn_features WHERE ordr_num_p1 IS NOT NULL")
# The training job also needs the customer id, to key held-out predictions.
JOB_SQL = "SELECT " + ", ".join([C.ID] + C.FEATURES + [C.LABEL]) + " FROM churn_features"


def _churn(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "churn_features")


def churn_feature_select(spark: SparkSession, folder: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Caller SQL over the catalog view ``churn_features``; by default the 31
    features and the label, every row, values unchanged."""
    _churn(spark, folder).createOrReplaceTempView("churn_features")
    return spark.sql(sql)


def churn_labeled_features(spark: SparkSession, folder: str) -> DataFrame:
    return C.labeled_features(_churn(spark, folder))


def churn_labeled_features_strict(spark: SparkSession, folder: str, strict: bool = False,
                                  quarantine: "str | None" = None) -> DataFrame:
    """Rows with no bad cell, laid out strictly.  Rejected rows are written to
    the new folder ``quarantine`` with their first bad column; ``strict`` fails
    on any."""
    passing, rejected = C.strict_features(_churn(spark, folder))
    quarantine = quarantine or fresh_dir(spark, "churn_quarantine")
    rejected.write.parquet(quarantine)
    if strict:
        n = spark.read.parquet(quarantine).count()
        if n:
            raise ValueError(f"{n} churn rows have bad cells; see {quarantine}")
    return passing


def churn_rows_capped(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    """The ``n`` customers with the smallest ids: a repeatable input cap."""
    return cap_rows(_churn(spark, folder).select(C.ID, C.LABEL), n, [C.ID])


def churn_train_test_split(spark: SparkSession, folder: str, fraction: float = FRACTION, seed: int = SEED) -> DataFrame:
    return _churn(spark, folder).select(C.ID, C.split_side(C.ID, fraction, seed).alias("side"))


def churn_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per label value (NULL its own row)."""
    df = _churn(spark, folder)
    total = df.select(F.count(F.lit(1))).scalar()
    return (df.groupBy(C.LABEL).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("share", F.col("rows") / total))


def churn_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: NULL cells, non-NULL cells that are not finite numbers, and
    count, min, max and mean of the finite values.  One aggregate pass over
    the table, then the single result row is unpivoted."""
    df = _churn(spark, folder)
    aggs, rows = [], []
    for i, c in enumerate(C.FEATURES):
        is_text = df.schema[c].dataType.typeName() == "string"
        x = C.parse_java_double(c) if is_text else F.col(c).cast("double")
        ok = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.count_if(F.col(c).isNotNull() & ~ok).alias(f"b{i}"),
                 F.count_if(ok).alias(f"k{i}"),
                 F.min(F.when(ok, x)).alias(f"lo{i}"), F.max(F.when(ok, x)).alias(f"hi{i}"),
                 F.avg(F.when(ok, x)).alias(f"m{i}")]
        rows.append(F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n_null"), F.col(f"b{i}").alias("n_bad"),
                             F.col(f"k{i}").alias("n_ok"), F.col(f"lo{i}").alias("min_v"),
                             F.col(f"hi{i}").alias("max_v"), F.col(f"m{i}").alias("mean_v")))
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def stand_in_predictions(df: DataFrame) -> DataFrame:
    """Rule-made predictions for checking the metrics: class 1 when the last
    order is more than 90 days ago."""
    label = F.coalesce(F.col(C.LABEL).cast("double"), F.lit(0.0))
    pred = F.when(F.col("last_ordr_days") > 90, F.lit(1.0)).otherwise(F.lit(0.0))
    return df.select(C.ID, label.alias("label"), pred.alias("prediction"))


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return C.metrics(stand_in_predictions(_churn(spark, folder))).select("n", "accuracy")


def prediction_mse(spark: SparkSession, folder: str) -> DataFrame:
    return C.metrics(stand_in_predictions(_churn(spark, folder))).select("n", "mse")


def prediction_preview(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    return cap_rows(stand_in_predictions(_churn(spark, folder)), n, [C.ID])


def _sides(rows: DataFrame, fraction: float, seed: int) -> "tuple[DataFrame, DataFrame]":
    tagged = rows.withColumn("side", C.split_side(C.ID, fraction, seed))
    return tagged.where(F.col("side") == "train").drop("side"), tagged.where(F.col("side") == "test").drop("side")


def model_path(spark: SparkSession, folder: str, layout: str, fraction: float, seed: int, forest: dict,
               sql: str = JOB_SQL) -> str:
    """Where the forest for these inputs and settings is kept."""
    table = table_path(folder, "churn_features")
    key = json.dumps({"table": table, "data": path_signature(spark, table), "layout": layout, "fraction": fraction,
                      "seed": seed, "sql": sql, **forest}, sort_keys=True)
    return f"{shared_dir(spark)}/models/forest-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def fit_and_save(spark: SparkSession, train: DataFrame, seed: int, forest: dict,
                 path: "str | None" = None) -> "tuple[RandomForestClassificationModel, str]":
    """Train a forest and save it to the new folder ``path``, or one of its own."""
    path = path or fresh_dir(spark, "forest")
    model = C.train_forest(train, seed=seed, **forest)
    model.write().save(path)
    return model, path


def _lenient_model(spark, folder, fraction, seed, forest, reuse=False):
    """Train on the training side; with ``reuse``, a forest that was saved in full
    for the same table and settings is loaded instead."""
    train, test = _sides(C.labeled_features(_churn(spark, folder)), fraction, seed)
    path = None
    if reuse:
        path = model_path(spark, folder, "lenient", fraction, seed, forest)
        if path_exists(spark, f"{path}/data/_SUCCESS"):
            return RandomForestClassificationModel.load(path), path, test
        if path_exists(spark, path):
            path = None
    model, path = fit_and_save(spark, train, seed, forest, path)
    return model, path, test


def churn_forest_fit(spark: SparkSession, folder: str, fraction: float = FRACTION, seed: int = SEED,
                     **forest) -> DataFrame:
    """Train (and keep) the forest on the training side; one row per tree."""
    settings = {**FOREST, **forest}
    model, _, _ = _lenient_model(spark, folder, fraction, seed, settings)
    return spark.createDataFrame(C.tree_summary(model), "tree_id int, depth int, num_nodes int")


def churn_forest_score_hard(spark: SparkSession, folder: str, fraction: float = FRACTION, seed: int = SEED,
                            **forest) -> DataFrame:
    settings = {**FOREST, **forest}
    model, _, test = _lenient_model(spark, folder, fraction, seed, settings, reuse=True)
    return C.score_hard(model, test)


def churn_forest_score_soft(spark: SparkSession, folder: str, fraction: float = FRACTION, seed: int = SEED,
                            **forest) -> DataFrame:
    settings = {**FOREST, **forest}
    model, _, test = _lenient_model(spark, folder, fraction, seed, settings, reuse=True)
    return C.score_soft(model, test)


def churn_forest_param_grid(spark: SparkSession, folder: str, fraction: float = FRACTION, seed: int = SEED,
                            trees=(50, 200), depths=(4, 8), impurities=("gini", "entropy")) -> DataFrame:
    """Held-out accuracy and squared error of forests trained on one split."""
    out = None
    for nt in trees:
        for depth in depths:
            for imp in impurities:
                settings = {"num_trees": nt, "impurity": imp, "max_depth": depth, "max_bins": 100}
                model, _, test = _lenient_model(spark, folder, fraction, seed, settings)
                m = C.metrics(C.score_hard(model, test)).select(
                    F.lit(nt).alias("num_trees"), F.lit(depth).alias("max_depth"), F.lit(imp).alias("impurity"),
                    "accuracy", "mse")
                out = m if out is None else out.unionByName(m)
    return out


def _written(rows: DataFrame) -> DataFrame:
    """Rows written once for all that read them, such as metrics, preview and caller."""
    path = fresh_dir(rows.sparkSession, "churn-rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def train_and_evaluate(spark: SparkSession, folder: str, sql: str = JOB_SQL, fraction: float = FRACTION,
                       seed: int = SEED, **forest) -> "tuple[RandomForestClassificationModel, DataFrame, DataFrame]":
    """The churn job as a library call: select rows by SQL, split by seed,
    train the forest, score held-out customers by majority vote.
    Returns the model, the predictions (cust_id, label, prediction) and a
    one-row frame of n, accuracy and mean squared error."""
    settings = {**FOREST, **forest}
    selected = churn_feature_select(spark, folder, sql)
    train, test = _sides(C.labeled_features(selected), fraction, seed)
    model, _ = fit_and_save(spark, train, seed, settings)
    scored = _written(C.score_hard(model, test).select(C.ID, "label", "prediction"))
    return model, scored, C.metrics(scored)


def churn_forest_train_evaluate(spark: SparkSession, folder: str, sql: str = JOB_SQL,
                                fraction: float = FRACTION, seed: int = SEED, preview: int = 200,
                                **forest) -> DataFrame:
    """The churn job: select rows by SQL, split, train, score held-out
    customers by majority vote, log accuracy, squared error and a preview."""
    _, scored, metrics = train_and_evaluate(spark, folder, sql, fraction, seed, **forest)
    result = metrics.collect()[0]
    log.info("held-out rows %d, accuracy %.4f, mean squared error %.4f", result.n, result.accuracy or 0.0,
             result.mse or 0.0)
    shown = scored.orderBy(C.ID).limit(preview).collect()
    log.info("first %d held-out predictions (cust_id, label, prediction):\n%s", len(shown),
             "\n".join(f"{r[C.ID]}\t{r.label}\t{r.prediction}" for r in shown))
    return scored


def churn_forest_train_strict(spark: SparkSession, folder: str, strict: bool = False, fraction: float = FRACTION,
                              seed: int = SEED, save_to: "str | None" = None, **forest) -> DataFrame:
    """Strict variant: rows with bad cells are quarantined (and fail the job in
    ``strict`` mode); a forest of shallow trees is trained on the rest, saved (to the new folder ``save_to``),
    and scores the held-out passing rows by majority vote."""
    settings = {**STRICT_FOREST, **forest}
    passing = churn_labeled_features_strict(spark, folder, strict=strict)
    train, test = _sides(passing, fraction, seed)
    model, _ = fit_and_save(spark, train, seed, settings, save_to)
    return C.score_hard(model, test).select(C.ID, "label", "prediction")


def order_band_forest(spark: SparkSession, folder: str, sql: str = ORDER_BAND_SQL, num_classes: int = 3,
                      fraction: float = FRACTION, seed: int = SEED, **forest) -> DataFrame:
    """Train and evaluate a forest on any caller SQL: the last column is the label
    (0 to ``num_classes - 1``), all others are features.

    Rows need no id; equal rows are split one by one.  Returns label and prediction
    of each held-out row, and logs accuracy and squared error."""
    split = _written(C.split_rows(C.features_before_label(churn_feature_select(spark, folder, sql)), fraction, seed))
    train, test = (split.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    model = C.train_forest(train, seed=seed, num_classes=num_classes, **{**FOREST, **forest})
    scored = _written(C.hard_votes(test.drop("copy"), model).select("label", C.majority().alias("prediction")))
    result = C.metrics(scored).first()
    log.info("held-out rows %d, accuracy %.4f, mean squared error %.4f", result.n, result.accuracy or 0.0, result.mse or 0.0)
    return scored
