"""Random forests on large tables: grown level by level, and counting their trees' votes.

Features are put in bins once.  For each level, tasks count their rows by tree,
node, class and bin; the counts are summed for each tree, which gives every node's
best split.  Work grows with rows, trees and levels, and only counts and splits move
between machines.  The result is an ordinary ``pyspark.ml`` forest.

To vote, rows are put in the bins that the forest's own splits make, and many rows go
down a tree together.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir, remove_fresh_dir

# Executors get these functions with each job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees that grow together, and how many such parts do so side by side, to keep all cores busy.
TREES_TOGETHER = 128
PARTS_AT_ONCE = 4
# Rows counted in one go, and rows that vote in one go, so that the arrays in use stay in a core's cache.
ROWS_AT_ONCE = 1 << 15
VOTERS_AT_ONCE = 1 << 12
# A row is drawn for a tree as often as its random 16-bit number reaches one of these (Poisson with mean 1).
DRAWN_FROM = np.round(65536 * np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])).astype(np.uint16)


class Settings(NamedTuple):
    """What all tasks need to know about a forest."""

    seed: int
    impurity: str
    max_depth: int
    max_bins: int
    num_classes: int
    num_features: int
    tried: int  # features tried for each split

    def features_tried(self, tree: int, level: int) -> np.ndarray:
        """The features that each node of a level may split on: a row per node."""
        order = np.random.default_rng([self.seed, tree, level]).random((1 << level, self.num_features)).argsort(1)
        return order[:, :self.tried]


def grow_forest(rows: DataFrame, num_rows: int, num_trees: int, impurity: str, max_depth: int, max_bins: int,
                seed: int, num_classes: int) -> RandomForestClassificationModel:
    """A forest on ``label, features`` rows, each tree on as many rows drawn with
    replacement; each split tries the square root of the number of features (a
    single tree tries all)."""
    cuts = bin_limits(rows, num_rows, max_bins, seed)
    tried = len(cuts) if num_trees == 1 else math.ceil(math.sqrt(len(cuts)))
    settings = Settings(seed % (1 << 63), impurity, max_depth, max_bins, num_classes, len(cuts), tried)
    binned = binned_rows(rows, cuts, settings).persist()
    try:
        binned.count()
        firsts = range(0, num_trees, TREES_TOGETHER)
        with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
            grown = list(pool.map(lambda first: grow_part(binned, settings, first, min(TREES_TOGETHER, num_trees - first)), firsts))
    finally:
        binned.unpersist()
    nodes = pa.concat_tables(node_table(*part, first, cuts, settings) for part, first in zip(grown, firsts))
    return spark_forest(rows.sparkSession, nodes, num_trees, settings)


def bin_limits(rows: DataFrame, num_rows: int, max_bins: int, seed: int) -> "list[np.ndarray]":
    """For each feature the upper limits of its bins but the last, from about as many
    random rows as Spark's own forests take for it (10,000, or ``max_bins`` squared)."""
    wanted = max(max_bins * max_bins, 10_000)
    drawn = rows.select("features") if num_rows <= wanted else rows.select("features").sample(wanted / num_rows, seed)
    limits = []
    for values in np.array(drawn.toArrow().column("features").to_pylist()).T:
        found = np.unique(values)
        if len(found) > max_bins:
            found = np.unique(np.quantile(values, np.arange(1, max_bins + 1) / max_bins, method="inverted_cdf"))
        limits.append((found[:-1] + found[1:]) / 2)
    return limits


def binned_rows(rows: DataFrame, cuts: "list[np.ndarray]", settings: Settings) -> DataFrame:
    """Rows as blocks of bytes: each feature's bin, and the labels."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            if not np.isin(labels, np.arange(settings.num_classes)).all():
                raise ValueError(f"labels must be whole numbers from 0 to {settings.num_classes - 1}")
            values = np.asarray(batch.column("features").flatten()).reshape(len(labels), -1)
            bins = np.stack([np.searchsorted(c, values[:, i]) for i, c in enumerate(cuts)], 1)
            yield pa.RecordBatch.from_pydict({"bins": [bins.astype(np.min_scalar_type(settings.max_bins)).tobytes()],
                                              "labels": [labels.astype(np.uint16).tobytes()]})

    return rows.select("label", "features").mapInArrow(place, "bins binary, labels binary")


def grow_part(binned: DataFrame, settings: Settings, first: int, trees: int) -> "tuple[list, list]":
    """Trees ``first`` and following: for each level the splits (a row per tree and
    node: gain, feature, bin), and the rows of each class in each node, one level more."""
    splits: "list[np.ndarray]" = []
    classes: "list[np.ndarray]" = []
    for level in range(settings.max_depth):
        counts = binned.mapInArrow(level_counter(settings, first, trees, splits), "tree int, counts binary")
        found = counts.groupBy("tree").applyInArrow(split_finder(settings, level), "tree int, splits binary").toArrow()
        order = np.argsort(found.column("tree").to_numpy())
        table = np.stack([np.frombuffer(found.column("splits")[int(i)].as_py()) for i in order])
        table = table.reshape(trees, 1 << level, 3 + 2 * settings.num_classes)
        splits.append(table[:, :, :3])
        sides = table[:, :, 3:].reshape(trees, 1 << level, 2, settings.num_classes)
        if not classes:
            classes.append(sides.sum(2))
        classes.append(sides.reshape(trees, 2 << level, settings.num_classes))
    return splits, classes


def level_counter(settings: Settings, first: int, trees: int, splits: "list[np.ndarray]") -> Callable:
    """Counts a task's rows by feature tried, node, class and bin, for each tree."""
    level, bins_each = len(splits), settings.max_bins
    feature, last_left = ([s[:, :, i].astype(np.intp) for s in splits] for i in (1, 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(b, y) for batch in batches for b, y in zip(batch.column("bins").to_pylist(), batch.column("labels").to_pylist())]
        if not blocks:
            return
        bins = np.frombuffer(b"".join(b for b, _ in blocks), np.min_scalar_type(bins_each))
        labels = np.frombuffer(b"".join(y for _, y in blocks), np.uint16).astype(np.intp) * bins_each
        task = TaskContext.get().partitionId()
        for tree in range(trees):
            tried = settings.features_tried(first + tree, level).T.copy()
            chance = np.random.default_rng([settings.seed, first + tree, settings.max_depth, task]).bytes(2 * len(labels))
            chance = np.frombuffer(chance, np.uint16)
            drawn = np.flatnonzero(chance >= DRAWN_FROM[0])
            counts = np.zeros((settings.tried, (settings.num_classes * bins_each) << level))
            for start in range(0, len(drawn), ROWS_AT_ONCE):
                row = drawn[start:start + ROWS_AT_ONCE]
                reached = chance[row]
                times = sum((reached >= c).view(np.uint8) for c in DRAWN_FROM).astype(float)
                at, node = row * settings.num_features, np.zeros(len(row), np.intp)
                for f, last in zip(feature, last_left):
                    node = 2 * node + (bins[at + f[tree][node]] > last[tree][node])
                cell = node * (settings.num_classes * bins_each) + labels[row]
                for i, f in enumerate(tried):
                    counts[i] += np.bincount(cell + bins[at + f[node]], times, counts.shape[1])
            small = counts.astype(np.min_scalar_type(int(counts.max())))
            yield pa.RecordBatch.from_pydict({"tree": pa.array([first + tree], pa.int32()), "counts": [small.tobytes()]})

    return count


def impurity_of(classes: np.ndarray, kind: str) -> np.ndarray:
    """Gini impurity or entropy from the rows of each class (last axis)."""
    share = classes / np.maximum(classes.sum(-1, keepdims=True), 1)
    if kind == "gini":
        return 1 - (share * share).sum(-1)
    return -(share * np.log2(np.where(share > 0, share, 1))).sum(-1)


def split_finder(settings: Settings, level: int) -> Callable:
    """Sums a tree's counts and gives each node's best split: gain, feature, last bin
    on the left, and the rows of each class on the left and on the right.  A node that
    no split improves sends all rows to the left, with gain 0."""
    shape = (settings.tried, 1 << level, settings.num_classes, settings.max_bins)

    def find(counted: pa.Table) -> pa.Table:
        total = np.zeros(math.prod(shape))
        for counts in counted.column("counts"):
            data = counts.as_buffer()
            total += np.frombuffer(data, f"u{data.size // total.size}")
        tree = counted.column("tree")[0].as_py()
        left = total.reshape(shape).cumsum(-1).transpose(1, 0, 3, 2)  # node, feature tried, bin, class
        whole = left[:, :, -1:]
        right = whole - left
        on_left, on_right, rows = left.sum(-1), right.sum(-1), np.maximum(whole.sum(-1), 1)
        gain = impurity_of(whole, settings.impurity) - (
            on_left * impurity_of(left, settings.impurity) + on_right * impurity_of(right, settings.impurity)) / rows
        gain = np.where((on_left > 0) & (on_right > 0), gain, 0).reshape(1 << level, -1)
        node, best = np.arange(1 << level), gain.argmax(1)
        which, cut = np.divmod(best, settings.max_bins)
        gain = gain[node, best]
        cut = np.where(gain > 0, cut, settings.max_bins - 1)
        feature = settings.features_tried(tree, level)[node, which]
        splits = np.column_stack([gain, feature, cut, left[node, which, cut], right[node, which, cut]])
        return pa.table({"tree": pa.array([tree], pa.int32()), "splits": [splits.tobytes()]})

    return find


def node_table(splits: "list[np.ndarray]", classes: "list[np.ndarray]", first: int, cuts: "list[np.ndarray]",
               settings: Settings) -> pa.Table:
    """The nodes of finished trees, as ``pyspark.ml`` saves them.  Two leaves that
    vote alike become one, as in Spark's own trees."""
    votes = [c.argmax(-1) for c in classes]
    inner = [s[:, :, 0] > 0 for s in splits] + [np.zeros(votes[-1].shape, bool)]
    for level in reversed(range(len(splits))):
        below, vote = inner[level + 1], votes[level + 1]
        inner[level] &= below[:, ::2] | below[:, 1::2] | (vote[:, ::2] != vote[:, 1::2])
    there = [np.ones(votes[0].shape, bool)]
    for level in range(len(splits)):
        there.append(np.repeat(there[level] & inner[level], 2, axis=1))
    present, is_inner, vote, rows = (np.concatenate(x, 1) for x in (there, inner, votes, classes))
    split = np.concatenate([*splits, np.zeros((*votes[-1].shape, 3))], 1)
    ids = present.cumsum(1) - 1
    tree, place = np.nonzero(present)
    is_inner, vote, rows, split = (x[tree, place] for x in (is_inner, vote, rows, split))
    child = np.where(is_inner, 2 * place + 1, 0)
    feature, cut = split[:, 1].astype(int), split[:, 2].astype(int)
    limits = np.full((len(cuts), settings.max_bins), np.nan)
    for i, c in enumerate(cuts):
        limits[i, :len(c)] = c

    def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.concatenate([[0], lengths.cumsum()]).astype(np.int32), pa.array(values))

    def ints(values: np.ndarray) -> pa.Array:
        return pa.array(values.astype(np.int32))

    splits_saved = pa.StructArray.from_arrays(
        [ints(np.where(is_inner, feature, -1)), lists(limits[feature, cut][is_inner], is_inner.astype(int)), ints(np.full(len(tree), -1))],
        ["featureIndex", "leftCategoriesOrThreshold", "numCategories"])
    nodes = {
        "id": ints(ids[tree, place]), "prediction": pa.array(vote.astype(float)),
        "impurity": pa.array(impurity_of(rows, settings.impurity)),
        "impurityStats": lists(rows.ravel(), np.full(len(tree), settings.num_classes)),
        "rawCount": pa.array(rows.sum(1).astype(np.int64)), "gain": pa.array(np.where(is_inner, split[:, 0], -1.0)),
        "leftChild": ints(np.where(is_inner, ids[tree, child], -1)),
        "rightChild": ints(np.where(is_inner, ids[tree, child + 1], -1)), "split": splits_saved}
    return pa.table({"treeID": ints(first + tree), "nodeData": pa.StructArray.from_arrays(list(nodes.values()), list(nodes))})


def spark_forest(spark: SparkSession, nodes: pa.Table, num_trees: int, settings: Settings) -> RandomForestClassificationModel:
    """A ``pyspark.ml`` forest with these nodes: Spark saves one whose trees have no
    splits yet, and loads it again with the nodes in place."""
    label = {"ml_attr": {"type": "nominal", "num_vals": settings.num_classes}}
    blank = spark.createDataFrame([(0.0, [0.0] * settings.num_features)], "label double, features array<double>")
    blank = blank.select(blank.label.alias("label", metadata=label), array_to_vector("features").alias("features_vec"))
    stumps = RandomForestClassifier(featuresCol="features_vec", labelCol="label", numTrees=num_trees, maxDepth=0,
                                    impurity=settings.impurity, maxBins=settings.max_bins, seed=settings.seed).fit(blank)
    path = fresh_dir(spark, "forest-nodes")
    try:
        stumps.save(path)
        spark.createDataFrame(nodes).write.mode("overwrite").parquet(f"{path}/data")
        return RandomForestClassificationModel.load(path)
    finally:
        remove_fresh_dir(spark, path)


class Tree(NamedTuple):
    """A tree's nodes, each before those below it.  A row goes right if the bin of the
    node's ``feature`` is above ``cut``; ``below`` has the left and right node of each,
    which is the node itself for a leaf."""

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    vote: np.ndarray


def voting_trees(model: RandomForestClassificationModel) -> "tuple[list[np.ndarray], list[Tree]]":
    """The limits that the forest's splits set to each feature, in order, and its trees."""
    texts = re.split(r"(?m)^ *Tree \d+ .*$", model.toDebugString)[1:]
    found = [re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", t) for t in texts]
    limits: "list[set[float]]" = [set() for _ in range(model.numFeatures)]
    for feature, limit, _ in (node for nodes in found for node in nodes):
        if feature:
            limits[int(feature)].add(float(limit))
    cuts = [np.array(sorted(x)) for x in limits]
    places = [{limit: i for i, limit in enumerate(c.tolist())} for c in cuts]
    trees = []
    for nodes in found:
        table = np.zeros((3, len(nodes)), np.int32)
        below = np.repeat(np.arange(len(nodes), dtype=np.int32), 2).reshape(-1, 2)
        depth, waiting = [0] * (len(nodes) + 1), []
        for i, (feature, limit, vote) in enumerate(nodes):
            if feature:
                table[:2, i] = int(feature), places[int(feature)][float(limit)]
                waiting.append(i)
                below[i, 0], depth[i + 1] = i + 1, depth[i] + 1
            else:
                table[2, i] = int(float(vote))
                if waiting:
                    above = waiting.pop()
                    below[above, 1], depth[i + 1] = i + 1, depth[above] + 1
        trees.append(Tree(max(depth), *table[:2], below.ravel(), table[2]))
    return cuts, trees


def count_votes(features: np.ndarray, cuts: "list[np.ndarray]", trees: "list[Tree]", num_classes: int) -> np.ndarray:
    """How many trees vote for each class: a row for each row of ``features``."""
    votes = np.zeros((num_classes, len(features)), np.int32)
    trees = [t._replace(feature=t.feature.astype(np.intp), below=t.below.astype(np.intp)) for t in trees]
    for start in range(0, len(features), VOTERS_AT_ONCE):
        rows = features[start:start + VOTERS_AT_ONCE]
        bins = np.stack([np.searchsorted(c, rows[:, i]) for i, c in enumerate(cuts)], 1).astype(np.int32).ravel()
        first, some = np.arange(len(rows)) * len(cuts), votes[:, start:start + VOTERS_AT_ONCE]
        for tree in trees:
            node = np.zeros(len(rows), np.intp)
            for _ in range(tree.depth):
                right = bins.take(first + tree.feature.take(node)) > tree.cut.take(node)
                node += node
                node += right
                node = tree.below.take(node)
            voted = tree.vote.take(node)
            for k in range(num_classes):
                some[k] += voted == k
    return votes.T
