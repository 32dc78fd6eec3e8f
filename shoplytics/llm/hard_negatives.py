"""Hard negatives for contrastive training.

Anchors meet all rows in blocks: each task holds one block of rows and reads
the anchors as a stream, so neither side is ever whole in one place.  A task
sends on only the best few rows it has for an anchor.  One shuffle then brings
the scored pairs together by anchor, sorted by (anchor, falling score, id), and
a single pass over that order opens a window at each positive and fills it with
the negatives that follow.  The pass remembers the open windows and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.rows import saved

ROWS_IN_BLOCK = 1 << 17
_PAIRS_AT_ONCE = 1 << 22

# Scores of some anchors (rows) with the block's rows (columns), the block's
# labels, the anchors' labels and the scores of their positives.
Choice = Callable[[np.ndarray, np.ndarray, np.ndarray, list], np.ndarray]


def best_places(scores: np.ndarray, count: int) -> np.ndarray:
    """A mask of the ``count`` highest scores above minus infinity in each line;
    of equal scores the first."""
    if scores.shape[1] <= count:
        return scores > -np.inf
    least = np.partition(scores, -count, 1)[:, -count, None]
    above = scores > least
    equal = (scores == least) & (least > -np.inf)
    return above | (equal & (np.cumsum(equal, 1) <= count - above.sum(1, keepdims=True)))


def _usable(vectors: DataFrame, identifier: str, vector: str, label: str) -> DataFrame:
    ends = [F.lit(float(x)) for x in ("inf", "-inf", "nan")]
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~x.cast("double").isin(ends))
    return vectors.where(F.col(identifier).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & finite) \
        .select(F.col(identifier).cast("long").alias("id"), F.xxhash64(F.col(label)).alias("label"), F.col(vector).alias("vector"))


def _scored(rows: DataFrame, anchors: DataFrame, blocks: int, scale: int, choose: Choice) -> DataFrame:
    """``anchor_id``, ``id`` and ``score`` of the pairs that ``choose`` marks in
    each block of rows.  Only vectors of one length are compared."""

    def matrix(batches: list[pa.RecordBatch]) -> np.ndarray:
        flat = np.concatenate([np.asarray(b.column("vector").flatten()) for b in batches]).astype(np.float64)
        return np.floor(scale * flat).reshape(sum(b.num_rows for b in batches), -1)

    def column(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
        return np.concatenate([np.asarray(b.column(name)) for b in batches])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c)) for c in ("length", "block", "side")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end > start:
                    yield tuple(keys[:, start]), batch.slice(start, end - start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for (length, block, side), parts in groupby(runs(batches), key=lambda part: part[0]):
            parts = (part for _, part in parts)
            if side == 0:
                found = list(parts)
                held = (length, block), column(found, "id"), column(found, "label"), matrix(found).T
                continue
            if held is None or held[0] != (length, block):
                continue
            _, ids, labels, turned = held
            step = max(1, _PAIRS_AT_ONCE // len(ids))
            for part in parts:
                for start in range(0, part.num_rows, step):
                    some = part.slice(start, step)
                    own = np.asarray(some.column("id"))
                    scores = matrix([some]) @ turned
                    scores[own[:, None] == ids] = -np.inf
                    reach = some.column("reach").to_pylist()
                    anchor, row = np.nonzero(choose(scores, labels, np.asarray(some.column("label")), reach))
                    yield pa.RecordBatch.from_arrays([pa.array(own[anchor]), pa.array(ids[row]), pa.array(scores[anchor, row].astype(np.int64))],
                                                     ["anchor_id", "id", "score"])

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    none = F.lit(None).cast("array<bigint>")
    both = rows.select(block.alias("block"), F.lit(0).alias("side"), "id", "label", "vector", none.alias("reach")).union(
        anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.lit(1), "id", "label", "vector", "reach"))
    return both.withColumn("length", F.size("vector")).repartitionById(blocks, "block") \
        .sortWithinPartitions("length", "block", "side", "id").mapInArrow(run, "anchor_id bigint, id bigint, score bigint")


def _in_windows(pairs: DataFrame, negatives: int, low: int, high: int) -> DataFrame:
    """One pass over each anchor's pairs in falling order of score."""
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for owner, fallen, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if owner != anchor:
                    anchor, windows = owner, []
                score = -fallen
                if not negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, most, filled = window
                    if low * most <= 100 * score <= high * most and filled < negatives:
                        window[2] += 1
                        found.append((anchor, positive, filled + 1, row, most, score))
                windows = [w for w in windows if w[2] < negatives and 100 * score >= low * w[1]]
            columns = list(zip(*found, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", "fallen", "negative", "id") \
        .select("anchor_id", "fallen", "negative", "id").mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, identifier: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the first ``negatives`` rows of other labels that score between ``low`` and
    ``high`` per cent of that positive: ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a condition on a column ``id``.  A score is the inner product
    of the vectors in whole steps of 1 / ``scale``, rounded down; products must
    stay below 2**46.  Equal scores go by id.  Rows with a null id, label, vector
    or component, an empty vector or a component that isn't finite take no part.
    Rows that share an id never find each other but count one by one; a repeated
    anchor searches once, by its smallest label hash and vector.  An anchor
    without positives, or a positive without fitting negatives, gives no rows."""
    rows = _usable(vectors, identifier, vector, label)
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_IN_BLOCK))
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def alike(scores: np.ndarray, labels: np.ndarray, own: np.ndarray, reach: list) -> np.ndarray:
        return best_places(np.where(own[:, None] == labels, scores, -np.inf), positives)

    def fitting(scores: np.ndarray, labels: np.ndarray, own: np.ndarray, reach: list) -> np.ndarray:
        scores = 100 * np.where(own[:, None] == labels, -np.inf, scores)
        chosen = np.zeros(scores.shape, bool)
        most = np.array([r + [-1] * (positives - len(r)) for r in reach], np.float64)
        # A negative positive score leaves no room: its upper end lies below its lower one.
        for score in most.T[:, :, None]:
            chosen |= best_places(np.where((scores >= low * score) & (scores <= high * score), scores, -np.inf), negatives)
        return chosen

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = _scored(rows, anchors.withColumn("reach", F.lit(None).cast("array<bigint>")), blocks, scale, alike)
    best = saved(found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"), "positives")
    reach = best.groupBy("anchor_id").agg(F.collect_list("score").alias("reach"))
    others = _scored(rows, anchors.join(reach, F.col("id") == F.col("anchor_id")), blocks, scale, fitting)
    pairs = best.withColumn("negative", F.lit(False)).union(others.withColumn("negative", F.lit(True)))
    return _in_windows(pairs.withColumn("fallen", -F.col("score")), negatives, low, high)
