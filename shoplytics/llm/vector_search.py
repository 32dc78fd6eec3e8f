"""Nearest vectors by multiprobe hashing, and exact largest inner products.

Both searches take a stated set of query rows, in blocks of bounded size, and
let every task compare a block with its own rows.  A task keeps the best few
rows for each query, so neither a group of equal vectors nor a busy bucket ever
has to meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import fresh_dir

QUERY_BLOCK = 4096
_ROWS_AT_ONCE = 2048


class Found(NamedTuple):
    """Pairs of a query's place in its block and a row's id, with their score."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def best(self, count: int) -> Found:
        """The ``count`` highest scores of each query; equal scores go by id."""
        order = np.lexsort((self.row, -self.score, self.query))
        query = self.query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return Found(*[part[order][rank < count] for part in self])


class HashTables(NamedTuple):
    """Projections on random normal directions, cut into cells of one width.

    ``probes`` lists, best first, which cell sides to cross: side j is the j-th
    nearest of the two sides of each direction."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    factors: np.ndarray
    probes: list[tuple[int, ...]]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell hash of each vector in each table, and where it lies in its cell."""
        places = np.einsum("nd,tdk->tnk", vectors, self.directions, optimize=True) / self.width + self.shifts[:, None]
        cells = np.floor(places)
        return (cells.astype(np.int64) * self.factors[:, None]).sum(2), places - cells

    def probed(self, vectors: np.ndarray) -> np.ndarray:
        """Cell hashes to look up for each vector: tables by vectors by probes."""
        hashes, inside = self.cells(vectors)
        k = inside.shape[2]
        sides = np.argsort(np.concatenate([inside, 1 - inside], 2), axis=2)
        steps = np.take_along_axis(np.concatenate([-self.factors, self.factors], 1)[:, None].repeat(len(vectors), 1), sides, 2)
        return np.stack([hashes + sum((steps[:, :, j] for j in probe), np.int64(0)) for probe in self.probes if not probe or max(probe) < 2 * k], 2)


def hash_tables(dimensions: int, tables: int, directions: int, width: float, probes: int, seed: int = 11) -> HashTables:
    """Random tables.  Probes come in the order of their expected squared distance
    from the query, which needs only ranks: the j-th nearest of 2k sides is
    expected at a squared distance that grows as j (j + 1)."""
    random = np.random.default_rng(seed)
    k = directions
    near = [j * (j + 1) / (4 * (k + 1) * (k + 2)) if j <= k else 1 - (2 * k + 1 - j) / (k + 1) + (2 * k + 1 - j) * (2 * k + 2 - j) / (4 * (k + 1) * (k + 2))
            for j in range(1, 2 * k + 1)]
    sets = [s for size in range(4) for s in combinations(range(min(2 * k, 16)), size) if all(2 * k - 1 - j not in s for j in s)]
    sets.sort(key=lambda s: sum(near[j] for j in s))
    return HashTables(random.normal(size=(tables, dimensions, k)), random.uniform(size=(tables, k)), width,
                      random.integers(-(1 << 62), 1 << 62, (tables, k)) | 1, sets[:probes])


def whole_vectors(vectors: DataFrame, identifier: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can take part: with an id, with no
    null or non-finite component, and of the table's most frequent length."""
    ends = [F.lit(float(x)) for x in ("inf", "-inf", "nan")]
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~x.cast("double").isin(ends))
    rows = vectors.where(F.col(identifier).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & finite) \
        .select(F.col(identifier).cast("long").alias("id"), F.col(vector).alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten()).astype(kind).reshape(len(column), -1)


def _search(rows: DataFrame, is_query: Column, count: int, kind: type, score_type: str,
            prepare: Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray, np.ndarray, np.ndarray], Found]]) -> DataFrame:
    """The best ``count`` rows for each query.  ``prepare`` gets a block's ids and
    vectors and returns what compares them with some rows (ids, vectors and the
    score that each query's row must reach by now)."""
    spark = rows.sparkSession
    queries = rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    path = fresh_dir(spark, "nearest")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not chosen.num_rows:
            continue
        ids = np.asarray(chosen.column("id"))
        shared = spark.sparkContext.broadcast((ids, _matrix(chosen.column("vector").chunk(0), kind)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, compare = shared.value[0], prepare(*shared.value)
            best = Found(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind))
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                    part = batch.slice(start, _ROWS_AT_ONCE)
                    reach = np.full(len(ids), -np.inf)
                    full, first = np.unique(best.query, return_index=True)
                    enough = np.diff(np.append(first, len(best.query))) == count
                    reach[full[enough]] = best.score[first[enough] + count - 1]
                    found = compare(np.asarray(part.column("id")), _matrix(part.column("vector"), kind), reach)
                    best = Found(*map(np.concatenate, zip(best, found, strict=True))).best(count)
            yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.row), pa.array(best.score)], ["query_id", "vec_id", "score"])

        rows.mapInArrow(run, schema).write.mode("append").parquet(path)
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_by_angle(vectors: DataFrame, is_query: Column, count: int = 5, identifier: str = "vec_id", vector: str = "embedding",
                     tables: int = 16, directions: int = 10, width: float = 2.5, probes: int = 80) -> DataFrame:
    """For each query row, ``count`` other rows with about the largest cosine:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``is_query`` is a condition on a column ``id``.  Unit vectors are hashed in
    several tables; each query looks into its own cell and those that close
    neighbours most likely fall into.  All rows found are compared in full.  A
    query that finds fewer than ``count`` rows in a task's part is compared with
    all of that part.  Rows that share an id never find each other, and a
    repeated query id searches once, with its smallest vector.  Zero vectors and
    those with null or non-finite components take no part."""
    rows = whole_vectors(vectors, identifier, vector).where(F.exists("vector", lambda x: x != 0))

    def unit(found: np.ndarray) -> np.ndarray:
        found = found / np.abs(found).max(1, keepdims=True)
        return found / np.sqrt(np.einsum("nd,nd->n", found, found))[:, None]

    def prepare(ids: np.ndarray, queries: np.ndarray) -> Callable[..., Found]:
        index = hash_tables(queries.shape[1], tables, directions, width, probes)
        queries = unit(queries)
        keys = index.probed(queries).reshape(tables, -1)
        order = np.argsort(keys, axis=1)
        keys = np.take_along_axis(keys, order, 1)
        owner = order // len(index.probes)

        def compare(row_ids: np.ndarray, found: np.ndarray, reach: np.ndarray) -> Found:
            found = unit(found)
            met = np.zeros((len(queries), len(found)), bool)
            for table, cells in enumerate(index.cells(found)[0]):
                first, last = (np.searchsorted(keys[table], cells, side) for side in ("left", "right"))
                row = np.repeat(np.arange(len(cells)), last - first)
                at = np.arange(len(row)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[row]
                met[owner[table, at], row] = True
            others = ids[:, None] != row_ids
            met &= others
            few = (met.sum(1) < count) & ~np.isfinite(reach)
            met[few] = others[few]
            rough = np.where(met, queries @ found.T, -np.inf)
            if len(found) > count:
                reach = np.maximum(reach, np.partition(rough, -count, 1)[:, -count])
            query, row = np.nonzero(met & (rough >= reach[:, None] - 1e-9))
            return Found(query, row_ids[row], np.einsum("nd,nd->n", queries[query], found[row]))

        return compare

    return _search(rows, is_query, count, np.float64, "double", prepare)


def largest_products(vectors: DataFrame, is_query: Column, count: int = 10, identifier: str = "vec_id", vector: str = "vector",
                     parts: tuple[float, ...] = (0.25, 0.5, 0.75, 0.875), seeds: int = 2048) -> DataFrame:
    """For each query row, the ``count`` other rows with the largest inner product,
    exactly; columns as in ``nearest_by_angle``, with whole-number scores.

    Vectors hold whole numbers, and products must fit a long.  The ``seeds``
    longest rows come first and set a score to reach.  Every later row is turned
    so that its first components hold most of its length.  After each of ``parts``
    of the components, pairs are left out where the product so far, plus the most
    that the rest can add, falls short.  Only what is left is multiplied in full."""
    rows = whole_vectors(vectors, identifier, vector)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest = rows.orderBy(length.desc(), "id").limit(seeds).toArrow().combine_chunks()
    if not longest.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    seed_ids, seed = np.asarray(longest.column("id")), _matrix(longest.column("vector").chunk(0), np.int64)
    turn = _principal_axes(rows, seed.shape[1])
    steps = sorted({max(1, round(part * seed.shape[1])) for part in parts})

    def prepare(ids: np.ndarray, queries: np.ndarray) -> Callable[..., Found]:
        turned = queries @ turn
        rests = [np.linalg.norm(turned[:, step:], axis=1)[:, None] for step in steps]
        whole = np.linalg.norm(queries.astype(float), axis=1)
        products = np.where(ids[:, None] != seed_ids, (queries @ seed.T).astype(float), -np.inf)
        # An id may be repeated, also among the seeds: count distinct rows only.
        floor = np.partition(products, -count, 1)[:, -count] if len(seed_ids) > count else np.full(len(ids), -np.inf)

        def compare(row_ids: np.ndarray, found: np.ndarray, reach: np.ndarray) -> Found:
            reach = np.maximum(reach, floor)
            lengths = np.linalg.norm(found.astype(float), axis=1)
            order = np.argsort(-lengths)
            slack = 1e-9 * whole.max() * lengths.max() + 1e-6
            order = order[: np.searchsorted(-lengths[order], -((reach - slack) / np.maximum(whole, 1e-300)).min(), "right")]
            found, row_ids, lengths = found[order], row_ids[order], lengths[order]
            seen = found @ turn
            so_far, start, left = np.zeros((len(queries), len(found))), 0, np.arange(len(found))
            for step, rest in zip(steps, rests, strict=True):
                so_far += turned[:, start:step] @ seen[left, start:step].T
                near = so_far + rest * np.linalg.norm(seen[left, step:], axis=1) >= reach[:, None] - slack
                some = near.any(0)
                so_far, near, left, start = so_far[:, some], near[:, some], left[some], step
            query, row = np.nonzero(near & (ids[:, None] != row_ids[left]))
            row = left[row]
            scores = np.concatenate([np.zeros(0, np.int64), *[np.einsum("nd,nd->n", queries[query[i:i + 65536]], found[row[i:i + 65536]])
                                                             for i in range(0, len(query), 65536)]])
            return Found(query, row_ids[row], scores)

        return compare

    return _search(rows, is_query, count, np.int64, "bigint", prepare)


def _principal_axes(rows: DataFrame, dimensions: int) -> np.ndarray:
    """Directions of all rows' singular vectors, largest first.  Only sums of
    products of components leave the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            part = _matrix(batch.column("vector"), np.float64)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "product"])

    sums = rows.mapInArrow(run, "place bigint, product double").groupBy("place").agg(F.sum("product").alias("product")).toPandas()
    products = np.zeros(dimensions * dimensions)
    products[sums["place"]] = sums["product"]
    return np.linalg.eigh(products.reshape(dimensions, dimensions))[1][:, ::-1]
