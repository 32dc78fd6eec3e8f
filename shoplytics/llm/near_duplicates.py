"""Near-duplicate documents: HyperMinHash finds candidates, whole sets decide.

Each distinct set of word shingles gets 256 registers.  A register covers one
part of the hash range and keeps the leading zeros of its smallest hash and the
ten bits behind the first one, in 16 bits.  Six registers make a band.  Two
sets meet where a band is equal: with a similarity of 0.8 that fails for three
pairs in a million.

Groups of copies are never expanded into pairs.  Each band has a first and a last
set; every set is compared with the two of these that it meets most often.  Sets
that this leaves in different components are compared only if they share one of
their rarest marks.  Similar sets must, while sets that merely quote the same passages have
too many marks of their own.  Marks are the shingles of a small set and the
registers of a large one; sets of middling size have both, so that sets of
similar sizes always have one kind in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components
from shoplytics.llm.rows import list_array, row_key, saved
from shoplytics.llm.words import find_words, mix, powers, shingle_sets, text_chunks, without_nulls

BAND_REGISTERS = 6
BANDS = 42
SMALL_SET = 256
_RANGE_BITS = 8
_PACKED = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
# Sets from one size up to another, and how often their shingles are hashed.
_HASHED_TIMES = [(0, 64, 64), (64, 1024, 8), (1024, np.inf, 1)]
_REST_BITS = 64 - _RANGE_BITS
_MANTISSA_BITS = 10
# Chance that the smallest hashes of two unrelated sets share a register's value:
# about 0.17 at no mantissa bits, halved by each bit.
_CHANCE_EQUAL = 0.17 / (1 << _MANTISSA_BITS)


def registers(shingles: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit registers for each sorted set; 0 where a part has no hash."""
    parts = np.arange(1 << _RANGE_BITS, dtype=np.uint64) << np.uint64(_REST_BITS)
    least = np.zeros((len(shingles), len(parts)), np.uint64)
    full = np.zeros(least.shape, bool)
    for row, hashes in enumerate(shingles):
        if len(hashes):
            at = np.searchsorted(hashes, parts)
            least[row] = hashes[np.minimum(at, len(hashes) - 1)]
            full[row] = np.diff(at, append=len(hashes)) > 0
    fraction, exponent = np.frexp((least & np.uint64((1 << _REST_BITS) - 1)).astype(np.float64))
    mantissa = np.maximum(fraction * 2 - 1, 0) * (1 << _MANTISSA_BITS)
    return np.where(full, (exponent + 1) * (1 << _MANTISSA_BITS) + mantissa.astype(np.int64), 0).astype(np.uint16)


def bands(shingles: list[np.ndarray], similarity: float) -> list[np.ndarray]:
    """Hashes of each set's bands, which depend on the band's place.

    Small sets would leave most registers empty, so their shingles are hashed
    several times over.  How often depends on the size; sets near a limit get the
    bands of both sides, so that similar sets always have one kind in common."""
    found: list[list[np.ndarray]] = [[] for _ in shingles]
    places = np.arange(BANDS, dtype=np.uint64)
    for kind, (least, most, times) in enumerate(_HASHED_TIMES):
        rows = [i for i, s in enumerate(shingles) if least * similarity <= len(s) < most and len(s)]
        again = mix(np.arange(1, times + 1, dtype=np.uint64) + np.uint64(kind << 32))[:, None]
        values = registers([np.sort(mix(shingles[i] ^ again).ravel()) if times > 1 else shingles[i] for i in rows])
        grouped = values[:, :BANDS * BAND_REGISTERS].reshape(len(rows), BANDS, BAND_REGISTERS).astype(np.uint64)
        hashes = mix(mix((grouped * powers(_ODD, BAND_REGISTERS)).sum(2, dtype=np.uint64)) + places + np.uint64(kind * BANDS)).view(np.int64)
        for i, row, full in zip(rows, hashes, grouped.any(2), strict=True):
            found[i].append(row[full])
    return [np.concatenate(x) if x else np.zeros(0, np.int64) for x in found]


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard estimates for rows of registers, less the registers equal by
    chance, and the number of registers each rests on."""
    used = ((a > 0) | (b > 0)).sum(1)
    equal = ((a == b) & (a > 0)).sum(1)
    return np.clip((equal - used * _CHANCE_EQUAL) / np.maximum(used, 1), 0, 1), used


def _profiles(docs: DataFrame, words: int, percent: int, with_sets: bool) -> DataFrame:
    """Each row's key, set size, set id and bands, or the registers (four to a
    number) and the whole set."""
    schema = "row_key bigint, doc_id bigint, n_shingles bigint, set_id bigint, " \
        + ("registers array<bigint>, shingles array<bigint>" if with_sets else "bands array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = without_nulls(batch.column("text"))
            for start, end in text_chunks(texts):
                sets = shingle_sets(find_words(texts.slice(start, end - start)), words)
                sizes = np.array([len(s) for s in sets], np.int64)
                ids = np.array([int(mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                lists = [registers(sets).view(np.int64), [s.view(np.int64) for s in sets]] if with_sets else [bands(sets, percent / 100)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").slice(start, end - start), batch.column("doc_id").slice(start, end - start),
                     pa.array(sizes), pa.array(ids, mask=sizes == 0), *[list_array(list(x), pa.int64()) for x in lists]],
                    [c.split()[0] for c in schema.split(", ")])

    return docs.mapInArrow(run, schema)


def _enough(a: str, b: str, percent: int) -> Column:
    """Whether two sets can share enough, if a mark is the first they have in common."""
    most = F.least(f"{a}.rest", f"{b}.rest")
    return F.when(F.col(f"{a}.exact"), (100 + percent) * most >= percent * (F.col(f"{a}.used") + F.col(f"{b}.used"))) \
        .otherwise(most >= F.greatest(f"{a}.equal", f"{b}.equal"))


def _across(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with different roots that share one of their rarest marks."""
    size, similarity = F.size("shingles"), percent / 100
    registers = F.flatten(F.transform("registers", lambda four, i: F.transform(F.array(*map(F.lit, range(_PACKED))), lambda j: F.struct(
        (i * _PACKED + j).alias("place"), F.call_function("shiftright", four, 16 * j).bitwiseAND(0xFFFF).alias("value")))))
    registers = F.filter(registers, lambda r: r["value"] > 0)
    shingles = F.transform("shingles", lambda x: F.struct(F.lit(-1).alias("place"), x.alias("value")))
    # Similar sets share so many shingles at least, and so many registers but for
    # one pair in a million (five standard errors).
    used = F.size("marks")
    equal = F.when(F.col("exact"), F.floor((percent * used + 99) / 100)) \
        .otherwise(F.ceil(similarity * used - 5 * F.sqrt(similarity * (1 - similarity) * used)))
    known = apart.join(sets, "set_id")
    marks = known.where(size <= SMALL_SET * 100 / percent).select("set_id", "root", F.lit(True).alias("exact"), shingles.alias("marks")) \
        .union(known.where(size > SMALL_SET).select("set_id", "root", F.lit(False), registers)) \
        .select("set_id", "root", F.greatest(equal, F.lit(1)).cast("int").alias("equal"), used.alias("used"), F.inline("marks"))
    common = marks.groupBy("place", "value").agg(F.count("*").alias("count"), (F.min("root") < F.max("root")).alias("mixed")).where("count > 1")
    shared = marks.join(common, ["place", "value"]).groupBy("set_id", "root", "equal", "used") \
        .agg(F.array_sort(F.collect_list(F.struct("count", "place", "value", "mixed"))).alias("marks"))
    # Marks that no other set has can't be shared, so they bound what any pair has in common.
    left = F.size("marks") - F.col("equal") + 1
    rarest = F.filter(F.transform(F.slice("marks", F.lit(1), left), lambda m, i: F.struct(
        F.xxhash64(m["place"], m["value"]).alias("mark"), (F.size("marks") - i).alias("rest"), m["mixed"].alias("mixed"))), lambda m: m["mixed"])
    rare = shared.where(left > 0).select("set_id", "root", "equal", "used", (F.col("marks")[0]["place"] == -1).alias("exact"), rarest.alias("rarest"))
    # Each mark brings those before it, in 32 bits: a pair with several rare marks in
    # common comes up for the first of them only.  Two different marks agree in these
    # bits so seldom that it costs less than one pair in a million.
    short = F.transform("rarest.mark", lambda m: F.hash(m))
    rare = rare.select("set_id", "root", "equal", "used", "exact", short.alias("short"), F.posexplode("rarest").alias("at", "rarest")) \
        .select("set_id", "root", "equal", "used", "exact", F.slice("short", F.lit(1), F.col("at")).alias("before"), "rarest.mark", "rarest.rest")
    rare = saved(rare, "rare-marks")
    # Two components meet at a mark only if their likeliest sets could be similar
    # enough, and a set goes to another component only if it could match one there.
    groups = rare.groupBy("mark", "exact", "root").agg(F.max("rest").alias("rest"), F.min("used").alias("used"), F.min("equal").alias("equal"))
    x, y = groups.alias("x"), groups.alias("y")
    meeting = x.join(y, (F.col("x.mark") == F.col("y.mark")) & (F.col("x.exact") == F.col("y.exact")) & (F.col("x.root") < F.col("y.root"))
                     & _enough("x", "y", percent)).select("x.mark", "x.exact", "x.root", F.col("y.root").alias("other"), "y.rest", "y.used", "y.equal")
    m, r = meeting.alias("m"), rare.alias("r")
    a = r.join(m, (F.col("r.mark") == F.col("m.mark")) & (F.col("r.root") == F.col("m.root")) & (F.col("r.exact") == F.col("m.exact")) & _enough("r", "m", percent)) \
        .select("r.*", "m.other").alias("a")
    same = (F.col("a.mark") == F.col("b.mark")) & (F.col("a.other") == F.col("b.root")) & (F.col("a.exact") == F.col("b.exact"))
    pairs = a.join(rare.alias("b"), same & _enough("a", "b", percent) & ~F.arrays_overlap("a.before", "b.before"))
    return saved(pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")), "candidates")


def _likely(pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose registers don't rule out the similarity (by five standard errors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.array(batch.column(c).flatten()).view(np.uint16).reshape(batch.num_rows, -1) for c in ("registers_a", "registers_b"))
                guess, used = estimated_similarity(a, b)
                slack = 5 * np.sqrt(similarity * (1 - similarity) / np.maximum(used, 1))
                yield batch.select(["a", "b"]).filter(pa.array(guess >= similarity - slack))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of set ids whose whole sets are similar enough."""
    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col(column).alias(f"{column}_{name}"))

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    pairs = _likely(pairs.join(side("a", "registers"), "a").join(side("b", "registers"), "b"), percent / 100)
    both = pairs.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``row_key`` (its id and text, hashed), ``doc_id``,
    ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` per cent of their union.  ``component_id`` is the smallest
    id that links lead to, ``kept`` whether it is the document's own.  A text of
    fewer words is one shingle; one that is null or has no words is linked with
    nothing.  A row without an id takes part in links but names no component,
    and is kept only if nothing in its component has an id."""
    rows = docs.select(row_key(identifier, text).alias("row_key"), F.col(identifier).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiles = saved(_profiles(rows, words, percent, False), "profiles")
    members = profiles.where("n_shingles > 0").select("set_id", F.explode("bands").alias("band"))

    ends = members.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    shared = saved(members.join(ends, "band").distinct(), "shared-bands")
    chosen = profiles.join(shared.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    sets = saved(_profiles(rows.join(chosen.select("row_key"), "row_key", "left_semi"), words, percent, True)
                 .dropDuplicates(["set_id"]).select("set_id", "registers", "shingles"), "shingle-sets")

    met = shared.select(F.col("set_id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b").groupBy("a", "b").count()
    most = met.groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("count", "b")), False), 1, 2).alias("most"))
    first = saved(_linked(most.select("a", F.explode("most.b").alias("b")), sets, percent), "near-links")
    roots = connected_components(first)
    placed = shared.select("band", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = saved(placed.join(mixed.select("band"), "band", "left_semi").select("set_id", "root").distinct(), "apart")
    second = _linked(_across(apart, sets, percent), sets, percent)

    roots = saved(connected_components(first.union(second)), "near-roots")
    placed = profiles.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return placed.join(least, "root", "left").select(
        "row_key", "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
