"""Sliding windows over timestamped rows.

A window is ``[end - length, end)`` where ``end`` is a whole multiple of the
slide in seconds since the epoch; windows tumble when the length equals the
slide and leave gaps when the slide is longer.  A row belongs to every window
whose end lies in ``(ts, ts + length]``.

Aggregations that can be merged (counts, sums, sketches) first aggregate per
*pane* - the greatest common divisor of length and slide - and only then fan
panes out to windows.  Every row of a pane falls in the same windows, so the
``length / slide`` fan-out applies to pane aggregates, not to raw rows.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..session import fresh_dir, remove_fresh_dir, session_copy
from ..sources.sinks import result_line

MICROS = 1_000_000
WINDOWS_PER_JOB = 16
JOBS_AT_ONCE = 8
SMALL_WINDOW = 100_000
SMALL_WINDOW_CONF = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1",
                     "spark.sql.codegen.wholeStage": "false", "spark.sql.codegen.factoryMode": "NO_CODEGEN"}
_PART_S = 60
# Up to this many window ends are held by the driver and sent to every task.
KNOWN_ENDS = 100_000


def window_ends(ts: "str | Column", length_s: int, slide_s: int) -> Column:
    """Array of the ends (TIMESTAMP) of every window containing ``ts``."""
    u = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(int(slide_s * MICROS))
    first = (F.floor(u / step) + 1) * step
    last = F.floor((u + F.lit(int(length_s * MICROS))) / step) * step
    ends = F.when(first <= last, F.sequence(first, last, step)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(ends, lambda e: F.timestamp_micros(e))


def sliding_rows(df: DataFrame, ts: str, length_s: int, slide_s: int) -> DataFrame:
    """Each row once per window containing it, with ``window_start`` and ``window_end``."""
    out = with_window_end(df, ts, length_s, slide_s)
    start = F.timestamp_micros(F.unix_micros("window_end") - F.lit(int(length_s * MICROS)))
    return out.select(start.alias("window_start"), "window_end", *df.columns)


def pane_seconds(*durations: int) -> int:
    g = 0
    for d in durations:
        g = math.gcd(g, int(d))
    return g


def pane_start(ts: str, pane_s: int) -> Column:
    step = F.lit(int(pane_s * MICROS))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def with_window_end(df: DataFrame, ts: str, length_s: int, slide_s: int, cols: "list[str] | None" = None) -> DataFrame:
    """One row per (row, window containing it) with ``window_end`` first.

    Uses Spark's own ``window()`` expansion (generated code, no arrays) when
    the slide is at most the length, and the explicit list of window ends
    when windows leave gaps, which ``window()`` does not allow."""
    keep = cols if cols is not None else df.columns
    if slide_s <= length_s:
        end = spark_window(ts, length_s, slide_s).end
        return df.select(end.alias("window_end"), *keep)
    return df.select(F.explode(window_ends(ts, length_s, slide_s)).alias("window_end"), *keep)


def _windowed_pairs(pairs: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    return with_window_end(pairs, "ts", length_s, slide_s, ["k", "v"])


def first_line(sql: "str | None") -> str:
    """The first line of a query text without a trailing semicolon ('' when the
    text or its first line is empty)."""
    text = sql or ""
    line = text.splitlines()[0].strip() if text.strip() else ""
    return line.rstrip(";").rstrip()


def whole_query(sql: "str | None") -> str:
    """A query text of any number of lines without its closing semicolon."""
    return (sql or "").strip().rstrip(";").rstrip()


def sql_per_window(windowed: DataFrame, sql: str) -> DataFrame:
    """Run a query on every window of already windowed rows ``(window_end, k, v)``,
    seen as ``kv(k, v)``; output ``window_end`` plus the query's columns.

    Where Spark can, all windows run as one plan: the query becomes a LATERAL
    subquery over the distinct window ends.  Spark cannot do so with ``ROLLUP`` or
    with subqueries over ``kv``; such queries run window by window, as
    ``run_each_window`` describes.  An empty text gives no rows, and windows
    without rows give none either.
    """
    if not sql:
        return windowed.sparkSession.createDataFrame([], "window_end timestamp")
    together = _in_one_plan(windowed, sql)
    if together is not None:
        return together
    end = F.unix_micros("window_end")
    return run_each_window(windowed.select(end.alias("first"), end.alias("last"), "k", "v"), sql)


def sql_per_span(rows: DataFrame, sql: str, length_s: int, slide_s: int) -> DataFrame:
    """``sql_per_window`` for rows that are not yet spread over their windows: ``k``,
    ``v`` and the ends of the ``first`` and ``last`` window that hold them, in
    microseconds.

    A usual number of windows is listed first.  Spark then sends that list to the rows
    instead of moving each row once for every window."""
    if not sql:
        return sql_per_window(rows, sql)
    slide = slide_s * MICROS
    spans = rows.select("first", "last").distinct().limit(KNOWN_ENDS + 1).collect()
    ends = {end for span in spans for end in range(span.first, span.last + 1, slide)} if len(spans) <= KNOWN_ENDS else ()
    windowed = rows.select(F.explode(F.sequence("first", "last", F.lit(slide))).alias("end"), "k", "v") \
        .select(F.timestamp_micros("end").alias("window_end"), "k", "v")
    known = None
    if 0 < len(ends) <= KNOWN_ENDS:
        known = rows.sparkSession.createDataFrame(pa.table({"end": pa.array(sorted(ends), pa.int64())})) \
            .select(F.timestamp_micros("end").alias("window_end"))
    together = _in_one_plan(windowed, sql, known)
    return run_each_window(rows.select("first", "last", "k", "v"), sql, length_s, slide_s) if together is None else together


def _in_one_plan(windowed: DataFrame, sql: str, ends: "DataFrame | None" = None) -> "DataFrame | None":
    """``ends`` are the windows that have rows, if the caller knows them."""
    spark = windowed.sparkSession
    view = f"kv_windows_{uuid.uuid4().hex[:12]}"
    windowed.select("window_end", "k", "v").createOrReplaceTempView(view)
    (windowed.select("window_end").distinct() if ends is None else ends).createOrReplaceTempView(f"{view}_ends")
    try:
        result = spark.sql(
            f"SELECT w.window_end, q.* FROM {view}_ends w, "
            f"LATERAL (WITH kv AS (SELECT k, v FROM {view} r WHERE r.window_end = w.window_end) (\n{sql}\n)) q")
        # References to a window that Spark failed to turn into joins stay in the
        # plan and would only fail when it runs.
        left = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.OUTER_REFERENCE()
        return None if result._jdf.queryExecution().optimizedPlan().containsPattern(left) else result
    except (AnalysisException, Py4JJavaError):
        return None
    finally:
        # The query is analyzed already; dropping the view keeps a long-running
        # stream (one call per micro-batch) from filling the session catalog.
        spark.catalog.dropTempView(view)
        spark.catalog.dropTempView(f"{view}_ends")


def run_each_window(rows: DataFrame, sql: str, length_s: int = 0, slide_s: int = 1) -> DataFrame:
    """Run a query once for each window, on a view ``kv`` of its rows alone.

    ``rows`` have ``k``, ``v`` and the ends of the ``first`` and ``last`` window that
    hold them, in microseconds and less than ``length_s`` apart, or equal.  They are
    written once, however many windows share them, in the order of their first
    window, so that each run reads little more than its own.  ``WINDOWS_PER_JOB``
    windows share a Spark job and ``JOBS_AT_ONCE`` jobs run side by side, each in a
    copy of the session with its own ``kv``; the driver holds a few numbers for each
    window.  A query that is not valid on ``kv`` raises ``ValueError``."""
    spark = rows.sparkSession
    checked = session_copy(spark)
    checked.createDataFrame([], "k string, v bigint").createOrReplaceTempView("kv")
    try:
        columns = checked.sql(sql).schema
    except AnalysisException as err:
        raise ValueError(f"not a query on kv(k, v): {sql!r}: {err}") from err

    held, out = fresh_dir(spark, "window-rows"), fresh_dir(spark, "window-results")
    length, slide = length_s * MICROS, slide_s * MICROS
    part_length = max(length, _PART_S * MICROS)
    rows.where("first <= last").select("first", "last", "k", "v", F.floor(F.col("first") / part_length).alias("part")) \
        .repartitionByRange("first", "k", "v").sortWithinPartitions("part", "first").write.partitionBy("part").parquet(held)
    stored = "first bigint, last bigint, k string, v bigint, part bigint"
    sizes, parts = Counter(), set()
    for span in spark.read.schema(stored).parquet(held).groupBy("part", "first", "last").count().collect():
        parts.add(span.part)
        for end in range(span.first, span.last + 1, slide):
            sizes[end] += span["count"]
    ends = sorted(sizes)

    def run(job: int) -> None:
        windows = ends[job * WINDOWS_PER_JOB:(job + 1) * WINDOWS_PER_JOB]
        small = max(sizes[end] for end in windows) <= SMALL_WINDOW
        # In a small window, starting many tasks and compiling code takes longer than the work.
        session, results = session_copy(spark, SMALL_WINDOW_CONF if small else None), []
        for end in windows:
            near = range((end - length) // part_length, end // part_length + 1)
            own = session.read.schema(stored).option("basePath", held).parquet(*[f"{held}/part={p}" for p in near if p in parts])
            own = own.where(F.col("first").between(end - length, end) & (F.col("last") >= end)).select("k", "v")
            (own.coalesce(1) if small else own).createOrReplaceTempView("kv")
            results.append(session.sql(sql).select(F.timestamp_micros(F.lit(end)).alias("window_end"), "*"))
        reduce(DataFrame.union, results).write.parquet(f"{out}/job={job}")

    try:
        with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
            jobs = range(-(-len(ends) // WINDOWS_PER_JOB))
            list(pool.map(run, jobs))
    finally:
        remove_fresh_dir(spark, held)
    columns = T.StructType([T.StructField("window_end", T.TimestampType()), *columns])
    return spark.read.schema(columns).parquet(*[f"{out}/job={job}" for job in jobs]) if jobs else spark.createDataFrame([], columns)


def window_sql(pairs: DataFrame, sql: str, length_s: int = 60, slide_s: int = 2, whole: bool = False) -> DataFrame:
    """Run the first line of ``sql``, or the ``whole`` text, on every non-empty
    sliding window of ``pairs (ts, k, v)``; see ``sql_per_window``."""
    text, windowed = whole_query(sql) if whole else first_line(sql), _windowed_pairs(pairs, length_s, slide_s)
    together = _in_one_plan(windowed, text) if text else sql_per_window(windowed, text)
    if together is not None:
        return together
    at, slide = F.unix_micros("ts"), slide_s * MICROS
    first, last = (F.floor(at / slide) + 1) * slide, F.floor((at + length_s * MICROS) / slide) * slide
    return run_each_window(pairs.where("ts is not null").select(first.alias("first"), last.alias("last"), "k", "v"), text, length_s, slide_s)


def spark_window(ts: "str | Column", length_s: int, slide_s: int) -> Column:
    """Spark's ``window()`` aligned so window ends are multiples of the slide.
    This form carries the event-time watermark, so streaming aggregates can
    close windows; it needs ``slide_s <= length_s``."""
    offset = (-int(length_s)) % int(slide_s)
    return F.window(ts, f"{int(length_s)} seconds", f"{int(slide_s)} seconds", f"{offset} seconds")


def stream_windows(df: DataFrame, time: "str | Column", length_s: int, slide_s: int, cols: "list[str]") -> DataFrame:
    """``cols`` of a stream once per window containing their row, after ``window``.

    Windows that leave gaps are cut from windows as long as the slide: only rows in
    the last ``length_s`` seconds of each stay."""
    at = F.col(time) if isinstance(time, str) else time
    out = df.select(spark_window(at, max(length_s, slide_s), slide_s).alias("window"), F.unix_micros(at).alias("_at"), *cols)
    if slide_s > length_s:
        out = out.where(F.col("_at") >= F.unix_micros(F.col("window.end")) - length_s * MICROS)
    return out.drop("_at")


def result_lines(result: DataFrame) -> DataFrame:
    """``window_end`` and the other columns joined by commas (NULL as ``null``)."""
    fields = [c for c in result.columns if c != "window_end"]
    return result.select("window_end", result_line(result, fields).alias("line"))


def cogroup(left: DataFrame, right: DataFrame, left_len: int, right_len: int, slide_s: int) -> DataFrame:
    """Per (window_end, k) with a pair on either side: both sides' values,
    ascending, duplicates kept, empty when a side has none.

    Values are first collected per pane and key, so the window fan-out copies
    one short list per pane instead of every value."""
    pane = pane_seconds(left_len, right_len, slide_s)

    def side(pairs: DataFrame, name: str, length_s: int) -> DataFrame:
        panes = pairs.groupBy(pane_start("ts", pane).alias("pane"), "k").agg(F.collect_list("v").alias("vs"))
        return with_window_end(panes, "pane", length_s, slide_s, ["k", "vs"]).withColumn("side", F.lit(name))

    both = side(left, "L", left_len).unionByName(side(right, "R", right_len))
    return both.groupBy("window_end", "k").agg(
        F.sort_array(F.flatten(F.collect_list(F.when(F.col("side") == "L", F.col("vs"))))).alias("left_values"),
        F.sort_array(F.flatten(F.collect_list(F.when(F.col("side") == "R", F.col("vs"))))).alias("right_values"))


def _pane_sums(pairs: DataFrame, side: str, length_s: int, slide_s: int, pane_s: int) -> DataFrame:
    panes = (pairs.groupBy(pane_start("ts", pane_s).alias("pane"), "k")
             .agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("n")))
    return with_window_end(panes, "pane", length_s, slide_s, ["k", "total", "n"]).withColumn("side", F.lit(side))


def join_sum(left: DataFrame, right: DataFrame, left_len: int, right_len: int, slide_s: int) -> DataFrame:
    """Per (window_end, k) present on both sides: sum of all left and right
    values, each counted once (aggregating a union, not a row-level join)."""
    pane = pane_seconds(left_len, right_len, slide_s)
    both = _pane_sums(left, "L", left_len, slide_s, pane).unionByName(_pane_sums(right, "R", right_len, slide_s, pane))
    agg = both.groupBy("window_end", "k").agg(
        F.sum("total").cast("long").alias("total"),
        F.sum(F.when(F.col("side") == "L", F.col("n")).otherwise(0)).alias("_nl"),
        F.sum(F.when(F.col("side") == "R", F.col("n")).otherwise(0)).alias("_nr"))
    return agg.where((F.col("_nl") > 0) & (F.col("_nr") > 0)).select("window_end", "k", "total")


def key_counts(pairs: DataFrame, length_s: int, slide_s: int, keys=("topic", "k")) -> DataFrame:
    """Per (window_end, *keys): pair count and value total, via panes."""
    pane = pane_seconds(length_s, slide_s)
    panes = (pairs.groupBy(pane_start("ts", pane).alias("pane"), *keys)
             .agg(F.count(F.lit(1)).alias("pairs"), F.sum("v").alias("total")))
    return (with_window_end(panes, "pane", length_s, slide_s, [*keys, "pairs", "total"])
            .groupBy("window_end", *keys)
            .agg(F.sum("pairs").cast("long").alias("pairs"), F.sum("total").cast("long").alias("total")))


def top_keys(pairs: DataFrame, length_s: int, slide_s: int, n: int = 3) -> DataFrame:
    """The ``n`` keys with most pairs per (window_end, topic); ties by k."""
    counts = key_counts(pairs, length_s, slide_s)
    rank = F.row_number().over(Window.partitionBy("window_end", "topic").orderBy(F.col("pairs").desc(), F.col("k")))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
            .select("window_end", "topic", "rank", "k", "pairs", "total"))


def distinct_pairs_approx(pairs: DataFrame, length_s: int, slide_s: int, lg_k: int = 14) -> DataFrame:
    """Exact pair count and HyperLogLog estimate of distinct (k, v) per
    (window_end, topic).  Sketches are built per pane and merged per window."""
    pane = pane_seconds(length_s, slide_s)
    item = F.concat(F.col("k"), F.lit("\u0000"), F.col("v").cast("string"))
    panes = (pairs.groupBy(pane_start("ts", pane).alias("pane"), "topic")
             .agg(F.count(F.lit(1)).alias("pairs"), F.hll_sketch_agg(item, lg_k).alias("sk")))
    win = (with_window_end(panes, "pane", length_s, slide_s, ["topic", "pairs", "sk"])
           .groupBy("window_end", "topic")
           .agg(F.sum("pairs").cast("long").alias("pairs"), F.hll_union_agg("sk", True).alias("sk")))
    return win.select("window_end", "topic", "pairs", F.hll_sketch_estimate("sk").cast("long").alias("distinct_est"))


def value_quantiles_approx(pairs: DataFrame, length_s: int, slide_s: int, k: int = 2000) -> DataFrame:
    """Pair count, approximate median and 90th percentile of ``v`` per
    (window_end, topic).

    KLL sketches are built per pane and merged per window, so raw values are
    not copied into every window.  Results are values present in the window;
    with ``k`` = 2000 the rank error stays near 0.15% (the sketch is exact
    while a window holds fewer values than it retains)."""
    pane = pane_seconds(length_s, slide_s)
    panes = (pairs.groupBy(pane_start("ts", pane).alias("pane"), "topic")
             .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("v", k).alias("sk")))
    win = (with_window_end(panes, "pane", length_s, slide_s, ["topic", "n", "sk"])
           .groupBy("window_end", "topic")
           .agg(F.sum("n").cast("long").alias("n"), F.kll_merge_agg_bigint("sk", k).alias("sk")))
    return win.select("window_end", "topic", "n",
                      F.kll_sketch_get_quantile_bigint("sk", F.lit(0.5)).cast("long").alias("p50"),
                      F.kll_sketch_get_quantile_bigint("sk", F.lit(0.9)).cast("long").alias("p90"))
