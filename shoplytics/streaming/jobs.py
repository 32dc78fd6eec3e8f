"""Streaming versions of the window jobs.

Every job puts the event-time watermark on the raw messages before any
filter, so any message (even one without pairs) moves event time forward.
The watermark delay must exceed the worst lateness of the stream; messages
later than that are dropped by Spark to keep the state bounded.

* Window SQL: Spark's state holds each pair once, in the first window that has
  it.  When that window closes, the pair is kept in a file next to the state
  until its last window has closed, so every window's query gets its rows whole
  and exactly once.  What is held does not depend on the query text, so the text
  may change between batches.
* Two topics with different window lengths: windows of the longer length;
  rows of the shorter side are kept only in the last ``length`` seconds of
  each window.  No stream-stream join is needed.  Both jobs first aggregate
  per pane, then per window (two chained stateful aggregations).
* Windows close when later messages move event time on.  ``with_clock`` does
  so on a live stream that falls idle.
* Outputs go to file sinks or idempotent per-batch folders keyed by batch
  id, so a replayed batch after a failure overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.pairs import comma_tokens, token_key, token_value
from ..operators.windows import MICROS, first_line, pane_seconds, result_lines, spark_window, sql_per_span, stream_windows, whole_query
from ..session import claim_dir, make_dir, path_exists, remove_fresh_dir
from ..sources.sinks import result_line

DEFAULT_WATERMARK = "35 minutes"
DEFAULT_TRIGGER = {"processingTime": "2 seconds"}
_OPEN_PAIRS = "first bigint, last bigint, k string, v bigint"


def _pairs(messages: DataFrame, topics: "list[str] | None", watermark: str) -> DataFrame:
    """Pairs of the wanted topics, with every message passing the watermark.

    Catalyst pushes filters that do not mention the event-time column below
    ``withWatermark``.  Filtering topics or empty payloads directly would hide
    messages without pairs from the watermark, and event time would stall.
    So tokens are exploded with ``posexplode_outer`` (no inferred filter), and
    the topic test is folded into the value: the only row filter is on a
    generated column, which stays above the watermark.
    """
    m = messages.withWatermark("ts", watermark)
    t = m.select("msg_id", "topic", "ts", F.posexplode_outer(comma_tokens("value")).alias("pos", "token"))
    wanted = F.col("topic").isin(list(topics)) if topics else F.lit(True)
    v = F.when(wanted, token_value("token"))
    return (t.select("msg_id", (F.col("pos") + 1).cast("int").alias("pos"), "topic", "ts",
                     token_key("token").alias("k"), v.alias("v"))
            .where(F.col("v").isNotNull()))


def start_stream(df: DataFrame, fmt: str, path: "str | None", checkpoint: str, trigger: "dict | None" = None,
                 output_mode: str = "append", options: "dict | None" = None) -> StreamingQuery:
    """Start any streaming frame on a fixed trigger (default: every 2 seconds) with
    a checkpoint, so a restart resumes where it stopped.  File formats need
    ``path``; for ``kafka`` or ``console`` it is None and ``options`` holds the
    sink's own settings, such as ``kafka.bootstrap.servers``."""
    settings = {**({"path": path} if path else {}), **(options or {})}
    return _start(df.writeStream.outputMode(output_mode).format(fmt).options(**settings), checkpoint, trigger)


def _start(writer, checkpoint: str, trigger: "dict | None", name: "str | None" = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def held_pairs(messages: DataFrame, topics: "list[str] | None", length_s: int, slide_s: int,
               watermark: str) -> DataFrame:
    """Closed windows with the pairs that they are the first to hold: ``(window, pair,
    count)``.  A pair has ``last``, the end of the last window that holds it in
    microseconds, ``k`` and ``v``.  A row without a pair tells that its window closed."""
    rows = stream_windows(_pairs(messages, topics, watermark), "ts", length_s, slide_s, ["ts", "k", "v"])
    at, slide = F.unix_micros("ts"), slide_s * MICROS
    first, last = F.unix_micros("window.end") <= at + slide, F.floor((at + length_s * MICROS) / slide) * slide
    return rows.select("window", F.when(first, F.struct(last.alias("last"), "k", "v")).alias("pair")).groupBy("window", "pair").count()


def closed_spans(batch: DataFrame, batch_id: int, checkpoint: str, slide_s: int) -> DataFrame:
    """Every pair of the windows that closed with this batch of ``held_pairs``, once for
    each copy: ``k``, ``v`` and the ends of the ``first`` and ``last`` of these windows
    that hold it.

    The batch is written below ``checkpoint`` with those earlier pairs that later windows
    still need, so a restarted stream finds them.  The folder before the last is removed
    if this process made it."""
    spark, slide = batch.sparkSession, slide_s * MICROS
    copies = F.sequence(F.lit(1), F.when(F.col("pair").isNull(), 1).otherwise(F.col("count")))
    rows, done = batch.select(F.unix_micros("window.end").alias("first"), "pair.*", F.explode(copies).alias("_copy")).drop("_copy"), None
    folder, earlier = (f"{checkpoint}/open_pairs/{i}" for i in (batch_id, batch_id - 1))
    if path_exists(spark, earlier):
        before = spark.read.schema(_OPEN_PAIRS).parquet(earlier)
        done = before.agg(F.max("first")).first()[0]
        if done is not None:
            rows = rows.union(before.where((F.col("last") > done) | (F.col("first") == done)))
    claim_dir(spark, folder)
    rows.write.mode("overwrite").parquet(folder)
    remove_fresh_dir(spark, f"{checkpoint}/open_pairs/{batch_id - 2}")
    rows = spark.read.schema(_OPEN_PAIRS).parquet(folder)
    until = rows.agg(F.max("first")).first()[0]
    first = F.col("first") if done is None else F.greatest("first", F.lit(done + slide))
    last = F.least("last", F.lit(until).cast("long"))
    return rows.where("last is not null").select(first.alias("first"), last.alias("last"), "k", "v").where("first <= last")


def window_sql_stream(messages: DataFrame, sql: str, out: str, checkpoint: str,
                      topics: "list[str] | None" = ("pairs_a",), length_s: int = 60, slide_s: int = 2,
                      watermark: str = DEFAULT_WATERMARK, trigger: "dict | None" = None,
                      lines_out: "str | None" = None, whole: bool = False,
                      send: "Callable[[DataFrame], None] | None" = None) -> StreamingQuery:
    """Run the first line of ``sql``, or the ``whole`` text, on each window as it
    closes; see ``sql_per_window``.  Results go to
    ``out/batch_id=N`` (Parquet) and, when ``lines_out`` is given, as
    comma-joined text lines to ``lines_out/batch_id=N``.

    ``send`` gets each batch's new results, for a topic or the console.  A batch that
    Spark repeats after a failure is not sent again, unless it failed before
    ``send`` had returned."""
    held = held_pairs(messages, list(topics) if topics else None, length_s, slide_s, watermark)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spans = closed_spans(batch, batch_id, checkpoint, slide_s)
        result = sql_per_span(spans, whole_query(sql) if whole else first_line(sql), length_s, slide_s)
        result.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if send and not path_exists(batch.sparkSession, f"{out}/_sent/{batch_id}"):
            send(batch.sparkSession.read.parquet(f"{out}/batch_id={batch_id}"))
            make_dir(batch.sparkSession, f"{out}/_sent/{batch_id}")
        if lines_out:
            written = batch.sparkSession.read.parquet(f"{out}/batch_id={batch_id}")
            (result_lines(written).select(F.col("line").alias("value"))
             .write.mode("overwrite").text(f"{lines_out}/batch_id={batch_id}"))

    return _start(held.writeStream.outputMode("append").foreachBatch(emit), checkpoint, trigger)


def live_window_sql_stream(messages: DataFrame, versions: Callable[[], DataFrame], out: str, checkpoint: str,
                           topics: "list[str] | None" = ("pairs_a",), length_s: int = 60, slide_s: int = 2,
                           watermark: str = DEFAULT_WATERMARK, trigger: "dict | None" = None) -> StreamingQuery:
    """Windowed SQL whose text can change while the stream runs.

    ``versions()`` is called for every micro-batch and returns
    ``(version_id, valid_from, sql_text)``; window end ``e`` uses the version
    with the greatest ``valid_from`` not after ``e``.  Only the texts are
    brought to the driver (one plan per text); the windows stay distributed.
    Output rows: ``window_end, version_id, line``.
    """
    held = held_pairs(messages, list(topics) if topics else None, length_s, slide_s, watermark)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, slide = closed_spans(batch, batch_id, checkpoint, slide_s), slide_s * MICROS
        span = rows.agg(F.min("first").alias("lo"), F.max("last").alias("hi")).first()
        texts = sorted(versions().select("version_id", F.unix_micros("valid_from").alias("valid_from"),
                                         "sql_text").collect(), key=lambda r: r.valid_from)
        parts = []
        for i, v in enumerate(texts):
            line = first_line(v.sql_text)
            until = texts[i + 1].valid_from if i + 1 < len(texts) else None
            if not line or span.lo is None or span.hi < v.valid_from or (until is not None and span.lo >= until):
                continue
            # The first window end from ``valid_from`` on, and the last before ``until``.
            first = F.greatest("first", F.lit(-(-v.valid_from // slide) * slide))
            last = F.col("last") if until is None else F.least("last", F.lit((until - 1) // slide * slide))
            own = rows.select(first.alias("first"), last.alias("last"), "k", "v").where("first <= last")
            result = sql_per_span(own, line, length_s, slide_s)
            fields = [c for c in result.columns if c != "window_end"]
            parts.append(result.select("window_end", F.lit(v.version_id).cast("long").alias("version_id"),
                                       result_line(result, fields).alias("line")))
        merged = parts[0] if parts else spark.createDataFrame(
            [], "window_end timestamp, version_id long, line string")
        for p in parts[1:]:
            merged = merged.unionByName(p)
        merged.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start(held.writeStream.outputMode("append").foreachBatch(emit), checkpoint, trigger)


def join_sum_stream(messages: DataFrame, out: str, checkpoint: str, left_topic: str = "pairs_a",
                    right_topic: str = "pairs_b", left_len: int = 60, right_len: int = 4, slide_s: int = 2,
                    watermark: str = DEFAULT_WATERMARK, trigger: "dict | None" = None) -> StreamingQuery:
    """Per closed window and key present on both sides: the sum of both sides'
    values, each counted once.  Written once per window to a Parquet file sink.

    Two chained stateful aggregations keep the state small: pairs are first
    summed per pane (the gcd of the lengths and the slide) and topic, and only
    the pane sums enter the sliding windows (through ``window_time``), so a
    busy key costs one state row per pane, not one per message and window.
    """
    pairs = _pairs(messages, [left_topic, right_topic], watermark)
    pane = pane_seconds(left_len, right_len, slide_s)
    panes = pairs.groupBy(F.window("ts", f"{pane} seconds").alias("pane"), "topic", "k").agg(
        F.sum("v").alias("total"), F.count(F.lit(1)).alias("n"))
    longest = max(left_len, right_len, slide_s)
    w = panes.select(spark_window(F.window_time("pane"), longest, slide_s).alias("window"),
                     F.col("pane.start").alias("pane_start"), "topic", "k", "total", "n")
    side_len = F.when(F.col("topic") == left_topic, F.lit(left_len)).otherwise(F.lit(right_len))
    w = w.where(F.unix_micros("pane_start") >= F.unix_micros(F.col("window.end")) - side_len * F.lit(1_000_000))
    agg = w.groupBy("window", "k").agg(
        F.sum("total").alias("total"),
        F.sum(F.when(F.col("topic") == left_topic, F.col("n")).otherwise(0)).alias("nl"),
        F.sum(F.when(F.col("topic") == right_topic, F.col("n")).otherwise(0)).alias("nr"))
    result = agg.where((F.col("nl") > 0) & (F.col("nr") > 0)).select(
        F.col("window.end").alias("window_end"), "k", F.col("total").cast("long").alias("total"))
    return _start(result.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, trigger)


def cogroup_stream(messages: DataFrame, out: str, checkpoint: str, left_topic: str = "pairs_a",
                   right_topic: str = "pairs_b", left_len: int = 60, right_len: int = 4, slide_s: int = 2,
                   watermark: str = DEFAULT_WATERMARK, trigger: "dict | None" = None) -> StreamingQuery:
    """Per closed window and key: both sides' value lists, ascending.

    Values wait for late messages in lists per pane (the gcd of the lengths and the
    slide), each value once; only closed panes enter the sliding windows."""
    pairs = _pairs(messages, [left_topic, right_topic], watermark)
    pane = pane_seconds(left_len, right_len, slide_s)
    panes = pairs.groupBy(F.window("ts", f"{pane} seconds").alias("pane"), "topic", "k").agg(F.collect_list("v").alias("vs"))
    longest = max(left_len, right_len, slide_s)
    w = panes.select(spark_window(F.window_time("pane"), longest, slide_s).alias("window"),
                     F.col("pane.start").alias("pane_start"), (F.col("topic") == left_topic).alias("is_left"), "k", "vs")
    side_len = F.when(F.col("is_left"), F.lit(left_len)).otherwise(F.lit(right_len))
    w = w.where(F.unix_micros("pane_start") >= F.unix_micros(F.col("window.end")) - side_len * F.lit(1_000_000))
    agg = w.groupBy("window", "k").agg(
        F.collect_list(F.when(F.col("is_left"), F.col("vs"))).alias("lv"),
        F.collect_list(F.when(~F.col("is_left"), F.col("vs"))).alias("rv"))
    result = agg.select(F.col("window.end").alias("window_end"), "k", F.sort_array(F.flatten("lv")).alias("left_values"),
                        F.sort_array(F.flatten("rv")).alias("right_values"))
    return _start(result.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, trigger)


def key_sums_stream(messages: DataFrame, out: str, checkpoint: str, length_s: int = 60, slide_s: int = 2,
                    watermark: str = DEFAULT_WATERMARK, trigger: "dict | None" = None,
                    output_mode: str = "update") -> StreamingQuery:
    """Incremental per (window, topic, k) pair count and value total.

    ``update`` mode emits revisions as windows fill (the latest per key wins;
    see ``latest_updates``); ``append`` mode emits each window once, after the
    watermark closes it, and drops messages later than the watermark delay.
    """
    pairs = _pairs(messages, None, watermark)
    if output_mode == "append":
        # Closed windows only: chain a per-pane aggregation before the window
        # aggregation, so state grows with panes and keys, not messages.
        pane = pane_seconds(length_s, slide_s)
        panes = pairs.groupBy(F.window("ts", f"{pane} seconds").alias("pane"), "topic", "k").agg(
            F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"))
        agg = stream_windows(panes, F.window_time("pane"), length_s, slide_s, ["topic", "k", "n", "v"]).groupBy("window", "topic", "k").agg(
            F.sum("n").alias("pairs"), F.sum("v").alias("total"))
    else:
        agg = stream_windows(pairs, "ts", length_s, slide_s, ["topic", "k", "v"]).groupBy("window", "topic", "k").agg(
            F.count(F.lit(1)).alias("pairs"), F.sum("v").alias("total"))
    result = agg.select(F.col("window.end").alias("window_end"), "topic", "k", F.col("pairs").cast("long").alias("pairs"),
                        F.col("total").cast("long").alias("total"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}")

    return _start(result.writeStream.outputMode(output_mode).foreachBatch(emit), checkpoint, trigger)


def minute_totals(messages: DataFrame, topics: "list[str] | None" = None, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """One message per topic, minute and key, once the minute is closed: ``topic``
    (with ``_minute`` added), ``ts`` (the minute's end) and ``value``, which is
    ``key,sum`` and a tab, as consumers of the pair topics read it.  Publish it
    with ``start_stream``."""
    totals = _pairs(messages, topics, watermark).groupBy(F.window("ts", "60 seconds").alias("minute"), "topic", "k").agg(F.sum("v").alias("total"))
    return totals.select(F.concat("topic", F.lit("_minute")).alias("topic"), F.col("minute.end").alias("ts"),
                         F.concat("k", F.lit(","), F.col("total").cast("string"), F.lit("\t")).alias("value"))


def latest_updates(updates: DataFrame, keys: "list[str]", values: "list[str]") -> DataFrame:
    """The last emitted value per key from per-batch update outputs."""
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def archive_stream(messages: DataFrame, out: str, checkpoint: str, trigger: "dict | None" = None) -> StreamingQuery:
    """Raw payloads as text lines (NULL payloads skipped); the text file sink
    and its checkpoint make restarts neither lose nor repeat lines."""
    lines = messages.where(F.col("value").isNotNull()).select("value")
    return _start(lines.writeStream.format("text").option("path", out), checkpoint, trigger)


def query_file_versions(spark, path: str) -> Callable[[], DataFrame]:
    """A ``versions`` source for ``live_window_sql_stream`` backed by one SQL
    file: it is read again for every micro-batch (through Spark, so the file
    may live on shared storage), and its text applies to every window.  A
    missing file fails the batch; an empty file means the default query."""
    def versions() -> DataFrame:
        text = spark.read.option("wholetext", True).text(path).first()
        sql = text.value if text is not None and text.value.strip() else "select * from kv"
        return spark.createDataFrame([(0, 0, sql)], "version_id long, valid_from long, sql_text string").select(
            "version_id", F.timestamp_seconds("valid_from").alias("valid_from"), "sql_text")
    return versions
