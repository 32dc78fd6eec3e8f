"""Remove passages that another document has already, keeping the first copy.

Lines are hashed in units of about seven words.  A unit starts at a line's start
and at each word whose hash, with the next word's, is the least among its
neighbours.  So a passage has the same units wherever it is pasted, also in the
middle of a line.  Units are lower-cased (A to Z) and ignore white space.  All
units are grouped by digest; only those of the document with the smallest id
stay.  Whole lines are grouped in the same way, so that shorter ones can go where
all of the line is a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.llm.rows import free_name, list_array, row_key
from shoplytics.llm.words import Words, find_words, mix, span_hashes, text_chunks, without_nulls

_REACH = 3
SPAN = T.StructType([T.StructField("start", T.IntegerType(), False), T.StructField("end", T.IntegerType(), False)])


def units(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each unit and the units' digests, then the same for whole lines."""
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    last = np.append(words.text[1:] != words.text[:-1], True)
    weight = mix(words.hash + np.where(last, np.uint64(0), np.append(words.hash[1:], np.uint64(0)) * np.uint64(3)))
    place = np.arange(n) + _REACH * (words.text + 1)
    wide = np.full(place[-1] + _REACH + 1, np.iinfo(np.uint64).max, np.uint64)
    wide[place] = weight
    least = np.minimum.reduce([wide[place + d] for d in range(-_REACH, _REACH + 1)])
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    new_line = np.append(True, breaks[words.start[1:]] > breaks[words.end[:-1]])
    new_line |= np.append(True, last[:-1])
    start, line = np.flatnonzero((weight == least) | new_line), np.flatnonzero(new_line)
    # Mixed once more, so that a line never has the digest of a unit.
    return start, span_hashes(words.hash, start, np.append(start[1:], n)), line, mix(span_hashes(words.hash, line, np.append(line[1:], n)) + np.uint64(1))


def _later_copies(found: np.ndarray, edges: np.ndarray, elsewhere: pa.Array) -> np.ndarray:
    """Which digests their text has further up, or an earlier document has."""
    gone = np.ones(len(found), bool)
    for row, (s, e) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        _, once = np.unique(found[s:e], return_index=True)
        gone[s + once] = False
        if elsewhere[row].is_valid:
            gone[s:e] |= np.isin(found[s:e], np.array(elsewhere[row].values).view(np.uint64))
    return gone


def _spans(words: Words, start: np.ndarray, gone: np.ndarray, whole: np.ndarray, least_words: int) -> list[list[tuple[int, int]]]:
    """Byte spans within each text of the runs of ``gone`` units that have enough
    words, and of all units in ``whole`` lines that go."""
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(words.first) - 1)]
    text = words.text[start] if len(start) else start
    end = np.append(start[1:], len(words.hash))[:len(start)]

    def runs(units_gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joined = units_gone[1:] & units_gone[:-1] & (text[1:] == text[:-1])
        return (np.flatnonzero(units_gone & np.append(True, ~joined)[:len(units_gone)]),
                np.flatnonzero(units_gone & np.append(~joined, True)[:len(units_gone)]))

    cut = whole.copy()
    for a, b in zip(*runs(gone | whole), strict=True):
        if end[b] - start[a] >= least_words:
            cut[a:b + 1] = True
    for a, b in zip(*runs(cut), strict=True):
        base = words.offsets[text[a]]
        spans[text[a]].append((int(words.start[start[a]] - base), int(words.end[end[b] - 1] - base)))
    return spans


def remove_repeats(docs: DataFrame, least_words: int = 24, identifier: str = "doc_id", text: str = "text", least_line_words: int = 24) -> DataFrame:
    """``docs`` without passages of ``least_words`` or more words that are made up
    of units a document with a smaller id has, or the text itself has further up.
    A line that is a copy as a whole goes from ``least_line_words`` words on; with
    fewer, set phrases and the closing brackets of program code would go too.

    The text column holds what is left.  ``removed`` (in place of any column of
    that name) lists the passages cut out, by code points ``start`` to ``end`` of
    the original text.  A null text stays null.  Rows that share an id count as
    one document, as do all rows without an id, which rank last."""
    rank = F.coalesce(F.col(identifier).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select(row_key(identifier, text).alias("row_key"), rank.alias("rank"), F.col(text).alias("text"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = without_nulls(batch.column("text"))
            for a, b in text_chunks(texts):
                words = find_words(texts.slice(a, b - a))
                start, found, line, lines = units(words)
                long = np.diff(line, append=len(words.hash)) >= least_line_words
                line, lines = line[long], lines[long]
                edges, line_edges = np.searchsorted(start, words.first), np.searchsorted(line, words.first)
                each = [np.unique(np.concatenate([found[s:e], lines[t:f]])).view(np.int64)
                        for s, e, t, f in zip(edges[:-1], edges[1:], line_edges[:-1], line_edges[1:], strict=True)]
                of = pa.array(np.repeat(np.arange(a, b), [len(e) for e in each]))
                yield pa.RecordBatch.from_arrays([batch.column("row_key").take(of), batch.column("rank").take(of),
                                                  list_array(each, pa.int64()).flatten()], ["row_key", "rank", "unit"])

    found = rows.mapInArrow(digests, "row_key bigint, rank bigint, unit bigint")
    first = found.groupBy("unit").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last").drop("last")
    repeats = found.join(first, "unit").where("rank > first").groupBy("row_key").agg(F.collect_set("unit").alias("units"))

    kept = docs.drop("removed")
    key, copies = free_name(kept, "row_key"), free_name(kept, "units")
    schema = T.StructType([*kept.schema.fields, T.StructField("removed", T.ArrayType(SPAN, False), False)])
    names = kept.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = without_nulls(batch.column(text))
            for a, b in text_chunks(texts):
                part = batch.slice(a, b - a)
                words = find_words(texts.slice(a, b - a))
                start, found, line, lines = units(words)
                elsewhere = part.column(copies)
                gone = _later_copies(found, np.searchsorted(start, words.first), elsewhere)
                size = np.diff(line, append=len(words.hash))
                copied = _later_copies(lines, np.searchsorted(line, words.first), elsewhere) & (size >= least_line_words)
                whole = np.repeat(copied, np.diff(np.searchsorted(start, line), append=len(start)))
                left, removed = [], []
                for value, spans in zip(part.column(text).to_pylist(), _spans(words, start, gone, whole, least_words), strict=True):
                    if spans:
                        raw, at, points, pieces = value.encode(), 0, 0, []
                        removed.append([])
                        for s, e in spans:
                            before, inside = raw[at:s].decode(), raw[s:e].decode()
                            pieces.append(before)
                            points += len(before)
                            removed[-1].append({"start": points, "end": points + len(inside)})
                            points, at = points + len(inside), e
                        value = "".join([*pieces, raw[at:].decode()])
                    else:
                        removed.append([])
                    left.append(value)
                columns = {**dict(zip(part.schema.names, part.columns, strict=True)), text: pa.array(left, pa.string())}
                spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*[columns[n] for n in names], pa.array(removed, spans_type)], [*names, "removed"])

    repeats = repeats.select(F.col("row_key").alias(key), F.col("units").alias(copies))
    return kept.withColumn(key, row_key(identifier, text)).join(repeats, key, "left").drop(key).mapInArrow(cut, schema)
