"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

Merging takes the lowest rank first, leftmost first.  Waiting pairs lie in one
bucket for each rank, and a two-level bitmap names the ranks that have any, so
the next one is found by the lowest set bit.  A pair that another merge has
changed stays in its bucket and is skipped there.  Each merge so costs about the
same in a word of ten bytes and in one of a million.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplytics.llm.pieces import PieceCache
from shoplytics.llm.rows import kept_by_worker, list_array
from shoplytics.llm.words import text_chunks, without_nulls

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids: a base64 token and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


class RankQueue:
    """Positions by rank, each rank's as a heap.  The lowest bits set in ``groups``
    and in that group's ``ranks`` name the lowest rank that has any."""

    def __init__(self) -> None:
        self.groups, self.ranks, self.positions = 0, {}, {}

    def open(self, rank: int, positions: list[int]) -> None:
        """Add a rank that has no positions yet, with some in ascending order."""
        self.positions[rank] = positions
        group = rank >> 8
        self.ranks[group] = self.ranks.get(group, 0) | 1 << (rank & 255)
        self.groups |= 1 << group

    def lowest(self) -> int:
        group = (self.groups & -self.groups).bit_length() - 1
        ranks = self.ranks[group]
        return group << 8 | (ranks & -ranks).bit_length() - 1

    def close(self, rank: int) -> None:
        """Take out a rank whose positions are used up."""
        del self.positions[rank]
        group = rank >> 8
        self.ranks[group] ^= 1 << (rank & 255)
        if not self.ranks[group]:
            self.groups ^= 1 << group


class Merger:
    """Token ids of words by merge ranks.  Many words share one queue, so that
    finding the next rank is paid for once in all of them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.pairs = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])

    def ids(self, words: Sequence[bytes]) -> list[list[int]]:
        found = [[self.ranks[w]] if w in self.ranks else None for w in words]
        rest = [w for w, ids in zip(words, found, strict=True) if ids is None]
        merged = iter(self._merged(rest))
        return [next(merged) if ids is None else ids for ids in found]

    def _merged(self, words: list[bytes]) -> list[list[int]]:
        """A word starts where no pair leads from the byte before it."""
        text = b"".join(words)
        size, ends = len(text), np.cumsum([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(text, np.uint8).astype(np.int64)
        first = np.append(self.pairs[data[:-1] << 8 | data[1:]], -1)[:size]
        first[ends[ends > 0] - 1] = -1
        queue = RankQueue()
        order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0):]
        for group in np.split(order, np.flatnonzero(np.diff(first[order])) + 1) if len(order) else []:
            queue.open(int(first[group[0]]), group.tolist())
        # ``stop`` is the end of the word that a position lies in, ``start`` its start.
        stop = np.repeat(ends, np.diff(ends, prepend=0)).tolist()
        start = np.repeat(ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0)).tolist()
        pair, after, before = first.tolist(), list(range(1, size + 1)), list(range(-1, size))
        rank_of, waiting = self.ranks.get, queue.positions
        while queue.groups:
            rank = queue.lowest()
            positions, lowest = waiting[rank], rank
            while positions and lowest == rank:
                left = heappop(positions)
                if pair[left] != rank:
                    continue
                right = after[left]
                end = after[left] = after[right]
                before[end] = left
                pair[right] = new = -1
                if end < stop[left]:
                    new = rank_of(text[left:after[end]], -1)
                    if new >= 0:
                        if new in waiting:
                            heappush(waiting[new], left)
                        else:
                            queue.open(new, [left])
                        if new < lowest:
                            lowest = new
                pair[left] = new
                if left > start[left]:
                    left = before[left]
                    pair[left] = new = rank_of(text[left:end], -1)
                    if new >= 0:
                        if new in waiting:
                            heappush(waiting[new], left)
                        else:
                            queue.open(new, [left])
                        if new < lowest:
                            lowest = new
            if not positions:
                queue.close(rank)
        found, at = [], 0
        for end in ends.tolist():
            ids = []
            while at < end:
                ids.append(self.ranks[text[at:after[at]]])
                at = after[at]
            found.append(ids)
        return found


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN,
           text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``, which
    replaces any column of that name.  A null or empty text has no ids."""
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def new_cache() -> PieceCache:
        import regex

        merger, words = Merger(read_ranks(rank_file)), regex.compile(pattern).findall
        known: dict[str, bytes] = {}

        def piece_ids(pieces: Sequence[str]) -> list[bytes]:
            split = list(map(words, pieces))
            if len(known) > 300_000:
                known.clear()
            new = list(set().union(*split).difference(known))
            for start in range(0, len(new), 4096):
                some = new[start:start + 4096]
                ids = merger.ids([w.encode() for w in some])
                known.update(zip(some, [array("i", i).tobytes() for i in ids], strict=True))
            return [b"".join(map(known.__getitem__, found)) for found in split]

        return PieceCache(piece_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept_by_worker(f"ranks {sha256(rank_file + pattern.encode()).hexdigest()}", new_cache)
        for batch in batches:
            texts = without_nulls(batch.column(text))
            for start, end in text_chunks(texts):
                found = cache.ids(texts.slice(start, end - start).to_pylist())
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, list_array(found, pa.int32())],
                                                 [*rows.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, rank_file: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that each row's ids stand for in column ``into``.
    A null list gives no bytes; an id without a token fails."""
    kept = tokens.drop(into)
    schema = T.StructType([*kept.schema.fields, T.StructField(into, T.BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in read_ranks(rank_file).items()}
        vocabulary = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())
        for batch in batches:
            lists = batch.column(ids)
            lengths = np.array(lists.value_lengths().fill_null(0), np.int64)
            spelled = vocabulary.take(lists.flatten())
            if spelled.null_count:
                raise ValueError("an id stands for no token")
            edges = np.frombuffer(spelled.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(lengths)])]
            joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(edges), spelled.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, joined.cast(pa.binary())], [*batch.schema.names, into])

    return kept.mapInArrow(run, schema)
