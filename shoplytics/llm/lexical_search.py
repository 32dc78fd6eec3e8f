"""Ranked search for the documents that share the weightiest terms with an item.

Every task keeps an impact list for each term of the items: its documents by
falling score.  The lists of an item's terms are read side by side, a step at a
time.  Each document found is scored at once in all of them, which also marks
where it stands in each.  The best position of a list is the end of its unbroken
run of marked places.  What follows those positions bounds the score of every
document not yet found, so reading stops once that sum is below the last score
that still counts.  This is the best position algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.rows import list_array, saved
from shoplytics.llm.words import find_words, text_chunks, without_nulls
from shoplytics.session import fresh_dir

ITEM_TERMS_AT_ONCE = 1 << 20
_POSTINGS_AT_ONCE = 1 << 21
_STEP = 16
# Terms are runs of ASCII letters and digits and of all other characters above U+007F.
_TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def terms_apart(texts: pa.Array) -> pa.Array:
    """The same texts with a space for each character that is in no term, ready for ``find_words``."""
    texts = without_nulls(texts)
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(_TERM_BYTES[np.frombuffer(data, np.uint8)]) if data is not None and data.size else data
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], 0, texts.offset)


def _item_terms(items: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(terms_apart(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.text)), pa.array(words.hash.view(np.int64))], ["item_id", "term"])

    return items.mapInArrow(run, "item_id bigint, term bigint").distinct()


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document's number of terms, and how often it has each of the sorted
    ``terms``.  Documents without any term are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    schema = "doc_id bigint, size bigint, terms array<int>, times array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = terms_apart(batch.column("text"))
            for start, end in text_chunks(texts):
                words = find_words(texts.slice(start, end - start))
                text, term = words.text, words.hash.view(np.int64)
                size = np.bincount(text, minlength=end - start)
                place = np.minimum(np.searchsorted(known, term), len(known) - 1)
                wanted = known[place] == term
                pair, times = np.unique(text[wanted] * len(known) + place[wanted], return_counts=True)
                edges = np.searchsorted(pair, np.arange(1, end - start) * len(known))
                lists = [list_array(np.split(x, edges), pa.int32()) for x in (pair % len(known), times)]
                found = pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), pa.array(size), *lists],
                                                   ["doc_id", "size", "terms", "times"])
                yield found.filter(pa.array(size > 0))

    return docs.mapInArrow(run, schema)


class ImpactLists:
    """The postings of some documents, by term and falling impact."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int) -> None:
        """``first`` holds each document's first posting, and the end of the last."""
        self.ids, self.first, self.term, self.impact = ids, first, term, impact
        order = np.lexsort((-impact, term))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.listed = impact[order]
        self.document = np.repeat(np.arange(len(ids)), np.diff(first))[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))
        self.seen = np.zeros(len(order) + 1, bool)
        self.asked = np.zeros(terms, bool)

    def best(self, terms: np.ndarray, count: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores that include the ``count`` best documents for ``terms``,
        of those that score at least ``reach``."""
        terms = terms[self.bounds[terms + 1] > self.bounds[terms]]
        at, ends = self.bounds[terms], self.bounds[terms + 1]
        read, step = at.copy(), _STEP
        self.asked[terms] = True
        met = np.zeros(len(self.ids), bool)
        marked, found, scores = [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            until = np.minimum(read + step, ends)
            new = np.unique(np.concatenate([self.document[a:b] for a, b in zip(read, until, strict=True)] or [found]))
            new = new[~met[new]]
            met[new] = True
            # All postings of the new documents, then those of the terms asked for.
            sizes = self.first[new + 1] - self.first[new]
            owner = np.repeat(np.arange(len(new)), sizes)
            posting = np.arange(len(owner)) + np.repeat(self.first[new] - (np.cumsum(sizes) - sizes), sizes)
            asked = self.asked[self.term[posting]]
            owner, posting = owner[asked], posting[asked]
            total = np.zeros(len(new), np.int64)
            np.add.at(total, owner, self.impact[posting])
            self.seen[self.place[posting]] = True
            marked.append(self.place[posting])
            found, scores = np.append(found, new), np.append(scores, total)
            keep = scores >= max(reach, 1)
            if keep.sum() > count:
                reach = max(reach, int(np.partition(scores[keep], -count)[-count]))
                keep = scores >= reach
            elif keep.sum() == count:
                reach = max(reach, int(scores[keep].min()))
            found, scores = found[keep], scores[keep]
            read = until
            # All that was read is marked; direct looks may have marked more behind it.
            at = np.array([self._unbroken(a, b) for a, b in zip(np.maximum(at, read), ends, strict=True)], np.int64)
            rest = int(np.where(at < ends, self.listed[np.minimum(at, len(self.listed) - 1)], 0).sum()) if len(at) else 0
            if rest < max(reach, 1):
                break
            step *= 2
        self.asked[terms] = False
        for places in marked:
            self.seen[places] = False
        return self.ids[found], scores

    def _unbroken(self, start: int, end: int) -> int:
        """The first place from ``start`` on that isn't marked, or ``end``."""
        size = 64
        while start < end:
            part = self.seen[start:min(start + size, end)]
            gap = int(part.argmin())
            if not part[gap]:
                return start + gap
            start, size = start + len(part), size * 4
        return end


def _first_by_score(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _search(postings: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, terms: int,
            count: int, length_percent: int, saturation: int) -> DataFrame:
    """The best ``count`` documents of each task for each item."""
    shared = postings.sparkSession.sparkContext.broadcast((items, weights))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactLists]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= _POSTINGS_AT_ONCE:
                yield lists(held)
                held, size = [], 0
        if size:
            yield lists(held)

    def lists(batches: list[pa.RecordBatch]) -> ImpactLists:
        weights = shared.value[1]
        ids, size, length = (np.concatenate([np.asarray(x) for x in column]) for column in
                             zip(*[(b.column("doc_id"), b.column("size"), b.column("terms").value_lengths()) for b in batches], strict=True))
        term, times = (np.concatenate([np.asarray(b.column(c).flatten()) for b in batches]).astype(np.int64) for c in ("terms", "times"))
        measure = 100 - length_percent + length_percent * size * documents // terms
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + saturation * np.repeat(measure, length)))
        return ImpactLists(ids, np.append(0, np.cumsum(length)), term, impact, len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value[0]
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items)
        for part in parts(batches):
            for i, (_, terms) in enumerate(items):
                reach = int(best[i][1][-1]) if len(best[i][1]) == count else 0
                found = part.best(terms, count, reach)
                best[i] = _first_by_score(*map(np.concatenate, zip(best[i], found, strict=True)), count)
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat([i for i, _ in items], sizes).astype(np.int64)),
                                          *[pa.array(np.concatenate(x)) for x in zip(*best, strict=True)]], ["item_id", "doc_id", "score"])

    return postings.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, count: int = 10, length_percent: int = 90, saturation: int = 8,
                     identifier: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each item, the ``count`` documents with the highest scores above 0:
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores by id.

    A score is BM25 in whole numbers, with b = ``length_percent`` / 100 and
    k1 = ``saturation`` / 10, over the distinct terms of the item.  Terms are told
    apart by 64-bit hashes.  Statistics cover all documents with at least one term.
    Null texts have none.  Rows without an id count in the statistics but are not
    returned; items without one are left out.  Texts of a repeated item id count as
    one text, repeated documents each for themselves.

    The driver holds the terms of up to a million item terms at once; more items
    take further passes over the documents."""
    spark = docs.sparkSession
    wanted = saved(_item_terms(items.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("item_id"), F.col(item_text).alias("text"))), "item-terms")
    docs = docs.select(F.col(identifier).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema, path = "item_id bigint, doc_id bigint, score bigint", fresh_dir(spark, "ranked")
    spark.createDataFrame([], schema).write.parquet(path)
    blocks = -(-wanted.count() // ITEM_TERMS_AT_ONCE)
    for block in range(blocks):
        chosen = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if not chosen.num_rows:
            continue
        owner, term = (np.asarray(chosen.column(c)) for c in ("item_id", "term"))
        known, place = np.unique(term, return_inverse=True)
        order = np.argsort(owner, kind="stable")
        ids, first = np.unique(owner[order], return_index=True)
        postings = saved(_postings(docs, known), "postings")
        documents, terms = postings.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        counted = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holding = np.zeros(len(known))
        holding[np.asarray(counted.column("term"))] = np.asarray(counted.column("count"))
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        found = _search(postings.where("doc_id is not null"), list(zip(ids.tolist(), np.split(place[order], first[1:]), strict=True)),
                        weights, documents, terms, count, length_percent, saturation)
        found.write.mode("append").parquet(path)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("item_id", "rank", "doc_id", "score")
