"""Hard negatives, ranked search and source mixes against plain versions, on made-up rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import hard_negatives as mining
from shoplytics.llm import lexical_search, source_mix
from shoplytics.llm.lexical_search import search_documents
from shoplytics.llm.source_mix import apportion, mix_sources


def plain_negatives(rows, anchors, positives, negatives, scale=256):
    """All scores of each anchor, sorted whole."""
    found = []
    rows = [(i, np.floor(scale * np.array(v)).astype(int), label) for i, v, label in rows]
    for anchor, vector, label in rows:
        if not anchors(anchor):
            continue
        scored = sorted((-int(vector @ v), i, other) for i, v, other in rows if i != anchor and len(v) == len(vector))
        for most, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, other in scored if other != label and 30 * -most <= 100 * -s <= 90 * -most][:negatives]
            found += [(anchor, positive, rank, i, -most, -s) for rank, (s, i) in enumerate(fits, 1)]
    return Counter(found)


@pytest.mark.parametrize("block", [1 << 17, 40])
def test_hard_negatives_equal_a_whole_sort(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "ROWS_IN_BLOCK", block)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(600, 6)).round(2)
    vectors[100:160] = vectors[0]
    vectors[200:240] = 0
    rows = [(i, v.tolist(), int(i) % 3) for i, v in enumerate(vectors)] + [(900, [1.0, 2.0], 0), (901, [1.0, 1.0], 0), (902, [0.5, 1.0], 1)]
    odd = [(None, [1.0] * 6, 1), (700, None, 1), (701, [1.0, None] * 3, 1), (702, [float("nan")] * 6, 1), (703, [1.0] * 6, None), (704, [], 1)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], "vec_id bigint, embedding array<double>, label int, id string, block int")
    found = mining.hard_negatives(table, F.col("id") % 20 == 0, 3, 4)
    assert Counter(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 20 == 0, 3, 4)
    assert mining.hard_negatives(table.limit(0), F.col("id") == 0).count() == 0


def test_hard_negatives_of_repeated_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 2), (2, [0.5, 0.0], 2)]
    found = mining.hard_negatives(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), F.col("id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]


def plain_search(docs, items, count):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    found = []
    for item, wanted in asked.items():
        scored = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:count], 1)]
    return Counter(found)


@pytest.mark.parametrize("postings", [1 << 21, 500])
def test_search_equals_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "_POSTINGS_AT_ONCE", postings)
    monkeypatch.setattr(lexical_search, "ITEM_TERMS_AT_ONCE", postings)
    random = np.random.default_rng(8)
    names = [f"w{i}" for i in range(150)] + ["Über", "naïve", "日本", "X9"]
    chances = 1 / np.arange(1, len(names) + 1)
    chances /= chances.sum()

    def text(size):
        return "".join(str(w) + "  ,-.\n_"[int(random.integers(7))] for w in random.choice(names, size, p=chances))

    docs = [(i, text(int(random.integers(1, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, text(30000)), (2001, ""), (2002, None), (2003, " ;\n"), (None, docs[5][1])]
    items = [(i, text(int(random.integers(1, 40)))) for i in range(40)] + [(50, docs[5][1]), (51, ""), (52, None), (None, "w1"), (53, "unknown"), (1, "w77")]
    found = search_documents(spark.createDataFrame([(*d, "clash", 0) for d in docs], "doc_id bigint, text string, terms string, size int").repartition(3),
                             spark.createDataFrame(items, "item_id bigint, text string"))
    assert Counter(map(tuple, found.collect())) == plain_search(docs, [i for i in items if i[0] is not None], 10)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert search_documents(docs.limit(0), items).count() == search_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search_documents(docs, items).collect()] == [(1, 1, 1)]


def dealt(votes, blocks):
    """Blocks handed out one at a time."""
    won = [0] * len(votes)
    for _ in range(blocks):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


def test_apportion_equals_dealing_one_by_one(spark):
    random = np.random.default_rng(4)
    groups = [([int(v) for v in random.integers(1, 1000, int(random.integers(1, 12))) ** 2], int(random.integers(0, 400))) for _ in range(40)]
    groups += [([5, 5, 5, 5], 6), ([0, 0], 0), ([0, 7, 0], 9), ([1, 1000000], 3)]
    rows = [(g, i, v, blocks) for g, (votes, blocks) in enumerate(groups) for i, v in enumerate(votes)]
    found = apportion(spark.createDataFrame(rows, "g int, i int, votes bigint, blocks bigint"), ["g"], "votes", "blocks", ["i"])
    won = {(r.g, r.i): r.won for r in found.collect()}
    for g, (votes, blocks) in enumerate(groups):
        assert [won[g, i] for i in range(len(votes))] == dealt(votes, blocks), (votes, blocks)


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, fix what is full, and share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = {}
    while True:
        left = {s: w for s, w in weight.items() if s not in full}
        level = (sum(sizes.values()) - sum(full.values())) / max(sum(left.values()), 1)
        over = {s: most * sizes[s] for s, w in left.items() if w * level > most * sizes[s]}
        if not over:
            return full | {s: w * level for s, w in left.items()}
        full |= over


@pytest.mark.parametrize("shard_words", [1 << 24, 500])
def test_mix_keeps_to_targets(spark, shard_words):
    random = np.random.default_rng(2)
    rows = [(i, "w " * int(random.integers(0, 60)), ["a", "Z", "é", None, "b", "hot"][min(int(random.integers(0, 12)), 5)]) for i in range(900)]
    rows += [(2000, "one\x0btwo three\x1cfour", "tiny"), (2001, None, "none"), (2002, "", "none"), (3, "again and again", "a"), (3, "again and again", "a"), (None, "x y", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, size int").repartition(5)
    found = mix_sources(docs, shard_words=shard_words).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets, taken = plain_targets(sizes), Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source]) and 0 <= r.taken <= 3 * r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 16 * (1 + sizes[source] / shard_words)
    again = mix_sources(docs.repartition(3), shard_words=shard_words).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_uses_no_python_in_tasks(spark, capsys):
    docs = spark.createDataFrame([(1, "a b", "s")], "doc_id bigint, text string, source string")
    source_mix.mix_sources(docs).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
