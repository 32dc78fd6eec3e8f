"""Vector searches and the address filter against plain versions, on made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from shoplytics.llm.url_filter import judge_urls, split_name
from shoplytics.llm.vector_search import largest_products, nearest_by_angle

# Rows that can't take part: null, a null component, one that isn't finite.
ODD = [(9001, None), (9002, [1.0, None, 0.0] * 4), (9003, [float("nan")] * 12), (9100, [float("inf")] * 12)]


def test_nearest_by_angle_finds_most_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 12))
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + ODD + [(9200, [0.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_by_angle(table, F.col("id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5] and query not in [v for _, v, _ in mine]
        scores = unit @ unit[query]
        assert all(abs(s - scores[v]) < 1e-12 for _, v, s in mine)
        want = [i for i in np.lexsort((np.arange(1500), -scores.round(12))) if i != query][:5]
        hits += len({v for _, v, _ in mine} & set(want))
    assert hits >= 0.9 * 5 * 30 and {r.query_id for r in found} == set(range(0, 1500, 50))
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == [700, 701, 702, 703, 704]


def test_largest_products_are_exact(spark):
    random = np.random.default_rng(6)
    vectors = random.integers(-900, 900, (1200, 20)) * random.integers(1, 9, (1200, 1))
    vectors[300:330] = vectors[5]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>")
    found = largest_products(table, F.col("id") % 100 == 0, 10, seeds=64).collect()
    for query in range(0, 1200, 100):
        scores = vectors @ vectors[query]
        want = [(int(i), int(scores[i])) for i in np.lexsort((np.arange(1200), -scores)) if i != query][:10]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == want
    assert largest_products(table.limit(0), F.col("id") % 100 == 0).count() == 0
    assert largest_products(table.where("vec_id < 4"), F.col("id") == 0).count() == 3


def test_addresses_by_rule_and_by_words(spark):
    urls = ["http://A.Example.ORG/es/1?x#y", "https://org/x", "http://badorg/x", "http://x.com/de/1", "http://x.com/fr", None, "no address",
            *[f"http://spam{i}.com/de/cheapmeds" for i in range(9)], *[f"http://news{i}.com/fr/dailynews" for i in range(9)],
            "http://cheap.net/meds", "http://daily.net/news"]
    pages = spark.createDataFrame([(i, u, "<p>cheap meds daily news cheap meds daily news</p>", "clash") for i, u in enumerate(urls)],
                                  "page_id bigint, url string, html string, host string")
    rules = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow", "com/de/": "block"}
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls)
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [rows[i].rule for i in range(1, 7)] == ["org/", None, "com/de/", None, None, None]
    assert (rows[5].host, rows[5].path, rows[6].host) == ("", "", "")
    assert rows[len(urls) - 2].verdict == "block" and rows[len(urls) - 1].verdict == "allow"
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_split_name():
    known = [(0, 5, 9), (5, 9, 9), (0, 1, 50), (1, 9, 1)]
    assert split_name("cheapmeds", known, 100) == ["cheap", "meds"]
    assert split_name("", [], 1) == []
