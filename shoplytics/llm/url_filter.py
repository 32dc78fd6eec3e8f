"""Allow or block web pages by their address: listed sites first, then words.

Names in an address are often several words in one.  They are split so that the
words are the most frequent ones in the pages' own text.  Naive Bayes learns how
often each word stands in addresses that the list allows and blocks, and judges
the addresses that the list doesn't cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.rows import saved

LONGEST_WORD = 20
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), capitals, capitals.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def listed_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.  A rule
    is a host, which stands for its subdomains too, and the start of a path."""
    found = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found, verdict = F.when(fits, F.lit(rule)).otherwise(found), F.when(fits, F.lit(rules[rule])).otherwise(verdict)
    return found, verdict


def split_name(name: str, words: list[tuple[int, int, int]], total: int) -> list[str]:
    """The likeliest words that make up ``name``.  ``words`` has the start, end and
    frequency of known ones; a letter outside them costs as much as a very rare word."""
    best: list[tuple[float, int]] = [(0.0, 0)] + [(float("-inf"), 0)] * len(name)
    ending: dict[int, list[tuple[int, int]]] = {}
    for start, end, count in words:
        ending.setdefault(end, []).append((start, count))
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] - log(10 * total + 10), end - 1)]
        options += [(best[start][0] + log(count / total), start) for start, count in ending.get(end, [])]
        best[end] = max(options)
    found, end = [], len(name)
    while end:
        found.append(name[best[end][1]:end])
        end = best[end][1]
    return found[::-1]


def segment_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """``name`` and its ``words``, for distinct ``names`` of letters a to z or
    digits.  Word frequencies come from all of ``texts`` (column ``html``), with
    tags left out.  Numbers stay whole."""
    plain = F.lower(F.regexp_replace("html", "<[^>]*>", " "))
    counts = texts.select(F.explode(F.split(plain, "[^a-z]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD)) \
        .groupBy("word").count()
    counts = saved(counts, "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 1
    starts = names.where(F.col("name").rlike("^[a-z]")).select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
    parts = starts.select("name", "start", F.explode(F.sequence(F.col("start") + 1, F.least(F.length("name"), F.col("start") + LONGEST_WORD))).alias("end")) \
        .withColumn("word", F.expr("substring(name, start + 1, end - start)"))
    known = parts.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "end", "count")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("name").to_pylist(), batch.column("parts").to_pylist(), strict=True)
            words = [[n] if n.isdigit() else split_name(n, [(p["start"], p["end"], p["count"]) for p in parts or []], total) for n, parts in rows]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(known, "name", "left").mapInArrow(run, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: dict[str, str], identifier: str = "page_id") -> DataFrame:
    """For each row of ``pages``: the identifier, ``host``, ``path``, the listed
    ``rule`` (else null), ``verdict`` (``allow`` or ``block``) and ``score``, the
    log odds of ``block`` where no rule fits.

    A null address, or one without ``://``, has an empty host and path, and is
    judged by how often the list blocks at all.  With nothing to learn from, what
    no rule fits is allowed."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select(F.col(identifier), host.alias("host"), path.alias("path"))
    rule, verdict = listed_rule(rules, F.col("host"), F.col("path"))
    judged = judged.select("*", rule.alias("rule"), verdict.alias("listed"))
    addresses = saved(judged.groupBy("host", "path", "rule", "listed").count(), "addresses")
    pieces = F.array_remove(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z0-9]+|(?<=[a-z])(?=[0-9])|(?<=[0-9])(?=[a-z])"), "")
    named = addresses.select("*", F.explode(pieces).alias("name"))
    words = saved(segment_names(named.select("name").distinct(), pages.select("html")), "names").select("name", F.explode("words").alias("word"))

    blocked = F.col("listed") == "block"
    learned = named.where("listed is not null").groupBy("name").agg(
        F.sum(F.when(blocked, F.col("count")).otherwise(0)).alias("block"), F.sum(F.when(~blocked, F.col("count")).otherwise(0)).alias("allow"))
    seen = saved(learned.join(words, "name").groupBy("word").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow")), "address-words")
    block, allow, kinds = (x or 0 for x in seen.agg(F.sum("block"), F.sum("allow"), F.count("*")).first())
    pages_block, pages_allow = (x or 0 for x in addresses.agg(
        F.sum(F.when(blocked, F.col("count"))), F.sum(F.when(~blocked, F.col("count")))).first())
    odds = F.log((F.coalesce("block", F.lit(0)) + 1) / F.lit(block + kinds + 1.0)) - F.log((F.coalesce("allow", F.lit(0)) + 1) / F.lit(allow + kinds + 1.0))
    by_name = words.join(seen, "word", "left").groupBy("name").agg(F.sum(odds).alias("odds"))
    before = log((pages_block + 1) / (pages_allow + 1))
    scores = named.where("listed is null").join(by_name, "name").groupBy("host", "path").agg(F.sum("odds").alias("odds"))
    score = F.when(F.col("listed").isNull(), F.coalesce("odds", F.lit(0.0)) + before)
    return judged.join(scores, ["host", "path"], "left").select(
        identifier, "host", "path", "rule",
        F.coalesce("listed", F.when(score > 0, "block").otherwise("allow")).alias("verdict"), score.alias("score"))
