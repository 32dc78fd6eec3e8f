"""Mix documents from several sources in given proportions.

Words are handed out in equal blocks by the Sainte-Lague rule: each next block
goes to the source with the highest quotient of its target and the odd number
2 * blocks + 1.  The same rule deals a source's blocks to its shards, which are
of bounded size, so a source with most of the rows is worked on by many tasks.
Within a shard, documents stand in an order drawn by a seed, and the blocks are
taken from its start; where more blocks are due than the shard holds, it is
taken whole as often as it fits.  Only column expressions and windows are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.rows import saved

WORD = r"[^\x20\x09-\x0D]+"
_SPREAD = 64


def apportion(parties: DataFrame, groups: list[str], votes: str, blocks: str, names: list[str]) -> DataFrame:
    """``parties`` with ``won``: how many of its group's ``blocks`` each party gets
    by the Sainte-Lague rule.  Equal quotients go by ``names``.

    The highest quotients are not listed one by one.  Blocks that a party is sure
    to get follow from its share; only the last few quotients of each are ranked.
    Columns of ``parties`` may not be called total, half, sure, left, next or place."""
    group = Window.partitionBy(*groups)
    total, half = F.sum(votes).over(group), F.count("*").over(group) / 2

    def rounded(of: Column) -> Column:
        return F.floor(F.when(F.col("total") > 0, F.col(votes) / F.col("total") * of).otherwise(0) + 0.5)

    known = parties.withColumn("total", total).withColumn("half", half) \
        .withColumn("sure", F.greatest(F.lit(0), rounded(F.col(blocks) - F.col("half")) - 1)) \
        .withColumn("left", F.col(blocks) - F.sum("sure").over(group))
    tries = known.withColumn("next", F.explode(F.sequence("sure", rounded(F.col(blocks) + F.col("half")) + 1)))
    quotient = F.col(votes) / (2 * F.col("next") + 1)
    ranked = tries.withColumn("place", F.row_number().over(group.orderBy(quotient.desc(), *names)))
    won = F.count(F.when((F.col("place") <= F.col("left")) & (F.col(votes) > 0), 1)) + F.first("sure")
    kept = [c for c in parties.columns if c not in (*groups, *names)]
    return ranked.groupBy(*dict.fromkeys([*groups, *names])).agg(won.alias("won"), *[F.first(c).alias(c) for c in kept])


def _targets(sources: DataFrame, weights: tuple[int, ...], most_repeats: int, percent: int) -> DataFrame:
    """``target`` words for each source: in proportion to weights, no more than
    ``most_repeats`` times what it has.  What a full source leaves is shared by
    the others.  Sources fill up in the order of room for each unit of weight."""
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    ranked = sources.withColumn("turn", turn) \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("turn") - 1) % len(weights) + 1).cast("int"))) \
        .withColumn("room", most_repeats * F.col("source_size")).withColumn("wanted", F.sum("source_size").over(everything) * percent / 100)
    filling = everything.orderBy(F.col("room") / F.col("weight"), "turn")
    before = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", (F.col("wanted") - before) / rest).withColumn("full", F.col("room") <= F.col("weight") * F.col("level"))
    share = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return level.select("source", "source_size", "turn", F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * share).cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, percent: int = 100, block_words: int = 16,
                shard_words: int = 1 << 24, seed: int = 17, identifier: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, its source's ``target`` and ``taken``, the words that the mix
    takes of it, repeats counted.

    Sources take ``weights`` in turn, by code point, a null source last; the mix
    has ``percent`` per cent of all words.  A word is a run of characters other
    than space and U+0009 to U+000D; a null text has none.  No row gives more than
    ``most_repeats`` times its size.  A source's sum is within about one block of
    its target, plus one for each shard that is taken in full.  One row is kept in
    memory for each source while targets are set.  The same rows and seed give the
    same mix; repeated rows count one by one."""
    sized = saved(docs.select(F.col(identifier).cast("long").alias("doc_id"), F.col(source).alias("source"),
                              F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    targets = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats, percent)
    blocks = F.floor(F.round(F.sum("target").over(Window.partitionBy(F.lit(0)))) / block_words)
    quotas = apportion(targets.withColumn("blocks", blocks).withColumn("all", F.lit(0)), ["all"], "target", "blocks", ["turn"])
    quotas = saved(quotas.select("source", "source_size", "target", F.col("won").alias("blocks"),
                                 F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).alias("shards")), "source-quotas")

    # A busy source's rows meet its quota in several tasks, each with a copy of it.
    spread = quotas.withColumnRenamed("source", "of").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    placed = sized.withColumn("draw", draw).withColumn("copy", F.pmod("draw", F.lit(_SPREAD)).cast("int")) \
        .join(spread, ["copy"]).where(F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("shard", F.pmod(F.shiftright("draw", 8), F.col("shards"))).drop("of", "copy", "shards")
    sizes = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
    dealt = apportion(sizes, ["source"], "shard_size", "blocks", ["shard"]) \
        .select(F.col("source").alias("of"), F.col("shard").alias("part"), "shard_size",
                F.least(F.col("won") * block_words, most_repeats * F.col("shard_size")).alias("words"))

    before = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    part = F.least(F.col("size"), F.greatest(F.lit(0), F.col("words") - rounds * F.col("shard_size") - F.col("start")))
    return placed.withColumn("start", start).join(dealt, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part"))) \
        .select("doc_id", "source", "size", "source_size", "target", (rounds * F.col("size") + part).cast("long").alias("taken"))
