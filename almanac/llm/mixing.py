"""Mixing sources to target weights with a splitting tree of exact block quotas.

Every source is dealt into blocks of documents by a hash. Its target says how many words the mix takes: whole
passes over its blocks, then blocks in random order until the target is met, the last of them in part. The
blocks drawn of all sources are divided among output shards by a tree: each node splits its quotas between its
two halves by a draw from the multivariate hypergeometric distribution, so every shard gets its share of
blocks, no block is given out twice, and the shards' quotas add up exactly. Rows are shuffled within slices of their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from almanac.llm.texts import WORD, stored

#: Blocks that each source is dealt into, and output shards.
BLOCKS, SHARDS = 1024, 64
#: Times that a document may be taken.
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Words to take of each source so that all sizes are shared by weight. No target exceeds ``MOST_REPEATS``
    times its source's size; what it can't take is shared again among the others."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in sorted(open_) if weights[i] * unit > MOST_REPEATS * sizes[i]]
        for i in full or open_:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_.difference(full) if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Quotas of each of ``shards`` shards: they add up to ``quotas``, and shards differ by one block at most
    on each level of the tree."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    first = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return split_quotas(first, half, rng) + split_quotas(quotas - first, shards - half, rng)


def draw_blocks(blocks: dict[int, int], target: float, rng: np.random.Generator) -> list[tuple[int, int | None]]:
    """Blocks (of ``blocks``, words by number) in the order in which they are drawn until ``target`` words are
    taken, each with None or, for the last, the number of words still to take."""
    drawn, left = [], round(target)
    numbers = sorted(blocks)
    while left > 0:
        for i in rng.permutation(len(numbers)):
            words = blocks[numbers[i]]
            if words > left:
                return [*drawn, (numbers[i], left)] if left else drawn
            drawn.append((numbers[i], None))
            left -= words
    return drawn


def mixing_plan(docs: DataFrame, sizes: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (with ``mix_key``, ``mix_source`` and ``mix_words``) plus ``source_size``, ``target`` and
    ``takes``: for each time that the mix takes the row, its shard and how many of its words. ``sizes`` has the
    same three columns and may be a stored copy of them."""
    block = F.pmod(F.xxhash64("mix_key", F.lit(seed)), F.lit(BLOCKS)).alias("block")
    by_source: dict[str | None, dict[int, int]] = {}
    # One row per block of a source: bounded by the number of sources.
    for row in sizes.groupBy("mix_source", block).agg(F.sum("mix_words").alias("words")).collect():
        by_source.setdefault(row.mix_source, {})[row.block] = row.words
    names = sorted((s for s in by_source if s is not None)) + [None] * (None in by_source)
    totals = [sum(by_source[s].values()) for s in names]
    targets = source_targets(totals, [1 + i % 3 for i in range(len(names))])

    rng = np.random.default_rng(seed)
    drawn = [draw_blocks(by_source[s], t, rng) for s, t in zip(names, targets)]
    quotas = split_quotas(np.array([len(d) for d in drawn], np.int64), SHARDS, rng) if names else []
    draws: dict[tuple[int, int], list[tuple[int, int | None]]] = {}
    for i, own in enumerate(drawn):
        of_shard = np.repeat(np.arange(SHARDS), [q[i] for q in quotas]).tolist()
        for shard, (number, words) in zip(of_shard, own):
            draws.setdefault((i, number), []).append((shard, words))
    plan = docs.sparkSession.createDataFrame(
        [(s, number, total, target, draws.get((i, number), []))
         for i, (s, total, target) in enumerate(zip(names, totals, targets)) for number in by_source[s]],
        "plan_source string, plan_block long, source_size long, target double, "
        "draws array<struct<shard: int, words: long>>")

    # The plan has at most BLOCKS rows for each source; with very many sources Spark chooses the join itself.
    plan = F.broadcast(plan) if len(names) <= 200 else plan

    def planned(rows: DataFrame) -> DataFrame:
        return rows.withColumn("mix_block", block).join(
            plan, F.col("mix_source").eqNullSafe(F.col("plan_source")) & (F.col("mix_block") == F.col("plan_block")))

    # A block that is taken in part is put in order by lots, so that no task has to sort all of it.
    in_part = F.exists("draws", lambda d: d.words.isNotNull())
    lot = F.pmod(F.xxhash64("mix_key", F.lit(seed + 1)), F.lit(BLOCKS))
    before = W.Window.unboundedPreceding, -1
    lots = planned(sizes).where(in_part).groupBy("mix_source", "mix_block", lot.alias("lot")).agg(
        F.sum("mix_words").alias("words"))
    lots = lots.select(F.col("mix_source").alias("lot_source"), F.col("mix_block").alias("lot_block"), "lot", F.sum("words").over(
        W.Window.partitionBy("mix_source", "mix_block").orderBy("lot").rowsBetween(*before)).alias("earlier"))
    within = F.sum("mix_words").over(W.Window.partitionBy("mix_source", "mix_block", "lot").orderBy(
        F.xxhash64("mix_key", F.lit(seed + 2)), "mix_key").rowsBetween(*before))
    placed = planned(docs)
    parts = placed.where(in_part).withColumn("lot", lot).join(
        lots.withColumnRenamed("lot", "lot_number"), F.col("mix_source").eqNullSafe(F.col("lot_source"))
        & (F.col("mix_block") == F.col("lot_block")) & (F.col("lot") == F.col("lot_number")))
    parts = parts.withColumn("before", F.coalesce("earlier", F.lit(0)) + F.coalesce(within, F.lit(0)))
    placed = placed.where(~in_part).withColumn("before", F.lit(0).cast("long")).unionByName(
        parts.drop("lot", "lot_source", "lot_block", "lot_number", "earlier"))
    takes = F.transform("draws", lambda d: F.struct(
        d.shard.alias("shard"),
        F.greatest(F.lit(0), F.least("mix_words", F.coalesce(d.words - F.col("before"), "mix_words"))).alias("words"),
        d.words.isNull().alias("whole")))
    return placed.withColumn("takes", F.filter(takes, lambda t: t.whole | (t.words > 0))).drop(
        "plan_source", "plan_block", "mix_block", "draws", "before")


def _keyed(row: Column) -> list[Column]:
    return [row["doc_id"].alias("mix_key"), row["source"].alias("mix_source"),
            word_count(row["text"]).alias("mix_words")]


def mix_shares(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of every row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    to take of its source) and ``takes`` (shard and words of each time).

    Sources in order of code points, null last, weigh 1, 2, 3, repeating. A null text has no words and adds none
    to the mix. Repeated rows and null ids are mixed like others. An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.struct("doc_id", "source", "text").alias("row")).select(*_keyed(F.col("row"))), "sizes")
    return mixing_plan(sizes, sizes, seed).select(
        F.col("mix_key").alias("doc_id"), F.col("mix_words").alias("size"), "source_size", "target", "takes")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, any columns, each as often as the mix takes it, shuffled within
    their shards. Of the last document of a source only the first words may be taken; its ``n_chars``, if there
    is such a column, follows."""
    rows = docs.select(F.struct("*").alias("row")).select("row", *_keyed(F.col("row")))
    plan = mixing_plan(rows, stored(rows.drop("row"), "sizes"), seed)
    taken = plan.select("row", "mix_key", "mix_words", F.posexplode("takes").alias("copy", "take"))
    text, cut = F.col("row.text"), F.col("take.words") < F.col("mix_words")
    # A split at the ends of the first words leaves the unwanted rest as its last part.
    rest = F.element_at(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])",
                                F.col("take.words").cast("int") + 1), -1)
    shortened = F.when(cut, F.left(text, F.length(text) - F.length(rest))).otherwise(text)
    columns = []
    for name in docs.columns:
        own = F.col("row").getField(name)
        if name == "text":
            own = shortened
        elif name == "n_chars":
            own = F.when(cut, F.length(shortened).cast(docs.schema[name].dataType)).otherwise(own)
        columns.append(own.alias(name))
    # A shard may be larger than a task should be, so it is dealt into slices.
    return (taken.repartition("take.shard", F.pmod(F.xxhash64("mix_key", F.lit(seed + 4)), F.lit(BLOCKS)))
            .sortWithinPartitions("take.shard", F.xxhash64("mix_key", "copy", F.lit(seed + 3))).select(*columns))
