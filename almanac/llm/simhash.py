"""Near-duplicate detection by SimHash fingerprints, linked with BK-trees.

A BK-tree keeps each fingerprint below its parent on an edge numbered with their distance in bits; a
search for fingerprints within a radius follows only the edges whose number can lead to one. One tree over
a whole corpus would be searched by every document, so trees are built per shard: fingerprints that differ
in at most ``radius`` bits agree on at least one of ``radius + 1`` runs of bits, and share that run's shard.
A shard that is still large is divided again by its remaining bits, which bounds the size of every tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.texts import send_in_small_batches, stored

#: Most fingerprints in one tree.
TREE_LIMIT = 2048


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is 1 where over half of the shingles' XXH64 hashes
    have it. Words are split at ASCII white space after lower-casing A to Z; repeats count. A text of fewer
    words is one shingle; a text without words, or a null, has fingerprint zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - width]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], seed) for a, b in zip(starts, ends[width - 1:])], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every row of ``docs``; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    send_in_small_batches(docs.sparkSession)
    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class BKTree:
    """Distinct fingerprints by distance. A node is a fingerprint and its children by their distance to it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def within(self, value: int, radius: int) -> list[int]:
        found, stack = [], [self.root] if self.root else []
        while stack:
            other, children = stack.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            if children:
                stack += [child for edge, child in children.items() if -radius <= edge - distance <= radius]
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (value ^ node[0]).bit_count()
            below = node[1].get(distance)
            if below is None:
                node[1][distance] = (value, {})
                return
            node = below


def joining_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that join distinct ``values`` into their groups: at most one per value."""
    tree, group, links = BKTree(), {v: v for v in values}, []

    def head(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    for value in values:
        for other in tree.within(value, radius):
            a, b = head(value), head(other)
            if a != b:
                group[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def _divided(mask: int, parts: int) -> list[int]:
    """``mask`` plus each of ``parts`` runs of the bits that it leaves open."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(free[len(free) * i // parts:len(free) * (i + 1) // parts]) for i in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(old: list[int], parts: int) -> tuple[list[int], Column]:
    """The next finer masks, and the expression that gives those of a row's ``mask``."""
    finer = {m: _divided(m, parts) for m in old}
    pairs = [x for m, into in finer.items()
             for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(i)) for i in into]))]
    return sorted({i for into in finer.values() for i in into}), F.create_map(*pairs)[F.col("mask")]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between the distinct values of ``prints.fingerprint``: enough of those within
    ``radius`` bits to connect every group."""
    masks, into = _masks([0], radius + 1)
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    found = None
    while True:
        rows = rows.select("fingerprint", F.explode(into).alias("mask")).withColumn(
            "shard", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "shard").agg(F.count("*").alias("size")).where("size > 1")
        rows = stored(rows.join(sizes, ["mask", "shard"]), "shards")
        links = _linked(rows.where(F.col("size") <= TREE_LIMIT), radius)
        found = links if found is None else found.unionByName(links)
        rows = rows.where(F.col("size") > TREE_LIMIT).select("fingerprint", "mask")
        if rows.isEmpty():
            return found
        masks, into = _masks(masks, radius + 1)


def _linked(shards: DataFrame, radius: int) -> DataFrame:
    """Builds and searches each shard's tree where the shard's rows meet; shards arrive one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, values, links = None, [], []
        for batch in batches:
            unsigned = batch.column(2).to_numpy().view(np.uint64).tolist()
            for mask, shard, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), unsigned):
                if (mask, shard) != current:
                    links += joining_links(values, radius)
                    current, values = (mask, shard), []
                values.append(value)
            yield _pairs(links)
            links = []
        yield _pairs(joining_links(values, radius))

    return (shards.repartition("mask", "shard").sortWithinPartitions("mask", "shard")
            .select("mask", "shard", "fingerprint").mapInArrow(run, "a long, b long"))


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def near_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest
    id that can be reached over links between fingerprints at most ``radius`` bits apart.

    Documents without words have fingerprint zero and are linked like any others. Repeated rows stay repeated.
    A null id takes part with its text but never names a group, unless the whole group has no id. An empty
    table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(distinct, radius))
    linked = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(first, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs``, any columns, with exactly one of each near-duplicate group: the one with the smallest id.
    Ids may be null, which come last, or repeated: a row goes by its id and its text."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    groups = near_groups(docs.select(key.alias("doc_id"), "text"), shingle_words, radius)
    fates = groups.groupBy(F.col("doc_id").alias("key")).agg(
        F.min(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("n"))
    fates = stored(fates.where("not first or n > 1"), "near-copies")
    kept = rows.join(fates, "key", "left_anti").select("row.*")
    repeated = fates.where("first")
    if repeated.isEmpty():
        return kept
    one = rows.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return kept.unionByName(one.select("row.*"))
