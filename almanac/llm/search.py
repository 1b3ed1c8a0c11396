"""Ranked lexical search over impact-ordered lists, stopped by best positions.

For every term of the queries, each shard of documents has a list of the documents holding the term, those that it adds
most score to first. A query reads its lists from the top, and looks up the whole score of every document that it meets.
In each list, the documents met so far cover the first positions without a gap up to its best position, wherever they were
met. A document not met yet can't score more than the lists offer behind their best positions, so a query stops as soon as
that is strictly below the last of its best documents.

Queries come in blocks. Each block reads the documents once; what a task found in one shard raises the bar for its next.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from almanac.llm.texts import bounded, byte_set, parts, split_words, stored

#: Letters and digits of ASCII, and all characters beyond it, make up terms.
_TERM = byte_set("0123456789abcdefghijklmnopqrstuvwxyz")
_NO_TERM = " \n,.-"
#: Queries of a block.
QUERIES_AT_ONCE = 1000
#: Numbers in the score table of a shard (one for each of its documents and each term of the block).
TABLE_SIZE = 12_000_000
#: Entries that a query reads from each of its lists at a time, at first.
FIRST_READ = 32
#: Stands for a missing document id, which ranks last among equals.
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Query:
    number: int
    terms: np.ndarray  # numbers of its distinct terms
    weights: np.ndarray  # of each term, repeats counted


def terms_of(text: str | None) -> list[str]:
    """The terms of a text, in order."""
    return [t.decode() for t in split_words(pa.array([text], pa.string()), _TERM).spelling.to_pylist()]


def _postings(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For each document its id, its number of terms, and which of ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # those of one block of queries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array([t.encode() for t in shared.value], pa.large_binary())
        for batch in bounded(batches):
            size, keys = np.zeros(batch.num_rows, np.int64), []
            for texts in parts(batch.column("text"), _NO_TERM):
                words = split_words(texts, _TERM)
                size += np.bincount(words.text, minlength=batch.num_rows)
                term = pc.fill_null(pc.index_in(words.spelling, wanted), -1).to_numpy(zero_copy_only=False)
                keys.append((words.text * len(wanted) + term)[term >= 0])
            found, times = np.unique(np.concatenate(keys), return_counts=True)
            text, term = np.divmod(found, max(len(wanted), 1))
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "size", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, size long, terms array<int>, times array<int>")


class Shard:
    """The lists of one shard's documents for the terms of a block of queries."""

    def __init__(self, ids: np.ndarray, length_factor: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, terms: int) -> None:
        gain = 1_000_000_000 * times // (1000 * times + 12 * length_factor[doc])
        order = np.lexsort((-gain, term))
        self.ids, self.docs, self.gains = ids, doc[order], gain[order]
        self.begins = np.searchsorted(term[order], np.arange(terms + 1))
        self.table = np.zeros((terms, len(ids)), np.int32)  # a gain is at most a million
        self.table[term, doc] = gain

    def best(self, query: Query, most: int, top: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``top`` (scores and ids of the best documents so far, best first) with those of this shard."""
        begins, ends = self.begins[query.terms], self.begins[query.terms + 1]
        best_position, met = begins.copy(), np.zeros(len(self.ids), bool)
        read, width = begins.copy(), FIRST_READ
        while True:
            offered = np.where(best_position < ends, self.gains[np.minimum(best_position, len(self.gains) - 1)], 0) if len(self.gains) else 0
            if (most_left := int((query.weights * offered).sum())) == 0 or len(top[0]) == most and most_left < top[0][-1]:
                return top
            upto = np.minimum(read + width, ends)
            new = np.unique(np.concatenate([self.docs[a:b] for a, b in zip(read, upto)]))
            new = new[~met[new]]
            met[new] = True
            scores = query.weights @ self.table[query.terms[:, None], new].astype(np.int64)
            scores, ids = np.concatenate([top[0], scores]), np.concatenate([top[1], self.ids[new]])
            order = np.lexsort((ids, -scores))[:most]
            order = order[scores[order] > 0]
            top = scores[order], ids[order]
            read, width = upto, width * 2
            for i, (at, end) in enumerate(zip(best_position, ends)):
                # Documents met through other lists extend the positions seen here without a gap.
                while at < end:
                    gap = np.flatnonzero(~met[self.docs[at:at + width]][:end - at])
                    if len(gap):
                        at += gap[0]
                        break
                    at = min(at + width, end)
                best_position[i] = at


def _search_block(docs: DataFrame, queries: list[tuple[int, Counter]], most: int, name: str) -> DataFrame:
    """``query`` number, ``doc_id`` and ``score`` of the best documents of every task."""
    terms = sorted(set().union(*(q for _, q in queries)))
    postings = stored(_postings(docs, terms), f"postings-{name}")
    totals = postings.where("size > 0").agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term
        holding[row.term] = row["count"]
    n, all_terms = totals.n, totals.size or 1
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holding]
    number = {t: i for i, t in enumerate(terms)}
    block = [Query(q, np.array([number[t] for t in own], np.int64), np.array([c * weight[number[t]] for t, c in own.items()], np.int64))
             for q, own in queries]
    shared = docs.sparkSession.sparkContext.broadcast(block)
    per_shard = max(256, TABLE_SIZE // max(len(terms), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in shared.value]
        for batch in batches:
            for at in range(0, batch.num_rows, per_shard):
                some = batch.slice(at, per_shard)
                size, lists = some.column("size").to_numpy(), some.column("terms")
                shard = Shard(pc.fill_null(some.column("doc_id"), _NO_ID).to_numpy(), 75 + 25 * size * n // all_terms,
                              pc.list_parent_indices(lists).to_numpy().astype(np.int64), pc.list_flatten(lists).to_numpy(),
                              pc.list_flatten(some.column("times")).to_numpy().astype(np.int64), len(terms))
                top = [shard.best(query, most, best) for query, best in zip(shared.value, top)]
        for query, (scores, ids) in zip(shared.value, top):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), query.number), "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": scores})

    return postings.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for every row of ``items`` (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``.

    A term adds more score the rarer it is, the more often a document holds it, and the shorter the document; terms that
    a query repeats count as often. Equal scores rank by ``doc_id``, null last; only scores above 0 count. Texts that are null
    or without terms find nothing and are never found. Repeated documents rank one by one, rows of ``items`` that repeat an
    id are searched each with ranks of its own, other columns are ignored, and an empty table on either side gives an
    empty result. Long texts are read piece by piece. The driver sees the queries block by block, never a document.
    """
    rows = iter(enumerate(items.select("item_id", "text").toLocalIterator()))
    found, names, block = [], [], 0
    while some := list(islice(rows, QUERIES_AT_ONCE)):
        queries = [(i, Counter(terms_of(row.text))) for i, row in some]
        found.append(_search_block(docs, queries, most, str(block)))
        names += [(i, row.item_id) for i, row in some]
        block += 1
    spark = docs.sparkSession
    ids = spark.createDataFrame(names, f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
    if not found:
        return ids.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    best_first = W.Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")
