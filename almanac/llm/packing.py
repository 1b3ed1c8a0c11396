"""Packing tokenised documents into fixed-length training sequences by best-two-fit.

How documents fill sequences depends only on how many pieces there are of each length, and there are no more
lengths than a sequence has tokens. So the packing is settled on that small table: a sequence is filled
greedily with the longest piece that still fits, then its smallest piece gives way to two unpacked ones that
fill the widened gap better, and the finished pattern is used as often as the counts allow. Pieces then take
the places meant for their length, each task numbering its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from almanac.llm.texts import bounded, stored
from almanac.llm.tokens import definition_of, encoder


def cut_starts(n_tokens: int, capacity: int) -> list[int]:
    """Where a document's pieces start: whole sequences at its end, and a first piece of what is left."""
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every whole text encoded, ended with ``end_id`` and cut into pieces of at most ``capacity`` ids.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit), and ``task`` with
    ``nth``, which number the pieces of one length within the task that made them. Only longer documents are
    cut; a null text counts as empty; repeated rows are all packed; other columns are ignored.
    """
    definition = definition_of(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, end = TaskContext.get().partitionId(), Counter(), np.array([end_id], "<u4").tobytes()
        for batch in bounded(batches):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0), encoder(definition).encode(batch.column(1).to_pylist())):
                ids += end
                starts = cut_starts(len(ids) // 4, capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    rows.append((doc_id.as_py(), piece, a, b - a, ids[4 * a:4 * b], task, seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    columns = docs.select("doc_id", "text")
    schema = T.StructType([columns.schema["doc_id"], *T._parse_datatype_string(
        "piece int, start long, length long, ids binary, task int, nth long").fields])
    kinds = [pa.from_numpy_dtype(np.int64) if f.name == "doc_id" else k for f, k in zip(
        schema.fields, [None, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()])]
    names = schema.names
    return columns.mapInArrow(run, schema)


def _longest(counts: np.ndarray, limit: int) -> int:
    """The longest length up to ``limit`` of which a piece is left, or 0."""
    left = np.flatnonzero(counts[:limit + 1])
    return int(left[-1]) if len(left) else 0


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns that use up ``counts`` (pieces by length; the last length is a full sequence): lengths in order
    of place, and how many sequences have that pattern."""
    counts, capacity, patterns = counts.copy(), len(counts) - 1, []
    while longest := _longest(counts, capacity):
        used, gap = [], capacity
        while longest:
            used.append(longest)
            counts[longest] -= 1
            gap -= longest
            longest = _longest(counts, gap)
        if gap and len(used) > 1:
            smallest = used[-1]
            pair = _two_for(counts, smallest, gap + smallest)
            if pair:
                used[-1:] = pair
                counts[smallest] += 1
                counts[pair[0]] -= 1
                counts[pair[1]] -= 1
        per = Counter(used)
        more = min(int(counts[length]) // n for length, n in per.items())
        for length, n in per.items():
            counts[length] -= more * n
        patterns.append((used, more + 1))
    return patterns


def _two_for(counts: np.ndarray, smallest: int, gap: int) -> list[int] | None:
    """The two unpacked pieces that fill ``gap`` best, if they fill it better than the ``smallest`` did."""
    best, found = smallest, None
    for longer in np.flatnonzero(counts[:gap])[::-1].tolist():
        if 2 * longer <= best:
            break
        counts[longer] -= 1
        shorter = _longest(counts, min(longer, gap - longer))
        counts[longer] += 1
        if shorter and longer + shorter > best:
            best, found = longer + shorter, [longer, shorter]
            if best == gap:
                break
    return found


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with ``length``, ``task`` and ``nth``, any other columns) plus ``sequence_id`` and ``offset``."""
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    by_task = by_task.withColumn("earlier", F.sum("n").over(W.Window.partitionBy("length").orderBy("task")) - F.col("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n

    # Each place of a pattern takes a run of the pieces of its length, one for every sequence of the pattern.
    runs, taken, sequence = [], Counter(), 0
    for used, times in best_two_fit(counts):
        offset = 0
        for length in used:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    begins = np.searchsorted(runs[:, 0], np.arange(capacity + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "rank"))
            at = np.zeros(batch.num_rows, np.int64)
            for size in np.unique(length):
                own, (a, b) = length == size, begins[size:size + 2]
                at[own] = a + np.searchsorted(runs[a:b, 1], rank[own], side="right") - 1
            place = runs[at]
            columns = [c for c, n in zip(batch.columns, batch.schema.names) if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(place[:, 2] + rank - place[:, 1]), pa.array(place[:, 3])], out.names)

    ranked = pieces.join(by_task.drop("n"), ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    ranked = ranked.drop("earlier", "task", "nth")
    out = T.StructType([f for f in ranked.schema if f.name != "rank"]).add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(run, out)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Documents as placed pieces with their ids; see ``token_pieces`` and ``place_pieces``. An empty table gives
    an empty result."""
    return place_pieces(stored(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``length`` and ``ids`` in order of place (at most one sequence's
    worth of pieces meet in a group)."""
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
                                              F.sum("length").alias("length"))
    joined = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part.ids))
    return parts.select("sequence_id", "length", joined.alias("ids"))
