"""Removing long byte strings that occur more than once, wherever they stand.

A repeated string is found by an anchor inside it. Of the positions at which a stretch of ``ANCHOR`` bytes starts in a
string of ``LENGTH`` bytes, the one with the smallest hash is its anchor, so equal strings have equal anchors at the same
place. Few anchors are shared, and Bloom filters of bounded size tell which, so that little more than the shared ones
is ever shuffled.

An anchor's surroundings reach as far as any string that it can stand for. If they are all equal to those of another
anchor, every string around it repeats. What is left are the edges of repeated passages. Their surroundings are sorted
column by column: each round puts one more byte in front of every text's suffix, and updates the order of the suffixes
and the lengths of their common prefixes, from which repeated strings can be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.texts import bounded, stored, utf8_bytes

#: Bytes of a string that must not repeat, bytes of an anchor, and what is left beside it.
LENGTH, ANCHOR = 400, 300
SIDE = LENGTH - ANCHOR
#: Bits of a filter (32 MB). In a larger corpus more anchors pass it in vain; the result stays the same.
FILTER_BITS = 1 << 28
#: Most surroundings that are sorted at a time.
SORTED_AT_ONCE = 50_000

_FACTOR = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class StretchHashes:
    """64-bit hashes of any stretches of a byte array, each in a few steps whatever its length."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            _SYMBOLS[data] * _powers(_FACTOR, len(data)), dtype=np.uint64)])
        self.back = _powers(pow(_FACTOR, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if reach < width else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all strings of ``LENGTH`` bytes in the texts: the text of each, its ``position`` there, its own ``hash``
    and that of its surroundings (``around``), which start ``before`` bytes ahead of it and end ``after`` bytes behind."""
    hashes = StretchHashes(data)
    found = []
    for text in np.flatnonzero(np.diff(offsets) >= LENGTH):
        start, end = offsets[text], offsets[text + 1]
        at = np.arange(start, end - ANCHOR + 1)
        own = hashes.of(at, at + ANCHOR)
        least = _least_ahead(own, SIDE + 1)
        edge = np.zeros(SIDE, np.uint64)
        most = ~_least_ahead(~np.concatenate([edge, least, edge]), SIDE + 1)
        chosen = np.flatnonzero(own == most)
        found.append((np.full(len(chosen), text), at[chosen] - start, own[chosen], np.full(len(chosen), end - start)))
    if not found:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    text, position, own, size = (np.concatenate(x) for x in zip(*found))
    before, after = np.minimum(position, SIDE), np.minimum(size - position - ANCHOR, SIDE)
    at = offsets[text] + position
    around = hashes.of(at - before, at + ANCHOR + after) ^ _mixed((before * 1000 + after).astype(np.uint64))
    return {"text": text, "position": position, "hash": own, "around": around, "before": before, "after": after}


def longest_common(strings: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every column of ``strings`` (texts x bytes), from the last to the first: the column, and for each text the
    longest prefix that its suffix from there shares with the suffix of another text.

    Each round inserts one symbol for every text. Suffixes that start with the same symbol keep the order they had
    without it, and two that become neighbours share one byte more than all between them did.
    """
    count = len(strings)
    order, common = np.arange(count), np.zeros(count, np.int64)
    for column in range(strings.shape[1] - 1, -1, -1):
        symbols = strings[order, column]
        moved = np.argsort(symbols, kind="stable")
        # Minimum of ``common`` over each stretch between new neighbours, from minima of doubling widths.
        left, right = moved[:-1] + 1, moved[1:] + 1
        same = symbols[moved[1:]] == symbols[moved[:-1]]
        shared = np.zeros(count, np.int64)
        width, minima = 1, common
        todo = np.flatnonzero(same)
        while len(todo):
            span = right[todo] - left[todo]
            now = todo[span < 2 * width]
            shared[now + 1] = 1 + np.minimum(minima[left[now]], minima[right[now] - width])
            todo = todo[span >= 2 * width]
            if len(todo):
                minima = np.minimum(minima[:-width], minima[width:])
                width *= 2
        order, common = order[moved], shared
        longest = np.zeros(count, np.int64)
        longest[order] = np.maximum(common, np.append(common[1:], 0))
        yield column, longest


def edge_reach(strings: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach ahead of each anchor and behind it, or -1. ``strings`` hold ``SIDE`` bytes, the 8 bytes
    of the anchor's hash and ``SIDE`` bytes more, of which ``before`` and ``after`` are the text's own."""
    ahead, behind = np.full(len(strings), -1), np.full(len(strings), -1)
    for column, longest in longest_common(strings):
        # A string that starts in this column ends as many bytes behind the anchor.
        here = (longest >= SIDE + 8) & (SIDE - column <= before) & (column <= after)
        ahead[here] = np.maximum(ahead[here], SIDE - column)
        behind[here] = np.maximum(behind[here], column)
    return ahead, behind


def repeated_bits(hashes: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits, as bytes, in which those are set to which two or more rows of ``hashes`` (one long
    column, ``hash``) lead. It has the same size for any corpus."""
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    hit = hashes.groupBy(bit.alias("bit")).count().where("count > 1")
    return _gathered(hit)


def _gathered(bits: DataFrame) -> np.ndarray:
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    blocks = bits.groupBy(F.floor(F.col("bit") / 32768).alias("block")).agg(
        F.expr("bitmap_construct_agg(bit % 32768)").alias("bits"))
    for row in blocks.toLocalIterator():
        filled[row.block * 4096:][:4096] = np.frombuffer(row.bits, np.uint8)
    return filled


def _is_set(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(FILTER_BITS - 1)
    return (filter_[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _place_hash(text_key: np.ndarray, position: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(text_key.view(np.uint64)) + position.astype(np.uint64))


ANCHOR_SCHEMA = "text_key long, position long, hash long, around long, before int, after int, place long"


def _anchor_rows(docs: DataFrame, shared, wanted=None) -> DataFrame:
    """``doc_id`` and ``ANCHOR_SCHEMA`` of the anchors whose hash may repeat by the filter ``shared``. With a second filter,
    ``wanted``, only of those whose place is in it, with the bytes around them as ``sides``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=1 << 20):
            data, offsets = utf8_bytes(batch.column(2))
            found = anchors(data, offsets)
            key = batch.column(1).to_numpy()[found["text"]]
            place = _place_hash(key, found["position"])
            kept = _is_set(shared.value, found["hash"])
            if wanted is not None:
                kept &= _is_set(wanted.value, place)
            found = {n: v[kept] for n, v in found.items()}
            columns = [batch.column(0).take(pa.array(found["text"])), pa.array(key[kept]), pa.array(found["position"]),
                       pa.array(found["hash"].view(np.int64)), pa.array(found["around"].view(np.int64)),
                       pa.array(found["before"].astype(np.int32)), pa.array(found["after"].astype(np.int32)),
                       pa.array(place[kept].view(np.int64))]
            if wanted is not None:
                at = offsets[found["text"]] + found["position"]
                # Bytes that no text has stand for what lies beyond a text's ends.
                beside = np.full((len(at), 2 * SIDE), 0xFF, np.uint8)
                for k in range(SIDE):
                    own = found["before"] > k
                    beside[own, SIDE - 1 - k] = data[at[own] - 1 - k]
                    own = found["after"] > k
                    beside[own, SIDE + k] = data[at[own] + ANCHOR + k]
                columns.append(pa.array([row.tobytes() for row in beside], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ANCHOR_SCHEMA}"
    schema += ", sides binary" if wanted is not None else ""
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.mapInArrow(run, schema)


def _one_of_each(rows: DataFrame) -> DataFrame:
    """One of the anchors in ``rows`` with equal surroundings. Copies of a text are combined before the shuffle, so a large
    group of them never meets in one task."""
    one = rows.groupBy("hash", "around").agg(F.first(F.struct(*rows.columns)).alias("row"))
    return one.select("row.*")


def _edges(rows: DataFrame) -> DataFrame:
    """Spans of repeated strings around the anchors in ``rows``, which differ in what stands beside them."""
    def settled(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        sides = np.frombuffer(b"".join(table.column("sides").to_pylist()), np.uint8).reshape(-1, 2 * SIDE)
        hashes = table.column("hash").to_numpy().copy().view(np.uint8).reshape(-1, 8)
        ahead, behind = edge_reach(np.concatenate([sides[:, :SIDE], hashes, sides[:, SIDE:]], axis=1),
                                   table.column("before").to_numpy(), table.column("after").to_numpy())
        position, found = table.column("position").to_numpy(), ahead >= 0
        keys = table.select(["doc_id", "text_key"]).filter(pa.array(found)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in keys.columns),
             pa.array((position - ahead)[found]), pa.array((position + ANCHOR + behind)[found])],
            ["doc_id", "text_key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by hash; equal hashes are settled together.
        waiting, count = [], 0
        for batch in batches:
            hashes = batch.column("hash").to_numpy()
            last = int(np.searchsorted(hashes, hashes[-1])) if len(hashes) else 0
            if count + last > SORTED_AT_ONCE and (last or waiting and waiting[-1].column("hash")[-1].as_py() != hashes[0]):
                yield settled([*waiting, batch.slice(0, last)])
                waiting, count, batch = [], 0, batch.slice(last)
            waiting.append(batch)
            count += batch.num_rows
        if count:
            yield settled(waiting)

    return (rows.select("doc_id", "text_key", "position", "hash", "before", "after", "sides")
            .repartition("hash").sortWithinPartitions("hash")
            .mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_key long, start long, end long"))


def _crowded_edges(rows: DataFrame) -> DataFrame:
    """What ``_edges`` finds, for anchors that too many rows share to meet in one task: hashes of all strings around them
    are counted instead, which combines equal ones before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, strings = [], []
            for position, own, before, after, sides in zip(*(batch.column(n).to_pylist() for n in (
                    "position", "hash", "before", "after", "sides"))):
                reach = range(max(0, SIDE - after), before + 1)
                starts.append([position - n for n in reach])
                strings.append([xxhash.xxh64_intdigest(sides[SIDE - n:2 * SIDE - n], (own + n) % (1 << 64)) - (1 << 63)
                                for n in reach])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(starts, pa.list_(pa.int64())),
                 pa.array(strings, pa.list_(pa.int64()))], ["doc_id", "text_key", "start", "string"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    strings = (rows.mapInArrow(run, f"doc_id {kind}, text_key long, start array<long>, string array<long>")
               .select("doc_id", "text_key", F.explode(F.arrays_zip("start", "string")).alias("s"))
               .select("doc_id", "text_key", "s.start", "s.string"))
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(repeated, "string").select("doc_id", "text_key", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Stretches of texts that repeated strings cover: ``doc_id``, ``text_key``, ``start`` and ``end`` in bytes. They may overlap.
    ``docs`` has ``doc_id``, ``text_key`` and ``text``."""
    context = docs.sparkSession.sparkContext

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=1 << 20):
            own = anchors(*utf8_bytes(batch.column(0)))["hash"]
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], ["hash"])

    shared = context.broadcast(repeated_bits(docs.select("text").mapInArrow(hashes, "hash long")))
    found = stored(_anchor_rows(docs, shared), "anchors")

    surroundings = found.groupBy("hash", "around").agg(F.count("*").alias("n"), F.min("place").alias("place"))
    surroundings = stored(surroundings, "surroundings")
    whole = found.join(surroundings.where("n > 1").select("hash", "around"), ["hash", "around"]).select(
        "doc_id", "text_key", (F.col("position") - F.col("before")).alias("start"),
        (F.col("position") + ANCHOR + F.col("after")).alias("end"))

    # One anchor of each kind of surroundings stands for all, where an anchor has more than one kind.
    kinds = surroundings.groupBy("hash").agg(F.count("*").alias("kinds")).where("kinds > 1")
    places = surroundings.join(kinds, "hash").select(F.pmod("place", F.lit(FILTER_BITS)).alias("bit")).distinct()
    edges = _one_of_each(_anchor_rows(docs, shared, context.broadcast(_gathered(places))))
    crowded = kinds.where(F.col("kinds") > SORTED_AT_ONCE).select("hash")
    if crowded.isEmpty():
        return whole.unionByName(_edges(edges))
    edges = stored(edges, "edges")
    return (whole.unionByName(_edges(edges.join(crowded, "hash", "left_anti")))
            .unionByName(_crowded_edges(edges.join(crowded, "hash", "left_semi"))))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text of ``docs`` without the bytes that a string of ``LENGTH`` bytes covers which also starts anywhere else.

    Columns: ``doc_id``, ``n_bytes``, ``removed`` (the stretches taken out, ``start`` and ``end`` in bytes of the UTF-8 text)
    and ``kept`` (the remaining bytes, which may part a character). All occurrences go, the first included. A null
    text counts as empty; shorter texts stay whole; repeated rows are texts of their own and remove each other; an empty
    table gives an empty result; other columns are ignored.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Ids may be null or repeated, so a text's own hash goes with them.
    spans = repeated_spans(rows).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")).select(
        F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode()
                out = merged(spans or [])
                edges = [0, *(edge for span in out for edge in span), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in out])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key")), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
             "removed array<struct<start: long, end: long>>, kept binary")
