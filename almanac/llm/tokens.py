"""Token ids of texts, and their storage as fixed-width bit-packed blocks.

Each id takes the fewest bits that can hold the largest id of the vocabulary. A stored block holds the ids of
some consecutive documents as one packed payload, with the offset at which each document starts, so numpy can
unpack a block in one step or one document alone.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W
from tokenizers import Tokenizer

from almanac.llm.texts import bounded

#: Unicode white space as the tokenizer's split pattern has it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Stretches that the byte-level split pattern never joins with what stands before or after them: words of
#: Latin letters up to a white space or ASCII sign, else all up to the next white space.
_STRETCH = re.compile(f" ?[a-zA-ZÀ-ÖØ-öø-ÿ]+(?=[\\x00-@\\[-`{{-\\x7f]|$)| ?[^{_SPACE}]+"
                      f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
#: Stretches whose ids a worker remembers at a time (about 200 bytes each).
_REMEMBERED = 1_000_000


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Ids of whole texts by a byte-level BPE tokenizer, as little-endian 32-bit numbers.

    Byte-level BPE never merges across a word's leading space, so a text's ids are those of its stretches one
    after another. Each distinct stretch is encoded once and remembered, which spares most of the work.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [_STRETCH.findall(t) if t else [] for t in texts]
        if len(self.known) > _REMEMBERED:
            self.known = {}
        new = list(set().union(*split).difference(self.known))
        for i in range(0, len(new), 5000):  # what the tokenizer returns is many times larger than the ids
            some = new[i:i + 5000]
            for stretch, e in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[stretch] = array("I", e.ids).tobytes()
        known = self.known.__getitem__
        return [b"".join(map(known, s)) for s in split]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def definition_of(path: str) -> str:
    """A tokenizer file's content, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(planes[:, :bits], bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of a packed payload, without reading the rest."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", count, start * bits // 8).astype("<u4")
    first, last = start * bits // 8, -(-(start + count) * bits // 8)
    flat = np.unpackbits(np.frombuffer(payload, np.uint8, last - first, first), bitorder="little")
    planes = np.zeros((count, 32), np.uint8)
    planes[:, :bits] = flat[start * bits - first * 8:][:count * bits].reshape(count, bits)
    return np.packbits(planes, axis=1, bitorder="little").view("<u4").ravel()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encodes every whole text of ``docs``, adds ``end_id`` to each, and writes the ids to ``path`` in
    ascending order of ``doc_id``.

    The files are Parquet, so any store that Spark reaches will do. A row is a block: its ``shard`` (their order is
    the order of documents), how many ids of the shard stand before it (``first``), ``bits`` per id, the documents'
    ``doc_ids``, their ``starts`` in the block (one more entry at the end) and the packed ``payload``. A null text counts as empty, a null id
    comes first, repeated rows are all written, and other columns are ignored. No documents, no blocks.
    """
    definition = definition_of(tokenizer)
    bits = max(1, (Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length(), end_id.bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        first = 0
        for batch in bounded(batches):
            encoded = [e + end for e in encoder(definition).encode(batch.column(1).to_pylist())]
            starts = np.cumsum([0, *(len(e) // 4 for e in encoded)])
            payload = pack(np.frombuffer(b"".join(encoded), "<u4"), bits)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "first": first, "bits": bits, "doc_ids": batch.column(0).to_pylist(),
                "starts": starts.tolist(), "payload": payload}], schema=BLOCK_ARROW)
            first += int(starts[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCK_SCHEMA)
     .write.parquet(path))


BLOCK_SCHEMA = "shard int, first long, bits int, doc_ids array<long>, starts array<long>, payload binary"
BLOCK_ARROW = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
                         ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                         ("payload", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written token folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("shard").agg(F.max(F.col("first") + F.element_at("starts", -1)).alias("total"))
    # A window over the shards' totals, of which there are as many as shuffle partitions.
    shards = totals.select("shard", (F.sum("total").over(W.Window.orderBy("shard")) - F.col("total")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.array(row["starts"])
                ids = unpack(row["payload"], row["bits"], 0, int(starts[-1])).tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["first"] + starts[:-1]),
                    pa.array(np.diff(starts)), pa.array([ids[4 * a:4 * b] for a, b in zip(starts, starts[1:])])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(shards), "shard")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def document_ids(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """The ids of one document, unpacked alone from its block."""
    row = (spark.read.schema(BLOCK_SCHEMA).parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
           .withColumn("at", F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int"))
           .select("bits", "payload", F.element_at("starts", F.col("at")).alias("start"),
                   F.element_at("starts", F.col("at") + 1).alias("end")).first())
    if row is None:
        raise KeyError(doc_id)
    return unpack(row.payload, row.bits, row.start, row.end - row.start)
