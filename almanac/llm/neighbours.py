"""Packing documents with what is most like them, found by lexical retrieval.

Each task deals its documents into shards and keeps an inverted index of each shard's tokens with BM25 weights. A window
starts with a seed document. The index returns its nearest neighbours that are still unused, and these fill the window in
order of likeness. The one that no longer fits is cut, and what is left of it is the seed of the next window. So windows are full,
and a document is rarely cut more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from almanac.llm.texts import bounded, byte_set, parts, split_words
from almanac.llm.tokens import definition_of

#: Tokens of a shard, about; a longer document makes a longer shard.
SHARD_TOKENS = 2_000_000
#: Terms of a seed that are looked up: those that say most about it.
QUERY_TERMS = 24
#: BM25's saturation of repeated terms and its correction for length.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Words whose tokens a worker remembers at a time.
_REMEMBERED = 1_000_000
_NOT_SPACE = byte_set("".join(chr(c) for c in range(128) if chr(c) not in " \t\n\x0b\x0c\r"))


class WordEncoder:
    """Token ids by a tokenizer that lower-cases and never joins what white space parts, nor a letter and an ASCII sign
    behind it. So texts are taken apart there, and each distinct word is encoded once."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode_words(self, words: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of words and how many each has. Many are encoded as one text; where a token stands tells its word."""
        ids, counts = [], []
        for at in range(0, len(words), 5000):  # what the tokenizer returns is many times larger than the ids
            some = [w.decode() for w in words[at:at + 5000].to_pylist()]
            lines = [some[i:i + 100] for i in range(0, len(some), 100)]
            for line, encoded in zip(lines, self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)):
                starts = np.cumsum([0, *(len(w) + 1 for w in line)])
                owner = np.searchsorted(starts, np.array([a for a, _ in encoded.offsets], np.int64), side="right") - 1
                counts.append(np.bincount(owner, minlength=len(line)))
                ids.append(np.array(encoded.ids, np.uint32))
        return ids, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        words = split_words(texts, _NOT_SPACE, behind_letters=True)
        spelled = words.spelling.dictionary_encode()
        if len(self.known) > _REMEMBERED:
            self.forget()
        number = pc.index_in(spelled.dictionary, self.known)
        new = spelled.dictionary.filter(number.is_null())
        if len(new):
            ids, counts = self.encode_words(new)
            self.ids = np.concatenate([self.ids, *ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
            self.known = pa.concat_arrays([self.known, new])
        number = number.to_numpy(zero_copy_only=False).copy()
        number[np.isnan(number)] = np.arange(len(self.known) - len(new), len(self.known))

        number = number.astype(np.int64)[spelled.indices.to_numpy(zero_copy_only=False)]
        starts, lengths = self.ends[number], self.ends[number + 1] - self.ends[number]
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]
        return ids, np.bincount(words.text, lengths, len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(definition)


class NeighbourIndex:
    """An inverted index of documents given as one array of token ids and the ``ends`` of the documents in it."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray) -> None:
        sizes = np.diff(ends, prepend=0)
        self.count = len(sizes)
        keys, times = np.unique(ids.astype(np.int64) * self.count + np.repeat(np.arange(self.count), sizes), return_counts=True)
        term, self.docs = np.divmod(keys, max(self.count, 1))
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        holding = np.diff(np.append(starts, len(term)))
        rarity = np.log1p((self.count - holding + 0.5) / (holding + 0.5))
        length = 1 - LENGTH_SHARE + LENGTH_SHARE * sizes / max(sizes.mean(), 1) if self.count else sizes
        self.weights = np.repeat(rarity, holding) * times * (SATURATION + 1) / (times + SATURATION * length[self.docs])
        # The terms that say most about each document, found in one sort.
        order = np.lexsort((-self.weights, self.docs))
        first = np.searchsorted(self.docs[order], np.arange(self.count + 1))
        lists = np.repeat(np.arange(len(starts)), holding)[order]
        self.telling = [lists[a:min(a + QUERY_TERMS, b)] for a, b in zip(first, first[1:])]
        self.starts, self.stops = starts, np.append(starts, len(term))[1:]

    def neighbours(self, seed: int, unused: np.ndarray, room: int, sizes: np.ndarray) -> Iterator[int]:
        """Unused documents that share telling terms with the seed, best first, at least as many as fill ``room``."""
        lists = self.telling[seed]
        if not len(lists):
            return
        spans = [slice(a, b) for a, b in zip(self.starts[lists], self.stops[lists])]
        score = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.count)
        score *= unused
        like = np.flatnonzero(score)
        some = 16
        while len(like) > some:
            best = like[np.argpartition(-score[like], some)[:some]]
            if sizes[best].sum() >= room:
                like = best
                break
            some *= 4
        yield from like[np.argsort(-score[like], kind="stable")].tolist()


def fill_windows(ids: np.ndarray, ends: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces that fill windows of ``capacity`` tokens: document, start in it, length, window, and offset there.

    The tokens left at the end fill windows whose lengths are powers of two, so none is padded.
    """
    sizes = np.diff(ends, prepend=0)
    index, unused = NeighbourIndex(ids, ends), sizes > 0
    pieces, window, offset, left, following = [], 0, 0, int(sizes.sum()), 0
    room = capacity

    def place(doc: int, start: int) -> int:
        """Puts a document's tokens from ``start`` on into the window as far as they fit; returns where the rest starts."""
        nonlocal window, offset, left, room
        length = min(int(sizes[doc]) - start, room - offset)
        pieces.append((doc, start, length, window, offset))
        offset, left = offset + length, left - length
        if offset == room:
            window, offset = window + 1, 0
            room = capacity if left >= capacity else 1 << (left.bit_length() - 1) if left else 0
        return start + length

    room = capacity if left >= capacity else 1 << (left.bit_length() - 1) if left else 0
    seed, start = -1, 0
    while left:
        if seed < 0:
            while not unused[following]:
                following += 1
            seed, start = following, 0
            unused[seed] = False
        current = window
        start = place(seed, start)
        if start < sizes[seed]:
            continue
        cut = -1
        if window == current:
            for other in index.neighbours(seed, unused, room - offset, sizes):
                unused[other] = False
                start = place(other, 0)
                if start < sizes[other]:
                    cut = other
                if window != current:
                    break
        seed = cut
    return pieces


def pack_with_neighbours(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Every whole text encoded, ended with ``end_id``, and packed with its nearest neighbours into sequences of ``capacity`` ids.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``. The last sequences of a task have a power of two as their length. A null text counts as empty, repeated rows
    are all packed, other columns are ignored, and an empty table gives an empty result. Long texts are read piece by piece.
    """
    definition = definition_of(tokenizer)
    columns = docs.select("doc_id", "text")
    schema = T.StructType([columns.schema["doc_id"], *T._parse_datatype_string(
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 32
        names, tokens, sizes = [], [], []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            ids, counts = np.concatenate(tokens), np.concatenate(sizes)
            ends = np.cumsum(counts)
            pieces = np.array(fill_windows(ids, ends, capacity), np.int64).reshape(-1, 5)
            doc_ids = pa.chunked_array(names).combine_chunks()
            for at in range(0, len(pieces), 2000):
                doc, start, length, window, offset = pieces[at:at + 2000].T
                begins = ends[doc] - counts[doc] + start
                yield pa.RecordBatch.from_arrays([
                    doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, begins + length)], pa.binary()),
                    pa.array(counts[doc]), pa.array(window + next_sequence), pa.array(offset)], schema.names)
            next_sequence += int(pieces[:, 3].max()) + 1 if len(pieces) else 0

        for batch in bounded(batches, limit=4 << 20):
            found = [word_encoder(definition).encode(texts) for texts in parts(batch.column(1), " \n")]
            ids, counts = np.concatenate([f[0] for f in found]), sum(f[1] for f in found)
            names.append(batch.column(0))
            tokens.append(np.insert(ids, np.cumsum(counts), end_id).astype("<u4"))
            sizes.append(counts + 1)
            if sum(map(len, tokens)) >= SHARD_TOKENS:
                yield from packed()
                names, tokens, sizes = [], [], []
        if names:
            yield from packed()

    return columns.mapInArrow(run, schema)
