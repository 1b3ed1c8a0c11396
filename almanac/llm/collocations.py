"""Phrases whose words stand together far more often than apart, mined in two passes over shards of the corpus.

A phrase that occurs often enough overall must reach its proportional share in at least one shard. So every shard is
mined completely at that lower support: first words, then phrases made of two shorter ones that were found before. What
any shard found is a candidate, unless the shards' counts rule it out already, and all candidates are counted exactly, by
their text, over the whole corpus.

Mining works on 64-bit codes of words. A shard may be larger than a task, so its counts meet in a shuffle, as sorted
arrays of codes that are dealt by their leading bits. Filters of bounded size tell which phrases were found; a false hit only costs an extra count, and none is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from almanac.llm.texts import ARROW_BYTES, Words, bounded, byte_set, parts, send_in_small_batches, split_words, stored

#: Characters that end a piece of text; no phrase reaches across them. Spaces and tabs part words.
BREAKS = ".,;:!?\n\x0b\x0c\r"
_WORD = byte_set("".join(chr(c) for c in range(128) if chr(c) not in BREAKS + " \t"))
_BREAK = byte_set(BREAKS, above_ascii=False)
#: Shards. Each shares the support evenly, so more shards lower it until it tells nothing.
SHARDS = 3
#: Longest phrase, in words.
LONGEST = 4
#: Bits of a filter: at most (16 MB), and for each phrase that it holds. A larger corpus fills it and more is counted in vain.
MOST_BITS, BITS_EACH = 27, 32
#: Codes that a task counts at a time, and bytes of text that it takes apart at a time.
_AT_ONCE, _LOT = 1 << 20, 1 << 18
#: Rows that a task writes out at a time.
_ROWS = 1 << 15
#: Words that a task of the exact count covers at least, unless cores would stand idle.
_WORDS_A_TASK = 1 << 24
#: A block of a filter, as Spark's bitmap functions lay it out.
_BLOCK = 15


@dataclass
class PhraseFilter:
    """Which phrase codes were found, by two bits for each; a few others pass too."""

    bits: int
    table: np.ndarray

    def has(self, codes: np.ndarray) -> np.ndarray:
        rest = np.uint64(64 - self.bits)
        return self._marked(codes >> rest) & self._marked((codes << np.uint64(self.bits)) >> rest)

    def _marked(self, at: np.ndarray) -> np.ndarray:
        return (self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def filter_of(found: DataFrame) -> PhraseFilter:
    """A filter of the column ``code``."""
    bits = int(np.clip(np.ceil(np.log2(max(found.count(), 1) * BITS_EACH)), _BLOCK, MOST_BITS))
    places = F.array(*(F.shiftrightunsigned(code, 64 - bits) for code in (F.col("code"), F.shiftleft("code", bits))))
    blocks = found.select(F.explode(places).alias("at")).select(
        F.shiftright("at", _BLOCK).alias("block"), F.col("at").bitwiseAND(F.lit((1 << _BLOCK) - 1)).alias("bit"))
    table = np.zeros((1 << (bits - _BLOCK), 1 << (_BLOCK - 3)), np.uint8)
    for row in blocks.groupBy("block").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")).collect():
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return PhraseFilter(bits, table.ravel())


def word_codes(words: Words, distinct: pa.Array, ids: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """A code for each word in its language (``langs`` has one number for each text); the lowest bit marks the first word
    of a piece."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64)
    codes = (hashes[ids] ^ langs[words.text]) & ~np.uint64(1) if len(ids) else np.zeros(0, np.uint64)
    breaks = np.cumsum(_BREAK[words.data], dtype=np.int32)[words.starts]
    first = np.ones(len(codes), bool)
    first[1:] = (breaks[1:] != breaks[:-1]) | (words.text[1:] != words.text[:-1])
    return codes | first


def phrase_codes(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the phrases of ``length`` words that start at each word, and which of them lie in one piece."""
    phrases, whole = codes >> np.uint64(1), np.ones(len(codes), bool)
    phrases = (phrases ^ (phrases >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    single = phrases
    for k in range(1, length):
        phrases = (phrases[:-1] ^ (phrases[:-1] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + single[k:]
        whole = whole[:-1] & (codes[k:] & np.uint64(1) == 0)
    return phrases ^ (phrases >> np.uint64(32)) * np.uint64(0x94D049BB133111EB), whole


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, Words, pa.Array, np.ndarray, np.ndarray]]:
    """Bounded pieces of texts: languages, each text's language number, words, distinct spellings, their ids, and codes."""
    for batch in bounded(batches, limit=_LOT):
        encoded = batch.column("lang").dictionary_encode()
        names, lang = encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False)
        hashes = np.array([xxhash.xxh3_64_intdigest(n, 1) for n in names], np.uint64)[lang]
        for texts in parts(batch.column("text"), BREAKS, _LOT):
            words = split_words(texts, _WORD)
            spelled = words.spelling.dictionary_encode()
            ids = spelled.indices.to_numpy(zero_copy_only=False)
            yield names, lang, words, spelled.dictionary, ids, word_codes(words, spelled.dictionary, ids, hashes)


def _code_texts(docs: DataFrame) -> DataFrame:
    """The word codes of all texts, in rows of many texts, each row in one of the shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (*_, codes) in enumerate(_encoded(batches), TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_pydict({"shard": pa.array([i % SHARDS], pa.int32()), "codes": [codes.tobytes()]})

    return docs.mapInArrow(run, "shard int, codes binary")


def _mine(coded: DataFrame, length: int, shorter: PhraseFilter | None, support: int, buckets: int) -> DataFrame:
    """``code`` of the phrases of ``length`` words that reach their share of ``support`` in a shard, both of whose shorter
    parts were found before. Phrases that can't reach ``support`` in all shards together are left out."""
    local = -(-support // SHARDS)
    shared = coded.sparkSession.sparkContext.broadcast(shorter)  # its size is bounded by MOST_BITS
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)

    def counted(kept: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for shard, some in kept.items():
            codes, n = np.unique(np.concatenate(some), return_counts=True)
            ends = [0, *np.searchsorted(codes, edges), len(codes)]
            spans = [(b, slice(x, y)) for b, (x, y) in enumerate(zip(ends, ends[1:])) if x < y]
            rows = pa.RecordBatch.from_pydict({
                "bucket": pa.array([b for b, _ in spans], pa.int32()), "shard": pa.array([shard] * len(spans), pa.int32()),
                "codes": pa.array([codes[s].tobytes() for _, s in spans], pa.binary()),
                "n": pa.array([n[s].astype(np.uint32).tobytes() for _, s in spans], pa.binary())})
            yield from bounded([rows], "codes", ARROW_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for shard, codes in zip(batch.column("shard").to_pylist(), batch.column("codes")):
                codes = np.frombuffer(codes.as_buffer(), np.uint64)
                phrases, whole = phrase_codes(codes, length)
                if length > 1 and len(whole):
                    known = shared.value.has(phrase_codes(codes, length - 1)[0])
                    whole = whole & known[:-1] & known[1:]
                kept.setdefault(shard, []).append(phrases[whole])
                if sum(len(c) for some in kept.values() for c in some) > _AT_ONCE:
                    yield from counted(kept)
                    kept = {}
        yield from counted(kept)

    def add_up(rows: pa.Table) -> pa.Table:
        """The codes of one bucket, about a million, that reach the local support in some shard and may reach ``support``."""
        found, most, shards = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], rows.column("shard").to_numpy()
        for shard in np.unique(shards):
            own = rows.filter(pa.array(shards == shard))
            codes, n = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in own.column(name)])
                        for name, kind in (("codes", np.uint64), ("n", np.uint32)))
            order = np.argsort(codes, kind="stable")
            codes = codes[order]
            first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]) != 0)
            n = np.add.reduceat(n[order], first, dtype=np.int64)
            found.append(codes[first][n >= local])
            most.append(n[n >= local] - (local - 1))
        codes, inverse = np.unique(np.concatenate(found), return_inverse=True)
        # A shard that didn't find a phrase holds it local - 1 times at most.
        bound = np.full(len(codes), SHARDS * (local - 1))
        np.add.at(bound, inverse, np.concatenate(most))
        return pa.table({"code": codes[bound >= support].view(np.int64)})

    return (coded.mapInArrow(run, "bucket int, shard int, codes binary, n binary")
            .groupBy("bucket").applyInArrow(add_up, "code long"))


class PhraseCounts:
    """Occurrences of phrases in the texts added so far.

    A phrase is known by the number of the phrase without its last word and the number of that word, so phrases are never
    mixed up, and text is only written out at the end. Number 0 stands for no phrase.
    """

    def __init__(self) -> None:
        self.langs: dict[str | None, int] = {None: 0}
        self.words: dict[bytes | None, int] = {None: 0}
        self.all_words = np.zeros(1, np.int64)  # of each language
        # For each length: the sorted keys of its phrases, their numbers, and how often each number occurs.
        self.keys = [np.full(1, -1) for _ in range(LONGEST)]
        self.numbers = [np.zeros(1, np.int64) for _ in range(LONGEST)]
        self.n = [np.zeros(1, np.int64) for _ in range(LONGEST)]

    def __len__(self) -> int:
        return sum(map(len, self.keys))

    def add(self, filters: list[PhraseFilter], names: list[str], lang: np.ndarray, words: Words, distinct: pa.Array,
            ids: np.ndarray, codes: np.ndarray) -> None:
        """Counts what passes the filters in a piece of the texts, as ``_encoded`` gives it."""
        langs = np.array([self.langs.setdefault(name, len(self.langs)) for name in names], np.int64)
        number = langs[lang[words.text]]
        counted = np.bincount(number, minlength=len(self.langs))
        counted[:len(self.all_words)] += self.all_words
        self.all_words = counted
        used, word = np.zeros(len(distinct), bool), np.zeros(len(distinct), np.int64)
        used[ids[filters[0].has(phrase_codes(codes, 1)[0])]] = True
        word[used] = [self.words.setdefault(w, len(self.words)) for w in distinct.filter(pa.array(used)).to_pylist()]
        for length, known in enumerate(filters, 1):
            phrases, whole = phrase_codes(codes, length)
            last = word[ids[length - 1:]]
            at = np.flatnonzero(whole & (number[:len(whole)] > 0) & (last > 0) & known.has(phrases))
            found = self._count(length - 1, number[at] << 32 | last[at])
            number = np.zeros(len(ids), np.int64)
            number[at] = found

    def _count(self, level: int, keys: np.ndarray) -> np.ndarray:
        """Counts phrases by their keys, and returns their numbers."""
        keys, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
        known = self.keys[level]
        at = np.searchsorted(known, keys)
        new = known.take(at, mode="clip") != keys
        if new.any():
            self.keys[level] = np.insert(known, at[new], keys[new])
            self.numbers[level] = np.insert(self.numbers[level], at[new], len(known) + np.arange(new.sum()))
            self.n[level] = np.concatenate([self.n[level], np.zeros(new.sum(), np.int64)])
            at = np.searchsorted(self.keys[level], keys)
        numbers = self.numbers[level][at]
        self.n[level][numbers] += n
        return numbers[inverse]

    def rows(self) -> Iterator[pa.RecordBatch]:
        """``lang``, ``words``, ``phrase`` and ``n``; with ``words`` 0 the number of all words of a language."""
        langs, words = pa.array(list(self.langs), pa.string()), pa.array(list(self.words), pa.large_binary())

        def batch(lang: np.ndarray, length: int, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([langs.take(pa.array(lang)), pa.array(np.full(len(lang), length, np.int32)), phrase,
                                               pa.array(n)], ["lang", "words", "phrase", "n"])

        used = np.flatnonzero(self.all_words)
        yield batch(used, 0, pa.nulls(len(used), pa.string()), self.all_words[used])
        lang, spelled = np.arange(len(langs)), []
        for length, (keys, numbers, n) in enumerate(zip(self.keys, self.numbers, self.n), 1):
            parts_of = np.zeros(len(keys), np.int64)
            parts_of[numbers[1:]] = keys[1:]
            shorter = parts_of >> 32
            lang, spelled = lang[shorter], [*(column[shorter] for column in spelled), parts_of & 0xFFFFFFFF]
            for start in range(1, len(keys), _ROWS):
                some = slice(start, start + _ROWS)
                texts = [words.take(pa.array(column[some])).cast(pa.large_string()) for column in spelled]
                yield batch(lang[some], length, pc.binary_join_element_wise(*texts, pa.scalar(" ", pa.large_string())).cast(pa.string()), n[some])


def _count_exactly(docs: DataFrame, filters: list[PhraseFilter]) -> DataFrame:
    """Occurrences of all phrases that pass the filters, by their text, and (``words`` 0) of all words, per ``lang``."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # their size is bounded by MOST_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PhraseCounts()
        for piece in _encoded(batches):
            counts.add(shared.value, *piece)
            if len(counts) > 2 * _AT_ONCE:
                yield from counts.rows()
                counts = PhraseCounts()
        yield from counts.rows()

    return (docs.mapInArrow(run, "lang string, words int, phrase string, n long")
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, support: int = 30) -> DataFrame:
    """Phrases of up to ``LONGEST`` words that occur at least ``support`` times in a language: ``lang``, ``words``,
    ``phrase`` and ``n``, and with ``words`` 0 the number of all words.

    Lower-cases A to Z. A null language counts as ``und``, a null text as empty; repeated rows count each time, other
    columns are ignored, and an empty table gives an empty result. Long texts are read piece by piece.
    """
    send_in_small_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    coded, filters = stored(_code_texts(docs), "codes"), []
    words = (coded.agg(F.sum(F.octet_length("codes"))).first()[0] or 0) // 8
    for length in range(1, LONGEST + 1):
        found = _mine(coded, length, filters[-1] if filters else None, support, max(16, words >> 20))
        filters.append(filter_of(stored(found, f"found-{length}")))
    # Each task hands on nearly every frequent phrase once, so that many small tasks would repeat them all.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, words // _WORDS_A_TASK)
    counts = _count_exactly(docs.coalesce(tasks), filters)
    return stored(counts.where((F.col("words") == 0) | (F.col("n") >= support)), "phrases")


def collocations(docs: DataFrame, support: int = 30, most: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``most`` strongest collocations of each language: phrases of two or more words with at least ``support``
    occurrences.

    A phrase (``a`` occurrences) is as strong as its weakest cut into two parts (``l`` and ``r`` occurrences):
    ``2,000,000 a / (l + r)``, rounded down; of equal cuts the first counts. A phrase that mostly stands inside a longer
    one (``covered_percent`` of the time) is dropped. Equal scores rank by ``a``, then by text. ``n`` is the number of words
    of the language. Nulls, repeats and empty tables are as in ``frequent_phrases``.
    """
    phrases = frequent_phrases(docs, support)
    counts = phrases.where("words > 0").select("lang", "phrase", "n")
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    split = F.split("phrase", " ")

    def stretch(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(split, start, length), " ")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", stretch(1, F.col("cut")).alias("left"),
                       stretch(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals, since the products may pass 64 bits.
    score = F.expr("(cast(a as decimal(20,0)) * 2000000BD) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: stretch(start, length))))).alias("phrase")
    covering = candidates.where("words > 2").select("lang", F.col("a").alias("longer"), inner).groupBy("lang", "phrase").agg(
        F.max("longer").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or longer * 100BD < a * {covered_percent}BD"))

    strongest = W.Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= most)
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("total"))
    return ranked.join(F.broadcast(totals), "lang").select(  # one row for each language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")
