"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit of the codewords, a binary classifier over hashed byte n-grams says
on which side of the bit a text lies. Decoding compares the answers with every codeword, weighing each bit by how
well its two sides can be told apart, and picks the nearest; the distance to the runner-up flags doubtful texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.llm.texts import bounded, parts, send_in_small_batches, sums_by_text, utf8_bytes

#: Hashed features, and the n-gram lengths in bytes.
FEATURES, NGRAMS = 1 << 15, (2, 3, 4)
#: Documents to learn from for each language, about: more are thinned evenly by a hash of their id.
TRAINING_DOCUMENTS = 2000
#: Bytes of text that are looked at together; evidence takes many times as much memory. A longer text adds up in parts.
LOT = 1 << 18
UNKNOWN = "und"
LETTER = r"\p{L}"


@dataclass
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # features x bits, log odds
    reliability: np.ndarray  # of each bit, adding up to 1

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest language of each row of ``margins`` and probabilities of all languages."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.codewords[None]) @ self.reliability
        odds = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss))
        return loss.argmin(axis=1), odds / odds.sum(axis=1, keepdims=True)


def codewords(languages: int) -> np.ndarray:
    """Codewords far apart in bits: every way to part up to six languages in two, else the best of some random
    draws with enough bits."""
    if languages < 2:
        return np.zeros((languages, 0), np.int8)
    if languages <= 6:
        columns = [c for c in itertools.product((-1, 1), repeat=languages) if c[0] == 1 and min(c) < 0]
        return np.array(columns, np.int8).T.reshape(languages, -1)
    rng = np.random.default_rng(0)
    bits = int(np.ceil(10 * np.log2(languages)))
    draws = [rng.choice(np.array([-1, 1], np.int8), (languages, bits)) for _ in range(50)]
    far = [(bits - d.astype(int) @ d.T + 2 * bits * np.eye(languages)).min() for d in draws]
    return draws[int(np.argmax(far))]


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of lower-cased ``texts`` (n-gram lengths x bytes) and the texts' offsets."""
    # Spaces at the end of each text keep its n-grams, which look backwards, apart from the next text's.
    reach = max(NGRAMS) - 1
    data, offsets = utf8_bytes(pc.binary_join_element_wise(
        pc.fill_null(pc.utf8_lower(texts), ""), " " * reach, ""))
    # Digits and ASCII signs say nothing about a language; they count as spaces.
    data = np.where((data < 128) & ((data < 97) | (data > 122)), 32, data).astype(np.uint32)
    padded = np.concatenate([np.full(reach, 32, np.uint32), data])
    hashed, found = np.zeros(len(data), np.uint32), []
    for n in range(max(NGRAMS)):
        hashed = (hashed + padded[reach - n:reach - n + len(data)] + np.uint32(1)) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if n + 1 in NGRAMS:
            found.append(hashed % np.uint32(FEATURES))
    return np.array(found).reshape(len(NGRAMS), -1), offsets


def train(docs: DataFrame) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of ``docs``. Rows without either are ignored."""
    rows = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    share = F.lit(1.0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, TRAINING_DOCUMENTS / n)).otherwise(share)
    thinned = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), FEATURES), np.int64)
        for batch in bounded(batches, limit=LOT):
            for texts in parts(batch.column(0), limit=LOT):
                features, offsets = ngram_features(texts)
                own = np.repeat([languages.index(x) for x in batch.column(1).to_pylist()], np.diff(offsets))
                for ids in features:
                    totals += np.bincount(own * FEATURES + ids, minlength=totals.size).reshape(totals.shape)
        for row, feature in [np.nonzero(totals)]:
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(feature), pa.array(totals[row, feature])],
                                             ["language", "feature", "n"])

    found = (thinned.select("text", "lang").repartition(16).mapInArrow(count, "language long, feature long, n long")
             .groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros((len(languages), FEATURES))
    totals[found.language.to_numpy(int), found.feature.to_numpy(int)] = found.n.to_numpy(float)

    codes = codewords(len(languages))
    shares = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True) if languages else totals
    weights, reliability = np.zeros((FEATURES, codes.shape[1]), np.float32), np.ones(codes.shape[1])
    for bit, code in enumerate(codes.T):
        one, other = shares[code > 0].mean(axis=0), shares[code < 0].mean(axis=0)
        weights[:, bit] = np.log(one / other)
        reliability[bit] = ((one - other) * weights[:, bit]).sum()  # how far apart the two sides are
    return LanguageModel(languages, codes, weights, reliability / max(reliability.sum(), 1e-9))


def identify(docs: DataFrame, model: LanguageModel, doubt: float = 0.2) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (the runner-up
    is within ``doubt``).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model learned no
    language. Repeated rows stay repeated and an empty table gives an empty result. Long texts are read part by part.
    """
    send_in_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES x bits, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in bounded(batches, "row.text", LOT):
            total, size = np.zeros((batch.num_rows, model.codewords.shape[1])), np.zeros(batch.num_rows)
            for texts in parts(batch.column("row").field("text"), limit=LOT):
                features, offsets = ngram_features(texts)
                size += np.diff(offsets)
                for ids in features:
                    total += sums_by_text(model.weights[ids], offsets)
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            second = np.zeros(batch.num_rows)
            if len(model.languages) == 1:
                best, score = np.zeros(batch.num_rows, int), np.ones(batch.num_rows)
            elif model.languages:
                # The evidence of a long text is spread over many n-grams that repeat each other.
                best, odds = model.decode(total / np.sqrt(np.maximum(size, 1))[:, None])
                ranked = np.sort(odds, axis=1)
                score, second = ranked[:, -1], ranked[:, -2]
            known = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & (best >= 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(~known | (score - second < doubt))],
                ["row", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").rlike(LETTER), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(run, T.StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double")
                           .add("ambiguous", "boolean"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, any columns, whose language can be told, with missing values of ``lang`` filled in. The
    model learns from the rows that have one; if none has, every text with a letter stays, without a language."""
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    found = identify(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[
        (F.coalesce(F.col("row").getField(c), "lang_pred") if c == "lang" else F.col("row").getField(c)).alias(c)
        for c in docs.columns])
