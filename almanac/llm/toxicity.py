"""Toxicity scoring by a classifier that must not care which group of people a sentence mentions.

The classifier is a logistic regression on the words of a text and their beginnings. While it learns, identity
terms of the labelled texts are swapped for others of the same kind ("women" for "men"), and any change of the
score that this brings is penalised. So a group's name earns no weight even where toxic examples mention it often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.texts import bounded, utf8_bytes

#: Hashed features; word beginnings (in bytes) that are features beside the whole word.
FEATURES, BEGINNINGS, LONGEST = 1 << 20, (4, 5, 6, 7, 8), 16
#: Bytes of the n-grams that cover longer runs of letters, as in writing without spaces.
PARTS = (6, 9)
#: Labelled documents of either kind to learn from, about: more are thinned evenly by a hash of their id.
TOXIC_DOCUMENTS, OTHER_DOCUMENTS = 3000, 6000
#: Features that differ most between the two kinds; only these get weights.
CHOSEN = 4096

#: Terms that may stand for each other in a sentence, by kind.
IDENTITY_TERMS = [
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("mothers", "fathers"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("africans", "europeans", "asians", "americans"), ("mexicans", "canadians"), ("immigrants", "locals"),
    ("disabled", "deaf", "blind"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
]
_NEXT = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
_TERM = re.compile(rf"\b({'|'.join(sorted(_NEXT, key=len, reverse=True))})\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """``text`` with every identity term replaced by the next one of its kind."""
    return _TERM.sub(lambda m: _NEXT[m[0].lower()], text)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of lower-cased words as (text, feature) pairs, repeats included."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[\p{Z}\p{P}]", " ")
    data, offsets = utf8_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), " ", ""))
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    edges = np.diff(np.concatenate([[False], letter, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    length = np.minimum(ends - starts, LONGEST)
    hashed, rows, found = np.zeros(len(starts), np.uint32), [], []
    long = ends - starts > LONGEST
    if long.any():
        sizes = (ends - starts)[long]
        at = np.concatenate([np.arange(a, b) for a, b in zip(starts[long], ends[long])])
        left, own = np.repeat(ends[long], sizes) - at, np.repeat(owner[long], sizes)
        first = data[at] & 0xC0 != 0x80  # of a character
        for n in PARTS:
            inside = first & (left >= n)
            part = np.zeros(inside.sum(), np.uint32)
            for k in range(n):
                part = (part + data[at[inside] + k] + np.uint32(1)) * np.uint32(0x9E3779B1)
                part ^= part >> np.uint32(15)
            rows.append(own[inside])
            found.append((part * np.uint32(0x85EBCA77)) >> np.uint32(12))
    for n in range(LONGEST):
        if not len(starts):
            break
        hashed = (hashed + data[starts + n] + np.uint32(1)) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        whole = length == n + 1
        rows.append(owner[whole])
        found.append((hashed[whole] * np.uint32(0x85EBCA77)) >> np.uint32(12))
        if n + 1 in BEGINNINGS:
            rows.append(owner)
            found.append(hashed >> np.uint32(12))
        starts, owner, length, hashed = (x[~whole] for x in (starts, owner, length, hashed))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic. A feature counts once for each text."""
        rows, features = word_features(texts)
        telling = self.weights[features] != 0
        pairs = np.unique(rows[telling] * FEATURES + features[telling])
        total = np.bincount(pairs // FEATURES, self.weights[pairs % FEATURES], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray, fairness: float = 5.0, sparsity: float = 5e-4,
        rounds: int = 400) -> ToxicityModel:
    """Learns from labelled ``texts``; ``fairness`` weighs the squared change of a score when identities are swapped.
    Without examples of both kinds every text scores the share of toxic ones."""
    pairs = _distinct_features(texts)
    swapped = [(i, swap_identities(t)) for i, t in enumerate(texts)]
    swapped = [(i, t) for i, t in swapped if t != texts[i]]
    return fit_features(pairs, toxic, np.array([i for i, _ in swapped], np.int64),
                        _distinct_features([t for _, t in swapped]), fairness, sparsity, rounds)


def _distinct_features(texts: list[str]) -> np.ndarray:
    if not texts:
        return np.zeros(0, np.int64)
    rows, features = word_features(pa.array(texts, pa.string()))
    return np.unique(rows * FEATURES + features)


def fit_features(pairs: np.ndarray, toxic: np.ndarray, swapped: np.ndarray, swapped_pairs: np.ndarray,
                 fairness: float, sparsity: float, rounds: int) -> ToxicityModel:
    """``fit`` on features: ``pairs`` hold row * FEATURES + feature, ``swapped_pairs`` likewise for the swapped
    forms of the rows ``swapped``. Proximal gradient steps with momentum keep most weights at zero."""
    n, share = len(toxic), float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3)) if len(toxic) else 0.0
    if not 0 < toxic.sum() < n:
        return ToxicityModel(np.zeros(FEATURES), float(np.log(max(share, 1e-6) / (1 - share))))
    rows, features = pairs // FEATURES, pairs % FEATURES
    inside = np.bincount(features, toxic[rows], FEATURES) / toxic.sum()
    outside = np.bincount(features, 1 - toxic[rows], FEATURES) / (n - toxic.sum())
    contrast = np.abs(inside - outside) / np.sqrt(inside + outside + 1e-12)
    chosen = np.argsort(-contrast, kind="stable")[:CHOSEN]
    slot = np.full(FEATURES, -1)
    slot[chosen] = np.arange(CHOSEN)

    own = slot[features] >= 0
    rows, columns = rows[own], slot[features[own]]
    # Difference between each swapped form and its original, as rows of their own.
    place = np.full(n, -1)
    place[swapped] = np.arange(len(swapped))
    other_rows, other = swapped_pairs // FEATURES, slot[swapped_pairs % FEATURES]
    mine = place[rows] >= 0
    change_rows = np.concatenate([other_rows[other >= 0], place[rows[mine]]])
    change_columns = np.concatenate([other[other >= 0], columns[mine]])
    sign = np.concatenate([np.ones((other >= 0).sum()), -np.ones(mine.sum())])
    pull = fairness / max(len(swapped), 1)

    def gradient(w: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        score = np.bincount(rows, w[columns], n) + bias
        miss = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / n
        shift = np.bincount(change_rows, sign * w[change_columns], len(swapped))
        return (np.bincount(columns, miss[rows], CHOSEN)
                + pull * np.bincount(change_columns, sign * shift[change_rows], CHOSEN)), miss.sum()

    # Largest curvature by power iteration gives a step that is safe.
    v = np.full(CHOSEN, 1.0)
    for _ in range(20):
        v /= np.linalg.norm(v)
        score, shift = np.bincount(rows, v[columns], n), np.bincount(change_rows, sign * v[change_columns], len(swapped))
        v = (np.bincount(columns, score[rows], CHOSEN) / (4 * n)
             + pull * np.bincount(change_columns, sign * shift[change_rows], CHOSEN))
    step = 1 / (1.1 * np.linalg.norm(v) + 0.3)

    w = ahead = np.zeros(CHOSEN)
    bias = ahead_bias = float(np.log(share / (1 - share)))
    for k in range(rounds):
        slope, slope_bias = gradient(ahead, ahead_bias)
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        moved_bias = ahead_bias - step * slope_bias
        ahead, ahead_bias = moved + k / (k + 3) * (moved - w), moved_bias + k / (k + 3) * (moved_bias - bias)
        w, bias = moved, moved_bias
    weights = np.zeros(FEATURES)
    weights[chosen] = w
    return ToxicityModel(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1. Rows without text,
    id or mark are ignored."""
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, TOXIC_DOCUMENTS / max(counts.get(1, 0), 1))).otherwise(
        min(1.0, OTHER_DOCUMENTS / max(counts.get(0, 0), 1)))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = batch.column(1).to_pylist()
            swapped = [swap_identities(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([(_distinct_features([t]) if t is not None else None) for t in form],
                                             pa.list_(pa.int32()))
                                    for form in (texts, [s if s != t else None for s, t in zip(swapped, texts)]))],
                ["toxic", "features", "swapped"])

    # The thinned labels are a few thousand rows whatever the corpus, so the texts need no shuffle.
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(marked), "doc_id")
            .select(F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(run, "toxic int, features array<int>, swapped array<int>").toArrow())
    toxic = rows.column("toxic").to_numpy().astype(float)
    has_swap = np.flatnonzero(rows.column("swapped").is_valid().to_numpy())

    def pairs(column: pa.ChunkedArray) -> np.ndarray:
        lists = column.combine_chunks()
        owner = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
        return owner * FEATURES + pc.list_flatten(lists).to_numpy()

    return fit_features(pairs(rows.column("features")), toxic, has_swap, pairs(rows.column("swapped").drop_null()),
                        5.0, 5e-4, 400)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1, higher is more likely toxic). A null or empty text scores
    what a text without telling words does. Repeated rows stay repeated, an empty table gives an empty result, and
    other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per feature, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1)))],
                                             ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
