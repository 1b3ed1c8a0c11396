"""Corpus jobs over stored tables against plain Python, and the whole pipeline. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from almanac.llm import collocations, exact, neighbours, queries, search, sketches, texts, tokens

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SYLLABLES = "ka lo mi ru te Sa ño vé".split()


def made_up(seed, words):
    pick = random.Random(seed)
    return "".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 2))) + pick.choice([" ", " ", " ", "  ", ", ", ".\n", "\t", "-"])
                   for _ in range(words))


@pytest.fixture(scope="module")
def docs():
    """Nulls, texts without words, copies, frequent phrases, one long text, and a rare language."""
    rows = [(0, None, "en"), (1, "", None), (2, " ,.; ", "en"), (3, "One", "en"), (4, "<|endoftext|> it's O'K, <b>x</b> ½ ﬁn é", None)]
    rows += [(i, made_up(i % 40, 30 + i % 50), ["en", "de", None][i % 3]) for i in range(5, 120)]
    rows += [(120, made_up(1, 9000), "en"), (121, "new york city " * 40, "rare"), (122, "under the MIT license. CC by NC cc-by-nc", "en")]
    return rows


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, lang, ["a", "b", None][i % 3], len(t or "")) for i, t, lang in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    items = [(1, made_up(7, 12)), (2, None), (3, "sa sa unseen"), (3, "york"), (None, "ka-lo")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def strongest(docs, support, most):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in found.items():
        own = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        covered = {p[i:i + k] for p, a in own.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * own[p[i:i + k]]}
        ranked = []
        for p in own.keys() - covered:
            score, _, left, right = min((2_000_000 * own[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -own[p], " ".join(p).encode(), left, right))
        rows += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(rows)


@pytest.mark.parametrize("lot", [1 << 18, 500])
def test_collocations(spark, tables, docs, monkeypatch, lot):
    monkeypatch.setattr(collocations, "_LOT", lot)  # the long text is then read in pieces
    got = sorted(tuple(r) for r in queries.phrase_collocations(spark, tables).collect())
    assert got == strongest(docs, 30, 2000) and "rare" in {r[0] for r in got}
    few = collocations.collocations(texts.read_documents(spark, tables), support=7, most=5)
    assert sorted(tuple(r) for r in few.collect()) == strongest(docs, 7, 5)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string, n int")).collect() == []
    assert collocations.collocations(spark.createDataFrame([(None, None)], "lang string, text string")).collect() == []


def test_many_small_partitions_do_not_repeat_frequent_phrases(spark, monkeypatch):
    counted, count = [], collocations._count_exactly
    monkeypatch.setattr(collocations, "_count_exactly",
                        lambda docs, filters: counted.append(docs.rdd.getNumPartitions()) or count(docs, filters))
    docs = spark.range(0, 64, 1, 64).select(F.lit("en").alias("lang"), F.lit("one two").alias("text"))
    got = {(r.phrase, r.n) for r in collocations.frequent_phrases(docs).collect()}
    assert got == {(None, 128), ("one", 64), ("two", 64), ("one two", 64)}
    assert counted == [spark.sparkContext.defaultParallelism]


def best_documents(docs, items, most):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = {i: Counter(terms(t)) for i, t, _ in docs}
    n = sum(bool(c) for c in counts.values())
    size = {i: c.total() for i, c in counts.items()}
    holding = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        ranked = []
        for i, own in counts.items():
            m = 75 + 25 * size[i] * n // sum(size.values())
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text))
            ranked += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("table,read,block", [(12_000_000, 32, 1000), (1, 1, 2)])
def test_search(spark, tables, docs, monkeypatch, table, read, block):
    monkeypatch.setattr(search, "TABLE_SIZE", table)
    monkeypatch.setattr(search, "FIRST_READ", read)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", block)
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    got = sorted((tuple(r) for r in queries.search_benchmark(spark, tables).collect()), key=str)
    assert got == best_documents(docs, items, 20)


def test_search_with_nothing_to_find(spark):
    some, none = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string"), "doc_id long, text string"
    items = spark.createDataFrame([(1, "b"), (2, "c")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search.search(some, items).orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 1), (1, 3, None)]
    assert search.search(spark.createDataFrame([], none), items).collect() == []
    assert search.search(some, items.limit(0)).collect() == []


@pytest.mark.parametrize("shard,capacity", [(2_000_000, 2048), (3000, 64)])
def test_neighbour_packing(spark, tables, docs, monkeypatch, shard, capacity):
    monkeypatch.setattr(neighbours, "SHARD_TOKENS", shard)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces, windows = defaultdict(list), defaultdict(list)
    if capacity == 2048:
        rows = queries.pack_neighbours(spark, tables).collect()
    else:
        rows = neighbours.pack_with_neighbours(
            texts.read_documents(spark, tables), tokens.tokenizer_file("word_bpe_49k.json"), 1, capacity).selectExpr("*", "crc32(ids) as ids_crc32").collect()
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(docs)
    for i, text, _ in docs:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in windows.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(own)]
        assert ends[-1] == capacity or ends[-1] < capacity and ends[-1] & (ends[-1] - 1) == 0


def test_windows_hold_similar_documents():
    # Two kinds of documents without a common token, dealt in turn: every window but one holds a single kind.
    pick = np.random.default_rng(3)
    kinds = [pick.integers(0, 300, 40) + 1000 * (i % 2) for i in range(200)]
    pieces = neighbours.fill_windows(np.concatenate(kinds).astype(np.uint32), np.arange(40, 8001, 40), 400)
    mixed = Counter(len({doc % 2 for doc, _, _, window, _ in pieces if window == w}) for w in {p[3] for p in pieces})
    assert mixed[1] >= 0.8 * mixed.total()


def test_near_duplicate_components(spark, tables, docs):
    def simhash(text):
        words = (text or "").translate(LOWER)
        words = re.findall(r"[^\x20\x09-\x0D]+", words)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: simhash(t) for i, t, _ in docs}
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, tables).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_licence_places(spark, tables, docs):
    phrases = ["under the mit license", "apache license version 2", "cc by nc"]
    for r in queries.license_mentions(spark, tables).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (docs[r.doc_id][1] or "").translate(LOWER))
        places = sorted(i for p in phrases for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), *((places[0], places[-1]) if places else (None, None)))


def test_sketches_estimate_exact_containment(spark, tables):
    rows = [r for r in sketches.sketch_edits(texts.read_documents(spark, tables)).collect() if r.n_chars > 150]
    source = {r.doc_id: r.text for r in texts.read_documents(spark, tables).collect()}

    def pairs(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return set(zip(words, words[1:]))

    gaps = []
    for r in rows:
        one, other = pairs(source[r.doc_id]), pairs(r.edited)
        gaps.append(abs(r.near_edited - len(one & other) / min(len(one), len(other))))
    assert np.mean(gaps) < 0.1 and max(gaps) < 0.4


def test_pipeline(spark, tables, docs):
    placed = corpus_pipeline.run(spark, tables).collect()
    kept = {r.doc_id for r in placed}
    # Texts without letters go, and of equal texts one stays; others are all there unless the mix leaves them out.
    assert kept and kept.isdisjoint({0, 1, 2})
    normal = [(docs[i][1] or "").translate(LOWER) for i in kept]
    assert len(set(normal)) == len(normal)
    at = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 1024


@pytest.mark.parametrize("large", [1000, 10])
def test_groups_of_exact_copies(spark, tables, docs, monkeypatch, large):
    monkeypatch.setattr(exact, "LARGE_GROUPS", large)  # with 10, nearly all groups are small ones
    groups = defaultdict(list)
    for i, text, _ in docs:
        groups[(text or "").translate(LOWER)].append(i)
    expected = [(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids]
    assert sorted(tuple(r)[:5] for r in queries.exact_copies(spark, tables).collect()) == sorted(expected)


def test_mix_of_sources(spark, tables, docs):
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _ in docs}
    source = {i: ["a", "b", None][i % 3] for i in sizes}
    total = Counter()
    for i, n in sizes.items():
        total[source[i]] += n
    # The share grows until the targets, each held at three times its source, add up to all words.
    low, high = 0.0, 3.0 * sum(total.values())
    for _ in range(100):
        share = (low + high) / 2
        targets = {s: min(3 * total[s], weight * share) for s, weight in (("a", 1), ("b", 2), (None, 3))}
        low, high = (share, high) if sum(targets.values()) < sum(total.values()) else (low, share)
    got = queries.mix_sources(spark, tables).collect()
    assert {r.doc_id: r["size"] for r in got} == sizes and len(got) == len(sizes)
    taken = Counter()
    for r in got:
        assert r.source_size == total[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.taken == sum(t.words for t in r.taken_by_shard) <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
