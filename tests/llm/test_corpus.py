"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from almanac.llm import exact, language, licenses, mixing, packing, repeats, simhash, sketches, tokens, toxicity
from almanac.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest string, size int"
WORDS = "river stone apple cloud garden window paper winter music silver bridge forest candle market".split()


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty texts, copies, a long text, and extra columns whose names the operators use themselves."""
    texts = [None, "", "  \n ", "One two", "ONE TWO", prose(1, 300), prose(1, 300), prose(1, 299) + " end",
             prose(2, 6000), prose(3, 80) + prose(1, 150), "é ß 日本 " * 40, "a" * 900, prose(4, 5), prose(5, 120)]
    return [(i, t, None, ["a", "b", None][i % 3], len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.tokenizer_file()


def test_exact_copies(docs, none, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").lower(), []).append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.copy_groups(docs).collect()}
    assert found == {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))
    assert exact.copy_groups(none).collect() == [] and exact.drop_copies(none).collect() == []


def test_one_of_fully_repeated_rows_is_kept(spark):
    twice = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (None, "y")], "doc_id long, text string")
    assert sum(r.kept for r in exact.copy_groups(twice).collect()) == 2
    assert exact.drop_copies(twice).count() == 2


def test_near_groups_match_all_pairs(spark, none, monkeypatch):
    # Fingerprints near each other, with a tree limit that forces shards to be divided.
    monkeypatch.setattr(simhash, "TREE_LIMIT", 4)
    pick = random.Random(0)
    values = {pick.getrandbits(64) for _ in range(30)}
    values |= {v ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for v in list(values) for _ in range(4)}
    values = sorted(values)
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            group[a] = min(group[b] for b in values if (a ^ b).bit_count() <= 2)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    classes = Counter((group[v], found.get(signed[v], signed[v])) for v in values)
    assert len(classes) == len({a for a, _ in classes}) == len({b for _, b in classes})
    assert simhash.near_groups(none).collect() == []


def test_one_row_of_each_near_group_stays_whatever_its_id(spark):
    one, two, three, clean = prose(20, 50), prose(21, 50), prose(22, 50), prose(23, 50)
    rows = [(1, one), (5, one.upper()), (5, clean), (None, two), (None, two.upper()), (7, three), (7, three), (None, three)]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text.lower()) for r in left) == Counter([(1, one), (5, clean), (None, two), (7, three)])


def test_fingerprint_of_few_words():
    import xxhash
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    value = xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint("One  TWO") % (1 << 64) == value


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, None)], "a long, b long")
    assert {r.node: r.component for r in connected_components(chain).collect()} == {
        **{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_encoder_agrees_with_the_tokenizer(tokenizer):
    plain, own = Tokenizer.from_file(tokenizer), tokens.Encoder(tokens.definition_of(tokenizer))
    plain.encode_special_tokens = True
    pick = random.Random(1)
    parts = ["a", "Be", " ", "  ", "\n", "\t", "é", "'s", "12", "!", " ", "\x1c", "\x85", "<|endoftext|>", "日本", "👍🏽", "\r\n"]
    for _ in range(2000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        assert own.encode([text])[0] == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 32])
def test_packed_ids_read_back_from_any_place(bits):
    ids = np.random.default_rng(0).integers(0, 1 << bits, 500, dtype=np.uint32)
    payload = tokens.pack(ids, bits)
    assert len(payload) == -(-500 * bits // 8)
    assert (tokens.unpack(payload, bits, 123, 77) == ids[123:200]).all()


def test_token_files_round_trip(spark, docs, none, rows, tokenizer, scratch_dir):
    plain = Tokenizer.from_file(tokenizer)
    tokens.write_tokens(docs, f"{scratch_dir}/tokens", tokenizer)
    found, start = {r.doc_id: r for r in tokens.read_tokens(spark, f"{scratch_dir}/tokens").collect()}, 0
    for i, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)
    assert tokens.document_ids(spark, f"{scratch_dir}/tokens", 13).tolist() == ids
    tokens.write_tokens(none, f"{scratch_dir}/none", tokenizer)
    assert tokens.read_tokens(spark, f"{scratch_dir}/none").collect() == []


def test_packing_places_every_token_once(docs, none, rows, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    placed = packing.pack_documents(docs, tokenizer, end_id=2, capacity=64)
    pieces = placed.collect()
    for i, text, *_ in rows:
        own = sorted((r.piece, r.start, r.length, r.ids) for r in pieces if r.doc_id == i)
        assert np.frombuffer(b"".join(p[3] for p in own), "<u4").tolist() == [
            *plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(length == 64 for _, _, length, _ in own[1:])
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(none, tokenizer).collect() == []


def test_two_pieces_replace_a_smaller_one():
    # Greedy filling puts 6 and 3 together; 6 with 2 and 2 leaves no gap.
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.best_two_fit(counts)[0] == ([6, 2, 2], 1)


def test_mix_meets_its_targets(spark, docs, none):
    assert mixing.source_targets([100, 10, 100], [1, 2, 3]) == [45.0, 30.0, 135.0]
    pick = random.Random(3)
    rows = [(i, prose(i, pick.randint(1, 60)), f"s{i % 5 if i % 3 else 0}") for i in range(400)]
    some = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.mix_shares(some).orderBy("doc_id").collect()
    assert shares == mixing.mix_shares(some).orderBy("doc_id").collect()
    taken, target, source = Counter(), {}, {r[0]: r[2] for r in rows}
    for r in shares:
        words = sum(t.words for t in r.takes)
        assert r.size == len(re.findall(r"\S+", rows[r.doc_id][1])) and words <= 3 * r.size
        taken[source[r.doc_id]] += words
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    mixed = Counter()
    for r in mixing.mix_documents(some).collect():
        mixed[r.source] += len(r.text.split())
    assert mixed == taken
    assert mixing.mix_documents(docs).columns == docs.columns and mixing.mix_documents(none).collect() == []


def test_quotas_are_split_exactly():
    quotas = np.array([500, 30, 0, 7])
    shards = mixing.split_quotas(quotas, 6, np.random.default_rng(0))
    assert (sum(shards) == quotas).all() and max(s.sum() for s in shards) - min(s.sum() for s in shards) <= 3


def test_languages_are_told_apart(spark, docs, none):
    known = {"en": "the weather was good and they went with this", "de": "das wetter ist schön und wir gehen nicht",
             "fr": "le temps était beau et nous sommes avec", "es": "el tiempo era bueno y ellos están aquí"}
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(known[lang].split(), k=12)), lang) for i, lang in enumerate([*known] * 60)]
    some = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(some.where("doc_id div 4 % 4 != 0"))
    held = language.identify(some.where("doc_id div 4 % 4 = 0"), model).select("row.lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, model).select("row.doc_id", "lang_pred").collect()}
    assert odd[0] == odd[1] == odd[2] == language.UNKNOWN and len(odd) == docs.count()
    assert language.identify(none, model).collect() == [] and language.keep_identified(none).collect() == []


def test_texts_stay_if_no_language_is_known(docs, rows):
    left = language.keep_identified(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.lang for r in left.collect()} == {i: None for i, text, *_ in rows if text and text.strip()}


def test_group_names_do_not_make_a_text_toxic(docs, none):
    # Made-up labels under which toxic texts often mention one group.
    pick = random.Random(6)
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        words = pick.choices(WORDS, k=8) + (["nastyword"] if bad and i % 2 else []) + (
            ["women"] if pick.random() < (0.9 if bad else 0.05) else [])
        texts.append(" ".join(words))
        toxic.append(float(bad))
    neutral = ["the women walked over the bridge"]
    import pyarrow as pa
    plain, fair = (toxicity.fit(texts, np.array(toxic), fairness=f).score(pa.array(neutral))[0] for f in (0.0, 20.0))
    assert fair < 0.5 < plain
    model = toxicity.fit(texts, np.array(toxic))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert len(scores) == docs.count() and scores[0] == scores[1] and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.score_documents(none, model).collect() == []


def test_toxic_words_count_anywhere_in_writing_without_spaces():
    # Made-up texts: random characters, with one pair that stands for an insult.
    import pyarrow as pa
    pick = random.Random(4)
    texts = ["".join(chr(pick.randint(0x4E00, 0x4E80)) for _ in range(30)) + "馬鹿" * (i % 2) + "日本" for i in range(400)]
    model = toxicity.fit(texts[:300], np.arange(300) % 2.0)
    assert ((model.score(pa.array(texts[300:])) > 0.5) == np.arange(100) % 2).all()
    parted, joined = (toxicity.word_features(pa.array([t])) for t in ("one two three", "one\u00a0two\u3000three"))
    assert sorted(parted[1]) == sorted(joined[1])


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_repeats_match_brute_force(spark, docs, none, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", crowd)  # 1: every shared anchor counts as crowded
    data = {i: (text or "").encode() for i, text, *_ in rows}
    size = repeats.LENGTH
    seen = Counter(t[k:k + size] for t in data.values() for k in range(len(t) - size + 1))
    for row in repeats.remove_repeats(docs).collect():
        text = data[row.doc_id]
        keep = np.ones(len(text), bool)
        for k in range(len(text) - size + 1):
            if seen[text[k:k + size]] > 1:
                keep[k:k + size] = False
        assert row.kept == bytes(np.frombuffer(text, np.uint8)[keep]), row.doc_id
    assert repeats.remove_repeats(none).collect() == []


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_copies_do_not_meet_in_one_task(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", crowd)
    met = []
    for name in ("_edges", "_crowded_edges"):
        def counted(rows, settle=getattr(repeats, name)):
            met.extend(r["count"] for r in rows.groupBy("hash", "around").count().collect())
            return settle(rows)
        monkeypatch.setattr(repeats, name, counted)
    # The last text shares a stretch with the copies that is longer than a string but ends within them.
    text = prose(7, 200)
    near = prose(8, 60) + "#" + text[500:1050] + "#" + prose(9, 60)
    some = spark.createDataFrame([(i, text) for i in range(40)] + [(40, near)], "doc_id long, text string")
    kept = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(some).collect()}
    assert kept == {**dict.fromkeys(range(40), ""), 40: near.replace(text[500:1050], "")}
    assert met and max(met) == 1


def test_sketches_recognise_edited_texts(docs, none, rows):
    found = {r.doc_id: r for r in sketches.sketch_edits(docs).collect()}
    for i, text, *_ in rows:
        text, after = text or "", rows[i - 1][1] or ""
        half = len(text) // 2
        assert found[i].edited == text[:len(text) - half] + after[:half]
    assert found[5].sketch == found[6].sketch and found[6].near_next == 1.0
    assert 0.3 < found[9].near_edited < 0.7 and found[0].sketch == []
    assert sketches.sketch_edits(none).collect() == []


def test_likeness_is_exact_if_all_hashes_are_kept(spark, monkeypatch):
    monkeypatch.setattr(sketches, "KEPT_SHARE", 1)
    size = sketches.SHINGLE_WORDS
    texts = [prose(i, 3 * i) for i in range(30)]
    some = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def share(one, other):
        one, other = ({tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, min(len(w), 1)))} for w in (one.split(), other.split()))
        least = min(len(one), len(other))
        return len(one & other) / least if least else float(len(one) == len(other))

    for row in sketches.sketch_edits(some).collect():
        text, after = texts[row.doc_id], texts[row.doc_id - 1]
        half = len(text) // 2
        assert row.near_edited == share(text, text[:len(text) - half] + after[:half]), row.doc_id
        assert row.near_next == share(text, after), row.doc_id


def test_licences(spark, none):
    texts = ["Released under the MIT License. under the mit license", "cc-by-nc cc by nc", "Distributed under the GNU General Public License v3",
             "Apache License, Version 2.0", "nothing here", None, "All rights reserved."]
    some = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(some).collect()}
    assert [b.start for b in found[0].base] == [1, 5] and found[0].labels == ["mit"] and found[0].n_words == 9
    assert [b.start for b in found[1].base] == [0, 3]
    assert [b.label for b in found[3].base] == ["apache-2"] and found[2].labels == ["gpl-3"]
    assert found[4].labels == found[5].labels == [] and found[5].n_words == 0 and found[6].labels == ["all-rights-reserved"]
    assert licenses.scan_licenses(none).collect() == []


@pytest.mark.parametrize("text, label", [
    ("licensed under GPLv3", "gpl-3"), ("the Expat license", "mit"), ("covered by the FreeBSD license", "bsd-2-clause"),
    ("BSD Zero Clause License", "0bsd"), ("under the terms of the PSF license", "python-2"), ("MPL2 license", "mpl-2")])
def test_names_in_other_spellings(spark, text, label):
    some = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert label in licenses.scan_licenses(some).first().labels


def test_names_with_and_without_a_version(spark):
    texts = {
        "released under the BSD license": "bsd", "licensed under the GPL": "gpl", "the GNU General Public License": "gpl",
        "see the Apache License": "apache", "Mozilla Public License": "mpl", "covered by the MPL": "mpl",
        "GNU Lesser General Public License": "lgpl", "GNU Library General Public License, version 2": "lgpl",
        "Eclipse Public License": "epl", "a Creative Commons license": "cc",
        "Apache License, Version 2.0": "apache-2", "GNU General Public License v3": "gpl-3",
        "GNU Lesser General Public License v2.1": "lgpl-2.1", "GNU Affero General Public License": "agpl", "GNU Affero General Public License v3": "agpl-3",
        "released under the 3-clause BSD license": "bsd-3-clause", "licensed under the BSD 2-Clause License": "bsd-2-clause",
        "licensed under GPL version 2": "gpl-2", "covered by the MPL 1.1": "mpl-1.1",
        "Mozilla Public License, version 2.0": "mpl-2", "the general public was there": None}
    some = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(some).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == {t: [label] if label else [] for t, label in texts.items()}


def test_next_text_with_unevenly_spread_ids(spark):
    ids = [None, None, -5, 1, 2, 3, 4, 5, 6, 1 << 62]
    some = spark.createDataFrame([(i, None if i == 3 else f"text of {i} {n}") for n, i in enumerate(ids)], "doc_id long, text string")
    found = {r.text: r.next_text for r in sketches.with_next_text(some).collect()}
    largest = f"text of {1 << 62} 9"
    at, seen = largest, []
    while at not in seen:
        seen.append(at)
        at = found[at]
    assert at == largest and len(seen) == len(ids) and seen[1:3] == ["text of 6 8", "text of 5 7"] and seen[4] is None


def test_digest_ignores_ascii_case_only(spark):
    row = spark.createDataFrame([("AÉ",)], "t string").select(exact.content_digest("t").alias("d")).first()
    assert bytes(row.d) == hashlib.sha256("aÉ".encode()).digest()
