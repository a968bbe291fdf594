"""Operators on documents against plain Python versions, odd rows included."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from xxhash import xxh64_intdigest

from bundleflat.llm import byte_bpe, decontamination, sharding, simhash_dedup, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, "s", 0) for k, t in enumerate(texts)], DOCS)


def words_of(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def report_by_hand(text, items):
    words, hit, found = words_of(text), set(), []
    for item, said in items:
        own = words_of(said)
        n = min(10, len(own))
        grams = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
        places = [k for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in grams]
        hit |= {k + step for k in places for step in range(n)}
        found += [str(item)] if places else []
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 400])
def test_contamination_equals_a_search_by_hand(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    texts = [
        f"before {PASSAGE.upper()}, after", PASSAGE, PASSAGE[4:], "Kurz ÄRGER gut", None, "", "...", PASSAGE,
        f"{PASSAGE} and {PASSAGE}", "one two three", "ärger", f"x-{PASSAGE.replace(' ', '...')}-y", "word " * 30_000 + PASSAGE,
    ]
    items = [(7, PASSAGE), (10, "Ärger"), (9, None), (2, "  "), (7, PASSAGE), (3, "kurz"), (11, PASSAGE + " more")]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination_report(docs, benchmark).collect()}
    unique = list(dict.fromkeys(items))
    assert found == {k: report_by_hand(t, unique) for k, t in enumerate(texts)}
    clean = {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()}
    assert clean == {k for k, row in found.items() if not row[-1]}


def test_a_short_benchmark_item_removes_only_documents_it_covers(spark):
    docs = documents(spark, ["Yes.", "yes, we went to the market and came home late", f"so {PASSAGE} and much more " + "text " * 50, "no"])
    benchmark = spark.createDataFrame([(1, "yes"), (2, PASSAGE)], "item_id bigint, text string")
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {1, 3}
    report = decontamination.contamination_report(docs, benchmark).collect()
    assert {r.doc_id for r in report if r.contaminated} == {0, 1, 2}


def test_empty_tables_and_removed_spans(spark):
    docs = documents(spark, [f"Keep, {PASSAGE}. This too!", "all clean", None])
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    none = benchmark.where("false")
    assert not any(r.contaminated for r in decontamination.contamination_report(docs, none).collect())
    assert decontamination.contamination_report(docs.where("false"), benchmark).count() == 0
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(docs, benchmark).collect()}
    assert cut == {0: "Keep, This too!", 1: "all clean", 2: None}


def test_shards_are_stable_gapless_and_grow_by_one(spark):
    rows = spark.createDataFrame([(k if k else None, "t" * (k % 7), "x") for k in range(3000)] + [(5, None, "x")] * 40, "doc_id bigint, text string, shard string")
    found = sharding.shard_documents(rows).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = sum(r.grown_shard == 16 for r in found)
    assert 0.5 < moved / (len(found) / 17) < 1.5
    assert len({r.shard for r in found if r.doc_id == 5}) == 1
    assert {(r.size, r.text_crc32) for r in found if r.doc_id == 1003} == {(3, zlib.crc32(b"tt"))}
    assert sharding.shard_documents(rows.where("false")).count() == 0


def test_jump_hash_reaches_every_shard_of_many(spark):
    keys = spark.range(20_000).select(sharding.jump_hash("id", 1000).alias("a"), sharding.jump_hash("id", 1001).alias("b"))
    rows = keys.collect()
    assert len({r.a for r in rows}) == 1000 and all(r.b in (r.a, 1000) for r in rows)


def test_tokens_equal_another_implementation(spark):
    texts = ["It's  two\n\n lines ", None, "", "a" * 5000, "日本 текст 🙂 ½ x²", "<|endoftext|>", "the thth ndting\t\t", "\x00\x7f"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    docs = documents(spark, texts)
    for r in byte_bpe.token_report(docs).collect():
        ids = np.array(other.encode_ordinary(texts[r.doc_id] or ""), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    encoded = byte_bpe.encode_documents(docs)
    assert {r.doc_id: r.text for r in byte_bpe.decode_documents(encoded).collect()} == {k: t or "" for k, t in enumerate(texts)}


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    grams = [" ".join(words[k : k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints, distance=4):
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    label[a], changed = label[b], True
    return label


def test_near_documents_equal_a_search_by_hand(spark):
    rng = np.random.default_rng(1)
    base = [" ".join(f"w{n}" for n in rng.integers(0, 500, 120)) for _ in range(12)]
    texts = base + [t.replace("w7 ", "W8 ") for t in base] + [t + " end" for t in base] + [base[0], None, "", " \t", "x", "X"]
    prints = {k: fingerprint_by_hand(t) for k, t in enumerate(texts)}
    found = {r.doc_id: r for r in simhash_dedup.group_near_documents(documents(spark, texts)).collect()}
    assert {k: int(r.fingerprint, 16) for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == components_by_hand(prints)
    kept = {r.doc_id for r in simhash_dedup.keep_one_of_each(documents(spark, texts)).collect()}
    assert kept == set(components_by_hand(prints).values())
    assert simhash_dedup.group_near_documents(documents(spark, texts).where("false")).count() == 0


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_null(spark):
    rng = np.random.default_rng(6)
    a, b, c, d = (" ".join(f"w{n}" for n in rng.integers(0, 500, 120)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c), (1, d), (4, None), (4, None)]
    docs = spark.createDataFrame([(k, t, None, "s", 0) for k, t in rows], DOCS)
    kept = Counter((r.doc_id, r.text) for r in simhash_dedup.keep_one_of_each(docs).collect())
    assert kept == Counter([(1, a), (3, b), (None, c), (1, d), (4, None)])
    # One id with two texts, one of them a copy: the other text stays.
    docs = spark.createDataFrame([(k, t, None, "s", 0) for k, t in [(1, a), (2, a), (2, b)]], DOCS)
    assert {(r.doc_id, r.text) for r in simhash_dedup.keep_one_of_each(docs).collect()} == {(1, a), (2, b)}


def test_near_fingerprints_are_all_connected(spark, monkeypatch):
    rng = np.random.default_rng(2)
    codes = {int(c) for c in rng.integers(0, 1 << 63, 60)}
    for code in list(codes):  # chains of codes, each a few bits from the last
        for _ in range(6):
            for bit in rng.integers(0, 64, rng.integers(1, 6)):
                code ^= 1 << int(bit)
            codes.add(code)
    prints = dict(enumerate(sorted(codes)))
    rows = spark.createDataFrame([(k, c - (1 << 64) if c >> 63 else c) for k, c in prints.items()], "id bigint, fingerprint bigint")
    for limit in (20_000, 3):  # a limit of 3 splits almost every shard
        monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", limit)
        links = simhash_dedup.fingerprint_links(rows).where("src <> dst")
        groups = {r.id: r.component for r in simhash_dedup.group_links(links).collect()}
        assert {k: groups.get(k, k) for k in prints} == components_by_hand(prints)


def test_toxic_documents_are_found_on_held_out_rows(spark):
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for k in range(1500):
        words = [f"w{n}" for n in rng.integers(0, 400, 40)]
        toxic = int(k % 5 == 0)
        if toxic:  # made-up insults
            words[10:10] = [f"grumbl{rng.integers(0, 9)}", "vile"]
        rows.append((k, " ".join(words), "xy" if k % 2 else None, "s", 0))
        labels.append((k, toxic))
    rows += [(9001, None, None, None, None), (9002, "", "xy", "s", 0)]
    docs, marked = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    found = toxicity.score_documents(docs, marked).collect()
    held = [(r.predicted, int(r.doc_id % 5 == 0)) for r in found if r.held_out and r.doc_id < 9000]
    outcome = Counter(held)
    assert outcome[1, 1] > 0.9 * (outcome[1, 1] + outcome[0, 1]) and outcome[1, 0] < 0.03 * len(held)
    assert all(0 <= r.score <= 1 for r in found) and len(found) == len(rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert toxicity.drop_toxic(docs, marked.where("toxic = 0")).count() == len(rows)  # nothing to learn from


def test_a_small_training_sample_does_not_loosen_the_threshold(spark):
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for k in range(3000):
        words = [f"w{n}" for n in rng.integers(0, 50, 20)]
        toxic = int(k % 10 == 0)
        if toxic or k % 10 in (3, 6, 9):  # made-up insults; the mild one is in a third of clean texts too
            words[5:5] = ["vile"]
        if toxic and k % 20 == 0:
            words[9:9] = ["grumbler"]
        rows.append((k, " ".join(words), "xy", "s", 0))
        labels.append((k, toxic))
    docs, marked = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    found = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, marked, sample_rows=120)).where("is_toxic").collect()
    outcome = Counter(r.doc_id % 10 == 0 for r in found)
    assert outcome[True] >= 140 and outcome[False] < 0.05 * 2700


@pytest.mark.parametrize("few", [1, 3])
def test_very_few_toxic_labels_still_make_a_model(spark, few):
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 50, 20)) for _ in range(400)]
    texts[:20] = [f"{t} vile grumbler" for t in texts[:20]]  # made-up insults
    docs = documents(spark, texts)
    marked = spark.createDataFrame([(k, int(k < few)) for k in [*range(few), *range(20, 300)]], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, marked).collect()}
    assert not kept & set(range(20)) and len(kept) >= 0.97 * 380


@pytest.mark.parametrize("words", [0, 3, 5000])
def test_long_texts_are_scored_in_pieces_with_the_same_result(words, monkeypatch):
    model = toxicity.ToxicityModel.untrained(np.random.default_rng(0))
    model.embedding[:] = np.random.default_rng(1).normal(size=(1, toxicity.DIMENSIONS))
    model.embedding[:50_000] *= -2
    rows = toxicity.hashed_words(" ".join(f"w{k}" for k in range(words)))
    whole = model.logit(rows)
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 100)
    assert model.logit(rows) == pytest.approx(whole)
