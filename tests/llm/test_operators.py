"""The corpus operators against plain Python over small made-up documents: copies, near
copies, shared passages, empty, null and very long texts, and columns with clashing names."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ordercraft.llm import (
    chat_windows, components, divergence_rules, exact_dedup, license_scan, mixing, ngram_quality,
    packing, passage_dedup, simhash_dedup, suffix_dedup,
)
from ordercraft.llm.suffix_arrays import SuffixArray
from ordercraft.session import stage_table

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id bigint, text string, lang string, source string, keep_id string, key string, starts string, id string"


def made_up_texts() -> list:
    rng = np.random.default_rng(5)
    words = [f"w{k}é" if k % 9 == 0 else f"word{k}" for k in range(400)]
    say = lambda n: " ".join(rng.choice(words, n))
    passage, base = say(40), say(120)
    texts = [say(int(n)) for n in rng.integers(1, 90, 25)]
    texts += [base, base, base + " end", "Start " + base, base.upper(), say(10) + " " + passage, passage + "\n" + say(9), f"{passage} {passage}"]
    texts += ["", None, " \n\t", "one", "The same words. " * 30, say(6000), "ab" * 300, "x  y z"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * k, t, ("en", "fr", None)[k % 3], ("b", "a", None)[k % 3], "x", "y", "z", "q") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, texts, nothing):
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[t or ""].append(3 * k)
    want = {3 * k: (max(groups[t or ""]), len(groups[t or ""])) for k, t in enumerate(texts)}
    got = exact_dedup.exact_duplicates(docs, bucket_entries=4).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want and len(got) == len(texts)
    assert all(r.kept == (r.keep_id == r.doc_id) for r in got)
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns


def test_directory_splits_only_overfull_buckets():
    buckets = exact_dedup.split_buckets({0: 9, 1: 1, 6: 2, 7: 2}, bits=3, capacity=5)
    assert buckets == [(0, 3), (1, 3), (1, 2), (1, 1)]


def test_simhash_groups(docs, texts, nothing):
    def fingerprint(text):
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [fingerprint(t) for t in texts]
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    want = {3 * k: (f"{prints[k]:016x}", 3 * part[k]) for k in range(len(texts))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()} == want
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_covering_masks_miss_no_pair_and_large_groups_are_split(spark):
    masks = simhash_dedup.covering_masks(4)
    rng = np.random.default_rng(1)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(flipped & m == 0 for m in masks)
    near = spark.createDataFrame([(k,) for k in range(64)], "fp bigint")  # 64 neighbours
    links = simhash_dedup.fingerprint_links(near, radius=1, group_rows=8)
    assert {r.component for r in components.connected_components(links).collect()} == {0}


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    got = components.connected_components(links).collect()
    assert len(got) == 301 and {r.component for r in got} == {0}


def test_repeated_bytes(docs, texts, nothing):
    seen, want = set(), {}
    for k, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[3 * k] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    got = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want
    assert suffix_dedup.remove_repeated_bytes(nothing).count() == 0


def test_maximal_repeats_have_all_occurrences():
    suffixes = SuffixArray([b"xabcabcy", b"zabcq"], least=3)
    found = {(size, high - low) for size, low, high in suffixes.maximal_repeats(3)}
    assert found == {(3, 3)}


def test_repeated_passages(docs, texts, nothing):
    first, want = {}, {}
    for k, t in enumerate(texts):
        w, gone = words_of(t), set()
        for at in range(len(w) - 12):
            if first.setdefault(tuple(w[at : at + 13]), k) < k:
                gone.update(range(at, at + 13))
        want[3 * k] = (len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone))
    got = passage_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


def test_quality_rules(docs, texts, nothing):
    got = {r.doc_id: r for r in divergence_rules.quality_rules(docs).collect()}
    for k, t in enumerate(texts):
        w, covered = words_of(t), set()
        windows = Counter(tuple(w[at : at + 8]) for at in range(len(w) - 7))
        for at in range(len(w) - 7):
            if windows[tuple(w[at : at + 8])] > 1:
                covered.update(range(at, at + 8))
        r = got[3 * k]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
    assert divergence_rules.quality_rules(nothing).count() == 0


def test_mix_reaches_targets(docs, nothing):
    sources = {r.doc_id: r.source for r in docs.collect()}
    got = mixing.mix_sources(docs).collect()
    taken, largest, target = Counter(), Counter(), {}
    for r in got:
        source = sources[r.doc_id]
        taken[source] += r.taken
        largest[source], target[source] = max(largest[source], r["size"]), r.target
        assert r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    # No document that could be taken once more or less brings its source closer.
    for r in got:
        lack = target[sources[r.doc_id]] - taken[sources[r.doc_id]]
        if r["size"] and (r.times < 2 if lack > 0 else r.times > 0):
            assert abs(lack) <= abs(abs(lack) - r["size"])
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(nothing).count() == 0


@needs_tokenizer
def test_packed_sequences_hold_every_token_once(docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {3 * k: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for k, t in enumerate(texts)}
    sequences, covered = defaultdict(list), Counter()
    for r in packing.pack_documents(docs, TOKENIZER, sequence_tokens=256).collect():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == {k: len(v) for k, v in ids.items()}
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


@needs_tokenizer
def test_added_tokens_keep_their_own_id(spark):
    from tokenizers import Tokenizer

    # Made-up texts around the vocabulary's end-of-text token.
    texts = ["One text.<|endoftext|>Another  text.", "<|endoftext|>", "a <|endoftext|> b\n<|endoftext|>", "no <|endoftext here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {k: tokenizer.encode(t, add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in packing.tokenized_pieces(docs, TOKENIZER, with_ids=True).collect()} == want


@needs_tokenizer
def test_conversations_survive_formatting(spark):
    # Made-up turns: control strings of chat templates, gaps, nulls and a long conversation.
    odd = "</s>[INST] ok [/INST] <~s> <s>user\n"
    rows = [(1, 0, "system", "Be brief."), (1, 2, "assistant", odd), (1, 1, "user", odd), (2, None, None, None), (2, 5, "assistant", "")]
    rows += [(3, k, ("user", "assistant")[k % 2], f"turn {k} " * (k % 40)) for k in range(700)] + [(3, -1, "system", "Stay calm.")]
    talk = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    windows = chat_windows.chat_windows(talk, TOKENIZER, window_tokens=512, history_tokens=64)
    long = windows.where("conv_id = 3 and window > 0").collect()
    assert long and all(chat_windows.read_turns(r.text)[0] == ("system", "Stay calm.") and r.n_repeated for r in long)
    got = {r.conv_id: r for r in chat_windows.conversation_digests(windows).collect()}
    for conv in (1, 2, 3):
        turns = sorted((-9 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        want = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == want


def test_licenses(spark, nothing):
    # Made-up documents around usual notices.
    rows = [(1, "Intro.\nLicensed under the Apache License, Version 2.0.\nEnd"), (2, "Released under the\nMIT License."), (3, "She has a driving licence."), (4, None)]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} >= {(1, "Apache-2.0")} and not {3, 4} & {r.doc_id for r in got}
    assert license_scan.find_licenses(nothing).count() == 0


def test_wrapped_licence_notices(spark):
    # Made-up files that begin with the standard headers, wrapped as usual.
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# You should have received a copy of the GNU General Public License
# along with this program."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    talk = "The driving licence of my aunt\nis by now as old as the work\nunder her name."
    rows = [(k, f"{text}\n\nimport this") for k, text in enumerate((gpl, gpl.replace("version 3", "version 2"), mpl, mit, talk))]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(0, "GPL-3.0"), (1, "GPL-2.0"), (2, "MPL-2.0"), (3, "MIT")]


def word_model(texts):
    """Cost in bits of a word after another, by interpolated modified Kneser-Ney smoothing
    over pairs; None is the end of a text.  Also the known words."""
    pairs = Counter(p for t in texts if words_of(t) for p in zip([None, *words_of(t)], [*words_of(t), None]))
    follows = Counter(b for _, b in pairs)

    def discount(counts):
        n1, n2, n3, n4 = (sum(n == k for n in counts.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        d = (1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5)
        d = [min(max(x, 0.1), k) for x, k in zip(d, (0.9, 1.8, 2.7))]
        return lambda n: d[min(n, 3) - 1] if n else 0

    off_pair, off_word = discount(pairs), discount(follows)
    total, left = Counter(), Counter()
    for (a, _), n in pairs.items():
        total[a] += n
        left[a] += off_pair(n)
    unknown = sum(map(off_word, follows.values())) / len(pairs) / (len(follows) + 1)
    single = lambda b: unknown + (follows[b] - off_word(follows[b])) / len(pairs)
    chance = lambda a, b: (pairs[a, b] - off_pair(pairs[a, b]) + left[a] * single(b)) / total[a] if total[a] else single(b)
    return chance, set(follows)


def test_perplexity_is_that_of_a_word_model(spark, monkeypatch):
    # Made-up text: random words, some of them only in documents that aren't trusted.
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{k}é" for k in rng.zipf(1.4, n) % (300 if n % 2 else 500)) for n in rng.integers(1, 200, 120)] + ["", None, " \n", "new"]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id bigint, text string, lang string").repartition(3)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id bigint, quality int, toxic int")
    chance, known = word_model(texts[:60])
    assert all(abs(sum(chance(a, b) for b in [*known, "never seen"]) - 1) < 1e-9 for a in known)
    for frequent in (ngram_quality.FREQUENT, 0.001, 2):  # held by every task: all, some, none
        monkeypatch.setattr(ngram_quality, "FREQUENT", frequent)
        got = {r.doc_id: r for r in ngram_quality.ngram_quality(docs, labels).collect()}
        assert sorted(got) == list(range(len(texts)))
        for k in range(60, len(texts)):
            words = words_of(texts[k])
            assert got[k].n_words == len(words) and (got[k].perplexity is None) == (not words)
            if words:
                cost = -np.mean([np.log2(chance(a, b)) for a, b in zip([None, *words], [*words, None])])
                assert abs(np.log2(got[k].perplexity) - cost) < 0.01


def test_shuffled_words_are_improbable(spark):
    # Made-up text: fixed phrases in any order, against the same words in any order.
    rng = np.random.default_rng(7)
    phrases = [[f"word{k}" for k in rng.integers(0, 60, 6)] for _ in range(40)]
    say = lambda: [w for k in rng.integers(0, 40, 20) for w in phrases[k]]
    texts = [" ".join(say() if k < 200 else rng.permutation(say())) for k in range(230)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(150)], "doc_id bigint, quality int, toxic int")
    gone = {r.doc_id for r in ngram_quality.ngram_quality(docs, labels).where("not kept").collect()}
    assert gone == set(range(200, 230))


def test_model_prefers_held_out_text(spark):
    # Made-up text: sentences of a small vocabulary against the same letters in capitals.
    rng = np.random.default_rng(2)
    words = "the of and river stone walks under light green over house".split()
    say = lambda: " ".join(rng.choice(words, 80)) + "."
    rows = [(k, say() if k % 10 else say().upper() + "!!", "en") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 10 > 0), 0) for k in range(150)], "doc_id bigint, quality int, toxic int")
    got = ngram_quality.ngram_quality(docs, labels).where("doc_id >= 150").collect()
    wrong = [r.doc_id for r in got if r.kept != (r.doc_id % 10 > 0)]
    assert len(wrong) <= 3
    # What may follow a word, an unknown word included, adds up to 1.
    texts = [r.text for r in docs.limit(20).collect()]
    gains, unknown, _ = ngram_quality.train(docs.limit(20))
    gain = {(r.before, r.word): r.gain for r in gains.collect()}
    chance, known = word_model(texts)
    left = {w: chance(w, "never seen") / chance("never seen", "never seen") for w in known}
    hashed = {w: int(ngram_quality.word_pairs(pa.array([w]))[1][0]) if w else ngram_quality.EDGE for w in known}
    single = {w: 2.0 ** (gain[None, hashed[w]] - unknown) / left[w] for w in known}
    for a in known:
        total = sum(left[a] * single[b] * 2.0 ** gain.get((hashed[a], hashed[b]), 0) for b in known) + left[a] * 2.0**-unknown
        assert abs(total - 1) < 0.001


def test_few_trusted_documents_set_no_narrow_thresholds(spark):
    # Made-up text: one vocabulary under three language names, junk in capitals.
    rng = np.random.default_rng(3)
    words = "the of and river stone walks under light green over house".split()
    say = lambda n: " ".join(rng.choice(words, n)) + "."
    clean = [("en", say(80), 1) for _ in range(200)] + [("de", say(80), int(k == 0)) for k in range(12)] + [("fr", say(80), 1) for _ in range(3)]
    junk = [("fr", (say(60).upper() + "!!")[:220], 0) for _ in range(5)]  # a length without trusted French text
    rows = [(k, text, lang) for k, (lang, text, _) in enumerate(clean + junk)]
    labels = spark.createDataFrame([(k, trusted, 0) for k, (_, _, trusted) in enumerate(clean + junk)], "doc_id bigint, quality int, toxic int")
    got = ngram_quality.ngram_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), labels).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert {k for k, (lang, _, _) in enumerate(clean) if lang == "de"} <= kept
    assert not kept & set(range(len(clean), len(rows)))


def test_short_texts_are_judged_too(spark):
    # Made-up text: short and long sentences of a small vocabulary, short junk in capitals.
    rng = np.random.default_rng(4)
    words = "the of and river stone walks under light green over house".split()
    clean = [" ".join(rng.choice(words, 6 if k % 2 else 80)) + "." for k in range(400)]
    texts = clean + ["%%QXZ ##JKW 00$$VV 77XXQ!!", "ZZKQ||WWXJ||QQVV||KKJX||ZZ", "", None]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(350)], "doc_id bigint, quality int, toxic int")
    gone = {r.doc_id for r in ngram_quality.ngram_quality(docs, labels).where("not kept").collect()}
    assert {400, 401} <= gone and not gone & {402, 403} and len(gone) <= 4


def test_documents_are_scored_in_passes_that_free_their_disk_space(spark, monkeypatch):
    def shuffle_files() -> set[str]:
        return {b for b in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ").split() if b.startswith("shuffle_")}

    parts, left, surprise = [], [], ngram_quality.surprise
    def scored(docs, *model):
        parts.append({r.doc_id for r in docs.select("doc_id").collect()})
        return surprise(docs, *model)

    def staged(table, name):
        before = shuffle_files()
        out = stage_table(table, name)
        for _ in range(100):  # the files go shortly after the table is written
            if not shuffle_files() - before:
                break
            time.sleep(0.1)
        left.append(shuffle_files() - before)
        return out

    monkeypatch.setattr(ngram_quality, "surprise", scored)
    monkeypatch.setattr(ngram_quality, "stage_table", staged)
    docs = spark.range(100).selectExpr("id AS doc_id", "concat('made up text ', id % 7) AS text", "'en' AS lang")
    found = ngram_quality.ngram_quality(docs, spark.range(50).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(100))
    assert set.union(*parts) == set(range(100)) and max(map(len, parts)) < 75
    assert not any(left[1:-1])  # all but the trusted ids before and the limits after them
