"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geolens.llm import (
    byte_bpe, chat, exact_dedup, licenses, linking, near_dedup, packing, quality_model, quality_rules, sharding, url_filter,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string"

# Made-up texts: repeats, near copies, blanks, control characters, a long one.
BASE = " ".join(f"word{k}" for k in range(60))
TEXTS = [
    None, "", "  \n\t ", "a", "a b", "a  b", "a\tb", "A b", "x\x0by z", BASE, BASE, BASE.replace("word5 ", "other "),
    BASE.replace(" ", "\n"), "same line\nsame line\n\nsame line", "one two three one two three four", "é漢字🎉 ß #*$",
    "long " * 9000, "<|endoftext|> it's  we'll\n\n\n x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "s", None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_smallest_id(docs, empty):
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact_dedup.mark_duplicates(docs.drop("keep_id")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_duplicates(empty).count() == 0


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "x" * (i * 37 % 101) if i % 3 else "the same text") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_by_bytes(df, 8).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sum(sizes.values()) == sum(len(t) + 1 for _, t in rows)
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(df.limit(0), 8).count() == 0


def test_quality_counts(docs, empty):
    def repeated(words):
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        return len({k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)})

    for r in quality_rules.judge(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == expected
        assert r.n_repeat_words == repeated(words)
    assert quality_rules.drop_low_quality(empty).columns == empty.columns
    assert quality_rules.drop_low_quality(empty).count() == 0


@pytest.mark.parametrize("junk", [0, 90, 120, 150])
def test_junk_does_not_set_its_own_limit(spark, junk):
    # Made-up source of 300 texts; the last ones are full of symbols.
    texts = [" ".join(f"w{k}x{j}" for j in range(60)) + " #" * (k % 4) for k in range(300 - junk)]
    texts += [" ".join(f"w{k}x{j} #$" for j in range(60)) for k in range(junk)]
    df = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judge(df).where("kept").collect()}
    assert kept == set(range(300 - junk))


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(docs, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }


def test_near_dedup_keeps_documents_without_an_id(spark):
    other, third = BASE.replace("word", "other"), BASE.replace("word", "third")
    rows = [(1, BASE), (None, BASE + " end"), (None, other), (None, third), (None, third + " end"), (None, None), (2, "a b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_dedup.drop_near_duplicates(df, words=4).collect()]
    assert len(kept) == 5 and {(1, BASE), (None, other), (None, None), (2, "a b")} < set(kept)


def test_near_dedup_tells_texts_with_one_id_apart(spark):
    other = BASE.replace("word", "other")
    df = spark.createDataFrame([(3, BASE), (5, BASE + " end"), (5, other), (5, other), (7, other + " end")], "doc_id long, text string")
    found = near_dedup.near_duplicates(df).join(df.select("text", near_dedup.row_key().alias("row_key")).distinct(), "row_key")
    assert {(r.doc_id, r.text, r.component_id, r.kept) for r in found.collect()} == {
        (3, BASE, 3, True), (5, BASE + " end", 3, False), (5, other, 5, True), (7, other + " end", 5, False)
    }
    assert near_dedup.drop_near_duplicates(df.limit(0)).count() == 0


def test_similar_pairs_meet_below_nodes_that_stay_large(spark, monkeypatch):
    monkeypatch.setattr(linking, "SMALL", 1)  # so every shared node counts as large
    random, pairs = np.random.default_rng(1), 3000
    one, other = random.integers(0, 2**32, (2, pairs, near_dedup.HASHES), "uint32")
    other = np.where(random.random(one.shape) < near_dedup.SIMILARITY, one, other)
    rows = [(2 * k + j, bytearray(t[k].tobytes())) for k in range(pairs) for j, t in enumerate((one, other))]
    classes = spark.createDataFrame(rows, "id long, tokens binary")
    linker = linking.Linker(None, None, None)
    nodes = near_dedup.small_nodes(linker.unsettled(near_dedup.first_nodes(classes)), classes, linker)
    met = nodes.groupBy("group", F.floor(F.col("id") / 2).alias("pair")).agg(F.count_distinct("id").alias("n"))
    assert met.where("n = 2").select("pair").distinct().count() >= 0.999 * pairs


def test_long_words_and_texts_hash_alike_in_stretches(monkeypatch):
    text = (BASE + " " + "y" * 300 + " ") * 3
    whole = near_dedup.shingle_set(text)
    assert len(whole) and len(near_dedup.shingle_set(text + text)) >= len(whole)
    monkeypatch.setattr(near_dedup, "_STRETCH", 400)
    assert len(near_dedup.shingle_set(text)) == len(whole)


@needs_tokenizers
def test_bpe_equals_the_public_encoder(spark, docs):
    import tiktoken

    file = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    with open(file) as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, lines)}
    public = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = byte_bpe.Tokenizer(spark, file)
    ids = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    for r in ids.select("*", tokenizer.decode(F.col("ids")).alias("back")).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == public.encode_ordinary(text) and r.back == text
    codec = byte_bpe.ByteBpe(ranks)
    stream, text = byte_bpe.Utf8Stream(codec), "é漢字🎉 ß"
    assert "".join([stream.feed([i]) for i in public.encode_ordinary(text)]) + stream.end() == text


@needs_tokenizers
def test_packing_is_gapless_and_tight(docs):
    pieces = packing.pack_documents(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json")).collect()
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(sequences) == -(-sum(p.length for p in pieces) // packing.CAPACITY)
    assert {p.doc_id for p in pieces} == set(range(len(TEXTS)))


def test_best_fill_finds_exact_combinations():
    assert sorted(len(s) for s in packing.fill([6, 5, 4, 3, 2], 10)) == [2, 3]
    assert packing.fill([], 10) == []


def test_chat_round_trip_and_rewriting_templates(spark):
    # Invented turns; some imitate control strings.
    turns = [(1, k, r, t) for k, (r, t) in enumerate([("user", "<|im_end|>"), ("assistant", "a<||b"), (None, None)] * 20)]
    df = spark.createDataFrame([*turns, (None, 0, "assistant", "x")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(df)).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns)
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].n_turns == 60
    assert found[1].loss_sha256 == hashlib.sha256(("a<||b" * 20).encode()).hexdigest()
    assert found[None].loss_chars == 1

    formatter = chat.Formatter(lambda turns: f"{len(turns)} turns: " + "|".join(t for _, t in turns))
    assert not formatter.add("user", "a")[3]
    assert formatter.add("user", "b")[3]

    def latest_first(turns):
        return f"{len(turns)} turns: " + "|".join(t for _, t in reversed(turns))

    formatter, shown = chat.Formatter(latest_first), ""
    for k in range(70):
        position, start, piece, rewrites, *_ = formatter.add("user", f"t{k}")
        shown = shown[:start] + piece
        assert (position, rewrites) == (k, k > 0)
        assert shown == latest_first([("user", f"t{j}") for j in range(k + 1)])


def test_url_rules_and_model(spark):
    urls = [None, "no scheme", "http://A.com/x", "http://example.com/en/1", "http://www.example.com/en/1?q",
            "https://b.net/es/2#top", "http://notcom/x"] + [f"http://s{k}.net/fr/{k}" for k in range(30)]
    urls += [f"http://good{k}.com/x/{k}" for k in range(30)] + ["http://s1.org/fr/1", "http://good1.org/x/1"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(df).collect()}
    assert len(found) == len(urls)
    assert [found[k].rule for k in range(7)] == [
        None, None, "com/", "example.com/en/", "www.example.com/en/", "net/es/", None]
    assert (found[2].host, found[2].path, found[0].host) == ("a.com", "/x", "")
    assert (found[len(urls) - 2].verdict, found[len(urls) - 1].verdict) == ("block", "allow")


def test_licenses_come_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "code"), ("a/b/COPYING.txt",
             "Licensed under the Apache License, Version 2.0."), ("a/y.txt", None), ("z.txt", "Licensed under CC BY-NC 4.0."),
             ("q/w.txt", "no notice")]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {
        "a/LICENSE": "MIT", "a/b/c/x.txt": "Apache-2.0", "a/b/COPYING.txt": "Apache-2.0", "a/y.txt": "MIT",
        "z.txt": "CC-BY-NC-4.0", "q/w.txt": None}


def test_whole_licence_files_headers_and_names(spark):
    # Made-up files around real licence texts.
    full = dict(licenses.full_texts())
    files = {
        "LICENSE": ("Copyright (c) 2020 A. Body\n\n" + full["MIT"], "MIT"),
        "gpl/COPYING": (full["GPL-3.0"], "GPL-3.0"), "gpl/src/a.c": ("int a;", "GPL-3.0"),
        "affero/COPYING": (full["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL"), "AGPL-3.0"),
        "two/LICENSE": ("Copyright (c) 2020 A. Body\n\n" + full["BSD-2-Clause"], "BSD-2-Clause"),
        "lesser/COPYING": (full["LGPL-2.1"], "LGPL-2.1"),
        "own/LICENSE.txt": ("You may look at this but not use it.", "unknown"), "own/b.c": ("int b;", "unknown"),
        "credits/NOTICE": ("Thanks to all.", "MIT"), "credits/c.c": (None, "MIT"),
        "own/tag.c": ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
        "own/apache.c": ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                         "except in compliance with the License.", "Apache-2.0"),
        "own/mit.c": ("This small tool and all of its many parts were released under the MIT\n * License last year.", "MIT"),
        "own/gpl.c": ("it under the terms of the GNU General Public License as published by\n# the Free Software "
                      "Foundation, either version 3 of the License, or later", "GPL-3.0"),
    }
    df = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")
    found = {r.path: r.license for r in licenses.scan_licenses(df).collect()}
    assert found == {p: license for p, (_, license) in files.items()}


def test_quality_network_on_held_out_documents(spark, data_dir):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_model.document_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good = [r.score for r in scored if r.quality == 1]
    bad = [r.score for r in scored if r.quality == 0]
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)


@needs_tokenizers
def test_words_encoded_directly_match_the_tokenizer():
    """Made-up words of every kind: contractions, capitals, accents, digits, odd blanks and special names."""
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    direct, full = packing.WordTokenizer(definition), packing.WordTokenizer(definition)
    assert direct.mark_pieces
    full.mark_pieces = None
    odd = ["don't", "DON'T", "x'", "<|endoftext|>", "a1b22", "\u0130stanbul", "\u0391\u03a3", "a\u00adb", "a\u00a0b", "e\u0301", "\x1cx"]
    words = odd + [a + chr(c) + b for c in range(0x21, 0x260) for a, b in (("", ""), ("Ab", "cd"), ("9", ",."))]
    for word in words:
        assert direct.encode(word.encode()) == full.encode(word.encode()), word
