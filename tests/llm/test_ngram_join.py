"""The exact n-gram join against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from geolens.llm import linking, ngram_join
from geolens.llm.near_dedup import shingle_set


def plain_components(rows, words, percent):
    """Set sizes and smallest connected ids, by comparing all pairs."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        sets.append({tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return {rows[k][0]: (len(sets[k]), least[group[k]]) for k in range(len(rows))}


def changed(random, words, count):
    """``words`` with ``count`` of them replaced at random places."""
    words = list(words)
    for k in random.choice(len(words), count, replace=False):
        words[k] = f"new{random.integers(10**9)}"
    return words


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: chains of near copies around the limit, one passage in all of them, and odd rows."""
    random = np.random.default_rng(4)
    passage = [f"license{k}" for k in range(30)]
    texts = []
    for family in range(40):
        words = [f"w{random.integers(10**6)}" for _ in range(int(random.integers(3, 400)))]
        for _ in range(8):
            texts.append(" ".join(passage + words if family % 2 else words))
            words = changed(random, words, int(len(words) * random.choice([0, 0.01, 0.03, 0.05])))
            words = words[: len(words) - int(random.integers(0, 3))] or ["x"]
    texts += [None, "", " \n\t", "a", "A", "a b", "a  b", "a b c", "A\x0bB c", "é 漢 🎉", "same " * 30_000, "Same " * 500]
    order = random.permutation(len(texts))
    return [(int(k), texts[i]) for k, i in enumerate(order)]


@pytest.mark.parametrize("small", [4096, 2])
def test_components_match_all_pairs(spark, rows, monkeypatch, small):
    monkeypatch.setattr(linking, "SMALL", small)  # with 2, nearly all groups count as large
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, component long").repartition(6)
    found = ngram_join.jaccard_components(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(rows, 3, 90)


def test_linked_sets_share_a_block():
    random = np.random.default_rng(8)
    for size in [*range(10, 60), 100, 500, 3000]:
        for percent in (90, 80):
            base = [f"t{random.integers(10**9)}" for _ in range(size + 2)]
            one = shingle_set(" ".join(base), 3)
            apart = ngram_join.most_apart(2 * len(one), percent) // 2
            other = np.unique(np.r_[one[apart:], random.integers(0, 2**63, apart, "uint64") * np.uint64(2)])
            shared = np.intersect1d(*[ngram_join.block_values(s, percent) for s in (one, other)])
            assert apart == 0 or len(shared)


def test_repeated_keeps_groups_across_tasks(spark):
    random = np.random.default_rng(6)
    groups = np.r_[random.integers(0, 3000, 4000), np.full(2000, 77)]  # one group holds a third of the rows
    rows = spark.createDataFrame([(int(g), k) for k, g in enumerate(groups)], "group long, id long").repartition(7)
    found = {(r.group, r.id) for r in linking.repeated(rows).collect()}
    sizes = np.bincount(groups)
    assert {(int(g), k) for k, g in enumerate(groups) if sizes[g] > 1} <= found
    assert len(found) <= (sizes[groups] > 1).sum() + 2 * 8
    assert linking.repeated(rows.limit(0)).count() == 0


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert ngram_join.jaccard_components(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"word{k}" for k in range(80))
    df = spark.createDataFrame([(None, text), (4, text + " end"), (4, "other text"), (4, "other text"), (2, None)], schema)
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in ngram_join.jaccard_components(df).collect())
    assert found == [(0, 78, 4), (2, 0, 2), (4, 1, 4), (4, 1, 4), (4, 79, 4)]
