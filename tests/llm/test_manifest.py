"""The Merkle manifest against a plain tree built in Python."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from geolens.llm.manifest import folded, manifest, row_digest

SCHEMA = "doc_id long, text string, source string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields):
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def plain_tree(nodes):
    """The top of a tree and, for each leaf, its siblings before and after on each level."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                around = ("".join(nodes[run.start : node]), "".join(nodes[node + 1 : run.stop]))
                for leaf in under[node]:
                    paths[leaf].append(around)
        nodes, under = [sha(*nodes[r.start : r.stop]) for r in runs], [sum(under[r.start : r.stop], []) for r in runs]
    return nodes[0], paths


def expected(rows):
    groups = collections.defaultdict(list)
    for doc_id, text, source in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf_of(doc_id, source, text), doc_id))
    trees = {source: plain_tree([r[2] for r in sorted(rs)]) for source, rs in groups.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = plain_tree([trees[s][0] for s in order])
    return collections.Counter(
        (row[3], row[2], trees[source][0], root, tuple(path + top))
        for source, top in zip(order, tops)
        for row, path in zip(sorted(groups[source]), trees[source][1])
    )


# Made-up rows: one large source, sources of one row, of 16 and of 17, no source,
# an empty name, texts that are null, empty or long, and repeated ids and rows.
ROWS = (
    [(k, f"text {k}", "large") for k in range(600)]
    + [(1000 + k, "same", "sixteen") for k in range(16)]
    + [(2000 + k, None, "seventeen") for k in range(17)]
    + [(3000, "", None), (3001, "é漢🎉", None), (3001, "other", None), (None, "no id", None)]
    + [(4000, "long " * 50_000, ""), (5000, "x", "é")] + [(5001, "twice", "twice")] * 2
)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*r, "clash") for r in ROWS], SCHEMA).repartition(5)


def build(df, note=None):
    return manifest(df, row_digest(F.col("doc_id"), F.col("source"), F.col("text")), F.col("source"), F.col("doc_id"), note)


def test_leaves_roots_and_paths(table):
    found = build(table).collect()
    have = collections.Counter(
        (r.id, r.leaf, r.subroot, r.root, tuple((run.before, run.after) for run in r.path)) for r in found
    )
    assert have == expected(ROWS)


def test_only_changed_rows_miss_the_root(table):
    copy = row_digest(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text")))
    found = build(table, copy).withColumn("same", folded(F.col("note"), F.col("path")) == F.col("root"))
    changed = {(i, t) for i, t, _ in ROWS if i is not None and i % 7 == 0 and t and t.upper() != t}
    assert found.where("not same").count() == len(changed)
    assert found.where("not same and note = leaf").count() == 0


def test_few_rows(spark, table):
    assert build(table.limit(0)).count() == 0
    one = build(spark.createDataFrame([(1, "a", "s", None)], SCHEMA)).first()
    assert one.path == [] and one.leaf == one.subroot == one.root == leaf_of(1, "s", "a")
