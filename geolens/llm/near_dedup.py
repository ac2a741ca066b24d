"""Near-duplicate detection by chosen-path set similarity join.

A document's set holds its distinct runs of ``words`` words. Documents are
linked when their sets' Jaccard similarity is at least ``SIMILARITY``; every
group of linked documents forms one component.

1. Documents with equal sets are one class, so copies cost nothing further.
2. Each class gets ``HASHES`` minwise tokens: the smallest element of its set
   under as many hash functions. Two classes agree on one with the probability
   of their similarity.
3. Independent trees branch the classes by chosen minwise tokens: a node's
   children are the classes with the same next token.
4. The first nodes of a few trees are compared and joined into components, large
   ones in random pieces. A node whose classes all belong to one component then
   needs no further look, nor do its branches. This settles families of near copies,
   however large, at a cost that grows with their size.
5. Other nodes of at most ``linking.SMALL`` classes are compared exhaustively. Larger
   ones branch: a class follows ``FIRST_BRANCHES`` tokens from a first node and
   ``1 / SIMILARITY`` on average further down, which keeps the expected number of
   nodes shared by a linked pair from falling with depth. Nodes still large after
   ``LEVELS`` levels are compared in blocks, so nothing is left out.

The aim is to meet at least 99.9 % of the pairs at exactly the least similarity.
In nodes that stay large through all levels, the calculated share missed is
0.03 %, with the chance differences between a pair's tokens and its similarity
counted in. In small nodes only the fingerprints matter, which miss 0.004 %.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm import linking
from geolens.llm.common import keep_rows, python_workers, row_key, saved, table

WORDS = 5
SIMILARITY = 0.8
TREES = 12
LEVELS = 10
# Tokens followed from a large first node. One or two would lose too many pairs further down.
FIRST_BRANCHES = 4
HASHES = 128
# Fingerprint agreement below which a pair is no candidate: four standard deviations under the expected share.
AGREEMENT = int(HASHES * (SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / HASHES) ** 0.5))
# Trees whose first nodes are compared before the others are looked at.
FIRST_TREES = 3
# Bytes kept of each minwise token.
TOKEN_BYTES = 4

_random = np.random.default_rng(20240229)
_BYTES = _random.integers(0, 2**64, 256, "uint64")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASHES = _random.integers(0, 2**63, HASHES, "uint64") * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STRETCH = 1 << 18


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, "uint64")])


_UP = _powers(int(_STEP), _STRETCH)
_DOWN = _powers(pow(int(_STEP), -1, 2**64), _STRETCH)


def _word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    found, at = [], 0
    while at < len(text):
        part = text[at : at + _STRETCH]
        if at + len(part) < len(text):  # end the stretch between two words
            cut = max(map(part.rfind, (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")))
            if cut < 0:  # a word longer than a stretch
                words = text[at:].split(None, 1)
                found.append(np.array([hash_long(words[0])], "uint64"))
                at = len(text) - len(words[1]) if len(words) > 1 else len(text)
                continue
            part = part[: cut + 1]
        at += len(part)
        data = np.frombuffer(part, "uint8")
        edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, "uint64")
        np.cumsum(_BYTES[data] * _UP[: len(data)], out=sums[1:])
        found.append(_mixed((sums[ends] - sums[starts]) * _DOWN[starts]))
    return np.concatenate(found) if found else np.empty(0, "uint64")


def hash_long(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def shingle_set(text: str | bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run as a whole."""
    data = text.encode() if isinstance(text, str) else text or b""
    hashes = _word_hashes(data.lower())
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, "uint64")
    for k in range(size):
        runs = runs * _STEP + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(_mixed(runs))


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each hash function."""
    least = np.full(HASHES, 2**64 - 1, "uint64")
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, np.multiply.outer(_HASHES, shingles[at : at + 4096]).min(axis=1))
    return least


def sketches(df: DataFrame, words: int) -> DataFrame:
    """``(id, doc, row_key, n, key, tokens, mark)`` of the texts.

    These are the set's size, its digest, its packed minwise tokens, and one byte
    of each token for quick comparisons.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, tokens = [], [], []
            for text in batch.column(3):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                keys.append(set_digest(found))
                tokens.append(_mixed(minwise_tokens(found)).astype("<u4").tobytes() if len(found) else b"")
            made = [pa.array(column, pa.binary()) for column in (keys, tokens, [t[::TOKEN_BYTES] for t in tokens])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), *made],
                names=["id", "doc", "row_key", "n", "key", "tokens", "mark"],
            )

    return df.select("id", "doc", "row_key", "text").mapInArrow(
        read, "id bigint, doc bigint, row_key bigint, n bigint, key binary, tokens binary, mark binary"
    )


def _stand_in(key: Column) -> Column:
    """A number for a row without an id, made of its ``row_key`` and above all usual ids."""
    return key.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))


def _token(number: str) -> Column:
    """Minwise token ``number`` out of the packed ones."""
    return F.expr(f"substring(tokens, {TOKEN_BYTES} * ({number}) + 1, {TOKEN_BYTES})")


def first_nodes(classes: DataFrame) -> DataFrame:
    """``(group, id, tree)``: the first node of each class in every tree."""
    rows = classes.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    return rows.select(F.xxhash64("tree", _token("tree")).alias("group"), "id", "tree")


def _branches(large: DataFrame, classes: DataFrame, level: int) -> DataFrame:
    """The nodes ``(group, id)`` one level below the large ones."""
    if level == 1:
        branches = F.array(*map(F.lit, range(FIRST_BRANCHES)))
    else:  # one further token for all, and for a quarter of the nodes a second one
        second = F.pmod(F.xxhash64("group", F.lit(level)), F.lit(4)) == 0
        branches = F.when(second, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    # Each node chooses its own tokens, so that a pair's nodes in a tree do not all part at once.
    chosen = f"pmod(xxhash64(group, {level}, branch), {HASHES})"
    followed = large.select("id", "group", F.explode(branches).alias("branch")).join(classes.select("id", "tokens"), "id")
    return followed.select(F.xxhash64("group", "branch", _token(chosen)).alias("group"), "id")


def small_nodes(apart: DataFrame, classes: DataFrame, linker: linking.Linker) -> DataFrame:
    """Small groups ``(group, id)`` in which all unsettled classes of the nodes ``apart`` meet."""
    found = []
    for level in range(1, LEVELS + 1):
        large, few = F.col("size") > linking.SMALL, F.col("size") - F.col("most") <= linking.SMALL // 2
        found += [apart.where(~large).select("group", "id"), linking.few_against_main(apart.where(large & few))]
        mixed = apart.where(large & ~few)
        if mixed.isEmpty():
            break
        if level == LEVELS:
            found.append(linking.blocks_against_blocks(mixed))
            break
        apart = saved(linker.unsettled(_branches(mixed, classes, level)), f"nodes-{level + 1}")
    return reduce(DataFrame.union, found)


def _closeness(n: np.ndarray, marks: np.ndarray, k: int, others: np.ndarray) -> np.ndarray:
    """How many bytes of the fingerprints agree; -1 where too few."""
    agree = (marks[others] == marks[k]).sum(axis=1)
    return np.where(agree >= AGREEMENT, agree, -1)


def numbered(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, doc, text, row_key)``: each row's own id in ``doc`` and a number that tells different texts apart.

    The number is the row's id, or made of its ``row_key`` where there is no id
    or different texts share it.
    """
    key = row_key(id_col, text_col)
    rows = df.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("binary").alias("text"), key.alias("row_key"))
    shared = rows.groupBy("doc").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high")).where("low < high")
    # Stored first: Spark then knows how few there are, and does not shuffle the texts.
    shared = saved(shared.select("doc", F.lit(True).alias("shared")), "shared-ids")
    own = F.when(F.col("shared").isNull(), F.col("doc"))
    return rows.join(shared, "doc", "left").select(
        F.coalesce(own, _stand_in(F.col("row_key"))).alias("id"), "doc", "text", "row_key"
    )


def named(found: DataFrame, classes: DataFrame, components: DataFrame | None, id_col: str) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept, row_key)`` for the rows ``(id, doc, n, key, row_key)``.

    ``classes`` gives the number of each set's ``key``.
    """
    node = classes.select(F.col("key").alias("_key"), F.col("id").alias("node"))
    if components is not None:
        node = node.join(components, "node", "left")
    else:
        node = node.withColumn("component", F.col("node"))
    rows = found.select("id", "doc", "n", "key", "row_key").join(node, F.col("key") == F.col("_key"), "left")
    rows = rows.withColumn("component", F.coalesce("component", "node", "id"))
    least = rows.groupBy("component").agg(F.min(F.struct(F.col("doc").isNull(), F.col("doc"), F.col("id"))).alias("least"))
    return rows.join(least, "component").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("least.doc", "least.id").alias("component_id"), (F.col("id") == F.col("least.id")).alias("kept"), "row_key",
    )


def near_duplicates(df: DataFrame, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept, row_key)`` for every row of ``df``.

    ``component_id`` is the smallest id reachable by links, so one row of each
    component stays. Texts without words (null, empty, blank) are linked with
    nothing. Ids are whole numbers; different texts may share one, and rows that
    repeat both id and text share their fate. Rows without an id come last; a
    component of only such rows has a number of its own. An empty table gives no rows.
    """
    python_workers(df.sparkSession)
    texts = numbered(df, id_col, text_col)
    found = saved(sketches(texts, words), "sketches")
    by_set = found.where("n > 0").groupBy("key")
    classes = saved(by_set.agg(F.min(F.struct("id", "n", "tokens", "mark")).alias("c")).select("key", "c.*"), "classes")

    rule = linking.Rule(round(SIMILARITY * 100), partial(shingle_set, words=words), _closeness)
    linker = linking.Linker(texts, classes.select("id", "n", "mark"), rule)
    nodes = saved(linker.unsettled(first_nodes(classes)), "nodes").select("group", "id", "tree", "size")
    first, large = F.col("tree") < FIRST_TREES, F.col("size") > linking.SMALL
    linker.compare(nodes.where(first & ~large).select("group", "id").union(linking.pieces(nodes.where(first & large))))
    apart = saved(linker.unsettled(nodes.where(~first | large).drop("size")), "nodes-1")
    linker.compare(linking.each_once(small_nodes(apart, classes, linker)))
    return named(found, classes, linker.components, id_col)


def drop_near_duplicates(df: DataFrame, words: int = WORDS) -> DataFrame:
    """``df`` with one document of each component; columns unchanged."""
    return keep_rows(df, near_duplicates(df, words).where("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents, by runs of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), words=4).drop("row_key")
