"""Exact Jaccard join on word n-grams by parity sketches.

Each n-gram of a document's set flips one bit of a long sketch, so the Hamming
distance of two sketches is at most the size of the sets' symmetric difference.
For linked sets that size is bounded by ``(a + b) * (100 - p) / (100 + p)``, ``a``
and ``b`` being their sizes and ``p`` the least similarity in percent.

1. Documents with equal sets are one class.
2. Classes are put in bands by size. For a band whose sets differ in at most ``d``
   n-grams the sketch is cut into more than ``d`` blocks, so linked classes agree on
   at least one: an equality join on (band, block, value) misses no pair. A class is
   also sketched for the next bands if a larger partner may be there. The blocks are
   too long to store; each is kept as the XOR of the hashes of its odd bits.
3. Blocks with fewer than two n-grams say little and would bring together documents
   that merely share a common phrase. ``SPARE`` further blocks make them dispensable;
   only a class with more such blocks than that uses them.
4. Candidates are compared on a second sketch of ``MARK_BITS`` bits and confirmed on
   their full sets, only as far as needed to connect them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm import linking
from geolens.llm.common import python_workers, saved, table
from geolens.llm.near_dedup import named, numbered, set_digest, shingle_set

WORDS = 3
PERCENT = 90
# Upper edge of a band over its lower one.
WIDTH = 1.25
# Share of further blocks, for those with fewer than two n-grams.
SPARE = 0.08
MARK_BITS = 2048
# Groups of so many blocks of each band are compared first; most of the others are then settled.
FIRST_BLOCKS = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def bands(size: int, percent: int) -> list[tuple[int, int]]:
    """For each band where a set of this size may have a partner that is not smaller: its number and greatest size."""
    found, low, band = [], 1, 0
    while low * percent <= size * 100:
        high = max(low + 1, int(low * WIDTH))
        if size < high:
            found.append((band, high - 1))
        low, band = high, band + 1
    return found


def most_apart(sizes: int, percent: int) -> int:
    """Largest symmetric difference of linked sets whose sizes sum up to ``sizes``."""
    return sizes * (100 - percent) // (100 + percent)


def block_values(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of (band, block, value) for the blocks by which a set looks for partners.

    Linked sets that are not equal have at least one of them in common. Hashes
    of the first blocks are odd, all others even.
    """
    found = []
    for band, largest in bands(len(shingles), percent):
        apart = most_apart(2 * largest, percent)
        if not apart:  # only equal sets are linked, and those are one class
            continue
        spare = int(np.ceil(SPARE * apart)) + 1
        blocks = np.uint64(apart + 1 + spare)
        # The hashes are sorted, so each block is one stretch of them.
        block = ((shingles >> np.uint64(32)) * blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(block, prepend=blocks))
        value, number = np.bitwise_xor.reduceat(shingles, starts), block[starts]
        thin = np.diff(np.r_[starts, len(shingles)]) < 2
        empty = int(blocks) - len(starts)
        if thin.sum() + empty <= spare:
            value, number = value[~thin], number[~thin]
        elif empty:
            missing = np.setdiff1d(np.arange(blocks, dtype="uint64"), number)
            value, number = np.r_[value, np.zeros(empty, "uint64")], np.r_[number, missing]
        mixed = (value ^ (number + np.uint64(band << 32))) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        found.append((mixed | np.uint64(1)) ^ (number >= FIRST_BLOCKS))
    return np.concatenate(found) if found else np.empty(0, "uint64")


def parity_mark(shingles: np.ndarray) -> bytes:
    """A sketch of ``MARK_BITS`` bits, each telling whether an odd number of hashes fell on it."""
    counts = np.bincount((shingles % np.uint64(MARK_BITS)).astype("int64"), minlength=MARK_BITS)
    return np.packbits((counts & 1).astype("uint8")).tobytes()


def closeness(percent: int, n: np.ndarray, marks: np.ndarray, k: int, others: np.ndarray) -> np.ndarray:
    """Bits in which two sketches agree; -1 where more differ than linked sets allow."""
    apart = np.bitwise_count(marks[others].view("uint64") ^ marks[k].view("uint64")).sum(axis=1, dtype="int64")
    return np.where(apart * (100 + percent) <= (n[others] + n[k]) * (100 - percent), MARK_BITS - apart, -1)


def sketches(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(id, doc, row_key, n, key, mark, blocks)``: set size and digest, the sketch and the packed block values."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(3)]
            made = [map(set_digest, sets), map(parity_mark, sets), [block_values(s, percent).tobytes() for s in sets]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(map(len, sets), pa.int64()), *[pa.array(m, pa.binary()) for m in made]],
                names=["id", "doc", "row_key", "n", "key", "mark", "blocks"],
            )

    return texts.select("id", "doc", "row_key", "text").mapInArrow(
        read, "id bigint, doc bigint, row_key bigint, n bigint, key binary, mark binary, blocks binary"
    )


def _unpacked(classes: DataFrame) -> DataFrame:
    """``(group, id)``: one row for each block value of a class."""
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = batch.column(0).to_numpy(), batch.column(1)
            counts = np.diff(np.frombuffer(packed.buffers()[1], "int32")[packed.offset : packed.offset + len(packed) + 1]) // 8
            values = np.frombuffer(b"".join(packed.to_pylist()), "int64")
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.repeat(ids, counts))], names=["group", "id"])

    return classes.select("id", "blocks").mapInArrow(unpack, "group bigint, id bigint")


def jaccard_components(
    df: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_shingles, component_id, kept, row_key)`` for every row of ``df``.

    Documents are linked if the intersection of their sets is at least
    ``percent`` of the union; no link is missed. ``component_id`` is the smallest
    id reachable by links. Texts without words (null, empty, blank) have an empty
    set and are linked with nothing. Ids are whole numbers, may be null and may
    repeat. An empty table gives no rows; other columns of ``df`` play no part.
    """
    python_workers(df.sparkSession)
    texts = numbered(df, id_col, text_col)
    found = saved(sketches(texts, words, percent), "sketches")
    by_set = found.where("n > 0").groupBy("key")
    classes = saved(by_set.agg(F.min(F.struct("id", "n", "mark", "blocks")).alias("c")).select("key", "c.*"), "classes")

    rule = linking.Rule(percent, partial(shingle_set, words=words), partial(closeness, percent))
    linker = linking.Linker(texts, classes.select("id", "n", "mark"), rule)
    size, few = F.col("size"), F.col("size") - F.col("most") <= linking.SMALL // 2
    large = size > linking.SMALL
    groups = saved(linking.repeated(_unpacked(classes)), "groups")
    groups = saved(linker.unsettled(groups), "sized-groups").select("group", "id", "size")
    first = F.col("group").bitwiseAND(1) == 1
    early = groups.where(first & ~large).select("group", "id").union(linking.pieces(groups.where(first & large)))
    linker.compare(linking.each_once(early))

    apart = saved(linker.unsettled(groups.where(~first | large).select("group", "id")), "groups-apart")
    late = apart.where(~large).select("group", "id").union(linking.few_against_main(apart.where(large & few)))
    linker.compare(linking.each_once(late.union(linking.blocks_against_blocks(apart.where(large & ~few)))))
    return named(found, classes, linker.components, id_col)


def document_ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return jaccard_components(table(spark, data_dir, "documents")).drop("kept", "row_key")
