"""Joins similar texts into components, given groups of texts worth comparing.

An operator finds groups whose members may be similar, in whatever way. What is
wanted are connected components, so most pairs need no look:

* a small group is compared within one task, on short marks of the members first
  and on their full sets where these allow a link; members that are connected by then
  are skipped;
* a large group is first cut into random small ones. In a family of near copies
  these connect nearly all members, at a cost that grows with their number;
* a group whose members all belong to one component is done. If all but a few do,
  only those few are compared with the others.

Groups are spread over tasks by these small pieces, so no task holds a large one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.llm.common import saved
from geolens.operators.graph import connected_components

# Most members of a group that is compared within one task.
SMALL = 4096
# Size of the bitmap that names the documents whose full sets are needed (2 MB).
FILTER_BITS = 1 << 24


@dataclass(frozen=True)
class Rule:
    """When two sets are linked, and how to tell early that they are not."""

    #: Least intersection of linked sets in percent of their union.
    percent: int
    #: Makes the set of a text: sorted 64-bit hashes.
    set_of: Callable[[bytes | None], np.ndarray]
    #: ``(sizes, marks, k, others)``: how close the marks of ``others`` are to that of ``k``, below zero if too far.
    closeness: Callable[[np.ndarray, np.ndarray, int, np.ndarray], np.ndarray]

    def linked(self, one: np.ndarray, other: np.ndarray) -> bool:
        both = np.concatenate([one, other])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return shared * 100 >= self.percent * (len(both) - shared)


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if not len(keys):
            continue
        if held and held[-1].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _alike(group: pa.Table, rule: Rule) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each member, the later members of other components that may be similar, and how close they are."""
    n, component = (group.column(c).to_numpy() for c in ("n", "component"))
    if (component == component[0]).all():
        return
    marks = np.frombuffer(b"".join(group.column("mark").to_pylist()), "uint8").reshape(len(n), -1)
    for k in range(len(n) - 1):
        later = slice(k + 1, None)
        sizes = 100 * np.minimum(n[later], n[k]) >= rule.percent * np.maximum(n[later], n[k])
        other = np.flatnonzero(sizes & (component[later] != component[k])) + k + 1
        if len(other):
            close = rule.closeness(n, marks, k, other)
            near = close >= 0
            if near.any():
                yield k, other[near], close[near]


def promising(rule: Rule) -> Callable:
    """Keeps the members of each group that have a candidate in it."""
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            found = np.zeros(len(group), bool)
            for k, others, _ in _alike(group, rule):
                found[k] = True
                found[others] = True
            if found.any():
                yield from group.select(["group", "id"]).filter(pa.array(found)).combine_chunks().to_batches()

    return pick


def links(rule: Rule) -> Callable:
    """Gives links that connect all similar members of each group, confirmed on their full sets.

    Each member tries its closest candidates first and skips those it is connected
    with by then, so there are fewer links than members. They join components.
    """
    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            sets = group.column("shingles")
            component = group.column("component").to_numpy().copy()
            found = []
            for k, others, close in _alike(group, rule):
                own = np.frombuffer(sets[k].as_py(), "<u8")
                others = others[np.argsort(-close, kind="stable")]
                while len(others := others[component[others] != component[k]]):
                    if rule.linked(own, np.frombuffer(sets[int(others[0])].as_py(), "<u8")):
                        low, high = sorted((component[k], component[others[0]]))
                        component[component == high] = low
                        found.append((low, high))
                    others = others[1:]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return connect


def sets_of(texts: DataFrame, ids: DataFrame, set_of: Callable[[bytes | None], np.ndarray]) -> DataFrame:
    """``(id, shingles)`` for the rows in ``ids``, without shuffling any text.

    A bitmap of fixed size tells the tasks which ids may be wanted. Where it
    says yes by chance, the later join by id drops the row.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    filled = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod("bit", F.lit(8)).cast("int"))).alias("bits")
    )
    bitmap = np.zeros(FILTER_BITS // 8, "uint8")
    found = filled.toArrow()
    bitmap[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[bits >> 3] >> (bits & 7).astype("uint8") & 1).astype(bool)))
            packed = [set_of(t.as_py()).astype("<u8").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "shingles"])

    return texts.select("id", "text", bit.alias("bit")).mapInArrow(read, "id bigint, shingles binary")


def repeated(rows: DataFrame) -> DataFrame:
    """The rows ``(group, id)`` whose group has other members, after a single exchange.

    Rows are dealt by ranges of (group, id), so a group with very many members is
    split. Rows at the edges of a range are kept in any case.
    """
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, kept = np.empty(0, "int64"), np.empty(0, "int64"), True
        for batch in batches:
            if not len(batch):
                continue
            # The last row waits for the one after it.
            group, ids = np.r_[group, batch.column(0).to_numpy()], np.r_[ids, batch.column(1).to_numpy()]
            same = group[1:] == group[:-1]
            found = np.r_[kept, same[:-1]][: len(same)] | same
            kept = bool(same[-1]) if len(same) else True
            yield pa.RecordBatch.from_arrays([pa.array(c[:-1][found]) for c in (group, ids)], names=["group", "id"])
            group, ids = group[-1:], ids[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(ids)], names=["group", "id"])

    ordered = rows.select("group", "id").repartitionByRange("group", "id").sortWithinPartitions("group", "id")
    return ordered.mapInArrow(pick, "group bigint, id bigint")


class Linker:
    """Collects links between texts, group by group, and joins them into components.

    ``texts`` has ``(id, text)``, ``marks`` has ``(id, n, mark)`` with the size of
    each text's set and a mark of fixed length.
    """

    def __init__(self, texts: DataFrame, marks: DataFrame, rule: Rule):
        self.texts, self.marks, self.rule = texts, marks, rule
        self.components: DataFrame | None = None
        self._links: list[DataFrame] = []
        self._sets: list[DataFrame] = []

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` (id, ...) with the ``component`` each id belongs to so far."""
        if self.components is None:
            return rows.withColumn("component", F.col("id"))
        known = self.components.select(F.col("node").alias("id"), "component")
        return rows.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))

    def _marked(self, rows: DataFrame, sets: DataFrame | None = None) -> DataFrame:
        """``rows`` (group, id) with their marks and sets, each group together and in order."""
        marked = self.placed(rows).join(self.marks, "id")
        marked = marked if sets is None else marked.join(sets, "id")  # the sets last, as they are large
        marked = marked.select("group", *[c for c in marked.columns if c != "group"])
        return marked.repartition("group").sortWithinPartitions("group", "id")

    def compare(self, groups: DataFrame) -> None:
        """Links the similar members of small groups ``(group, id)``."""
        near = self._marked(groups.select("group", "id")).mapInArrow(promising(self.rule), "group bigint, id bigint")
        near = saved(each_once(near), "candidates")
        if near.isEmpty():
            return
        wanted = near.select("id").distinct()
        for sets in self._sets:
            wanted = wanted.join(sets.select("id"), "id", "left_anti")
        self._sets.append(saved(sets_of(self.texts, wanted, self.rule.set_of), "sets"))
        sets = reduce(DataFrame.union, self._sets)
        ordered = self._marked(near, sets)
        self._links.append(saved(ordered.mapInArrow(links(self.rule), "a bigint, b bigint"), "links"))
        self.components = saved(connected_components(reduce(DataFrame.union, self._links), "a", "b"), "components")

    def unsettled(self, groups: DataFrame) -> DataFrame:
        """``(group, id, component, size, main, most)`` for the groups that are not yet one component.

        ``main`` is the component that most of the group's ``size`` members
        belong to, and ``most`` their number.
        """
        rows = self.placed(groups)
        if self.components is None:  # each member is a component of its own
            sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.max("id").alias("main"))
            return rows.join(sizes.where("size > 1").withColumn("most", F.lit(1).cast("bigint")), "group")
        counts = rows.groupBy("group", "component").agg(F.count(F.lit(1)).alias("members"))
        sizes = counts.groupBy("group").agg(
            F.sum("members").alias("size"), F.max(F.struct("members", "component")).alias("main")
        )
        sizes = sizes.select("group", "size", F.col("main.component").alias("main"), F.col("main.members").alias("most"))
        return rows.join(sizes.where("most < size"), "group")


def each_once(groups: DataFrame) -> DataFrame:
    """Small groups ``(group, id)`` without those that repeat the members of another."""
    members = groups.groupBy("group").agg(F.array_sort(F.collect_set("id")).alias("ids")).where("size(ids) > 1")
    return members.select("ids").distinct().select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id"))


def pieces(large: DataFrame) -> DataFrame:
    """Groups ``(group, id, size)`` cut at random into small ones ``(group, id)``."""
    piece = F.pmod(F.xxhash64("id", "group"), F.ceil(F.col("size") * 1.25 / SMALL))
    return large.select(F.xxhash64("group", piece).alias("group"), "id")


def few_against_main(unsettled: DataFrame) -> DataFrame:
    """Small groups that compare members outside the main component with all others.

    For groups with at most ``SMALL / 2`` such members: each of them meets every
    block of the main component, so the rows at most double.
    """
    blocks = F.ceil(F.col("most") * 2 / SMALL).cast("int")
    own = F.array(F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int"))
    block = F.when(F.col("component") == F.col("main"), own).otherwise(F.sequence(F.lit(0), blocks - 1))
    return unsettled.select("group", "id", F.explode(block).alias("block")).select(
        F.xxhash64("group", "block").alias("group"), "id"
    )


def blocks_against_blocks(large: DataFrame) -> DataFrame:
    """Groups ``(group, id, size)`` cut into blocks, one small group for each two of them.

    Complete for any group, but the rows grow with the square of its size. It is
    the last way for large groups that hold many components.
    """
    blocks = F.ceil(F.col("size") * 2 / SMALL).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int")
    cut = large.select("group", "id", blocks.alias("blocks"), block.alias("block"))
    return cut.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "id"
    )
