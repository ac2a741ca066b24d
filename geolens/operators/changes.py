"""The difference between two states of a table, and how to apply it.

Rows are matched by key, where null equals null.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _values(columns: list[str], keys: list[str]) -> Column:
    return F.struct(*[c for c in columns if c not in keys])


def table_changes(old: DataFrame, new: DataFrame, keys: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """Keys that differ between two tables: ``kind`` and the new values.

    ``kind`` is ``added``, ``removed`` (new values null) or ``changed``. Keys
    must be unique. Columns in ``ignored`` are left out of the comparison and
    the result.
    """
    columns = [c for c in new.columns if c not in ignored]
    before = old.select(*[F.col(k).alias("_old_" + k) for k in keys], _values(columns, keys).alias("_old"))
    after = new.select(*keys, _values(columns, keys).alias("_now"))
    same_key = reduce(and_, [F.col("_old_" + k).eqNullSafe(F.col(k)) for k in keys])
    both = before.join(after, same_key, "full")
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("_now").isNull(), "removed").otherwise("changed")
    differing = both.where(~F.col("_old").eqNullSafe(F.col("_now")))
    key = [F.when(F.col("_now").isNull(), F.col("_old_" + k)).otherwise(F.col(k)).alias(k) for k in keys]
    return differing.select(*key, kind.alias("kind"), *[F.col("_now")[c].alias(c) for c in columns if c not in keys])


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The new table from the old one and the result of :func:`table_changes`."""
    columns = [c for c in changes.columns if c != "kind"]
    rows = old.select(*columns, F.lit("").alias("kind")).unionByName(changes)
    # Every kind of change sorts after the empty text of an old row.
    last = rows.groupBy(*keys).agg(F.max(F.struct("kind", _values(columns, keys).alias("v"))).alias("r"))
    kept = last.where(F.col("r.kind") != "removed")
    return kept.select(*[F.col(c) if c in keys else F.col("r.v")[c].alias(c) for c in columns])
