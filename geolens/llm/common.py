"""Reading tables, work tables and small column helpers shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.session import work_path

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor never repeats the work before this point.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_workers(spark: SparkSession) -> None:
    """Let Python workers that share this machine's files import this package.

    Elsewhere the package reaches them as usual, with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, known)])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells rows apart by id and text, also where an id repeats."""
    return F.xxhash64(F.col(id_col), F.col(text_col).isNull(), F.col(text_col))


def keep_rows(df: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``df`` whose ``row_key`` is in ``kept``; columns unchanged."""
    keyed = df.withColumn("_row_key", row_key(id_col, text_col))
    return keyed.join(kept.select(F.col("row_key").alias("_row_key")), "_row_key", "left_semi").select(*df.columns)
