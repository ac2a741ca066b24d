"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written as
Parquet, so a stage can be repeated on its own:

1. quality classifier: drop documents that the byte network rejects;
2. quality rules: drop outliers of their language and source;
3. exact dedup: keep one row of each text;
4. near dedup: keep one document of each group of near-duplicates;
5. packing: place what remains in sequences of a fixed length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geolens.llm import exact_dedup, near_dedup, packing, quality_model, quality_rules
from geolens.llm.common import saved, table


def classify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_model.drop_rejected(docs, table(spark, data_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
