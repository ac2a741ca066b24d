"""The city lookup: a small, hand-kept table of zone centres.

The lookup arrives as ``;``-separated text with a header (or as a table of the
same five text columns). Coordinates are parsed strictly: a value is accepted
only if, trimmed of surrounding white space, it is a plain decimal number.
Rows that fail go to a quarantine instead of producing a zone at the wrong
place (a decimal comma, for instance, is not silently read as a whole number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.schemas import RAW_ZONES, ZONE_COLUMNS

# A plain decimal number: optional sign, digits, optional point and digits.
_DECIMAL = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"
_TRIM_WS = r"^\s+|\s+$"


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw lookup from ``;``-separated text with a header, every column text."""
    return spark.read.schema(RAW_ZONES).option("header", True).option("sep", ";").csv(path)


def read_zones_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw lookup stored as Parquet with the same five text columns."""
    return spark.read.schema(RAW_ZONES).parquet(path)


def _decimal(c: str) -> Column:
    text = F.regexp_extract(F.col(c), _DECIMAL, 1)
    return F.when(F.col(c).rlike(_DECIMAL), text.cast("double"))


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.regexp_replace("id", _TRIM_WS, "").try_cast("int").alias("zone_id"),
        F.col("city"),
        _decimal("lat").alias("lat"),
        _decimal("lng").alias("lon"),
        F.col("timezone"),
        F.col("id").alias("raw_id"),
        F.col("lat").alias("raw_lat"),
        F.col("lng").alias("raw_lng"),
    )


def parse_zones(raw: DataFrame) -> DataFrame:
    """Valid zones: ``zone_id int, city, lat double, lon double, timezone``.

    ``city`` and ``timezone`` are kept exactly as stored.
    """
    return _parsed(raw).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*ZONE_COLUMNS)


def quarantined_zones(raw: DataFrame) -> DataFrame:
    """Lookup rows whose coordinates are not plain decimal numbers, with a reason."""
    p = _parsed(raw)
    return p.where(F.col("lat").isNull() | F.col("lon").isNull()).select(
        F.col("raw_id").alias("id"),
        "city",
        F.col("raw_lat").alias("lat"),
        F.col("raw_lng").alias("lng"),
        "timezone",
        F.when(F.col("lat").isNull(), F.lit("bad_lat")).otherwise(F.lit("bad_lng")).alias("reason"),
    )
