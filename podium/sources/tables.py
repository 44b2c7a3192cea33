"""Readers for the stored tables the jobs start from.

The results office data arrives as five Parquet tables: scraped result tables
(``raw_tables``), fetched result pages (``result_pages``), fetched monthly
listing pages (``listing_pages``), the curated category dimension
(``category_map``) and the field-size bands of the final credit
(``rule_bands``).  Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

TABLE_NAMES = ("raw_tables", "result_pages", "listing_pages", "category_map", "rule_bands")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def in_months(table: DataFrame, first: str, last: str) -> DataFrame:
    """The rows of the listing months from ``first`` to ``last``, both given as ``yyyy-MM``.

    The conditions compare the stored columns themselves, so they reach the scan.
    """
    (y0, m0), (y1, m1) = (map(int, month.split("-")) for month in (first, last))
    year, month = F.col("year"), F.col("month")
    return table.where(year.between(y0, y1) & ((year > y0) | (month >= m0)) & ((year < y1) | (month <= m1)))


class Tables:
    """The stored tables under one folder, read on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
