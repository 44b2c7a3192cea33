"""Recoding, rare-value bucketing, deduplication and validity filters of the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import text as T
from podium.operators.joins import broadcast_if_small

# Columns of the modelling table, label first.
MODEL_COLUMNS = ["label", "n", "country", "club", "points_before", "finals_before", "first_in_class",
                 "avg_points", "avg_finals", "participations", "days_in_class", "days_since_first",
                 "prev_participations", "days_in_prev_class", "avg_rank"]
# Clubs with fewer result rows than this are grouped as 'Other'.
MIN_CLUB_ROWS = 100


def recode_countries(rows: DataFrame) -> DataFrame:
    """Replace ``country`` by its unified code, rare countries as 'Other'."""
    return rows.withColumn("country", T.recode_country(F.col("country")))


def bucket_rare_values(rows: DataFrame, column: str, min_rows: int = MIN_CLUB_ROWS,
                       other: str = "Other") -> DataFrame:
    """Replace values of ``column`` seen in fewer than ``min_rows`` rows by ``other``.

    Null is a value of its own: a rare null becomes ``other`` too.  Only the
    frequent values are joined back, by broadcast unless there are very many,
    so the rows stay where they are.  ``rows`` are read more than once.
    """
    frequent = rows.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_rows")).where(F.col("_rows") >= min_rows)
    joined = rows.join(broadcast_if_small(frequent), rows[column].eqNullSafe(F.col("_value")), "left")
    return joined.withColumn(column, F.when(F.col("_rows").isNull(), F.lit(other)).otherwise(F.col(column))) \
        .drop("_value", "_rows")


def numbered_values(rows: DataFrame, column: str, min_rows: int = MIN_CLUB_ROWS, other: str = "Other") -> DataFrame:
    """(_value, _number): the values that ``bucket_rare_values`` keeps, each with a number from 1.

    ``other`` itself is left out, so that it shares the number 0 with rare values.
    The numbers may differ each time they are worked out; store the table before use.
    """
    frequent = rows.groupBy(F.col(column).alias("_value")).count().where(F.col("count") >= min_rows)
    return frequent.where(~F.col("_value").eqNullSafe(F.lit(other))).select(
        "_value", (F.monotonically_increasing_id() + 1).alias("_number"))


def number_values(rows: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """Replace each value of ``column`` by its number in ``numbers``, and values that are not there by 0."""
    joined = rows.join(broadcast_if_small(numbers), rows[column].eqNullSafe(F.col("_value")), "left")
    return joined.withColumn(column, F.coalesce("_number", F.lit(0))).drop("_value", "_number")


def name_values(rows: DataFrame, column: str, numbers: DataFrame, other: str = "Other") -> DataFrame:
    """Undo ``number_values``; 0 becomes ``other``."""
    joined = rows.join(broadcast_if_small(numbers), F.col(column) == F.col("_number"), "left")
    return joined.withColumn(column, F.when(F.col("_number").isNull(), F.lit(other)).otherwise(F.col("_value"))) \
        .drop("_value", "_number")


def model_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*MODEL_COLUMNS)


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Distinct model rows (nulls equal to nulls) with the number of rows each stands for."""
    return rows.groupBy(*MODEL_COLUMNS).agg(F.count("*").alias("count"))


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Keep rows with points_before >= 0 and a field of more than two entries."""
    return rows.filter((F.col("points_before") >= 0) & (F.col("n") > 2))
