"""Month-by-month validation that resumes where a stopped run left off.

The validated results are stored by listing month.  A run finds the months
of the scraped tables that have no stored output yet, validates only their
rows and writes them; months already stored are never read again or
rewritten, even if their scraped rows changed since.  Every rule of the
validation (last publication, header checks, field size, category, judges)
looks within one listing month or one competition, so validating the
pending months together gives each month exactly what validating it alone
would.

Layout under the store folder:

- ``validated``: validated result rows, partitioned by year and month;
- ``rejects``: rejected tables of the same months, partitioned likewise;
- ``months``: the ledger, one row per finished month with its counts.

A month is written in the order rejects, rows, ledger, each write replacing
only the months it holds.  A run stopped anywhere in between leaves the
month pending or complete, never doubled: a pending month is validated again
and its partial files are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import publications
from podium.sources import store
from podium.session import scratch_location
from podium.sources.tables import Tables

VALIDATED = "validated"
REJECTS = "rejects"
LEDGER = "months"


@dataclass(frozen=True)
class MonthLoad:
    """Outcome of one run: the months it validated and where they went."""

    root: str
    months: list[tuple[int, int]]


def stored_month_set(spark: SparkSession, root: str) -> DataFrame:
    """(year, month) already stored: in the ledger or holding validated rows."""
    ledger = store.stored_months(spark, f"{root}/{LEDGER}")
    rows = store.stored_months(spark, f"{root}/{VALIDATED}")
    return ledger.unionByName(rows).distinct()


def pending_months(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """(year, month, tables) of listing months in ``raw`` that are not in ``stored``.

    ``tables`` counts the distinct (competition_id, table_pos) of the month.
    The month counts are a partial aggregate per task, and the stored set is
    at most one row per calendar month, so the anti join is cheap.
    """
    months = raw.groupBy("year", "month").agg(F.countDistinct("competition_id", "table_pos").alias("tables"))
    return months.join(stored.select("year", "month").distinct(), ["year", "month"], "left_anti")


def load_pending_months(raw: DataFrame, category_map: DataFrame, root: str) -> MonthLoad:
    """Validate and store every month of ``raw`` that ``root`` does not hold yet."""
    spark = raw.sparkSession
    todo = pending_months(raw, stored_month_set(spark, root)).select("year", "month", "tables").persist()
    try:
        # The pending months are at most one row per calendar month.
        months = sorted((r["year"], r["month"]) for r in todo.select("year", "month").collect())
        if not months:
            return MonthLoad(root, [])
        month_rows = raw.join(F.broadcast(todo.select("year", "month")), ["year", "month"], "left_semi")
        # Both writes below read the checked tables; they are worked out once.
        checked = publications.check_tables(month_rows, category_map).persist(StorageLevel.MEMORY_AND_DISK)
        rows, rejects = publications.split_checked(checked, month_rows)
        store.write_by_month(rejects, f"{root}/{REJECTS}")
        store.write_by_month(rows, f"{root}/{VALIDATED}")
        checked.unpersist()
        done = store.read_stage(spark, f"{root}/{VALIDATED}")
        counts = (done.join(F.broadcast(todo.select("year", "month")), ["year", "month"], "left_semi")
                  .groupBy("year", "month").agg(F.count("*").alias("rows")))
        ledger = (todo.join(counts, ["year", "month"], "left")
                  .select("tables", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                          F.current_timestamp().alias("loaded_at"), "year", "month"))
        store.write_by_month(ledger, f"{root}/{LEDGER}")
        return MonthLoad(root, months)
    finally:
        todo.unpersist()


def stored_validated(spark: SparkSession, root: str) -> DataFrame:
    """The validated rows stored under ``root``, in the validated column order."""
    done = store.read_stage(spark, f"{root}/{VALIDATED}")
    if done is None:
        return spark.createDataFrame([], publications.VALIDATED_SCHEMA)
    return done.select(*publications.VALIDATED_COLUMNS)


def incremental_month_load(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the pending months of the tables in ``base`` into the store ``root``.

    Without ``root`` a new store is made under the session's checkpoint
    folder, so every month is pending.  Returns the stored validated rows.
    """
    root = root or scratch_location(spark, "months")
    t = Tables(spark, base)
    load_pending_months(t.raw_tables, t.category_map, root)
    return stored_validated(spark, root)
