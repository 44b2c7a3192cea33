"""Per-competition window operators: shared places and inferred finalists.

Results do not say who danced the final.  A row is taken as a finalist when
it was credited a final or placed in the top four, or when it directly
follows a finalist with a points gap no larger than its tie count plus one.
That recurrence is evaluated with windows over each table in published row
order.  ``keys`` are the columns that name a table; if the input is already
partitioned by some of them, the windows add a sort but no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranks that always count as reaching the final.
SEED_RANKS = [1, 2, 3, 4]
# What rows are partitioned by for windows over a category at an event, and over one table of it.
# The number before the texts, their hash, makes sorting fast.
CATEGORY_KEYS = ["_texts", "event", "category"]
TABLE_KEYS = [*CATEGORY_KEYS, "competition_id"]


def by_category(rows: DataFrame) -> DataFrame:
    """The rows, partitioned by ``CATEGORY_KEYS``.  Spark leaves rows in place that already are."""
    keyed = rows if "_texts" in rows.columns else rows.withColumn("_texts", F.xxhash64("event", "category"))
    return keyed.repartition(*CATEGORY_KEYS)


def _in_table(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("row_pos")


def count_following_ties(rows: DataFrame, keys: list[str] = ["competition_id"], keep_runs: bool = False) -> DataFrame:
    """Add ``ties``: how many rows directly after this one share its rank.

    Rows with equal rank that follow each other form a run; a run id is the
    running count of rank changes, and ties is the number of rows after this
    one in its run.  Runs never cross a competition.  ``keep_runs`` leaves the
    run ids in ``_run``, which saves ``mark_finalists`` a sort.
    """
    w = _in_table(keys)
    changed = F.when(F.lag("rank").over(w).eqNullSafe(F.col("rank")), 0).otherwise(1)
    runs = rows.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run = Window.partitionBy(*keys, "_run").orderBy("row_pos")
    size = F.count("*").over(run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out = runs.withColumn("ties", (size - F.row_number().over(run)).cast("bigint"))
    return out if keep_runs else out.drop("_run")


def mark_finalists(rows: DataFrame, keys: list[str] = ["competition_id"]) -> DataFrame:
    """Add ``finalist`` (0/1) from obtained_final, obtained_points, rank and ties.

    ``f[i] = seed[i] or (f[i-1] and link[i])`` is the last non-null mark up
    to the row, where a seed marks 1, a row that is neither seed nor linked to
    its predecessor marks 0 and a linked row marks nothing.
    """
    # Runs follow each other in row order, so both orders are the same.
    w = Window.partitionBy(*keys).orderBy("_run", "row_pos") if "_run" in rows.columns else _in_table(keys)
    seed = (F.col("obtained_final") == 1) | F.col("rank").isin(SEED_RANKS)
    gap = F.lag("obtained_points").over(w) - F.col("obtained_points")
    linked = F.coalesce(gap <= F.col("ties") + 1, F.lit(False))
    mark = F.when(seed, 1).when(~linked, 0)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_mark", mark)
            .withColumn("finalist", F.last("_mark", ignorenulls=True).over(running).cast("int"))
            .drop("_mark", "_run"))
