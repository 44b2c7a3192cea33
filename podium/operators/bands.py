"""The rule-based final credit: field-size bands and club counts.

A finalist is credited a final when it placed within the rank limit of the
band its field size falls into and enough distinct clubs entered the
category at the event.  The band table is a small curated rule set, so it is
folded into one ``CASE`` expression evaluated in generated code; no join is
needed.  Should the rule set ever be large, the bands are matched to the
distinct field sizes first and joined back on ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.finalists import CATEGORY_KEYS

# Rule sets up to this many bands become an expression.
MAX_INLINE_BANDS = 1_000


def distinct_clubs_per_category(rows: DataFrame) -> DataFrame:
    """(event, category, unique_clubs): distinct non-null clubs over all tables.

    Two raw categories that unify to one count together.  ``countDistinct`` is
    planned as two partial aggregations, so a large category costs no more
    than its distinct clubs per task.
    """
    return rows.groupBy("event", "category").agg(F.countDistinct("club").alias("unique_clubs"))


def attach_unique_clubs(rows: DataFrame) -> DataFrame:
    """Add ``unique_clubs``, the figure of ``distinct_clubs_per_category``, to rows that ``by_category`` has partitioned.

    The rows stay where they are, in the order that the windows over each table need too.
    """
    category = Window.partitionBy(*CATEGORY_KEYS).orderBy("competition_id", "row_pos")
    entered = F.collect_set("club").over(category.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("unique_clubs", F.size(entered).cast("bigint"))


def _band_rows(bands: DataFrame) -> list | None:
    rows = bands.select("priority", "min_n", "max_n", "max_rank", "min_clubs").limit(MAX_INLINE_BANDS + 1).collect()
    return None if len(rows) > MAX_INLINE_BANDS else sorted(rows, key=lambda r: r["priority"])


def _credit(finalist: Column, rank: Column, clubs: Column, max_rank: Column, min_clubs: Column) -> Column:
    within = F.when(max_rank.isNull(), True).when(max_rank == 0, False).otherwise(rank <= max_rank)
    return F.coalesce((finalist == 1) & within & (clubs >= min_clubs), F.lit(False)).cast("int")


def band_label(bands_rows: list, n: Column, rank: Column, finalist: Column, clubs: Column) -> Column:
    """The credit as a ``CASE`` over bands in priority order (first match wins)."""
    expr = None
    for b in bands_rows:
        hit = n >= F.lit(b["min_n"])
        if b["max_n"] is not None:
            hit = hit & (n <= F.lit(b["max_n"]))
        value = _credit(finalist, rank, clubs, F.lit(b["max_rank"]).cast("bigint"), F.lit(b["min_clubs"]))
        expr = F.when(hit, value) if expr is None else expr.when(hit, value)
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def label_by_rule_bands(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``label``: the rule-based final credit of each row."""
    inline = _band_rows(bands)
    if inline is not None:
        return rows.withColumn("label", band_label(inline, F.col("n"), F.col("rank"), F.col("finalist"),
                                                   F.col("unique_clubs")))
    sizes = rows.select("n").distinct()
    matched = sizes.join(bands, (sizes.n >= bands.min_n) & (bands.max_n.isNull() | (sizes.n <= bands.max_n)))
    first = (matched.withColumn("_r", F.row_number().over(Window.partitionBy("n").orderBy("priority")))
             .filter("_r = 1").select("n", "max_rank", "min_clubs"))
    joined = rows.join(first, "n", "left")
    return joined.withColumn("label", F.coalesce(
        _credit(F.col("finalist"), F.col("rank"), F.col("unique_clubs"), F.col("max_rank"), F.col("min_clubs")),
        F.lit(0))).drop("max_rank", "min_clubs")
