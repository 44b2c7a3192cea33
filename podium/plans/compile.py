"""Compile jobs: validated rows to typed, labelled results.

Each parsing step is also offered on its own over the validated rows, so a
data team can inspect one rule at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import text as T
from podium.operators import bands, cleaning, finalists, results
from podium.plans import pipeline
from podium.sources.tables import Tables

KEY = ["competition_id", "row_pos"]


def _validated(spark: SparkSession, base: str) -> DataFrame:
    return pipeline.validated(Tables(spark, base))[0]


def _convertible(spark: SparkSession, base: str) -> DataFrame:
    """Validated rows whose gained, totals and rank cells all convert."""
    parsed = results.parse_cells(_validated(spark, base))
    return parsed.filter(F.col("_ok")).drop("_ok")


def _compiled(spark: SparkSession, base: str) -> DataFrame:
    return pipeline.compiled(Tables(spark, base))[0]


def parse_club_country(spark: SparkSession, base: str) -> DataFrame:
    """Club name and country code of each validated row."""
    cc = T.parse_club_country(F.col("club_raw"))
    return _validated(spark, base).select(*KEY, cc["club"].alias("club"), cc["country"].alias("country"))


def parse_gained(spark: SparkSession, base: str) -> DataFrame:
    """Points gained and credited final of each validated row."""
    g = T.parse_gained(F.col("gained_raw"))
    return _validated(spark, base).select(*KEY, g["obtained_points"].alias("obtained_points"),
                                          g["obtained_final"].alias("obtained_final"), g["ok"].alias("ok"))


def parse_totals(spark: SparkSession, base: str) -> DataFrame:
    """Points and finals after the competition of each validated row."""
    t = T.parse_totals(F.col("total_raw"))
    return _validated(spark, base).select(*KEY, t["points_after"].alias("points_after"),
                                          t["finals_after"].alias("finals_after"), t["ok"].alias("ok"))


def parse_rank(spark: SparkSession, base: str) -> DataFrame:
    """Numeric rank, the best place of a shared place, of each validated row."""
    r = T.parse_rank(F.col("rank_raw"))
    return _validated(spark, base).select(*KEY, r["rank"].alias("rank"), r["ok"].alias("ok"))


def balance_before(spark: SparkSession, base: str) -> DataFrame:
    """Points and finals held before the competition, where gained and totals parse."""
    g = T.parse_gained(F.col("gained_raw"))
    t = T.parse_totals(F.col("total_raw"))
    rows = _validated(spark, base).filter(g["ok"] & t["ok"])
    return rows.select(*KEY, (t["points_after"] - g["obtained_points"]).alias("points_before"),
                       (t["finals_after"] - g["obtained_final"]).alias("finals_before"))


def split_category(spark: SparkSession, base: str) -> DataFrame:
    """Age group, class and discipline of each distinct unified category."""
    cat = T.split_category(F.col("category"))
    return _validated(spark, base).select("category").distinct().select(
        "category", cat["age_group"].alias("age_group"), cat["skill_class"].alias("skill_class"),
        cat["discipline"].alias("discipline"))


def _events(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).raw_tables.select("event").distinct()


def split_event(spark: SparkSession, base: str) -> DataFrame:
    """Date text and title of each distinct event text."""
    ev = T.split_event(F.col("event"))
    return _events(spark, base).select("event", ev["date_text"].alias("date_text"), ev["title"].alias("title"))


def parse_event_date(spark: SparkSession, base: str) -> DataFrame:
    """Calendar date of each distinct event text."""
    ev = T.split_event(F.col("event"))
    return _events(spark, base).select("event", T.parse_event_date(ev["date_text"]).alias("event_date"))


def count_following_ties(spark: SparkSession, base: str) -> DataFrame:
    """Rows directly after each result row that share its rank."""
    return finalists.count_following_ties(_convertible(spark, base)).select(*KEY, "ties")


def mark_finalists(spark: SparkSession, base: str) -> DataFrame:
    """Inferred finalists of each competition."""
    rows = finalists.count_following_ties(_convertible(spark, base))
    return finalists.mark_finalists(rows).select(*KEY, "finalist")


def distinct_clubs_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Distinct clubs entered in each unified category at each event."""
    return bands.distinct_clubs_per_category(_convertible(spark, base))


def label_by_rule_bands(spark: SparkSession, base: str) -> DataFrame:
    """The rule-based final credit of each compiled row."""
    return _compiled(spark, base).select(*KEY, "label")


def compile_results_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Typed results with finalists, club counts, credits and split texts."""
    return _compiled(spark, base).select(*results.RESULT_COLUMNS)


def recode_countries(spark: SparkSession, base: str) -> DataFrame:
    """Unified country codes of each compiled row."""
    return _compiled(spark, base).select(*KEY, T.recode_country(F.col("country")).alias("country"))


def bucket_rare_clubs(spark: SparkSession, base: str) -> DataFrame:
    """Clubs of history rows, those with fewer than 100 rows as Other."""
    rows = pipeline.history_input(Tables(spark, base), *KEY, "club")
    return cleaning.bucket_rare_values(rows, "club")
