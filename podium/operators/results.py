"""Typed competition results from validated rows.

Parses the text cells, sets aside rows whose figures do not convert, infers
finalists, counts clubs per event and category, credits rule-based finals and
splits the category and event text.  All of it is column expressions and
per-competition windows, so the plan stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import text as T
from podium.operators.bands import attach_unique_clubs, label_by_rule_bands
from podium.operators.finalists import TABLE_KEYS, by_category, count_following_ties, mark_finalists

# Columns of the full results data set, raw text included.
FULL_COLUMNS = ["competition_id", "row_pos", "rank_raw", "couple", "club_raw", "gained_raw", "total_raw", "n",
                "judges", "category", "event", "country", "club", "obtained_final", "obtained_points",
                "points_after", "finals_after", "points_before", "finals_before", "rank", "finalist",
                "unique_clubs", "label", "age_group", "skill_class", "discipline", "event_date", "title"]
# The columns of compiled results without the raw text cells.
RESULT_COLUMNS = ["competition_id", "row_pos", "couple", "n", "judges", "category", "event", "country", "club",
                  "obtained_final", "obtained_points", "points_after", "finals_after", "points_before",
                  "finals_before", "rank", "finalist", "unique_clubs", "label", "age_group", "skill_class",
                  "discipline", "event_date", "title"]
# Text cells that the figures are parsed from.
RAW_CELLS = ["rank_raw", "club_raw", "gained_raw", "total_raw"]
# Columns that only describe the competition; the narrower data set lacks them.
NARROW_DROP = ["judges", "category", "event", "unique_clubs"]


def parse_cells(validated: DataFrame) -> DataFrame:
    """Add parsed figures and an ``_ok`` flag that all three cells converted."""
    g = T.parse_gained(F.col("gained_raw"))
    t = T.parse_totals(F.col("total_raw"))
    r = T.parse_rank(F.col("rank_raw"))
    cc = T.parse_club_country(F.col("club_raw"))
    return validated.select(
        "*",
        cc["club"].alias("club"), cc["country"].alias("country"),
        g["obtained_points"].alias("obtained_points"), g["obtained_final"].alias("obtained_final"),
        t["points_after"].alias("points_after"), t["finals_after"].alias("finals_after"),
        r["rank"].alias("rank"),
        (g["ok"] & t["ok"] & r["ok"]).alias("_ok"),
    )


def unparsed_rejects(parsed: DataFrame) -> DataFrame:
    """Reject-log rows for validated rows whose cells do not convert."""
    bad = parsed.filter(~F.col("_ok"))
    return bad.select(
        F.lit("row").alias("stage"), "year", "month",
        F.concat_ws(":", F.col("competition_id").cast("string"), F.col("row_pos").cast("string")).alias("key"),
        F.lit("unparsed_value").alias("reason"),
        F.concat_ws(" | ", F.coalesce("rank_raw", F.lit("")), F.coalesce("gained_raw", F.lit("")),
                    F.coalesce("total_raw", F.lit(""))).alias("detail"))


def balance_before(parsed: DataFrame) -> DataFrame:
    """Add points and finals held before the competition."""
    return parsed.withColumns({
        "points_before": F.col("points_after") - F.col("obtained_points"),
        "finals_before": F.col("finals_after") - F.col("obtained_final"),
    })


def split_texts(rows: DataFrame) -> DataFrame:
    """Add age group, class and discipline from the category; date and title from the event."""
    cat = T.split_category(F.col("category"))
    ev = T.split_event(F.col("event"))
    return rows.withColumns({
        "age_group": cat["age_group"], "skill_class": cat["skill_class"], "discipline": cat["discipline"],
        "event_date": T.parse_event_date(ev["date_text"]), "title": ev["title"],
    })


def compile_rows(parsed: DataFrame, bands: DataFrame) -> DataFrame:
    """The full typed results data set, of validated rows with their figures from ``parse_cells``.

    The rows are shuffled once, by event and category, which serves the finalists of
    each table and the clubs of each category.  Columns that ``parsed`` lacks are
    missing from the results too; category and event are split unless they already are.
    """
    # Clubs are counted first: counted later, every row would carry its list of clubs through all windows.
    good = attach_unique_clubs(by_category(balance_before(parsed.filter(F.col("_ok")).drop("_ok"))))
    finals = mark_finalists(count_following_ties(good, TABLE_KEYS, keep_runs=True), TABLE_KEYS)
    labelled = label_by_rule_bands(finals, bands)
    full = labelled if "event_date" in labelled.columns else split_texts(labelled)
    return full.select(*[c for c in FULL_COLUMNS if c in full.columns])


def compile_results(parsed: DataFrame, bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The results of ``compile_rows`` and the rejects of rows that do not convert."""
    return compile_rows(parsed, bands), unparsed_rejects(parsed)
