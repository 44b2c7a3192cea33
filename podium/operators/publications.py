"""From scraped result tables to validated result rows.

A scraped table arrives as one row holding its header and all of its cell
rows, so every per-table step (header checks, counting ranked entries, finding
cells by header name) is an expression over that one row and needs no
shuffle.  The only payload shuffle is the one that brings copies of a table
together, keyed by ``competition_id``; the steps that look across
competitions (the last publication of an event and category) work on a narrow
table of one row per competition and come back as a semi join on the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import text as T
from podium.operators.finalists import CATEGORY_KEYS, TABLE_KEYS, by_category
from podium.operators.joins import broadcast_if_small
from podium.operators.results import split_texts

# Header names of a results table, in published order.
RANK_COL = "Umístění"
START_NUMBER_COL = "Číslo páru"
COUPLE_COL = "Taneční pár"
CLUB_COL = "Klub(stát)"
GAINED_COL = "Body a finále získané v soutěži"
TOTAL_COL = "Body a finále po soutěži"
NEW_CLASS_COL = "Nově získaná třída"
NOTE_COL = "Pozn."
# Cells that the results use, and their header names.
CELLS = {"rank_raw": RANK_COL, "couple": COUPLE_COL, "club_raw": CLUB_COL, "gained_raw": GAINED_COL,
         "total_raw": TOTAL_COL}
# Columns a valid results table must have although the results do not use them.
REQUIRED_UNUSED_COLS = [START_NUMBER_COL, NEW_CLASS_COL, NOTE_COL]
RESULTS_WIDTH = 8
# 0-based position of the points column, whose header is blank when a table
# publishes no points.
POINTS_POS = 5

ACCEPTED = "accepted"

VALIDATED_COLUMNS = ["competition_id", "row_pos", "year", "month", "rank_raw", "couple", "club_raw",
                     "gained_raw", "total_raw", "n", "judges", "category", "event"]
VALIDATED_SCHEMA = ("competition_id bigint, row_pos int, year int, month int, rank_raw string, couple string, "
                    "club_raw string, gained_raw string, total_raw string, n bigint, judges string, category string, "
                    "event string")
REJECT_COLUMNS = ["stage", "year", "month", "key", "reason", "detail"]


def distinct_tables(raw: DataFrame) -> DataFrame:
    """One row per (competition_id, table_pos): copies of a table are identical."""
    return raw.dropDuplicates(["competition_id", "table_pos"])


def latest_competitions(raw: DataFrame) -> DataFrame:
    """competition_id of the last publication of each (year, month, event, category_raw).

    A table set published twice in a listing month carries a higher
    ``link_pos`` the second time.  The maximum is a partial aggregate, so even
    a very large group costs one row per task before the shuffle.
    """
    keys = ["year", "month", "event", "category_raw"]
    comps = raw.select("competition_id", *keys, "link_pos").distinct()
    latest = comps.groupBy(*keys).agg(F.max("link_pos").alias("link_pos"))
    return comps.join(latest, keys + ["link_pos"], "left_semi").select("competition_id").distinct()


def keep_last_publication(raw: DataFrame) -> DataFrame:
    """All tables of the last published version of each event and raw category."""
    return distinct_tables(raw).join(latest_competitions(raw), "competition_id", "left_semi")


def header_reason(header: Column) -> Column:
    """The first reason a results header fails, or 'accepted'.

    In order: a blank points header (the table has no points), a width other
    than eight, no rank column, and a missing start number, new class or
    note column.  Names compare exactly.
    """
    points_header = F.coalesce(F.try_element_at(header, F.lit(POINTS_POS + 1)), F.lit(""))
    missing_unused = F.lit(False)
    for name in REQUIRED_UNUSED_COLS:
        missing_unused = missing_unused | ~F.array_contains(header, name)
    return (F.when((F.size(header) > POINTS_POS) & points_header.rlike(r"(?U)^\s*$"), "without_points")
            .when(F.size(header) != RESULTS_WIDTH, "column_count")
            .when(~F.array_contains(header, RANK_COL), "missing_rank_column")
            .when(missing_unused, "missing_column")
            .otherwise(ACCEPTED))


def results_tables(raw: DataFrame) -> DataFrame:
    """The results table (table_pos 0) of each competition, copies removed.

    Dropping the copies is an aggregate on ``competition_id``: every task
    first keeps one copy per competition, and only those cross the shuffle,
    so a table delivered many times costs no more than once on the wire.
    The output is hash partitioned by ``competition_id``, which the
    per-competition windows later reuse.
    """
    return raw.filter(F.col("table_pos") == 0).dropDuplicates(["competition_id"])


def validate_table_headers(raw: DataFrame) -> DataFrame:
    """(competition_id, reason) for every results table."""
    return results_tables(raw).select("competition_id", header_reason(F.col("header")).alias("reason"))


def judges_of(raw: DataFrame) -> DataFrame:
    """(competition_id, judges): row 0, column 1 of the info table (table_pos 1)."""
    info = raw.filter(F.col("table_pos") == 1).select(
        "competition_id",
        F.try_element_at(F.try_element_at("rows", F.lit(1)), F.lit(2)).alias("judges"))
    return info.dropDuplicates(["competition_id"])


def attach_competition_info(raw: DataFrame) -> DataFrame:
    """(competition_id, event, judges) for every competition with a results table."""
    comps = results_tables(raw).select("competition_id", "event")
    return comps.join(judges_of(raw), "competition_id", "left")


def unique_categories(category_map: DataFrame) -> DataFrame:
    """The curated map with its repeated rows removed, ready to broadcast."""
    return broadcast_if_small(category_map.select("category_raw", "category").dropDuplicates(["category_raw"]))


def map_categories(raw: DataFrame, category_map: DataFrame) -> DataFrame:
    """(competition_id, category_raw, category, status) with exact key matching."""
    comps = raw.select("competition_id", "category_raw").distinct()
    mapped = comps.join(unique_categories(category_map), "category_raw", "left")
    return mapped.select("competition_id", "category_raw", "category",
                         F.when(F.col("category").isNull(), "unknown_category").otherwise("ok").alias("status"))


def _position(name: str) -> Column:
    """The 1-based position of the header ``name`` (first match), or null."""
    return F.nullif(F.array_position("header", name), F.lit(0)).cast("int")


def _ranked_count(position: Column | None = None) -> Column:
    """Number of cell rows of a table row whose rank cell, at ``position``, is a place."""
    position = _position(RANK_COL) if position is None else position
    return F.size(F.filter("rows", lambda cells: T.is_rank_cell(F.try_element_at(cells, position)))).cast("bigint")


def ranked_rows(tables: DataFrame, keep: list[str]) -> DataFrame:
    """Explode accepted results tables into rows whose rank cell is a place.

    ``n`` counts those rows per table and is computed on the table row itself,
    before the explode, with a higher-order ``filter``; ``row_pos`` is the
    1-based position among all published rows.
    """
    # The columns are looked up once per table, so that the header need not be copied to every row.
    placed = tables.select(*keep, "rows", *[_position(name).alias(f"_{cell}") for cell, name in CELLS.items()])
    exploded = placed.withColumn("n", _ranked_count(F.col("_rank_raw"))).select(
        *keep, "n", *[f"_{cell}" for cell in CELLS], F.posexplode("rows").alias("pos", "cells"))
    out = exploded.select(*keep, (F.col("pos") + 1).alias("row_pos"),
                          *[F.try_element_at("cells", F.col(f"_{cell}")).alias(cell) for cell in CELLS], "n")
    return out.filter(T.is_rank_cell(F.col("rank_raw")))


def filter_valid_ranks(raw: DataFrame) -> DataFrame:
    """(competition_id, row_pos, rank_raw) of ranked rows in header-valid tables."""
    tables = results_tables(raw).filter(header_reason(F.col("header")) == ACCEPTED)
    return ranked_rows(tables, ["competition_id"]).select("competition_id", "row_pos", "rank_raw")


def field_size(raw: DataFrame) -> DataFrame:
    """(competition_id, n) for header-valid tables with at least one ranked row."""
    tables = results_tables(raw).filter(header_reason(F.col("header")) == ACCEPTED)
    sized = tables.select("competition_id", _ranked_count().alias("n"))
    return sized.filter(F.col("n") > 0)


def check_tables(raw: DataFrame, category_map: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The results table of each last publication with its unified category and ``reason``.

    ``reason`` is 'accepted' or the first failing check: the header checks,
    then a category missing from the curated map.  ``latest`` gives the
    competition_id of the last publications, if the caller knows them.
    """
    latest = latest_competitions(raw) if latest is None else latest
    tables = results_tables(raw).join(latest, "competition_id", "left_semi")
    return (tables.join(unique_categories(category_map), "category_raw", "left")
            .withColumn("reason", header_reason(F.col("header")))
            .withColumn("reason", F.when((F.col("reason") == ACCEPTED) & F.col("category").isNull(),
                                         F.lit("unknown_category")).otherwise(F.col("reason"))))


def split_checked(checked: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated rows of the accepted tables of ``checked`` and reject rows of the others.

    ``raw`` supplies the info tables that hold the judges.
    """
    rejects = checked.filter(F.col("reason") != ACCEPTED).select(
        F.lit("table").alias("stage"), "year", "month",
        F.col("competition_id").cast("string").alias("key"), "reason",
        F.when(F.col("reason") == "unknown_category", F.col("category_raw"))
        .otherwise(F.array_join("header", "; ")).alias("detail"))
    accepted = checked.filter(F.col("reason") == ACCEPTED)
    rows = ranked_rows(accepted, ["competition_id", "year", "month", "category", "event"])
    validated = rows.join(judges_of(raw), "competition_id", "left").select(*VALIDATED_COLUMNS)
    return validated, rejects


def validate_result_tables(raw: DataFrame, category_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated result rows and the rejected tables.

    Only the last publication of each event and raw category is considered.
    Its results table is rejected whole for the first failing header check,
    or for a category missing from the curated map; accepted tables give one
    row per ranked cell row, with the field size ``n``, the unified category
    and the judges of the info table.
    """
    return split_checked(check_tables(raw, category_map), raw)


def accepted_rows(raw: DataFrame, category_map: DataFrame) -> DataFrame:
    """Ranked rows of all tables that pass the checks, every copy and every publication included.

    The tables are taken apart where they are read, so that no whole table is shuffled.
    ``published_once`` leaves the rows that count.
    """
    tables = raw.filter((F.col("table_pos") == 0) & (header_reason(F.col("header")) == ACCEPTED))
    return ranked_rows(tables.join(unique_categories(category_map), "category_raw"),
                       ["competition_id", "category", "event"])


def published_once(rows: DataFrame, raw: DataFrame, category_map: DataFrame) -> DataFrame:
    """Of ``accepted_rows``, one copy of each row of the last publications, with the parts of category and event.

    The rows are shuffled by event and category.  The competitions to keep are
    brought to them as one list for each event and category, whose texts are
    split there and not once for every row.
    """
    results = raw.filter(F.col("table_pos") == 0).select("competition_id", "event", "category_raw")
    latest = results.join(latest_competitions(raw), "competition_id", "left_semi").join(
        unique_categories(category_map), "category_raw")
    kept = by_category(latest).groupBy(*CATEGORY_KEYS).agg(F.collect_set("competition_id").alias("_kept"))
    # A hash join, so that the rows need not be sorted for it.
    found = by_category(rows).join(split_texts(kept).hint("shuffle_hash"), CATEGORY_KEYS).where(
        F.array_contains("_kept", F.col("competition_id"))).drop("_kept")
    copies = Window.partitionBy(*TABLE_KEYS).orderBy("row_pos")
    return found.withColumn("_copy", F.lag("row_pos").over(copies).eqNullSafe(F.col("row_pos"))).where(
        ~F.col("_copy")).drop("_copy")


def validated_competitions(raw: DataFrame, category_map: DataFrame) -> DataFrame:
    """(competition_id, year, month) of the competitions with at least one validated row."""
    checked = check_tables(raw, category_map).filter(F.col("reason") == ACCEPTED)
    return checked.filter(_ranked_count() > 0).select("competition_id", "year", "month")


def rows_per_month(validated: DataFrame) -> DataFrame:
    """(year, month, rows, competitions) of validated rows."""
    return validated.groupBy("year", "month").agg(
        F.count("*").alias("rows"), F.countDistinct("competition_id").alias("competitions"))
