"""Validated result rows from fetched pages alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from podium.operators import publications


def linked_tables(links: DataFrame, tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The page tables under their listing month and category, and the latest competitions.

    A competition linked more than once counts at its last link, by year, month,
    page of the month and position on it.  Among competitions of one month, event
    and category, only the last linked is in the second table.  Both look at
    narrow rows; the tables' cells are shuffled once.
    """
    page = F.regexp_extract("page_url", r"[?&]strana=([0-9]+)", 1).try_cast("bigint")
    found = tables.where("competition_id is not null").select("url", "competition_id", "event").distinct()
    link = F.struct("year", "month", page.alias("page"), "link_pos", "category_raw", "url")
    last = links.join(found, "url").groupBy("competition_id").agg(F.max(link).alias("link")).select(
        "competition_id", "link.*").join(found, ["competition_id", "url"])
    latest = last.groupBy("year", "month", "event", "category_raw").agg(
        F.max_by("competition_id", F.struct("page", "link_pos", "competition_id")).alias("competition_id"))
    placed = tables.join(last.select("competition_id", "url", "year", "month", "category_raw"), ["competition_id", "url"])
    return placed, latest.select("competition_id")


def results_from_pages(links: DataFrame, tables: DataFrame, category_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated rows of the linked competitions, and the rejects: tables that fail a check and links without a page.

    ``links`` are the curated links of the listing pages, ``tables`` the tables
    of the result pages.  Pages that no link names give nothing.
    """
    placed, latest = linked_tables(links, tables)
    rows, rejected = publications.split_checked(publications.check_tables(placed, category_map, latest), placed)
    lost = links.join(tables.select("url").distinct(), "url", "left_anti").select(
        F.lit("link").alias("stage"), "year", "month", F.col("url").alias("key"), F.lit("no_result_page").alias("reason"),
        F.col("category_raw").alias("detail")).distinct()
    return rows, rejected.unionByName(lost)
