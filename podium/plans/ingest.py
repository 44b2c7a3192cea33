"""Ingestion jobs: listing pages, result pages and scraped tables to validated rows.

Each function takes a session and the folder holding the stored tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import text as T
from podium.operators import categories, couples, coverage, links, page_results, publications
from podium.plans import pipeline
from podium.session import scratch_location
from podium.sources import pages
from podium.sources.runs import StageRun, current_stages
from podium.sources.tables import Tables


def extract_listing_links(spark: SparkSession, base: str) -> DataFrame:
    """One row per competition link on every fetched listing page."""
    return pages.extract_listing_links(Tables(spark, base).listing_pages)


def filter_curated_links(spark: SparkSession, base: str) -> DataFrame:
    """Links whose raw category is in the curated category table."""
    t = Tables(spark, base)
    return links.filter_curated_links(pages.extract_listing_links(t.listing_pages), t.category_map)


def filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """Kept and total links per listing month, and whether the month lost all."""
    t = Tables(spark, base)
    return links.filter_audit(pages.extract_listing_links(t.listing_pages), t.category_map)


def reconcile_listing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stated against found competition counts of each listing page."""
    return pages.listing_counts(Tables(spark, base).listing_pages)


def category_name_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Distinct listed category names that look like graded competitions."""
    return links.category_name_candidates(pages.extract_listing_links(Tables(spark, base).listing_pages))


def extract_page_title(spark: SparkSession, base: str) -> DataFrame:
    """The event heading of each fetched result page."""
    return pages.extract_page_title(Tables(spark, base).result_pages)


def extract_result_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every HTML table of every fetched result page, header and cell rows."""
    return pages.extract_result_tables(Tables(spark, base).result_pages)


def keep_last_publication(spark: SparkSession, base: str) -> DataFrame:
    """The tables of the last published version of each event and raw category."""
    out = publications.keep_last_publication(Tables(spark, base).raw_tables)
    return out.select("competition_id", "table_pos", "year", "month", "link_pos", "event", "category_raw",
                      "header", "rows", "scraped_at")


def validate_table_headers(spark: SparkSession, base: str) -> DataFrame:
    """Accepted or the first failing reason, for every results table."""
    return publications.validate_table_headers(Tables(spark, base).raw_tables)


def filter_valid_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Result rows of header-valid tables whose rank cell is a place."""
    return publications.filter_valid_ranks(Tables(spark, base).raw_tables)


def field_size(spark: SparkSession, base: str) -> DataFrame:
    """Ranked entries per header-valid results table."""
    return publications.field_size(Tables(spark, base).raw_tables)


def map_categories(spark: SparkSession, base: str) -> DataFrame:
    """The unified category of each competition, or unknown_category."""
    t = Tables(spark, base)
    return publications.map_categories(t.raw_tables, t.category_map)


def attach_competition_info(spark: SparkSession, base: str) -> DataFrame:
    """The judges of each competition, from its info table."""
    return publications.attach_competition_info(Tables(spark, base).raw_tables)


def validate_result_tables(spark: SparkSession, base: str) -> DataFrame:
    """Validated result rows of the last publications with valid headers and categories."""
    return pipeline.validated(Tables(spark, base))[0]


def rows_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Validated rows and competitions per listing month."""
    return publications.rows_per_month(pipeline.validated(Tables(spark, base))[0])


def pending_months_of(raw: DataFrame, stored: Iterable[tuple[int, int]] | DataFrame) -> DataFrame:
    """(year, month, tables) of listing months in ``raw`` without stored output.

    ``stored`` is a DataFrame of (year, month) or a collection of pairs.
    """
    spark = raw.sparkSession
    if not isinstance(stored, DataFrame):
        stored = spark.createDataFrame(list(stored), "year int, month int")
    months = raw.groupBy("year", "month").agg(
        F.countDistinct("competition_id", "table_pos").alias("tables"))
    return months.join(stored.select("year", "month").distinct(), ["year", "month"], "left_anti")


def pending_months(spark: SparkSession, base: str) -> DataFrame:
    """Listing months of the scraped tables when nothing is stored yet."""
    return pending_months_of(Tables(spark, base).raw_tables, [])


def reject_log(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected listing page, result page, table and row, with stage and reason."""
    return pipeline.rejects(Tables(spark, base))


def publication_lag(spark: SparkSession, base: str) -> DataFrame:
    """Competitions per raw category and months between event date and listing month.

    Shows how late results are published: lag 0 means listed in the month
    of the event.  Each competition counts once; competitions whose event
    date does not parse have a null lag.  The counts are one partial
    aggregate over the distinct competitions.
    """
    comps = Tables(spark, base).raw_tables.select("competition_id", "year", "month", "event",
                                                 "category_raw").dropDuplicates(["competition_id"])
    day = T.parse_event_date(T.split_event(F.col("event"))["date_text"])
    lag = (F.col("year") * 12 + F.col("month")) - (F.year(day) * 12 + F.month(day))
    return comps.select("category_raw", lag.cast("int").alias("lag_months")).groupBy(
        "category_raw", "lag_months").agg(F.count("*").alias("competitions"))


def results_from_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validated result rows worked out from the fetched pages, without scraped tables.

    Stores the page tables, the validated rows by month and the rejects as one run
    below ``out``, by default a new folder under the session's checkpoint folder.
    """
    t, out = Tables(spark, base), out or scratch_location(spark, "pages")
    run = StageRun(spark, out)
    kept = run.write("curated_links", filter_curated_links(spark, base), by_month=True)
    tables = run.write("page_tables", pages.extract_result_tables(t.result_pages))
    rows, rejects = page_results.results_from_pages(kept, tables, t.category_map)
    run.write("validated", rows, by_month=True)
    run.write("rejects", rejects)
    run.publish()
    return current_stages(spark, out)["validated"]


def listing_month_coverage(spark: SparkSession, base: str, first: str = "2001-01", last: str = "2023-12") -> DataFrame:
    """What was fetched, scraped and validated of every listing month from ``first`` to ``last``."""
    t = Tables(spark, base)
    return coverage.listing_month_coverage(t.listing_pages, t.raw_tables, t.category_map, first, last)


def category_map_check(spark: SparkSession, base: str) -> DataFrame:
    """Doubled, conflicting, unused and missing keys of the curated category table."""
    t = Tables(spark, base)
    return categories.category_map_check(t.category_map, pages.extract_listing_links(t.listing_pages), t.raw_tables)


def couple_identities(spark: SparkSession, base: str) -> DataFrame:
    """The spellings under which each couple appears in the validated rows."""
    return couples.couple_identities(pipeline.validated(Tables(spark, base))[0])
