"""How far each listing month has come through ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from podium.operators import publications
from podium.operators.links import filter_curated_links
from podium.sources import pages
from podium.sources.tables import in_months

MONTH = ["year", "month"]
COUNTS = ["pages", "failed_pages", "stated", "links", "curated", "missing", "scraped", "validated"]


def calendar(spark, first: str, last: str) -> DataFrame:
    """(year, month) of every month from ``first`` to ``last`` (``yyyy-MM``)."""
    day = f"explode(sequence(date'{first}-01', date'{last}-01', interval 1 month)) as day"
    return spark.range(1).selectExpr(day).select(F.year("day").alias("year"), F.month("day").alias("month"))


def listing_month_coverage(listing_pages: DataFrame, raw: DataFrame, category_map: DataFrame,
                           first: str, last: str) -> DataFrame:
    """Pages, links, scraped and validated competitions of each month of a range, zeros where there are none.

    ``missing`` counts curated addresses whose competition was never scraped, in
    whatever month.  All other figures come from rows of the month itself, so
    only those months are read.
    """
    listed, scraped = in_months(listing_pages, first, last), in_months(raw, first, last)
    fetched = listed.groupBy(*MONTH).agg(F.count("*").alias("pages"), F.count_if(F.col("status") != 200).alias("failed_pages"))
    stated = pages.listing_counts(listed).groupBy(*MONTH).agg(F.sum("expected").alias("stated"))
    found = pages.extract_listing_links(listed)
    links = found.groupBy(*MONTH).agg(F.count("*").alias("links"))
    known = raw.select(F.col("competition_id").alias("id")).distinct().withColumn("known", F.lit(True))
    curated = filter_curated_links(found, category_map).select(*MONTH, "url").where("url is not null").distinct()
    curated = curated.join(known, pages.competition_id_of(F.col("url")) == F.col("id"), "left").groupBy(*MONTH).agg(
        F.count("*").alias("curated"), F.count_if(F.col("known").isNull()).alias("missing"))
    danced = scraped.groupBy(*MONTH).agg(F.countDistinct("competition_id").alias("scraped"))
    valid = publications.validated_competitions(scraped, category_map).groupBy(*MONTH).agg(
        F.countDistinct("competition_id").alias("validated"))
    out = calendar(raw.sparkSession, first, last)
    for counts in (fetched, stated, links, curated, danced, valid):
        out = out.join(counts, MONTH, "left")
    return out.select(*MONTH, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS])
