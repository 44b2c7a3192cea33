"""Operators over the competition links found on listing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.publications import unique_categories

# Upper-case class letters, one of which a graded category name contains.
CLASS_LETTERS = ["A", "B", "C", "D", "E"]
# Substrings that mark ungraded competitions (professional, hobby, open,
# formation and similar); a candidate contains none of them.  Case-sensitive.
EXCLUDED_SUBSTRINGS = ["TPV", "TL", "profi", "OPEN", "Poh", "Profi", "IDSF", "21", "MČ", "Sou", "Hobby"]


def contains_any(c: Column, parts: list[str]) -> Column:
    out = F.lit(False)
    for p in parts:
        out = out | c.contains(p)
    return out


def looks_graded(name: Column) -> Column:
    """True for names with a class letter and none of the excluded substrings."""
    return contains_any(name, CLASS_LETTERS) & ~contains_any(name, EXCLUDED_SUBSTRINGS)


def category_name_candidates(links: DataFrame) -> DataFrame:
    """(category_raw, links): distinct graded-looking names with their link counts."""
    return links.filter(looks_graded(F.col("category_raw"))).groupBy("category_raw").agg(
        F.count("*").alias("links"))


def mark_curated(links: DataFrame, category_map: DataFrame) -> DataFrame:
    """Add ``kept``: the raw category is a key of the curated map (exact match)."""
    keys = unique_categories(category_map).select("category_raw", F.lit(True).alias("kept"))
    return links.join(keys, "category_raw", "left").withColumn("kept", F.coalesce("kept", F.lit(False)))


def filter_curated_links(links: DataFrame, category_map: DataFrame) -> DataFrame:
    """Links whose raw category is curated."""
    kept = links.join(unique_categories(category_map).select("category_raw"), "category_raw", "left_semi")
    return kept.select(*links.columns)


def filter_audit(links: DataFrame, category_map: DataFrame) -> DataFrame:
    """(year, month, kept, total, emptied) per listing month with any link."""
    marked = mark_curated(links, category_map)
    audit = marked.groupBy("year", "month").agg(
        F.count_if("kept").alias("kept"), F.count("*").alias("total"))
    return audit.withColumn("emptied", F.col("kept") == 0)


def emptied_months(audit: DataFrame) -> DataFrame:
    """One row: the number of listing months that lost every link."""
    return audit.agg(F.count_if("emptied").alias("emptied_months"))
