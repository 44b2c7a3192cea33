"""Checks of the curated category table against the categories in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from podium.functions.spelling import spelling_key


def category_map_check(category_map: DataFrame, links: DataFrame, raw: DataFrame) -> DataFrame:
    """(category_raw, status, map_rows, links, competitions, lookalike) for each raw category found anywhere.

    ``status`` is 'missing' (not in the map), 'conflict' (mapped to several
    categories), 'unused', 'doubled' (several equal rows) or 'ok', the first that
    applies.  ``lookalike`` is the first other key of the map with the same
    spelling but for case, blanks and the composition of accents.
    """
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    mapped = category_map.groupBy("category_raw").agg(
        F.count("*").alias("map_rows"), F.countDistinct("category").alias("categories"))
    listed = links.groupBy("category_raw").agg(F.count("*").alias("links"))
    danced = raw.groupBy("category_raw").agg(F.countDistinct("competition_id").alias("competitions"))
    found = mapped.join(listed, "category_raw", "full").join(danced, "category_raw", "full").where(
        "category_raw is not null").select("category_raw", "categories", *map(zero, ["map_rows", "links", "competitions"]))
    status = (F.when(F.col("map_rows") == 0, "missing").when(F.col("categories") > 1, "conflict")
              .when((F.col("links") == 0) & (F.col("competitions") == 0), "unused")
              .when(F.col("map_rows") > 1, "doubled").otherwise("ok"))
    keyed = found.withColumn("key", spelling_key(F.col("category_raw")))
    keys = mapped.select(F.col("category_raw").alias("other"), spelling_key(F.col("category_raw")).alias("key"))
    alike = keyed.join(keys, "key").where("category_raw <> other").groupBy("category_raw").agg(F.min("other").alias("lookalike"))
    return found.join(alike, "category_raw", "left").select(
        "category_raw", status.alias("status"), "map_rows", "links", "competitions", "lookalike")
