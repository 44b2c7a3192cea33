"""Couples that appear under several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from podium.functions.spelling import spelling_key


def couple_identities(rows: DataFrame) -> DataFrame:
    """(couple, name, rows, spellings) for each distinct spelling of a couple.

    ``name`` is the couple's spelling with the most rows, on a tie the first by
    code point.  Rows are counted per exact spelling first, so the keys are worked
    out once per spelling, and a couple with very many rows is one row after that.
    """
    spelled = rows.where("couple is not null").groupBy("couple").agg(F.count("*").alias("rows")).withColumn(
        "key", spelling_key(F.col("couple")))
    couples = spelled.groupBy("key").agg(F.min_by("couple", F.struct(-F.col("rows"), "couple")).alias("name"),
                                         F.count("*").alias("spellings"))
    return spelled.join(couples, "key").select("couple", "name", "rows", "spellings")
