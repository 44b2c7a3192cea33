"""Finds benchmark passages in training texts with spaced seeds.

A seed hashes the words at fixed places of a short window and ignores the
others, so a passage with substituted words still shares seeds with its
source.  Text seeds are joined with benchmark seeds, and around each hit the
aligned words of both sides are compared one by one.

Everything runs as DataFrame expressions.  The benchmark is joined in blocks of
a fixed number of words, each small enough to broadcast, so the words of the
corpus are never shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from podium.sources.tables import read_table

# Words of a window that count (1) or are ignored (0).  However the changed words lie in 8 to 16 aligned
# words of which 75 per cent are equal, one of the masks ignores all those of some window.
MASKS = ("11110100", "11101100", "11010011", "11001011", "10111001", "10011110", "10001111", "01111010", "01100111",
         "01011101", "00110111")
# An overlap is this many aligned words, of which at least this share is equal.
OVERLAP = 16
SHARE = 0.75
# Words of the benchmark that are broadcast together.
BLOCK_WORDS = 1_000_000
_SPAN = len(MASKS[0])


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; empty for a null text."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def _seeded(places: DataFrame, tokens: str, at: str) -> DataFrame:
    """One row for each mask, with its hash of the words from position ``at`` (from 1) on."""
    # The masks share the hashes of the words, so each word of a window is read once.
    window = places.select("*", *[F.xxhash64(F.get(tokens, F.col(at) + (k - 1))).alias(f"__w{k}") for k in range(_SPAN)])
    seeds = [F.xxhash64(F.lit(i), *[f"__w{k}" for k, bit in enumerate(mask) if bit == "1"]) for i, mask in enumerate(MASKS)]
    return window.select(*places.columns, F.explode(F.array(*seeds)).alias("__seed"))


def _positions(tokens: Column) -> Column:
    """Start of every full window; nothing for a text shorter than one."""
    return F.explode(F.when(F.size(tokens) >= _SPAN, F.sequence(F.lit(1), F.size(tokens) - (_SPAN - 1))))


def overlaps(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
             item_key: str = "item_id", item_text: str = "text", overlap: int = OVERLAP,
             share: float = SHARE) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    Around each seed hit, ``overlap`` aligned words of the item (all, if it has
    fewer) are compared; the pair counts if at least ``share`` of them are equal.
    Returns the two keys, ``matched`` (most equal words around one hit) and
    ``compared``.  Texts and items shorter than a seed window of eight words
    match nothing, and so do null texts.  Repeated rows of one key count once.
    """
    held = items.select(F.col(item_key).alias("__item"), words(F.col(item_text)).alias("__own"))
    total = held.agg(F.sum(F.size("__own"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    tokens = docs.select(F.col(key).alias("__key"), words(F.col(text)).alias("__words"))
    places = tokens.select("__key", "__words", _positions(F.col("__words")).alias("__at"))
    seeded = _seeded(places, "__words", "__at")
    found = None
    for block in range(blocks):
        part = held.where(F.pmod(F.xxhash64("__own"), F.lit(blocks)) == block)
        seeds = _seeded(part.select("*", _positions(F.col("__own")).alias("__from")), "__own", "__from")
        hits = seeded.join(F.broadcast(seeds), "__seed")
        pairs = _compared(hits, overlap).groupBy("__key", "__item", "compared").agg(F.max("matched").alias("matched"))
        found = pairs if found is None else found.unionByName(pairs)
    # Items may repeat with another text; the closest one counts.
    return found.where(F.col("matched") >= F.ceil(F.col("compared") * F.lit(share))).groupBy("__key", "__item").agg(
        F.max("matched").alias("matched"), F.max_by("compared", "matched").alias("compared")).select(
        F.col("__key").alias(key), F.col("__item").alias(item_key), "matched", "compared")


def _compared(hits: DataFrame, overlap: int) -> DataFrame:
    """Equal words in the stretch of the item around the hit, aligned with the document."""
    length = F.least(F.size("__own"), F.lit(overlap))
    # The stretch is centred on the seed and shifted to lie inside both texts where it can.
    centred = F.least(F.col("__from") - (overlap - _SPAN) // 2, F.size("__own") - length + 1)
    inside = F.least(centred, F.size("__words") - F.col("__at") + F.col("__from") - length + 1)
    start = F.greatest(inside, F.col("__from") - F.col("__at") + 1, F.lit(1))
    # One term a word keeps the comparison inside generated code, next to the join, so that a
    # text is not copied for each of its windows.
    equal = [F.when((F.lit(i) < length) & (F.get("__own", start + (i - 1)) == F.get(
        "__words", start + F.col("__at") - F.col("__from") + (i - 1))), 1).otherwise(0) for i in range(overlap)]
    return hits.select("__key", "__item", length.alias("compared"), reduce(add, equal).alias("matched"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that hold a passage of a benchmark item, with the item."""
    return overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
