"""Near-duplicate texts by MinHash: the similarity of word n-gram sets, found by hashing.

* Texts with equal sets of n-grams are one class, which is worked on once.
* Each class has the minima of many universal hash functions over its set.  Two
  sets agree in a minimum as often as they are similar.  Bands of minima are the
  keys of buckets, and similar classes share at least one bucket; at 85 per cent
  one pair in a hundred million shares none.
* In every bucket all classes meet one pivot.  Classes that are not in one group
  after that are paired by what they and the pivot do not share, so that a large
  group of near copies costs no more than its size.
* A pair goes on if enough minima agree, and is a link if the full sets say so.
  Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.llm import textarrays as ta
from podium.llm.bit_table import bit_tables, held
from podium.llm.components import connected
from podium.llm.set_differences import pairs_apart
from podium.llm.shingles import Shingler
from podium.session import checkpoint_root
from podium.sources.tables import read_table

BANDS, ROWS = 40, 6
# Standard deviations by which the share of agreeing minima may fall below the similarity.
_DEVIATIONS = 6
_TILE = 1024


class MinHasher:
    """Minima of universal hash functions, the keys of their bands, and a short sketch of them."""

    def __init__(self) -> None:
        draws = ta.mix(np.arange(1, 3 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(3, -1)
        self.factors, self.shifts = draws[0].astype(np.uint32) | np.uint32(1), draws[1].astype(np.uint32)
        self.weights = draws[2].reshape(BANDS, ROWS) | np.uint64(1)

    def minima(self, own: np.ndarray) -> np.ndarray:
        """The smallest value of each hash function over a set of 64-bit hashes."""
        values, least = (own >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(values), _TILE):
            np.minimum(least, (values[i:i + _TILE, None] * self.factors + self.shifts).min(0), out=least)
        return least

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """One key for each band of each row of minima."""
        return ta.mix((minima.reshape(-1, BANDS, ROWS).astype(np.uint64) * self.weights).sum(2)).view(np.int64)

    @staticmethod
    def sketch(minima: np.ndarray) -> np.ndarray:
        """One byte for each minimum."""
        return (minima * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _print(own: np.ndarray) -> bytes:
    """A 128-bit fingerprint of a set."""
    return ta.mix(own.copy()).sum().tobytes() + ta.mix(own + np.uint64(7)).sum().tobytes()


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """Set size, fingerprint, band keys and sketch of every text."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, hasher = Shingler(words), MinHasher()
        for batch in batches:
            for a, b, data, offsets in ta.blocks(batch.column(1)):
                sets = list(shingler.sets(data, offsets))
                minima = np.stack([hasher.minima(own) for own in sets])
                bounds = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([_print(own) for own in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(hasher.keys(minima).ravel())),
                     pa.array([x.tobytes() for x in hasher.sketch(minima)], pa.binary())],
                    ["doc_id", "n_shingles", "print", "bands", "sketch"])
    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print binary, bands array<long>, sketch binary")


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and minima allow the similarity."""
    share = percent / 100
    agreeing = BANDS * ROWS * share - _DEVIATIONS * (BANDS * ROWS * share * (1 - share)) ** 0.5

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.array([x.as_buffer() for x in batch.column(c)]).view(np.uint8).reshape(len(batch), -1)
                           if len(batch) else np.zeros((0, 1)) for c in ("left", "right"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(1) >= agreeing))

    side = lambda name, sketch, size: classes.select(F.col("node").alias(name), F.col("sketch").alias(sketch),
                                                     F.col("n_shingles").alias(size))
    both = pairs.join(side("b", "right", "m"), "b").join(side("a", "left", "n"), "a")
    return both.where(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent).select(
        "a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``node`` and the whole set of each of the ``classes``.

    A bit table of fixed size picks the rows while the texts are read, so texts are
    not shuffled; the join afterwards makes the choice exact.
    """
    slot = F.xxhash64("doc_id")
    wanted, = bit_tables(classes.select(slot.alias("key")), "key", F.lit(True))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            batch = batch.filter(pa.array(held(wanted, batch.column(0).to_numpy().view(np.uint64))))
            for _, _, data, offsets in ta.blocks(batch.column(1)):
                sets = list(shingler.sets(data, offsets))
                yield pa.record_batch([pa.array([_print(own) for own in sets], pa.binary()),
                                       pa.array([own.tobytes() for own in sets], pa.binary())], ["print", "own"])

    found = docs.select(slot.alias("slot"), "text").mapInArrow(build, "print binary, own binary")
    return found.join(classes.select("node", "print"), "print").dropDuplicates(["node"]).select("node", "own")


def _links(pairs: DataFrame, classes: DataFrame, sets, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets have the similarity."""
    def overlap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                left, right = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = int((left[np.minimum(np.searchsorted(left, right), len(left) - 1)] == right).sum())
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = _verified(pairs, classes, percent).checkpoint()
    found = sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    both = pairs.join(found.select(F.col("node").alias("b"), F.col("own").alias("right")), "b").join(
        found.select(F.col("node").alias("a"), F.col("own").alias("left")), "a")
    return both.select("a", "b", "left", "right").mapInArrow(overlap, "a long, b long").checkpoint()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every text.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.  A text's
    set holds its distinct ``words``-grams of lower-cased words (A-Z only), or its
    whole sequence if it has fewer words.  Two texts are linked if at least
    ``percent`` per cent of the n-grams of both are common.  Returns one row for each
    row of ``docs``: doc_id, n_shingles (set size), component_id (the smallest doc_id
    that links reach) and kept (whether that is the row's own).

    Null, empty and blank texts have no n-grams and no links, and are kept.  Rows
    without an id take part in groups; one in a group without any id is kept.
    Rows that repeat an id may have different texts.
    """
    checkpoint_root(docs.sparkSession)
    signed = _signed(docs, words).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]).withColumn(
        "node", F.monotonically_increasing_id()).checkpoint()
    buckets = classes.select(F.explode("bands").alias("key"), "node")
    pivots = buckets.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    star = buckets.join(pivots, "key").where("node <> pivot").select("pivot", "node").distinct().checkpoint()
    sets = lambda nodes: _sets(docs, classes.select("node", "doc_id", "print").join(nodes, "node", "left_semi"), words)
    links = _links(star.select(F.col("pivot").alias("a"), F.col("node").alias("b")), classes, sets, percent)
    links = links.unionByName(_links(pairs_apart(star, connected(links), sets, percent), classes, sets, percent))
    placed = classes.select("node", "doc_id", "print").join(connected(links), "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    smallest = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labels = placed.join(smallest, "group").select("print", "component_id").checkpoint()  # so the join can split a hot class
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "print").join(labels, "print", "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored documents of which at least 85 per cent of the three-word shingles agree."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
