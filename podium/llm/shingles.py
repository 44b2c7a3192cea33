"""Near-duplicate texts: a join on the Jaccard similarity of their word n-grams.

The overlap of all texts is the product of the document-by-n-gram incidence
matrix with its transpose.  It is sparse, and only a part of it is computed:

* Texts with equal sets of n-grams are one class with one representative.
* Two sets that are similar enough share one of their first n-grams in any fixed
  order; how many are first follows from the size of the set.  Only these columns
  are multiplied.  The order puts n-grams that many texts share last.
* In a column each text first meets one pivot, and pairs that cannot reach the
  similarity by their sizes are discarded.  Exact overlap counts of the remaining
  pairs give links and groups.  Then all texts of a column that are still in
  different groups meet each other, the pivot among them, so that every common
  column of such a pair is counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from podium.llm import textarrays as ta
from podium.llm.bit_table import bit_tables, held
from podium.llm.components import connected
from podium.session import checkpoint_root
from podium.sources.tables import read_table

# Slots of the table of n-gram frequencies, which only decides the order.
_SLOT_BITS = 18


class Shingler:
    """Sets of hashed word n-grams of the texts of a block."""

    def __init__(self, words: int):
        self.words, self.powers, self.codes = words, ta.Powers(), ta.byte_codes(fold_case=True)
        self.factors = ta.mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)

    def sets(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
        starts, ends, first = ta.word_bounds(data, offsets)
        hashes = ta.word_hashes(data, starts, ends, self.powers, self.codes)
        joined = np.zeros(max(0, len(hashes) - self.words + 1), np.uint64)
        for k, factor in enumerate(self.factors):
            joined += hashes[k:k + len(joined)] * factor
        joined = ta.mix(joined)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= self.words:
                yield np.unique(joined[a:b - self.words + 1])
            elif b > a:
                yield ta.mix((hashes[a:b] * self.factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How far each slot of n-grams is above the average frequency, as a power of two."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, counts = Shingler(words), np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in ta.blocks(batch.column(0)):
                found = [x for x in shingler.sets(data, offsets)]
                slots = (np.concatenate(found) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
                counts += np.bincount(slots, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["slot", "n"])

    table = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _SLOT_BITS)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return np.log2(np.maximum(counts / max(counts.mean(), 1.0), 1.0)).astype(np.uint64)


def _signatures(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Set size, fingerprint and first n-grams of every text."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for a, b, data, offsets in ta.blocks(batch.column(1)):
                sizes, prints, firsts = [], [], []
                for own in shingler.sets(data, offsets):
                    sizes.append(len(own))
                    prints.append(ta.mix(own.copy()).sum().tobytes() + ta.mix(own + np.uint64(7)).sum().tobytes())
                    order = levels[own >> np.uint64(64 - _SLOT_BITS)] << np.uint64(58) | own >> np.uint64(6)
                    first = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                    firsts.append(np.sort(order)[:first].view(np.int64))
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in firsts])]).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(firsts)))],
                    ["doc_id", "n_shingles", "print", "first"])
    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, print binary, first array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The whole set of each text whose doc_id is in ``ids``.

    A bit table of fixed size picks the rows while the texts are read, so that
    neither the texts nor the ids have to be shuffled or collected whole; the
    join afterwards makes the choice exact.
    """
    slot = F.xxhash64("doc_id")
    wanted, = bit_tables(ids.select(slot.alias("key")), "key", F.lit(True))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            batch = batch.filter(pa.array(held(wanted, batch.column(1).to_numpy().view(np.uint64))))
            for a, b, data, offsets in ta.blocks(batch.column(2)):
                yield pa.record_batch([batch.column(0)[a:b], pa.array([x.tobytes() for x in shingler.sets(data, offsets)],
                                                                     pa.binary())], ["doc_id", "own"])
    found = docs.where("doc_id is not null").select("doc_id", slot.alias("slot"), "text").mapInArrow(
        build, "doc_id long, own binary")
    return found.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have the similarity, by exact overlap counts."""
    def overlap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple = (None, None)
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                if known[0] != x:
                    known = x, np.frombuffer(x.as_buffer(), np.uint64)
                left, right = known[1], np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(left, right)
                both = int((left[np.minimum(at, len(left) - 1)] == right).sum())
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    right = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("own").alias("right")), "b")
    both = right.join(sets.select(F.col("doc_id").alias("a"), F.col("own").alias("left")), "a")
    return both.select("a", "b", "left", "right").mapInArrow(overlap, "a long, b long")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that can have the similarity, from a row (a, n, b, m) for each common column.

    The columns counted are the first of both sets in one order, so beyond them at
    most the rest of one set can be common.  A pair of which ``shared`` lacks some
    common columns may be missed.
    """
    possible = F.col("common") + F.greatest(*[F.ceil(F.col(x) * percent / 100) - 1 for x in ("n", "m")])
    return shared.where(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent).groupBy("a", "b").agg(
        F.count("*").alias("common"), F.first("n").alias("n"), F.first("m").alias("m")).where(
        possible * (100 + percent) >= (F.col("n") + F.col("m")) * percent).select("a", "b")


def _repeated(columns: DataFrame) -> DataFrame:
    """The rows of n-grams that several texts have, and a few others."""
    often = columns.select(F.explode("first").alias("gram")).groupBy("gram").count().where("count > 1")
    # N-grams are led by their frequency level, so their bits are spread anew.
    several, = bit_tables(often.select(F.xxhash64("gram").alias("key")), "key", F.lit(True))

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array(held(several, batch.column("key").to_numpy().view(np.uint64)))
            yield batch.filter(keep).select(["gram", "doc_id", "n"])
    return columns.select(F.explode("first").alias("gram"), "doc_id", F.col("n_shingles").alias("n")).withColumn(
        "key", F.xxhash64("gram")).mapInArrow(pick, "gram long, doc_id long, n long")


def _links(docs: DataFrame, shared: DataFrame, words: int, percent: int) -> DataFrame:
    """The similar pairs among texts that share columns."""
    pairs = _candidates(shared, percent).checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return _similar(pairs, _sets_of(docs, ids, words), percent).checkpoint()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every text.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.  A
    text's set holds its distinct ``words``-grams of lower-cased words (A-Z only),
    or its whole sequence if it has fewer words.  Two texts are linked if at least
    ``percent`` per cent of the n-grams of both are common.  Returns doc_id,
    n_shingles (set size) and component_id, the smallest doc_id that links reach.
    Null, empty and blank texts have no n-grams and no links.  Rows that repeat a
    doc_id are expected to repeat the text.
    """
    checkpoint_root(docs.sparkSession)
    signed = _signatures(docs, words, percent, _frequencies(docs, words)).checkpoint()
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "print").agg(
        F.min("doc_id").alias("class")).checkpoint()  # stored, so that the last join can split a hot class
    columns = _repeated(signed.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi"))
    pivots = columns.groupBy("gram").agg(F.min(F.struct("doc_id", "n")).alias("pivot"))
    shared = columns.join(pivots, "gram").checkpoint()
    links = _links(docs, shared.where("doc_id > pivot.doc_id").select(
        F.col("pivot.doc_id").alias("a"), F.col("pivot.n").alias("n"),
        F.col("doc_id").alias("b"), F.col("n").alias("m")), words, percent)
    groups = connected(links)
    # What the pivots did not join: texts of one column in different groups.  A pair can have other
    # pivots in some of its columns, so only here are all of its columns counted.
    placed = shared.select("gram", "doc_id", "n").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.select("gram", F.col("doc_id").alias("a"), "n", F.coalesce("component", "doc_id").alias("one"))
    other = placed.select("gram", F.col("a").alias("b"), F.col("n").alias("m"), F.col("one").alias("two"))
    apart = placed.join(other, "gram").where("a < b and one <> two").select("a", "n", "b", "m")
    groups = connected(links.unionByName(_links(docs, apart, words, percent)))
    members = signed.drop("first").join(classes, ["n_shingles", "print"], "left").join(
        groups.withColumnRenamed("node", "class"), "class", "left")
    return members.select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored documents of which at least 85 per cent of the four-word shingles agree."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)
