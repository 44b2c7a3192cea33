"""Finds similar sets among many that were all compared with one pivot.

Let D(a) be the elements that a set a and its pivot do not share.  Two sets a and b
differ in |D(a)| + |D(b)| - 2 |D(a) & D(b)| elements.  If they are similar although
not both are similar to the pivot, D(a) and D(b) have common elements, and many
of them.  So one of these is among the first elements of both in any fixed order.
The order puts elements first that few sets of the pivot have, which leaves few
pairs, also where thousands of near copies of one text meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


def differences(star: DataFrame, sets: DataFrame) -> DataFrame:
    """Size n of each node's set, number m and list of the elements that it and the pivot do not share.

    ``star`` has pivot and node, ``sets`` has node and own (the bytes of a sorted
    array of unsigned 64-bit elements).
    """
    def differ(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("right")]
            only = [np.setxor1d(np.frombuffer(x.as_buffer(), np.uint64), y, assume_unique=True).view(np.int64)
                    for x, y in zip(batch.column("left"), own)]
            sizes = [len(x) for x in only]
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int64), *only])))
            yield pa.record_batch([batch.column("pivot"), batch.column("node"), pa.array([len(x) for x in own], pa.int64()),
                                   pa.array(sizes, pa.int64()), lists], ["pivot", "node", "n", "m", "only"])

    both = star.join(sets.select("node", F.col("own").alias("right")), "node").join(
        sets.select(F.col("node").alias("pivot"), F.col("own").alias("left")), "pivot")
    return both.select("pivot", "node", "left", "right").mapInArrow(
        differ, "pivot long, node long, n long, m long, only array<long>")


def pairs_apart(star: DataFrame, groups: DataFrame, sets, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of one pivot that can have the similarity and are not in one group.

    ``star`` has pivot and node, one row for each comparison made; ``groups`` has node
    and component, with every node whose comparison gave a link; ``sets`` is a
    function from a table of nodes to their sets.  No pair that has the
    similarity is missing; most pairs that lack it are.
    """
    of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    placed = star.join(of("node"), "node", "left").join(of("pivot"), "pivot", "left").select(
        "pivot", "node", *[F.coalesce(f"{x}_group", x).alias(f"{x}_group") for x in ("node", "pivot")]).checkpoint()
    # A pivot whose nodes are all in its own group has nothing left to compare, and one with a single node neither.
    open_ = placed.groupBy("pivot").agg(F.count("*").alias("nodes"), F.max((F.col("node_group") != F.col("pivot_group"))).alias(
        "apart")).where("apart and nodes > 1").select("pivot")
    placed = placed.join(open_, "pivot").checkpoint()
    nodes = placed.select(F.explode(F.array("pivot", "node")).alias("node")).distinct()
    found = differences(placed, sets(nodes)).checkpoint()
    elements = found.select("pivot", "node", "n", "m", F.explode("only").alias("element"))
    several = elements.groupBy("pivot", "element").agg(F.count("*").alias("often")).where("often > 1")
    own = Window.partitionBy("pivot", "node")  # one set's elements
    # Elements that no other set has come first; they take up places but need no rows.
    place = F.col("m") - F.count("*").over(own) + F.row_number().over(own.orderBy("often", "element")) - 1
    first = elements.join(several, ["pivot", "element"]).withColumn("place", place).where(
        F.col("place") * percent <= F.col("n") * (100 - percent))
    first = first.join(placed.select("pivot", "node", F.col("node_group").alias("group")), ["pivot", "node"]).checkpoint()
    a, b = first.alias("a"), first.alias("b")
    col = F.col
    # Elements of one set that the other lacks are at most half of what may differ, shifted by the sizes.
    room = lambda x, y: 2 * (100 + percent) * col(f"{x}.place") <= (
        (100 + percent) * (col(f"{x}.m") - col(f"{y}.m")) + (100 - percent) * (col("a.n") + col("b.n")))
    met = (col("a.pivot") == col("b.pivot")) & (col("a.element") == col("b.element")) & (col("a.node") < col("b.node")) & (
        col("a.group") != col("b.group")) & room("a", "b") & room("b", "a")
    return a.join(b, met).select(col("a.node").alias("a"), col("b.node").alias("b")).distinct()
