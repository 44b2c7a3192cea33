"""Placement of rows on shards by a hierarchical weighted hash tree.

A row descends from the root through regions and racks to a shard.  At every
level each child draws a number from the hash of the row's key and the child's
name, divided by the child's weight, and the lowest draw wins.  A changed
weight therefore moves rows only into or out of the subtree that it belongs
to.  Placement is an expression over one row: it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from podium.session import checkpoint_root
from podium.sources.tables import read_table

# Region -> rack -> shard -> weight.
Topology = dict[str, dict[str, dict[int, float]]]

SHARDS = 8
_STEPS = 1 << 53


def topology(shards: int, base: int = SHARDS) -> Topology:
    """Equal shards: the first ``base`` in racks of two and regions of two racks.

    Every shard beyond ``base`` is a region of its own, so it takes rows from all
    others while no row moves between those.
    """
    tree: Topology = {}
    for shard in range(shards):
        region, rack = (f"r{shard // 4}", f"k{shard // 2}") if shard < base else (f"r+{shard}", f"k+{shard}")
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _children(tree: Topology) -> tuple[list, dict[str, list], dict[str, list]]:
    """Weighted children of the root, of each region and of each rack; a weight is that of the shards below."""
    racks = {region: [(rack, sum(shards.values())) for rack, shards in part.items()] for region, part in tree.items()}
    shards = {rack: [(str(shard), weight) for shard, weight in own.items()]
              for part in tree.values() for rack, own in part.items()}
    return [(region, sum(w for _, w in own)) for region, own in racks.items()], racks, shards


def _nodes(children: list) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
                     for name, weight in children if weight > 0])


def _lowest_draw(key: Column, children: Column) -> Column:
    """The child whose hash draw is the lowest for this key."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(_STEPS))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))
    return F.array_min(F.transform(children, draw))["name"]


def place(rows: DataFrame, key: str, tree: Topology, into: str = "shard") -> DataFrame:
    """Add the shard of every row, decided by the column ``key`` and the topology alone.

    Rows with equal keys, and all rows with a null key, share a shard.  Nodes
    without weight get no rows; a topology without any weight raises ValueError.
    Rack names must be unique.  An existing column ``into`` is replaced.
    """
    top, racks, shards = _children(tree)
    live = lambda level: [x for name, own in level.items() if any(w > 0 for _, w in own) for x in (F.lit(name), _nodes(own))]
    if not live(racks):
        raise ValueError("no shard has a weight")
    region = _lowest_draw(F.col(key), _nodes(top))
    rack = _lowest_draw(F.col(key), F.create_map(*live(racks))[F.col("__region")])
    shard = _lowest_draw(F.col(key), F.create_map(*live(shards))[F.col("__rack")])
    return (rows.withColumn("__region", region).withColumn("__rack", rack)
            .withColumn(into, shard.cast("int")).drop("__region", "__rack"))


def number_slots(rows: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    The rows are checkpointed and numbered within each stored partition, and the
    counts of the partitions before it are added, so a shard that holds most rows
    is still numbered by many tasks.
    """
    checkpoint_root(rows.sparkSession)
    stored = rows.checkpoint().withColumn("__row", F.monotonically_increasing_id())
    stored = stored.withColumn("__part", F.shiftright("__row", 33))
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy(shard, "__part").agg(F.count("*").alias("__n"))
    offsets = offsets.select(shard, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__part", shard).orderBy("__row"))
    return (stored.withColumn("__at", within).join(offsets, [shard, "__part"])
            .withColumn(into, F.col("__before") + F.col("__at") - 1)
            .drop("__row", "__part", "__at", "__before"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every stored document, and its shard if one more were added."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = place(place(docs, "doc_id", topology(SHARDS)), "doc_id", topology(SHARDS + 1), "grown_shard")
    return number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
