"""Stable assignment of documents to shards in a tree of regions and racks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketgeo.llm.common import read_table

#: One shard: region, rack, shard number and weight.
Leaf = tuple[str, str, int, float]


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Leaf]:
    """``shards`` equal shards, ``per_rack`` to a rack and ``racks`` racks to a region."""
    return [(f"region{i // (per_rack * racks)}", f"rack{i // per_rack}", i, 1.0) for i in range(shards)]


def with_new_shard(tree: Sequence[Leaf]) -> list[Leaf]:
    """``tree`` and one more shard of mean weight in a region of its own.

    No weight above an old shard changes, so documents move to the new shard
    only.  A shard added to an old region would also draw documents from other
    regions to that region's old shards.
    """
    n = max(leaf[2] for leaf in tree) + 1
    return [*tree, (f"region+{n}", f"rack+{n}", n, sum(leaf[3] for leaf in tree) / len(tree))]


def _descend(key: Column, children: Column) -> Column:
    """The child whose weighted draw is best: log(u) / weight, u hashed from key and child."""
    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_max(F.transform(children, draw))["name"]


def _children(parent_of: dict[str, tuple[str, float]]) -> Column:
    """Map literal from each parent to the array of its children with weights."""
    groups: dict[str, list[Column]] = {}
    for name, (parent, weight) in sorted(parent_of.items()):
        groups.setdefault(parent, []).append(F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight")))
    return F.create_map(*[c for parent, kids in groups.items() for c in (F.lit(parent), F.array(*kids))])


def shard_of(key: Column, tree: Sequence[Leaf]) -> Column:
    """The shard that ``key`` reaches by one weighted draw per level of ``tree``.

    Weights are summed upwards.  A change of weight moves keys only into or
    out of the subtree that holds it.  Shards of weight 0 get nothing.
    """
    regions: dict[str, tuple[str, float]] = {}
    racks: dict[str, tuple[str, float]] = {}
    shards: dict[str, tuple[str, float]] = {}
    for region, rack, shard, weight in tree:
        if weight > 0:
            regions[region] = ("", regions.get(region, ("", 0.0))[1] + weight)
            racks[f"{region}/{rack}"] = (region, racks.get(f"{region}/{rack}", ("", 0.0))[1] + weight)
            shards[str(shard)] = (f"{region}/{rack}", weight)
    if not shards:
        raise ValueError("the tree has no shard with a positive weight")
    region = _descend(key, _children(regions)[F.lit("")])
    rack = _descend(key, _children(racks)[region])
    return _descend(key, _children(shards)[rack]).cast("int")


def assign_shards(docs: DataFrame, tree: Sequence[Leaf], buckets: int = 256) -> DataFrame:
    """Place documents in the shards of ``tree`` and number them within each shard.

    Only ``doc_id`` and the tree decide the shard.  Returns ``doc_id``,
    ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard``, ``slot`` (from
    0 without gaps) and ``grown_shard``, the shard after one more is added.
    Slots are counted per hashed bucket of a shard and shifted by the counts
    of the buckets before, so no task sorts a whole shard.

    Null texts count as empty.  Rows with one ``doc_id`` share a shard and get
    slots of their own.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    bucket = F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(buckets)).alias("bucket")
    placed = ids.select(
        "doc_id", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"), bucket,
        shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"))
    counts = ids.select(shard_of(F.col("doc_id"), tree).alias("shard"), bucket).groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # at most shards x buckets rows
    shift = F.broadcast(counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("place", place).join(shift, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("shift") + F.col("place") - 1).alias("slot"), "grown_shard")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 equal shards, and its shard among 41."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), even_tree(40))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
