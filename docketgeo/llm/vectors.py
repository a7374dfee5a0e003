"""Near-duplicate embeddings by random-hyperplane signs and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.llm.common import materialise, read_table
from docketgeo.llm.components import connected_components
from docketgeo.session import ship_package


def _planes(dimension: int, bits: int, tables: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, bits * tables))


def signatures(x: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """For each row of ``x`` and each table, the signs of ``bits`` random projections as a number."""
    signs = (x @ _planes(x.shape[1], bits, tables, seed) > 0).reshape(len(x), tables, bits)
    return signs @ (1 << np.arange(bits))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` that have a direction.

    Left out are null, empty and all-zero vectors and those that hold a null,
    NaN or infinite component.
    """
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    positive_zero = F.transform(x, lambda v: v + 0.0).cast(vectors.schema["embedding"].dataType)
    return vectors.filter(F.coalesce(fine, F.lit(False))).withColumn("embedding", positive_zero)


def table_sizes(classes: int, threshold: float, missed: float, bucket: int = 12) -> tuple[int, int]:
    """Bits per table and number of tables for so many different vectors.

    Bits grow with the logarithm of ``classes``, so that unrelated vectors fill
    a bucket with about ``bucket`` of them at any size.  There are enough tables
    that a pair at ``threshold`` shares none with a chance of ``missed``.
    """
    bits = min(31, max(12, round(math.log2(max(classes, 1) / bucket))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-shared)) if shared < 1 else 1


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _labels(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of ``near`` reaches by steps along its true cells."""
    none = np.iinfo(np.int64).max
    while True:
        right = np.minimum(right, np.where(near, left[:, None], none).min(axis=0, initial=none))
        new = np.minimum(left, np.where(near, right[None, :], none).min(axis=1, initial=none))
        if (new == left).all():
            return left, right
        left = new


def _table_rows(classes: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """One row per vector and table, with the bucket and, for later tables, the earlier buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for d in np.unique(sizes):
                part = batch.filter(pa.array(sizes == d))
                found = signatures(_unit(part.column("embedding")), bits, tables, seed)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "n": part.column("n"), "embedding": part.column("embedding"),
                    "signs": pa.FixedSizeListArray.from_arrays(found.ravel().astype(np.int32), tables).cast(pa.list_(pa.int32()))})

    kind = classes.schema["embedding"].dataType.simpleString()
    return classes.mapInArrow(run, f"id long, n long, embedding {kind}, signs array<int>")


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, missed: float = 0.0015, bits: int | None = None,
                    tables: int | None = None, block: int = 512, seed: int = 3) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them by links.

    Equal vectors form a class, and classes are compared once.  Every table
    puts a class into the bucket of its projection signs; two classes are
    compared by exact cosine in the first table where they share a bucket.
    ``bits`` per table and the number of ``tables`` follow from the number of
    classes unless they are given: a pair at the threshold shares no bucket with
    a chance of ``missed``, closer ones more seldom, and a class meets about as
    many unrelated ones in a bucket whatever the table's size.  A large bucket is
    dealt into blocks of about ``block`` classes and each pair of blocks is a
    group of its own, so that no task holds a whole bucket.  Groups return, for
    each linked class, a count of links and the smallest class that it reaches
    within the group.

    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether the
    vector has that id).  Vectors without a direction (null, zero, or with a null
    or non-finite component) have no links, and vectors of different lengths are
    never linked.  Rows that share a ``vec_id`` are compared each.  Rows without
    one are too; a group in which no row has an id has a null ``component_id``,
    and one of its rows is kept.  An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    rows = materialise(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "embedding"))
    usable = usable_vectors(rows)
    classes = materialise(usable.groupBy("embedding").agg(F.min("row").alias("id"), F.count(F.lit(1)).alias("n")))
    if bits is None or tables is None:
        bits, tables = table_sizes(classes.count(), threshold, missed)
    marked = materialise(_table_rows(classes, bits, tables, seed))
    bucket = [F.size("embedding").alias("d"), F.posexplode("signs").alias("t", "sign")]
    sizes = (marked.select(*bucket).groupBy("d", "t", "sign").count().filter("count > 1")
             .select("d", "t", "sign", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id", "t"), F.col("blocks")).cast("int")
    dealt = (marked.select("id", "n", "embedding", "signs", *bucket).join(sizes, ["d", "t", "sign"]).withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("id", "n", "embedding", "signs", "t", "own", "d", "sign",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        t, low, high = key[2].as_py(), key[3].as_py(), key[4].as_py()
        table = table.combine_chunks()
        column = lambda c: table.column(c).combine_chunks() if table.column(c).num_chunks != 1 else table.column(c).chunk(0)
        id_, n, own = (column(c).to_numpy() for c in ("id", "n", "own"))
        x = _unit(column("embedding"))
        signs = column("signs").flatten().to_numpy().reshape(len(id_), -1)[:, :t]
        a = np.flatnonzero(own == low)
        b = a if low == high else np.flatnonzero(own == high)
        near = x[a] @ x[b].T >= threshold
        for k in range(t):  # compared in an earlier table
            near &= signs[a, k][:, None] != signs[b, k][None, :]
        if low == high:
            np.fill_diagonal(near, False)
        sides = ((a, near),) if low == high else ((a, near), (b, near.T))
        joined = _labels(near, id_[a], id_[a] if low == high else id_[b])
        out = [(id_[rows], hit @ n[cols], label, hit.any(axis=1))
               for (rows, hit), cols, label in zip(sides, (b, a), joined)]
        return pa.table({name: np.concatenate([part[i][part[3]] for part in out]).astype(np.int64)
                         for i, name in enumerate(("id", "links", "dst"))})

    found = materialise(dealt.groupBy("d", "sign", "t", "low", "high").applyInArrow(compare, "id long, links long, dst long"))
    groups = connected_components(found.select(F.col("id").alias("src"), "dst")).withColumnRenamed("id", "class")
    links = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
    member = (usable.join(classes.select("embedding", F.col("id").alias("class"), "n"), "embedding").select("row", "class", "n")
              .join(links, "class", "left").join(groups, "class", "left")
              .select("row", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "class").alias("first")))
    known = materialise(rows.select("row", "vec_id").join(member, "row", "left").select(
        "row", "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("first", "row").alias("first")))
    named = known.groupBy("first").agg(F.min("vec_id").alias("component_id"))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull() & (F.col("row") == F.col("first")))
    return known.join(named, "first").select("vec_id", "n_links", "component_id", kept.alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
