"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketgeo.llm.common import map_batches, materialise, read_table, utf8
from docketgeo.llm.components import connected_components

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text.

    A-Z count as lower case, words end at ASCII white space, and repeated
    shingles count each time.  A text shorter than a shingle is one shingle;
    a text without words has fingerprint 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = xxhash.xxh64_digest(joined, 42)
    else:
        ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
        starts = [0, *(e + 1 for e in ends)]
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts, ends[shingle_words - 1:])])
    n = len(hashes) // 8
    ones = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(n, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The whole numbers ``keys`` and ``fp``, the SimHash of the whole text as a signed long."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        fps = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column("text"))], np.uint64)
        return {**{k: batch.column(k) for k in keys}, "fp": fps.view(np.int64)}

    return map_batches(docs.select(*(F.col(k).cast("long").alias(k) for k in keys), "text"), run,
                       ", ".join(f"{k} long" for k in (*keys, "fp")))


def _linked(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes``, one row for each ``fp``, with the ``component`` of fingerprints that it is linked to.

    ``max_bits`` must be even: every fingerprint is sent to all values within
    half that distance, so two fingerprints within ``max_bits`` of each other
    meet at a value between them.  At most 1 + 64 fingerprints (for two bits)
    can meet at one value however many documents share them, and each is
    linked to the smallest one there.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    classes = materialise(classes)
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    ball = F.explode(F.transform(F.lit(signed), lambda m: F.col("fp").bitwiseXOR(m)))
    met = classes.select("fp", ball.alias("value")).withColumn(
        "least", F.min("fp").over(Window.partitionBy("value")))
    links = (met.filter("fp <> least").select("fp", "least").distinct()
             .filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("least"))) <= max_bits))
    groups = connected_components(links.select(F.col("fp").alias("src"), F.col("least").alias("dst")))
    return classes.join(groups, classes.fp == groups.id, "left").select(
        *classes.columns, F.coalesce("component", "fp").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits or fewer, an even number.

    Returns ``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id``
    of the group.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with one ``doc_id`` keep one row each.  An empty table gives none.
    """
    marked = materialise(fingerprints(docs, shingle_words))
    named = _linked(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), max_bits)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, with all columns.

    It is the one with the smallest ``doc_id``, and among texts with that id
    the one with the smallest hash.  Documents without an id come last, so one
    of them stays only where its whole group has none.
    """
    def key(text_hash: Column) -> Column:
        return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                        text_hash.alias("text_hash")).alias("document_key")

    text_hash = F.xxhash64("text")
    marked = fingerprints(docs.select("doc_id", "text", text_hash.alias("text_hash")), shingle_words, ("doc_id", "text_hash"))
    named = _linked(marked.groupBy("fp").agg(F.min(key(F.col("text_hash"))).alias("first")), max_bits)
    first = named.groupBy("component").agg(F.min("first").alias("document_key")).select("document_key")
    # copies go before the join, so that a text with many of them is no large group there
    single = docs.select("*", key(text_hash)).dropDuplicates(["document_key"])
    return single.join(first, "document_key", "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
