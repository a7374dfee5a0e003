"""Drawing documents that resemble a target collection, by hashed n-gram importance weights."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketgeo.llm.common import materialise, read_table, utf8
from docketgeo.session import ship_package

#: Lower-case letters for capitals, and a space for every ASCII character that is no letter or digit.
_NORMAL = bytes(ord(c.lower()) if (c := chr(b)).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
_STRETCH = 1 << 19  # bytes of text whose words are looked at together
_NEAR = 64  # shifts by fewer bytes take one lookup


def _step(crc: np.ndarray) -> np.ndarray:
    """Registers after one more zero byte."""
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ (crc & np.uint32(1)) * np.uint32(0xEDB88320)
    return crc


def _apply(table: np.ndarray, crc: np.ndarray, row: np.ndarray | int = 0) -> np.ndarray:
    """Shift registers by the linear map whose values for each single byte are in ``table[row]``."""
    flat, base = table.reshape(-1), np.asarray(row, np.int64) * 1024
    out = flat[base + (crc & np.uint32(255))]
    for k in (1, 2, 3):
        out = out ^ flat[base + 256 * k + (crc >> np.uint32(8 * k) & np.uint32(255))]
    return out


@lru_cache(maxsize=1)
def _shift_tables() -> tuple[np.ndarray, np.ndarray]:
    """Maps that shift by 0 to _NEAR - 1 bytes, and by _NEAR, 2 * _NEAR, 4 * _NEAR ... bytes."""
    near = [np.array([[v << 8 * k for v in range(256)] for k in range(4)], np.uint32)]
    for _ in range(_NEAR):
        near.append(_step(near[-1]))
    far = [near.pop()]
    for _ in range(30):
        far.append(_apply(far[-1], far[-1]))
    return np.array(near), np.array(far)


def shift_crc(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """What a CRC-32 contributes to that of a text with ``n_bytes`` more bytes: a product in GF(2)."""
    near, far = _shift_tables()
    out = _apply(near, crc, n_bytes % _NEAR)
    left, power = n_bytes // _NEAR, 0
    while left.any():
        odd = np.flatnonzero(left & 1)
        out[odd] = _apply(far, out[odd], power)
        left, power = left >> 1, power + 1
    return out


def _stretches(texts: list[bytes], longest: int) -> Iterator[list[tuple[int, int, list[bytes]]]]:
    """Words of all texts in lists of about _STRETCH bytes: text number, words seen before, words.

    A long text is cut between words, and each further part begins with the
    ``longest - 1`` words in front of it.
    """
    part, size = [], 0
    for k, text in enumerate(texts):
        text, at, before = text.translate(_NORMAL), 0, []
        while at < len(text):
            end = len(text) if len(text) - at <= _STRETCH else text.find(b" ", at + _STRETCH)
            end = len(text) if end < 0 else end
            words = before + text[at:end].split()
            part.append((k, len(before), words))
            size += end - at
            at, before = end, words[max(0, len(words) - longest + 1):]
            if size >= _STRETCH:
                yield part
                part, size = [], 0
    if part:
        yield part


def ngram_crcs(texts: list[bytes], longest: int = 3) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of words, text numbers and CRC-32 values of all runs of 1 to ``longest`` words, joined by single spaces.

    Each stretch of words is scanned once, which leaves the running CRC at the
    end of every word.  That of a run follows from the CRCs at its two ends:
    the first, shifted by the run's length, cancels what stands before the run.
    """
    for part in _stretches(texts, longest):
        words = [w for _, _, found in part for w in found]
        if not words:
            continue
        sizes = [len(found) for _, _, found in part]
        owner = np.repeat([k for k, _, _ in part], sizes)
        first = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)  # where each word's text begins
        fresh = np.arange(len(words)) >= first + np.repeat([seen for _, seen, _ in part], sizes)
        ends = np.fromiter(accumulate(words, lambda crc, w: crc32(b" " + w, crc), initial=0), np.uint32, len(words) + 1)
        starts = _apply(_shift_tables()[0], ends[:-1], 1) ^ np.uint32(crc32(b" "))  # after the space in front of each word
        place = np.cumsum([len(w) + 1 for w in words])
        begin = np.concatenate([[0], place[:-1]]) + 1
        for n in range(1, longest + 1):
            last = np.flatnonzero(fresh[n - 1:] & (np.arange(len(words) - n + 1) >= first[n - 1:])) + n - 1
            head = last - n + 1
            yield n, owner[last], ends[1:][last] ^ shift_crc(starts[head], place[last] - begin[head])


def bucket_counts(docs: DataFrame, buckets: int = 10_000, longest: int = 3) -> DataFrame:
    """How many n-grams of all texts fall into each bucket: ``bucket`` and ``n``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, crc in ngram_crcs(utf8(batch.column("text")), longest):
                total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen.astype(np.int32), "n": total[seen]})

    return docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 3) -> DataFrame:
    """A row for each bucket with ``gain``, 1000 times the log ratio of its smoothed shares in ``target`` and ``docs``, floored."""
    many = materialise(docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
                       .join(bucket_counts(docs, buckets, longest).withColumnRenamed("n", "s"), "bucket", "left")
                       .join(bucket_counts(target, buckets, longest).withColumnRenamed("n", "t"), "bucket", "left").fillna(0))
    total = many.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    real = lambda c: F.col(c).cast("double")
    ratio = (real("t") + 1) * (real("all_s") + buckets) / ((real("s") + 1) * (real("all_t") + buckets))
    return many.join(F.broadcast(total)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document.

    ``weight`` sums the gains of the text's n-grams; ``score`` adds Gumbel
    noise that depends on ``seed`` and ``doc_id`` alone, so that the highest
    scores are a draw without replacement in proportion to the exponential of
    the weights.  Gains are a table of ``buckets`` numbers, whatever the size
    of the collections.
    """
    gains = np.zeros(buckets, np.int64)
    for row in bucket_gains(docs, target, buckets, longest).collect():  # as many rows as buckets
        gains[row["bucket"]] = row["gain"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found, weight = np.zeros((3, batch.num_rows), np.int64)
            for n, owner, crc in ngram_crcs(utf8(batch.column("text")), longest):
                times = np.bincount(owner, minlength=batch.num_rows)
                found += times
                n_words += times * (n == 1)
                weight += np.bincount(owner, gains[crc % np.uint32(buckets)], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": n_words, "n_features": found, "weight": weight})

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000,
             longest: int = 3, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those like ``target`` more often.

    Returns every document with the columns of ``importance_scores`` and
    ``rank``: 1, 2, 3 ... by falling score and rising ``doc_id`` for the drawn
    ones, null for the others.  Scores are sorted by ranges spread over all
    tasks, and a range's ranks begin after the rows of those before it.

    Null and empty texts have no words and are never drawn; repeated rows are
    ranked each; rows without an id come last among ties; an empty table gives
    no rows, and an empty target leaves weights that only tell rare n-grams.
    """
    scored = materialise(importance_scores(docs, target, buckets, longest, seed))
    able = F.col("n_words") >= least_words
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranged = materialise(scored.filter(able).repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)  # the partition; the other bits count its rows
    sizes = ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))  # one row for each partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy()).alias("all"))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    drawn = ranged.withColumn("part", part).join(F.broadcast(sizes), "part").select(
        *scored.columns, F.when(rank <= F.expr(f"{percent} * all div 100"), rank).alias("rank"))
    return drawn.union(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, and the twentieth of them drawn for likeness to the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
