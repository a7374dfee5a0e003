"""Token ids in compact binary files: frequent ids take one byte, control bytes stand apart."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketgeo.llm.common import materialise, read_table
from docketgeo.session import ship_package, work_dir

#: Start of a block: mark, ids in all blocks before it, documents, ids, data bytes.
_HEAD = "<4sQIQQ"
_MARK = b"RIDS"
#: For each control byte, which of 4 x 4 bytes are stored: two bits give each id's length less one.
_STORED = np.array([[k <= control >> 2 * i & 3 for i in range(4) for k in range(4)] for control in range(256)])
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_WORD = re.compile(rf"'?[{_LETTERS}]+|[0-9]+|[^{_LETTERS}0-9]+")
_PLAIN = re.compile(rf"[!-;=-~{_LETTERS}]+")  # no "<", which special tokens begin with
_ONLY_LETTERS = re.compile(rf"[{_LETTERS}]+")
_STOP = re.compile(r"[,.](?= )(?<=[a-z].)")  # a mark by itself at the end of a word
CACHED_WORDS = 1_000_000


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of numbers below 2**32; each number takes 1 to 4 data bytes."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    length = np.zeros(-len(ranks) % 4 + len(ranks), np.uint8)
    for bits in (8, 16, 24):
        length[:len(ranks)] += ranks >= 1 << bits
    control = length.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    stored = _STORED[control].reshape(-1, 4)[:len(ranks)]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[stored].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers behind control and data bytes, by one table lookup for each control byte."""
    stored = _STORED[control].reshape(-1)
    stored[4 * n:] = False
    out = np.zeros(len(stored), np.uint8)
    out[stored] = data
    return out.view("<u4")[:n]


def id_type(model: str) -> str:
    """Numpy type for the ids of a tokenizer: 16 bits where they suffice."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(model).get_vocab_size() <= 1 << 16 else "<u4"


class WordEncoder:
    """Encodes texts with a model of the tokenizers library and remembers words.

    Where the model drops white space, what stands between spaces has the same
    ids in any text, and so have runs of letters, digits and other characters
    within it; only words not seen before reach the model then.  Models that
    need the spaces get whole texts.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use all cores already
        self._model = Tokenizer.from_str(model)
        self.width = id_type(model)
        probe = ["It's", "a", "Ça-va,", "x2"]
        apart = [i for w in probe for part in _WORD.findall(w) for i in self._encode([part])[0]]
        self._by_word = self._encode([" \n".join(probe)])[0] == apart
        self._known: dict[str, bytes] = {"": b""}
        # what the model's merges see of each letter; with it, words of letters alone need no other step
        before, split = self._model.normalizer, self._model.pre_tokenizer
        self._seen = before and split and str.maketrans({
            c: "".join([part for part, _ in split.pre_tokenize_str(before.normalize_str(c))]) for c in _LETTERS})
        if self._seen and [self._merge(w) for w in (_LETTERS, "Étranger")] != self._encode([_LETTERS, "Étranger"]):
            self._seen = None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._model.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, word: str) -> list[int]:
        return [t.id for t in self._model.model.tokenize(word.translate(self._seen))]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of ``words``; short ones are remembered."""
        if len(self._known) > CACHED_WORDS:
            self._known = {"": b""}
        found, others = {}, []
        for w in words:
            if self._seen and _ONLY_LETTERS.fullmatch(w):
                found[w] = np.array(self._merge(w), self.width).tobytes()
            else:
                parts = _WORD.findall(w) if _PLAIN.fullmatch(w) else [w]
                others.append((w, parts))
        new = list({p for _, parts in others for p in parts if p not in self._known and p not in found})
        for at in range(0, len(new), 10_000):
            found |= {w: np.array(ids, self.width).tobytes() for w, ids in zip(new[at:], self._encode(new[at:at + 10_000]))}
        for w, parts in others:
            found[w] = b"".join([found[p] if p in found else self._known[p] for p in parts])
        self._known.update((w, ids) for w, ids in found.items() if len(w) <= 40)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian numbers of the type ``width``."""
        if not self._by_word:
            return [np.array(ids, self.width).tobytes() for ids in self._encode(texts)]
        out = []
        for text in texts:
            words = _STOP.sub(r" \g<0>", text.replace("\n", " ")).split(" ")
            ids = list(map(self._known.get, words))
            if None in ids:
                found = self._learn({w for w, known in zip(words, ids) if known is None})
                ids = [found[w] if known is None else known for w, known in zip(words, ids)]
            out.append(b"".join(ids))
        return out


_LOADED: dict[int, WordEncoder] = {}


def _encoder(model: str) -> WordEncoder:
    """The encoder of this worker, so that its remembered words serve all tasks."""
    if hash(model) not in _LOADED:
        _LOADED.clear()
        _LOADED[hash(model)] = WordEncoder(model)
    return _LOADED[hash(model)]


def tokenise(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` in the order of ``docs``; ids are numbers of the type ``id_type(model)``, the last one ``end_id``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        end = np.array([end_id], encoder.width).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": pa.array([i + end for i in ids], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def _block(docs: list[tuple[int | None, np.ndarray]], before: int, ranks: np.ndarray) -> bytes:
    ids = np.concatenate([i for _, i in docs])
    control, data = pack(ranks[ids])
    return b"".join([struct.pack(_HEAD, _MARK, before, len(docs), len(ids), len(data)), np.array([d or 0 for d, _ in docs], "<i8").tobytes(),
                     np.array([d is None for d, _ in docs], np.uint8).tobytes(), np.array([len(i) for _, i in docs], "<u4").tobytes(),
                     control, data])


def write_token_files(docs: DataFrame, folder: str, model: str, end_id: int, block_ids: int = 1 << 20) -> None:
    """Tokenise whole texts and write their ids in ascending order of ``doc_id``.

    ``folder``/ids holds one file for each range of documents, made of blocks
    of about ``block_ids`` ids: header, document ids and lengths, control
    bytes, data bytes and a line feed.  A header says how many ids come before
    its block in the whole collection.  What is stored is each id's rank by
    frequency, so that the 256 most frequent ids take one byte each;
    ``folder``/ranks is the table from ranks to ids, no larger than the
    vocabulary.  Spark's own writer stores the files, so any file system and
    the loss of an executor are its concern.

    Null texts count as empty and have the end id alone.  Repeated rows and
    ids are written each; rows without an id come first.
    """
    spark, kind = docs.sparkSession, id_type(model)
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    tokens = materialise(tokenise(texts, model, end_id).withColumn("part", F.spark_partition_id()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            more = np.bincount(ids, minlength=len(total))
            more[:len(total)] += total
            total = more
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(total), "n": total[total > 0]})

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1  # as many rows as ids in use
    counts.select(by_rank.alias("rank"), "id", "n").coalesce(1).write.parquet(f"{folder}/ranks")
    listed = spark.read.parquet(f"{folder}/ranks").select("id", "rank").toPandas()
    ranks = np.zeros(int(listed["id"].max() if len(listed) else 0) + 1, np.uint32)
    ranks[listed["id"]] = listed["rank"]

    sizes = tokens.groupBy("part").agg(F.sum(F.expr(f"length(ids) div {kind[2]}")).alias("n"))  # one row for each partition
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size, at = [], 0, None
        for batch in batches:
            if at is None and batch.num_rows:
                at = batch.column("before")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                docs.append((doc_id, np.frombuffer(ids, kind)))
                size += len(docs[-1][1])
                if size >= block_ids:
                    yield pa.RecordBatch.from_pydict({"block": [_block(docs, at, ranks)]})
                    docs, size, at = [], 0, at + size
        if docs:
            yield pa.RecordBatch.from_pydict({"block": [_block(docs, at, ranks)]})

    placed = tokens.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    (placed.select("doc_id", "ids", "before").mapInArrow(blocks, "block binary")
     .select(F.col("block").cast("string")).write.text(f"{folder}/ids"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as little-endian 32-bit numbers."""
    ship_package(spark)
    listed = spark.read.parquet(f"{folder}/ranks").orderBy("rank").select("id").toPandas()
    by_rank = listed["id"].to_numpy().astype("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file, at = np.frombuffer(content.as_buffer(), np.uint8), 0
                while at < len(file):
                    mark, start, n_docs, n_ids, n_data = struct.unpack_from(_HEAD, file, at)
                    if mark != _MARK:
                        raise ValueError("not a file of token ids")
                    cuts = np.cumsum([at + struct.calcsize(_HEAD), 8 * n_docs, n_docs, 4 * n_docs, -(-n_ids // 4), n_data]).tolist()
                    doc_id, missing, sizes, control, data = (file[a:b] for a, b in zip(cuts, cuts[1:]))
                    sizes = sizes.copy().view("<u4").astype(np.int64)
                    ids = by_rank[unpack(control, data, n_ids)]
                    offsets = np.concatenate([[0], np.cumsum(sizes)])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_id.copy().view("<i8"), mask=missing.astype(bool)), "start": start + offsets[:-1],
                        "ids": pa.Array.from_buffers(pa.large_binary(), n_docs, [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]).cast(pa.binary())})
                    at = cuts[-1] + 1

    return (spark.read.format("binaryFile").load(f"{folder}/ids").select("content")
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file; by default the lower-casing word model in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from their files."""
    folder = work_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, read_tokenizer(), end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
