"""Removal of long passages that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.llm.bwt import repeated_windows
from docketgeo.llm.common import map_batches, materialise, read_table, utf8
from docketgeo.session import cut_lineage, ship_package

#: A document: its id and a hash of its text, which tells rows with one id apart.
KEY = ["doc_id", "text_hash"]
_CHUNK, _LONGEST = 1 << 17, 1 << 14  # bytes that are hashed at once, and most in one run
_PLACE = np.uint64((1 << 21) - 1)
_FACTORS = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                                   0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x9E3779B97F4A7C15)]


def gram_hashes(text: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from each place, joined from hashes of half the length."""
    size, powers = 1, {1: text.astype(np.uint64) + _FACTORS[7]}
    while size * 2 <= gram:
        half = powers[size]
        joined = half[:-size] * _FACTORS[size.bit_length() % 7] + half[size:]
        size *= 2
        powers[size] = joined ^ (joined >> np.uint64(29))
    out, done = powers[size], size
    while done < gram:
        size = 1 << ((gram - done).bit_length() - 1)
        n = len(text) - done - size + 1
        out = out[:n] * _FACTORS[6] + powers[size][done:done + n]
        out ^= out >> np.uint64(31)
        done += size
    return out * _FACTORS[0]


def window_runs(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``length`` bytes that share their smallest gram.

    Returns for each run its text's number, its key (the hash of that gram),
    first place, number of windows, and number of grams with that hash that it
    was found at: more than one where a text repeats itself at once.  The key
    depends on a window's bytes alone, so equal windows have equal keys
    wherever they stand.
    """
    width = length - gram + 1
    # parts of about _CHUNK bytes: several texts, or a stretch of a long one
    parts: list[list[tuple[int, int, bytes]]] = [[]]
    size = 0
    for k, t in enumerate(texts):
        for offset in range(0, len(t) - length + 1, _CHUNK):
            piece = t[offset:offset + _CHUNK + length - 1]
            if size + len(piece) > _CHUNK and parts[-1]:
                parts.append([])
                size = 0
            parts[-1].append((k, offset, piece))
            size += len(piece)
    out = [(np.empty(0, np.int64),) * 5]
    for part in parts:
        if not part:
            continue
        ends = np.cumsum([len(p) for _, _, p in part])
        firsts = np.concatenate([[0], ends[:-1]])
        hashes = gram_hashes(np.frombuffer(b"".join([p for _, _, p in part]), np.uint8), gram)
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)  # the leftmost of equal ones
        step = 1
        while step * 2 <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        least = np.minimum(least[:len(least) - (width - step)], least[width - step:])
        change = np.empty(len(least) + 1, bool)
        change[1:-1] = least[1:] != least[:-1]
        change[firsts] = True
        change[ends - length + 1] = True  # windows from here on reach into the next text
        cut = np.flatnonzero(change[:-1])
        owner = np.searchsorted(firsts, cut, "right") - 1
        inside = cut < ends[owner] - length + 1
        counts = np.diff(cut, append=len(least))[inside]
        cut, owner = cut[inside], owner[inside]
        keys = hashes[(least[cut] & _PLACE).astype(np.int64)].view(np.int64)
        # neighbours with one key are one run, but none reaches over a multiple of _LONGEST
        # grams as long as windows stay apart, so that one key has one piece
        block = cut // (_LONGEST if width > 1 else 1)
        new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]) | (block[1:] != block[:-1])]))
        numbers, offsets = (np.array([p[j] for p in part]) for j in (0, 1))
        out.append((numbers[owner[new]], keys[new], cut[new] - firsts[owner[new]] + offsets[owner[new]],
                    np.add.reduceat(counts, new), np.diff(new, append=len(keys))))
    return tuple(np.concatenate(c) for c in zip(*out))


def _runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """One row per run of windows of every text, with a hash of the bytes that they cover."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            bodies = utf8(batch.column("text"))
            for at in range(0, len(bodies), 500):
                rows, *columns = window_runs(bodies[at:at + 500], length, gram)
                owners = rows + at
                ends = columns[1] + columns[2] + length - 1
                pieces = np.array([xxh3_64_intdigest(bodies[i][a:b]) for i, a, b in
                                   zip(owners.tolist(), columns[1].tolist(), ends.tolist())], np.uint64).view(np.int64)
                owners = pa.array(owners)
                yield pa.RecordBatch.from_pydict({
                    **{k: batch.column(k).take(owners) for k in KEY}, "key": columns[0], "piece_hash": pieces,
                    **{k: c.astype(np.int32) for k, c in zip(("start", "windows", "grams"), columns[1:])},
                    "copies": batch.column("copies").take(owners)})

    return texts.select(*KEY, "text", "copies").mapInArrow(
        run, "doc_id long, text_hash long, key long, piece_hash long, start int, windows int, grams int, copies long")


def _pieces(classes: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``classes`` with their bytes, read from the one text that stands for each."""
    fields = ["key", "piece_hash", "copies", "large"]
    listed = classes.groupBy(*KEY).agg(F.collect_list(F.struct(*fields, "start", "windows")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = utf8(batch.column("text"))
            for at in range(0, len(bodies), 200):
                runs = batch.column("runs").slice(at, 200)
                rows = np.repeat(np.arange(at, at + len(runs)), runs.value_lengths().to_numpy())
                runs = runs.flatten()
                start = runs.field("start").to_numpy(zero_copy_only=False)
                end = start + runs.field("windows").to_numpy(zero_copy_only=False) + length - 1
                yield pa.RecordBatch.from_pydict({
                    **{k: runs.field(k) for k in fields},
                    "piece": pa.array([bodies[i][a:b] for i, a, b in zip(rows.tolist(), start.tolist(), end.tolist())], pa.binary())})

    return texts.join(listed, KEY).select("text", "runs").mapInArrow(
        run, "key long, piece_hash long, copies long, large boolean, piece binary")


def _repeats(pieces: DataFrame, groups: int, length: int) -> DataFrame:
    """Byte ranges (``a``, ``b``) within ``pieces`` of windows that occur twice or more among them."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        numbers: dict[bytes, int] = {}
        which = np.array([numbers.setdefault(p, len(numbers)) for p in table.column("piece").to_pylist()])
        found = repeated_windows(list(numbers), np.bincount(which, table.column("copies").to_numpy()), length)
        edges = [np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))) for flags in found]
        rows = np.repeat(np.unique(which, return_index=True)[1], [len(e) // 2 for e in edges])
        edges = np.concatenate(edges)
        return pa.table({**{k: table.column(k).take(pa.array(rows)) for k in ("key", "piece_hash")},
                         "a": edges[::2].astype(np.int64), "b": edges[1::2].astype(np.int64) + length - 1})

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(run, "key long, piece_hash long, a long, b long")


def repeated_ranges(texts: DataFrame, looked_at: DataFrame | None = None, length: int = 200, grams: tuple[int, ...] = (64, 128),
                    group_bytes: int = 3 << 20) -> DataFrame:
    """Byte ranges of ``texts`` whose ``length`` bytes also start in another of them or elsewhere in the same.

    ``texts`` has ``doc_id``, ``text_hash``, ``text`` and ``copies``, how often
    the text counts; only rows named by ``looked_at`` are compared, if given.

    Windows are grouped by their smallest gram; a gram that occurs once needs
    no further look.  Runs of windows that cover equal bytes are one piece with
    a count, however often they occur, and its bytes are read once.  Pieces are
    dealt by gram into groups of about ``group_bytes``, where shards'
    Burrows-Wheeler transforms are merged and windows in one interval of the
    merged order are repeats.  Where different pieces around one gram exceed a
    group, as at the edges of a passage that very many texts hold, those pieces
    are texts of their own for the next, longer gram.  The last gram is a whole
    window, which has one piece, so every group is bounded.

    Returns ``doc_id``, ``text_hash``, ``a`` and ``b`` (exclusive); ranges may
    overlap.
    """
    runs = cut_lineage(_runs(texts, length, grams[0] if grams else length))
    places = F.sum(F.col("grams") * F.col("copies"))
    hits = runs.join(runs.groupBy("key").agg(places.alias("places")).filter("places > 1").select("key"), "key")
    hits = cut_lineage(hits if looked_at is None else hits.join(looked_at, KEY))
    classes = hits.groupBy("key", "piece_hash", "windows").agg(
        F.sum("copies").alias("copies"), F.max("grams").alias("grams"), *(F.first(c).alias(c) for c in (*KEY, "start")))
    size = F.sum(F.col("windows").cast("long") + length - 1)
    # a gram whose other places were copies of one text is alone now
    keys = classes.groupBy("key").agg(places.alias("places"), size.alias("bytes"), F.count(F.lit(1)).alias("pieces")).filter("places > 1")
    large = (F.col("bytes") > group_bytes) & (F.col("pieces") > 1)
    classes = cut_lineage(classes.join(keys.select("key", large.alias("large")), "key"))
    total, any_large = classes.agg(F.coalesce(size, F.lit(0)), F.coalesce(F.max("large"), F.lit(False))).first()
    pieces = _pieces(classes, texts, length)
    if any_large:
        pieces = cut_lineage(pieces)
    found = _repeats(pieces.filter("not large"), int(total // group_bytes) + 1, length)
    if any_large:
        inner = pieces.filter("large").select(F.col("key").alias("doc_id"), F.col("piece_hash").alias("text_hash"),
                                              F.col("piece").alias("text"), "copies")
        found = found.union(repeated_ranges(inner, None, length, grams[1:], group_bytes))
    return hits.join(found, ["key", "piece_hash"]).select(
        *KEY, (F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))


def _kept(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs and what is left of a text."""
    left, done, removed, spans = [], 0, 0, 0
    last = -1  # end of the run before
    for a, b in sorted(ranges):
        if a > last:
            spans += 1
        left.append(text[done:max(a, done)])
        removed += max(0, b - max(a, done))
        done, last = max(done, b), max(last, b)
    return removed, spans, b"".join(left) + text[done:]


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove from every text the bytes of passages that occur twice or more.

    A byte goes if it lies in ``length`` bytes that also start anywhere else
    in the corpus, the same text included and overlaps counted; all copies go.
    Texts are judged as they came, and passages never reach over two texts.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept``, the remaining UTF-8 bytes, which is null where
    nothing was removed, and ``kept_sha256``.  Null texts count as empty.
    Rows with equal ids and texts are copies of each other like any others,
    and rows without an id count like all.
    An empty table gives no rows.
    """
    body = F.coalesce("text", F.lit(""))
    # joins need a key without nulls, so another hash of the text stands for a missing id
    key = [F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit(1), body)).alias("doc_id"), F.xxhash64(body).alias("text_hash")]
    known = materialise(docs.select(*key, F.col("doc_id").isNull().alias("no_id"), F.octet_length(body).cast("long").alias("n_bytes"), F.unhex(F.sha2(body, 256)).alias("digest")))
    # of texts that occur more than once one copy is looked at, and all of them go
    classes = materialise(known.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEY)).alias("first")))
    texts = docs.select(*key, "text", F.lit(1).cast("long").alias("copies"))
    ranges = repeated_ranges(texts, classes.select("first.*"), length)

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        found = [_kept(t, [(r["a"], r["b"]) for r in ranges]) for t, ranges in
                 zip(utf8(batch.column("text")), batch.column("ranges").to_pylist())]
        return {**{k: batch.column(k) for k in KEY}, **dict(zip(("n_removed", "n_spans", "kept"), map(list, zip(*found))))}

    listed = ranges.groupBy(*KEY).agg(F.collect_list(F.struct("a", "b")).alias("ranges"))
    cut = map_batches(texts.join(listed, KEY).select(*KEY, "text", "ranges"), run,
                      "doc_id long, text_hash long, n_removed long, n_spans long, kept binary").dropDuplicates(KEY)
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    kept = F.when(gone, F.lit(b"")).otherwise(F.col("kept"))
    return known.join(classes.select("digest", "copies"), "digest").join(cut, KEY, "left").select(
        F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"), kept.alias("kept"),
        F.coalesce(F.sha2(kept, 256), F.lower(F.hex("digest"))).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document are passages of 200 bytes or more that occur twice."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
