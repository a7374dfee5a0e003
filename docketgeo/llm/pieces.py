"""SentencePiece encoding with the N best segmentations, and decoding."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path
from struct import Struct

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.llm.common import map_batches, read_table
from docketgeo.session import cut_lineage, ship_package

SPACE = "▁"
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Latin letters or other characters with the spaces in front of them; no piece reaches from one into the next.
_WORDS = re.compile(rf"{SPACE}*(?:[{_LETTER}]+|[^{SPACE}{_LETTER}]+)|{SPACE}+")
_NONE = float("-inf")
_GAP = Struct("d").pack
#: Words that a worker remembers, searches for further segmentations, and characters of the longest of either.
CACHED_WORDS, CACHED_SEARCHES, CACHED_LENGTH = 600_000, 2_000, 60
#: Documents whose segmentations or decoded texts a worker holds at a time.
BATCH_ROWS = 500


class _Words(dict):
    """What is known of words, each learnt when it is first looked up.

    Long words are forgotten after each text, and all when there are too many.
    """

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self._learn = learn
        self._long: list[str] = []

    def __missing__(self, word: str) -> bytes:
        if len(word) > CACHED_LENGTH:
            self._long.append(word)
        elif len(self) >= CACHED_WORDS:
            self.clear()
        known = self[word] = self._learn(word)
        return known

    def look_up(self, words: list[str]) -> list[bytes]:
        known = list(map(self.__getitem__, words))
        while self._long:
            self.pop(self._long.pop(), None)
        return known


class Pieces:
    """Vocabulary of a SentencePiece model as a lattice over text.

    A segmentation's score is the sum of its pieces' log-probabilities.
    Characters that no piece holds are written as UTF-8 byte pieces, so every
    text has a segmentation that decodes to itself.

    A byte-pair model stores the rank of each merge instead of a probability.
    Word frequencies fall about as the inverse of their rank, and a piece
    gets its log-probability by that rule; whole words then win over pieces
    that were merged early.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == p.NORMAL]
        ranked = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.score = {p.piece: (-math.log(10 * (10 - p.score)) if ranked else p.score, i) for i, p in normal}
        self.text = {i: p.piece.replace(SPACE, " ").encode() for i, p in normal}
        self.bytes = [0] * 256
        for i, p in enumerate(proto.pieces):
            if p.type == p.BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.text[i] = bytes([int(p.piece[3:5], 16)])
        if not all(self.bytes):
            raise ValueError("the model has no byte pieces")
        self.longest = max(map(len, self.score))
        self._single = {p for p in self.score if len(p) == 1}
        self._finder = ahocorasick.Automaton()
        for piece, (score, i) in self.score.items():
            self._finder.add_word(piece, (len(piece), score, i))
        self._finder.make_automaton()
        self.unknown = min(s for s, _ in self.score.values()) - 10
        for piece in self.score:
            if not _WORDS.fullmatch(piece):
                raise ValueError(f"the piece {piece!r} reaches from letters into other characters")
        self._words = _Words(self._learn)
        self._vocabulary = pa.array(map(self.text.get, range(len(proto.pieces))), pa.binary())
        self._searches: dict[tuple, list[tuple[float, list[tuple[int, ...]]]]] = {}

    def _byte_pieces(self, char: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in char.encode("utf-8", "surrogatepass"))

    def forward(self, word: str) -> tuple[list[float], list[int], list[int], float]:
        """Viterbi over the lattice of ``word``.

        Returns the best score up to each place, where the last piece of that
        path begins and its id (-1: a character's bytes), and how far the
        second best path of the whole word is behind the best one.
        """
        n = len(word)
        best, second, begin, piece = [0.0] + [_NONE] * n, [_NONE] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        if self._single.issuperset(word):  # no byte pieces are needed
            for last, (length, score, found) in self._finder.iter(word):
                j = last + 1
                i = j - length
                s = best[i] + score
                b = best[j]
                if s > b:
                    t = second[i] + score
                    second[j] = b if b > t else t
                    best[j] = s
                    begin[j] = i
                    piece[j] = found
                elif s > second[j]:
                    second[j] = s
            return best, begin, piece, best[n] - second[n]
        j, single = 0, True  # the place that pieces end at, and whether one of them is its last character
        for last, hit in chain(self._finder.iter(word), [(n, None)]):
            while j <= last:
                if not single and (s := best[j - 1] + self.unknown) > best[j]:
                    second[j] = max(best[j], second[j - 1] + self.unknown)
                    best[j], begin[j], piece[j] = s, j - 1, -1
                elif not single and s > second[j]:
                    second[j] = s
                j += 1
                single = False
            if hit:
                length, score, found = hit
                i = j - length
                s = best[i] + score
                if s > best[j]:
                    second[j] = max(best[j], second[i] + score)
                    best[j], begin[j], piece[j] = s, i, found
                elif s > second[j]:
                    second[j] = s
                single = length == 1
        return best, begin, piece, best[n] - second[n]

    def _learn(self, word: str) -> bytes:
        """The best pieces of ``word`` as 32-bit ids, and the second best path's distance behind them as a double."""
        _, begin, piece, gap = self.forward(word)
        ids: list[int] = []
        j = len(word)
        while j:
            if piece[j] < 0:
                ids += reversed(self._byte_pieces(word[j - 1]))
            else:
                ids.append(piece[j])
            j = begin[j]
        if not word:
            ids += reversed(self._byte_pieces(SPACE))
        ids.reverse()
        return array("i", ids).tobytes() + _GAP(gap)

    def n_best(self, words: list[str], n: int) -> list[tuple[float, list[tuple[int, ...]]]]:
        """The ``n`` best segmentations of ``words``, best first, by A* from the end.

        The forward Viterbi score of a place is exactly what the rest of a
        backward path can still gain, so paths come off the queue in order of
        their whole score and none is expanded in vain.
        """
        ahead, starts, total = [0.0], [0], 0.0
        for w in words:
            ahead += [total + s for s in self.forward(w)[0][1:]]
            total = ahead[-1]
            starts.append(starts[-1] + len(w))
        text, owner = "".join(words), [k for k, w in enumerate(words) for _ in w]
        # negative whole score, place, order of arrival, score behind it, pieces from here on;
        # of equal paths the one nearest its end goes first, so ties do not fan out
        queue: list[tuple[float, int, int, float, tuple | None]] = [(-ahead[-1], len(text), 0, 0.0, None)]
        found, made, taken = [], 0, [0] * (len(text) + 1)
        while queue and len(found) < n:
            whole, j, _, behind, path = heappop(queue)
            if j == 0:
                parts: list[list[int]] = [[] for _ in words]
                while path:
                    at, ids, path = path
                    parts[owner[at]] += ids
                found.append((-whole, [tuple(p) for p in parts]))
                continue
            taken[j] += 1
            if taken[j] > n:  # the n best paths from a place are enough, however many are equal
                continue
            for i in range(max(starts[owner[j - 1]], j - self.longest), j):
                if hit := self.score.get(text[i:j]):
                    score, ids = hit[0], (hit[1],)
                elif i == j - 1:
                    score, ids = self.unknown, self._byte_pieces(text[i])
                else:
                    continue
                made += 1
                heappush(queue, (-(ahead[i] + score + behind), i, made, behind + score, (i, ids, path)))
        return found

    def encode(self, text: str, n: int = 1) -> tuple[np.ndarray, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """Piece ids of the best segmentation, and how the next ``n - 1`` differ from it.

        A difference is the distance from the best score and a list of
        (position, pieces replaced, new pieces).  The n best segmentations of
        a text can only differ in the n - 1 words whose second best path is
        closest, so the search runs over the lattice of those.
        """
        if not text:
            return np.empty(0, np.int32), []
        first, *rest = text.split(SPACE)
        words = _WORDS.findall(SPACE + first.replace(" ", SPACE))
        for part in rest:  # a written space sign would decode to a space, so its bytes are encoded instead
            words += ["", *_WORDS.findall(part.replace(" ", SPACE))]
        parts = self._words.look_up(words)
        joined = np.frombuffer(b"".join(parts), np.int32)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))) // 4
        behind = np.column_stack([ends - 2, ends - 1])  # the places of the distances
        chosen = np.ones(len(joined), bool)
        chosen[behind] = False
        ids, gaps = joined[chosen], joined[behind].view(np.float64)[:, 0]
        loose = np.sort(np.argpartition(gaps, n - 2)[:n - 1] if len(words) > n - 1 > 0 else np.arange(len(words) * (n > 1)))
        loose = [int(k) for k in loose if gaps[k] < np.inf]
        if not loose:
            return ids, []
        starts = np.concatenate([[0], ends - 2 * np.arange(1, len(ends) + 1)])
        close = (n, *(words[k] for k in loose))
        ways = self._searches.get(close)
        if ways is None:
            if len(self._searches) >= CACHED_SEARCHES:
                self._searches.clear()
            ways = self.n_best([words[k] for k in loose], n)
            if max(len(words[k]) for k in loose) <= CACHED_LENGTH:
                self._searches[close] = ways
        others = []
        for score, found in ways[1:]:
            changes = []
            for k, new in zip(loose, found):
                if new != tuple(ids[starts[k]:starts[k + 1]].tolist()):
                    changes.append((int(starts[k]), len(parts[k]) // 4 - 2, new))
            others.append((ways[0][0] - score, changes))
        return ids, others

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` stand for, without the space put in front of every text."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """The text of every list of ids, as by :meth:`decode`; a null list gives a null text."""
        first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()  # a slice keeps the ids of the whole array
        pieces = self._vocabulary.take(ids.values.slice(first, last - first))
        if pieces.null_count:
            raise ValueError("some ids stand for no text")
        texts = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), pieces), b"").cast(pa.string())
        return pc.if_else(ids.is_valid(), pc.utf8_slice_codeunits(texts, 1), None)

    def decode_batches(self, batches: Iterable[pa.ListArray]) -> Iterator[pa.Array]:
        """As :meth:`decode_lists`, a part at a time, since decoding takes several times the memory of the texts.

        What was remembered for encoding is forgotten first, to make room.
        """
        self._words.clear()
        self._searches.clear()
        for ids in batches:
            for start in range(0, len(ids), BATCH_ROWS):
                yield self.decode_lists(ids.slice(start, BATCH_ROWS))


_LOADED: dict[int, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """The model of this worker, so that its remembered words serve all tasks."""
    key = hash(model)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Pieces(model)
    return _LOADED[key]


def with_changes(ids: Iterable[int], changes: list) -> list[int]:
    """Another segmentation: ``ids`` with (position, pieces replaced, new pieces) applied."""
    out = list(ids)
    for at, n, new in sorted(changes, key=lambda c: -c[0]):
        out[at:at + n] = new
    return out


def encode_documents(docs: DataFrame, model: bytes, n_best: int = 4) -> DataFrame:
    """Encode whole texts into piece ids with their ``n_best`` segmentations.

    Returns ``doc_id``, ``ids`` (best segmentation) and ``others``: for each
    further one its distance from the best score and its changes to ``ids``.
    Null texts give null ids and empty ones no ids; repeated rows are encoded
    each, and an empty table gives no rows.
    """
    def run(batch: pa.RecordBatch) -> dict[str, object]:
        pieces = _pieces(model)
        ids, others = [], []
        for text in batch.column("text").to_pylist():
            best, rest = pieces.encode(text or "", n_best)
            ids.append(None if text is None else best)
            others.append([{"behind": d, "changes": [{"at": a, "length": k, "ids": new} for a, k, new in c]} for d, c in rest])
        return {"doc_id": batch.column("doc_id"), "ids": ids, "others": others}

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), run,
        "doc_id long, ids array<int>, others array<struct<behind: double, "
        "changes: array<struct<at: int, length: int, ids: array<int>>>>>", rows=BATCH_ROWS)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that its piece ids stand for; null ids give a null text."""
    ship_package(encoded.sparkSession)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _pieces(model).decode_batches(batches)

    return encoded.withColumn("text", text("ids"))


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the byte-fallback model in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document with its four best segmentations, and a checksum of the text decoded from them.

    The ids are written before they are decoded.  In one stage every task
    would keep two Python workers, which swap roles between tasks, and words
    would be learnt anew after each.
    """
    model = read_model()
    encoded = cut_lineage(encode_documents(read_table(spark, tables_dir, "documents"), model))
    return decode_documents(encoded, model).withColumn("text_crc32", F.crc32(F.col("text").cast("binary"))).drop("text")
