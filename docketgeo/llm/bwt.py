"""Burrows-Wheeler transforms of text shards and their merge by interleave refinement."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Shard:
    """Transform of several texts: for each sorted suffix the symbol before it.

    Symbols are byte + 1, and 0 ends a text.  ``order`` gives each sorted
    suffix's place in the joined texts, for reading results back.
    """

    bwt: np.ndarray
    order: np.ndarray


def join_texts(texts: list[bytes]) -> np.ndarray:
    """Symbols of all texts, each followed by an end symbol."""
    joined = np.frombuffer(b"\x00".join(texts) + b"\x00", np.uint8).astype(np.int16) + 1
    joined[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
    return joined


def _number(n: int) -> type:
    """The smallest type that numbers ``n`` places; a merge holds several arrays of them at once."""
    return np.int32 if n < 1 << 31 else np.int64


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Dense ranks of ``keys``, which ``order`` sorts."""
    along = keys[order]
    change = np.zeros(len(keys), bool)
    np.not_equal(along[1:], along[:-1], out=change[1:])
    ranks = np.empty(len(keys), _number(len(keys)))
    ranks[order] = np.cumsum(change, dtype=ranks.dtype)
    return ranks


def build(symbols: np.ndarray, depth: int) -> Shard:
    """Sort the suffixes of one shard by their first ``depth`` symbols, by prefix doubling.

    A key and its place share one integer, which sorts faster than indirectly;
    a shard has at most 2**21 symbols for that.
    """
    n = len(symbols)
    bits = n.bit_length()
    if bits > 21:
        raise ValueError("a shard has at most 2**21 - 1 symbols")
    places = np.arange(n, dtype=np.int64)
    keys, known = np.zeros(n, np.int64), 4
    for i in range(known):
        keys = keys << 9 | np.roll(symbols, -i)
    while True:
        packed = np.sort(keys << bits | places)
        order = packed & (1 << bits) - 1
        packed >>= bits
        ranks = np.empty(n, np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(packed[1:] != packed[:-1])])
        if known >= depth or ranks[order[-1]] == n - 1:
            return Shard(np.roll(symbols, 1)[order], order.astype(np.int32))
        step = min(known, depth - known)
        keys = ranks << bits | np.roll(ranks, -step)
        known += step


def merge(shards: list[Shard], depth: int) -> list[np.ndarray]:
    """Interleave the sorted suffixes of all shards by their first ``depth`` symbols.

    Only the transforms are read.  Suffixes that a shard could not tell apart
    within ``depth`` may stand in any order there; that changes nothing here.  Sorting a transform's symbols stably links
    each suffix to the one that follows it in its text.  From there the
    interleave is refined: suffixes that agree so far are told apart by what
    is known of the suffixes that many symbols on, which doubles the known
    depth each time.  Each shard is already in order, so a refinement only
    merges sorted runs.

    Returns for each shard the interval of every sorted suffix: suffixes of
    any shard have equal numbers if and only if they share a prefix of
    ``depth`` symbols.
    """
    cuts = np.cumsum([0, *(len(s.bwt) for s in shards)])
    n = int(cuts[-1])
    jump = np.empty(n, _number(n))  # from each suffix to the one ``known`` symbols on
    ranks = np.empty(n, _number(n))
    for s, a, b in zip(shards, cuts, cuts[1:]):
        jump[a:b] = np.argsort(s.bwt, kind="stable") + a
        ranks[a:b] = np.sort(s.bwt, kind="stable")
    # doubling ends at a power of two; the jump over the symbols beyond it is made of jumps on the way there
    known, beyond, last = 1, depth - (1 << depth.bit_length() - 1), None
    while known < depth:
        if beyond & known:
            last = jump if last is None else jump[last]
        doubles = known * 2 <= depth
        keys = ranks.astype(np.int64)
        keys *= n
        keys += ranks[jump if doubles else last]
        ranks = _ranks(keys, np.argsort(keys, kind="stable"))  # merges the shards' sorted runs
        if doubles:
            jump = jump[jump]
        known = known * 2 if doubles else depth
    return [ranks[a:b] for a, b in zip(cuts, cuts[1:])]


def repeated_windows(texts: list[bytes], weights: np.ndarray, length: int, shard_bytes: int = 1 << 19) -> list[np.ndarray]:
    """For each text, whether the ``length`` bytes from each place also start anywhere else.

    ``weights`` says how often each text occurs.  Places without ``length``
    bytes behind them are left out.
    """
    groups: list[list[int]] = [[]]
    size = 0
    for i, t in enumerate(texts):
        if size + len(t) > shard_bytes and groups[-1]:
            groups.append([])
            size = 0
        groups[-1].append(i)
        size += len(t) + 1
    joined = [join_texts([texts[i] for i in g]) for g in groups]
    shards = [build(s, length) for s in joined]
    places = []
    for shard, ranks in zip(shards, merge(shards, length)):
        back = np.empty(len(ranks), ranks.dtype)
        back[shard.order] = ranks
        places.append(back)
    # starts of whole windows, and how often each of them occurs
    found, owner = [], []
    for g, back in zip(groups, places):
        at = 0
        for i in g:
            found.append(back[at:at + max(0, len(texts[i]) - length + 1)])
            owner.append(i)
            at += len(texts[i]) + 1
    sizes = [len(f) for f in found]
    numbers = np.concatenate(found)
    times = np.bincount(numbers, weights=np.repeat(weights[owner], sizes), minlength=1)
    return np.split((times > 1)[numbers], np.cumsum(sizes)[:-1])
