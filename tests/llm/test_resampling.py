"""Drawing by n-gram likeness, against a plain statement of every weight and rank."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from docketgeo.llm import resampling

WORDS = ["alpha", "Beta", "GAMMA", "d2", "éta", "θ", "x" * 90, "iota"]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain(docs, target, percent, buckets):
    bucket = lambda f: crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in side for f in features(text)[0]) for side in ([x for _, x in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)}
    rows = []
    for doc_id, text in docs:
        found, n = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


@pytest.mark.parametrize("stretch", [1 << 19, 40])
def test_draw_matches_plain_version(spark, monkeypatch, stretch):
    rng = random.Random(8)
    texts = [rng.choice([" ", ", ", "\n\t", "_"]).join(rng.choices(WORDS, k=rng.randint(0, 60))) for _ in range(150)]
    docs = [*enumerate(texts), (None, texts[3]), (None, "word " * 30), (900, None), (901, ""), (902, "!?"), (903, "word " * 3000), (903, "word " * 3000)]
    target = [" ".join(rng.choices(WORDS[:3], k=12)) for _ in range(9)] + [None]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    if stretch < 1000:  # the same cuts between words as in very long texts
        monkeypatch.setattr(resampling, "_STRETCH", stretch)
        found = Counter((n, int(k), int(c)) for n, owner, crc in resampling.ngram_crcs([(t or "").encode() for _, t in docs]) for k, c in zip(owner, crc))
        assert found == Counter((f.count(" ") + 1, k, crc32(f.encode())) for k, (_, t) in enumerate(docs) for f in features(t)[0])
        return
    got = resampling.resample(frame, aim, percent=20, buckets=500).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(docs, target, 20, 500), key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none, percent=100).collect()] == [1]
