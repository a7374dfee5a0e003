"""Text operators on small made-up rows, against plain statements of their results."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from docketgeo.llm import licenses, mixing, pieces, privacy, quality, rules, sharding, simhash, spans
from docketgeo.llm.common import map_batches
from docketgeo.llm.license_rules import HINTS, license_rules

WORDS = ["alpha", "Beta", "gamma", "delta", "éta", "theta", "iota", "kappa", "lambda", "mu", "nu", "xi"]


def texts(seed, n=40):
    """Made-up texts: prose, near and exact copies, an empty one, a null and a long one."""
    rng = random.Random(seed)
    out = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(n)]
    out += [out[0], out[1], out[2] + " end", "", None, " \n\t ", "mu " * 3000, "word"]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 5, "extra") for i, t in enumerate(texts(1))]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, n_chars long, "
                                 "component_id string")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_all_pairs(docs):
    source = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    group = {d: d for d, _ in source}
    for _ in source:
        for a, x in source:
            for b, y in source:
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    expected = sorted(((d, f - (1 << 64) if f >> 63 else f, group[d]) for d, f in source), key=repr)
    assert rows(simhash.near_duplicates(docs), "doc_id", "fp", "component_id") == expected
    kept = [r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted({g for g in group.values()})


def test_near_duplicates_go_whatever_their_ids(spark):
    one, two, three, four = (" ".join(random.Random(i).choices(WORDS, k=60)) for i in range(4))
    data = [(1, one), (1, two), (1, two), (None, two), (None, three), (None, three), (None, four), (5, four), (None, None)]
    frame = spark.createDataFrame([(*r, "x") for r in data], "doc_id long, text string, source string")
    kept = simhash.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert rows(kept, "doc_id", "text") == sorted([(1, one), (1, two), (None, three), (5, four), (None, None)], key=repr)


@pytest.mark.parametrize("grams, group_bytes", [((64, 128), 3 << 20), ((64, 128), 4000), ((8, 12), 100)])
def test_repeated_passages_match_every_window(spark, monkeypatch, grams, group_bytes):
    length = 200 if grams[0] == 64 else 16
    data = texts(2, 15) + ["x" * 500, "y" * (length - 1), "alpha " * 50 + "z", "q" + "alpha " * 50]
    frame = spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")
    monkeypatch.setattr(spans.repeated_ranges, "__defaults__", (None, length, grams, group_bytes))
    seen = Counter(b[i:i + length] for t in data for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    expected = []
    for i, t in enumerate(data):
        b = (t or "").encode()
        mark = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                mark[k:k + length] = b"\x01" * length
        kept = bytes(c for c, m in zip(b, mark) if not m)
        expected.append((i, len(b), sum(mark), len(re.findall(b"\x01+", bytes(mark))), hashlib.sha256(kept).hexdigest()))
    got = rows(spans.remove_repeats(frame, length), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == sorted(expected, key=repr)


def test_passage_with_very_many_copies(spark, monkeypatch):
    # one passage in 20,000 texts that differ around it, and 200 texts without it
    passage = " ".join(random.Random(7).choices(WORDS, k=60))
    frame = spark.range(20_200).selectExpr(
        "id doc_id", f"concat(sha2(string(id), 256), if(id < 20000, '{passage}', sha2(string(-id), 512)), sha2(string(id + 1000000), 256)) text")
    size = len(passage.encode())
    for group_bytes in (3 << 20, 200_000):  # the second sends the edges on to longer grams
        monkeypatch.setattr(spans.repeated_ranges, "__defaults__", (None, 200, (64, 128), group_bytes))
        found = Counter((r["n_removed"], r["n_spans"]) for r in spans.remove_repeats(frame).select("n_removed", "n_spans").collect())
        # a neighbouring hash digit is part of the passage where another text has the same one there
        assert sum(n for (removed, runs), n in found.items() if size <= removed < size + 12 and runs == 1) == 20_000
        assert found[0, 0] == 200


def test_repeated_passages_count_in_rows_without_id(spark):
    one, two, three, shared, common = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(5))
    data = [(1, one + shared), (None, two + shared), (None, common), (2, common), (3, three + common), (None, three[:150])]
    frame = spark.createDataFrame(data, "doc_id long, text string")
    got = rows(spans.remove_repeats(frame), "doc_id", "n_bytes", "n_removed")
    size = lambda t: len(t.encode())
    assert got == sorted([(1, size(one + shared), size(shared)), (None, size(two + shared), size(shared)), (None, size(common), size(common)),
                          (2, size(common), size(common)), (3, size(three + common), size(common)),
                          (None, size(three[:150]), 0)], key=repr)


def test_mix_follows_poisson_rates(spark):
    n = 4000
    frame = spark.range(n).selectExpr("id doc_id", "repeat('a', 9) text", "if(id % 4 = 0, 'small', 'big') source", "1 copy")
    mixed = mixing.mix_sources(frame, {"small": 3.0, "big": 1.0})
    counts = Counter(r["source"] for r in mixed.collect())
    assert abs(counts["small"] - 0.75 * n) < 5 * math.sqrt(n) and abs(counts["big"] - 0.25 * n) < 5 * math.sqrt(n)
    copies = Counter(r["n"] for r in mixed.filter("source = 'small'").groupBy("doc_id").agg({"copy": "max"}).toDF("doc_id", "n").collect())
    assert abs(copies[3] / 1000 - math.exp(-3) * 27 / 6) < 0.06
    assert rows(mixed, "doc_id", "copy") == rows(mixing.mix_sources(frame, {"small": 3.0, "big": 1.0}), "doc_id", "copy")


def test_encoding_round_trips_and_is_best(docs):
    model = pieces.read_model()
    encoded = pieces.encode_documents(docs, model)
    assert rows(pieces.decode_documents(encoded, model), "doc_id", "text") == rows(docs, "doc_id", "text")
    p = pieces.Pieces(model)
    for text in ("the cat", "é 漢a", "▁x  y"):
        lattice = "▁" + text.replace(" ", "▁")

        def ways(i):
            if i == len(lattice):
                return [0.0]
            out = [s + p.score[lattice[i:j]][0] for j in range(i + 1, len(lattice) + 1) if lattice[i:j] in p.score for s in ways(j)]
            return out if lattice[i] in p.score else out + [s + p.unknown for s in ways(i + 1)]

        ids, others = p.encode(text, 4)
        if "▁" not in text:
            best = sorted(ways(0), reverse=True)[:4]
            assert [best[0] - s for s in best[1:]] == pytest.approx([b for b, _ in others])
        for changes in [[], *(c for _, c in others)]:
            assert p.decode(pieces.with_changes(ids, changes)) == text


def test_lists_of_ids_are_decoded_at_once(monkeypatch):
    p = pieces.Pieces(pieces.read_model())
    texts = ["the cat", None, "", "é 漢a", "▁x  y\n", " ", "x" * 200 + " " + "x" * 200]
    encoded = [None if t is None else p.encode(t, 4) for t in texts]
    ids = pa.array([e and e[0] for e in encoded], pa.list_(pa.int32()))
    assert p.decode_lists(ids).to_pylist() == texts and p.decode_lists(ids[3:]).to_pylist() == texts[3:]
    with pytest.raises(ValueError):
        p.decode_lists(pa.array([[0]], pa.list_(pa.int32())))
    assert max(map(len, p._words)) <= pieces.CACHED_LENGTH
    monkeypatch.setattr(pieces, "CACHED_WORDS", 2)  # words are forgotten within a text
    for text, known in zip(texts, encoded):
        if text is not None:
            again = pieces.Pieces.encode(p, text, 4)
            assert again[0].tolist() == known[0].tolist() and again[1] == known[1]


def test_large_batches_are_decoded_in_parts(spark):
    model = pieces.read_model()
    p = pieces.Pieces(model)
    text = "some words " * 200
    ids = pa.array([p.encode(text)[0]] * 6000, pa.list_(pa.int32()))
    usual, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        assert sum(part.to_pylist().count(text) for part in p.decode_batches([ids])) == 6000
    finally:
        pa.set_memory_pool(usual)
    assert 0 < pool.max_memory() < 6000 * len(text)  # the texts alone would take as much at once
    assert not p._words  # nor do words stay that only encoding needs
    docs = spark.range(0, 1200, 1, 1).selectExpr("id doc_id", "if(id % 7 = 0, null, concat('text ', id)) text")
    assert rows(pieces.decode_documents(pieces.encode_documents(docs, model), model), "doc_id", "text") == rows(docs, "doc_id", "text")


def test_words_stay_whole_and_agree_with_the_library():
    from sentencepiece import SentencePieceProcessor

    model = pieces.read_model()
    library, own = SentencePieceProcessor(model_proto=model), pieces.Pieces(model)
    assert [len(own.encode(w)[0]) for w in ("The", "understanding")] == [1, 1]
    text = " ".join(f"{t.__doc__ or ''}" for t in (str, int, dict, list, re.sub, re.split, itertools.product, random.Random.sample, math.log,
                                                  Counter.most_common, itertools.groupby, hashlib.new, re.compile, sorted, print, open))
    words = re.findall(r"[A-Za-z]+", text)
    assert len(words) > 1000
    ids = [(own.encode(w)[0].tolist(), library.encode(w)) for w in words]
    assert sum(len(a) for a, _ in ids) <= 1.02 * sum(len(b) for _, b in ids)
    assert sum(a == b for a, b in ids) >= 0.8 * len(ids)


def test_personal_data():
    # all addresses and numbers are made up for the test
    text = "Mail a.b@mail.example.com or 10.0.0.255, 1.2.3.256; card 4111 1111 1111 1111, +1 (415) 555-0100. x@y"
    assert [text[a:b] for a, b, _ in privacy.pattern_spans(text)] == [
        "a.b@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (415) 555-0100"]
    weights, follow = privacy.train()
    extra = "nothing here in 2024, version 2.0, then password=9f86d081884c7d659a2feaa0 and more words"
    found = privacy.personal_data(extra, weights, follow)
    assert [(extra[a:b], k, base) for a, b, k, base in found] == [("9f86d081884c7d659a2feaa0", "secret", False)]
    assert privacy.redact(extra, found).endswith("password=<SECRET> and more words")
    rng = random.Random(77)
    unseen = [privacy._example(rng) for _ in range(200)]
    assert sum(privacy.field_spans(t, weights, follow) == s for t, s in unseen) >= 190
    privacy.personal_data("9" * 20_000 + "+" * 20_000 + "a" * 20_000 + "@", weights, follow)


def test_redaction_keeps_rows(docs):
    out = privacy.redact_documents(docs)
    assert out.columns == docs.columns and out.count() == docs.count()


def test_quality_learns_from_labels(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(WORDS, k=60)).capitalize() + "." for _ in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=60)) for _ in range(60)]
    data = [*((i, t) for i, t in enumerate(good + bad)), (999, None), (1000, "")]
    frame = spark.createDataFrame(data, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(360)] + [(5000, 1), (1, None)], "doc_id long, quality int")
    scored = {r["doc_id"]: r for r in quality.score_quality(frame, labels).collect()}
    held = [i for i in range(360) if scored[i]["held_out"]]
    assert len(held) > 40 and sum(scored[i]["predicted"] == (i < 300) for i in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in scored.values()) and len(scored) == 362
    assert quality.keep_good(frame, labels).count() == sum(r["predicted"] for r in scored.values())
    assert {r["score"] for r in quality.score_quality(frame, labels.limit(0)).collect()} == {0.5}


def test_rules_measure_and_outvote(spark):
    text = "a b c d e\n\na b c d e\nf # %$ ÀB"
    assert dict(zip(rules.MEASURES, rules.measure(text.encode()))) == {
        "n_words": 14, "word_chars": 16, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 10, "n_upper": 1, "n_shouts": 0,
        "n_distinct": 9, "n_marked": 2}
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(300)]
    good = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(100)]
    bad = [" ".join(w + "%%#" for w in rng.choices(vocabulary, k=80)) for _ in range(20)]
    frame = spark.createDataFrame([*enumerate(good + bad), (999, None)], "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in rules.judge(frame).collect()}
    assert all(kept[i] == (i < 100) for i in range(120)) and kept[999] is False


def test_shards_are_balanced_gapless_and_stable(docs, spark):
    frame = spark.range(20_000).selectExpr("id doc_id", "cast(id as string) text")
    tree = sharding.even_tree(10)
    found = sharding.assign_shards(frame, tree, buckets=8).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(sizes) == 10 and min(sizes.values()) > 1700 and max(sizes.values()) < 2300
    for s in range(10):
        assert sorted(r["slot"] for r in found if r["shard"] == s) == list(range(sizes[s]))
    moved = [r for r in found if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {10} and 1400 < len(moved) < 2250
    heavier = [(a, b, c, 3.0 if c == 0 else w) for a, b, c, w in tree]
    region = {c: a for a, _, c, _ in tree}
    again = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(frame, heavier).collect()}
    assert all(region[again[r["doc_id"]]] in (region[r["shard"]], region[0]) for r in found)
    assert sharding.assign_shards(docs, tree).count() == docs.count()


def test_licenses(spark):
    data = ["GNU General/Public LICENSE v3 or later. cc-by", None, "", "Licensed under the Apache License, Version 2.0.",
            "SPDX-License-Identifier: MIT-0", "\x01MIT\x02License mit license", "no licence, just accents: é cc", "gnu general public"]
    frame = spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")
    got = rows(licenses.scan_licenses(frame), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert got == [
        (0, 9, 2, 0, 7, ["cc-by", "gpl"], ["cc-by", "gpl", "gpl-3.0-or-later"]), (1, 0, 0, None, None, [], []),
        (2, 0, 0, None, None, [], []), (3, 8, 1, 3, 3, ["apache"], ["apache", "apache-2.0"]), (4, 5, 0, None, None, [], ["mit-0"]),
        (5, 4, 2, 0, 2, ["mit"], ["mit"]), (6, 6, 0, None, None, [], []), (7, 3, 0, None, None, [], [])]


def test_licenses_without_version_have_tags_and_short_names(spark):
    data = {
        "SPDX-License-Identifier: MIT": (["mit"], 1.0), "License: MIT": (["mit"], 0.5), "SPDX-License-Identifier: ISC": (["isc"], 1.0),
        "# SPDX-License-Identifier: Zlib": (["zlib"], 1.0), "licensed under the GPL": (["gpl"], 0.5),
        "License: BSD-3-Clause": (["bsd-3-clause"], 0.8), "licensed under the Artistic License 2.0": (["artistic-2.0"], 0.8),
        "licensed under the MIT No Attribution license": (["mit-0"], 0.8), "a license of all rights": ([], 0.0),
        "Copyright 2020, all rights reserved": ([], 0.0), "the driver's license is a Ruby red card": ([], 0.0),
        "Licensed under the Ruby terms": (["ruby"], 0.5)}
    frame = spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.scan_licenses(frame).collect()}
    assert got == dict(enumerate(data.values()))


def spellings(pattern):
    """All texts that a licence pattern matches, with what may repeat at most once."""
    def alternatives(at):
        found, now = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, now, at = found + now, [""], at + 1
                continue
            skipped = pattern.startswith("(?!", at)
            if pattern[at] == "(":
                part, at = alternatives(at + (3 if pattern[at + 1] == "?" else 1))
                at += 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = list(pattern[at + 1:end]), end + 1
            else:
                part, at = [pattern[at]], at + 1
            if pattern[at:at + 1] in ("?", "*"):
                part, at = [*part, ""], at + 1
            now = now if skipped else [a + b for a, b in itertools.product(now, part)]
        return found + now, at

    return alternatives(0)[0]


def test_every_spelling_of_a_license_is_looked_at():
    for rule in license_rules():
        matched = [s for s in spellings(rule.pattern) if re.fullmatch(rule.pattern, s)]
        assert matched, rule
        for text in matched:
            assert any(h in text for h in HINTS), (rule, text)
            assert rule.keyword in text.split(), (rule, text)


def test_licenses_in_words_of_their_own(spark):
    data = {"Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0", "Creative Commons Attribution 1.0": "cc-by-1.0",
            "FreeBSD license": "bsd-2-clause", "Beerware license": "beerware"}
    frame = spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")
    assert rows(licenses.scan_licenses(frame), "doc_id", "labels") == [(i, [v]) for i, v in enumerate(data.values())]


@pytest.mark.parametrize("run", [
    simhash.near_duplicates, spans.remove_repeats, mixing.mix_sources, privacy.find_personal_data, rules.judge, licenses.scan_licenses,
    lambda d: pieces.encode_documents(d, pieces.read_model()), lambda d: sharding.assign_shards(d, sharding.even_tree(3)),
    lambda d: quality.score_quality(d, d.selectExpr("doc_id", "1 quality"))])
def test_empty_tables_give_no_rows(docs, run):
    assert run(docs.limit(0)).count() == 0


def contract_patterns(text):
    """The fixed patterns of personal data, stated as plain expressions and checks."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    found = [(*m.span(), kind) for kind, (pattern, fine) in kinds.items() for m in re.finditer(pattern, text) if fine(m[0])]
    return sorted(found, key=lambda s: (s[0], list(kinds).index(s[2])))


def test_patterns_match_plain_expressions():
    rng = random.Random(12)
    parts = ["+", "@", ".", "-", " ", "(", "1", "42", "255", "256", "007", "4111 1111 1111 1111", "5500005555555559", "+1 (415) 555-0100",
             "a.b@c.example", "x", "é", "%", "10.0.0.1", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert privacy.pattern_spans(text) == contract_patterns(text), text


def test_secrets_without_digits_are_found():
    weights, follow = privacy.train()
    text = "set password=CorrectHorseBattery in the file, but a secret garden needs no key and tokens stay"  # made up for the test
    assert [(text[a:b], k) for a, b, k in privacy.field_spans(text, weights, follow)] == [("CorrectHorseBattery", "secret")]


def test_long_runs_of_numbers_give_the_same_spans_however_cut(monkeypatch):
    import tracemalloc

    weights, follow = privacy.train()
    rng = random.Random(13)
    text = " ".join(str(rng.randint(0, 10 ** rng.randint(1, 12))) for _ in range(6000))
    found = privacy.field_spans(text, weights, follow)
    for block in (7, 100_000):
        monkeypatch.setattr(privacy, "BLOCK", block)
        assert privacy.field_spans(text, weights, follow) == found
    monkeypatch.undo()
    tracemalloc.start()
    privacy.field_spans(text * 5, weights, follow)
    assert tracemalloc.get_traced_memory()[1] < 15e6  # 30,000 numbers: so a million stay below 500 MB
    tracemalloc.stop()


def test_large_batches_are_cut(spark):
    docs = spark.range(0, 2500, 1, 1)
    sizes = map_batches(docs, lambda b: {"id": b.column("id"), "held": [b.num_rows] * b.num_rows}, "id long, held long", rows=1000)
    assert [(r.held, r.n) for r in sizes.groupBy("held").agg(F.count("id").alias("n")).orderBy("held").collect()] == [(500, 500), (1000, 2000)]
    encoded = pieces.encode_documents(docs.select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text")), pieces.read_model())
    assert encoded.select("doc_id").distinct().count() == encoded.count() == 2500


def test_encoding_and_decoding_take_turns(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    encoded = pieces.encoded_documents(spark, str(tmp_path))
    encoded.explain()
    assert "ArrowEvalPython" in (plan := capsys.readouterr().out) and "MapInArrow" not in plan
    assert {r.doc_id: r.text_crc32 for r in encoded.collect()} == {1: zlib.crc32(b"some text"), 2: None}
