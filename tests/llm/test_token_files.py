"""Files of token ids: exact round trips and agreement with the tokenizer's own library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from docketgeo.llm import token_files

TEXTS = ["It's a dog's life, isn't it?!", "", None, "Ça va: été — naïve ½'s 1's x2y3 ...'s!!'tis 'll''re", "<|endoftext|> a<|startoftext|>b <b>it's</b>",
         "éa ΟΔΟΣ ΟΔΟΣ, İstanbul ǅ", "漢字 かな🙂🙂  x y\x1cz\x85", "a" * 3000 + " " + "1" * 500, "\n\t  \r\n", "tab\tnew\nline\rcr\x0bvt", "the " * 4000]


def random_texts(seed, n):
    rng = random.Random(seed)
    signs = "aabcest'  \n,.!-_<|>19éÀß́½Σσ漢"
    return ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_library_ids(name):
    model = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [t or "" for t in TEXTS] + random_texts(1, 3000)
    expected = [e.ids for e in Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)]
    encoder = token_files.WordEncoder(model)
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(ids, encoder.width).tolist() for ids in encoder.encode(texts)] == expected


def test_numbers_of_all_lengths_come_back():
    rng = np.random.default_rng(2)
    for n in (0, 1, 3, 4, 1001):
        numbers = (2.0 ** rng.uniform(0, 32, n)).astype(np.uint32)
        control, data = token_files.pack(numbers)
        assert len(control) == -(-n // 4)
        assert (token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n) == numbers).all()
    assert len(token_files.pack(np.full(100, 255))[1]) == 100


def test_files_hold_all_documents_in_order(spark, tmp_path):
    texts = TEXTS + random_texts(3, 200)
    ids = [None, *range(500, 500 - len(texts) + 1, -1)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, ids string").repartition(5)
    model = token_files.read_tokenizer()
    token_files.write_token_files(frame, str(tmp_path / "some"), model, end_id=2, block_ids=1000)
    got = token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()
    library = Tokenizer.from_str(model)
    at = 0
    for row, (doc_id, text) in zip(got, sorted(zip(ids, texts), key=lambda r: r[0] or -1), strict=True):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, at, expected)
        at += len(expected)
    counts = [r["n"] for r in spark.read.parquet(str(tmp_path / "some" / "ranks")).orderBy("rank").collect()]
    assert counts == sorted(counts, reverse=True) and sum(counts) == at
    token_files.write_token_files(frame.limit(0), str(tmp_path / "none"), model, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
