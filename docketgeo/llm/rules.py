"""Quality rules that vote, weighed by accuracies learned without labels."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.llm.common import map_batches, materialise, read_table, utf8

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_CONTINUES = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
_SHOUT = re.compile(rb"[!?]{2}")
_MARKED = re.compile(rb"[#*$%&|<>]\S*")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_shouts",
            "n_distinct", "n_marked")


def _repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a window of words which the text holds twice or more."""
    grams = list(zip(*(words[i:] for i in range(window))))
    if len(set(grams)) == len(grams):
        return 0
    first: dict[tuple, int] = {}
    hit = bytearray(len(words))
    ones = b"\x01" * window
    for i, g in enumerate(grams):
        if (at := first.setdefault(g, i)) != i:
            hit[i:i + window] = hit[at:at + window] = ones
    return sum(hit)


def measure(text: bytes) -> tuple[int, ...]:
    """Counts over a whole UTF-8 text, in the order of ``MEASURES``.

    Words are runs without ASCII white space.  A line counts as repeated if
    it has a word and equals an earlier line.
    """
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    n = len(text)
    return (len(words), len(text.translate(None, _SPACES + _CONTINUES)), n - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), sum(map(bytes.isupper, words)),
            len(_SHOUT.findall(text)), len(set(words)), len(_MARKED.findall(text)))


def document_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one column per measure; a null text counts as empty."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        columns = zip(*(measure(t) for t in utf8(batch.column("text"))))
        return {"doc_id": batch.column("doc_id"), **dict(zip(MEASURES, map(list, columns)))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))


def _vote(good: str, bad: str) -> Column:
    return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0)


def votes() -> dict[str, Column]:
    """Each rule's vote on a row of measures: 1 for good, -1 for bad, 0 to abstain."""
    return {
        "length": _vote("n_words between 20 and 100000", "n_words < 5"),
        "word_length": _vote("word_chars between 3 * n_words and 8 * n_words",
                             "word_chars < 2 * n_words or word_chars > 12 * n_words"),
        "symbols": _vote("50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
        "marked": _vote("50 * n_marked <= n_words", "5 * n_marked > n_words"),
        "lines": _vote("n_dup_lines = 0 and n_words >= 20", "20 * n_dup_lines > n_words"),
        "repeats": _vote("50 * n_repeat_words <= n_words and n_words >= 20", "100 * n_repeat_words > 15 * n_words"),
        "capitals": _vote("20 * n_upper <= n_words", "3 * n_upper > n_words"),
        "shouts": _vote("n_shouts = 0 and n_words >= 20", "20 * n_shouts > n_words"),
        "variety": _vote("10 * n_distinct >= 3 * n_words and n_words >= 20", "10 * n_distinct < n_words"),
    }


#: Largest share of good documents that a rule is taken to object to.
MOST_FALSE = 0.02


def learn_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document is good for each distinct pattern of votes.

    Expectation-maximisation over a model in which rules vote independently
    given the hidden quality.  Each rule has two accuracies, one for good and
    one for bad documents; an abstention says nothing.  Rules are written to
    leave good documents alone, so none may object to more than ``MOST_FALSE``
    of them; that also settles which hidden class is the good one.
    """
    objects, agrees = (patterns == -1).astype(float), (patterns == 1).astype(float)
    rate = {0: np.full(patterns.shape[1], 0.3), 1: np.full(patterns.shape[1], 0.01)}
    prior, good = 0.8, np.zeros(len(patterns))
    for _ in range(rounds):
        log = [objects @ np.log(rate[c]) + agrees @ np.log(1 - rate[c]) for c in (0, 1)]
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1] + np.log((1 - prior) / prior), -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
        for c, share in ((0, 1 - good), (1, good)):
            against, with_it = (counts * share) @ objects, (counts * share) @ agrees
            rate[c] = np.minimum((against + (0.3, 0.01)[c]) / (against + with_it + 1), (0.99, MOST_FALSE)[c])
        prior = (counts @ good + 0.8) / (counts.sum() + 1)
    return good


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep or drop each document by the posterior probability that it is good.

    Returns ``doc_id``, the measures, ``base_failed`` (under 10 words, or over
    a fifth of the words in repeated five-word windows), ``posterior`` and
    ``kept``.  A document that fails the base rules is never kept; any other
    one is kept from ``threshold``.  Votes of all documents are counted by
    pattern (at most 3 to the number of rules), and only those counts reach
    the driver.

    Null texts have no words and fail.  Repeated rows are judged each.  An
    empty table gives no rows.
    """
    rules = votes()
    measured = materialise(document_measures(docs)).select(
        "*", F.concat_ws(",", *(v.cast("string") for v in rules.values())).alias("votes"))
    seen = measured.groupBy("votes").count().orderBy("votes").collect()
    patterns = np.array([r["votes"].split(",") for r in seen], dtype=int).reshape(len(seen), len(rules))
    posterior = learn_posteriors(patterns, np.array([r["count"] for r in seen], dtype=float))
    spark = docs.sparkSession
    table = spark.createDataFrame([(r["votes"], float(p)) for r, p in zip(seen, posterior)], "votes string, posterior double")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return measured.join(F.broadcast(table), "votes").select(
        "doc_id", *MEASURES, failed.alias("base_failed"), "posterior",
        (~failed & (F.col("posterior") >= threshold)).alias("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    found = judge(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "posterior")
