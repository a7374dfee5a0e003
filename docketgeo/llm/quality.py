"""Quality scores from a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.llm.common import map_batches, materialise, read_table, utf8

STATISTICS = ("word_length", "upper", "symbol", "marks", "space", "distinct", "loose_signs", "doubled")
_UPPER = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?"
_SPACES = b" \t\n\r\x0b\x0c"
#: Words, and bytes, of ordinary prose that every text is mixed with before shares are taken.
_PRIOR_WORDS, _PRIOR_BYTES = 20, 120


def _log_odds(part: float, whole: float, usual: float, prior: float) -> float:
    share = (part + usual * prior) / (whole + prior)
    return float(np.log(share / max(1 - share, 1e-3)))


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of a whole UTF-8 text, in the order of ``STATISTICS``.

    Shares are taken as log-odds, which brings them closer to a normal
    distribution.  Each text is first mixed with a few words of ordinary
    prose, so that one word or none says little instead of looking extreme.
    """
    n = len(text)
    words = text.split()
    k = len(words)
    kinds = set(words)

    def chars(among: bytes, usual: float) -> float:
        return _log_odds(n - len(text.translate(None, among)), n, usual, _PRIOR_BYTES)

    signs = [w for w in kinds if len(w) < 4 and w[0] < 128 and not w[:1].isalnum()]
    loose = sum(map(words.count, signs)) if len(signs) < 8 else sum(w in signs for w in words)
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    # long texts repeat more words; the root of the length makes up for it
    return [
        float(np.log((n + _PRIOR_BYTES) / (k + _PRIOR_WORDS))), chars(_UPPER, 0.02), chars(_SYMBOLS, 0.002),
        chars(_MARKS, 0.002), chars(_SPACES, 0.16),
        float(np.log((len(kinds) + _PRIOR_WORDS) / (k + _PRIOR_WORDS) ** 0.85)),
        _log_odds(loose, k, 0.005, _PRIOR_WORDS), _log_odds(doubled, k, 0.005, _PRIOR_WORDS)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of the text; a null text counts as empty."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": batch.column("doc_id"), "x": [statistics(t) for t in utf8(batch.column("text"))]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, x array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Means and inverse Cholesky factors of both classes and the log prior odds."""

    means: np.ndarray
    whiten: np.ndarray
    offset: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for rows of statistics.

        The log-odds are the difference of the classes' log densities; each
        is a Mahalanobis distance through the cached factor.
        """
        far = [np.square((x - m) @ w.T).sum(axis=1) for m, w in zip(self.means, self.whiten)]
        return 1 / (1 + np.exp(-np.clip((far[0] - far[1]) / 2 + self.offset, -500, 500)))


def fit(marked: DataFrame, shrinkage: float = 0.05) -> Discriminant | None:
    """Fit the discriminant to all rows of ``marked`` (``x`` and ``good``, 0 or 1).

    Spark sums each class's moments, so one row per class reaches the driver.
    A class covariance is shrunk towards the pooled one and then towards its
    own mean variance.  Returns None unless both classes have rows.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = F.col("x")
    sums = [F.count(F.lit(1)), *(F.sum(x[i]) for i in range(d)), *(F.sum(x[i] * x[j]) for i, j in pairs)]
    rows = {r[0]: np.array(r[1:], float) for r in marked.filter("good in (0, 1)").groupBy("good").agg(*sums).collect()}
    if len(rows) < 2:
        return None
    means, scatter = [], []
    for good in (0, 1):
        n, s, q = rows[good][0], rows[good][1:d + 1], rows[good][d + 1:]
        full = np.zeros((d, d))
        for (i, j), v in zip(pairs, q):
            full[i, j] = full[j, i] = v
        means.append(s / n)
        scatter.append(full - n * np.outer(means[-1], means[-1]))
    sizes = [rows[0][0], rows[1][0]]
    pooled = (scatter[0] + scatter[1]) / sum(sizes)
    whiten, logs = [], []
    for n, s in zip(sizes, scatter):
        weight = n / (n + d)  # few rows lean on the pooled covariance
        cov = weight * s / n + (1 - weight) * pooled
        cov = (1 - shrinkage) * cov + shrinkage * np.eye(d) * max(np.trace(cov) / d, 1e-6)
        chol = np.linalg.cholesky(cov)
        whiten.append(np.linalg.inv(chol))
        logs.append(np.log(np.diag(chol)).sum())
    return Discriminant(np.array(means), np.array(whiten), float(np.log(sizes[1] / sizes[0]) + logs[0] - logs[1]))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn(stats: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit to the labelled documents among ``stats`` that are not held out."""
    marks = labels.filter("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").alias("good"))
    return fit(stats.join(marks, "doc_id").filter(~is_held_out(F.col("doc_id"))))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document by a discriminant fitted to the labelled ones that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    left out).  Only text statistics enter a score.  Returns ``doc_id``,
    ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    Null texts count as empty and get a score like any other; repeated rows
    are scored each.  If either class has no labelled row, every score is 0.5.
    An empty table gives no rows.
    """
    stats = materialise(document_statistics(docs))
    model = learn(stats, labels)

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        n = batch.num_rows
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        return {"doc_id": batch.column("doc_id"), "score": np.full(n, 0.5) if model is None else model.probability(x)}

    scored = map_batches(stats, run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` would predict to be good, with all columns."""
    model = learn(document_statistics(docs), labels)
    if model is None:
        return docs

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        x = np.array([statistics((t or "").encode()) for t in texts], float).reshape(len(texts), -1)
        return pd.Series(model.probability(x) >= threshold)

    return docs.filter(good("text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
