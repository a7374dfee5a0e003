"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.llm.common import materialise, read_table


def _uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends on ``cols`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def _poisson_cdf(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... far into the tail of a Poisson distribution.

    Terms are carried as logarithms, so that large rates do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(rate / k)
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(acc["cdf"], F.array(total)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["cdf"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                     epochs: float = 1.0) -> DataFrame:
    """Mean number of copies per document of each source.

    The mix holds ``epochs`` times the bytes of ``docs``.  ``weights`` names
    the sources' shares of it (others get none; null is the source "").
    Without weights a source's share follows its size to the power
    ``temperature``, which lifts small sources.  One row per source: ``src``,
    ``n_bytes`` and ``rate``.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("src")).agg(F.sum(size).alias("n_bytes"))
    if weights is None:
        weight = F.pow(F.col("n_bytes").cast("double"), F.lit(temperature))
    else:
        if not weights or min(weights.values()) < 0:
            raise ValueError("weights must name at least one source and not be negative")
        pairs = [F.lit(x) for k, w in weights.items() for x in (k, float(w))]
        weight = F.coalesce(F.create_map(*pairs)[F.col("src")], F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("n_bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    return sizes.join(F.broadcast(total)).select(
        "src", "n_bytes",
        F.coalesce(F.expr("try_divide(weight * all_bytes, all_weight * n_bytes)") * epochs, F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                epochs: float = 1.0, seed: int = 17, small_sources: int = 10_000) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order.

    A document's number of copies inverts the Poisson distribution with its
    source's repetition rate at a number hashed from ``doc_id`` and ``seed``:
    any run gives the same mix, and the mean is the rate even when that is
    below one.  Copies are dealt to partitions and ordered within them by a
    hash of document and copy, which shuffles the whole mix.  Rates of up to
    ``small_sources`` sources are sent to every task; more are joined by a
    shuffle, whose skewed sources Spark splits.

    Returns the columns of ``docs`` and ``copy`` (from 1); an input column of
    that name is replaced.  Null texts and sources are kept as they are.
    Equal rows with one ``doc_id`` get equal counts.  An empty table gives no
    rows.
    """
    kept = [c for c in docs.columns if c.lower() != "copy"]
    rates = materialise(repetition_rates(docs, weights, temperature, epochs).filter("rate > 0").select(
        F.col("src").alias("__src"), _poisson_cdf(F.col("rate")).alias("__cdf")))
    if rates.count() <= small_sources:
        rates = F.broadcast(rates)
    draw = _uniform(seed, F.col("doc_id"))
    counted = (docs.select(*kept, F.coalesce("source", F.lit("")).alias("__src"), draw.alias("__u"))
               .join(rates, "__src")
               .withColumn("__n", F.size(F.filter("__cdf", lambda c: c <= F.col("__u")))))
    copies = counted.filter("__n > 0").select(*kept, F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("copy"))
    return (copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order")
            .drop("__order"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of all documents, small sources lifted, in shuffled order."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
