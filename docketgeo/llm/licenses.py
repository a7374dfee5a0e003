"""Licence detection by ordered signature rules."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketgeo.llm.common import materialise, read_table
from docketgeo.llm.license_rules import HINTS, license_rules


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_words(docs: DataFrame) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``n_words`` and, where a licence may be named, ``words``.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII.  ``words`` holds them in lower case between single spaces.
    """
    spaced = docs.select(F.col("doc_id").cast("long"), F.concat(F.lit(" "), F.regexp_replace(
        F.lower(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" ")).alias("raw"))
    words = spaced.select("doc_id", F.when(F.col("raw").startswith("  "), F.expr("substr(raw, 2)")).otherwise(F.col("raw")).alias("raw"))
    words = words.select("doc_id", F.when(F.col("raw").endswith("  "), F.expr("substr(raw, 1, length(raw) - 1)")).otherwise(F.col("raw")).alias("words"))
    hinted = reduce(Column.__or__, (F.contains("words", F.lit(h)) for h in HINTS))
    return words.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        F.greatest(_spaces(F.col("words")) - 1, F.lit(0)).cast("long").alias("n_words"),
                        F.when(hinted, F.col("words")).alias("words"))


def detections(marked: DataFrame) -> DataFrame:
    """Every match of every rule: ``row``, ``label``, ``priority``, ``base``, ``first`` and ``last`` word.

    A rule's pattern runs only on texts that hold its keyword.
    """
    spark = marked.sparkSession
    listed = F.from_json(F.lit(json.dumps([r._asdict() for r in license_rules()])), "array<struct<"
                         "label: string, keyword: string, pattern: string, priority: int, base: boolean>>")
    rules = spark.range(1).select(F.inline(listed)).withColumn(
        "pattern", F.concat(F.lit("(?<= )(?:"), "pattern", F.lit(")(?= )")))
    keywords = F.array(*map(F.lit, sorted({r.keyword for r in license_rules()})))
    held = F.explode(F.array_intersect(F.split("words", " "), keywords)).alias("keyword")
    tried = marked.filter("words is not null").select("row", "words", held).join(F.broadcast(rules), "keyword")
    # a mark before and after each match cuts the text into stretches whose spaces tell the places
    cut = F.split(F.expr(r"regexp_replace(words, pattern, '\u0001$0\u0002')"), "\u0001")
    parts = tried.select("row", "label", "priority", "base", cut.alias("parts")).filter(F.size("parts") > 1)
    parts = parts.withColumn("match", F.monotonically_increasing_id()).select(
        "row", "label", "priority", "base", "match", F.posexplode("parts").alias("at", "part"))
    before = Window.partitionBy("row", "match").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("first", (F.sum(_spaces(F.col("part"))).over(before) - 1).cast("long")).filter("at > 0")
            .select("row", "label", "priority", "base", "first",
                    (F.col("first") + _spaces(F.substring_index("part", "\u0002", 1))).alias("last")))


def _standing(found: DataFrame) -> DataFrame:
    """Detections that no other of at least their priority contains; base ones always stay.

    In order of first word, longest first, a detection is contained if one
    before it reaches as far.
    """
    earlier = (Window.partitionBy("row").orderBy("first", F.desc("last"), F.desc("priority"), "label")
               .rowsBetween(Window.unboundedPreceding, -1))
    reach = {p: F.max(F.when(F.col("priority") >= p, F.col("last"))).over(earlier) for p in (1, 2, 3)}
    farthest = F.when(F.col("priority") == 1, reach[1]).when(F.col("priority") == 2, reach[2]).otherwise(reach[3])
    return found.withColumn("farthest", farthest).filter(
        F.col("base") | F.col("farthest").isNull() | (F.col("farthest") < F.col("last")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licences named in every text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (their smallest and largest first word,
    from 0, else null), ``base_labels``, ``labels`` (both distinct and
    sorted) and ``score``: 0 without a licence, 0.5 for a bare name, 0.8 for a
    title with a version or a clause, 1 for an identifier tag.

    Null and empty texts have no words and no labels; repeated rows are
    scanned each; an empty table gives no rows.
    """
    marked = materialise(license_words(docs))
    kept = _standing(detections(marked))
    by_doc = kept.groupBy("row").agg(
        F.sum(F.col("base").cast("long")).alias("n_base"),
        F.min(F.when(F.col("base"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("first"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))).alias("base_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("priority").alias("priority"))
    none = F.array().cast("array<string>")
    return marked.select("row", "doc_id", "n_words").join(by_doc, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"),
        F.expr("case priority when 1 then 0.5D when 2 then 0.8D when 3 then 1D else 0D end").alias("score"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
