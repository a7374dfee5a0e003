"""From raw documents to a shuffled, tokenised training mix.

Low-quality documents go, one document of each near-duplicate group stays,
personal data is replaced, sources are mixed to target shares, and the mix is
encoded into pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketgeo.llm.common import read_table
from docketgeo.llm.mixing import mix_sources
from docketgeo.llm.pieces import encode_documents, read_model
from docketgeo.llm.privacy import redact_documents
from docketgeo.llm.quality import keep_good
from docketgeo.llm.simhash import drop_near_duplicates
from docketgeo.session import work_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, fitted to the labels table, finds good."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return redact_documents(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents by source and shuffle them; copies are equal rows."""
    return mix_sources(docs).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's rows are written below the job output folder and read again,
    so a lost executor repeats one stage at most.
    """
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
