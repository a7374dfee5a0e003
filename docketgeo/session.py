"""Session settings, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins from
# measured sizes and splits skewed partitions; ANSI arithmetic is kept.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[8]", app: str = "docketgeo",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "16g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session on one machine that names none gets a fresh local folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="docketgeo-checkpoints-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder below which jobs write their tables and state:
    ``spark.docketgeo.output.dir`` when set, else the checkpoint folder."""
    return spark.conf.get("spark.docketgeo.output.dir", None) or checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the output root for one run of one job."""
    return f"{output_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def publish_dir(spark: SparkSession) -> str:
    """The fixed folder of published outputs, which each run replaces."""
    return f"{output_root(spark).rstrip('/')}/published"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result reused by several branches.

    The rows are written once as Parquet below the checkpoint folder and read
    back, so the loss of an executor never forces the plan above to run
    again, and later joins see the table's real size.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_small(df: DataFrame) -> DataFrame:
    """Persist a small table derived from the boundary or census tables and read several times.

    A lost block is recomputed from the small input it came from, so no
    checkpoint is needed.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def estimated_bytes(df: DataFrame, array_col: str | None = None,
                    row_bytes: int = 96, element_bytes: int = 48) -> int:
    """Rough in-memory size of a small table, from one aggregation over it."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if array_col is not None:
        aggs.append(F.coalesce(F.sum(F.size(array_col)), F.lit(0)).alias("m"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    m = int(row["m"]) if array_col is not None else 0
    return n * row_bytes + m * element_bytes


def checked_broadcast(df: DataFrame, max_bytes: int, array_col: str | None = None) -> DataFrame:
    """Broadcast ``df`` when its measured size is below ``max_bytes``.

    The table is persisted first, so the measuring job materialises it once
    and the join reads the same rows.  Beyond the bound it is returned
    unbroadcast, so the join shuffles on its keys instead of shipping a copy
    to every task.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if estimated_bytes(kept, array_col) <= max_bytes:
        return F.broadcast(kept)
    return kept


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers before a pandas UDF
    runs, as ``--py-files`` would: zip it once per application and add the
    archive to the context, which copies it to every executor."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="docketgeo-pkg-"), "docketgeo.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("docketgeo", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
