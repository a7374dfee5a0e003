"""Helpers shared by the text operators: lineage cuts and Arrow batches."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docketgeo.session import checkpoint_root, ship_package


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage there.

    The folder is the one named by ``spark.checkpoint.dir``.  A session on one
    machine that names none gets a temporary folder.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docketgeo-checkpoints-"))
    return df.checkpoint()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, object]], schema: str,
                rows: int | None = None) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; it returns the columns of ``schema``.

    ``rows`` cuts larger batches, for results that take much more memory as Python objects than as columns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    ship_package(df.sparkSession)
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows or batch.num_rows or 1):
                out = fn(batch.slice(start, rows))
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x := out[f.name], pa.Array) else pa.array(x, type=f.type) for f in arrow],
                    schema=arrow)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
