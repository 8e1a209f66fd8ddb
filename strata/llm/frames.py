"""Small Spark helpers that the operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

#: A table of at most so many narrow rows (tens of bytes each) is sent whole to every executor.
BROADCAST_ROWS = 100_000


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under the cluster's checkpoint folder, removed when the application ends.

    Where no checkpoint folder is set, the folder lies in Spark's warehouse.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return files.makeQualified(path).toString()


def stored(table: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """The table, written to a shared folder and read from there, so that its rows are made only once."""
    folder = f"{shared_folder(table.sparkSession, name)}/table"
    table.write.option("compression", codec).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def join_small(table: DataFrame, small: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a stored table that is expected to be small, without moving ``table`` if it is.

    NULL keys match each other. Beyond ``BROADCAST_ROWS`` rows Spark plans an
    ordinary join.
    """
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    small = small.withColumnsRenamed({c: f"__{c}" for c in on})
    match = [table[c].eqNullSafe(small[f"__{c}"]) for c in on]
    return table.join(small, match, how).drop(*(f"__{c}" for c in on))


def without(table: DataFrame, names: list[str]) -> DataFrame:
    """The table without the columns that an operator is about to add."""
    return table.drop(*names)
