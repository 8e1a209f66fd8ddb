"""Warehouse storage: bronze, silver and gold tables as Parquet folders.

Each table lives at ``<root>/<layer>/<table>``.  Every write goes to a new
folder in there, named by its time, and counts once it is complete: a full
refresh starts the table anew, an append adds to it, and a merge replaces the
key buckets that it holds.  Runs that overlap thus never touch each other's
files, and readers always find a whole table.  Writes to several tables can be
made to count together (``JointWrite``).  Folders of earlier refreshes stay
until an operator removes them.  Tables that are replaced by partition keep
their partitions in the folder itself.

A table is published under ``<layer>.<table>`` in the session catalog, or
``<name>_<layer>.<table>`` if its warehouse has a name, so analysts can query
it by name.  The root is an argument, or the session setting
``strata.warehouse.dir``, or a ``strata`` folder inside Spark's own warehouse
directory.  A named warehouse keeps its content in a folder for each time it
was reset, and the newest counts; who still reads the one before isn't
disturbed.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")
_REFRESH, _APPEND, _MERGE = "-refresh", "-append", "-merge"
_JOINT, _COMMITS = "-joint", "_commits"
_RESET = "reset-"
#: Column by whose values a table is cut into parts that merges replace.
BUCKET = "key_bucket"
CONF_WAREHOUSE_DIR = "strata.warehouse.dir"


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    name: str = ""

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        if root is None:
            root = spark.conf.get(CONF_WAREHOUSE_DIR, None)
        if root is None:
            root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "strata")
        return cls(spark, root)

    @classmethod
    def named(cls, spark: SparkSession, name: str, root: str | None = None) -> "Warehouse":
        """The warehouse of that name, with what it holds; a new one is empty."""
        found = cls(spark, f"{cls.for_session(spark, root).root.rstrip('/')}/named/{name}", name)
        resets = [n for n in found._list(found.root) if n.startswith(_RESET)]
        return cls(spark, f"{found.root}/{max(resets)}", name) if resets else found._started_anew()

    def _started_anew(self) -> "Warehouse":
        """An empty warehouse that takes the place of this one, which must have a name."""
        base = self.root.rstrip("/")
        if base.rsplit("/", 1)[-1].startswith(_RESET):
            base = base.rsplit("/", 1)[0]
        root = f"{base}/{_RESET}{time.time_ns():020d}"
        path, fs = self._fs(root)
        fs.mkdirs(path)
        return Warehouse(self.spark, root, self.name)

    def reset(self, tables: dict[str, dict[str, StructType]]) -> "Warehouse":
        """Drop everything that this named warehouse holds and set it up with empty tables.

        ``tables`` has the schema of each table by layer.  Other warehouses
        stay as they are.  Use the warehouse returned from now on."""
        if not self.name:
            raise ValueError("only a named warehouse can be reset")
        anew = self._started_anew()
        self.provision()
        for layer in LAYERS:
            for view in self.spark.sql(f"SHOW VIEWS IN {self.namespace(layer)}").collect():
                self.spark.sql(f"DROP VIEW {self.namespace(layer)}.{view.viewName}")
        for layer, schemas in tables.items():
            for table, schema in schemas.items():
                anew.define(layer, table, schema)
                anew.publish(layer, table)
        return anew

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}" if self.name else layer

    def tables(self, layer: str) -> list[str]:
        """Tables of a layer that hold committed data."""
        return [t for t in self._list(f"{self.root.rstrip('/')}/{layer}") if self.exists(layer, t)]

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def provision(self) -> None:
        """Create the three layer namespaces in the session catalog."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)}")

    def define(self, layer: str, table: str, schema: StructType) -> DataFrame:
        """Create (or reset to) an empty table with a fixed schema."""
        return self.overwrite(self.spark.createDataFrame([], schema), layer, table)

    def _fs(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _list(self, folder: str) -> list[str]:
        """Names in a folder that are not hidden; none if it doesn't exist."""
        path, fs = self._fs(folder)
        if not fs.exists(path):
            return []
        return sorted(n for st in fs.listStatus(path) if not (n := st.getPath().getName()).startswith("."))

    def _counts(self, folder: str, commits: list[str]) -> bool:
        """Whether a write is complete and, if it is a joint one, committed."""
        kept = _JOINT not in folder or folder.rsplit("/", 1)[-1].split("-")[1] in commits
        return kept and "_SUCCESS" in self._list(folder)

    def folders(self, layer: str, table: str) -> list[str]:
        """The folders that make up the table now: those of its last complete
        refresh and of the writes since, or its own if it is partitioned."""
        root = self.path(layer, table)
        names = self._list(root)
        kinds = (_REFRESH, _APPEND, _MERGE)
        commits = self._list(f"{self.root.rstrip('/')}/{_COMMITS}") if any(_JOINT in n for n in names) else []
        writes = [n for n in names if n.endswith(kinds) and self._counts(f"{root}/{n}", commits)]
        if writes:
            last = max((i for i, n in enumerate(writes) if n.endswith(_REFRESH)), default=0)
            return [f"{root}/{n}" for n in writes[last:]]
        return [root] if any(not n.startswith("_") and not n.endswith(kinds) for n in names) else []

    def refreshed_at(self, layer: str, table: str) -> int:
        """When the last complete refresh of a table began, in nanoseconds; 0 if there was none."""
        writes = [f.rsplit("/", 1)[-1] for f in self.folders(layer, table)]
        return max((int(w.split("-")[0]) for w in writes if w.endswith(_REFRESH)), default=0)

    def joint_writes(self, layer: str, table: str) -> list[str]:
        """Ids of the joint writes that are part of the table now."""
        return [n.rsplit("/", 1)[-1].split("-")[1] for n in self.folders(layer, table) if _JOINT in n]

    def _new_folder(self, layer: str, table: str, kind: str, write_id: str | None = None) -> str:
        return f"{self.path(layer, table)}/{time.time_ns():020d}-{write_id or uuid.uuid4().hex[:8]}{kind}"

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table holds committed data."""
        return bool(self.folders(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        folders = self.folders(layer, table)
        if any(f.endswith(_MERGE) for f in folders):
            return self.read_buckets(layer, table)
        return self.spark.read.parquet(*(folders or [self.path(layer, table)]))

    def read_together(self, layer: str, tables: list[str]) -> dict[str, DataFrame]:
        """Several tables as they were at one moment, also while a joint write to them is committed."""
        while True:
            before = [self.folders(layer, t) for t in tables]
            found = {t: self.read(layer, t) for t in tables}
            if before == [self.folders(layer, t) for t in tables]:
                return found

    def store_buckets(self, df: DataFrame, layer: str, table: str) -> None:
        """Full refresh of a table that later merges replace bucket by bucket; ``df`` has the column ``key_bucket``."""
        df.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(self._new_folder(layer, table, _REFRESH))

    def merge_buckets(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace the buckets that ``df`` has rows of, all at once; it may read what it replaces."""
        df.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(self._new_folder(layer, table, _MERGE))

    def read_buckets(self, layer: str, table: str, wanted: list[int] | None = None) -> DataFrame:
        """The rows of all buckets or of some, each from the last write that holds it, without ``key_bucket``."""
        newest: dict[str, str] = {}
        folders = self.folders(layer, table)
        for folder in folders:
            newest.update({n: folder for n in self._list(folder) if n.startswith(f"{BUCKET}=")})
        if wanted is not None:
            newest = {n: f for n, f in newest.items() if int(n.split("=")[1]) in wanted}
        schema = self.spark.read.parquet(folders[0]).drop(BUCKET).schema
        if not newest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{f}/{n}" for n, f in newest.items()))

    def overwrite_only(self, df: DataFrame, layer: str, table: str) -> str:
        """Full refresh: replace the table's rows.  A failed write leaves the
        table as it was.  Returns the folder written."""
        folder = self._new_folder(layer, table, _REFRESH)
        df.write.parquet(folder)
        return folder

    def overwrite(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Full refresh, then read the stored rows back."""
        self.overwrite_only(df, layer, table)
        return self.read(layer, table)

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df`` (idempotent per partition).

        Rows are rebalanced by the partition columns first, so each partition
        is written by few tasks (few files) while adaptive execution still
        splits an oversized partition across tasks."""
        (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(layer, table)))

    def scoped(self, name: str) -> "Warehouse":
        """A separate warehouse under this one, for one named source."""
        return Warehouse(self.spark, f"{self.root.rstrip('/')}/sources/{name}", f"{self.name}_{name}" if self.name else name)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        df.write.parquet(self._new_folder(layer, table, _APPEND))

    def publish(self, layer: str, table: str) -> str:
        """Make the stored table readable as ``layer.table``."""
        self.provision()
        name = f"{self.namespace(layer)}.{table}"
        folders = [f.rsplit("/", 1)[-1] for f in self.folders(layer, table)]
        stored = f"{self.path(layer, table)}/{{{','.join(folders)}}}" if len(folders) > 1 else self.folders(layer, table)[0]
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{stored}`")
        return name


class JointWrite:
    """Writes to several tables that all count from ``commit`` on.

    After a stop before that, none of them ever counts."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.id = warehouse, uuid.uuid4().hex

    def _write(self, df: DataFrame, layer: str, table: str, kind: str) -> DataFrame:
        folder = self.warehouse._new_folder(layer, table, f"{_JOINT}{kind}", self.id)
        df.write.parquet(folder)
        return df.sparkSession.read.schema(df.schema).parquet(folder)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Store rows to be added to a table, and read them back."""
        return self._write(df, layer, table, _APPEND)

    def overwrite(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Store rows to replace a table's, and read them back."""
        return self._write(df, layer, table, _REFRESH)

    def commit(self) -> None:
        path, fs = self.warehouse._fs(f"{self.warehouse.root.rstrip('/')}/{_COMMITS}/{self.id}")
        fs.create(path, False).close()
