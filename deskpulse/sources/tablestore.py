"""Publishing sets of Parquet tables so that readers never see a partial build.

A build writes each of its tables into a fresh folder named after the build,
``<root>/<table>/build=<id>``, with Spark's ordinary committed writes. Only
when every table of the set is written does it create one empty marker file,
``<root>/_commits/<set>/<sequence>-<id>``; creating a file is atomic on HDFS
and object stores alike. Readers resolve a table through the newest marker, so
a build that stopped half-way (a missing or half-written folder, no marker) is
invisible, and a rerun publishes a complete new build in one step.

Older builds stay on storage for rollback and audit; removing them is left to
the storage's retention rules, since this library only ever deletes what it
created in the same run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

class BrokenKey(ValueError):
    """A table's declared key is repeated or missing in some row."""


TableWriter = Callable[[DataFrame, str], None]


def _parquet_overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


class TableStore:
    """Versioned table sets under one root folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- naming
    def table_path(self, table: str, build_id: str) -> str:
        return f"{self.root}/{table}/build={build_id}"

    def _commit_dir(self, table_set: str) -> str:
        return f"{self.root}/_commits/{table_set}"

    # -- writing
    def new_build_id(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write_table(self, build_id: str, table: str, df: DataFrame,
                    writer: TableWriter = _parquet_overwrite) -> str:
        """Write one table of an unpublished build; rewriting it replaces the folder whole."""
        path = self.table_path(table, build_id)
        writer(df, path)
        return path

    def publish(self, table_set: str, build_id: str, tables: list[str], keys: Mapping[str, str] | None = None) -> None:
        """Make a fully written build visible to readers in one atomic step.

        ``keys`` names the key column of tables that must hold each key once and no NULL. If one
        doesn't, :class:`BrokenKey` is raised and the build stays invisible.
        """
        for t in tables:
            if not self._fs.exists(self._Path(f"{self.table_path(t, build_id)}/_SUCCESS")):
                raise RuntimeError(f"table {t} of build {build_id} is not completely written")
        for table, key in (keys or {}).items():
            rows = self.spark.read.parquet(self.table_path(table, build_id)).groupBy(key).count()
            if bad := rows.where((F.col("count") > 1) | F.col(key).isNull()).first():
                raise BrokenKey(f"{table}: {bad['count']} rows with {key} {bad[key]}")
        marker = self._Path(f"{self._commit_dir(table_set)}/{build_id}")
        self._fs.mkdirs(marker.getParent())
        self._fs.create(marker, False).close()

    def write_set(self, table_set: str, frames: Mapping[str, DataFrame],
                  writers: Mapping[str, TableWriter] | None = None) -> str:
        """Write every table of a set into a new build and publish it; returns the build id."""
        build_id = self.new_build_id()
        writers = writers or {}
        for name, df in frames.items():
            self.write_table(build_id, name, df, writers.get(name, _parquet_overwrite))
        self.publish(table_set, build_id, list(frames))
        return build_id

    # -- reading
    def current_build(self, table_set: str) -> str | None:
        d = self._Path(self._commit_dir(table_set))
        if not self._fs.exists(d):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(d))
        return names[-1] if names else None

    def folders(self, path: str) -> list[str]:
        """Names of what lies directly in a folder."""
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(path)))

    def read(self, table_set: str, table: str) -> DataFrame:
        build_id = self.current_build(table_set)
        if build_id is None:
            raise FileNotFoundError(f"no published build of {table_set} under {self.root}")
        return self.spark.read.parquet(self.table_path(table, build_id))
