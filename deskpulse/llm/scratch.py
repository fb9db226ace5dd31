"""Intermediate tables in the shared work folder, and the memory of Python workers between stages."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskpulse.session import new_work_dir


def then_trimmed(batches: Iterator, forget: Callable[[], None] | None = None) -> Iterator:
    """Pass the batches of a task on, then ``forget`` and give freed memory back to the system.

    Workers outlive their tasks, and what they keep counts against the executor.
    """
    yield from batches
    if forget:
        forget()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


class Scratch:
    """A fresh folder for one run of a job; written tables cut the lineage of what follows."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, new_work_dir(spark, purpose)
        self.names: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.names.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and needs no more."""
        jvm = self.spark._jvm
        for name in names:
            self.names.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
