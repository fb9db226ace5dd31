"""Rows dealt out by key for joins and aggregations on ids."""

from __future__ import annotations

from pyspark.sql import DataFrame


def by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` over all of the session's shuffle partitions.

    Sorted ids pack into a byte or two each. Spark, which plans by bytes, therefore gathers tens of millions of
    them in one task; an explicit number of partitions keeps the rows of a task in proportion to it. The
    joins and aggregations on these keys that follow need no further shuffle.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_by_key(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join ``left``, already dealt by ``key``, to a ``right`` that may be as long.

    The merge hint keeps Spark from sending ``right`` whole to the driver and every task because its files are small.
    """
    return left.join(by_key(right, key).hint("merge"), key, how)
