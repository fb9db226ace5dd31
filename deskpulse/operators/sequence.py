"""Dense 1..N ids in a sort order, without funnelling rows through one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into a
single partition. Here the rows are range-partitioned on the sort key, each
partition is sorted locally, the size of every partition is counted (one number
per partition reaches the driver), and each row's id is its partition's offset
plus its position within the partition. The partition count is the only
thing collected, so the driver load does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sort_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_dense_ids(
    df: DataFrame,
    order: list[Column | str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order`` (NULLs last by default).

    Rows equal in every sort key get consecutive ids in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_columns(order)
    mid = F.monotonically_increasing_id()
    # Range bounds come from a sample, so the partitioned rows are written once
    # (reliable checkpoint) and both the counting and the numbering read them.
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            "*",
            F.spark_partition_id().alias("_pid"),
            (mid - F.shiftleft(F.shiftright(mid, _ROW_BITS), _ROW_BITS)).alias("_pos"),
        )
        .checkpoint(eager=True)
    )
    counts = {r["_pid"]: r["count"] for r in tagged.groupBy("_pid").count().collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return tagged.withColumn(id_col, F.lit(None).cast("long")).drop("_pid", "_pos")
    offset_of = F.array(*[F.lit(o).cast("long") for o in offsets])
    return tagged.withColumn(
        id_col, F.element_at(offset_of, F.col("_pid") + 1) + F.col("_pos") + 1
    ).drop("_pid", "_pos")
