"""Sets of time spans: their union, what several sets share, and their seconds in each hour."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def open_spans(sides: Mapping[str, DataFrame], keys: list[str], start: str, end: str) -> DataFrame:
    """Cut the time of each group at every start and end of a span.

    ``sides`` names one or more sets of spans [start, end) in seconds, each with the columns ``keys``.
    Returns keys, start, end and, for every side, how many of its spans are open all through that piece of
    time. Pieces in which nothing is open are left out, as are spans with a NULL end or
    without length. Seconds where a side's number is above 0 are the union of its spans, and
    those where two numbers are, what both sides share.

    Starts and ends are added up per instant before groups are sorted, so a group has at most
    one row per second of its day, however many spans it has.
    """
    changes = None
    for side, spans in sides.items():
        moments = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
                                    F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"))))
        part = spans.where(F.col(start) < F.col(end)).select(*keys, moments.alias("_m")).select(
            *keys, "_m.at", *[(F.col("_m.change") if name == side else F.lit(0)).alias(name) for name in sides])
        changes = part if changes is None else changes.unionByName(part)
    at_once = changes.groupBy(*keys, "at").agg(*[F.sum(side).alias(side) for side in sides])
    in_order = Window.partitionBy(*keys).orderBy("at")
    pieces = at_once.select(*keys, F.col("at").alias(start), F.lead("at").over(in_order).alias(end),
                            *[F.sum(side).over(in_order).alias(side) for side in sides])
    return pieces.where(sum(F.col(side) for side in sides) > 0)


def by_hour(spans: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each clock hour that a span reaches into, with ``hour`` and its ``seconds`` there.

    Spans with a NULL end or without length have no rows.
    """
    hours = F.sequence(F.floor(F.col(start) / HOUR), F.floor((F.col(end) - 1) / HOUR))
    reached = spans.where(F.col(start) < F.col(end)).withColumn("hour", F.explode(hours))
    seconds = F.least(F.col(end), (F.col("hour") + 1) * HOUR) - F.greatest(F.col(start), F.col("hour") * HOUR)
    return reached.withColumns({"hour": F.col("hour").cast("int"), "seconds": seconds})
