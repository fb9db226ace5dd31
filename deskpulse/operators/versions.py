"""One row per contact out of a log that repeats and corrects contacts.

The winning row of an id is the greatest under one fixed order (end time in seconds, NULL
smallest, then every column in table order), so it does not depend on how rows are
split or in which order they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.clock import try_clock_seconds
from deskpulse.operators.keyed import by_key
from deskpulse.sources.schemas import CONTACT_LOG

VALUE_COLUMNS = [f.name for f in CONTACT_LOG.fields]


def candidates(rows: DataFrame, versions: Column) -> DataFrame:
    order = F.struct(try_clock_seconds("ended_at").alias("_end_s"), *[F.col(c) for c in VALUE_COLUMNS])
    return rows.select("contact_id", order.alias("_best"), versions.cast("long").alias("_v"))


def best_of(rows: DataFrame) -> DataFrame:
    """The winning candidate of each id, and the number of its versions.

    Few ids repeat, so nothing is gained by comparing rows before they are dealt by id; see :func:`by_key`.
    """
    best = rows.groupBy("contact_id").agg(F.max("_best").alias("_best"), F.sum("_v").alias("versions"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in VALUE_COLUMNS], "versions")


def newest_contacts(contact_log: DataFrame) -> DataFrame:
    """The raw log reduced to the winning row of each contact."""
    return best_of(candidates(by_key(contact_log, "contact_id"), F.lit(1)))
