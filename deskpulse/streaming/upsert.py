"""Merging re-sent and corrected contacts into a current table keyed by contact id.

The table is split by ranges of contact ids. Ids rise with time, so a batch of new
contacts touches the last parts and those of a few corrections. Each merge reads the
parts that it touches, folds the new rows in with one aggregation on ``contact_id``
and publishes new versions of these parts together with the ledger of merged source
files. Rows from a file already in the ledger are skipped, so replaying a batch (after
a failure, or a rerun of the whole feed) changes nothing, while repeated rows inside
the feed still count as versions.

Which row of an id wins is set by :mod:`deskpulse.operators.versions`, so the result does
not depend on how the feed is split into batches or in which order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.operators.keyed import by_key
from deskpulse.operators.versions import VALUE_COLUMNS, best_of, candidates
from deskpulse.sources.parts import PartedTables, id_part
from deskpulse.streaming.contacts import read_landing, run_available, unseen_rows

TABLE_SET = "contacts_current"
SCHEMAS = {
    "contacts": "contact_id long, customer_id long, contact_date string, queued_at string, started_at string, "
                "ended_at string, channel string, agent_name string, versions long",
    "ledger": "source string",
}


def open_current(spark: SparkSession, store_root: str) -> PartedTables:
    return PartedTables(spark, store_root, TABLE_SET, SCHEMAS, {"contacts": "contact_id"})


def fold(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current rows plus a batch of raw rows, reduced to one row per contact id."""
    rows = current.unionByName(batch.select(*VALUE_COLUMNS, F.lit(1).cast("long").alias("versions")))
    return best_of(candidates(by_key(rows, "contact_id"), F.col("versions")))


def merge_batch(spark: SparkSession, store_root: str, batch: DataFrame, source_col: str = "source_file") -> bool:
    """Merge contact_log rows tagged with their source file; returns False when every
    file of the batch was merged before."""
    tables = open_current(spark, store_root)
    with unseen_rows(tables, batch.withColumnRenamed(source_col, "source")) as fresh:
        touched = {r[0] for r in fresh.select(id_part("contact_id")).distinct().collect()}  # one row a part
        if touched:
            tables.replace("contacts", fold(tables.read("contacts", touched), fresh), touched)
            tables.append("ledger", fresh.select("source").distinct())
            tables.publish()
    return bool(touched)


def read_current(spark: SparkSession, store_root: str) -> DataFrame:
    return open_current(spark, store_root).read("contacts")


def contact_upsert_stream(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge contact files into the current table as they land, one merge per micro-batch."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, store_root, batch, "source_file")

    stream = read_landing(spark, landing, "contact_log", max_files_per_trigger)
    tagged = stream.select(*VALUE_COLUMNS, F.col("_metadata.file_path").alias("source_file"))
    return run_available(tagged.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
