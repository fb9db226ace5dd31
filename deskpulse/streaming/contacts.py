"""Structured Streaming jobs over support exports arriving as files.

Every job reads a landing folder with a file source under the declared raw
schema, keeps its progress in a checkpoint folder, and can be stopped and
restarted at any point: the checkpoint records which files each micro-batch
took, and the sinks are exactly-once (the file sink's log, or a table set
published atomically per batch), so nothing is lost or counted twice.

``run_available`` processes what has landed and returns; the same code runs as
a long-lived query with any other trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deskpulse.functions.clock import parse_day
from deskpulse.operators.keyed import by_key, join_by_key
from deskpulse.operators.staging import stage_contacts
from deskpulse.sources.parts import PartedTables
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.sources.tablestore import TableStore


def read_landing(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in a folder, under the table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything that has landed, then stop; progress stays in the checkpoint."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


@contextmanager
def unseen_rows(tables: PartedTables, batch: DataFrame) -> Iterator[DataFrame]:
    """The rows of a batch whose ``source`` file is not in the tables' ledger yet.

    They are kept while they are used, so the batch is read and compared once. A batch that is replayed
    after a failure, or a feed that is read again, has none.
    """
    fresh = batch.join(tables.read("ledger"), "source", "left_anti").persist()
    try:
        yield fresh
    finally:
        fresh.unpersist()


# ------------------------------------------------------------ staged contacts


def stage_contact_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append staged contacts to a Parquet table as contact files land.

    Late rows (older dates after newer ones) are staged like any other; nothing
    is dropped for lateness, so no watermark is set.
    """
    staged = stage_contacts(read_landing(spark, landing, "contact_log", max_files_per_trigger))
    return run_available(
        staged.writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
    )


# ------------------------------------------------------- daily channel totals


def daily_channel_totals(staged: DataFrame) -> DataFrame:
    """Per contact date and channel: contacts, handled contacts and summed handle seconds."""
    return staged.groupBy("contact_date", "channel").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count("handle_s").alias("handled"),
        F.sum("handle_s").alias("handle_sum_s"),
    )


def with_average(totals: DataFrame) -> DataFrame:
    return totals.select(
        "contact_date", "channel", "contacts", "handled", "handle_sum_s",
        F.try_divide(F.col("handle_sum_s").cast("double"), F.col("handled").cast("double")).alias("avg_handle_s"),
    )


def daily_channel_kpis_stream(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-day, per-channel totals current as contacts land, late rows included.

    The running totals live in the streaming state, keyed by (date, channel) and
    so bounded by the calendar span times the channel spellings, not by the rows.
    No watermark: a contact arriving months late still updates its own day. Each
    micro-batch publishes the complete totals as a new build of the table set
    ``daily_kpis``; a replayed batch publishes the same totals again.
    """
    totals = daily_channel_totals(stage_contacts(read_landing(spark, landing, "contact_log", max_files_per_trigger)))
    store = TableStore(spark, store_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write_set("daily_kpis", {"daily_channel_kpis": with_average(batch).repartition(1)})

    return run_available(
        totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    )


def read_daily_channel_kpis(spark: SparkSession, store_root: str) -> DataFrame:
    return TableStore(spark, store_root).read("daily_kpis", "daily_channel_kpis")


# --------------------------------------------------------------- survey match

MATCH_SCHEMAS = {
    "contacts": "contact_id long, contact_date date, channel string",
    "surveys": "contact_id long, csat decimal(3,1)",
    "matched": "contact_id long, contact_date date, channel string, csat decimal(3,1)",
    "ledger": "source string",
}


def open_matches(spark: SparkSession, store_root: str) -> PartedTables:
    return PartedTables(spark, store_root, "matched_scores", MATCH_SCHEMAS, dict.fromkeys(("contacts", "surveys", "matched"), "contact_id"))


def match_batch(spark: SparkSession, store_root: str, batch: DataFrame) -> bool:
    """Store a batch of contact and survey rows and add the pairs that it completes.

    New contacts meet all surveys so far, and new surveys the contacts of earlier batches. Only
    the parts that hold the batch's contact ids are read. Returns False for a batch seen before.
    """
    tables = open_matches(spark, store_root)
    with unseen_rows(tables, batch) as fresh:
        of_contacts = tables.append("contacts", fresh.where("is_contact"))
        of_surveys = tables.append("surveys", fresh.where("NOT is_contact"))
        if not of_contacts and not of_surveys:
            return False
        late_surveys = tables.read("surveys", of_contacts)
        new, earlier = tables.read("contacts", new=True), tables.read("contacts", of_surveys, new=False)
        pairs = join_by_key(by_key(new, "contact_id"), late_surveys, "contact_id", "inner").unionByName(
            join_by_key(by_key(earlier, "contact_id"), tables.read("surveys", new=True), "contact_id", "inner"))
        tables.append("matched", pairs)
        tables.append("ledger", fresh.select("source").distinct())
        tables.publish()
    return True


def survey_stream_match(spark: SparkSession, contact_landing: str, survey_landing: str, store_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Match surveys to contacts as both land, whichever comes first.

    Rows wait for their partner in stored tables split by contact id, not in the stream's state, which
    would have to keep every row for good: a survey may come any time after its contact.
    """
    source = F.col("_metadata.file_path").alias("source")
    contacts = read_landing(spark, contact_landing, "contact_log", max_files_per_trigger).select(
        "contact_id", parse_day("contact_date").alias("contact_date"), "channel",
        F.lit(None).cast("decimal(3,1)").alias("csat"), F.lit(True).alias("is_contact"), source)
    surveys = read_landing(spark, survey_landing, "survey_responses", max_files_per_trigger).select(
        "contact_id", F.lit(None).cast("date").alias("contact_date"), F.lit(None).cast("string").alias("channel"),
        F.col("csat").cast("decimal(3,1)").alias("csat"), F.lit(False).alias("is_contact"), source)

    def match(batch: DataFrame, batch_id: int) -> None:
        match_batch(spark, store_root, batch)

    return run_available(contacts.unionByName(surveys).writeStream.foreachBatch(match).option("checkpointLocation", checkpoint))


def read_matched_scores(spark: SparkSession, store_root: str) -> DataFrame:
    return open_matches(spark, store_root).read("matched")
