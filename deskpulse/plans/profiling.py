"""Profiling jobs over the raw tables, run before typing to see what the data holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import profiling as p
from deskpulse.sources.tables import read_raw_table


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each of the four raw support tables (the roster is not counted)."""
    names = ("contact_log", "contact_reasons", "survey_responses", "shift_log")
    return p.table_row_counts({n: read_raw_table(spark, folder, n) for n in names})


def channel_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return p.value_frequency(read_raw_table(spark, folder, "contact_log"), "channel")


def reason_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return p.value_frequency(read_raw_table(spark, folder, "contact_reasons"), "reason")


def queue_time_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return p.length_profile(read_raw_table(spark, folder, "contact_log"), "queued_at")


def service_time_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return p.pair_length_profile(read_raw_table(spark, folder, "contact_log"), "started_at", "ended_at")


def date_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return p.length_profile(read_raw_table(spark, folder, "contact_log"), "contact_date", ordered=False)


def end_before_start(spark: SparkSession, folder: str) -> DataFrame:
    """First five contacts whose end time text sorts before their start time text."""
    return p.text_order_violations(read_raw_table(spark, folder, "contact_log"), "contact_id",
                                   "started_at", "ended_at")


def start_before_queue(spark: SparkSession, folder: str) -> DataFrame:
    """First five contacts whose start time text sorts before their queue-entry text."""
    return p.text_order_violations(read_raw_table(spark, folder, "contact_log"), "contact_id",
                                   "queued_at", "started_at")


def csat_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return p.csat_distribution(read_raw_table(spark, folder, "survey_responses"))


def malformed_clock_values(spark: SparkSession, folder: str) -> DataFrame:
    return p.malformed_clock_values(read_raw_table(spark, folder, "shift_log"), "clock_in")


def csat_response_profile(spark: SparkSession, folder: str) -> DataFrame:
    return p.csat_response_profile(read_raw_table(spark, folder, "survey_responses"))
