"""Typed staging layer: one output row per raw row, no filtering or de-duplication.

Repeated rows, orphan keys and odd spellings pass through unchanged so that the
audits can report them; only types change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.clock import clock_seconds, parse_day
from deskpulse.sources.schemas import SHIFT_TIME_COLUMNS

STG_CONTACT_COLUMNS = [
    "contact_id", "customer_id", "contact_date", "queued_at_s", "started_at_s", "ended_at_s",
    "channel", "agent_name", "wait_s", "handle_s",
]


def stage_contacts(contact_log: DataFrame) -> DataFrame:
    """Parse the contact date and the three clock texts; derive signed durations.

    ``wait_s = started_at_s - queued_at_s`` and ``handle_s = ended_at_s -
    started_at_s`` do not wrap at midnight, so a contact that ran past midnight
    has a negative handle time. A NULL side gives a NULL duration.
    """
    q = clock_seconds("queued_at").alias("queued_at_s")
    s = clock_seconds("started_at").alias("started_at_s")
    e = clock_seconds("ended_at").alias("ended_at_s")
    typed = contact_log.select(
        "contact_id", "customer_id", parse_day("contact_date").alias("contact_date"),
        q, s, e, "channel", "agent_name",
    )
    return with_durations(typed)


def with_durations(typed: DataFrame) -> DataFrame:
    """Add the signed wait and handle seconds that follow from the three clock times."""
    return typed.withColumns({
        "wait_s": F.col("started_at_s") - F.col("queued_at_s"),
        "handle_s": F.col("ended_at_s") - F.col("started_at_s"),
    })


def stage_shift_log(shift_log: DataFrame) -> DataFrame:
    """Parse the working day and turn the seven time texts into seconds; ``-`` is missing."""
    return shift_log.select(
        "agent_name",
        parse_day("log_date").alias("shift_date"),
        *[clock_seconds(c, hyphen_is_missing=True).alias(f"{c}_s") for c in SHIFT_TIME_COLUMNS],
    )


def stage_surveys(survey_responses: DataFrame) -> DataFrame:
    """Score text as a one-decimal number, rounded half away from zero; no range check."""
    return survey_responses.select(
        "contact_id", F.col("csat").cast("decimal(3,1)").alias("csat")
    )


def stage_reasons(contact_reasons: DataFrame) -> DataFrame:
    """Reasons carried over unchanged."""
    return contact_reasons.select("contact_id", "service", "reason")


def stage_roster(team_roster: DataFrame) -> DataFrame:
    """Roster with the scheduled start in seconds since midnight."""
    return team_roster.select(
        "agent_name", "agent_channel", clock_seconds("scheduled_in").alias("scheduled_in_s")
    )
