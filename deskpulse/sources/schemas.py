"""Declared schemas of the raw support exports.

Apart from integer ids every raw column is text; typing happens in staging so
that a bad value is reported by the audits instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


CONTACT_LOG = StructType(
    [StructField("contact_id", LongType(), True), StructField("customer_id", LongType(), True)]
    + _text("contact_date", "queued_at", "started_at", "ended_at", "channel", "agent_name")
)

CONTACT_REASONS = StructType([StructField("contact_id", LongType(), True)] + _text("service", "reason"))

SURVEY_RESPONSES = StructType([StructField("contact_id", LongType(), True)] + _text("csat"))

SHIFT_TIME_COLUMNS = ["clock_in", "clock_out", "break_10", "break_20", "personal", "meeting", "tech_failure"]

SHIFT_LOG = StructType(_text("agent_name", "log_date", *SHIFT_TIME_COLUMNS))

TEAM_ROSTER = StructType(_text("agent_name", "agent_channel", "scheduled_in"))

RAW_SCHEMAS: dict[str, StructType] = {
    "contact_log": CONTACT_LOG,
    "contact_reasons": CONTACT_REASONS,
    "survey_responses": SURVEY_RESPONSES,
    "shift_log": SHIFT_LOG,
    "team_roster": TEAM_ROSTER,
}

# Declared text limits in characters (code points), checked by the column audit.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "contact_log": {
        "contact_date": 50, "queued_at": 50, "started_at": 50, "ended_at": 50,
        "channel": 50, "agent_name": 100,
    },
    "contact_reasons": {"service": 150, "reason": 150},
    "survey_responses": {"csat": 10},
    "shift_log": {
        "agent_name": 100, "log_date": 50, "clock_in": 50, "clock_out": 50, "break_10": 50,
        "break_20": 50, "personal": 50, "meeting": 50, "tech_failure": 50,
    },
}
