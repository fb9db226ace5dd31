"""The dashboard's named measures, each evaluated for its usual grouping.

Shift measures are given per agent (agents of the agent dimension with at least
one shift); contact measures per arrival channel, the contact's own channel
text. Cards that only make sense with one agent selected return a row per
agent evaluated with that agent selected, plus the blank card (agent NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import measures as m
from deskpulse.plans.warehouse import load_star

AGENT = ["agent_name"]
CHANNEL = ["channel"]


def _agent_shift(spark: SparkSession, folder: str, column: str, dtype: str = "double") -> DataFrame:
    star = load_star(spark, folder)
    frame = m.shift_frame(star, AGENT).where(F.col("agent_name").isNotNull())
    return m.shift_measures(frame, AGENT).select("agent_name", F.col(column).cast(dtype).alias("value"))


def _channel_contacts(spark: SparkSession, folder: str, column: str) -> DataFrame:
    star = load_star(spark, folder)
    return m.contact_measures(m.contact_frame(star, CHANNEL), CHANNEL).select(
        "channel", F.col(column).alias("value")
    )


def _blank_card(spark: SparkSession) -> DataFrame:
    """The card with no agent selected: one row, agent NULL, value NULL."""
    return spark.range(1).select(F.lit(None).cast("string").alias("agent_name"), F.lit(None).cast("double").alias("value"))


def _labels(spark: SparkSession, folder: str, by: list[str]) -> DataFrame:
    """Contact count of each group and its share of all contacts, e.g. ``3 (50.0%)``."""
    star = load_star(spark, folder)
    count = F.count(F.lit(1))
    counts = m.contact_frame(star, by).groupBy(*by).agg(count.alias("incoming_contacts"))
    labels = m.share_labels(counts, m.contact_frame(star).agg(count.alias("total")))
    return labels.select(*by, F.col("share_label").alias("label"))


# ---------------------------------------------------------------- shift side


def tech_failure_share(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "tech_failure_share")


def personal_time_share(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "personal_time_share")


def meeting_share(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "meeting_share")


def adherence_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "adherence_rate")


def non_adherent_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "non_adherent_shifts", "bigint")


def tech_failure_hours(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "tech_failure_hours")


def personal_hours(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "personal_hours")


def meeting_hours(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "meeting_hours")


def shift_hours(spark: SparkSession, folder: str) -> DataFrame:
    return _agent_shift(spark, folder, "shift_hours")


def agent_adherence_card(spark: SparkSession, folder: str) -> DataFrame:
    """Each agent's rate with that agent selected, and the blank card without a selection."""
    star = load_star(spark, folder)
    frame = m.shift_frame(star, AGENT).where(F.col("agent_name").isNotNull())
    selected = m.shift_measures(frame, AGENT).select("agent_name", F.col("adherence_rate").alias("value"))
    return selected.unionByName(_blank_card(spark))


def team_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-team adherence beside every agent, unaffected by the agent grouping."""
    star = load_star(spark, folder)
    out = m.team_adherence(star, AGENT).where(F.col("agent_name").isNotNull())
    return out.select("agent_name", F.col("team_adherence").alias("value"))


def _channel_adherence(spark: SparkSession, folder: str, channel: str) -> DataFrame:
    star = load_star(spark, folder)
    return m.channel_adherence(m.shift_frame(star), channel).select(F.col("adherence_rate").alias("value"))


def chat_adherence(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_adherence(spark, folder, "chat")


def email_adherence(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_adherence(spark, folder, "email")


def whatsapp_adherence(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_adherence(spark, folder, "whatsapp")


# -------------------------------------------------------------- contact side


def finished_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_contacts(spark, folder, "finished_contacts")


def incoming_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_contacts(spark, folder, "incoming_contacts")


def team_csat(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_contacts(spark, folder, "team_csat")


def avg_handle_time(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_contacts(spark, folder, "avg_handle_time")


def avg_wait_time(spark: SparkSession, folder: str) -> DataFrame:
    return _channel_contacts(spark, folder, "avg_wait_time")


def team_daily_contacts(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return m.daily_contacts(m.contact_frame(star, CHANNEL, rated=False), CHANNEL).select(
        "channel", F.col("daily_contacts").alias("value")
    )


def agent_daily_contacts(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return m.daily_contacts(m.contact_frame(star, AGENT, rated=False), AGENT).select(
        "agent_name", F.col("daily_contacts").alias("value")
    )


def agent_csat_card(spark: SparkSession, folder: str) -> DataFrame:
    """Each agent's mean score with that agent selected, and the blank card."""
    star = load_star(spark, folder)
    frame = m.contact_frame(star, AGENT).where(F.col("agent_name").isNotNull())
    selected = m.contact_measures(frame, AGENT).select("agent_name", F.col("team_csat").alias("value"))
    return selected.unionByName(_blank_card(spark))


def agent_share_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent: contact count and its share of all contacts."""
    return _labels(spark, folder, AGENT)


def reason_share_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and reason: contact count and its share of all contacts."""
    return _labels(spark, folder, ["service", "reason"])
