"""A contact fact with one row per contact, for users who count rows and join on the contact id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.channels import tidy_channel
from deskpulse.operators.activity import normalise_name
from deskpulse.operators.keyed import by_key
from deskpulse.operators.staging import stage_contacts, stage_surveys
from deskpulse.operators.versions import newest_contacts
from deskpulse.plans.warehouse import default_target
from deskpulse.sources.tables import RawTables, read_raw
from deskpulse.sources.tablestore import TableStore


def one_score(surveys: DataFrame) -> DataFrame:
    """Each contact's lowest valid score, so that a second answer doesn't hide a complaint."""
    valid = F.col("csat").cast("decimal(5,2)").between(1, 5)  # as answered, before rounding
    return by_key(stage_surveys(surveys.where(valid)), "contact_id").groupBy("contact_id").agg(F.min("csat").alias("csat"))


def one_reason(reasons: DataFrame) -> DataFrame:
    """One reason row of each contact: the first by service and reason, complete pairs first."""
    gaps = F.col("service").isNull().cast("int") + F.col("reason").isNull().cast("int")
    first = F.min(F.struct(gaps.alias("gaps"), "service", "reason"))
    return by_key(reasons, "contact_id").groupBy("contact_id").agg(first.alias("_r")).select("contact_id", "_r.service", "_r.reason")


def clean_contacts(raw: RawTables) -> DataFrame:
    """The newest version of each contact with one valid score, one reason and tidy names.

    Contacts, scores and reasons are each reduced to one row an id before they are joined, so
    nothing can multiply, and all are shuffled on the id once. Names are normalised once
    per spelling.
    """
    contacts = stage_contacts(newest_contacts(raw.contact_log))
    spellings = raw.contact_log.select("agent_name").where("agent_name IS NOT NULL").distinct()
    agents = spellings.withColumn("agent", normalise_name(F.col("agent_name")))
    joined = (contacts.join(one_score(raw.survey_responses).hint("merge"), "contact_id", "left")
              .join(one_reason(raw.contact_reasons).hint("merge"), "contact_id", "left").join(agents, "agent_name", "left"))
    return joined.select("contact_id", "customer_id", "contact_date", tidy_channel("channel").alias("channel"), "agent",
                         "service", "reason", "csat", "wait_s", "handle_s")


def clean_contact_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean contact fact and publish it only if every contact id stands once."""
    store = TableStore(spark, target or default_target(spark, "clean"))
    build = store.new_build_id()
    store.write_table(build, "contacts", clean_contacts(read_raw(spark, folder)))
    store.publish("clean_contacts", build, ["contacts"], keys={"contacts": "contact_id"})
    return store.read("clean_contacts", "contacts")
