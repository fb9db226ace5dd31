"""Staffing jobs: how clocked time is used, when hours are short of people, who is absent or late."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.channels import tidy_channel
from deskpulse.functions.clock import month_start, week_start, weekday_sunday0
from deskpulse.functions.rules import DEFAULT_POLICY
from deskpulse.operators.intervals import HOUR, by_hour, open_spans
from deskpulse.operators.measures import join_on_groups
from deskpulse.operators.staging import stage_contacts, stage_roster, stage_shift_log
from deskpulse.operators.versions import newest_contacts
from deskpulse.plans.warehouse import load_star
from deskpulse.session import computed_once
from deskpulse.sources.tables import read_raw_table

AGENT_DAY = ["agent_name", "work_date"]


def _clocked(spark: SparkSession, folder: str) -> DataFrame:
    """Each agent's logged spans: agent_name, work_date, start_s and end_s."""
    shifts = stage_shift_log(read_raw_table(spark, folder, "shift_log"))
    return shifts.where("agent_name IS NOT NULL AND shift_date IS NOT NULL").select(
        "agent_name", F.col("shift_date").alias("work_date"), F.col("clock_in_s").alias("start_s"), F.col("clock_out_s").alias("end_s"))


def agent_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent and day: clocked seconds, and those with at least one contact open.

    Spans and contacts that overlap count once; days without a complete span have no row.
    """
    contacts = stage_contacts(read_raw_table(spark, folder, "contact_log"))
    contacts = contacts.where("agent_name IS NOT NULL AND contact_date IS NOT NULL").select(
        "agent_name", F.col("contact_date").alias("work_date"), F.col("started_at_s").alias("start_s"), F.col("ended_at_s").alias("end_s"))
    pieces = open_spans({"clocked": _clocked(spark, folder), "busy": contacts}, AGENT_DAY, "start_s", "end_s")
    length = F.col("end_s") - F.col("start_s")
    used = pieces.where("clocked > 0").groupBy(*AGENT_DAY).agg(
        F.sum(length).alias("clocked_s"), F.coalesce(F.sum(F.when(F.col("busy") > 0, length)), F.lit(0)).alias("handling_s"))
    return used.withColumn("utilisation", F.col("handling_s") / F.col("clocked_s"))


def staffing_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, hour and channel: arriving contacts, seconds of handling and seconds of clocked agents.

    Contacts, handling and staff are laid on one grid of hours and added up in one aggregation. An
    agent works for the channel that the roster names; a contact counts once, in its newest version.
    """
    newest = stage_contacts(newest_contacts(read_raw_table(spark, folder, "contact_log"))).where("contact_date IS NOT NULL")
    contacts = newest.select(F.col("contact_date").alias("work_date"), tidy_channel("channel").alias("channel"),
                             "queued_at_s", "started_at_s", "ended_at_s")
    roster = stage_roster(read_raw_table(spark, folder, "team_roster")).select("agent_name", tidy_channel("agent_channel").alias("channel"))
    present = open_spans({"clocked": _clocked(spark, folder)}, AGENT_DAY, "start_s", "end_s")

    def on_grid(rows: DataFrame, measure: str, amount: Column) -> DataFrame:
        amounts = [(amount if name == measure else F.lit(0)).cast("long").alias(name) for name in ("arrivals", "handling_s", "staffed_s")]
        return rows.select("work_date", "hour", "channel", *amounts)

    arrived = contacts.where("queued_at_s IS NOT NULL").withColumn("hour", F.floor(F.col("queued_at_s") / HOUR).cast("int"))
    grid = (on_grid(arrived, "arrivals", F.lit(1))
            .unionByName(on_grid(by_hour(contacts, "started_at_s", "ended_at_s"), "handling_s", F.col("seconds")))
            .unionByName(on_grid(by_hour(present, "start_s", "end_s").join(roster, "agent_name", "left"), "staffed_s", F.col("seconds"))))
    hours = grid.groupBy("work_date", "hour", "channel").agg(*[F.sum(c).alias(c) for c in ("arrivals", "handling_s", "staffed_s")])
    return hours.withColumn("load", F.try_divide(F.col("handling_s").cast("double"), F.col("staffed_s").cast("double")))


def _working_day(day: str) -> Column:
    """Number of a day in a count of Mondays to Saturdays, so that neighbours differ by 1."""
    days = F.datediff(F.col(day), F.lit("1970-01-05").cast("date"))  # a Monday
    return F.floor(days / 7) * 6 + F.pmod(days, F.lit(7))


def agent_absence(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent: working days between the first and last logged one, and those without any record.

    Absent days are the gaps between numbers of logged working days, so no calendar is generated.
    """
    shifts = stage_shift_log(read_raw_table(spark, folder, "shift_log"))
    days = shifts.where("agent_name IS NOT NULL AND shift_date IS NOT NULL AND dayofweek(shift_date) > 1")
    days = days.select("agent_name", "shift_date").distinct().withColumn("number", _working_day("shift_date"))
    missed = F.col("number") - F.lag("number").over(Window.partitionBy("agent_name").orderBy("number")) - 1
    runs = days.withColumn("missed", F.coalesce(missed, F.lit(0))).groupBy("agent_name").agg(
        F.min("shift_date").alias("first_day"), F.max("shift_date").alias("last_day"),
        (F.max("number") - F.min("number") + 1).alias("expected_days"),
        F.sum("missed").alias("absent_days"), F.max("missed").alias("longest_absence"))
    return runs.select("agent_name", "first_day", "last_day", "expected_days", "absent_days",
                       (F.col("absent_days") / F.col("expected_days")).alias("absence_rate"), "longest_absence")


def late_start_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent and week (from Monday): how late shifts began against the scheduled start, in minutes.

    Early starts count as 0. The median is exact; it is kept as counts of distinct values, which
    tasks combine before anything is shuffled.
    """
    shifts = stage_shift_log(read_raw_table(spark, folder, "shift_log")).where("shift_date IS NOT NULL AND clock_in_s IS NOT NULL")
    roster = stage_roster(read_raw_table(spark, folder, "team_roster")).where("scheduled_in_s IS NOT NULL")
    late = F.greatest(F.lit(0), F.col("clock_in_s") - F.col("scheduled_in_s"))
    starts = shifts.join(roster, "agent_name").select("agent_name", week_start("shift_date").alias("week"), late.alias("late_s"))
    grace = DEFAULT_POLICY.late_tolerance_s
    return starts.groupBy("agent_name", "week").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.count_if(F.col("late_s") == 0).alias("on_time"),
        F.count_if((F.col("late_s") > 0) & (F.col("late_s") <= grace)).alias("in_grace"),
        F.count_if(F.col("late_s") > grace).alias("late"),
        (F.avg("late_s") / 60).alias("mean_min"), (F.median("late_s") / 60).alias("median_min"), (F.max("late_s") / 60).alias("max_min"))


def service_level_by_month(spark: SparkSession, folder: str, target_s: int = 300) -> DataFrame:
    """Per channel and month: contacts, those with a known wait, and those picked up within ``target_s``.

    A pick-up before the contact was queued means a wrong clock or a passed midnight: no known wait.
    """
    contacts = stage_contacts(newest_contacts(read_raw_table(spark, folder, "contact_log"))).where("contact_date IS NOT NULL")
    levels = contacts.groupBy(tidy_channel("channel").alias("channel"), month_start("contact_date").alias("month")).agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("wait_s") >= 0).alias("measured"),
        F.count_if(F.col("wait_s").between(0, target_s)).alias("within_target"))
    return levels.withColumn("service_level", F.try_divide("within_target", "measured"))


def survey_response_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent and channel: contacts, those that were asked for a score, and those that gave one."""
    log = read_raw_table(spark, folder, "contact_log")
    handled = log.select("agent_name", tidy_channel("channel").alias("channel"), "contact_id").distinct()
    asked = read_raw_table(spark, folder, "survey_responses").groupBy("contact_id").agg((F.count("csat") > 0).alias("gave"))
    counts = handled.join(asked, "contact_id", "left").groupBy("agent_name", "channel").agg(
        F.count(F.lit(1)).alias("contacts"), F.count("gave").alias("surveyed"), F.count_if("gave").alias("answered"))
    return counts.withColumns({
        "response_rate": F.col("answered") / F.col("contacts"),
        "non_response_share": F.try_divide(F.col("surveyed") - F.col("answered"), F.col("surveyed"))})


def agents_for(load: float, handle_s: float, target_s: float, share: float) -> int:
    """Fewest agents of whom a ``share`` of contacts waits at most ``target_s`` (Erlang C).

    ``load`` is the mean number of contacts in work. The share of busy lines without a queue grows with each
    agent from that of one agent less, which keeps large loads within range.
    """
    agents, blocked = 0, 1.0
    while True:
        agents += 1
        blocked = load * blocked / (agents + load * blocked)
        if agents > load:
            waiting = blocked / (1 - load / agents * (1 - blocked))
            if 1 - waiting * math.exp(-(agents - load) * target_s / handle_s) >= share:
                return agents


def staffing_requirement(spark: SparkSession, folder: str, target_s: int = 300, share: float = 0.8) -> DataFrame:
    """Agents needed per weekday, hour and channel so that ``share`` of contacts is picked up within ``target_s``.

    Arrivals are a mean over all dates of the weekday in the log's span, those without contacts included.
    """
    contacts = stage_contacts(newest_contacts(read_raw_table(spark, folder, "contact_log"))).where("contact_date IS NOT NULL AND queued_at_s IS NOT NULL")
    slot = [weekday_sunday0("contact_date").alias("weekday"), F.floor(F.col("queued_at_s") / HOUR).cast("int").alias("hour"), tidy_channel("channel").alias("channel")]
    slots = computed_once(contacts.groupBy(*slot).agg(
        F.count(F.lit(1)).alias("contacts"), F.avg(F.when(F.col("handle_s") > 0, F.col("handle_s"))).alias("handle_s"),
        F.min("contact_date").alias("first"), F.max("contact_date").alias("last")))
    span = slots.agg(F.min("first").alias("from"), F.max("last").alias("to"))
    weeks = lambda day: F.floor((F.datediff(day, F.lit("1970-01-04").cast("date")) - F.col("weekday")) / 7)  # since a Sunday
    dates = weeks(F.col("to")) - weeks(F.date_sub("from", 1))
    load = F.col("arrivals") * F.col("handle_s") / HOUR

    def needed(load: pd.Series, handle_s: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) else agents_for(x, h, target_s, share) for x, h in zip(load, handle_s)], dtype="Int64")

    loaded = join_on_groups(slots.drop("first", "last"), span, []).withColumn("arrivals", F.col("contacts") / dates).withColumn("load", load)
    return loaded.select("weekday", "hour", "channel", "arrivals", "handle_s", "load", F.pandas_udf(needed, "long")("load", "handle_s").alias("agents_needed"))


def fair_agent_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each agent's handle time and satisfaction beside the team's on the same mix of channels and reasons.

    Sums and counts per agent and kind of contact are all that is compared, so neither a busy agent nor a
    common kind gathers its contacts in one task.
    """
    kind = ["channel", "service", "reason"]
    rows = load_star(spark, folder).named_contacts(["agent_name", "service", "reason"]).withColumn("channel", tidy_channel("channel"))
    sums = rows.groupBy("agent_name", *kind).agg(
        F.sum("handle_s").cast("double").alias("handle_sum"), F.count("handle_s").alias("timed"),
        F.sum(F.col("csat").cast("decimal(20,1)")).cast("double").alias("csat_sum"), F.count("csat").alias("rated"))
    team = Window.partitionBy(*kind)

    def expected(total: str, n: str) -> Column:
        return F.col(n) * F.try_divide(F.sum(total).over(team), F.sum(n).over(team))

    sums = sums.withColumns({"handle_expected": expected("handle_sum", "timed"), "csat_expected": expected("csat_sum", "rated")})
    mean = lambda total, n: F.try_divide(F.sum(total), F.sum(n))
    return sums.groupBy("agent_name").agg(
        F.sum("timed").alias("timed"), mean("handle_sum", "timed").alias("avg_handle_s"), mean("handle_expected", "timed").alias("expected_handle_s"),
        F.sum("rated").alias("rated"), mean("csat_sum", "rated").alias("avg_csat"), mean("csat_expected", "rated").alias("expected_csat"))
