"""Demand jobs: why subscribers come back, and how many contacts the next weeks will bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.channels import tidy_channel
from deskpulse.operators.keyed import by_key
from deskpulse.operators.measures import join_on_groups
from deskpulse.operators.staging import stage_contacts, stage_surveys
from deskpulse.operators.versions import newest_contacts
from deskpulse.session import computed_once
from deskpulse.sources.tables import read_raw_table

CASE_GAP_DAYS = 7
HORIZON = 28  # days forecast, and days held back to test the forecast
BASE = 91  # days before them that give each weekday's level
YEAR = 364  # whole weeks, so that weekdays meet


def customer_cases(spark: SparkSession, folder: str, gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """Each subscriber's contacts as cases: runs in which every contact is at most ``gap_days`` after the last.

    Contacts are put in order within a day first. Runs are then found among a subscriber's days, so that a
    house account with a tenth of all contacts has no more rows to sort in one task than the log has days.
    """
    contacts = stage_contacts(newest_contacts(read_raw_table(spark, folder, "contact_log")))
    surveys = by_key(stage_surveys(read_raw_table(spark, folder, "survey_responses")), "contact_id")
    scores = surveys.groupBy("contact_id").agg(
        F.sum(F.col("csat").cast("decimal(20,1)")).alias("csat_sum"), F.count("csat").alias("rated"))
    rows = contacts.where("customer_id IS NOT NULL AND contact_date IS NOT NULL").join(scores.hint("merge"), "contact_id", "left").select(
        "customer_id", F.col("contact_date").alias("day"), "queued_at_s", "contact_id", F.struct(tidy_channel("channel").alias("name")).alias("channel"), "csat_sum", "rated")

    rows = by_key(rows, "customer_id", "day")

    # Channels are compared inside a struct, which tells an unnamed channel from a missing neighbour.
    moved = lambda before, now: F.coalesce((before != now).cast("int"), F.lit(0))
    in_day = Window.partitionBy("customer_id", "day").orderBy("queued_at_s", "contact_id")
    place = F.struct("queued_at_s", "contact_id")
    days = rows.withColumn("moved", moved(F.lag("channel").over(in_day), F.col("channel"))).groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("contacts"), F.min_by("channel", place).alias("first"), F.max_by("channel", place).alias("last"),
        F.sum("moved").alias("moved"), F.sum("csat_sum").alias("csat_sum"), F.sum("rated").alias("rated"))

    days = by_key(days, "customer_id")
    by_day = Window.partitionBy("customer_id").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(by_day))
    days = days.withColumn("opens", F.coalesce(gap > gap_days, F.lit(True))).withColumn("before", F.lag("last").over(by_day))
    days = days.withColumn("case", F.count_if("opens").over(by_day))
    switches = F.col("moved") + F.when(F.col("opens"), 0).otherwise(moved(F.col("before"), F.col("first")))
    return days.groupBy("customer_id", "case").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("contacts").alias("contacts"),
        F.min_by("first", "day").getField("name").alias("first_channel"), F.max_by("last", "day").getField("name").alias("last_channel"),
        F.sum(switches).alias("switches"),
        F.try_divide(F.sum("csat_sum").cast("double"), F.sum("rated")).alias("csat")).drop("case")


def contact_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts per channel and day for the next HORIZON days, and the same forecast for the last ones.

    A day's forecast is the mean of its weekday over the last BASE days, times the season: how the
    whole desk's volume changed between the same two stretches a year ago. Without that year there is no
    season. The known days are forecast only from days before them.
    """
    log = read_raw_table(spark, folder, "contact_log").where("contact_date IS NOT NULL")
    contacts = stage_contacts(log).select(tidy_channel("channel").alias("channel"), F.col("contact_date").alias("day"), "contact_id")
    daily = computed_once(contacts.distinct().groupBy("channel", "day").agg(F.count("contact_id").alias("contacts")))
    daily = join_on_groups(daily, daily.agg(F.min("day").alias("start"), F.max("day").alias("end")), [])

    # Both forecasts, told apart by how many days before the end they are made.
    made = daily.withColumn("known", F.explode(F.array(F.lit(HORIZON), F.lit(0)))).withColumn("age", F.datediff("end", "day") - F.col("known"))
    history = F.datediff("end", "start") - F.col("known") + 1
    in_base = F.col("age").between(0, BASE - 1)
    within = lambda first, days: F.sum(F.when(F.col("age").between(first, first + days - 1), F.col("contacts"))) / days
    change = F.try_divide(within(YEAR - HORIZON, HORIZON), within(YEAR, BASE))
    seasons = made.groupBy("known").agg(F.when(F.max(history) >= YEAR + BASE, change).alias("season"))

    # Every day of the base informs the days with its weekday; each channel has a row for every day.
    ahead = F.sequence(F.lit(1), F.lit(HORIZON))
    weeks = F.least(F.lit(BASE / 7), F.ceil(history / 7))
    informed = made.where(in_base).withColumn("ahead", F.explode(F.filter(ahead, lambda d: (d + F.col("age")) % 7 == 0)))
    levels = informed.select("channel", "end", "known", "ahead", (F.col("contacts") / weeks).alias("level"), F.lit(0).alias("contacts"))
    every = daily.select("channel", "end").distinct().withColumn("known", F.explode(F.array(F.lit(HORIZON), F.lit(0))))
    every = every.withColumn("ahead", F.explode(ahead)).select("*", F.lit(0.0).alias("level"), F.lit(0).alias("contacts"))
    seen = made.where((F.col("known") == HORIZON) & (F.col("age") < 0)).select(
        "channel", "end", "known", (-F.col("age")).alias("ahead"), F.lit(0.0).alias("level"), "contacts")
    totals = levels.unionByName(every).unionByName(seen).groupBy("channel", "end", "known", "ahead").agg(
        F.sum("level").alias("level"), F.sum("contacts").alias("contacts"))
    return totals.join(seasons, "known").select(
        "channel", F.date_add("end", F.col("ahead") - F.col("known")).alias("day"),
        F.when(F.col("known") > 0, F.col("contacts")).alias("contacts"),
        (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast"))
