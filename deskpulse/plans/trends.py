"""Trend and activity jobs beyond the dashboard tabs: monthly scorecards,
staffing profiles, repeat contacts, concurrency, transfers and name hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.clock import month_start, parse_day, week_start, weekday_sunday0
from deskpulse.functions.rules import non_adherent
from deskpulse.operators import activity
from deskpulse.operators.graph import connected_components
from deskpulse.operators.keyed import by_key
from deskpulse.operators.measures import join_on_groups
from deskpulse.operators.staging import stage_contacts, stage_shift_log
from deskpulse.plans.warehouse import load_star
from deskpulse.session import computed_once
from deskpulse.sources.tables import read_raw_table


def _mean(col: str) -> F.Column:
    """Exact mean of a numeric column as a double (sum over count of non-null values)."""
    return F.try_divide(F.sum(F.col(col).cast("decimal(38,1)")).cast("double"), F.count(col).cast("double"))


def _staged_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return stage_contacts(read_raw_table(spark, folder, "contact_log"))


# ------------------------------------------------------------------ monthly


def agent_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent and month: contacts, mean handle seconds, satisfaction, shifts and adherence."""
    star = load_star(spark, folder)
    contacts = (
        star.named_contacts(["agent_name"]).where(F.col("contact_date").isNotNull() & F.col("agent_name").isNotNull())
        .groupBy("agent_name", month_start("contact_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("contacts"), _mean("handle_s").alias("avg_handle_s"), _mean("csat").alias("csat"))
    )
    shifts = (
        star.named_shifts().where(F.col("shift_date").isNotNull())
        .withColumn("_bad", non_adherent())
        .groupBy("agent_name", month_start("shift_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("shifts"), F.count_if(F.col("_bad")).alias("_bad"))
    )
    both = contacts.join(shifts, ["agent_name", "month"], "full_outer")
    return both.select(
        "agent_name", "month",
        F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"),
        "avg_handle_s", "csat",
        F.coalesce("shifts", F.lit(0)).cast("long").alias("shifts"),
        F.try_divide((F.col("shifts") - F.col("_bad")).cast("double"), F.col("shifts").cast("double"))
        .alias("adherence_rate"),
    )


def channel_month_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival channel and month: volume, handle and wait times, satisfaction, response rate."""
    fact = load_star(spark, folder).named_contacts().where(F.col("contact_date").isNotNull())
    return fact.groupBy("channel", month_start("contact_date").alias("month")).agg(
        F.count(F.lit(1)).alias("incoming"),
        F.count_distinct("contact_id").alias("finished"),
        _mean("handle_s").alias("avg_handle_s"),
        _mean("wait_s").alias("avg_wait_s"),
        _mean("csat").alias("csat"),
        (F.count("csat") / F.count(F.lit(1))).alias("response_rate"),
    )


def monthly_kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume and handle time per channel, with month totals and a grand total."""
    c = _staged_contacts(spark, folder).where(F.col("contact_date").isNotNull())
    rolled = c.rollup(month_start("contact_date").alias("month"), "channel").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("contacts"), _mean("handle_s").alias("avg_handle_s")
    )
    level = F.when(F.col("_g") == 0, "channel").when(F.col("_g") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "month", "channel", "contacts", "avg_handle_s")


def weekly_adherence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Week-by-week share of adherent shifts per assigned agent channel."""
    star = load_star(spark, folder)
    rows = star.named_shifts().where(F.col("shift_date").isNotNull()).withColumn("_bad", non_adherent())
    agg = rows.groupBy(week_start("shift_date").alias("week"), "agent_channel").agg(
        F.count(F.lit(1)).alias("shifts"), F.count_if(F.col("_bad")).alias("failed")
    )
    return agg.withColumn("rate", (F.col("shifts") - F.col("failed")) / F.col("shifts"))


def agent_channel_rank(spark: SparkSession, folder: str) -> DataFrame:
    """League table: agents ranked by contacts within each month and channel."""
    c = _staged_contacts(spark, folder).where(F.col("agent_name").isNotNull() & F.col("contact_date").isNotNull())
    counts = c.groupBy(month_start("contact_date").alias("month"), "channel", "agent_name").agg(
        F.count(F.lit(1)).alias("contacts")
    )
    counts, group = computed_once(counts), ["month", "channel"]
    # Agents with equal counts share a rank, so only the distinct counts of a group are ranked.
    ranks = counts.select(*group, "contacts").distinct().withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*group).orderBy(F.desc("contacts"))).cast("int"))
    totals = counts.groupBy(*group).agg(F.sum("contacts").alias("_total"))
    ranked = join_on_groups(join_on_groups(counts, ranks, [*group, "contacts"]), totals, group)
    return ranked.select(*group, "agent_name", "contacts", "rank", (F.col("contacts") / F.col("_total")).alias("share"))


def hourly_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Queue arrivals and mean wait per weekday (Sunday 0) and hour, per channel."""
    c = _staged_contacts(spark, folder).where(F.col("contact_date").isNotNull() & F.col("queued_at_s").isNotNull())
    return c.groupBy(
        weekday_sunday0("contact_date").alias("weekday"),
        F.floor(F.col("queued_at_s") / 3600).cast("int").alias("hour"),
        "channel",
    ).agg(F.count(F.lit(1)).alias("arrivals"), _mean("wait_s").alias("avg_wait_s"))


# --------------------------------------------------------------- customers


def customer_contact_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Contact history per subscriber over the whole log, the house account included."""
    log = read_raw_table(spark, folder, "contact_log")
    rows = log.where(F.col("customer_id").isNotNull()).select("customer_id", parse_day("contact_date").alias("contact_date"))
    return activity.customer_history(rows)


def repeat_contact_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each channel's contacts that follow another from the same subscriber within 7 days."""
    log = read_raw_table(spark, folder, "contact_log")
    rows = log.where(F.col("customer_id").isNotNull() & F.col("contact_date").isNotNull()).select(
        "contact_id", "customer_id", parse_day("contact_date").alias("contact_date"), "channel"
    )
    # One row per contact id; a re-sent contact keeps the smallest channel text.
    contacts = by_key(rows, "contact_id").groupBy("contact_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("contact_date").alias("contact_date"),
        F.min("channel").alias("channel"),
    )
    return activity.repeat_contacts(contacts, 7)


def handle_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of handle and wait seconds per channel.

    ``percentile_approx`` merges fixed-size summaries, so a channel holding most of
    the rows costs no more memory than a small one; accuracy 10,000 bounds the rank
    error by n / 10,000.
    """
    c = _staged_contacts(spark, folder)
    ps = [0.5, 0.9, 0.99]
    agg = c.groupBy("channel").agg(
        F.count("handle_s").alias("n"),
        F.percentile_approx("handle_s", ps, 10000).alias("_h"),
        F.percentile_approx("wait_s", ps, 10000).alias("_w"),
    )
    names = ["p50", "p90", "p99"]
    return agg.select(
        "channel", "n",
        *[F.get("_h", i).cast("long").alias(f"handle_{n}") for i, n in enumerate(names)],
        *[F.get("_w", i).cast("long").alias(f"wait_{n}") for i, n in enumerate(names)],
    )


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct subscribers per month and channel (HyperLogLog++, 1% error)."""
    log = read_raw_table(spark, folder, "contact_log").where(F.col("contact_date").isNotNull())
    return log.groupBy(month_start(parse_day("contact_date")).alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", 0.01).cast("long").alias("customers"),
    )


# ------------------------------------------------------------------- agents


def agent_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Most contacts an agent held open at one instant, per agent and day."""
    c = _staged_contacts(spark, folder).where(
        F.col("agent_name").isNotNull() & F.col("contact_date").isNotNull()
        & F.col("started_at_s").isNotNull() & F.col("ended_at_s").isNotNull()
        & (F.col("ended_at_s") >= F.col("started_at_s"))
    )
    once = c.groupBy(
        "contact_id", "agent_name", F.col("contact_date").alias("work_date"), "started_at_s"
    ).agg(F.max("ended_at_s").alias("ended_at_s"))
    return activity.peak_concurrency(once, ["agent_name", "work_date"], "started_at_s", "ended_at_s")


def contacts_outside_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent and day with contacts and time-clock rows: started contacts, and those outside every span.

    Days without a started contact have nothing to judge and give no row.
    """
    c = _staged_contacts(spark, folder).where(
        F.col("agent_name").isNotNull() & F.col("contact_date").isNotNull() & F.col("started_at_s").isNotNull()
    ).select("agent_name", F.col("contact_date").alias("work_date"), "started_at_s")
    s = stage_shift_log(read_raw_table(spark, folder, "shift_log")).where(
        F.col("agent_name").isNotNull() & F.col("shift_date").isNotNull()
    ).select("agent_name", F.col("shift_date").alias("work_date"), "clock_in_s", "clock_out_s")
    return activity.outside_spans(c, s, ["agent_name", "work_date"], "started_at_s", "clock_in_s", "clock_out_s")


TRANSFER_PREFIX = "Transferred: "
TRANSFER_SEPARATOR = " > "


def transfer_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of agents linked by transfer chains, found by propagating labels to a fixed point."""
    log = read_raw_table(spark, folder, "contact_log")
    chains = (
        log.where(F.col("agent_name").startswith(TRANSFER_PREFIX)).select("agent_name").distinct()
        .select(F.transform(
            F.split(F.substring(F.col("agent_name"), len(TRANSFER_PREFIX) + 1, 1 << 30), TRANSFER_SEPARATOR, -1),
            lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""),
        ).alias("names"))
    )
    nodes = chains.select(F.explode("names").alias("node")).distinct()
    pairs = chains.select(F.explode(F.arrays_zip(
        F.slice("names", 1, F.greatest(F.size("names") - 1, F.lit(0))).alias("src"),
        F.slice("names", 2, F.greatest(F.size("names") - 1, F.lit(0))).alias("dst"),
    )).alias("p")).select("p.src", "p.dst").where(F.col("src") != F.col("dst"))
    return connected_components(pairs, nodes).select(
        F.col("node").alias("agent_name"), "component", F.col("size").cast("long")
    )


def agent_name_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How each agent is spelled across contacts, shifts and roster, by normalised name."""
    sources = {
        "contact": read_raw_table(spark, folder, "contact_log"),
        "shift": read_raw_table(spark, folder, "shift_log"),
        "roster": read_raw_table(spark, folder, "team_roster"),
    }
    return activity.name_variants(sources, "agent_name", skip_prefix="Transferred:").select(
        "norm_name", "variants", "contact_rows", "shift_rows", "roster_rows"
    )


# ----------------------------------------------------------- period comparison


def channel_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's months beside the month before, the same month last year and the year to date.

    Rows are first added up per channel and month. Sums and counts of these few rows, not
    their means, make up the year to date, and months are found by their place in the calendar,
    so a month without contacts leaves a gap instead of moving its neighbours together.
    """
    rows = load_star(spark, folder).named_contacts().where("contact_date IS NOT NULL")
    months = rows.groupBy("channel", month_start("contact_date").alias("month")).agg(
        F.count(F.lit(1)).alias("incoming"), F.sum("handle_s").alias("_handle_s"), F.count("handle_s").alias("_handled"),
        F.sum(F.col("csat").cast("decimal(20,1)")).alias("_csat"), F.count("csat").alias("_rated"))
    in_calendar = Window.partitionBy("channel").orderBy(F.year("month") * 12 + F.month("month"))
    year = Window.partitionBy("channel", F.year("month")).orderBy("month")

    def so_far(part: str) -> F.Column:
        return F.sum(part).over(year)

    return months.select(
        "channel", "month", "incoming",
        F.sum("incoming").over(in_calendar.rangeBetween(-1, -1)).alias("previous_month"),
        F.sum("incoming").over(in_calendar.rangeBetween(-12, -12)).alias("last_year"),
        so_far("incoming").alias("year_to_date"),
        F.try_divide(so_far("_handle_s").cast("double"), so_far("_handled").cast("double")).alias("handle_ytd_s"),
        F.try_divide(so_far("_csat").cast("double"), so_far("_rated").cast("double")).alias("csat_ytd"))
