"""Report tables behind the dashboard tabs (overview, channel tabs, adherence).

A report reads its fact once, and once more for daily averages. Totals are sums
over the report's own groups, which are written first. Every report takes
``filters``, a column and its selected values each, for dates (``cal_date``,
``year``, ``month``), agents, services and reasons; measures that ignore a part of
the selection lift that part only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import measures as m
from deskpulse.operators.keyed import by_key
from deskpulse.operators.star import Star
from deskpulse.plans.warehouse import build_star, default_target, load_star, read_published_star, row_counts
from deskpulse.session import computed_once
from deskpulse.sources.tablestore import TableStore

CONTACT_KPIS = ["incoming_contacts", "finished_contacts", "avg_handle_time", "avg_wait_time", "team_csat"]


def overview_of(star: Star, by: list[str], share_within: list[str] = (), with_daily: bool = False,
                filters: m.Filters | None = None) -> DataFrame:
    out = m.contact_measures(m.contact_frame(star, by, filters), by)
    if by:
        kept = m.beyond(filters, by)
        if kept == dict(filters or {}):
            out = computed_once(out)
            totals = out.groupBy(*share_within).agg(F.sum("incoming_contacts").alias("total"))
        else:
            rows = m.contact_frame(star, share_within, kept)
            totals = rows.groupBy(*share_within).agg(F.count(F.lit(1)).alias("total"))
        out = m.share_labels(out, totals, share_within)
    if with_daily:
        out = m.join_on_groups(out, m.daily_contacts(m.contact_frame(star, by, filters, rated=False), by), by)
    return out


# ----------------------------------------------------------------- overview


def overview_report_of(star: Star, filters: m.Filters | None = None) -> DataFrame:
    return overview_of(star, [], filters=filters).select(*CONTACT_KPIS)


def overview_by_reason_of(star: Star, filters: m.Filters | None = None) -> DataFrame:
    return overview_of(star, ["reason"], filters=filters).select("reason", *CONTACT_KPIS, "share_label")


def overview_by_agent_of(star: Star, filters: m.Filters | None = None) -> DataFrame:
    return overview_of(star, ["agent_name"], with_daily=True, filters=filters).select(
        "agent_name", *CONTACT_KPIS, "daily_contacts", "share_label"
    )


def channel_report_by_reason_of(star: Star, filters: m.Filters | None = None) -> DataFrame:
    return overview_of(star, ["channel", "reason"], ["channel"], filters=filters).select(
        "channel", "reason", *CONTACT_KPIS, "share_label"
    )


def channel_report_by_agent_of(star: Star, filters: m.Filters | None = None) -> DataFrame:
    return overview_of(star, ["channel", "agent_name"], ["channel"], True, filters).select(
        "channel", "agent_name", *CONTACT_KPIS, "daily_contacts", "share_label"
    )


def overview_report(spark: SparkSession, folder: str, filters: m.Filters | None = None) -> DataFrame:
    """Headline: volume, handle time, wait time and satisfaction over all contacts."""
    return overview_report_of(load_star(spark, folder), filters)


def overview_by_reason(spark: SparkSession, folder: str, filters: m.Filters | None = None) -> DataFrame:
    """Headline measures and share label per reason text (across services)."""
    return overview_by_reason_of(load_star(spark, folder), filters)


def overview_by_agent(spark: SparkSession, folder: str, filters: m.Filters | None = None) -> DataFrame:
    """Headline measures, daily average and share label per agent."""
    return overview_by_agent_of(load_star(spark, folder), filters)


def channel_report_by_reason(spark: SparkSession, folder: str, filters: m.Filters | None = None) -> DataFrame:
    """Overview by reason within each arrival channel; shares within the channel."""
    return channel_report_by_reason_of(load_star(spark, folder), filters)


def channel_report_by_agent(spark: SparkSession, folder: str, filters: m.Filters | None = None) -> DataFrame:
    """Overview by agent within each arrival channel; shares within the channel."""
    return channel_report_by_agent_of(load_star(spark, folder), filters)


# ---------------------------------------------------------------- adherence

ADHERENCE_COLUMNS = [
    "adherence_rate", "team_adherence", "non_adherent_shifts", "shift_hours", "tech_failure_hours",
    "personal_hours", "meeting_hours", "tech_failure_share", "personal_time_share", "meeting_share",
]


def adherence_by_agent_of(star: Star, filters: m.Filters | None = None) -> DataFrame:
    own = m.shift_measures(m.shift_frame(star, ["agent_name"], filters), ["agent_name"])
    kept = m.beyond(filters, ["agent_name"])
    if kept == dict(filters or {}):
        team = own = computed_once(own)
    else:
        team = m.shift_measures(m.shift_frame(star, [], kept))
    good, shifts = F.sum(F.col("shifts") - F.col("non_adherent_shifts")), F.sum("shifts")
    team = team.agg(F.try_divide(good.cast("double"), shifts.cast("double")).alias("team_adherence"))
    return m.join_on_groups(own, team, []).select("agent_name", *ADHERENCE_COLUMNS)


def adherence_by_agent(spark: SparkSession, folder: str, filters: m.Filters | None = None) -> DataFrame:
    """Per agent: own and team rate, failed shifts, deviation hours and their shares."""
    return adherence_by_agent_of(load_star(spark, folder), filters)


def adherence_summary_of(star: Star, filters: m.Filters | None = None) -> DataFrame:
    """The team's rate ignores all selected agents, a channel's rate only their channel."""
    agents = {k: v for k, v in (filters or {}).items() if k in m.AGENT_COLUMNS}
    frame = m.shift_frame(star, [], m.beyond(filters, ["agent_name"]))
    own, of_name = m.selected(agents), m.selected({k: v for k, v in agents.items() if k != "agent_channel"})
    ch = F.lower(F.col("agent_channel"))
    aggs = [F.count(F.lit(1)).alias("shifts"), F.count_if(F.col("_bad")).alias("non_adherent_shifts")]
    for part, name in (("_shift_s", "_shift_s"), ("tech_failure_s", "_tech_s"), ("personal_s", "_personal_s"), ("meeting_s", "_meeting_s")):
        aggs.append(F.sum(F.when(own, F.col(part))).alias(name))
    for c in ("chat", "email", "whatsapp"):
        aggs += [F.count_if(of_name & (ch == c)).alias(f"_{c}_n"), F.count_if(of_name & (ch == c) & F.col("_bad")).alias(f"_{c}_bad")]

    def rate(n: str, bad: str):
        return F.try_divide((F.col(n) - F.col(bad)).cast("double"), F.col(n).cast("double"))

    return frame.agg(*aggs).select(
        rate("shifts", "non_adherent_shifts").alias("team_adherence"),
        rate("_chat_n", "_chat_bad").alias("chat_adherence"),
        rate("_email_n", "_email_bad").alias("email_adherence"),
        rate("_whatsapp_n", "_whatsapp_bad").alias("whatsapp_adherence"),
        m.share_of_shift("_tech_s").alias("tech_failure_share"),
        m.share_of_shift("_personal_s").alias("personal_time_share"),
        m.share_of_shift("_meeting_s").alias("meeting_share"),
    )


def adherence_summary(spark: SparkSession, folder: str, filters: m.Filters | None = None) -> DataFrame:
    """Team rate, the three channel rates and deviation shares over all shifts."""
    return adherence_summary_of(load_star(spark, folder), filters)


# ------------------------------------------------------------ cross filters


def calendar_filtered_report(spark: SparkSession, folder: str,
                             first_day: str = "2025-01-01", last_day: str = "2025-03-31") -> DataFrame:
    """Contact and shift measures under one date selection made on the calendar.

    Shifts reach the selection through the calendar, so shifts on days without any
    contact drop out, as they do on the dashboard.
    """
    star = load_star(spark, folder)
    in_range = lambda day: F.col(day).between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    contacts = m.contact_frame(star).where(in_range("contact_date"))
    c = m.contact_measures(contacts).select("incoming_contacts", "finished_contacts", "avg_handle_time", "team_csat")
    shifts = m.shift_frame(star, through_calendar=True).where(in_range("cal_date"))
    s = m.shift_measures(shifts).select("adherence_rate", "non_adherent_shifts", "shift_hours")
    return m.join_on_groups(c, s, [])


def cross_filtered_report(spark: SparkSession, folder: str, service: str = "Plumbing") -> DataFrame:
    """Agent chart under a service selection: selected volume, its share of the
    selection across agents, and the agent's other contacts."""
    star = load_star(spark, folder)
    frame = m.contact_frame(star, ["agent_name", "service"])
    picked = F.coalesce(F.col("service") == F.lit(service), F.lit(False))
    per_agent = frame.groupBy("agent_name").agg(
        F.count_if(picked).alias("selected_contacts"), F.count_if(~picked).alias("other_contacts")
    )
    per_agent = computed_once(per_agent)
    total = per_agent.agg(F.sum("selected_contacts").alias("_selected_total"))
    return m.join_on_groups(per_agent, total, []).select(
        "agent_name", "selected_contacts", "other_contacts",
        F.try_divide(F.col("selected_contacts").cast("double"), F.col("_selected_total").cast("double"))
        .alias("selected_share"),
    )


CONTACT_TABS = ("chat", "email", "whatsapp")  # a channel's tab has its name in lower case


def filtered_dashboard_of(star: Star, first_day: str, last_day: str, services: list[str] | None = None,
                          agents: list[str] | None = None) -> DataFrame:
    """The agent figures of every dashboard tab under one selection.

    A contact belongs to the overview and to its channel's tab, so each selected row is repeated
    for its tabs and all of them are computed in one aggregation. Shares and the team's
    adherence are taken over all agents, whichever are selected. A date counts if the calendar
    holds it; ``services`` select contacts only. Without ``services`` or ``agents``, all are selected.
    """
    by, first, last = ["tab", "agent_name"], F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    contacts = m.contact_frame(star, ["agent_name", "service"], {"service": services} if services else None)
    channel = F.lower("channel")
    tabs = F.array_compact(F.array(F.lit("overview"), F.when(channel.isin(*CONTACT_TABS), channel)))
    tabbed = contacts.where(F.col("contact_date").between(first, last)).withColumn("tab", F.explode(tabs))
    figures = computed_once(m.contact_measures(tabbed, by))
    figures = m.share_labels(figures, figures.groupBy("tab").agg(F.sum("incoming_contacts").alias("total")), ["tab"])

    shifts = m.shift_frame(star, ["agent_name"], through_calendar=True).where(F.col("cal_date").between(first, last))
    own = computed_once(m.shift_measures(shifts, ["agent_name"]))
    kept = F.sum(F.col("shifts") - F.col("non_adherent_shifts")).cast("double")
    team = own.agg(F.try_divide(kept, F.sum("shifts").cast("double")).alias("team_adherence"))
    adherence = m.join_on_groups(own, team, []).select(
        F.lit("adherence").alias("tab"), "agent_name", "adherence_rate", "non_adherent_shifts", "team_adherence")

    out = figures.withColumnRenamed("team_csat", "agent_csat").unionByName(adherence, allowMissingColumns=True)
    return out.where(F.col("agent_name").isin(*agents) if agents else F.col("agent_name").isNotNull()).select(
        *by, "incoming_contacts", "finished_contacts", "avg_handle_time", "avg_wait_time", "agent_csat", "share_label",
        "adherence_rate", "non_adherent_shifts", "team_adherence")


def filtered_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every tab's agent figures for plumbing in the second quarter of 2025."""
    return filtered_dashboard_of(load_star(spark, folder), "2025-04-01", "2025-06-30", ["Plumbing"])


# The unfiltered report tables a dashboard refresh writes, computed from a star.
DASHBOARD_REPORTS = {
    "overview_report": overview_report_of,
    "overview_by_reason": overview_by_reason_of,
    "overview_by_agent": overview_by_agent_of,
    "channel_report_by_reason": channel_report_by_reason_of,
    "channel_report_by_agent": channel_report_by_agent_of,
    "adherence_by_agent": adherence_by_agent_of,
    "adherence_summary": adherence_summary_of,
}


def write_dashboard(store: TableStore, star: Star) -> str:
    """Write all unfiltered reports of a stored star as one build; returns its id.

    Contacts with several rows are found once for all reports, unless the stored fact marks them already; the
    marked fact is kept on disk meanwhile.
    """
    if "_repeated" in star.fact_contact.columns:
        return store.write_set("reports", {name: report(star) for name, report in DASHBOARD_REPORTS.items()})
    marked = m.with_repeats(by_key(star.fact_contact, "contact_id")).persist(StorageLevel.DISK_ONLY)
    try:
        marked_star = star.with_tables(**star.tables() | {"fact_contact": marked})
        return store.write_set("reports", {name: report(marked_star) for name, report in DASHBOARD_REPORTS.items()})
    finally:
        marked.unpersist()


def dashboard_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the star, then write every unfiltered report table from the published star.

    Returns the number of rows written per report.
    """
    root = target or default_target(spark, "dashboard")
    build_star(spark, folder, f"{root}/warehouse")
    star = read_published_star(spark, f"{root}/warehouse", folder)
    store = TableStore(spark, f"{root}/reports")
    build_id = write_dashboard(store, star)
    return row_counts(store, build_id, list(DASHBOARD_REPORTS), "report_name")
