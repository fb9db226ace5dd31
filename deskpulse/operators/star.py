"""Star schema: four dimensions and two facts built from the staged tables.

Dimension keys are dense integers in name order, assigned by
:func:`deskpulse.operators.sequence.with_dense_ids` (range partitioned, never a
single-partition window). Facts keep every staged row: repeated contacts and
second surveys or reasons multiply fact rows, and the audits report that
instead of silently removing it.

Join strategy: the contact fact joins surveys and reasons on ``contact_id``,
so all three are shuffled once on that key, the second join reuses the
partitioning, and none is ever broadcast. Dimension lookups are plain equi-joins; adaptive execution turns
them into broadcast joins when the materialised dimension is small, and keeps
a sort-merge join (with skew splitting) when it is not.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.clock import month_name, weekday_sunday0
from deskpulse.operators import staging
from deskpulse.operators.keyed import by_key, join_by_key
from deskpulse.operators.sequence import with_dense_ids
from deskpulse.sources.tables import RawTables

FACT_CONTACT_COLUMNS = [
    "contact_id", "customer_id", "contact_date", "queued_at_s", "started_at_s", "ended_at_s",
    "channel", "agent_key", "reason_key", "csat", "wait_s", "handle_s",
]
SHIFT_SECONDS_COLUMNS = [
    "clock_in_s", "clock_out_s", "break_10_s", "break_20_s", "personal_s", "meeting_s",
    "tech_failure_s",
]
FACT_SHIFT_COLUMNS = ["agent_key", "shift_date", *SHIFT_SECONDS_COLUMNS, "shift_id"]
FACT_SHIFT_ID_COLUMNS = ["shift_id", "agent_key", "shift_date", *SHIFT_SECONDS_COLUMNS]


def dim_agent(stg_contacts: DataFrame, stg_shift_log: DataFrame) -> DataFrame:
    """Every non-null agent name seen in contacts or shifts, keyed 1..N in binary name order."""
    names = (
        stg_contacts.select("agent_name")
        .unionByName(stg_shift_log.select("agent_name"))
        .where(F.col("agent_name").isNotNull())
        .distinct()
    )
    return with_dense_ids(names, ["agent_name"], "agent_key").select("agent_key", "agent_name")


def dim_agent_roster(agents: DataFrame, roster: DataFrame) -> DataFrame:
    """Agent dimension with assigned channel and scheduled start from the roster.

    Names match exactly; agents without a roster row keep NULLs, and roster rows
    without a matching agent do not appear.
    """
    return agents.join(roster, "agent_name", "left").select(
        "agent_key", "agent_name", "agent_channel", "scheduled_in_s"
    )


def dim_reason(stg_reasons: DataFrame) -> DataFrame:
    """Each distinct (service, reason) pair, NULL parts included, keyed by service then reason."""
    pairs = stg_reasons.select("service", "reason").distinct()
    return with_dense_ids(pairs, ["service", "reason"], "reason_key").select(
        "reason_key", "service", "reason"
    )


def dim_customer(stg_contacts: DataFrame) -> DataFrame:
    """Every non-null customer id that contacted support."""
    return stg_contacts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def dim_calendar(stg_contacts: DataFrame, month_names: list[str] | None = None) -> DataFrame:
    """One row per date with a contact: year, month, month name, quarter, weekday (Sunday 0)."""
    days = stg_contacts.select(F.col("contact_date").alias("cal_date")).where(
        F.col("cal_date").isNotNull()
    ).distinct()
    return days.withColumns(calendar_parts("cal_date", month_names))


def calendar_parts(day: str, month_names: list[str] | None = None) -> dict[str, Column]:
    """The calendar's attributes of a date column."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "month_name": month_name(F.month(day), month_names),
        "quarter": F.quarter(day),
        "dow": weekday_sunday0(day),
    }


def reason_key_lookup(reasons: DataFrame) -> DataFrame:
    """One key per (service, reason) pair, so the fact's lookup can never multiply rows."""
    return reasons.groupBy("service", "reason").agg(F.min("reason_key").alias("reason_key"))


def rated_contacts(stg_contacts: DataFrame, stg_surveys: DataFrame, stg_reasons: DataFrame) -> DataFrame:
    """Staged contacts with score, service and reason attached by left joins.

    A pair with a NULL part names no reason, so both parts are NULL then.
    """
    known = F.col("service").isNotNull() & F.col("reason").isNotNull()
    reasons = stg_reasons.select(
        "contact_id", F.when(known, F.col("service")).alias("service"), F.when(known, F.col("reason")).alias("reason")
    )
    rated = join_by_key(by_key(stg_contacts, "contact_id"), stg_surveys, "contact_id", "left")
    return join_by_key(rated, reasons, "contact_id", "left")


def fact_contact(contacts: DataFrame, agents: DataFrame, reason_lookup: DataFrame) -> DataFrame:
    """Rated contacts with the keys of their agent and reason in place of the names."""
    return (
        contacts.join(agents.select("agent_key", "agent_name"), "agent_name", "left")
        .join(reason_lookup, ["service", "reason"], "left")
        .select(*FACT_CONTACT_COLUMNS)
    )


def fact_shift_rows(stg_shift_log: DataFrame, agents: DataFrame) -> DataFrame:
    """Staged shifts with their agent key; rows without a known agent are dropped.

    The merge hint keeps Spark from sending the shifts whole to the driver and every task because their files are small.
    """
    return stg_shift_log.join(agents.select("agent_key", "agent_name").hint("merge"), "agent_name", "inner").select(
        "agent_key", "shift_date", *SHIFT_SECONDS_COLUMNS
    )


def fact_shift_ids(shift_rows: DataFrame) -> DataFrame:
    """Shift rows numbered 1..N by date, agent and then the time columns, NULLs last."""
    order = ["shift_date", "agent_key", *SHIFT_SECONDS_COLUMNS]
    return with_dense_ids(shift_rows, order, "shift_id").select(*FACT_SHIFT_ID_COLUMNS)


@dataclass
class Star:
    """The staged tables and the star built from one set of raw tables.

    Every table is a lazy DataFrame, computed on first use; building the keyed
    dimensions runs their numbering jobs once per ``Star``. Measures need names, not
    keys: :meth:`named_contacts` and :meth:`named_shifts` take them from the staged
    tables, and look keys up only where the facts were read from storage.
    """

    raw: RawTables
    stored: bool = False

    @cached_property
    def stg_contacts(self) -> DataFrame:
        return staging.stage_contacts(self.raw.contact_log)

    @cached_property
    def stg_shift_log(self) -> DataFrame:
        return staging.stage_shift_log(self.raw.shift_log)

    @cached_property
    def stg_surveys(self) -> DataFrame:
        return staging.stage_surveys(self.raw.survey_responses)

    @cached_property
    def stg_reasons(self) -> DataFrame:
        return staging.stage_reasons(self.raw.contact_reasons)

    @cached_property
    def stg_roster(self) -> DataFrame:
        return staging.stage_roster(self.raw.team_roster)

    @cached_property
    def dim_agent_base(self) -> DataFrame:
        return dim_agent(self.stg_contacts, self.stg_shift_log)

    @cached_property
    def dim_agent(self) -> DataFrame:
        return dim_agent_roster(self.dim_agent_base, self.stg_roster)

    @cached_property
    def dim_reason(self) -> DataFrame:
        return dim_reason(self.stg_reasons)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.stg_contacts)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dim_calendar(self.stg_contacts)

    @cached_property
    def reason_lookup(self) -> DataFrame:
        return reason_key_lookup(self.dim_reason)

    @cached_property
    def fact_contact(self) -> DataFrame:
        return fact_contact(self.rated_contacts, self.dim_agent_base, self.reason_lookup)

    @cached_property
    def rated_contacts(self) -> DataFrame:
        return rated_contacts(self.stg_contacts, self.stg_surveys, self.stg_reasons)

    @cached_property
    def shift_rows(self) -> DataFrame:
        """fact_shift without its id, for measures that never look at the id."""
        return fact_shift_rows(self.stg_shift_log, self.dim_agent_base)

    @cached_property
    def fact_shift(self) -> DataFrame:
        return fact_shift_ids(self.shift_rows).select(*FACT_SHIFT_COLUMNS)

    def named_contacts(self, columns: Collection[str] = (), rated: bool = True) -> DataFrame:
        """Contact fact rows with those of ``columns`` that describe the agent or the reason.

        With ``rated`` false, rows need not repeat for further surveys and reasons, which
        saves both joins where only distinct contacts are counted.
        """
        roster = {"agent_channel", "scheduled_in_s"} & set(columns)
        about_reason = {"service", "reason"} & set(columns)
        if self.stored:
            rows = self.fact_contact
            if roster or "agent_name" in columns:
                rows = rows.join(self.dim_agent if roster else self.dim_agent_base, "agent_key", "left")
            return rows.join(self.dim_reason, "reason_key", "left") if about_reason else rows
        rows = self.rated_contacts if rated or about_reason else self.stg_contacts
        return rows.join(self.stg_roster, "agent_name", "left") if roster else rows

    def named_shifts(self) -> DataFrame:
        """Shift fact rows with the agent's name, assigned channel and scheduled start."""
        if self.stored:
            return self.shift_rows.join(self.dim_agent, "agent_key", "left")
        return self.stg_shift_log.where(F.col("agent_name").isNotNull()).join(self.stg_roster, "agent_name", "left")

    def with_tables(self, **frames: DataFrame) -> Star:
        """A copy that reads its tables from storage: those given replace the computed ones."""
        out = Star(self.raw, stored=True)
        out.__dict__.update(frames)
        if "dim_agent" in frames and "dim_agent_base" not in frames:
            out.__dict__["dim_agent_base"] = frames["dim_agent"].select("agent_key", "agent_name")
        if "fact_shift" in frames and "shift_rows" not in frames:
            out.__dict__["shift_rows"] = frames["fact_shift"].drop("shift_id")
        return out

    def tables(self) -> dict[str, DataFrame]:
        """The six star tables under their published names."""
        return {
            "dim_agent": self.dim_agent,
            "dim_reason": self.dim_reason,
            "dim_customer": self.dim_customer,
            "dim_calendar": self.dim_calendar,
            "fact_contact": self.fact_contact,
            "fact_shift": self.fact_shift,
        }
