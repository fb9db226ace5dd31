"""Dashboard measures as aggregates over the star.

A measure is evaluated under a selection: ``by`` lists the columns it is
grouped by and ``filters`` maps a column to the values selected in it. Both
reach a fact only through its dimensions (agent, reason and calendar for
contacts; agent and calendar for shifts), and facts are never joined to each
other. Dimensions are left-joined, so facts without a key form a NULL group
and stay in the totals.

Measures that ignore part of the selection (whole-team adherence, the share
of all contacts) are computed as a coarser aggregate and joined back on the
remaining ``by`` columns; a window over the filtered rows would be wrong,
because the rows the measure still needs are already filtered out.

All measures of one selection are columns of one ``agg``; only daily averages,
which count per day first, need a second one.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.formats import floor_mean, share_label, signed_hms
from deskpulse.functions.rules import DEFAULT_POLICY, AdherencePolicy, non_adherent, shift_seconds
from deskpulse.operators.keyed import by_key
from deskpulse.operators.star import Star, calendar_parts

AGENT_COLUMNS = {"agent_name", "agent_channel", "scheduled_in_s"}
REASON_COLUMNS = {"service", "reason"}
CALENDAR_COLUMNS = {"cal_date", "year", "month", "month_name", "quarter", "dow"}

Filters = Mapping[str, Iterable]


def selected(filters: Filters | None) -> Column:
    """Whether a row is in the selection; NULL can be one of the selected values."""
    cond = F.lit(True)
    for col, values in (filters or {}).items():
        values = list(values)
        known = F.coalesce(F.col(col).isin([v for v in values if v is not None]), F.lit(False))
        cond = cond & (known | F.col(col).isNull() if None in values else known)
    return cond


def _needs(cols: set[str], by: list[str], filters: Filters | None) -> bool:
    return bool(cols & (set(by) | set(filters or {})))


def join_on_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join two aggregates on ``keys`` treating NULL as a value."""
    if not keys:
        # One-row right side: a broadcast join on a constant key.
        return left.withColumn("_one", F.lit(1)).join(
            F.broadcast(right.withColumn("_one", F.lit(1))), "_one", how
        ).drop("_one")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


# --------------------------------------------------------------------------- shifts


def shift_frame(
    star: Star, by: list[str] = (), filters: Filters | None = None,
    policy: AdherencePolicy = DEFAULT_POLICY, through_calendar: bool = False,
) -> DataFrame:
    """Shift fact rows with the agent's attributes, the non-adherence flag and clocked seconds.

    With ``through_calendar`` (or any calendar column in the selection) shifts are
    kept only on dates the calendar holds, i.e. dates with contacts.
    """
    by = list(by)
    df = star.named_shifts()
    if through_calendar or _needs(CALENDAR_COLUMNS, by, filters):
        cal = star.dim_calendar
        df = df.join(cal, df["shift_date"] == cal["cal_date"], "inner")
    df = df.withColumns({"_bad": non_adherent(policy), "_shift_s": shift_seconds()})
    return df.where(selected(filters))


def _shift_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("shifts"),
        F.count_if(F.col("_bad")).alias("non_adherent_shifts"),
        F.sum("_shift_s").alias("_shift_s"),
        F.sum("tech_failure_s").alias("_tech_s"),
        F.sum("personal_s").alias("_personal_s"),
        F.sum("meeting_s").alias("_meeting_s"),
    ]


def share_of_shift(part: str, whole: str = "_shift_s") -> Column:
    """part / whole; NULL when the part is NULL, otherwise 0 when the whole is 0 or NULL."""
    return F.when(F.col(part).isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
    )


def _rate() -> Column:
    return F.try_divide(
        (F.col("shifts") - F.col("non_adherent_shifts")).cast("double"), F.col("shifts").cast("double")
    )


def shift_measures(frame: DataFrame, by: list[str] = ()) -> DataFrame:
    """Adherence and deviation measures of shift rows, per ``by`` group.

    Returns ``by`` plus shifts, non_adherent_shifts, adherence_rate, shift_hours,
    tech_failure_hours, personal_hours, meeting_hours and the three shares.
    """
    by = list(by)
    agg = frame.groupBy(*by).agg(*_shift_aggs()) if by else frame.agg(*_shift_aggs())
    return agg.select(
        *by,
        "shifts",
        "non_adherent_shifts",
        _rate().alias("adherence_rate"),
        (F.col("_shift_s") / 3600.0).alias("shift_hours"),
        (F.col("_tech_s") / 3600.0).alias("tech_failure_hours"),
        (F.col("_personal_s") / 3600.0).alias("personal_hours"),
        (F.col("_meeting_s") / 3600.0).alias("meeting_hours"),
        share_of_shift("_tech_s").alias("tech_failure_share"),
        share_of_shift("_personal_s").alias("personal_time_share"),
        share_of_shift("_meeting_s").alias("meeting_share"),
    )


def channel_adherence(frame: DataFrame, channel: str, by: list[str] = ()) -> DataFrame:
    """Adherence of agents assigned to ``channel`` (matched ignoring case only).

    Any selection on the agent channel is replaced by this one; an agent-name
    selection stays, so an e-mail agent's chat adherence is NULL.
    """
    sel = frame.where(F.lower(F.col("agent_channel")) == F.lit(channel.lower()))
    return shift_measures(sel, by).select(*by, "adherence_rate")


def team_adherence(star: Star, by: list[str] = (), filters: Filters | None = None,
                   policy: AdherencePolicy = DEFAULT_POLICY) -> DataFrame:
    """Whole-team adherence beside each ``by`` group: agent selections and groupings
    (name and channel) are removed; the date selection stays."""
    by = list(by)
    keep = {k: v for k, v in (filters or {}).items() if k not in AGENT_COLUMNS}
    kept_by = [c for c in by if c not in AGENT_COLUMNS]
    groups = shift_frame(star, by, filters, policy).select(*by).distinct()
    team = shift_measures(shift_frame(star, kept_by, keep, policy), kept_by).select(
        *kept_by, F.col("adherence_rate").alias("team_adherence")
    )
    return join_on_groups(groups, team, kept_by)


# ------------------------------------------------------------------------- contacts


def with_repeats(contacts: DataFrame, same_contact: Collection[str] = ("contact_id",)) -> DataFrame:
    """Mark the rows whose contact has further rows; only these need a distinct count.

    ``same_contact`` names the columns that rows of one contact share, if the rows are dealt by another one than the id.
    """
    rows = F.count(F.lit(1)).over(Window.partitionBy(*same_contact))
    return contacts.withColumn("_repeated", (rows > 1) | F.col("contact_id").isNull())


def distinct_contacts() -> Column:
    """Number of distinct contacts among marked rows. Rows of unrepeated contacts are added up where they
    are read, so that they are not shuffled once more for every grouping."""
    return F.count_if(~F.col("_repeated")) + F.count_distinct(F.when(F.col("_repeated"), F.col("contact_id")))


def contact_frame(star: Star, by: list[str] = (), filters: Filters | None = None, rated: bool = True) -> DataFrame:
    """Contact fact rows with the dimension attributes the selection needs.

    Every contact date is in the calendar, so its attributes follow from the date. For
    ``rated`` see :meth:`Star.named_contacts`.
    """
    df = star.named_contacts({*by, *(filters or {})}, rated)
    if "_repeated" not in df.columns:  # rated rows are dealt by contact already
        df = with_repeats(df if rated and not star.stored else by_key(df, "contact_id"))
    if _needs(CALENDAR_COLUMNS, list(by), filters):
        df = df.withColumns({"cal_date": F.col("contact_date"), **calendar_parts("contact_date")})
    return df.where(selected(filters))


def _contact_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("incoming_contacts"),
        distinct_contacts().alias("finished_contacts"),
        F.sum("handle_s").alias("_handle_sum"),
        F.count("handle_s").alias("_handle_n"),
        F.sum("wait_s").alias("_wait_sum"),
        F.count("wait_s").alias("_wait_n"),
        F.sum(F.col("csat").cast("decimal(20,1)")).alias("_csat_sum"),
        F.count("csat").alias("_csat_n"),
    ]


def contact_measures(frame: DataFrame, by: list[str] = ()) -> DataFrame:
    """Volume, handle and wait time and satisfaction of contact rows per ``by`` group.

    Fan-out rows from second surveys or reasons count each time in every measure
    except finished_contacts, which counts distinct contact ids.
    """
    by = list(by)
    agg = frame.groupBy(*by).agg(*_contact_aggs()) if by else frame.agg(*_contact_aggs())
    return agg.select(
        *by,
        "incoming_contacts",
        "finished_contacts",
        signed_hms(floor_mean("_handle_sum", "_handle_n")).alias("avg_handle_time"),
        signed_hms(floor_mean("_wait_sum", "_wait_n")).alias("avg_wait_time"),
        F.try_divide(F.col("_csat_sum").cast("double"), F.col("_csat_n").cast("double")).alias("team_csat"),
    )


def daily_contacts(frame: DataFrame, by: list[str] = ()) -> DataFrame:
    """Mean distinct contacts per active day in each group; a NULL date is one day."""
    by = list(by)
    per_day = frame.groupBy(*by, "contact_date").agg(distinct_contacts().alias("_n"))
    out = per_day.groupBy(*by).agg(F.avg("_n").alias("daily_contacts")) if by else per_day.agg(
        F.avg("_n").alias("daily_contacts")
    )
    return out


def beyond(filters: Filters | None, by: list[str]) -> dict[str, Iterable]:
    """The filters that a share's total keeps: those on the dimension it is a share over are lifted."""
    lifted = set().union(*[d for d in (AGENT_COLUMNS, REASON_COLUMNS) if d & set(by)])
    return {k: v for k, v in (filters or {}).items() if k not in lifted}


def share_labels(counts: DataFrame, totals: DataFrame, within: list[str] = ()) -> DataFrame:
    """Add ``share_label``, ``n (p.p%)``: p is the share of ``incoming_contacts`` in the
    ``total`` of the row's ``within`` group."""
    joined = join_on_groups(counts, totals, list(within))
    return joined.withColumn("share_label", share_label("incoming_contacts", "total")).drop("total")
