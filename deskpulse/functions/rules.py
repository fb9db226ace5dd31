"""Schedule-adherence rules for one logged shift.

A shift is non-adherent when it breaks any rule. Every comparison is strict, so
a value exactly at its limit complies. A missing value breaks nothing: an
all-hyphen shift is adherent and an agent without a scheduled start is never
late. Leaving early is not a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AdherencePolicy:
    """Limits in seconds."""

    late_tolerance_s: int = 300  # clock-in may be up to 5 minutes after the scheduled start
    max_meeting_s: int = 900  # 15 minutes of meetings
    max_short_breaks_s: int = 1200  # two 10-minute breaks together
    max_long_break_s: int = 1200  # one 20-minute break
    max_personal_s: int = 0
    max_tech_failure_s: int = 0


DEFAULT_POLICY = AdherencePolicy()


def rule_columns(policy: AdherencePolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Each rule as a non-null boolean column over shift columns in seconds.

    Needs ``clock_in_s``, ``scheduled_in_s``, ``personal_s``, ``tech_failure_s``,
    ``meeting_s``, ``break_10_s`` and ``break_20_s``.
    """
    late = F.col("clock_in_s") > F.col("scheduled_in_s") + F.lit(policy.late_tolerance_s)
    rules = {
        "late_start": late,
        "personal_time": F.col("personal_s") > F.lit(policy.max_personal_s),
        "tech_failure": F.col("tech_failure_s") > F.lit(policy.max_tech_failure_s),
        "long_meeting": F.col("meeting_s") > F.lit(policy.max_meeting_s),
        "short_breaks_overrun": F.col("break_10_s") > F.lit(policy.max_short_breaks_s),
        "long_break_overrun": F.col("break_20_s") > F.lit(policy.max_long_break_s),
    }
    # NULL OR false is NULL in SQL; a missing value must count as compliant.
    return {name: F.coalesce(expr, F.lit(False)) for name, expr in rules.items()}


def non_adherent(policy: AdherencePolicy = DEFAULT_POLICY) -> Column:
    """True when the shift breaks at least one rule; never NULL."""
    exprs = list(rule_columns(policy).values())
    out = exprs[0]
    for e in exprs[1:]:
        out = out | e
    return out


def shift_seconds() -> Column:
    """Clocked seconds of one shift, clock_out_s - clock_in_s.

    A lone missing side counts as 0 (a 09:00 clock-in without clock-out adds -9
    hours), and a row with both sides missing adds 0.
    """
    cin, cout = F.col("clock_in_s"), F.col("clock_out_s")
    return F.when(cin.isNull() & cout.isNull(), F.lit(0).cast("long")).otherwise(
        F.coalesce(cout, F.lit(0).cast("long")) - F.coalesce(cin, F.lit(0).cast("long"))
    )


def complete_shift_seconds() -> Column:
    """Clocked seconds, NULL unless both ends were recorded."""
    return F.col("clock_out_s") - F.col("clock_in_s")
