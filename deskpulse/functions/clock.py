"""Column expressions for the text formats the support exports use.

Everything here builds a JVM-side ``Column`` so parsing stays inside whole-stage
codegen; no Python runs per row.

* Dates are day/month/year text with one or two digits for day and month.
* Times of day and durations are ``H[H]:MM[:SS]`` text; they become integer
  seconds (a clock reading is seconds since midnight).
* The time clock writes ``-`` when it failed to record a value; that is missing,
  not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "d/M/yyyy"

# H[H]:MM[:SS] with hours 0-23, or midnight at the end of a day, written in full.
CLOCK_REGEX = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z|^24:00:00\z"

# d/M/yyyy shape; whether the day exists in that month is checked by parsing.
DATE_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Month names used by the calendar dimension, January to December (Portuguese).
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock_text(text: Column | str) -> Column:
    """True when the text is a valid H[H]:MM[:SS] reading (NULL for NULL)."""
    return _col(text).rlike(CLOCK_REGEX)


def _seconds(reading: Column) -> Column:
    """Seconds of a valid reading, cut out by position: that is much faster than splitting it."""
    hours = F.substring_index(reading, ":", 1)
    minutes = F.substring(reading, F.length(hours) + 2, F.lit(2))
    seconds = F.when(F.length(reading) > F.lit(5), F.substring(reading, -2, 2)).otherwise(F.lit("0"))
    return hours.cast("long") * 3600 + minutes.cast("long") * 60 + seconds.cast("long")


def clock_seconds(text: Column | str, hyphen_is_missing: bool = False) -> Column:
    """Seconds represented by ``H[H]:MM[:SS]`` text, as a bigint.

    NULL stays NULL. With ``hyphen_is_missing`` the time clock's ``-`` is NULL too.
    Any other text that is not a time aborts the query, as a typed load would.
    """
    t = _col(text)
    if hyphen_is_missing:
        t = F.when(t != F.lit("-"), t)
    return (
        F.when(t.isNull(), F.lit(None).cast("long"))
        .when(t.rlike(CLOCK_REGEX), _seconds(t))
        .otherwise(F.raise_error(F.concat(F.lit("not a clock time: "), t)).cast("long"))
    )


def try_clock_seconds(text: Column | str) -> Column:
    """Like :func:`clock_seconds` but NULL for anything that is not a time."""
    t = _col(text)
    return F.when(t.rlike(CLOCK_REGEX), _seconds(t))


def parse_day(text: Column | str) -> Column:
    """Date from day/month/year text; invalid text aborts the query."""
    return F.to_date(_col(text), DATE_PATTERN)


def try_parse_day(text: Column | str) -> Column:
    """Date from day/month/year text, NULL when it is not a real date."""
    t = _col(text)
    return F.when(t.rlike(DATE_REGEX), F.try_to_timestamp(t, F.lit(DATE_PATTERN)).cast("date"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_col(day), "month")


def week_start(day: Column | str) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", _col(day)).cast("date")


def weekday_sunday0(day: Column | str) -> Column:
    """Weekday numbered 0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(_col(day)) - 1).cast("int")


def month_name(month: Column | str, names: list[str] | None = None) -> Column:
    """Localised month name for a month number 1-12."""
    names = names or MONTH_NAMES_PT
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(month).cast("int"))
