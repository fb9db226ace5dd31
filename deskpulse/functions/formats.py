"""Display formats for dashboard values, computed exactly in integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column | str, b: Column | str) -> Column:
    """Integer floor of a / b for a positive divisor, exact (no double rounding)."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    return F.when(b > 0, ((a - F.pmod(a, b)) / b).cast("long"))


def floor_mean(total: Column | str, count: Column | str) -> Column:
    """Floor of total / count for integer sums; NULL when count is 0 or NULL."""
    return floor_div(total, count)


def hundredths_of_minute(total_s: Column | str, count: Column | str) -> Column:
    """Mean seconds as minutes rounded half away from zero to two decimals.

    Computed in integers: hundredths = (10 * |sum| + 3n) div 6n, sign restored.
    """
    t, n = _col(total_s).cast("long"), _col(count).cast("long")
    mag = floor_div(F.abs(t) * 10 + n * 3, n * 6)
    signed = F.when(t < 0, -mag).otherwise(mag)
    return (signed / 100.0).cast("double")


def signed_hms(seconds: Column | str) -> Column:
    """``HH:MM:SS`` text with a leading ``-`` for negative values; NULL stays NULL.

    Hours have at least two digits and are not wrapped at 24.
    """
    s = _col(seconds).cast("long")
    a = F.abs(s)
    body = F.format_string(
        "%02d:%02d:%02d", (a / 3600).cast("long"), ((a % 3600) / 60).cast("long"), a % 60
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(s < 0, F.lit("-")).otherwise(F.lit("")), body)
    )


def share_tenths(n: Column | str, total: Column | str) -> Column:
    """Percent of n in total in tenths, rounding halves up: floor((2000n + total) / 2total)."""
    n, total = _col(n).cast("long"), _col(total).cast("long")
    return floor_div(n * 2000 + total, total * 2)


def share_label(n: Column | str, total: Column | str) -> Column:
    """Chart label such as ``3 (50.0%)``; NULL when there is nothing to share."""
    n_c = _col(n).cast("long")
    tenths = share_tenths(n, total)
    return F.when(
        tenths.isNotNull() & n_c.isNotNull(),
        F.concat(
            n_c.cast("string"), F.lit(" ("),
            (tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string"),
            F.lit("%)"),
        ),
    )
