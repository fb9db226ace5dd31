"""Profiles of raw text columns, run before typing to find what the parser must accept.

All of them take any DataFrame and column names, read raw text as stored (no
trimming, binary comparison), and aggregate with partial (map-side) combining,
so a hot value costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequency(df: DataFrame, column: str) -> DataFrame:
    """How often each exact text occurs (NULL is a value), largest first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.asc_nulls_last(column)
    )


def length_profile(df: DataFrame, column: str, ordered: bool = True) -> DataFrame:
    """Rows per code-point length of a text column, with the smallest text of each length."""
    out = df.groupBy(F.length(column).alias("text_length")).agg(
        F.count(F.lit(1)).alias("n"), F.min(column).alias("example")
    )
    return out.orderBy(F.asc_nulls_last("text_length")) if ordered else out


def pair_length_profile(df: DataFrame, first: str, second: str) -> DataFrame:
    """Rows per pair of text lengths, with the smallest ``second`` text of the pair."""
    return (
        df.groupBy(F.length(first).alias("start_length"), F.length(second).alias("end_length"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(second).alias("example"))
        .orderBy(F.asc_nulls_last("start_length"), F.asc_nulls_last("end_length"))
    )


def text_order_violations(df: DataFrame, id_col: str, earlier: str, later: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with smallest id where ``later`` sorts before ``earlier`` as text.

    This is the raw-text check: '10:04:00' < '9:59:00' counts although it is not
    earlier in time. The same operator on typed columns gives the true answer.
    """
    return (
        df.where(F.col(earlier).isNotNull() & F.col(later).isNotNull() & (F.col(later) < F.col(earlier)))
        .select(id_col, earlier, later)
        .orderBy(F.asc_nulls_last(id_col), F.asc_nulls_last(earlier), F.asc_nulls_last(later))
        .limit(k)
    )


def csat_distribution(df: DataFrame, column: str = "csat") -> DataFrame:
    """How often each score text occurs, in ascending text order with NULL last."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_last(column))


def malformed_clock_values(df: DataFrame, column: str = "clock_in") -> DataFrame:
    """Non-null texts without a colon (such as the time clock's hyphen) and their counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).contains(":"))
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
    )


def csat_response_profile(df: DataFrame, column: str = "csat", low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Row count, non-response rate, numeric score range and scores outside [low, high]."""
    score = F.col(column).cast("decimal(20,4)")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(column).isNull()).alias("_null"),
        F.min(score).alias("_min"),
        F.max(score).alias("_max"),
        F.count_if(score.isNotNull() & ((score < F.lit(low)) | (score > F.lit(high)))).alias("n_out_of_range"),
    ).select(
        "n",
        F.try_divide(F.col("_null").cast("double"), F.col("n").cast("double")).alias("non_response_rate"),
        F.col("_min").cast("double").alias("min_score"),
        F.col("_max").cast("double").alias("max_score"),
        "n_out_of_range",
    )
