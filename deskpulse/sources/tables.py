"""Readers for the five raw support tables.

Raw exports arrive either as Parquet (one ``<table>.parquet`` per table in a
folder) or as UTF-8 comma-separated files with a header row. Both readers apply
the declared schemas, so nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources.schemas import RAW_SCHEMAS

RAW_TABLES = ("contact_log", "contact_reasons", "survey_responses", "shift_log", "team_roster")


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one warehouse build."""

    contact_log: DataFrame
    contact_reasons: DataFrame
    survey_responses: DataFrame
    shift_log: DataFrame
    team_roster: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from ``<folder>/<name>.parquet``, projected to its declared columns."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    """All five raw tables from a folder of Parquet files."""
    return RawTables(**{name: read_raw_table(spark, folder, name) for name in RAW_TABLES})


# A token that never occurs in the exports: with it as the NULL marker, an
# unquoted empty field reads as NULL and a quoted empty field as empty text.
_NEVER = "\u0001"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One raw table from CSV files under its declared schema.

    Quoted fields may hold commas, doubled quotes and line breaks. A line with
    the wrong number of fields fails the read (FAILFAST). One task reads a file, since a
    line break may be quoted: have large exports delivered as many part files. Spaces, accents and
    Unicode form are kept exactly.
    """
    return spark.read.csv(
        path,
        schema=RAW_SCHEMAS[name],
        header=True,
        encoding="UTF-8",
        sep=",",
        quote='"',
        escape='"',
        multiLine=True,
        mode="FAILFAST",
        nullValue=_NEVER,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        enforceSchema=False,
    )


def read_raw_csv(spark: SparkSession, folder: str) -> RawTables:
    """All five raw tables from ``<folder>/<table>/`` CSV folders."""
    return RawTables(
        **{name: read_csv_table(spark, f"{folder.rstrip('/')}/{name}", name) for name in RAW_TABLES}
    )


CSV_ROWS = 1_000_000  # in a file, since one task reads it


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV the way the exports are shaped: header, NULL as an
    unquoted empty field, empty text as ``""``, inner quotes doubled. Large tables
    become several files, which can be read side by side."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", CSV_ROWS)
        .csv(path)
    )
