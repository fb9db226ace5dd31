"""The nightly chain: set bad rows aside, load the good ones, renew the dashboard and keep a log.

A night is known by its name. Its rows, the rows set aside and its lines in the log become visible in one
step, so a night that stops half-way is run again as if for the first time. Should it stop between
that step and the reports, the next run of any night renews them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.audits import AUDITED_TABLES, column_rules
from deskpulse.plans.deliveries import TABLE_SET, load_delivery, open_warehouse, read_delivered_star
from deskpulse.plans.reports import write_dashboard
from deskpulse.sources.parts import PartedTables
from deskpulse.sources.tables import RawTables
from deskpulse.sources.tablestore import TableStore


def broken_rules(table: str) -> Column:
    """Names (``column.rule``) of the column rules that a raw row breaks; roster rows break none."""
    rules = column_rules(table) if table in AUDITED_TABLES else []
    names = [F.when(broken, F.lit(f"{column}.{rule}")) for column, rule, broken in rules]
    return F.array_compact(F.array(*names)).cast("array<string>")


def run_night(spark: SparkSession, export: RawTables, root: str, night: str) -> bool:
    """Load one night's exports into the warehouse under ``root`` and renew its reports.

    Bad rows go to the table ``set_aside`` as JSON, with the rules they break, and ``run_log`` counts
    the rows of every table. Returns False, and loads nothing, if the night was loaded before.
    """
    judged = {name: rows.withColumn("_broken", broken_rules(name)) for name, rows in export.as_dict().items()}
    bad = F.size("_broken") > 0
    good = RawTables(**{name: rows.where(~bad).drop("_broken") for name, rows in judged.items()})

    def record(tables: PartedTables) -> None:
        tables.append("set_aside", reduce(DataFrame.unionByName, [rows.where(bad).select(
            F.lit(night).alias("night"), F.lit(name).alias("table_name"), F.col("_broken").alias("broken_rules"),
            F.to_json(F.struct(*[c for c in rows.columns if c != "_broken"])).alias("row")) for name, rows in judged.items()]))
        # Bad rows are counted where they were written, since judging all rows once more takes long.
        broken = tables.read("set_aside", new=True).groupBy("table_name").agg(F.count(F.lit(1)).alias("broken"))
        read = reduce(DataFrame.unionByName, [rows.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
                                              for name, rows in export.as_dict().items()])
        aside = F.coalesce("broken", F.lit(0))
        tables.append("run_log", read.join(broken, "table_name", "left").select(
            F.lit(night).alias("night"), "table_name", "rows_read", aside.alias("set_aside"), (F.col("rows_read") - aside).alias("loaded")))

    loaded = load_delivery(spark, good, f"{root}/warehouse", name=night, record=record)
    renew_reports(spark, root)
    return loaded


def renew_reports(spark: SparkSession, root: str) -> None:
    """Replace all dashboard reports at once, unless they were made after the warehouse last changed."""
    reports = TableStore(spark, f"{root}/reports")
    changed = TableStore(spark, f"{root}/warehouse").current_build(TABLE_SET)
    if (reports.current_build("reports") or "") < changed:  # builds are named by their time
        write_dashboard(reports, read_delivered_star(spark, f"{root}/warehouse"))


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A dashboard report as the last night left it."""
    return TableStore(spark, f"{root}/reports").read("reports", name)


def read_record(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``run_log`` or ``set_aside`` of all nights."""
    return open_warehouse(spark, f"{root}/warehouse").read(name)
