"""Warehouse jobs: typing, the star schema, its audits and the published builds.

Each job takes the Spark session and the folder holding the raw tables
(``<folder>/<table>.parquet``); jobs that write also take a target folder,
by default one under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import analytic_checks, audits
from deskpulse.operators import star as dims
from deskpulse.operators.star import FACT_CONTACT_COLUMNS, FACT_SHIFT_ID_COLUMNS, Star
from deskpulse.session import shared_dir
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.sources.tables import RAW_TABLES, RawTables, read_raw, read_raw_csv
from deskpulse.sources.tablestore import TableStore

STAR_TABLES = ("dim_agent", "dim_reason", "dim_customer", "dim_calendar", "fact_contact", "fact_shift")


def load_star(spark: SparkSession, folder: str, csv: bool = False) -> Star:
    """The star over the raw tables in ``folder``, Parquet or ``csv`` exports; each of its
    tables is computed when asked for."""
    return Star(read_raw_csv(spark, folder) if csv else read_raw(spark, folder))


def default_target(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/deskpulse/{name}"


# ---------------------------------------------------------------- typed layer


def stage_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).stg_contacts


def stage_shift_log(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).stg_shift_log


def stage_surveys(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).stg_surveys


def stage_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).stg_reasons


def preview_staged_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The first five staged contacts in ticket order."""
    return analytic_checks.preview_table(load_star(spark, folder).stg_contacts, 5)


def preview_staged_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """The first five staged surveys in ticket order."""
    return analytic_checks.preview_table(load_star(spark, folder).stg_surveys, 5)


def preview_staged_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The first five staged reasons in ticket order."""
    return analytic_checks.preview_table(load_star(spark, folder).stg_reasons, 5)


def staging_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five staged surveys and the first five staged reasons, side by side."""
    previews = {"stage_surveys": preview_staged_surveys(spark, folder), "stage_reasons": preview_staged_reasons(spark, folder)}
    surveys, reasons = (rows.withColumn("table_name", F.lit(name)) for name, rows in previews.items())
    return surveys.unionByName(reasons, allowMissingColumns=True).select("table_name", "contact_id", "csat", "service", "reason")


# ----------------------------------------------------------------- the star


def dim_agent(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_agent_base


def dim_agent_roster(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_agent


def dim_reason(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_reason


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_customer


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).dim_calendar


def reason_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).reason_lookup.select("service", "reason", "reason_key")


def fact_contact(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).fact_contact


def fact_shift(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).fact_shift


def fact_shift_ids(spark: SparkSession, folder: str) -> DataFrame:
    return load_star(spark, folder).fact_shift.select(*FACT_SHIFT_ID_COLUMNS)


# ------------------------------------------------------------------- audits


def primary_key_audit_of(star: Star) -> DataFrame:
    return audits.primary_key_audit({
        "dim_agent": (star.dim_agent, "agent_key"),
        "dim_reason": (star.dim_reason, "reason_key"),
        "dim_customer": (star.dim_customer, "customer_id"),
        "dim_calendar": (star.dim_calendar, "cal_date"),
        "fact_contact": (star.fact_contact, "contact_id"),
        "fact_shift": (star.fact_shift, "shift_id"),
    })


def foreign_key_audit_of(star: Star) -> DataFrame:
    log = star.raw.contact_log
    return audits.foreign_key_audit({
        "fact_shift.agent_key": (star.shift_rows, "agent_key", star.dim_agent, "agent_key"),
        "contact_reasons.contact_id": (star.raw.contact_reasons, "contact_id", log, "contact_id"),
        "survey_responses.contact_id": (star.raw.survey_responses, "contact_id", log, "contact_id"),
    })


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return primary_key_audit_of(load_star(spark, folder))


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return foreign_key_audit_of(load_star(spark, folder))


def column_contract_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.column_contract_audit(read_raw(spark, folder).as_dict())


def fact_cardinality_check(spark: SparkSession, folder: str) -> DataFrame:
    star = load_star(spark, folder)
    return analytic_checks.fact_cardinality_check(star.stg_contacts, star.named_contacts())


def fact_fill_check(spark: SparkSession, folder: str) -> DataFrame:
    return analytic_checks.fact_fill_check(load_star(spark, folder).named_contacts(["agent_name", "service"]))


def top_agent_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The ten agent, service and reason combinations with most contacts."""
    return analytic_checks.top_agent_reasons(load_star(spark, folder).named_contacts(["agent_name", "service", "reason"]))


# ------------------------------------------------------------------ builds


def row_counts(store: TableStore, build_id: str, names: list[str], label: str) -> DataFrame:
    spark = store.spark
    parts = [
        spark.read.parquet(store.table_path(n, build_id))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias(label), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star(spark: SparkSession, folder: str, target: str, csv: bool = False) -> tuple[TableStore, str]:
    """Write the six star tables and their audits as one build, then publish it.

    Every table goes into a fresh folder of this build, so a rerun never appends
    to a partial table; the build becomes visible only once it is complete.
    """
    store = TableStore(spark, target)
    build_id = store.new_build_id()
    write_star(load_star(spark, folder, csv), store, build_id, partial(store.write_table, build_id))
    return store, build_id


def write_star(star: Star, store: TableStore, build_id: str, write: Callable[[str, DataFrame], object]) -> None:
    """Write and publish the star and its audits as one build; ``write`` stores each star table under its name."""
    spark = store.spark
    write("fact_contact", star.fact_contact)
    # The fact keeps every contact, so customers and calendar come from it, not from the raw log.
    fact = spark.read.parquet(store.table_path("fact_contact", build_id))
    tables = star.tables() | {"dim_customer": dims.dim_customer(fact), "dim_calendar": dims.dim_calendar(fact)}
    for name in STAR_TABLES:
        if name != "fact_contact":
            write(name, tables[name])
    # Audit what was written, reading it back rather than recomputing the joins.
    written = star.with_tables(
        **{n: spark.read.parquet(store.table_path(n, build_id)) for n in STAR_TABLES}
    )
    store.write_table(build_id, "audit_primary_keys", primary_key_audit_of(written))
    store.write_table(build_id, "audit_orphans", foreign_key_audit_of(written))
    store.write_table(
        build_id, "audit_fact_cardinality",
        analytic_checks.fact_cardinality_check(star.stg_contacts, written.fact_contact),
    )
    store.publish("star", build_id, [*STAR_TABLES, "audit_primary_keys", "audit_orphans",
                                     "audit_fact_cardinality"])


def warehouse_build(spark: SparkSession, folder: str, target: str | None = None, csv: bool = False) -> DataFrame:
    """Full rebuild of the star; returns each written table's row count."""
    store, build_id = build_star(spark, folder, target or default_target(spark, "warehouse"), csv)
    return row_counts(store, build_id, list(STAR_TABLES), "table_name")


def warehouse_from_csv(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Build the star from CSV exports and account for every row read and written.

    Each export is parsed once, in full, and stored as Parquet, from which the star is built. That
    also makes every malformed line fail the load, which a reader of single columns would miss. Rows are
    counted while they are written. Returns layer (``raw`` or ``star``), table_name and row_count.
    """
    store = TableStore(spark, target)
    build_id = store.new_build_id()
    counts: dict[str, int] = {}

    def write(name: str, rows: DataFrame) -> None:
        seen = Observation(name)
        store.write_table(build_id, name, rows.observe(seen, F.count(F.lit(1)).alias("rows")))
        counts[name] = seen.get["rows"]

    for name, rows in read_raw_csv(spark, folder).as_dict().items():
        write(name, rows)
    landed = RawTables(**{name: spark.read.schema(RAW_SCHEMAS[name]).parquet(store.table_path(name, build_id)) for name in RAW_TABLES})
    write_star(Star(landed), store, build_id, write)
    layers = [("raw" if name in RAW_TABLES else "star", name, n) for name, n in counts.items()]
    return spark.createDataFrame(layers, "layer string, table_name string, row_count long")


def read_published_star(spark: SparkSession, target: str, raw_folder: str) -> Star:
    """A ``Star`` whose six tables come from the newest published build."""
    store = TableStore(spark, target)
    return load_star(spark, raw_folder).with_tables(**{n: store.read("star", n) for n in STAR_TABLES})


# ------------------------------------------------------- clustered fact layout


def write_clustered_fact(fact: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write the contact fact split by contact month and sorted by agent and reason.

    Range partitioning on (month, agent, reason) spreads a large month over many
    tasks, each writing its own sorted file in that month's folder, so the Parquet
    min/max statistics of agent and reason keys skip row groups on lookups.
    """
    n = num_partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = fact.withColumn("contact_month", F.trunc("contact_date", "month"))
    (
        keyed.repartitionByRange(n, "contact_month", "agent_key", "reason_key")
        .sortWithinPartitions("contact_month", "agent_key", "reason_key")
        .write.mode("overwrite")
        .partitionBy("contact_month")
        .parquet(path)
    )


def read_fact_month(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Contact fact rows dated in [first_day, last_day], reading only those months' folders."""
    df = spark.read.parquet(path)
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    return df.where(
        (F.col("contact_month") >= F.trunc(lo, "month")) & (F.col("contact_month") <= hi)
        & (F.col("contact_date") >= lo) & (F.col("contact_date") <= hi)
    ).select(*FACT_CONTACT_COLUMNS)


def clustered_fact_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the fact by month and read March 2025 back through the layout."""
    store = TableStore(spark, target or default_target(spark, "clustered"))
    build_id = store.new_build_id()
    path = store.write_table(build_id, "fact_contact", load_star(spark, folder).fact_contact,
                             writer=write_clustered_fact)
    store.publish("clustered", build_id, ["fact_contact"])
    return read_fact_month(spark, path, "2025-03-01", "2025-03-31")


# --------------------------------------------------------------- load gate


def load_quality_gate(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check the raw tables, quarantine offending rows, and build only if every check passes.

    Returns the checks (``check``, ``n_bad``, ``passed``) as written beside the quarantine.
    """
    root = target or default_target(spark, "gate")
    raw = read_raw(spark, folder).as_dict()
    store = TableStore(spark, f"{root}/quarantine")
    build_id = store.new_build_id()
    store.write_table(build_id, "checks", audits.quality_checks(raw).repartition(1))
    for table, rows in audits.quarantine_rows(raw).items():
        store.write_table(build_id, table, rows)
    store.publish("quarantine", build_id, ["checks", *audits.AUDITED_TABLES])
    checks = spark.read.parquet(store.table_path("checks", build_id))
    if checks.where(~F.col("passed")).limit(1).count() == 0:
        build_star(spark, folder, f"{root}/warehouse")
    return checks
