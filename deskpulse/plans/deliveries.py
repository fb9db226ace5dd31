"""A warehouse that grows by deliveries of exports, without being rebuilt.

The warehouse keeps the typed rows of all deliveries, split by contact id, next to the star
made of them. A delivery adds its rows, and only the parts of the contact fact are computed anew
whose contacts, surveys or reasons it brings. So a survey or reason finds its contact
whichever of them is delivered first.

Agents, reasons and shifts keep the keys they first got, since reports refer to them; new ones are
numbered from the last key on. A delivery is known by a digest of its rows, so loading
it again, under whatever name, changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import star as dims
from deskpulse.operators.measures import with_repeats
from deskpulse.operators.sequence import with_dense_ids
from deskpulse.operators.staging import with_durations
from deskpulse.operators.star import Star
from deskpulse.session import computed_once
from deskpulse.sources.parts import PartedTables, by_slice, id_part
from deskpulse.sources.tables import RawTables

TABLE_SET = "delivered_star"
CONTACTS = "contact_id long, customer_id long, contact_date date, queued_at_s long, started_at_s long, ended_at_s long, channel string"
SHIFT_TIMES = ", ".join(f"{c} long" for c in dims.SHIFT_SECONDS_COLUMNS)
SCHEMAS = {
    "staged_contacts": f"{CONTACTS}, agent_name string",
    "staged_surveys": "contact_id long, csat decimal(3,1)",
    "staged_reasons": "contact_id long, service string, reason string",
    "staged_roster": "agent_name string, agent_channel string, scheduled_in_s long, delivery string",
    "agent_keys": "agent_key long, agent_name string",
    "dim_reason": "reason_key long, service string, reason string",
    "dim_customer": "customer_id long",
    "dim_calendar": "cal_date date, year int, month int, month_name string, quarter int, dow int",
    "fact_contact": f"{CONTACTS}, agent_key long, reason_key long, csat decimal(3,1), wait_s long, handle_s long, _repeated boolean",
    "fact_shift": f"agent_key long, shift_date date, {SHIFT_TIMES}, shift_id long",
    "deliveries": "digest string, delivery string",
    "set_aside": "night string, table_name string, broken_rules array<string>, row string",
    "run_log": "night string, table_name string, rows_read long, set_aside long, loaded long",
}
BY_CONTACT = ("staged_contacts", "staged_surveys", "staged_reasons")
IDS = dict.fromkeys((*BY_CONTACT, "fact_contact"), "contact_id") | {"dim_customer": "customer_id", "fact_shift": "shift_id"}


def open_warehouse(spark: SparkSession, target: str) -> PartedTables:
    return PartedTables(spark, target, TABLE_SET, SCHEMAS, IDS)


def delivery_digest(raw: RawTables) -> str:
    """A digest of all rows of a delivery, whatever their order and files."""
    parts = []
    for table in raw.as_dict().values():
        values = [*table.columns, *[F.isnull(c) for c in table.columns]]  # the hash itself passes over NULLs
        hashes = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
        parts.append(":".join(str(value) for value in table.agg(F.count(F.lit(1)), *hashes).first()))
    return " ".join(parts)


def _missing(rows: DataFrame, known: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Distinct ``rows`` that ``known`` does not have, compared in all columns or those named; NULL equals NULL."""
    on = on or rows.columns
    same = [F.col(f"row.{c}").eqNullSafe(F.col(f"known.{c}")) for c in on]
    # Each known value once: a few names stand in a great many rows.
    return rows.distinct().alias("row").join(known.select(on).distinct().alias("known"), same, "left_anti")


def _add_keys(tables: PartedTables, table: str, key: str, rows: DataFrame) -> DataFrame:
    """Give keys to those rows that have none yet; returns the whole table of keys."""
    known = tables.read(table)
    names = [c for c in known.columns if c != key]
    last = known.agg(F.max(key)).first()[0] or 0
    numbered = with_dense_ids(_missing(rows.select(names), known), names, key).withColumn(key, F.col(key) + last)
    tables.append(table, numbered)
    return tables.read(table)


def _add_shifts(tables: PartedTables, shifts: DataFrame, agents: DataFrame) -> None:
    last = tables.read("fact_shift").agg(F.max("shift_id")).first()[0] or 0
    numbered = dims.fact_shift_ids(dims.fact_shift_rows(shifts, agents))
    tables.append("fact_shift", numbered.withColumn("shift_id", F.col("shift_id") + last))


def _renew_fact(tables: PartedTables, touched: set[int], agents: DataFrame, pairs: DataFrame) -> None:
    """Compute the touched parts of the contact fact anew from the typed rows.

    Names give way to keys before rows are dealt, so that no text but the channel travels. Rows are dealt once, for
    the joins, for marking contacts with several rows (which every report needs), and for writing.
    """
    contacts, surveys, reasons = (tables.read(name, parts=touched) for name in BY_CONTACT)
    reason_keys = reasons.join(dims.reason_key_lookup(pairs), ["service", "reason"], "left").select("contact_id", "reason_key")
    fact, same_contact = by_slice(contacts.join(agents, "agent_name", "left").drop("agent_name"), "contact_id"), ["_task", "contact_id"]
    for further in (surveys, reason_keys):
        fact = fact.join(by_slice(further, "contact_id").hint("merge"), same_contact, "left")
    tables.replace("fact_contact", with_repeats(with_durations(fact), same_contact), touched, True)


def load_delivery(spark: SparkSession, raw: RawTables, target: str, name: str | None = None,
                  record: Callable[[PartedTables], None] | None = None) -> bool:
    """Add one delivery of exports to the warehouse in ``target``, which the first one starts.

    Returns False, and changes nothing, if the delivery was loaded before. A delivery with a ``name``
    is known by that instead of its rows. ``record`` can add rows about the delivery to
    other tables of the warehouse, which are published with it.
    """
    tables = open_warehouse(spark, target)
    digest = f"name {name}" if name is not None else delivery_digest(raw)
    if tables.read("deliveries").where(F.col("digest") == digest).count():
        return False
    typed = Star(raw)
    by_contact = dict(zip(BY_CONTACT, (typed.stg_contacts, typed.stg_surveys, typed.stg_reasons)))
    touched = set()
    for name, rows in by_contact.items():
        touched |= tables.append(name, rows)
    contacts, _, reasons = (tables.read(name, new=True) for name in BY_CONTACT)  # only what this delivery brought

    shifts = typed.stg_shift_log
    names = contacts.select("agent_name").unionByName(shifts.select("agent_name")).where("agent_name IS NOT NULL")
    agents = _add_keys(tables, "agent_keys", "agent_key", names)
    pairs = _add_keys(tables, "dim_reason", "reason_key", reasons)
    tables.append("staged_roster", typed.stg_roster.withColumn("delivery", F.lit(tables.build)))
    customers = dims.dim_customer(contacts).join(tables.read("dim_customer"), "customer_id", "left_anti")
    tables.append("dim_customer", customers)
    tables.append("dim_calendar", dims.dim_calendar(contacts).join(tables.read("dim_calendar"), "cal_date", "left_anti"))

    _add_shifts(tables, shifts, agents)
    _renew_fact(tables, touched, agents, pairs)

    if record:
        record(tables)
    tables.append("deliveries", spark.createDataFrame([(digest, tables.build)], SCHEMAS["deliveries"]))
    tables.publish()
    return True


def correct_month(spark: SparkSession, export: RawTables, target: str, month: str) -> bool:
    """Replace one month of the warehouse by a corrected export of it; ``month`` is its first day.

    The export holds the month's contacts with all their reasons and surveys, and the month's shifts. Only
    parts with these contacts are written anew. Agents, reasons and customers that nothing but the
    replaced rows named are dropped; all others keep their keys. Returns False, and changes nothing,
    if this is the month's newest correction already.
    """
    tables = open_warehouse(spark, target)
    digest = f"{month} {delivery_digest(export)}"
    earlier = tables.read("deliveries").where(F.col("digest").startswith(f"{month} "))
    if earlier.agg(F.max_by("digest", "delivery")).first()[0] == digest:
        return False
    in_month = lambda day: F.coalesce(F.trunc(day, "month") == F.lit(month).cast("date"), F.lit(False))
    typed = Star(export)

    wrong = tables.read("staged_contacts").where(in_month("contact_date"))
    ids = computed_once(wrong.select("contact_id").unionByName(typed.stg_contacts.select("contact_id")).distinct())
    touched = {r[0] for r in ids.select(id_part("contact_id")).distinct().collect()}
    right = typed.stg_contacts.drop("wait_s", "handle_s")
    wrong_reasons = tables.read("staged_reasons", touched).join(ids, "contact_id", "left_semi")
    tables.replace("staged_contacts", tables.read("staged_contacts", touched).where(~in_month("contact_date")).unionByName(right), touched)
    for name, rows in (("staged_surveys", typed.stg_surveys), ("staged_reasons", typed.stg_reasons)):
        tables.replace(name, tables.read(name, touched).join(ids, "contact_id", "left_anti").unionByName(rows), touched)

    named = typed.stg_contacts.select("agent_name").unionByName(typed.stg_shift_log.select("agent_name")).where("agent_name IS NOT NULL")
    agents = _add_keys(tables, "agent_keys", "agent_key", named)
    pairs = _add_keys(tables, "dim_reason", "reason_key", typed.stg_reasons)
    wrong_shifts = tables.read("fact_shift").where(in_month("shift_date"))
    _add_shifts(tables, typed.stg_shift_log, agents)
    hit = {r[0] for r in wrong_shifts.select(id_part("shift_id")).distinct().collect()}
    right = tables.read("fact_shift", hit, new=False).where(~in_month("shift_date")).unionByName(tables.read("fact_shift", hit, new=True))
    tables.replace("fact_shift", right, hit)
    _renew_fact(tables, touched, agents, pairs)

    # What only the replaced rows named is found among their few names, not by building the dimensions anew.
    contacts, shifts = tables.read("staged_contacts"), tables.read("fact_shift")
    of_shifts = lambda rows: rows.join(agents, "agent_key").select("agent_name")
    lost = _missing(wrong.select("agent_name").unionByName(of_shifts(wrong_shifts)), contacts.select("agent_name").unionByName(of_shifts(shifts)))
    tables.replace("agent_keys", _missing(agents, lost, ["agent_name"]), (0,))
    lost = _missing(wrong_reasons.select("service", "reason"), tables.read("staged_reasons"))
    tables.replace("dim_reason", _missing(pairs, lost, ["service", "reason"]), (0,))
    lost, right = _missing(dims.dim_customer(wrong), contacts), dims.dim_customer(typed.stg_contacts)
    hit = {r[0] for r in lost.unionByName(right).select(id_part("customer_id")).distinct().collect()}
    tables.replace("dim_customer", _missing(tables.read("dim_customer", hit).unionByName(right), lost), hit)
    days = tables.read("dim_calendar").where(~in_month("cal_date")).unionByName(dims.dim_calendar(typed.stg_contacts))
    tables.replace("dim_calendar", days, (0,))

    tables.append("deliveries", spark.createDataFrame([(digest, tables.build)], SCHEMAS["deliveries"]))
    tables.publish()
    return True


def read_delivered_star(spark: SparkSession, target: str) -> Star:
    """The six star tables after all deliveries so far, for reports and measures.

    An agent whose roster row was delivered more than once has the newest one.
    """
    tables = open_warehouse(spark, target)
    newest = F.max(F.struct("delivery", "agent_channel", "scheduled_in_s"))
    roster = tables.read("staged_roster").groupBy("agent_name").agg(newest.alias("row")).select("agent_name", "row.*")
    agents, stored = tables.read("agent_keys"), ("dim_reason", "dim_customer", "dim_calendar", "fact_shift")
    # Parts that were written without the mark count as repeated, which is right for any contact.
    fact = tables.read("fact_contact").withColumn("_repeated", F.coalesce("_repeated", F.lit(True)))
    return Star(None, stored=True).with_tables(
        dim_agent=dims.dim_agent_roster(agents, roster), dim_agent_base=agents, fact_contact=fact, **{name: tables.read(name) for name in stored})


def named_fact(star: Star) -> DataFrame:
    """The contact fact with the names of its agent and reason in place of their keys."""
    columns = [c for c in dims.FACT_CONTACT_COLUMNS if not c.endswith("_key")]
    at = columns.index("csat")
    return star.named_contacts(["agent_name", "service", "reason"]).select(
        *columns[:at], "agent_name", "service", "reason", *columns[at:])
