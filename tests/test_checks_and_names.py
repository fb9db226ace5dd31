"""Audits that must fail, estimates against exact values, and spellings of names, over small built tables."""

import unicodedata
from collections import defaultdict


from deskpulse.plans import trends, warehouse
from deskpulse.session import new_work_dir
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.sources.tables import RAW_TABLES
from deskpulse.sources.tablestore import TableStore

# Made-up rows; each bad value breaks one rule.
GOOD_CONTACT = (1, 7, "1/2/2024", "9:00", "9:10", "9:30", "Chat", "Ana")
BAD = {
    "contact_log": [GOOD_CONTACT, (2, 7, "30/2/2024", "9:00", "9h10", "25:00", "x" * 51, "é" * 101),
                    (3, 7, "2024-02-01", "24:00:00", None, "9:60", None, "é" * 100), (3, 8, None, "24:00", "-", "9:05:07", "x" * 50, None)],
    "contact_reasons": [(1, "s" * 151, "r" * 150), (1, None, "r" * 151)],
    "survey_responses": [(1, "4.25"), (1, "five"), (1, "99.96"), (1, "4.2500000000"), (1, None)],
    "shift_log": [("Ana", "32/1/2024", "-", "--", "0:10", "0:10", "", "-", "-")],
}
BROKEN = {
    "contact_log.contact_date.not_date": 2, "contact_log.started_at.not_time": 2, "contact_log.ended_at.not_time": 2,
    "contact_log.queued_at.not_time": 1, "contact_log.channel.too_long": 1, "contact_log.agent_name.too_long": 1,
    "contact_log.contact_id.duplicate": 2, "contact_reasons.service.too_long": 1, "contact_reasons.reason.too_long": 1,
    "survey_responses.csat.not_decimal": 2, "survey_responses.csat.too_long": 1, "shift_log.log_date.not_date": 1,
    "shift_log.clock_out.not_time": 1, "shift_log.personal.not_time": 1,
}


def store_tables(spark, tables):
    folder = new_work_dir(spark, "raw")
    for name in RAW_TABLES:
        spark.createDataFrame(tables.get(name, []), RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_broken_rows_stop_the_build(spark):
    folder, target = store_tables(spark, BAD), new_work_dir(spark, "gate")
    checks = {r["check"]: (r["n_bad"], r["passed"]) for r in warehouse.load_quality_gate(spark, folder, target).collect()}
    assert {name: n for name, (n, _) in checks.items() if n} == BROKEN
    assert all(passed == (n == 0) for n, passed in checks.values())
    audit = {f"{r['table_name']}.{r['column_name']}.{r['rule']}": r["n_bad"] for r in warehouse.column_contract_audit(spark, folder).collect()}
    assert audit == {name: n for name, (n, _) in checks.items() if not name.endswith(".duplicate")}
    held = TableStore(spark, f"{target}/quarantine")
    found = defaultdict(int)
    for table in BAD:
        for row in held.read("quarantine", table).collect():
            found[row["check"]] += 1
    assert found == BROKEN
    assert TableStore(spark, f"{target}/warehouse").current_build("star") is None


def test_sound_rows_pass_the_gate(spark):
    target = new_work_dir(spark, "gate")
    checks = warehouse.load_quality_gate(spark, store_tables(spark, {"contact_log": [GOOD_CONTACT]}), target)
    assert checks.where("NOT passed").count() == 0
    assert TableStore(spark, f"{target}/warehouse").read("star", "fact_contact").count() == 1


def test_quantiles_and_distinct_counts_lie_near_exact_ones(spark):
    log = [(i, i % 997, f"{i % 5 + 1}/1/2024", "0:00", "0:01", f"{i * i % 20 + 1}:{i % 60:02d}", "Chat" if i % 3 else None, "Ana") for i in range(6000)]
    folder = store_tables(spark, {"contact_log": log})
    seconds = lambda text: sum(int(part) * 60**place for part, place in zip(text.split(":"), (2, 1)))
    for row in trends.handle_time_quantiles(spark, folder).collect():
        exact = sorted(seconds(r[5]) - seconds(r[4]) for r in log if r[6] == row["channel"])
        assert row["n"] == len(exact) and row["wait_p50"] == row["wait_p99"] == 60
        for name, p in (("handle_p50", 0.5), ("handle_p90", 0.9), ("handle_p99", 0.99)):
            at = [i + 1 for i, value in enumerate(exact) if value == row[name]]
            assert at[0] - 0.01 * len(exact) <= p * len(exact) <= at[-1] + 0.01 * len(exact)
    for row in trends.approx_monthly_customers(spark, folder).collect():
        exact = {r[1] for r in log if r[6] == row["channel"]}
        assert abs(row["customers"] - len(exact)) <= 0.05 * len(exact) and row["rows"] == sum(r[6] == row["channel"] for r in log)


def test_spellings_meet_in_one_name(spark):
    contact = lambda i, name: (*GOOD_CONTACT[:7], name)
    decomposed = unicodedata.normalize("NFD", "José")
    names = {"contact_log": ["José", " JOSÉ ", decomposed, "José", "Transferred: José > Ana", None], "shift_log": [decomposed, "Bea"], "team_roster": ["José "]}
    folder = store_tables(spark, {
        "contact_log": [contact(i, name) for i, name in enumerate(names["contact_log"])],
        "shift_log": [(name, "1/1/2024", *["-"] * 7) for name in names["shift_log"]],
        "team_roster": [(name, "Chat", None) for name in names["team_roster"]]})
    got = {tuple(r) for r in trends.agent_name_reconciliation(spark, folder).collect()}
    assert got == {("josé", 4, 4, 1, 1), ("bea", 1, 0, 1, 0)}


def test_transfers_join_agents_into_groups(spark):
    names = ["Transferred: Ana > Bea", "Transferred: Cleo > Bea > Dan", "Transferred: Eve > Flo", "Gil", None]
    folder = store_tables(spark, {"contact_log": [(*GOOD_CONTACT[:7], name) for name in names]})
    groups = defaultdict(set)
    for row in trends.transfer_components(spark, folder).collect():
        groups[row["component"]].add(row["agent_name"])
    assert sorted(map(sorted, (g for g in groups.values() if len(g) > 1))) == [["Ana", "Bea", "Cleo", "Dan"], ["Eve", "Flo"]]
