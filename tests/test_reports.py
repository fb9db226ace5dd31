"""Reports, cards and audits over a few built rows: second surveys and reasons, contacts
without an agent, a shift without clock-out and one on a day without contacts."""

import datetime

import pytest

from deskpulse.operators.graph import connected_components
from deskpulse.plans import measures, reports, warehouse
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.sources.tables import read_csv_table, write_csv_table

ROWS = {
    "contact_log": [
        (1, 7, "1/1/2025", "09:00", "09:01", "09:11", "Chat", "Ana"),
        (2, 7, "01/01/2025", "10:00:00", "10:00:30", "10:05:30", "Chat", "Ana"),
        (3, 8, "2/1/2025", "11:00", "11:02", "11:12", "Email", "Bea"),
        (4, None, "3/1/2025", None, None, None, "Chat", None),
    ],
    "contact_reasons": [(1, "Plumbing", "Leak"), (2, "Plumbing", "Leak"), (2, "Gas", "Leak"), (3, "Gas", None)],
    "survey_responses": [(1, "5.0"), (1, "3"), (3, None), (99, "1.0")],
    "shift_log": [
        ("Ana", "1/1/2025", "08:00", "17:00", "00:20", "00:20", "00:00", "00:00", "00:00"),
        ("Ana", "5/1/2025", "09:00", "-", "-", "-", "-", "-", "-"),
        ("Bea", "2/1/2025", "08:00", "16:00", "00:00", "00:00", "00:00", "00:00", "00:30"),
        (None, "2/1/2025", "08:00", "16:00", "-", "-", "-", "-", "-"),
    ],
    "team_roster": [("Ana", "Chat", "08:00"), ("Bea", "Email", "08:00"), ("Old", "Chat", None)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("desk")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
        write_csv_table(spark.createDataFrame(rows, RAW_SCHEMAS[name]), f"{root}/csv/{name}")
    return str(root)


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def labels(df, *keys):
    return {tuple(r[k] for k in keys): r["share_label"] for r in df.collect()}


def test_overview_tabs(spark, folder):
    assert rows_of(reports.overview_report(spark, folder)) == {(6, 4, "00:08:00", "00:01:00", 4.0)}
    assert rows_of(reports.overview_by_agent(spark, folder)) == {
        ("Ana", 4, 2, "00:07:30", "00:00:45", 4.0, 2.0, "4 (66.7%)"),
        ("Bea", 1, 1, "00:10:00", "00:02:00", None, 1.0, "1 (16.7%)"),
        (None, 1, 1, None, None, None, 1.0, "1 (16.7%)"),
    }
    assert labels(reports.overview_by_reason(spark, folder), "reason") == {("Leak",): "4 (66.7%)", (None,): "2 (33.3%)"}
    assert labels(reports.channel_report_by_reason(spark, folder), "channel", "reason") == {
        ("Chat", "Leak"): "4 (80.0%)", ("Chat", None): "1 (20.0%)", ("Email", None): "1 (100.0%)"}
    assert labels(reports.channel_report_by_agent(spark, folder), "channel", "agent_name") == {
        ("Chat", "Ana"): "4 (80.0%)", ("Chat", None): "1 (20.0%)", ("Email", "Bea"): "1 (100.0%)"}


@pytest.mark.parametrize("filters, expected", [
    ({"agent_name": ["Ana"]}, {("Ana",): "4 (66.7%)"}),  # a share's total ignores the selected agents
    ({"agent_name": [None]}, {(None,): "1 (16.7%)"}),
    ({"service": ["Gas"]}, {("Ana",): "1 (100.0%)"}),
    ({"cal_date": [datetime.date(2025, 1, 2)]}, {("Bea",): "1 (100.0%)"}),
])
def test_filtered_overview(spark, folder, filters, expected):
    assert labels(reports.overview_by_agent(spark, folder, filters), "agent_name") == expected


def test_adherence_tab(spark, folder):
    rates = lambda filters=None: {tuple(r)[:4] for r in reports.adherence_by_agent(spark, folder, filters).collect()}
    assert rates() == {("Ana", 0.5, 1 / 3, 1), ("Bea", 0.0, 1 / 3, 1)}
    assert rates({"agent_name": ["Ana"]}) == {("Ana", 0.5, 1 / 3, 1)}
    assert rates({"year": [2025]}) == {("Ana", 1.0, 0.5, 0), ("Bea", 0.0, 0.5, 1)}  # dates without contacts drop out
    hours = {r["agent_name"]: (r["shift_hours"], r["tech_failure_share"]) for r in reports.adherence_by_agent(spark, folder).collect()}
    assert hours == {"Ana": (0.0, 0.0), "Bea": (8.0, 0.0625)}
    summary = lambda filters=None: tuple(reports.adherence_summary(spark, folder, filters).first())[:5]
    assert summary() == (1 / 3, 0.5, 0.0, None, 0.0625)
    assert summary({"agent_name": ["Ana"]}) == (1 / 3, 0.5, None, None, 0.0)
    assert summary({"agent_channel": ["Chat"]}) == (1 / 3, 0.5, 0.0, None, 0.0)


def test_cross_filters(spark, folder):
    assert rows_of(reports.calendar_filtered_report(spark, folder)) == {(6, 4, "00:08:00", 4.0, 0.5, 1, 17.0)}
    assert rows_of(reports.cross_filtered_report(spark, folder)) == {("Ana", 3, 1, 1.0), ("Bea", 0, 1, 0.0), (None, 0, 1, 0.0)}


def test_cards(spark, folder):
    assert rows_of(measures.agent_adherence_card(spark, folder)) == {("Ana", 0.5), ("Bea", 0.0), (None, None)}
    assert rows_of(measures.agent_csat_card(spark, folder)) == {("Ana", 4.0), ("Bea", None), (None, None)}
    assert rows_of(measures.team_adherence(spark, folder)) == {("Ana", 1 / 3), ("Bea", 1 / 3)}
    assert rows_of(measures.team_daily_contacts(spark, folder)) == {("Chat", 1.5), ("Email", 1.0)}


def test_audits(spark, folder):
    assert rows_of(warehouse.primary_key_audit(spark, folder)) == {("fact_contact", "1", 2), ("fact_contact", "2", 2)}
    assert rows_of(warehouse.foreign_key_audit(spark, folder)) == {("survey_responses.contact_id", "99", 1)}
    assert {r["n_bad"] for r in warehouse.column_contract_audit(spark, folder).collect()} == {0}
    assert [tuple(r)[:3] for r in warehouse.fact_shift(spark, folder).orderBy("shift_id").collect()] == [
        (1, datetime.date(2025, 1, 1), 28800), (2, datetime.date(2025, 1, 2), 28800), (1, datetime.date(2025, 1, 5), 32400)]


def test_stored_star_gives_the_same_reports(spark, folder, tmp_path):
    counts = rows_of(warehouse.warehouse_build(spark, f"{folder}/csv", str(tmp_path), csv=True))
    assert counts == {("dim_agent", 2), ("dim_reason", 3), ("dim_customer", 2), ("dim_calendar", 3), ("fact_contact", 6), ("fact_shift", 3)}
    star = warehouse.read_published_star(spark, str(tmp_path), folder)
    for name, job in reports.DASHBOARD_REPORTS.items():
        assert rows_of(job(star)) == rows_of(getattr(reports, name)(spark, folder)), name


def test_bad_csv_line_fails(spark, tmp_path):
    (tmp_path / "part.csv").write_text("contact_id,csat\n1,4.0\n2\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_table(spark, str(tmp_path), "survey_responses").collect()


def test_long_chain_is_one_component(spark):
    edges = spark.range(400).selectExpr("id as src", "id + 1 as dst")
    found = connected_components(edges, spark.range(401).withColumnRenamed("id", "node"))
    assert {tuple(r)[1:] for r in found.collect()} == {(0, 401)}
