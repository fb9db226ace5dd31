"""The nightly chain over small built exports, some with made-up faults."""

import json

import pytest

from deskpulse.operators.star import Star
from deskpulse.plans import nightly, reports
from deskpulse.session import new_work_dir
from test_deliveries import NEW, OLD, raw, rows

# Made-up rows that each break a rule of their columns.
BAD = {
    "contact_log": [(5, 7, "31/2/2024", "9:00", "9:10", "25:00", "Chat", "Zoe"), (6, 7, "1/2/2024", "9:00", "9:10", "9:30", "Chat", "Z" * 101)],
    "contact_reasons": [(1, "Plumbing", "L" * 151)],
    "survey_responses": [(1, "good")],
    "shift_log": [("Zoe", "1/2/2024", "nine", "17:00", *["0:00"] * 5)],
    "team_roster": [],
}
BOTH = {name: OLD[name] + BAD[name] for name in OLD}


@pytest.mark.parametrize("nights", [{"a": BOTH, "b": NEW, "c": NEW}, {"c": NEW, "b": NEW, "a": BOTH}])
def test_nights_add_up_to_all_good_rows(spark, nights):
    root = new_work_dir(spark, "nightly")
    for night, export in nights.items():
        assert nightly.run_night(spark, raw(spark, export), root, night)
    star = Star(raw(spark, OLD, NEW, NEW))
    for name, report in reports.DASHBOARD_REPORTS.items():
        assert rows(nightly.read_report(spark, root, name)) == rows(report(star)), name

    log = {(r["night"], r["table_name"]): tuple(r)[2:] for r in nightly.read_record(spark, root, "run_log").collect()}
    assert log == {(n, t): (len(e[t]), len(BAD[t]) * (n == "a"), len(e[t]) - len(BAD[t]) * (n == "a")) for n, e in nights.items() for t in e}
    aside = nightly.read_record(spark, root, "set_aside").where("table_name = 'contact_log'").collect()
    assert {json.loads(r["row"])["contact_id"]: r["broken_rules"] for r in aside} == {
        5: ["contact_date.not_date", "ended_at.not_time"], 6: ["agent_name.too_long"]}

    made = nightly.TableStore(spark, f"{root}/reports").current_build("reports")
    assert not nightly.run_night(spark, raw(spark, BOTH), root, "a")
    assert nightly.TableStore(spark, f"{root}/reports").current_build("reports") == made


def test_reports_missed_by_a_stop_are_made_by_the_next_run(spark, monkeypatch):
    root = new_work_dir(spark, "nightly")
    with monkeypatch.context() as broken:
        broken.setattr(nightly, "read_delivered_star", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.run_night(spark, raw(spark, OLD), root, "a")
    assert not nightly.run_night(spark, raw(spark, OLD), root, "a")
    want = reports.channel_report_by_agent_of(Star(raw(spark, OLD)))
    assert rows(nightly.read_report(spark, root, "channel_report_by_agent")) == rows(want)
