"""A warehouse loaded delivery by delivery over small built exports."""

import pytest

from deskpulse.operators.measures import contact_frame
from deskpulse.operators.star import Star
from deskpulse.plans import deliveries, reports
from deskpulse.session import new_work_dir
from deskpulse.sources import parts
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.sources.tables import RAW_TABLES, RawTables

OLD = {
    "contact_log": [(1, 7, "1/2/2024", "9:00", "9:10", "9:30", "Chat", "Zoe"), (2, 7, "1/2/2024", "9:00", None, "9:30", "Email", None),
                    (15, None, None, "9:00", "9:01", "9:02", "Chat", "Bea"), (15, None, None, "9:00", "9:01", "9:02", "Chat", "Bea")],
    "contact_reasons": [(1, "Plumbing", "Leak"), (21, "Plumbing", "Late")],
    "survey_responses": [(1, "4.0"), (22, "2.5")],
    "shift_log": [("Zoe", "1/2/2024", "9:00", "17:00", *["0:00"] * 5)],
    "team_roster": [("Zoe", "Chat", "9:00")],
}
NEW = {
    "contact_log": [(21, 8, "2/2/2024", "9:00", "9:10", "9:30", "Chat", "Ada"), (22, 7, "1/2/2024", "9:00", "9:10", "9:30", "Chat", "Zoe")],
    "contact_reasons": [(1, "Garden", None), (2, "Garden", "Hedge"), (2, "Plumbing", "Leak")],
    "survey_responses": [(1, "5"), (99, "1")],
    "shift_log": [("Eve", "1/1/2024", "9:00", "-", *["-"] * 5), (None, "1/1/2024", "-", "-", *["-"] * 5)],
    "team_roster": [("Bea", "Email", None), ("Ada", "Chat", "8:00")],
}


def raw(spark, *sets):
    return RawTables(**{name: spark.createDataFrame([r for s in sets for r in s[name]], RAW_SCHEMAS[name]) for name in RAW_TABLES})


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def keys(star, table, key):
    return {tuple(r[c] for c in r.__fields__ if c != key and c in ("agent_name", "service", "reason")): r[key] for r in getattr(star, table).collect()}


@pytest.mark.parametrize("order", [(OLD, NEW), (NEW, OLD)])
def test_deliveries_add_up_to_a_full_build(spark, monkeypatch, order):
    monkeypatch.setattr(parts, "PART_IDS", 10)
    target = new_work_dir(spark, "deliveries")
    assert deliveries.load_delivery(spark, raw(spark, order[0]), target)
    before = deliveries.read_delivered_star(spark, target)
    first_keys = [keys(before, "dim_agent", "agent_key"), keys(before, "dim_reason", "reason_key")]
    held = deliveries.open_warehouse(spark, target).pieces["fact_contact"]
    assert deliveries.load_delivery(spark, raw(spark, order[1]), target)

    star, full = deliveries.read_delivered_star(spark, target), Star(raw(spark, OLD, NEW))
    assert rows(deliveries.named_fact(star)) == rows(deliveries.named_fact(full))
    last_keys = [keys(star, "dim_agent", "agent_key"), keys(star, "dim_reason", "reason_key")]
    for first, last in zip(first_keys, last_keys):
        assert first.items() <= last.items() and sorted(last.values()) == list(range(1, len(last) + 1))
    for table in ("dim_customer", "dim_calendar"):
        assert rows(getattr(star, table)) == rows(getattr(full, table))
    about = ["agent_name", "agent_channel", "scheduled_in_s"]
    assert rows(star.dim_agent.select(about)) == rows(full.dim_agent.select(about))
    shifts = ["agent_name", "shift_date", "clock_in_s", "clock_out_s"]
    assert rows(star.named_shifts().select(shifts)) == rows(full.named_shifts().select(shifts))
    assert rows(star.fact_shift.select("shift_id")) == ["(1,)", "(2,)"]
    assert rows(reports.overview_by_agent_of(star)) == rows(reports.overview_by_agent_of(full))

    now = deliveries.open_warehouse(spark, target)
    if order[0] is OLD:  # nothing new came for contacts 10 to 19
        assert now.pieces["fact_contact"][1] == held[1] and now.pieces["fact_contact"][0] != held[0]
    for again in order:
        assert not deliveries.load_delivery(spark, raw(spark, again), target)
    assert deliveries.open_warehouse(spark, target).pieces == now.pieces

    now.compact(most_pieces=1)
    packed = deliveries.open_warehouse(spark, target)
    assert all(len(builds) == 1 for table in packed.pieces.values() for builds in table.values())
    assert rows(deliveries.named_fact(deliveries.read_delivered_star(spark, target))) == rows(deliveries.named_fact(full))


def test_tables_dealt_by_slices_are_joined_as_they_lie(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_IDS", 10)
    ids = [(0,), (9,), (9,), (10,), (25,), (-3,), (None,)]
    left, right = (parts.by_slice(spark.createDataFrame(ids, "contact_id long"), "contact_id") for _ in range(2))
    both = left.join(right.hint("merge"), ["_task", "contact_id"], "left")
    assert both._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert sorted(str(r["contact_id"]) for r in both.collect()) == sorted(["0", *["9"] * 4, "10", "25", "-3", "None"])


def test_the_fact_is_stored_as_it_was_joined_and_marked(spark, monkeypatch):
    dealt_again, write = [], parts._write_by_part
    monkeypatch.setattr(parts, "_write_by_part", lambda rows, path: (dealt_again.append(path), write(rows, path)))
    target = new_work_dir(spark, "deliveries")
    assert deliveries.load_delivery(spark, raw(spark, OLD), target)
    assert not [path for path in dealt_again if "/fact_contact/" in path]
    frame = contact_frame(deliveries.read_delivered_star(spark, target), ["channel"])
    assert "Window" not in frame._jdf.queryExecution().executedPlan().toString()
    assert rows(frame.select("contact_id", "_repeated")) == ["(1, False)", "(15, True)", "(15, True)", "(2, False)"]


def test_a_load_that_stops_leaves_no_trace(spark, monkeypatch):
    target = new_work_dir(spark, "deliveries")
    assert deliveries.load_delivery(spark, raw(spark, OLD), target)
    want = rows(deliveries.named_fact(deliveries.read_delivered_star(spark, target)))
    with monkeypatch.context() as broken:
        broken.setattr(parts.PartedTables, "replace", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.load_delivery(spark, raw(spark, NEW), target)
    assert rows(deliveries.named_fact(deliveries.read_delivered_star(spark, target))) == want
    assert deliveries.load_delivery(spark, raw(spark, NEW), target)


def test_an_empty_delivery(spark):
    target = new_work_dir(spark, "deliveries")
    nothing = {name: [] for name in RAW_TABLES}
    assert deliveries.load_delivery(spark, raw(spark, nothing), target)
    assert deliveries.read_delivered_star(spark, target).fact_contact.count() == 0
    assert deliveries.load_delivery(spark, raw(spark, OLD), target)
    assert deliveries.read_delivered_star(spark, target).fact_contact.count() == 4


# March as it was delivered first, with made-up faults, and as it should be.
FEBRUARY = {"contact_log": [(1, 7, "1/2/2024", "9:00", "9:10", "9:30", "Chat", "Zoe")], "contact_reasons": [(1, "Plumbing", "Leak")],
            "survey_responses": [(1, "4.0")], "shift_log": [("Zoe", "1/2/2024", "9:00", "17:00", *["0:00"] * 5)], "team_roster": [("Zoe", "Chat", "9:00")]}
FAULTY = {"contact_log": [(2, 666, "1/3/2024", "9:00", None, None, "Phone", "Ghost"), (3, 7, "2/3/2024", "9:00", "9:10", "9:30", "Chat", "Zoe")] * 2,
          "contact_reasons": [(2, "Ghost", None), (3, "Plumbing", "Leak")], "survey_responses": [(2, "1"), (2, "1")],
          "shift_log": [("Specter", "1/3/2024", "9:00", "17:00", *["0:00"] * 5)] * 2, "team_roster": []}
TRUE = {"contact_log": [(2, 8, "1/3/2024", "9:00", "9:05", "9:30", "Chat", "Bea"), (3, 7, "2/3/2024", "9:00", "9:10", "9:30", "Chat", "Zoe"),
                        (44, 9, "3/3/2024", "9:00", "9:10", "9:30", "Email", None)],
        "contact_reasons": [(2, "Garden", "Hedge"), (3, "Plumbing", "Leak")], "survey_responses": [(2, "5"), (44, None)],
        "shift_log": [("Bea", "1/3/2024", "9:00", "17:00", *["0:00"] * 5)], "team_roster": []}


def test_a_corrected_month_replaces_the_faulty_one(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_IDS", 10)
    target = new_work_dir(spark, "deliveries")
    assert deliveries.load_delivery(spark, raw(spark, FEBRUARY, FAULTY), target)
    before = keys(deliveries.read_delivered_star(spark, target), "dim_agent", "agent_key")
    assert deliveries.correct_month(spark, raw(spark, TRUE), target, "2024-03-01")
    star, full = deliveries.read_delivered_star(spark, target), Star(raw(spark, FEBRUARY, TRUE))
    assert rows(deliveries.named_fact(star)) == rows(deliveries.named_fact(full))
    for table in ("dim_customer", "dim_calendar"):
        assert rows(getattr(star, table)) == rows(getattr(full, table))
    for table, about in (("dim_agent", ["agent_name", "agent_channel"]), ("dim_reason", ["service", "reason"])):
        assert rows(getattr(star, table).select(about)) == rows(getattr(full, table).select(about))
    shifts = ["agent_name", "shift_date", "clock_in_s"]
    assert rows(star.named_shifts().select(shifts)) == rows(full.named_shifts().select(shifts))
    assert keys(star, "dim_agent", "agent_key")["Zoe",] == before["Zoe",]
    assert not deliveries.correct_month(spark, raw(spark, TRUE), target, "2024-03-01")
