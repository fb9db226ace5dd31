"""Staffing jobs and the clean contact fact over small built tables, counted second by second."""

import random
from datetime import date
from decimal import Decimal

import pytest

from deskpulse.functions.channels import tidy_channel
from deskpulse.operators.intervals import by_hour, open_spans
from deskpulse.plans import clean_fact
from deskpulse.session import new_work_dir
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.sources.tables import RAW_TABLES
from deskpulse.sources.tablestore import BrokenKey, TableStore


def test_open_spans_match_every_second(spark):
    draw = random.Random(8)
    span = lambda: (draw.choice(["a", "b", None]), *(draw.choice([None, *range(60)]) for _ in range(2)))
    sides = {"left": [span() for _ in range(60)] * 2, "right": [span() for _ in range(60)] + [("c", 5, 9)]}
    frames = {name: spark.createDataFrame(rows, "agent string, s long, e long") for name, rows in sides.items()}
    want = {}
    for agent in ("a", "b", "c", None):
        for t in range(60):
            count = [sum(a == agent and None not in (s, e) and s <= t < e for a, s, e in rows) for rows in sides.values()]
            if any(count):
                want[agent, t] = tuple(count)
    got = {}
    for r in open_spans(frames, ["agent"], "s", "e").collect():
        assert r["s"] < r["e"]
        for t in range(r["s"], r["e"]):
            assert (r["agent"], t) not in got
            got[r["agent"], t] = (r["left"], r["right"])
    assert got == want


def test_seconds_of_each_hour(spark):
    rows = [(0, 3600), (3599, 7201), (7200, 7200), (9000, 8000), (None, 5), (5, None), (86000, 86400)]
    got = by_hour(spark.createDataFrame(rows, "s long, e long"), "s", "e").select("s", "hour", "seconds").collect()
    assert sorted(map(tuple, got)) == [(0, 0, 3600), (3599, 0, 1), (3599, 1, 3600), (3599, 2, 1), (86000, 23, 400)]


def test_channel_spellings(spark):
    texts = ["WhatsApp", " chat\t", "E-mail", "e mail", "Phone ", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(tidy_channel("t")).collect()
    assert [r[0] for r in got] == ["Whatsapp", "Chat", "Email", "Email", "Phone ", "", None]


def store_tables(spark, **tables):
    folder = new_work_dir(spark, "raw")
    for name in RAW_TABLES:
        spark.createDataFrame(tables.get(name, []), RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


CONTACTS = [
    (1, 7, "1/2/2024", "9:00", "9:10", "9:30", "E-mail", " José "), (1, 7, "1/2/2024", "9:00", "9:10", "9:40", "e-mail", "JOSÉ"),
    (2, None, None, None, None, None, None, None), (2, None, None, None, None, None, None, None),
    (3, 8, "3/2/2024", "9:00", "8:59", "9:30", "Fax", "Ana -> Bea"),
]


def test_clean_fact_has_one_row_a_contact(spark):
    reasons = [(1, None, "Late"), (1, "Plumbing", "Leak"), (1, "Plumbing", "Leak"), (2, "Garden", None), (9, "Garden", "Hedge")]
    surveys = [(1, "5.04"), (1, "0.95"), (1, "4.25"), (1, "4.3"), (2, None), (3, "10.0"), (9, "3")]
    folder = store_tables(spark, contact_log=CONTACTS, contact_reasons=reasons, survey_responses=surveys)
    got = sorted(map(tuple, clean_fact.clean_contact_fact(spark, folder, new_work_dir(spark, "clean")).collect()))
    assert got == [
        (1, 7, date(2024, 2, 1), "Email", "josé", "Plumbing", "Leak", Decimal("4.3"), 600, 1800),
        (2, None, None, None, None, "Garden", None, None, None, None),
        (3, 8, date(2024, 2, 3), "Fax", "ana -> bea", None, None, None, -60, 1860),
    ]


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_a_broken_key_is_not_published(spark, ids):
    store = TableStore(spark, new_work_dir(spark, "keys"))
    good = store.new_build_id()
    store.write_table(good, "facts", spark.range(3))
    store.publish("facts", good, ["facts"], keys={"facts": "id"})
    bad = store.new_build_id()
    store.write_table(bad, "facts", spark.createDataFrame([(i,) for i in ids], "id long"))
    with pytest.raises(BrokenKey):
        store.publish("facts", bad, ["facts"], keys={"facts": "id"})
    assert store.current_build("facts") == good
