"""Merged contacts and matched surveys over small built feeds."""

from datetime import date
from decimal import Decimal

from deskpulse.session import new_work_dir
from deskpulse.sources import parts
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.streaming import upsert
from deskpulse.streaming.contacts import read_matched_scores, survey_stream_match


def contact(i, ended="10:00:00"):
    return (i, 7, "1/2/2024", "9:00", "9:10", ended, "Chat", "Ana")


def test_merge_rewrites_touched_parts_only(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_IDS", 10)
    files = {"a": [contact(1), contact(12)], "b": [contact(12, "11:00"), contact(12, None), contact(25)]}
    results = []
    for order in ("ab", "ba"):
        root = new_work_dir(spark, "merge")
        builds = []
        for name in order + order:
            rows = spark.createDataFrame(files[name], RAW_SCHEMAS["contact_log"]).selectExpr("*", f"'{name}' AS source_file")
            merged = upsert.merge_batch(spark, root, rows)
            assert merged == (len(builds) < 2)
            builds.append(upsert.open_current(spark, root).pieces["contacts"])
        untouched = {"ab": 0, "ba": 2}[order]
        assert builds[0][untouched] == builds[1][untouched] and builds[0][1] != builds[1][1]
        results.append(sorted((r["contact_id"], r["ended_at"], r["versions"]) for r in upsert.read_current(spark, root).collect()))
    assert results == [[(1, "10:00:00", 1), (12, "11:00", 3), (25, "10:00:00", 1)]] * 2


def test_surveys_match_whichever_side_lands_first(spark):
    work = new_work_dir(spark, "match")

    def land(table, folder, rows):
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{work}/{folder}")

    def match():
        survey_stream_match(spark, f"{work}/contacts", f"{work}/surveys", f"{work}/out", f"{work}/checkpoint")
        return sorted(map(tuple, read_matched_scores(spark, f"{work}/out").collect()), key=str)

    land("survey_responses", "surveys", [(1, "4.0"), (9, "1.0")])
    land("contact_log", "contacts", [contact(2)])
    assert match() == []
    land("contact_log", "contacts", [contact(1)])
    land("survey_responses", "surveys", [(2, None), (2, "5")])
    day = date(2024, 2, 1)
    assert match() == [(1, day, "Chat", Decimal("4.0")), (2, day, "Chat", Decimal("5.0")), (2, day, "Chat", None)]
    # the same files read again, as after a lost checkpoint, add no pair
    survey_stream_match(spark, f"{work}/contacts", f"{work}/surveys", f"{work}/out", f"{work}/checkpoint-2")
    assert len(match()) == 3
