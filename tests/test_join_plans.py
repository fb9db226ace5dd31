"""Tables with a row per contact are never sent whole to the driver, however small their files are."""

import pytest

from deskpulse.operators.measures import contact_frame, with_repeats
from deskpulse.operators.star import Star
from deskpulse.plans import clean_fact, demand, measures, reports, trends, warehouse, workforce
from deskpulse.sources import tables
from deskpulse.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("plans")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


PLANS = {
    "agent_csat_card": measures.agent_csat_card,
    "channel_period_comparison": trends.channel_period_comparison,
    "fact_cardinality_check": warehouse.fact_cardinality_check,
    "fact_fill_check": warehouse.fact_fill_check,
    "overview_by_agent": lambda spark, folder: contact_frame(warehouse.load_star(spark, folder), ["agent_name"]),
}


@pytest.mark.parametrize("name", PLANS)
def test_contacts_are_joined_by_merging(spark, folder, name):
    plan = PLANS[name](spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 2 and "Broadcast" not in plan


def test_shifts_are_joined_by_merging(spark, folder):
    plan = warehouse.load_star(spark, folder).shift_rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


DEALT = {
    "foreign_key_audit": warehouse.foreign_key_audit,
    "service_level_by_month": workforce.service_level_by_month,
    "clean_contact_fact": lambda spark, folder: clean_fact.clean_contacts(tables.read_raw(spark, folder)),
    "customer_cases": demand.customer_cases,
    "repeat_contact_rate": trends.repeat_contact_rate,
    "overview_report": reports.overview_report,
}


@pytest.mark.parametrize("name", DEALT)
def test_ids_are_dealt_over_all_partitions(spark, folder, name):
    """Else Spark gathers as many ids in one task as fit in its target of bytes: tens of millions."""
    plan = DEALT[name](spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_marked_contacts_are_not_sorted_again(spark):
    fact = with_repeats(spark.createDataFrame([(1, "Chat"), (1, "Chat"), (2, "Chat")], "contact_id long, channel string"))
    star = Star(None, stored=True).with_tables(fact_contact=fact.localCheckpoint())
    frame = contact_frame(star, ["channel"])
    assert "Window" not in frame._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["_repeated"] for r in frame.collect()) == [False, True, True]


def test_large_exports_become_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_ROWS", 2)
    rows = spark.createDataFrame([(i, "5.0") for i in range(5)], RAW_SCHEMAS["survey_responses"]).coalesce(1)
    tables.write_csv_table(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("part-*.csv"))) == 3
    assert sorted(map(tuple, tables.read_csv_table(spark, str(tmp_path / "csv"), "survey_responses").collect())) == [(i, "5.0") for i in range(5)]
