"""A warehouse built from CSV exports that the test writes by hand."""

import os

import pytest

from deskpulse.operators.star import Star
from deskpulse.plans.warehouse import STAR_TABLES, warehouse_from_csv
from deskpulse.session import new_work_dir
from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.sources.tables import read_raw_csv
from deskpulse.sources.tablestore import TableStore

EXPORTS = {
    "contact_log": ['1,7,1/2/2024,9:00,9:10,9:30,Chat,"Ana, ""A"""', '1,7,1/2/2024,9:00,9:10,9:30,Chat,"Ana, ""A"""', "2,,,9:00,,9:30,Email,"],
    "contact_reasons": ['1,Plumbing,"two\nlines"', "1,,", "8,Garden,"],
    "survey_responses": ["1,4.0", "2,"],
    "shift_log": ["Bea,1/2/2024,9:00,-,-,-,-,-,-"],
    "team_roster": [],
}


@pytest.fixture
def folder(tmp_path):
    for name, lines in EXPORTS.items():
        os.mkdir(tmp_path / name)
        (tmp_path / name / "export.csv").write_text("\n".join([",".join(RAW_SCHEMAS[name].names), *lines, ""]))
    return tmp_path


def test_every_row_is_accounted_for(spark, folder):
    target = new_work_dir(spark, "csv")
    got = {(r["layer"], r["table_name"]): r["row_count"] for r in warehouse_from_csv(spark, f"file:{folder}", target).collect()}
    full = Star(read_raw_csv(spark, f"file:{folder}"))
    want = {("raw", name): len(lines) for name, lines in EXPORTS.items()}
    want |= {("star", name): table.count() for name, table in full.tables().items()}
    assert got == want and got["star", "fact_contact"] == 5
    for name in STAR_TABLES:
        stored = TableStore(spark, target).read("star", name)
        assert sorted(map(str, stored.collect())) == sorted(map(str, full.tables()[name].select(stored.columns).collect()))


@pytest.mark.parametrize("line", ["3", "3,5.0,x"])
def test_a_malformed_line_fails_the_load(spark, folder, line):
    path = folder / "survey_responses" / "export.csv"
    path.write_text(path.read_text() + line + "\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        warehouse_from_csv(spark, f"file:{folder}", new_work_dir(spark, "csv"))
