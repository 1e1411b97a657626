"""Reading match files with Spark's CSV reader; the lines are made up for these tests."""

from __future__ import annotations

import pytest

from setpoint.schema import MATCH_HEADER, MATCH_SCHEMA
from setpoint.sources.csv_files import read_matches

COLUMNS = MATCH_HEADER.split(",")
MATCHES = [
    {"Date": "05.10.2019", "Team_1": '"Volley, ""Skra"""', "Team_2": " ŁÓDŹ ", "T1_Score": "3", "T1_Srv_Eff": "-8%", "Winner": "1"},
    {"Date": "TBD", "Team_1": "Resovia", "T1_Score": "0", "T1_Srv_Eff": '"52,5%"'},
]
WANTED = [("05.10.2019", 'Volley, "Skra"', " ŁÓDŹ ", 3, "-8%", 1), ("TBD", "Resovia", None, 0, "52,5%", None)]


def write_file(path, header=COLUMNS):
    path.parent.mkdir()
    lines = [",".join(header)] + [",".join(match.get(c, "") for c in COLUMNS) for match in MATCHES]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


@pytest.mark.parametrize("infer", [False, True])
def test_quoted_names_come_back_whole(spark, tmp_path, infer):
    write_file(tmp_path / "season" / "a.csv")
    write_file(tmp_path / "next season" / "b.csv")
    read = read_matches(spark, str(tmp_path), infer=infer)
    assert read.columns == MATCH_SCHEMA.fieldNames()
    rows = read.select("Date", "Team_1", "Team_2", "T1_Score", "T1_Srv_Eff", "Winner").collect()
    assert sorted(map(tuple, rows)) == sorted(2 * WANTED, key=lambda row: row[0])


def test_reordered_header_fails_instead_of_swapping_columns(spark, tmp_path):
    write_file(tmp_path / "season" / "a.csv", [COLUMNS[0], COLUMNS[2], COLUMNS[1], *COLUMNS[3:]])
    with pytest.raises(Exception, match="header"):
        read_matches(spark, str(tmp_path)).collect()
    assert read_matches(spark, str(tmp_path), infer=True).columns[1:3] == ["Team_2", "Team_1"]
