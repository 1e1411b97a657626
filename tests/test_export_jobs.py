"""Export-file jobs against their reference SQL, plus save-mode and round-trip checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setpoint.plans import export_jobs as jobs
from setpoint.plans import export_jobs_sql as sql
from setpoint.session import work_folder
from setpoint.sources.export_lines import classify_export_lines
from tests.conftest import assert_same_rows, duck_for, duck_rows, sf_dir, spark_rows

CASES = [
    (jobs.match_csv_typed_read, sql.MATCH_CSV_TYPED_READ_SQL),
    (jobs.match_csv_quarantine, sql.MATCH_CSV_QUARANTINE_SQL),
    (jobs.match_fraction_report, sql.MATCH_FRACTION_REPORT_SQL),
    (jobs.clean_match_report, sql.CLEAN_MATCH_REPORT_SQL),
    (jobs.total_sets_report, sql.TOTAL_SETS_REPORT_SQL),
    (jobs.match_count_report, sql.MATCH_COUNT_REPORT_SQL),
    (jobs.sets_distribution_export, sql.SETS_DISTRIBUTION_EXPORT_SQL),
    (jobs.team_matches_export, sql.TEAM_MATCHES_EXPORT_SQL),
    (jobs.league_table_export, sql.LEAGUE_TABLE_EXPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, reference):
    folder = sf_dir(sf)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck_for(folder), reference))


# Made-up export lines for the test: a valid file, a file with two header names
# swapped, and malformed records of each kind.
HEADER = ",".join(["Date", "Team_1", "Team_2"] + [f"c{i}" for i in range(41)])


def _record(team_1: str, t1_score: str = "3", extra: str = "") -> str:
    from setpoint.schema import MATCH_FIELDS

    values = []
    for name, kind in MATCH_FIELDS:
        if name == "Team_1":
            values.append(team_1)
        elif name == "T1_Score":
            values.append(t1_score)
        elif kind == "INT":
            values.append("1")
        else:
            values.append("45%")
    return ",".join(values) + extra


def test_line_classification_on_built_rows(spark):
    from setpoint.schema import MATCH_HEADER

    swapped = MATCH_HEADER.replace("Team_1,Team_2", "Team_2,Team_1")
    rows = [
        ("a.csv", 1, MATCH_HEADER),
        ("a.csv", 2, _record("Alpha")),
        ("a.csv", 3, _record('"Quoted, ""Club"""')),
        ("a.csv", 4, ""),
        ("a.csv", 5, _record("Alpha", extra=",9")),
        ("a.csv", 6, _record('"Open quote')),
        ("a.csv", 7, _record("Alpha", t1_score="3.0")),
        ("a.csv", 8, _record("Alpha", t1_score="99999999999")),
        ("a.csv", 9, _record("Alpha", t1_score="-2")),
        ("b.csv", 1, swapped),
        ("b.csv", 2, _record("Beta")),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): (r.reason, r.Team_1, r.T1_Score) for r in classify_export_lines(lines).collect()}
    assert got[("a.csv", 2)] == (None, "Alpha", 3)
    assert got[("a.csv", 3)] == (None, 'Quoted, "Club"', 3)
    assert ("a.csv", 4) not in got
    assert got[("a.csv", 5)][0] == "fields"
    assert got[("a.csv", 6)][0] == "fields"
    assert got[("a.csv", 7)][0] == "integer"
    assert got[("a.csv", 8)][0] == "integer"
    assert got[("a.csv", 9)] == (None, "Alpha", -2)
    assert got[("b.csv", 2)][0] == "header"


def test_every_data_line_lands_in_exactly_one_output(spark):
    folder = sf_dir("odd")
    typed = jobs.match_csv_typed_read(spark, folder).select("file_name", "line_no")
    quarantined = jobs.match_csv_quarantine(spark, folder).select("file_name", "line_no")
    lines = spark.read.parquet(f"{folder}/match_files.parquet").where("line_no > 1 AND line <> ''")
    assert typed.intersect(quarantined).count() == 0
    assert typed.count() + quarantined.count() == lines.count()


def test_create_export_fails_on_existing_folder_and_overwrite_replaces(spark):
    folder = sf_dir("sf0.001")
    target = work_folder(spark, "test-export")
    first = jobs.sets_distribution_export(spark, folder, target=target)
    assert first.agg(F.sum("Matches")).first()[0] == jobs.match_count_report(spark, folder).first()[0]
    with pytest.raises(Exception):
        jobs.sets_distribution_export(spark, folder, target=target)
    league_target = work_folder(spark, "test-league")
    jobs.league_table_export(spark, folder, target=league_target)
    again = jobs.league_table_export(spark, folder, target=league_target)
    totals = again.agg(F.sum("Sets_Won"), F.sum("Sets_Lost"), F.sum("Points_Won"), F.sum("Points_Lost")).first()
    assert totals[0] == totals[1] and totals[2] == totals[3]
