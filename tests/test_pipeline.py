"""Ingest outcomes, typed values, keys, pivots and upserts on small hand-made files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import objects_frame
from millrace.plans import intake
from millrace.plans.ingest import Ingest
from millrace.operators.projection import project
from millrace.registry import Registry

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
RUN = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
CD = "Production Code,Unit ID,Column A Stage A,Column B Stage A,Column C Stage A,Column D Stage A"
AB = "Production Code,Parent ID,Child Position,Operator,Column A Stage A,Column B Stage A"
EF = "Production Code,Parent ID,Child Position,Comment,Column A Stage A,Column B Stage A,Column C Stage A"

# The CSV files below are made up for the tests; they are not plant exports.
CD001 = CD + """
CD001,U1,1,2,3,4
CD001,U1,1.0,2,3,4
CD001,U2,5,,7,8
cd001,U9,1,1,1,1
CD002,U3,9,10,11,12
"""
AB001 = """Production Code,Parent ID,C,D,E,F
AB001,P1,C1,O1,1,2
AB001,P1,ABCDEFG,O1,3,4
"""
EF001 = EF + """
EF001,P1,C1,Comment,1,2,3
EF001,P1,C1,Comment,3,4,5
EF001,P1,C1,test,3,6,9
EF001,P1,C2,TEST,1,1,1
"""


def run(spark, files, **kw):
    objs, lines = objects_frame(spark, files)
    return Ingest(objs, lines, Registry.default(), RUN, **kw)


def report(ing):
    return {r["source_file"]: r.asDict() for r in ing.report().collect()}


def test_file_outcomes(spark):
    body = "\nCD001,U1,1,2,3,4\n"
    files = {
        "raw/a.csv": CD + "\nCD001,U1,1,2,3,4\nCD001,U1,1,2,3,4,9\n",
        "raw/b.csv": CD.replace("Production Code", "production code") + body,
        "raw/c.csv": CD + "\n",
        "raw/d.csv": CD + "\nNA,U1,1,2,3,4\n",
        "raw/e.csv": CD + "\nZZ999,U1,1,2,3,4\nCD001,U2,1,2,3,4\n",
        "raw/f.csv": "Production Code,Unit ID,A,B,C\nCD001,U1,1,2,3\n",
        "raw/g.csv": CD + "\nCD1,U1,1,2,3,4\n",
        "raw/h.csv": "Unit ID,Production Code,Column A Stage A,Column B Stage A,Column C Stage A,Column D Stage A\nU1,CD001,1,2,3,4\n",
        "raw/i.csv": CD + "\nCD001,U1,,2,3,4\n",
        "raw/j.csv": CD + "\n,U0,1,2,3,4\nCD001,U1,1,2,3,4\n",
        "raw/k.csv": CD + "\nCD001,U1,,2,3,4\nCD002,U2,1,2,3,4\n",
        "raw/l.csv": AB.replace("Parent ID", "Parent") + "\nABxx,P,1,O,1,2\nCD001,P,1,O,1,2\n",
    }
    ing = run(spark, files)
    rep = report(ing)
    assert ing.profile.where("source_file = 'raw/c.csv'").first()["types"] == ["text"] * 6   # it has no records
    expect = {"a": "read_error", "b": "missing_code_column", "c": "empty_code_column", "d": "empty_code_column",
              "e": "unknown_family", "f": "header_mismatch", "g": "no_valid_rows", "h": "no_valid_rows",
              "i": "empty_after_cleaning", "j": "loaded", "k": "loaded", "l": "loaded"}
    assert {k[4]: v["status"] for k, v in rep.items()} == expect
    assert rep["raw/h.csv"]["header_action"] == "renamed"
    assert rep["raw/j.csv"]["stg_table"] == "stg_CD001"
    assert rep["raw/k.csv"]["stg_table"] == "stg_CD002"
    assert (rep["raw/l.csv"]["family"], rep["raw/l.csv"]["header_action"], rep["raw/l.csv"]["stg_table"]) == (
        "AB", "renamed", "stg_CD001")
    for r in rep.values():
        assert (r["rows_loaded"] or 0) <= r["rows_valid"] <= (r["rows_read"] or 0) or r["status"] == "read_error"


def test_same_rows_in_two_files_are_staged_twice(spark):
    ing = run(spark, {"raw/x/CD001.csv": CD001, "raw/y/CD001.csv": CD001})
    assert ing.staged().groupBy("source_file").count().where("count = 2").count() == 2


def test_numeric_unit_ids_are_written_without_leading_zeros(spark):
    text = CD + "\nCD001,007,1,2,3,4\nCD001,12,1,2,3,4\n"
    on = run(spark, {"raw/CD001.csv": text}).staged()
    ids = {r["id"] for r in project(on, "CD").collect()}
    assert "ac8ff9aa303d99961c6e06b8cf0b4517" in ids
    assert {r["unit_id"] for r in on.collect()} == {"7", "12"}


def test_key_fields_are_joined_without_separator(spark):
    text = EF + "\nEF001,P1,11,test,1,1,1\nEF001,P11,1,test,1,1,1\n"
    ids = {r["id"] for r in project(run(spark, {"raw/EF001.csv": text}).staged(), "EF").collect()}
    assert ids == {"081ba8f9f04983d41a33a3ecf6e1298f"}


def _cd_target(spark, rows):
    return spark.createDataFrame(rows, "id STRING, production_code STRING, unit_id STRING, column_a_stage_a DOUBLE, "
                                       "column_b_stage_a DOUBLE, column_c_stage_a DOUBLE, column_d_stage_a DOUBLE, "
                                       "updated_at TIMESTAMP")


def _cd_staging(spark, rows, ts):
    return spark.createDataFrame([("stg_CD001", "raw/CD001.csv", *r, ts) for r in rows],
                                 "stg_table STRING, source_file STRING, production_code STRING, unit_id STRING, "
                                 "column_a_stage_a STRING, column_b_stage_a STRING, column_c_stage_a STRING, "
                                 "column_d_stage_a STRING, processing_ts TIMESTAMP")


def test_records_are_read_from_a_folder_without_staging_tables(spark, tmp_path):
    for name in ("bucket_objects", "object_lines", "schema_registry"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
    assert intake.read_csv_records(spark, str(tmp_path)).count() > 0
    assert intake.clean_rows(spark, str(tmp_path)).count() > 0
