"""Version differences, repaired ids and value periods.  All small rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.plans import history, production
from millrace.sources.tables import Tables


def at(day):
    return dt.datetime(2026, 5, day)


def test_versions_must_be_committed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    commits = Tables(spark, folder).read("prod_commits")
    stopped = commits.where("committed_at is null").first()
    done = commits.where((F.col("family") == stopped["family"]) & F.col("committed_at").isNotNull()).first()
    with pytest.raises(ValueError, match="not committed"):
        history.prod_version_diff(spark, folder, stopped["family"], done["version"], stopped["version"])
    assert history.prod_version_diff(spark, folder, done["family"], done["version"], done["version"]).count() == 0


def test_ids_in_either_case_become_one_row(spark):
    rows = [("AB1", "EF001", "p", "1", "old", 1.0, 2.0, 3.0, at(1)), ("ab1", "EF001", "p", "1", "new", None, 5.0, 6.0, at(2)),
            ("CD2", "EF002", "p", "2", "only", 7.0, None, 9.0, at(3)), ("ef3", "EF003", "p", "3", "same", 1.0, 1.0, 1.0, at(4))]
    df = spark.createDataFrame(rows, "id STRING, production_code STRING, parent_id STRING, child_position STRING, unit_id STRING, "
                                     "comment DOUBLE, test DOUBLE, this_is_not_real DOUBLE, updated_at TIMESTAMP")
    merged = history.merge_case_variants(df, "EF")
    got = {r["id"]: (r["unit_id"], r["comment"], r["test"], r["updated_at"]) for r in merged.collect()}
    assert got == {"ab1": ("old", None, 5.0, at(1)), "cd2": ("only", 7.0, None, at(3)), "ef3": ("same", 1.0, 1.0, at(4))}
    assert sorted(map(tuple, history.merge_case_variants(merged, "EF").collect())) == sorted(map(tuple, merged.collect()))


def test_small_steps_add_up_to_a_change(spark):
    steps = [(None, 1.0), (1, 1.0), (2, 1 + 0.8e-9), (3, 1 + 1.6e-9), (4, None), (5, None), (6, 2.0)]
    df = spark.createDataFrame([("x", at(d) if d else None, v) for d, v in steps], "k STRING, at TIMESTAMP, value DOUBLE")
    got = sorted((tuple(r)[1:] for r in history.value_periods(df, ["k"]).collect()), key=lambda r: r[1] or at(1))
    assert got == [(1.0, None, at(3)), (1 + 1.6e-9, at(3), at(4)), (None, at(4), at(6)), (2.0, at(6), None)]


def test_history_agrees_with_a_past_state(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    bounds = Tables(spark, folder).staging("CD").agg(F.min("processing_ts"), F.max("processing_ts")).first()
    then = F.lit(bounds[0] + (bounds[1] - bounds[0]) / 2)
    held = (history.production_history(spark, folder).where("family = 'CD'")
            .where((F.col("valid_from").isNull() | (F.col("valid_from") <= then)) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))))
    got = {(r["id"], r["column_name"]): r["value"] for r in held.collect()}
    past = production.prod_as_of(spark, folder).collect()
    want = {(r["id"], c): r[c] for r in past for c in r.asDict() if c.startswith("column_")}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=2e-9) for k in want)
