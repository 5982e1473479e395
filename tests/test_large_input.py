"""What keeps tasks small and fast on large tables.  The files are made up for the test."""

from conftest import objects_frame
from millrace.operators.profile import column_stats
from millrace.plans.ingest import Ingest
from millrace.registry import Registry
from millrace.session import apply_job_conf
from test_csv_records import CD_HEADER, RUN


def _ingest(spark):
    text = CD_HEADER + "\nNA,U1,1,2,3,4\nCD002,U2,1,2,3,4\nCD001,U3,1,,3,4\n"
    return Ingest(*objects_frame(spark, {"raw/a/CD001.csv": text}), Registry.default(), RUN)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fields_are_counted_without_a_sort(spark):
    ing = _ingest(spark)
    assert "SortAggregate" not in _plan(column_stats(ing.parsed))
    assert [r["first_code"] for r in ing.profile.collect()] == ["CD002"]


def test_missing_values_are_found_without_typing_the_fields(spark):
    missing = _ingest(spark).conformed.select("record_no", "incomplete")
    assert "try_cast" not in _plan(missing)
    assert {tuple(r) for r in missing.collect()} == {(1, True), (2, False), (3, True)}


def test_large_tables_get_small_tasks_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    apply_job_conf(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    other = spark.newSession()
    other.conf.unset("spark.sql.files.maxPartitionBytes")
    apply_job_conf(other)
    assert other.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
