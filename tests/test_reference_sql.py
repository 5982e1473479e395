"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

import pytest

from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from millrace.plans import file_profiles, history, intake, monitoring, production, upkeep
from millrace.plans.reference_sql import available, reference_sql

QUERIES = {name: getattr(mod, name) for mod in (file_profiles, history, intake, monitoring, production, upkeep)
           for name in available() if getattr(getattr(mod, name, None), "__module__", None) == mod.__name__}


def test_every_reference_sql_has_a_query():
    assert set(available()) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    con = duckdb_over(path)
    cols, expected = rows_of_duckdb(con, reference_sql(name))
    df = QUERIES[name](spark, path)
    assert list(df.columns) == list(cols)
    assert diff(rows_of_spark(df), expected) == ""
