"""Files and values that must not harm a run or change ids.  All of them are made up for the test."""

import pytest
from conftest import objects_frame
from millrace.functions.keys import to_double
from millrace.functions.text import canonical_number_text, csv_split
from millrace.plans.ingest import Ingest
from millrace.registry import Registry
from test_csv_records import CD_HEADER, RUN


def test_short_rows_and_many_quotes_leave_other_files_alone(spark):
    many = '"' + '""' * 50_000 + '"'
    objs, lines = objects_frame(spark, {
        "raw/a/CD001.csv": CD_HEADER + "\nCD001,U1\nCD001\n",
        "raw/b/CD002.csv": CD_HEADER + f"\nCD002,{many},1,2,3,4\n",
        "raw/c/CD003.csv": CD_HEADER + "\nCD003,12345678901234567,1,2,3,4\nCD003,12345678901234568,1,2,3,4\nCD003,NA,1,2,3,4\n"
                           "CD003,007,1,2,3,4\nCD003,7.0,1,2,3,4\n"})
    ing = Ingest(objs, lines, Registry.default(), RUN)
    rows = {(r["source_file"][-9:], r["unit_id"]) for r in ing.staged().collect()}
    assert rows == {("CD002.csv", '"' * 50_000), ("CD003.csv", "12345678901234567"),
                    ("CD003.csv", "12345678901234568"), ("CD003.csv", "7")}


def test_number_text_is_plain_and_keeps_all_digits(spark):
    given = {"007": "7", "7.0": "7", "+7": "7", "12345678.5": "12345678.5", "0.0005": "0.0005", "5e-4": "0.0005", ".50": "0.5",
             "-0.0": "0", "-007.10": "-7.1", "100": "100", "1e3": "1000", "12345678901234567": "12345678901234567", "5.": "5"}
    df = spark.createDataFrame([(k,) for k in given], "v STRING")
    assert {r[0]: r[1] for r in df.select("v", canonical_number_text(df.v)).collect()} == given


def test_fields_with_quotes_and_commas(spark):
    df = spark.createDataFrame([('a,"b, ""c""",,"",d',), ("x",), ('"a",',)], "v STRING")
    assert [r[0] for r in df.select(csv_split(df.v)).collect()] == [["a", 'b, "c"', "", "", "d"], ["x"], ["a", ""]]


@pytest.mark.parametrize("text", ["1d", "1f", "Infinity", "NaN", "x"])
def test_measure_that_is_no_number_fails(spark, text):
    df = spark.createDataFrame([("1.5",), (None,), (text,)], "v STRING")
    with pytest.raises(Exception, match="not a number"):
        df.select(to_double("v")).collect()
