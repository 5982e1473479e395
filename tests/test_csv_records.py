"""CSV records from object lines: quotes, line breaks, blank lines and unreadable files."""

import datetime as dt


from conftest import objects_frame
from millrace.plans.ingest import Ingest
from millrace.registry import Registry

RUN = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
CD_HEADER = "Production Code,Unit ID,Column A Stage A,Column B Stage A,Column C Stage A,Column D Stage A"


def ingest(spark, files, **kw):
    objs, lines = objects_frame(spark, files, kw.pop("sizes", None))
    return Ingest(objs, lines, Registry.default(), RUN, **kw)


def records(ing):
    return {(r["source_file"], r["record_no"]): (list(r["raw"]), r["width"])
            for r in ing.records.collect()}


# Every file in these tests is made up for the test.
def test_quoted_fields_doubled_quotes_and_line_breaks(spark):
    text = (CD_HEADER + "\r\n"
            'CD001,"U1, north",1,2,3,4\r\n'
            '\r\n'
            'CD001,"say ""hi""",1,2,3,4\r\n'
            'CD001,"two\r\nlines",1,2,3,4\r\n'
            'CD001,U3,1,2,3\r\n')
    ing = ingest(spark, {"raw/CD001.csv": text}, block_lines=2)
    got = records(ing)
    assert got[("raw/CD001.csv", 1)] == (["CD001", "U1, north", "1", "2", "3", "4"], 6)
    assert got[("raw/CD001.csv", 2)] == (["CD001", 'say "hi"', "1", "2", "3", "4"], 6)
    assert got[("raw/CD001.csv", 3)] == (["CD001", "two\nlines", "1", "2", "3", "4"], 6)
    assert got[("raw/CD001.csv", 4)] == (["CD001", "U3", "1", "2", "3", None], 5)
    assert len(got) == 4


def test_unreadable_files(spark):
    files = {
        "raw/wide.csv": CD_HEADER + "\nCD001,U1,1,2,3,4\nCD001,U2,1,2,3,4,5\n",
        "raw/open.csv": CD_HEADER + '\nCD001,"U1,1,2,3,4\n',
        "raw/empty.csv": "",
        "raw/gone.csv": None,
    }
    rep = {r["source_file"]: r for r in ingest(spark, files).report().collect()}
    for key in files:
        assert rep[key]["status"] == "read_error", key
        assert rep[key]["rows_read"] is None
    assert ingest(spark, files).records.count() == 0


def test_listing_is_exact_on_prefix_and_suffix(spark):
    files = {"raw/a/CD001.csv": CD_HEADER + "\n", "raw/b.CSV": CD_HEADER + "\n",
             "rawdata/c.csv": CD_HEADER + "\n", "raw/d.csv.tmp": CD_HEADER + "\n"}
    keys = [r["source_file"] for r in ingest(spark, files).report().collect()]
    assert keys == ["raw/a/CD001.csv"]


def test_block_size_does_not_change_records(spark):
    body = "\n".join(f'CD001,"U{i}\nx",{i},2,3,4' if i % 3 == 0 else f"CD001,U{i},{i},2,3,4"
                     for i in range(40))
    files = {"raw/CD001.csv": CD_HEADER + "\n" + body + "\n"}
    small = records(ingest(spark, files, block_lines=3))
    large = records(ingest(spark, files, block_lines=1000))
    assert small == large and len(small) == 40
