"""Stored column profiles: what is parsed again and what is not.  All files are made up for the test."""

from pyspark.sql import functions as F

from conftest import objects_frame
from millrace.plans import file_profiles
from millrace.sources.versioned import VersionedTable

FILES = {"raw/a.csv": "x,y,z\n1,7,\n2,7.0\n2,NA,é€\n", "raw/head.csv": "x,y\n", "raw/open.csv": 'x\n"1\n', "raw/same.csv": "x,y,z\n1,7,\n2,7.0\n2,NA,é€\n",
         "other/b.csv": "x\n1\n"}


def profiles(df):
    return {r["object_key"]: None if r["columns"] is None else [tuple(c) for c in r["columns"]] for r in df.collect()}


def test_only_changed_objects_are_parsed(spark, tmp_path, monkeypatch):
    store = VersionedTable(spark, str(tmp_path / "p"))
    objects, lines = objects_frame(spark, FILES)
    first = profiles(file_profiles.update_profiles(store, objects, lines))
    assert first["raw/a.csv"] == first["raw/same.csv"] == [
        (1, "x", 3, 0, 2, "integer", 1, 1.0, 2.0), (2, "y", 3, 1, 2, "float", 3, 7.0, 7.0), (3, "z", 3, 2, 1, "text", 2, None, None)]
    assert first["raw/head.csv"] == [(1, "x", 0, 0, 0, "text", None, None, None), (2, "y", 0, 0, 0, "text", None, None, None)]
    assert first["raw/open.csv"] is None and len(first) == 4

    parsed = []
    real = file_profiles.profile_columns
    monkeypatch.setattr(file_profiles, "profile_columns", lambda ing: parsed.append(sorted(r[0] for r in ing.listing.select("object_key").collect())) or real(ing))
    assert profiles(file_profiles.update_profiles(store, objects, lines)) == first
    assert parsed == [] and store.versions() == [1]

    changed, new_lines = objects_frame(spark, FILES | {"raw/a.csv": "x\nTrue\n"})
    changed = changed.withColumn("etag", F.when(F.col("object_key") == "raw/a.csv", "new").otherwise(F.col("etag")))
    second = profiles(file_profiles.update_profiles(store, changed, new_lines))
    assert parsed == [["raw/a.csv"]]
    assert second == first | {"raw/a.csv": [(1, "x", 1, 0, 1, "boolean", 4, None, None)]}
    assert store.read().where("object_key = 'raw/a.csv'").count() == 1
