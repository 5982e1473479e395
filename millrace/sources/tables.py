"""Named Parquet tables in one folder, and the run time of a snapshot."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.registry import Registry
from millrace.session import apply_job_conf
from millrace.sources.versioned import path_exists

STAGING_TABLES = {"CD": "stg_cd", "AB": "stg_ab", "EF": "stg_ef"}
PRODUCTION_TABLES = {"CD": "prod_cd", "AB": "prod_ab", "EF": "prod_ef"}


class Tables:
    """Lazy access to ``<folder>/<name>.parquet`` tables.

    bucket_objects (object listing), object_lines (object text, one row per
    line), schema_registry, stg_cd/stg_ab/stg_ef (staging) and
    prod_cd/prod_ab/prod_ef (production).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        apply_job_conf(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    @property
    def objects(self) -> DataFrame:
        return self.read("bucket_objects")

    @property
    def lines(self) -> DataFrame:
        return self.read("object_lines")

    @cached_property
    def registry(self) -> Registry:
        return Registry.from_table(self.read("schema_registry"))

    def staging(self, family: str) -> DataFrame:
        return self.read(STAGING_TABLES[family])

    def production(self, family: str) -> DataFrame:
        return self.read(PRODUCTION_TABLES[family])

    @cached_property
    def snapshot_run_ts(self) -> dt.datetime:
        """The default run time for this snapshot: the UTC midnight after its newest event.

        Newest over object uploads, staging loads and production inserts, as far as
        the folder has these tables, so a run stamped with it is later than every
        load, and reruns over the same snapshot give identical rows.
        """
        events = {"bucket_objects": "last_modified", **dict.fromkeys(STAGING_TABLES.values(), "processing_ts"),
                  **dict.fromkeys(PRODUCTION_TABLES.values(), "updated_at")}
        parts = [self.read(name).select(F.max(column).alias("t")) for name, column in events.items() if self.exists(name)]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        day = union.agg(F.date_add(F.to_date(F.max("t")), 1).alias("d")).first()["d"]
        return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_utc(value: dt.datetime) -> dt.datetime:
    """A collected timestamp as an aware UTC datetime (naive values are local time)."""
    if value.tzinfo is None:
        value = value.astimezone()
    return value.astimezone(dt.timezone.utc)


def resolve_run_ts(tables: Tables, run_ts: dt.datetime | None) -> dt.datetime:
    """The given run time, else ``millrace.run_ts`` from the session, else the snapshot's."""
    if run_ts is not None:
        return run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)
    conf = tables.spark.conf.get("millrace.run_ts", None)
    if conf:
        value = dt.datetime.fromisoformat(conf)
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return tables.snapshot_run_ts
