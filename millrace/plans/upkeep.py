"""Upkeep of staging: replace the rows of overwritten objects, retire rows that no promotion uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.keys import to_double
from millrace.operators.joins import materialized
from millrace.plans.ingest import Ingest
from millrace.plans.intake import staging_store
from millrace.plans.jobs import IngestWriteError
from millrace.plans.promote import rows_in_use
from millrace.registry import STAGING_MEASURES
from millrace.session import new_work_dir
from millrace.sources.objects import list_csv_files
from millrace.sources.staging import StagingStore, to_stored
from millrace.sources.tables import STAGING_TABLES, Tables, resolve_run_ts


def run_restage(objects: DataFrame, lines: DataFrame, store: StagingStore, run_ts: dt.datetime,
                prefix: str = "raw/", report_path: str | None = None) -> DataFrame:
    """Stage listed files again that were overwritten since their latest load; return their report.

    The new rows of all families and the list of files whose old rows go become visible
    together.  Files that are rejected now keep their old rows.  If a write fails, staging
    stays as it is, the report names the files load_error and the run ends with an error.
    """
    staged = store.staged_files().withColumnRenamed("source_file", "object_key")
    replaced = materialized(list_csv_files(objects, prefix).join(staged, "object_key").where("last_modified > processing_ts").drop("processing_ts"), "replaced-objects")
    ingest = Ingest(replaced, lines, store.registry, run_ts, prefix)
    rows = materialized(ingest.staged_all, "staged-rows")
    report = materialized(ingest.report(), "restage-report")
    loaded = report.where("status = 'loaded'").select("source_file")
    error = None
    if not loaded.isEmpty():
        try:
            families = sorted(r["family"] for r in rows.select("family").distinct().collect())
            store.replace_files({fam: to_stored(rows, store.registry, fam) for fam in families}, loaded)
        except Exception as exc:  # reported per file, then raised
            error, report = exc, ingest.report(loaded)
    if report_path:
        report.withColumn("run_ts", F.lit(run_ts).cast("timestamp")).write.mode("append").parquet(report_path)
    if error:
        raise IngestWriteError("replaced files could not be staged") from error
    return report


def run_compaction(store: StagingStore) -> None:
    """Retire staged rows that no promotion takes values from; the store keeps them in its archive.

    Measures are read first, so one that is not a number fails the run before anything changes.
    """
    for fam in STAGING_TABLES:
        rows = store.read(fam)
        rows.agg(*[F.count(to_double(m)) for m in STAGING_MEASURES if m in rows.columns]).collect()
    store.compact({fam: rows_in_use(store.read(fam), fam) for fam in STAGING_TABLES})


def restage_replaced_objects(spark: SparkSession, tables_dir: str, prefix: str = "raw/", run_ts: dt.datetime | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Staging once objects that were overwritten after their latest load are staged anew.

    Every row of all three staging tables, measures as numbers.  The report of the files
    looked at is kept beside the tables.  Objects that were never staged stay out.
    """
    t = Tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "restage")
    store = staging_store(spark, t, root)
    run_restage(t.objects, t.lines, store, resolve_run_ts(t, run_ts), prefix, f"{root}/ingest_report")
    return store.read_all(measures_as_double=True)


def compact_staging(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The staged rows that stay when all rows are retired that no promotion can use any more."""
    store = staging_store(spark, Tables(spark, tables_dir), work_dir or new_work_dir(spark, "compact"))
    run_compaction(store)
    return store.read_all(measures_as_double=True)
