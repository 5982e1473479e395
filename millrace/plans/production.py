"""Promotion questions and jobs over a folder of tables.

Projections and pivots read the given staging tables; promotions upsert them
into the given production tables and commit the result as a new version under
a work folder; history questions replay staging loads without a driver loop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.pivot import pivot_label_averages as pivot
from millrace.operators.projection import project
from millrace.plans.jobs import run_promotion
from millrace.plans.promote import promote, promote_change_counts, promote_changes
from millrace.registry import PROMOTIONS
from millrace.session import new_work_dir
from millrace.sources.tables import PRODUCTION_TABLES, STAGING_TABLES, Tables, as_utc, resolve_run_ts
from millrace.sources.versioned import VersionedTable


def project_cd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CD staging rows with surrogate keys and production types."""
    return project(Tables(spark, tables_dir).staging("CD"), "CD")


def project_ab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AB staging rows with surrogate keys, unit ids and production types."""
    return project(Tables(spark, tables_dir).staging("AB"), "AB")


def project_ef(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EF staging rows with slot keys (label not in the key) and production types."""
    return project(Tables(spark, tables_dir).staging("EF"), "EF")


def pivot_label_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per EF slot and load, the mean reading under each of the three labels."""
    return pivot(project(Tables(spark, tables_dir).staging("EF"), "EF"))


def _promote_job(spark, tables_dir, family, run_ts, work_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    name = PRODUCTION_TABLES[family]
    root = work_dir or new_work_dir(spark, f"promote-{family.lower()}")
    target = VersionedTable(spark, f"{root}/{name}", base=t.path(name))
    run_promotion(target, t.staging(family), family, resolve_run_ts(t, run_ts))
    return target.read()


def promote_cd(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
               work_dir: str | None = None) -> DataFrame:
    """Upsert all CD staging rows into a new version of the CD production table."""
    return _promote_job(spark, tables_dir, "CD", run_ts, work_dir)


def promote_ab(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
               work_dir: str | None = None) -> DataFrame:
    """Upsert all AB staging rows into a new version of the AB production table."""
    return _promote_job(spark, tables_dir, "AB", run_ts, work_dir)


def promote_ef(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
               work_dir: str | None = None) -> DataFrame:
    """Pivot EF readings and upsert the latest load per id into a new EF version."""
    return _promote_job(spark, tables_dir, "EF", run_ts, work_dir)


def merge_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family: rows a promotion would insert, match, update and leave alone."""
    t = Tables(spark, tables_dir)
    parts = [promote_change_counts(t.production(f), t.staging(f), f) for f in STAGING_TABLES]
    return reduce(DataFrame.unionByName, parts)


def promote_change_feed(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per family, id and promoted column: the old and new value a promotion writes."""
    t = Tables(spark, tables_dir)
    parts = [promote_changes(t.production(f), t.staging(f), f) for f in STAGING_TABLES]
    return reduce(DataFrame.unionByName, parts).select(
        "family", "id", "column_name", "change", "old_value", "new_value")


def _all_ids(t: Tables) -> DataFrame:
    """(family, id, source_file, processing_ts) of every staging row."""
    parts = []
    for fam in STAGING_TABLES:
        p = project(t.staging(fam), fam)
        parts.append(p.select(F.lit(fam).alias("family"), "id", "source_file", "processing_ts"))
    return reduce(DataFrame.unionByName, parts)


def latest_staged_row_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each staged id, the load promotion takes its values from.

    Two groupings with partial aggregation: rows per (id, load), then per id
    the greatest (processing_ts, source_file) and the number of loads.
    """
    loads = (_all_ids(Tables(spark, tables_dir))
             .groupBy("family", "id", "source_file", "processing_ts")
             .agg(F.count(F.lit(1)).alias("rows")))
    best = (loads.groupBy("family", "id")
            .agg(F.max(F.struct("processing_ts", "source_file", "rows")).alias("b"),
                 F.count(F.lit(1)).alias("loads")))
    return best.select("family", "id", F.col("b.source_file").alias("source_file"),
                       F.col("b.processing_ts").alias("processing_ts"),
                       F.col("b.rows").alias("rows"), "loads")


def replay_staging_history(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """The CD production table after applying every staging load in time order.

    Applying loads one by one, each as a promotion stamped with its own
    processing_ts, leaves each id with the values of its latest load (the
    promotion's winner) and, for new ids, updated_at = the first load holding
    it.  So the replay is one promotion with that insert stamp: no loop over
    loads, whatever their number.  ``as_of`` keeps only loads processed by then.
    """
    t = Tables(spark, tables_dir)
    staging = t.staging("CD")
    if as_of is not None:
        staging = staging.where(F.col("processing_ts") <= F.lit(as_of).cast("timestamp"))
    return promote(t.production("CD"), staging, "CD", run_ts=dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),
                   insert_stamp_from_first_load=True)


def prod_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The CD production table as it stood at ``as_of``, replaying loads up to then.

    Without ``as_of``, the midpoint between the first and the last CD load.
    """
    if as_of is None:
        row = (Tables(spark, tables_dir).staging("CD")
               .agg(F.min("processing_ts").alias("lo"), F.max("processing_ts").alias("hi")).first())
        lo, hi = as_utc(row["lo"]), as_utc(row["hi"])
        as_of = lo + (hi - lo) / 2
    return replay_staging_history(spark, tables_dir, as_of=as_of)
