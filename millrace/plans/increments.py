"""Promotion of new loads only, into production tables that rewrite only what changes."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import materialized
from millrace.operators.upsert import upsert
from millrace.plans.intake import unified_production
from millrace.plans.promote import PRODUCTION_TYPES, promote, promotion_source
from millrace.registry import PROMOTIONS
from millrace.session import new_work_dir
from millrace.sources.bucketed import ROWS_PER_BUCKET, BucketedTable
from millrace.sources.tables import PRODUCTION_TABLES, STAGING_TABLES, Tables, as_utc, resolve_run_ts

# Averages of the same readings differ in their last digits with the order of addition.
RELATIVE_ERROR = 1e-9


def production_buckets(spark: SparkSession, root: str, family: str) -> BucketedTable:
    """A family's production table in buckets; changed_in is the version that last changed a row."""
    columns = [f"{c} {PRODUCTION_TYPES.get(c, 'DOUBLE')}" for c in PROMOTIONS[family].production_columns]
    return BucketedTable(spark, f"{root}/{PRODUCTION_TABLES[family]}", ", ".join([*columns, "changed_in INT"]))


def start_production(table: BucketedTable, production: DataFrame, staging: DataFrame, family: str, since: dt.datetime) -> None:
    """Make the first version: production with all loads up to ``since``."""
    first = promote(production, staging.where(F.col("processing_ts") <= F.lit(since)), family, since)
    count = max(16, (production.count() + staging.count()) // ROWS_PER_BUCKET)
    table.create(first.withColumn("changed_in", F.lit(1)), since.isoformat(), count)


def _differs(old: Column, new: Column) -> Column:
    near = F.abs(old - new) <= RELATIVE_ERROR * F.greatest(F.abs(old), F.abs(new))
    return ~(old.eqNullSafe(new) | F.coalesce(near, F.lit(False)))


def apply_new_loads(table: BucketedTable, staging: DataFrame, family: str, run_ts: dt.datetime) -> int | None:
    """Upsert the loads stamped later than the table's mark; return the version made, None without such loads.

    The latest load of an id wins, so later loads never need the earlier ones.  Loads must
    therefore be staged in the order of their processing_ts.  Only buckets with an inserted
    or changed row are written; loads that change nothing just move the mark.
    """
    spec = PROMOTIONS[family]
    loads = staging.where(F.col("processing_ts") > F.lit(dt.datetime.fromisoformat(table.state()["mark"])))
    newest = loads.agg(F.max("processing_ts").alias("t")).first()["t"]
    if newest is None:
        return None
    source = materialized(promotion_source(loads, family).drop("first_ts", "processing_ts").withColumn("bucket", table.bucket()), "new-winners")
    old = table.read(buckets=_buckets(source)).select(F.col("id").alias("old_id"), *[F.col(c).alias(f"old_{c}") for c in spec.updated])
    new_value = reduce(Column.__or__, [_differs(F.col(f"old_{c}"), F.col(c)) for c in spec.updated])
    changes = materialized(source.join(old, F.col("id") == F.col("old_id"), "left").where(F.col("old_id").isNull() | new_value)
                           .select(*source.columns, F.lit(table.versions()[-1] + 1).alias("changed_in")), "changed-rows")
    mark, buckets = as_utc(newest).isoformat(), _buckets(changes)
    if not buckets:
        return table.replace(None, [], mark)
    rows = upsert(table.read(buckets=buckets), changes.drop("bucket"), [*spec.production_columns, "changed_in"],
                  [*spec.updated, "changed_in"], run_ts)
    return table.replace(rows, buckets, mark)


def _buckets(rows: DataFrame) -> list[int]:
    """The buckets that rows fall into: at most as many as the table has, however many rows there are."""
    return [r["bucket"] for r in rows.select("bucket").distinct().collect()]


def promote_new_loads(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None, since: dt.datetime | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """All production rows after a run that applies only the loads since the last one, with whether it changed them.

    The first run in ``work_dir`` takes the loads up to ``since`` (default: 30 days before the
    newest load) as promoted before.  Later runs go on from the stored mark and ignore ``since``.
    """
    t = Tables(spark, tables_dir)
    root, stamp = work_dir or new_work_dir(spark, "new-loads"), resolve_run_ts(t, run_ts)
    tables = {fam: production_buckets(spark, root, fam) for fam in STAGING_TABLES}
    if since is None and not all(table.versions() for table in tables.values()):
        newest = reduce(DataFrame.unionByName, [t.staging(f).select("processing_ts") for f in STAGING_TABLES]).agg(F.max("processing_ts").alias("t")).first()["t"]
        since = as_utc(newest) - dt.timedelta(days=30) if newest else stamp
    out = []
    for fam, table in tables.items():
        if not table.versions():
            start_production(table, t.production(fam), t.staging(fam), fam, as_utc(since))
        version = apply_new_loads(table, t.staging(fam), fam, stamp)
        rows = table.read()
        out.append(unified_production(rows, fam, (F.col("changed_in") == F.lit(version or 0)).alias("changed")))
    return reduce(DataFrame.unionByName, out)
