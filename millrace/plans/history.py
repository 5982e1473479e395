"""What production tables held before, and repairs of what earlier runs left in them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.plans.intake import unified_production
from millrace.plans.promote import promote, promotion_source
from millrace.registry import PROMOTIONS
from millrace.session import new_work_dir
from millrace.sources.tables import PRODUCTION_TABLES, Tables, resolve_run_ts
from millrace.sources.versioned import VersionedTable

SAME_VALUE = 1e-9  # relative difference up to which two measures are the same


def _compared_versions(commits: DataFrame, family: str | None, old: int | None, new: int | None) -> dict[str, tuple[int, int]]:
    """The older and the newer version to compare of each family; by default the two latest."""
    done = commits.where("committed_at is not null")
    if family is not None:
        done = done.where(F.col("family") == family)
    if old is None and new is None:
        newest_first = Window.partitionBy("family").orderBy(F.desc("version"))
        latest = (done.select("family", "version").distinct().withColumn("place", F.row_number().over(newest_first))
                  .where("place <= 2").groupBy("family").agg(F.min("version").alias("old"), F.max("version").alias("new"))
                  .where("old < new"))
        return {r["family"]: (r["old"], r["new"]) for r in latest.collect()}
    if family is None or old is None or new is None:
        raise ValueError("to compare given versions, name their family and both versions")
    known = {r["version"] for r in done.where(F.col("version").isin(old, new)).select("version").collect()}
    if missing := {old, new} - known:
        raise ValueError(f"versions of family {family} that were not committed: {sorted(missing)}")
    return {family: (old, new)}


def prod_version_diff(spark: SparkSession, tables_dir: str, family: str | None = None,
                      from_version: int | None = None, to_version: int | None = None) -> DataFrame:
    """Rows that differ between two committed versions of a production table.

    An inserted or deleted id gives one row, an updated one its old and its new row.
    Without versions, each family's two latest committed ones are compared.  A
    version that was not committed is an error.
    """
    t = Tables(spark, tables_dir)
    rows = t.read("prod_versions")
    pairs = _compared_versions(t.read("prod_commits"), family, from_version, to_version)

    def side(which: int, name: str) -> DataFrame:
        wanted = reduce(Column.__or__, [(F.col("family") == f) & (F.col("version") == v[which]) for f, v in pairs.items()], F.lit(False))
        return rows.where(wanted).select("family", "id", F.struct(*[c for c in rows.columns if c not in ("family", "id", "version")]).alias(name),
                                         F.col("version").alias(f"{name}_version"))

    both = side(0, "old").join(side(1, "new"), ["family", "id"], "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = (F.when(F.col("old_version").isNull(), "inserted").when(F.col("new_version").isNull(), "deleted").otherwise("updated"))
    sides = F.array(*[F.struct(F.col(f"{s}_version").alias("version"), F.col(s).alias("values")) for s in ("old", "new")])
    return (both.select("family", "id", change.alias("change"), F.explode(sides).alias("side")).where("side.version is not null")
            .select("family", "id", "side.version", "change", "side.values.*"))


def merge_case_variants(production: DataFrame, family: str) -> DataFrame:
    """One row per id, in lower case, of a production table with ids in either case.

    Promotion writes only to ids in lower case, so promoted values come from there
    if there is such a row.  All else comes from the row that was inserted first.
    """
    spec = PROMOTIONS[family]
    others = [c for c in spec.production_columns if c not in ("id", "updated_at")]
    proper = F.when(F.col("id") == F.lower("id"), F.struct("updated_at", *spec.updated))
    merged = (production.groupBy(F.lower("id").alias("key"))
              .agg(F.min(F.struct("updated_at", "id", *others)).alias("first"), F.max(proper).alias("proper")))
    value = lambda c: F.when(F.col("proper").isNotNull(), F.col("proper")[c]).otherwise(F.col("first")[c])
    return merged.select(*[F.col("key").alias(c) if c == "id" else (value(c) if c in spec.updated else F.col("first")[c]).alias(c)
                           for c in spec.production_columns])


def merge_migrated_ids(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Promote all families, then give rows with upper-case ids their proper id.

    Rows that were migrated with an upper-case id are not found by promotion, which
    inserts their keys again; both rows become one.  Each family's result is written
    as a complete new version of its production table.
    """
    t = Tables(spark, tables_dir)
    stamp = resolve_run_ts(t, run_ts)
    root = work_dir or new_work_dir(spark, "merge-ids")
    parts = []
    for family, name in PRODUCTION_TABLES.items():
        target = VersionedTable(spark, f"{root}/{name}", base=t.path(name))
        target.commit(merge_case_variants(promote(target.read(), t.staging(family), family, stamp), family))
        parts.append(unified_production(target.read(), family))
    return reduce(DataFrame.unionByName, parts)


def value_periods(values: DataFrame, keys: list[str]) -> DataFrame:
    """Periods (value, valid_from, valid_to) in which each key's value stayed the same.

    ``values`` has the keys, ``at`` (null for what was there before all else) and
    ``value``.  Each value is compared with the one that holds, not with its neighbour,
    so many tiny steps in one direction do add up to a change.  The list that this needs
    per key has at most one entry per load and leaves out plain repeats.
    """
    before = Window.partitionBy(*keys).orderBy(F.col("at").asc_nulls_first())
    repeated = (F.row_number().over(before) > 1) & F.col("value").eqNullSafe(F.lag("value").over(before))
    steps = (values.withColumn("repeated", repeated).where("not repeated").groupBy(*keys)
             .agg(F.array_sort(F.collect_list(F.struct(F.col("at").isNotNull().alias("loaded"), "at", "value"))).alias("steps")))

    def same(a: Column, b: Column) -> Column:
        near = F.abs(a - b) <= SAME_VALUE * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    held = F.aggregate("steps", F.slice("steps", 1, 1),
                       lambda kept, x: F.when(same(F.element_at(kept, -1)["value"], x["value"]), kept).otherwise(F.concat(kept, F.array(x))))
    periods = F.transform("held", lambda x, i: F.struct(x["value"].alias("value"), x["at"].alias("valid_from"),
                                                        F.get("held", i + 1)["at"].alias("valid_to")))
    return steps.withColumn("held", held).select(*keys, F.explode(periods).alias("p")).select(*keys, "p.*")


def production_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of every promoted value, from the given tables through all staging loads.

    Loads (rows of equal processing_ts) count as promoted one after the other.  All are
    worked out in one grouping, however many there are.
    """
    t = Tables(spark, tables_dir)
    parts = []
    for family, name in PRODUCTION_TABLES.items():
        updated = PROMOTIONS[family].updated
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in updated]))
        loads = promotion_source(t.staging(family), family, per_load=True).withColumnRenamed("processing_ts", "at")
        given = t.read(name).withColumn("at", F.lit(None).cast("timestamp"))
        parts += [rows.select(F.lit(family).alias("family"), "id", "at", cells.alias("cell")).select("family", "id", "cell.column_name", "at", "cell.value")
                  for rows in (given, loads)]
    return value_periods(reduce(DataFrame.unionByName, parts), ["family", "id", "column_name"])
