"""Stored column profiles of CSV objects: only new and overwritten objects are parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import null_if_token
from millrace.operators.joins import materialized
from millrace.plans.ingest import Ingest
from millrace.registry import Registry
from millrace.session import new_work_dir
from millrace.sources.tables import Tables
from millrace.sources.versioned import VersionedTable

COLUMN = ("col_pos INT, col_name STRING, records BIGINT, nulls BIGINT, distinct_values BIGINT, inferred_type STRING, "
          "max_length INT, min_value DOUBLE, max_value DOUBLE")
STORED = f"object_key STRING, etag STRING, columns ARRAY<STRUCT<{COLUMN}>>"


def profile_columns(ingest: Ingest) -> DataFrame:
    """Per file of the listing its columns' profiles, null if the file is unreadable.

    Repeated values are counted down before the grouping by column, so a column of one
    very large file moves only its distinct values.
    """
    cells = ingest.records.select("source_file", F.posexplode("raw").alias("pos0", "raw_value"))
    values = (cells.select("source_file", (F.col("pos0") + 1).alias("at"), null_if_token(F.col("raw_value")).alias("v"))
              .where("v is not null").groupBy("source_file", "at", "v").agg(F.count(F.lit(1)).alias("n")))
    number = F.col("v").try_cast("double")
    found = values.groupBy("source_file", "at").agg(
        F.sum("n").alias("filled"), F.count(F.lit(1)).alias("different"), F.max(F.length("v")).alias("longest"),
        F.min(number).alias("least"), F.max(number).alias("greatest"))
    files = ingest.profile.select("source_file", "readable", "header", "types", "rows_read")
    heads = (files.where("readable").select("source_file", "rows_read", F.posexplode(F.arrays_zip("header", "types")).alias("pos0", "c"))
             .withColumn("at", F.col("pos0") + 1))
    is_number = F.col("c.types").isin("integer", "float")
    column = F.struct(F.col("at").alias("col_pos"), F.col("c.header").alias("col_name"), F.col("rows_read").alias("records"),
                      (F.col("rows_read") - F.coalesce("filled", F.lit(0))).alias("nulls"),
                      F.coalesce("different", F.lit(0)).cast("long").alias("distinct_values"), F.col("c.types").alias("inferred_type"),
                      F.col("longest").alias("max_length"), F.when(is_number, F.col("least")).alias("min_value"),
                      F.when(is_number, F.col("greatest")).alias("max_value"))
    columns = (heads.join(found, ["source_file", "at"], "left").groupBy("source_file")
               .agg(F.array_sort(F.collect_list(column)).alias("columns")))
    return files.select("source_file").join(columns, "source_file", "left")


def update_profiles(store: VersionedTable, objects: DataFrame, lines: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Profiles (object_key, etag, columns) of the CSV objects under ``prefix``, parsing those not on record.

    An object is on record with its key and etag, also if it was unreadable.  The profile of
    an overwritten object is replaced in a new version of the store; without new or
    overwritten objects the store stays as it is and no line is read.
    """
    spark = store.spark
    known = store.read() if store.versions() else spark.createDataFrame([], STORED)
    new = materialized(objects.join(known, ["object_key", "etag"], "left_anti")
                       .where(F.col("object_key").startswith(prefix) & F.col("object_key").endswith(".csv")), "new-objects")
    if not new.isEmpty():
        made = profile_columns(Ingest(new, lines, Registry.default(), lambda: None, prefix))
        made = made.join(new.select(F.col("object_key").alias("source_file"), "etag"), "source_file").withColumnRenamed("source_file", "object_key")
        kept = known.join(new.select("object_key"), "object_key", "left_anti")
        schema = spark.createDataFrame([], STORED).schema
        store.commit(kept.unionByName(made.select(*[F.col(f.name).cast(f.dataType) for f in schema])))
        known = store.read()
    return known.join(objects.select("object_key", "etag"), ["object_key", "etag"], "left_semi").where(F.col("object_key").startswith(prefix))


def csv_column_profiles(spark: SparkSession, tables_dir: str, prefix: str = "raw/", work_dir: str | None = None) -> DataFrame:
    """One row per column of each readable CSV object: records, nulls, different values, type, length and range.

    The profiles are kept under ``work_dir``, and later calls parse only what changed since.
    """
    t = Tables(spark, tables_dir)
    store = VersionedTable(spark, f"{work_dir or new_work_dir(spark, 'profiles')}/column_profiles")
    stored = update_profiles(store, t.objects, t.lines, prefix)
    return (stored.select(F.col("object_key").alias("source_file"), "etag", F.inline("columns"))
            .select("source_file", "col_pos", "etag", "col_name", "records", "nulls", "distinct_values", "inferred_type",
                    "max_length", "min_value", "max_value"))
