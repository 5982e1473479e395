"""Ingest questions and jobs over a folder of tables.

Every function takes a Spark session and the folder holding bucket_objects,
object_lines, schema_registry and the staging and production tables, and
returns a DataFrame.  run_ts defaults to the snapshot's run time (see
``Tables.snapshot_run_ts``).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import cleaning
from millrace.operators.profile import family_fields, with_null_tokens
from millrace.operators.joins import materialized
from millrace.plans.ingest import Ingest
from millrace.plans.jobs import run_ingest, run_promotion
from millrace.registry import PROMOTIONS, Registry
from millrace.session import new_work_dir
from millrace.sources import objects as listing_ops
from millrace.sources.folder import list_folder, read_folder_lines
from millrace.sources.staging import StagingStore
from millrace.sources.tables import PRODUCTION_TABLES, STAGING_TABLES, Tables, as_utc, resolve_run_ts
from millrace.sources.versioned import VersionedTable


def _ingest(spark: SparkSession, tables_dir: str, prefix: str = "raw/",
            run_ts: dt.datetime | None = None, **kwargs) -> Ingest:
    t = Tables(spark, tables_dir)
    return Ingest(t.objects, t.lines, t.registry, lambda: resolve_run_ts(t, run_ts), prefix, **kwargs)


# ---------------------------------------------------------------- listing and reading

def list_csv_files(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Every '.csv' object under the prefix, at any depth, with no page limit."""
    return listing_ops.list_csv_files(Tables(spark, tables_dir).objects, prefix)


def valid_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each object's file name is a family prefix, three digits and '.csv'."""
    t = Tables(spark, tables_dir)
    return listing_ops.valid_filename(t.objects, t.registry)


def read_csv_records(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Header and data records of each readable listed file."""
    return _ingest(spark, tables_dir, prefix).records.select(
        "source_file", "record_no", "header", F.col("raw").alias("fields"),
        F.col("width").cast("int").alias("width"))


def normalize_null_tokens(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Data fields with missing-value tokens turned into nulls, and the null count."""
    return with_null_tokens(_ingest(spark, tables_dir, prefix).records).select(
        "source_file", "record_no", "fields",
        F.size(F.filter("fields", lambda v: v.isNull())).cast("int").alias("null_count"))


def infer_column_types(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """The loader's type of each column of each readable file."""
    prof = _ingest(spark, tables_dir, prefix).profile.where(F.col("readable"))
    cols = F.arrays_zip(F.col("header").alias("col_name"), F.col("types").alias("inferred_type"))
    return (prof.select("source_file", F.posexplode(cols).alias("pos0", "c"))
            .select("source_file", (F.col("pos0") + 1).cast("int").alias("col_pos"),
                    F.col("c.col_name").alias("col_name"), F.col("c.inferred_type").alias("inferred_type")))


# ---------------------------------------------------------------- validation

def require_code_column(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Readable files and whether their header has 'Production Code' exactly."""
    prof = _ingest(spark, tables_dir, prefix).profile.where(F.col("readable"))
    return prof.select("source_file", F.col("code_pos").isNotNull().alias("has_code_column"),
                       F.col("code_pos").cast("int").alias("code_pos"))


def detect_family(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Each file's family from its first non-null code, or why there is none."""
    prof = _ingest(spark, tables_dir, prefix).profile.where(F.col("code_pos").isNotNull())
    return prof.select("source_file", "first_code", "prefix", "family",
                       F.col("family_outcome").alias("outcome"))


def validate_header(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Header against the family's: match, renamed (same width) or mismatch."""
    prof = _ingest(spark, tables_dir, prefix).profile.where(F.col("family_outcome") == "ok")
    return prof.select("source_file", "family", F.col("header_check").alias("header_action"),
                       F.col("header_width").cast("int").alias("found_width"),
                       F.col("expected_width").cast("int").alias("expected_width"))


def conform_header(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Every field of accepted files under the family's column name at its position."""
    ing = _ingest(spark, tables_dir, prefix)
    names = F.broadcast(ing.registry.as_frame(spark).select("family", "expected"))
    return (ing.conformed.join(names, "family")
            .select("source_file", "record_no", "family", "expected",
                    F.posexplode(family_fields(ing.registry)).alias("pos0", "value"))
            .select("source_file", "record_no", (F.col("pos0") + 1).cast("int").alias("col_pos"),
                    "family", F.element_at("expected", F.col("pos0") + 1).alias("col_name"), "value"))


# ---------------------------------------------------------------- row filters

def filter_valid_codes(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Records of validated files whose code is two capitals and three digits."""
    return (cleaning.filter_valid_codes(_ingest(spark, tables_dir, prefix).conformed)
            .select("source_file", "record_no", "production_code"))


def drop_duplicate_rows(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Valid records that are the first of their repeats within the file."""
    return _ingest(spark, tables_dir, prefix).kept.select("source_file", "record_no")


def drop_null_rows(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Kept records with no missing value in any column."""
    return _ingest(spark, tables_dir, prefix).cleaned.select("source_file", "record_no")


def clean_rows(spark: SparkSession, tables_dir: str, prefix: str = "raw/",
               run_ts: dt.datetime | None = None) -> DataFrame:
    """Cleaned records stamped with the run's processing time."""
    return _ingest(spark, tables_dir, prefix, run_ts).cleaned.select(
        "source_file", "record_no", "processing_ts")


def skip_empty_files(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Validated files and whether they have no valid code (and so stage nothing)."""
    ing = _ingest(spark, tables_dir, prefix)
    accepted = ing.profile.where(F.col("header_check").isin("match", "renamed")).select("source_file")
    counts = (accepted.join(ing.valid_counts, "source_file", "left")
              .select("source_file", F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows")))
    return cleaning.skip_empty_files(counts)


def route_to_staging(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Each cleaned file's staging table, from the code of its first kept row."""
    return _ingest(spark, tables_dir, prefix).routes.select(
        "source_file", "stg_table", F.col("rows").cast("long"), F.col("distinct_codes").cast("long"))


# ---------------------------------------------------------------- whole runs

def ingest_to_staging(spark: SparkSession, tables_dir: str, prefix: str = "raw/",
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Append one run's rows to the family staging datasets and keep its report; return the rows.

    The rows are in the unified staging columns.
    """
    root = new_work_dir(spark, "ingest-to-staging")
    store = staging_store(spark, Tables(spark, tables_dir), root)
    return run_ingest(_ingest(spark, tables_dir, prefix, run_ts), store, *_logs(root)).staged


def ingest_file_report(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """One outcome per listed file, with counts and target table, kept as a table."""
    return materialized(_ingest(spark, tables_dir, prefix).report(), "ingest-report")


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Every data record the run does not stage, with the reason, kept as a quarantine table."""
    return materialized(_ingest(spark, tables_dir, prefix).quarantine(), "quarantine").drop("family")


def ingest_status_summary(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Files and rows per outcome and family, for monitoring."""
    rep = _ingest(spark, tables_dir, prefix).report()
    return (rep.groupBy("status", "family")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
                 F.sum("rows_valid").cast("long").alias("rows_valid"),
                 F.sum("rows_loaded").cast("long").alias("rows_loaded")))


def header_variants(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """Distinct headers of readable files, how many files use each, and family fit."""
    ing = _ingest(spark, tables_dir, prefix)
    reg = ing.registry.as_frame(spark)
    counts = (ing.profile.where(F.col("readable")).groupBy("header")
              .agg(F.count(F.lit(1)).alias("files")))
    # The registry has one row per family and does not grow; it is collected
    # into two literal lookups.
    fams = reg.collect()
    exact = F.lit(None).cast("string")
    for r in fams:
        exact = F.when(F.col("header") == F.array(*[F.lit(x) for x in r["expected"]]),
                       F.lit(r["family"])).otherwise(exact)
    widths = F.array(*[F.struct(F.lit(r["expected_width"]).alias("w"), F.lit(r["family"]).alias("f"))
                       for r in fams])
    same = F.array_sort(F.transform(F.filter(widths, lambda s: s["w"] == F.size("header")),
                                    lambda s: s["f"]))
    return counts.select("header", "files", exact.alias("exact_family"),
                         same.alias("same_width_families"))


def null_rate_by_column(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """How often each family column is missing in accepted files, before cleaning."""
    ing = _ingest(spark, tables_dir, prefix)
    names = F.broadcast(ing.registry.as_frame(spark).select("family", "expected"))
    stats = (ing.conformed.select("family", F.posexplode(family_fields(ing.registry)).alias("pos0", "v"))
             .groupBy("family", "pos0")
             .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("v").isNull()).alias("nulls")))
    return (stats.join(names, "family")
            .select("family", (F.col("pos0") + 1).cast("int").alias("col_pos"),
                    F.element_at("expected", F.col("pos0") + 1).alias("col_name"),
                    "records", "nulls", (F.col("nulls") / F.col("records")).alias("null_rate")))


def approx_top_codes(spark: SparkSession, tables_dir: str, prefix: str = "raw/", k: int = 10) -> DataFrame:
    """The most frequent raw code texts (first field) over all data records.

    Counts are exact: one grouping pass with map-side partial counts, so the
    shuffle carries one row per distinct text per task.  Exact counts meet any
    error bound an estimate would have to.
    """
    recs = _ingest(spark, tables_dir, prefix).records
    counts = recs.groupBy(F.element_at("raw", 1).alias("code")).agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc_nulls_last("code")).limit(k)


# ---------------------------------------------------------------- jobs that write

def _logs(root: str) -> tuple[str, str]:
    """Where a run's report and its rejected records go, next to staging."""
    return f"{root}/ingest_report", f"{root}/quarantine"


def staging_store(spark: SparkSession, t: Tables, root: str) -> StagingStore:
    """The folder's staging tables as they are, with what jobs write under ``root``."""
    return StagingStore(spark, f"{root}/staging", t.registry,
                        base={fam: t.staging(fam) for fam in STAGING_TABLES})


def append_staging(spark: SparkSession, tables_dir: str, prefix: str = "raw/",
                   run_ts: dt.datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Append one run's staged rows to the family staging tables; show all rows.

    Earlier loads are the given staging tables (read-only); the run's rows are
    appended to family datasets under ``work_dir`` partitioned by stg_table, and
    the per-file report is kept next to them.  The result is every staging row,
    earlier loads first, measures as numbers.
    """
    t = Tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "append-staging")
    store = staging_store(spark, t, root)
    ing = Ingest(t.objects, t.lines, t.registry, resolve_run_ts(t, run_ts), prefix)
    run_ingest(ing, store, *_logs(root))
    return store.read_all(measures_as_double=True)


def ingest_folder(spark: SparkSession, root: str, registry: Registry, run_ts: dt.datetime, prefix: str = "raw/",
                  work_dir: str | None = None) -> DataFrame:
    """Ingest the CSV files of a folder tree and trace every staged row to its line.

    source_file is the path below ``root``.  The rows are appended to the family staging
    tables under ``work_dir``, with the per-file report and the rejected records beside
    them, and come back with first_line, the number of the line on which each starts.
    """
    files = materialized(list_folder(spark, root, prefix), "folder-listing")
    out = work_dir or new_work_dir(spark, "ingest-folder")
    ing = Ingest(files, read_folder_lines(files, root), registry, run_ts, prefix)
    return run_ingest(ing, StagingStore(spark, f"{out}/staging", registry), *_logs(out)).traced


def incremental_ingest_since(spark: SparkSession, tables_dir: str, prefix: str = "raw/",
                             since: dt.datetime | None = None, run_ts: dt.datetime | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Ingest only objects modified strictly after ``since`` (the last high-water mark).

    The greatest last_modified read is stored as the next run's ``since``
    (``<work_dir>/high_water_mark.json``), and report rows are written only for
    the files read.  Without ``since`` the stored mark is used, else the
    midpoint of the listing's upload times.
    """
    t = Tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "incremental-ingest")
    mark_path = f"{root}/high_water_mark.json"
    if since is None:
        since = _read_mark(spark, mark_path) or _midpoint(listing_ops.list_csv_files(t.objects, prefix),
                                                           "last_modified")
    ing = Ingest(t.objects, t.lines, t.registry, resolve_run_ts(t, run_ts), prefix, since=since)
    result = run_ingest(ing, staging_store(spark, t, root), *_logs(root))
    newest = ing.profile.agg(F.max("last_modified").alias("m")).first()["m"]
    if newest is not None:
        _write_mark(spark, mark_path, newest)
    return result.staged


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, prefix: str = "raw/",
                             run_ts: dt.datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Stage only the files no staging table holds yet, so each is staged once.

    A file is done when it is a source_file of any staging table, the given
    ones or those appended under ``work_dir``, or was one before its rows were retired.
    """
    t = Tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "resume-ingest")
    store = staging_store(spark, t, root)
    done = store.staged_files()
    ing = Ingest(t.objects, t.lines, t.registry, resolve_run_ts(t, run_ts), prefix, skip_files=done)
    return run_ingest(ing, store, *_logs(root)).staged


def ingest_and_promote_all(spark: SparkSession, tables_dir: str, prefix: str = "raw/",
                           run_ts: dt.datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Nightly run: ingest into staging, then promote each family's whole staging table.

    One run time stamps the staged rows and the inserts.  Each family's new
    production version is committed separately; if any promotion fails the run
    ends with an error after the others are written.
    """
    t = Tables(spark, tables_dir)
    ts = resolve_run_ts(t, run_ts)
    root = work_dir or new_work_dir(spark, "nightly")
    store = staging_store(spark, t, root)
    run_ingest(Ingest(t.objects, t.lines, t.registry, ts, prefix), store, *_logs(root))
    outputs, errors = [], []
    for fam, name in PRODUCTION_TABLES.items():
        target = VersionedTable(spark, f"{root}/{name}", base=t.path(name))
        try:
            run_promotion(target, store.read(fam), fam, ts)
        except Exception as exc:  # other families still promote; the run fails below
            errors.append(f"{fam}: {exc}")
        outputs.append(unified_production(target.read(), fam))
    if errors:
        raise RuntimeError("promotion failed for " + "; ".join(errors))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


UNIFIED_PRODUCTION = ["family", "id", "production_code", "unit_id", "parent_id", "child_position",
                      "operator", "column_a_stage_a", "column_b_stage_a", "column_c_stage_a",
                      "column_d_stage_a", "comment", "test", "this_is_not_real", "updated_at"]


def unified_production(df: DataFrame, family: str, *extra: Column) -> DataFrame:
    """A family's production rows under the columns of all families, with ``extra`` columns after them."""
    spec = PROMOTIONS[family]
    cols = []
    for c in UNIFIED_PRODUCTION:
        if c == "family":
            cols.append(F.lit(family).alias(c))
        elif c in spec.production_columns:
            cols.append(F.col(c))
        else:
            text = c in ("production_code", "unit_id", "parent_id", "child_position", "operator", "id")
            cols.append(F.lit(None).cast("string" if text else "double").alias(c))
    return df.select(*cols, *extra)


def _midpoint(df: DataFrame, column: str) -> dt.datetime:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = as_utc(row["lo"]), as_utc(row["hi"])
    return lo + (hi - lo) / 2


def _read_mark(spark: SparkSession, path: str) -> dt.datetime | None:
    from millrace.sources.versioned import path_exists
    if not path_exists(spark, path):
        return None
    text = "\n".join(r["value"] for r in spark.read.text(path).collect())
    return dt.datetime.fromisoformat(json.loads(text)["since"])


def _write_mark(spark: SparkSession, path: str, value: dt.datetime) -> None:
    payload = json.dumps({"since": as_utc(value).isoformat()})
    spark.createDataFrame([(payload,)], "value STRING").coalesce(1).write.mode("overwrite").text(path)
