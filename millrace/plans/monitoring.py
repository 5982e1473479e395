"""Monitoring and analysis questions over staging, production and the bucket.

All are groupings with map-side partial aggregation or equi-joins, so their
cost grows with the data and no group is gathered in one task, except where a
result row must list a group (noted per function).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.keys import surrogate_key, to_double
from millrace.operators.reshape import melt
from millrace.registry import EF_LABELS, PROMOTIONS, STAGING_MEASURES, TEXT_LIMITS
from millrace.sources import objects as listing_ops
from millrace.sources.staging import read_staging as read_named_staging
from millrace.sources.staging import unify
from millrace.sources.tables import STAGING_TABLES, Tables

CD_MEASURES = list(STAGING_MEASURES)


def _staging_union(t: Tables, measures_as_double: bool = False) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [unify(t.staging(f), f, measures_as_double) for f in STAGING_TABLES])


# ---------------------------------------------------------------- staging

def read_staging(spark: SparkSession, tables_dir: str, name: str = "stg_EF001") -> DataFrame:
    """Every load of one named staging table (exact, case-sensitive name)."""
    t = Tables(spark, tables_dir)
    return read_named_staging({f: t.staging(f) for f in STAGING_TABLES}, name)


def staging_reload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files staged by more than one run, and whether every load held the same rows.

    same_rows: each distinct row (ignoring processing_ts) occurs in every load of
    the file, and every load holds only such rows.
    """
    t = Tables(spark, tables_dir)
    parts = []
    for fam in STAGING_TABLES:
        stg = t.staging(fam)
        row_cols = [c for c in stg.columns if c not in ("processing_ts",)]
        loads = (stg.groupBy("source_file")
                 .agg(F.count_distinct("processing_ts").alias("loads"),
                      F.min("processing_ts").alias("first_load"),
                      F.max("processing_ts").alias("last_load"),
                      F.count(F.lit(1)).alias("rows"))
                 .where(F.col("loads") > 1))
        per_row = (stg.select(*row_cols, "processing_ts").distinct()
                   .groupBy(*row_cols).agg(F.count(F.lit(1)).alias("in_loads"))
                   .groupBy("source_file").agg(F.min("in_loads").alias("min_in_loads")))
        parts.append(loads.join(per_row, "source_file")
                     .select(F.lit(fam).alias("family"), "source_file", "loads", "first_load",
                             "last_load", "rows", (F.col("min_in_loads") == F.col("loads")).alias("same_rows")))
    return reduce(DataFrame.unionByName, parts)


def staged_rows_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and loads per staging table and UTC load date."""
    stg = _staging_union(Tables(spark, tables_dir))
    return (stg.groupBy("stg_table", F.to_date("processing_ts").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("source_file").alias("files"),
                 F.count_distinct("source_file", "processing_ts").alias("loads")))


def code_volume_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k codes with most staged rows (ties at the k-th place included), with share.

    The per-code counts are reduced with a distributed top-k; only the k-th
    count and the total come to the driver, as two numbers.
    """
    stg = _staging_union(Tables(spark, tables_dir))
    counts = stg.groupBy("production_code").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows")).limit(k).agg(F.min("rows").alias("kth")).first()["kth"]
    total = counts.agg(F.sum("rows").alias("n")).first()["n"]
    if top is None:
        return counts.select("production_code", "rows", F.lit(0.0).alias("share"),
                             F.lit(0).cast("int").alias("rank")).limit(0)
    kept = counts.where(F.col("rows") >= F.lit(top))
    rank = F.rank().over(Window.orderBy(F.desc("rows")))
    return kept.select("production_code", "rows", (F.col("rows") / F.lit(float(total))).alias("share"),
                       rank.cast("int").alias("rank"))


def ef_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EF staged rows per code and exact label text, and the pivot column it feeds."""
    stg = Tables(spark, tables_dir).staging("EF")
    label = F.lit(None).cast("string")
    for text, name in EF_LABELS.items():
        label = F.when(F.col("comment") == text, F.lit(name)).otherwise(label)
    return (stg.groupBy("production_code", "comment").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("pivot_label", label))


def _key_tuples(t: Tables) -> DataFrame:
    parts = []
    for fam in STAGING_TABLES:
        keys = PROMOTIONS[fam].key_columns
        stg = t.staging(fam)
        parts.append(stg.select(F.lit(fam).alias("family"), surrogate_key(*keys).alias("id"),
                                F.to_json(F.array(*[F.col(k) for k in keys])).alias("tuple"),
                                "source_file", "processing_ts", *_promoted_values(fam)))
    return reduce(DataFrame.unionByName, parts)


def _promoted_values(family: str) -> list:
    """The values a promotion writes for a staging row, numbers as numbers."""
    if family == "CD":
        vals = [to_double(m) for m in STAGING_MEASURES]
        label = F.lit(None).cast("string")
    elif family == "AB":
        vals = [to_double("column_a_stage_a")] + [F.lit(None).cast("double")] * 3
        label = F.lit(None).cast("string")
    else:
        vals = [to_double(m) for m in STAGING_MEASURES[:3]] + [F.lit(None).cast("double")]
        label = F.col("comment")
    return [F.struct(label.alias("label"), *[v.alias(f"v{i}") for i, v in enumerate(vals)]).alias("promoted")]


def staging_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids in more than one staging row, and whether those rows disagree.

    Disagreement is min(values) <> max(values) per id, a partial aggregate,
    so a key held by many rows is never gathered in one task.  Rows are first
    summed up per load, which leaves only the files to count apart.
    """
    loads = (_key_tuples(Tables(spark, tables_dir)).groupBy("family", "id", "source_file", "processing_ts")
             .agg(F.count(F.lit(1)).alias("rows"), F.min("promoted").alias("lo"), F.max("promoted").alias("hi")))
    return (loads.groupBy("family", "id")
            .agg(F.sum("rows").alias("rows"), F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("loads"),
                 F.min("lo").alias("lo"), F.max("hi").alias("hi"))
            .where(F.col("rows") > 1)
            .select("family", "id", "rows", "files", "loads",
                    (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting")))


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids reached by more than one distinct key tuple (fields joined without a separator)."""
    rows = _key_tuples(Tables(spark, tables_dir))
    return (rows.groupBy("family", "id")
            .agg(F.count_distinct("tuple").alias("tuples"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("tuples") > 1))


def mixed_code_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged loads whose rows carry more than one production code.

    codes lists a load's distinct codes; codes are two capitals and three
    digits, so the list is bounded by the code space.
    """
    stg = _staging_union(Tables(spark, tables_dir))
    return (stg.groupBy("family", "source_file", "processing_ts")
            .agg(F.min("stg_table").alias("stg_table"),
                 F.array_sort(F.collect_set("production_code")).alias("codes"))
            .where(F.size("codes") > 1)
            .withColumn("other_family",
                        F.exists("codes", lambda c: F.substring(c, 1, 2) != F.col("family"))))


def truncated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged values longer than their production column, per family and column."""
    t = Tables(spark, tables_dir)
    parts = []
    for fam in STAGING_TABLES:
        spec = PROMOTIONS[fam]
        cols = list(spec.text_columns)
        stg = t.staging(fam)
        long_cells = (melt(stg, [], cols, "column_name", "value", cast=None)
                      .withColumn("len", F.length("value")))
        limit = F.lit(None).cast("int")
        for c in cols:
            limit = F.when(F.col("column_name") == c, F.lit(TEXT_LIMITS[c])).otherwise(limit)
        parts.append(long_cells.where(F.col("len") > limit)
                     .groupBy("column_name")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.count_distinct("value").alias("distinct_values"),
                          F.max("len").cast("int").alias("max_length"))
                     .select(F.lit(fam).alias("family"), "*"))
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_units_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct units per CD code (HyperLogLog++, 1% error)."""
    stg = Tables(spark, tables_dir).staging("CD")
    return (stg.groupBy("production_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("unit_id", rsd=0.01).alias("units")))


def stratified_sample_staging(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 7,
                              salt_buckets: int = 64) -> DataFrame:
    """A uniform sample of min(k, n) EF staging rows per staging table.

    Every row gets a key hashed from the seed, all its columns and its number among
    identical rows; the k smallest keys per table are the sample, however the table
    is split into files.  To keep a large table out of one task the rows are salted
    into buckets, the k smallest are taken per bucket, then per table: the overall k
    smallest are always among the buckets' k smallest.
    """
    stg = Tables(spark, tables_dir).staging("EF")
    copies = stg.groupBy(*stg.columns).agg(F.count(F.lit(1)).alias("_n"))
    keyed = (copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
             .withColumn("_u", F.xxhash64(F.lit(seed), F.to_json(F.struct(*stg.columns)), "_copy"))
             .withColumn("_b", F.pmod(F.col("_u"), F.lit(salt_buckets))))
    first = keyed.withColumn("_r", F.row_number().over(
        Window.partitionBy("stg_table", "_b").orderBy("_u"))).where(F.col("_r") <= k)
    second = first.withColumn("_r", F.row_number().over(
        Window.partitionBy("stg_table").orderBy("_u"))).where(F.col("_r") <= k)
    return second.select(*stg.columns)


def daily_measure_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CD code and UTC load date: rows and mean of each measure."""
    stg = Tables(spark, tables_dir).staging("CD")
    names = ["mean_a", "mean_b", "mean_c", "mean_d"]
    return (stg.groupBy("production_code", F.to_date("processing_ts").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.avg(to_double(m)).alias(n) for m, n in zip(STAGING_MEASURES, names)]))


# ---------------------------------------------------------------- bucket

def duplicate_content_objects(spark: SparkSession, tables_dir: str, prefix: str = "raw/") -> DataFrame:
    """CSV objects with identical bytes (equal etag) under more than one key.

    keys lists the group's keys sorted, so a large group of copies makes one
    wide row; the grouping itself is partial.
    """
    listing = Tables(spark, tables_dir).objects
    csv = listing.where(F.col("object_key").startswith(prefix) & F.col("object_key").endswith(".csv"))
    return (csv.groupBy("etag")
            .agg(F.count(F.lit(1)).alias("objects"), F.max("size_bytes").alias("size_bytes"),
                 F.array_sort(F.collect_list("object_key")).alias("keys"))
            .where(F.col("objects") > 1))


def late_uploads(spark: SparkSession, tables_dir: str, max_delay_hours: float = 72.0) -> DataFrame:
    """Objects uploaded more than max_delay_hours after the date in their folder."""
    objs = Tables(spark, tables_dir).objects
    date_text = F.regexp_extract("object_key", r"^raw/(\d{4}-\d{2}-\d{2})/", 1)
    dated = (objs.withColumn("folder_date", F.try_to_timestamp(F.nullif(date_text, F.lit("")),
                                                               F.lit("yyyy-MM-dd")).cast("date"))
             .where(F.col("folder_date").isNotNull()))
    hours = (F.unix_micros("last_modified") - F.unix_micros(F.col("folder_date").cast("timestamp"))) / F.lit(3.6e9)
    return (dated.select("object_key", "folder_date", "last_modified", hours.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(max_delay_hours)))


def ingest_backlog(spark: SparkSession, tables_dir: str, prefix: str = "raw/",
                   now: dt.datetime | None = None) -> DataFrame:
    """Listed CSV objects no staging load has taken yet, with their age in hours."""
    t = Tables(spark, tables_dir)
    now = now or t.snapshot_run_ts
    done = _staging_union(t).select(F.col("source_file").alias("object_key")).distinct()
    todo = listing_ops.list_csv_files(t.objects, prefix).join(done, "object_key", "left_anti")
    age = (F.lit(now).cast("timestamp").cast("double") - F.col("last_modified").cast("double")) / F.lit(3600.0)
    return todo.select("object_key", "size_bytes", "last_modified", age.alias("age_hours"))


# ---------------------------------------------------------------- production

def operator_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator text: slots, panels, codes and mean measure A."""
    ab = Tables(spark, tables_dir).production("AB")
    return (ab.groupBy("operator")
            .agg(F.count(F.lit(1)).alias("slots"), F.count_distinct("parent_id").alias("parents"),
                 F.count_distinct("production_code").alias("codes"),
                 F.avg("column_a_stage_a").alias("mean_a")))


def unit_operator_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EF results joined to the AB assembly of the same unit id."""
    t = Tables(spark, tables_dir)
    ef = t.production("EF").select("unit_id", F.col("id").alias("ef_id"), "comment", "test",
                                   "this_is_not_real")
    ab = t.production("AB").select("unit_id", F.col("id").alias("ab_id"), "operator", "column_a_stage_a")
    return ef.join(ab, "unit_id").select("unit_id", "ef_id", "ab_id", "operator", "column_a_stage_a",
                                         "comment", "test", "this_is_not_real")


def _cd_long(t: Tables) -> DataFrame:
    return melt(t.production("CD"), ["id", "production_code"], CD_MEASURES)


def measure_stats_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of each CD measure per code."""
    return (_cd_long(Tables(spark, tables_dir)).groupBy("production_code", "measure")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("stddev"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def measure_quantiles_by_code(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of each CD measure per code (rank error 1/accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (_cd_long(Tables(spark, tables_dir)).groupBy("production_code", "measure")
            .agg(F.count("value").alias("n"), q.alias("q"))
            .select("production_code", "measure", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def measure_outliers(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """CD values more than ``threshold`` population stddevs from their code's mean."""
    long = _cd_long(Tables(spark, tables_dir)).where(F.col("value").isNotNull())
    stats = (long.groupBy("production_code", "measure")
             .agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd")))
    z = (F.col("value") - F.col("mu")) / F.col("sd")
    return (long.join(stats, ["production_code", "measure"])
            .where(F.col("sd") > 0)
            .select("id", "production_code", "measure", "value", z.alias("z"))
            .where(F.abs("z") > threshold))


def measure_correlation_cd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of each pair of CD measures per code, over rows with both values."""
    cd = Tables(spark, tables_dir).production("CD")
    pairs = [(x, y) for i, x in enumerate(CD_MEASURES) for y in CD_MEASURES[i + 1:]]
    cells = F.array(*[F.struct(F.lit(x).alias("measure_x"), F.lit(y).alias("measure_y"),
                               F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.col(x)).alias("x"),
                               F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.col(y)).alias("y"))
                      for x, y in pairs])
    long = cd.select("production_code", F.inline(cells))
    agg = (long.groupBy("production_code", "measure_x", "measure_y")
           .agg(F.count("x").alias("n"), F.corr("x", "y").alias("r0"),
                F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy")))
    r = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r0"))
    return agg.select("production_code", "measure_x", "measure_y", "n", r.alias("r"))


def parent_label_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored EF parent id: slots, slots with all three labels, mean per label."""
    ef = Tables(spark, tables_dir).production("EF")
    labels = list(EF_LABELS.values())
    complete = F.col(labels[0]).isNotNull() & F.col(labels[1]).isNotNull() & F.col(labels[2]).isNotNull()
    return (ef.groupBy("parent_id")
            .agg(F.count(F.lit(1)).alias("slots"), F.count_if(complete).alias("complete"),
                 *[F.avg(c).alias(f"mean_{c}") for c in labels]))


def position_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per panel: positions assembled (AB), tested (EF), untested and unassembled."""
    t = Tables(spark, tables_dir)
    ab = t.production("AB").select("parent_id", "child_position", F.lit(1).alias("in_ab"), F.lit(0).alias("in_ef"))
    ef = t.production("EF").select("parent_id", "child_position", F.lit(0).alias("in_ab"), F.lit(1).alias("in_ef"))
    per_pos = (ab.unionByName(ef).groupBy("parent_id", "child_position")
               .agg(F.max("in_ab").alias("a"), F.max("in_ef").alias("e")))
    return (per_pos.groupBy("parent_id")
            .agg(F.count_if((F.col("a") == 1) & F.col("child_position").isNotNull()).alias("ab_positions"),
                 F.count_if((F.col("e") == 1) & F.col("child_position").isNotNull()).alias("ef_positions"),
                 F.count_if((F.col("a") == 1) & (F.col("e") == 0) & F.col("child_position").isNotNull()).alias("untested"),
                 F.count_if((F.col("a") == 0) & (F.col("e") == 1) & F.col("child_position").isNotNull()).alias("unassembled")))


def prod_key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production rows whose id is not the key their stored columns give."""
    t = Tables(spark, tables_dir)
    parts = []
    for fam in STAGING_TABLES:
        prod = t.production(fam)
        keys = ["production_code", "unit_id", "operator"] if fam == "AB" else ["production_code", "unit_id"]
        expected = surrogate_key(*keys)
        parts.append(prod.select(F.lit(fam).alias("family"), "id", expected.alias("expected_id"))
                     .where(~F.col("id").eqNullSafe(F.col("expected_id")))
                     .withColumn("reason", F.when(F.lower("id") == F.lower("expected_id"), F.lit("case"))
                                 .otherwise(F.lit("value"))))
    return reduce(DataFrame.unionByName, parts)



# ---------------------------------------------------------------- anomaly scoring

MAD_TO_SIGMA = 1.4826   # median absolute deviation to standard deviation, for normal data
ANOMALY_SCORE = 3.5     # modified z-score beyond which a reading is flagged


def _robust_model(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (production_code, measure): median and scaled MAD of the non-null values.

    Two groupings (median, then median absolute deviation), each a partial
    aggregate with approximate percentiles, so a large product line is summarised
    without gathering its values in one task.
    """
    vals = values.where(F.col("value").isNotNull())
    centre = (vals.groupBy("production_code", "measure")
              .agg(F.percentile_approx("value", 0.5, accuracy).alias("centre"),
                   F.count(F.lit(1)).alias("n_model")))
    spread = (vals.join(centre, ["production_code", "measure"])
              .groupBy("production_code", "measure")
              .agg(F.percentile_approx(F.abs(F.col("value") - F.col("centre")), 0.5, accuracy).alias("mad")))
    return centre.join(spread, ["production_code", "measure"]).withColumn(
        "scale", F.col("mad") * F.lit(MAD_TO_SIGMA))


def reading_anomaly_model(spark: SparkSession, tables_dir: str, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Score every staged CD measure and EF label reading against its product line's normal range.

    The model is learned from production values (CD measures; EF per-label
    means) per production code and measure: a robust centre (median) and scale
    (MAD).  A staged reading's score is (value - centre) / scale, and it is
    anomalous beyond ``threshold``; a line with no spread gives no score.
    """
    t = Tables(spark, tables_dir)
    labels = list(EF_LABELS.values())
    model = _robust_model(
        melt(t.production("CD"), ["production_code"], CD_MEASURES)
        .unionByName(melt(t.production("EF"), ["production_code"], labels)))
    cd = melt(t.staging("CD").select(F.lit("CD").alias("family"), "source_file", "processing_ts",
                                     surrogate_key("production_code", "unit_id").alias("id"),
                                     F.substring("production_code", 1, 5).alias("production_code"),
                                     *[to_double(m).alias(m) for m in CD_MEASURES]),
              ["family", "id", "source_file", "processing_ts", "production_code"], CD_MEASURES)
    reading = sum(to_double(m) for m in STAGING_MEASURES[:3]) / F.lit(3.0)
    label = F.lit(None).cast("string")
    for text, name in EF_LABELS.items():
        label = F.when(F.col("comment") == text, F.lit(name)).otherwise(label)
    ef = (t.staging("EF")
          .select(F.lit("EF").alias("family"),
                  surrogate_key("production_code", "parent_id", "child_position").alias("id"),
                  "source_file", "processing_ts", F.substring("production_code", 1, 5).alias("production_code"),
                  label.alias("measure"), reading.alias("value"))
          .where(F.col("measure").isNotNull()))
    score = (F.col("value") - F.col("centre")) / F.col("scale")
    return (cd.unionByName(ef).where(F.col("value").isNotNull())
            .join(model, ["production_code", "measure"], "left")
            .select("family", "id", "source_file", "processing_ts", "production_code", "measure", "value",
                    "centre", "scale", F.when(F.col("scale") > 0, score).alias("score"))
            .withColumn("anomalous", F.coalesce(F.abs("score") > F.lit(threshold), F.lit(False))))


def ingest_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per ingest run, family and reason, beside those of the run before.

    Copies that a retried write left count once.  Only the list of runs, one row per
    run, is put in order as a whole.
    """
    group = ["run_ts", "family", "reason"]
    counts = (Tables(spark, tables_dir).read("quarantine").select(*group, "source_file", "record_no").distinct()
              .groupBy(*group, "source_file").agg(F.count(F.lit(1)).alias("records"))
              .groupBy(*group).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("files")))
    runs = counts.select("run_ts").distinct().withColumn("previous_run", F.lag("run_ts").over(Window.orderBy("run_ts")))
    before = counts.select(F.col("run_ts").alias("previous_run"), F.col("family").alias("f"), F.col("reason").alias("r"),
                           F.col("records").alias("previous"))
    now = counts.join(runs, "run_ts").alias("now")
    joined = now.join(before.alias("before"), (F.col("now.previous_run") == F.col("before.previous_run"))
                      & F.col("family").eqNullSafe(F.col("f")) & (F.col("reason") == F.col("r")), "left")
    previous = F.when(F.col("now.previous_run").isNotNull(), F.coalesce("previous", F.lit(0)))
    return joined.select(*group, "records", "files", previous.alias("previous_records"))
