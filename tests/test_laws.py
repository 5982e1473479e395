"""Queries without reference SQL, checked against brute force or their stated laws."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from millrace.plans import intake, monitoring
from millrace.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def test_approx_distinct_units_within_five_percent(spark, sf):
    exact = {r[0]: r[1] for r in Tables(spark, sf).staging("CD").groupBy("production_code")
             .agg(F.count_distinct("unit_id")).collect()}
    for r in monitoring.approx_distinct_units_by_code(spark, sf).collect():
        assert abs(r["units"] - exact[r["production_code"]]) <= 0.05 * exact[r["production_code"]] + 1e-9


def test_quantiles_are_values_of_the_right_rank(spark, sf):
    cd = Tables(spark, sf).production("CD").toPandas()
    for r in monitoring.measure_quantiles_by_code(spark, sf).collect():
        vals = sorted(cd.loc[cd.production_code == r["production_code"], r["measure"]].dropna())
        assert r["n"] == len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - q * len(vals)) <= 0.01 * len(vals) + 1 for k in ranks)


def test_sample_sizes_membership_and_seed(spark, sf, tmp_path):
    stg = Tables(spark, sf).staging("EF")
    n = {r[0]: r[1] for r in stg.groupBy("stg_table").count().collect()}
    s1 = monitoring.stratified_sample_staging(spark, sf, k=5, seed=3)
    got = {r[0]: r[1] for r in s1.groupBy("stg_table").count().collect()}
    assert got == {t: min(5, c) for t, c in n.items()}
    assert s1.exceptAll(stg.select(*s1.columns)).count() == 0
    # The same rows in other files, in another order.
    stg.orderBy(F.desc("column_a_stage_a")).repartition(7).write.parquet(f"{tmp_path}/stg_ef.parquet")
    s2 = monitoring.stratified_sample_staging(spark, str(tmp_path), k=5, seed=3)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))


def test_anomaly_scores_flag_far_readings(spark, sf, tmp_path):
    """Made-up products whose normal measure is about 10 or about 1000, and readings of 10, 1000 and none."""
    t = Tables(spark, sf)
    normal = [(code, middle + i % 7 / 10) for code, middle in (("CD901", 10), ("CD902", 1000)) for i in range(70)]
    values = spark.createDataFrame(normal, "code STRING, v DOUBLE")
    measures = [f"column_{x}_stage_a" for x in "abcd"]
    t.production("CD").limit(1).drop("production_code", *measures).crossJoin(
        values.select(F.col("code").alias("production_code"), *[F.col("v").alias(m) for m in measures])).write.parquet(f"{tmp_path}/prod_cd.parquet")
    readings = spark.createDataFrame([(c, v) for c in ("CD901", "CD902") for v in ("10.3", "1000.3", None)], "production_code STRING, v STRING")
    t.staging("CD").limit(1).drop("production_code", *measures).crossJoin(
        readings.select("production_code", *[F.col("v").alias(m) for m in measures])).write.parquet(f"{tmp_path}/stg_cd.parquet")
    for name in ("prod_ef", "stg_ef"):
        t.read(name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r["production_code"], r["measure"], r["value"], r["anomalous"]) for r in monitoring.reading_anomaly_model(spark, str(tmp_path)).collect()}
    assert got == {(c, m, v, (c == "CD901") != (v == 10.3)) for c in ("CD901", "CD902") for m in measures for v in (10.3, 1000.3)}


def test_append_staging_adds_the_run_rows(spark, sf):
    t = Tables(spark, sf)
    before = sum(t.staging(f).count() for f in ("CD", "AB", "EF"))
    run_rows = intake.ingest_to_staging(spark, sf).count()
    after = intake.append_staging(spark, sf, work_dir=tempfile.mkdtemp(prefix="millrace-test-"))
    assert after.count() == before + run_rows


def test_incremental_and_resume_laws(spark, sf):
    full = intake.ingest_to_staging(spark, sf)
    early = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    inc = intake.incremental_ingest_since(spark, sf, since=early, work_dir=tempfile.mkdtemp(prefix="millrace-test-"))
    assert sorted(map(tuple, inc.collect())) == sorted(map(tuple, full.collect()))
    root = tempfile.mkdtemp(prefix="millrace-test-")
    first = intake.resume_ingest_after_stop(spark, sf, work_dir=root).count()
    again = intake.resume_ingest_after_stop(spark, sf, work_dir=root).count()
    assert again == 0
    done = {r[0] for f in ("CD", "AB", "EF") for r in Tables(spark, sf).staging(f).select("source_file").collect()}
    assert first == full.where(~F.col("source_file").isin(list(done))).count()
