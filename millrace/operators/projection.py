"""Staging rows cast to production types, with surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.keys import concat_id, surrogate_key, to_double, to_varchar
from millrace.registry import PROMOTIONS, TEXT_LIMITS


def project(staging: DataFrame, family: str, extra: list | None = None) -> DataFrame:
    """One row per staging row: id, cut text columns, unit id, DOUBLE measures.

    The id hashes the untruncated key fields; text columns are then cut to
    their production lengths.  processing_ts and source_file are kept, and
    ``extra`` columns (expressions over the staging row) are appended.
    """
    spec = PROMOTIONS[family]
    cols = [surrogate_key(*spec.key_columns).alias("id")]
    for c in spec.text_columns:
        if c == "comment" or c == "operator":
            continue
        cols.append(to_varchar(c, TEXT_LIMITS[c]).alias(c))
    if spec.builds_unit_id:
        cols.append(concat_id("parent_id", "child_position").alias("unit_id"))
    for c in ("operator", "comment"):
        if c in spec.text_columns:
            cols.append(to_varchar(c, TEXT_LIMITS[c]).alias(c))
    cols += [to_double(m).alias(m) for m in spec.measures]
    cols += [F.col("processing_ts"), F.col("source_file")]
    return staging.select(*cols, *(extra or []))


def project_cd(stg_cd: DataFrame) -> DataFrame:
    return project(stg_cd, "CD")


def project_ab(stg_ab: DataFrame) -> DataFrame:
    return project(stg_ab, "AB")


def project_ef(stg_ef: DataFrame) -> DataFrame:
    return project(stg_ef, "EF")
