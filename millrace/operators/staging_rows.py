"""Staged rows: a family's typed record under the unified staging columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.keys import to_double
from millrace.registry import STAGING_MEASURES, STAGING_TEXT_COLUMNS, Registry

STAGED_COLUMNS = ["family", "stg_table", "source_file", *STAGING_TEXT_COLUMNS,
                  *STAGING_MEASURES, "processing_ts"]


def family_value(registry: Registry, column: str, prefix: str = "c") -> Column:
    """The value of a staging column for each row's family; null where it has none."""
    out = F.lit(None).cast("string")
    for fam in registry.families:
        pos = registry.position(fam, column)
        if pos is not None:
            out = F.when(F.col("family") == fam, F.col(f"{prefix}{pos}")).otherwise(out)
    return out


def with_staging_columns(df: DataFrame, registry: Registry) -> DataFrame:
    """Add the staging text columns and measures (as DOUBLE and as stored text).

    Text columns hold the typed text (numbers in shortest decimal form); the
    measures are read as numbers, so a measure that is not a number fails the
    job under ANSI casts.
    """
    out = df
    for c in STAGING_TEXT_COLUMNS:
        out = out.withColumn(c, family_value(registry, c))
    for m in STAGING_MEASURES:
        out = (out.withColumn(f"{m}_text", family_value(registry, m))
               .withColumn(m, to_double(f"{m}_text")))
    return out
