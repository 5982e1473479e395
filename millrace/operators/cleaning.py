"""Row filters of the loader and the choice of each file's staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_codes(conformed: DataFrame) -> DataFrame:
    """Records whose production code is two capitals and three digits.

    No trimming or case folding, and the family is not checked, so 'ZZ999' or
    'CD002' in an EF file pass while ' EF001' and 'ef001' do not.
    """
    return conformed.where(F.col("valid_code"))


def drop_duplicate_rows(valid: DataFrame, compared: list[str]) -> DataFrame:
    """Keep, per file, the first of each group of records equal in every column.

    Columns compare by their inferred type: numbers as numbers (7, 7.0 and 007
    are equal), booleans as truth values, text exactly, null equal to null; this
    is equality of the typed-text columns ``compared``.  Records of different
    files never match.  A grouping of plain numbers with map-side partial
    aggregation, so a file with many copies of one row is combined before the
    shuffle.  record_no and first_line are the first record's; copies counts the group.
    """
    return (valid.groupBy("source_file", "family", *compared)
            .agg(F.min("record_no").alias("record_no"), F.min("first_line").alias("first_line"), F.count(F.lit(1)).alias("copies")))


def drop_null_rows(kept: DataFrame, flag: str = "incomplete") -> DataFrame:
    """Drop records with a missing value in any column, padding included."""
    return kept.where(~F.col(flag))


def valid_counts(kept: DataFrame) -> DataFrame:
    """Per file: records passing the code filter; no row for a file without any."""
    return kept.groupBy("source_file").agg(F.sum("copies").alias("valid_rows"))


def skip_empty_files(counts: DataFrame) -> DataFrame:
    """Mark accepted files with no valid code: they stage nothing."""
    return counts.select("source_file", "valid_rows",
                         (F.col("valid_rows") == 0).alias("skipped"))


def route_to_staging(cleaned: DataFrame, code_column: str = "production_code") -> DataFrame:
    """Each cleaned file's staging table: 'stg_' and the code of its first kept row.

    The whole file goes there, whatever codes its other rows carry.  rows and
    distinct_codes describe the kept rows.
    """
    return (cleaned.groupBy("source_file")
            .agg(F.concat(F.lit("stg_"), F.min_by(code_column, "record_no")).alias("stg_table"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(code_column).alias("distinct_codes")))
