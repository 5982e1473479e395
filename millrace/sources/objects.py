"""The object-store listing: which objects an ingest run reads."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.registry import Registry

LISTING_COLUMNS = ["object_key", "size_bytes", "last_modified"]


def list_csv_files(objects: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Objects whose key starts with ``prefix`` and ends in '.csv', at any depth.

    Both tests are exact and case-sensitive, so '.CSV' keys and keys under
    'rawdata/' are out.  Zero-byte objects and objects with no lines are listed
    all the same (the ingest reports them as unreadable).  There is no page limit.
    """
    key = F.col("object_key")
    return (objects
            .where(key.startswith(prefix) & key.endswith(".csv"))
            .select(*LISTING_COLUMNS))


def valid_filename(objects: DataFrame, registry: Registry) -> DataFrame:
    """Flag keys whose file name is a family prefix, three digits and '.csv'.

    folder is the key up to its last '/', '' when it has none.  The folder is not
    checked; the name test is case-sensitive with nothing before or after.
    """
    families = "|".join(re.escape(f) for f in registry.families)
    pattern = rf"^({families})\p{{Nd}}{{3}}\.csv\z"
    key = F.col("object_key")
    name = F.substring_index(key, "/", -1)
    folder = F.when(F.instr(key, "/") > 0,
                    F.expr("left(object_key, length(object_key) - length(substring_index(object_key, '/', -1)) - 1)")
                    ).otherwise(F.lit(""))
    return objects.select(
        "object_key",
        folder.alias("folder"),
        F.coalesce(name.rlike(pattern), F.lit(False)).alias("valid"),
    )


def object_lines_of(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines of the listed objects only, as (source_file, line_no, line_text).

    A left-semi join: the listing has one row per object and is far smaller than
    the lines, so adaptive execution broadcasts it once its size is measured.
    """
    return (lines.join(listing.select("object_key"), "object_key", "left_semi")
            .select(F.col("object_key").alias("source_file"), "line_no", "line_text"))
