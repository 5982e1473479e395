"""Staging rows to database tables named stg_<code>, one table per route, name case kept."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A delimited identifier, so 'stg_EF001' keeps its case in the database."""
    return '"' + name.replace('"', '""') + '"'


def append_staging_jdbc(staged: DataFrame, url: str, properties: dict | None = None,
                        batch_size: int = 10_000) -> tuple[DataFrame, list[str]]:
    """Append each staging table's rows to the database table of that exact name.

    Spark's JDBC writer creates a missing table and appends to an existing one;
    it never replaces.  The staged rows are cached so each table's write reads
    them once; there is one write per staging table (bounded by the code space,
    not by the number of files).  Returns the rows written and the names of
    tables whose write failed (their files are then reported as load_error).
    """
    rows = staged.persist(StorageLevel.MEMORY_AND_DISK)
    names = sorted(r["stg_table"] for r in rows.select("stg_table").distinct().collect())
    failed = []
    for name in names:
        try:
            (rows.where(F.col("stg_table") == name)
             .write.option("batchsize", batch_size)
             .jdbc(url, quoted(name), mode="append", properties=properties or {}))
        except Exception:  # reported per table; the caller marks those files load_error
            failed.append(name)
    written = rows.where(~F.col("stg_table").isin(failed)) if failed else rows
    return written, failed
