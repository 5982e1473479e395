"""Intermediate tables that several branches of a job read, and how rows are spread over cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where several branches of a job read one expensive intermediate: it is
    computed once, a lost executor re-reads the files instead of recomputing the
    lineage, and the planner sees the table's real size (so a small per-file
    table is broadcast under the size threshold, and shuffled beyond it).
    """
    from millrace.session import new_work_dir
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(table: DataFrame, column: str) -> DataFrame:
    """A stored table's rows dealt to all cores by ``column``, if it is read in fewer parts than there are cores.

    A small file is one part, and each later step would run on the few cores that read
    it.  Large tables come in enough parts and are not moved.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores, column)
