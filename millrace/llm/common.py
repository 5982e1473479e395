"""Small helpers that the text operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import millrace

from millrace.session import new_work_dir

# White space inside a regular expression class: space and the controls tab to carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone."""
    return F.translate(text, UPPER, LOWER)


def n_words(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def hash_pair(value: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes of a value under different seeds, a 128-bit key made of plain numbers."""
    return F.xxhash64(value), F.xxhash64(F.lit(1), value)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a fresh folder all executors share and read them back.

    Cuts the lineage: a lost executor costs no earlier stage, and later steps
    read the rows instead of computing them again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder.

    Also lets Python workers that see this package's folder import it from there;
    elsewhere it has to be installed or sent with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(millrace.__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)
    return spark.read.parquet(f"{folder}/{name}.parquet")
