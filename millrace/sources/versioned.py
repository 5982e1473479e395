"""Tables kept as complete versions in numbered folders.

A write goes to a new folder ``version=<n>``; Spark's job commit makes it whole
and drops the ``_SUCCESS`` marker last, so a reader that takes the newest folder
with a marker sees the old or the new version, never a mix.  Readers fall back
to a base table (an existing snapshot) when no version was written yet.  One
writer at a time: a second writer racing for the same number fails instead of
mixing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see all of it or none; fails if ``path`` is there."""
    target, fs = _fs(spark, path)
    half = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.part")
    out = fs.create(half, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(half, target):
        raise FileExistsError(f"another writer made {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    p, fs = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files right under ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith(VERSION_PREFIX) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def version_path(self, n: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{n:08d}"

    def current_path(self) -> str | None:
        v = self.versions()
        if v:
            return self.version_path(v[-1])
        return self.base

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no version of {self.root} and no base table")
        return self.spark.read.parquet(path)

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its folder.

        The number follows every existing folder, committed or not, so a write
        that failed half way is skipped over rather than reused.
        """
        taken = [int(n[len(VERSION_PREFIX):]) for n in list_dirs(self.spark, self.root)
                 if n.startswith(VERSION_PREFIX)]
        path = self.version_path(max(taken, default=0) + 1)
        df.write.mode("errorifexists").parquet(path)
        return path
