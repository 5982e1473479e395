"""Tables kept in hash buckets of their key, where a new version rewrites only some buckets.

Rows lie in ``<root>/data/write=<n>-<id>/bucket=<k>/``.  A version is a small file that
names, for every bucket, the write whose rows are valid, so it is made of old and new
buckets and all earlier versions stay readable.  It also holds the mark of the run that
made it, so rows and mark become visible together or not at all.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.versioned import list_dirs, list_files, read_text, write_new

# A bucket of this many rows is a file of about 100 MB.
ROWS_PER_BUCKET = 1_000_000


class BucketedTable:
    """One table under ``root`` with the columns of ``schema`` (DDL) and a unique ``key``.

    One writer at a time: of two that write the same version, the second fails.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        names = list_files(self.spark, f"{self.root}/versions")
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def state(self, version: int | None = None) -> dict:
        """Number of buckets, folder of each filled bucket and mark of a version (default: the newest)."""
        version = self.versions()[-1] if version is None else version
        return json.loads(read_text(self.spark, f"{self.root}/versions/{version:08d}.json"))

    def bucket(self, count: int | None = None) -> Column:
        """The bucket of a row, from its key."""
        return F.pmod(F.xxhash64(self.key), F.lit(count or self.state()["count"])).cast("int")

    def read(self, version: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of a version (default: the newest), of all buckets or only the given ones."""
        folders = self.state(version)["folders"]
        wanted = folders if buckets is None else {str(b) for b in buckets} & set(folders)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        rows = (self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
                .parquet(*[f"{self.root}/data/{folders[b]}/bucket={b}" for b in sorted(wanted)]))
        return rows.drop("write", "bucket")

    def create(self, rows: DataFrame, mark: str, count: int) -> int:
        """Write the first version, in ``count`` buckets."""
        return self._commit(rows, {"count": count, "folders": {}, "mark": mark}, 1)

    def replace(self, rows: DataFrame | None, buckets: Iterable[int], mark: str) -> int:
        """Write a version in which ``rows`` are all rows of ``buckets``; the other buckets stay as they are."""
        state, version = self.state(), self.versions()[-1] + 1
        gone = {str(b) for b in buckets}
        state["folders"] = {b: folder for b, folder in state["folders"].items() if b not in gone}
        return self._commit(rows, state | {"mark": mark}, version)

    def _commit(self, rows: DataFrame | None, state: dict, version: int) -> int:
        if rows is not None:
            folder = f"write={version:08d}-{uuid.uuid4().hex}"
            placed = rows.withColumn("bucket", self.bucket(state["count"]))
            placed.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}")
            for name in list_dirs(self.spark, f"{self.root}/data/{folder}"):
                state["folders"][name.removeprefix("bucket=")] = folder
        write_new(self.spark, f"{self.root}/versions/{version:08d}.json", json.dumps(state))
        return version
