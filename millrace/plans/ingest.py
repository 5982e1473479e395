"""Ingest: listed CSV objects to family staging rows, with a per-file report.

The whole run is one plan, whatever the number of files: one scan of the
lines, one per-file profile joined back once, one grouping for repeats and one
for routes.  The file stays the unit of meaning (family, types, repeats and
route are per file) by carrying source_file as a key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import cleaning
from millrace.operators.joins import materialized, spread
from millrace.operators.profile import code_value, conformed_records, data_records, file_profile, misses_value, typed
from millrace.operators.staging_rows import STAGED_COLUMNS, with_staging_columns
from millrace.registry import Registry
from millrace.sources.objects import list_csv_files, object_lines_of
from millrace.sources.records import DEFAULT_BLOCK_LINES, ParsedFiles, parse_lines

REPORT_COLUMNS = ["source_file", "status", "family", "header_action", "rows_read", "rows_valid",
                  "rows_loaded", "distinct_codes", "stg_table", "message"]


class Ingest:
    """The lazily built plan of one ingest run.

    objects: listing rows (object_key, size_bytes, last_modified); lines:
    (object_key, line_no, line_text).  ``since`` keeps only objects modified
    strictly later; ``skip_files`` (a DataFrame with source_file) leaves out
    files that are already done.  ``run_ts`` may be a function, called only when
    rows are stamped.
    """

    def __init__(self, objects: DataFrame, lines: DataFrame, registry: Registry,
                 run_ts: dt.datetime | Callable[[], dt.datetime], prefix: str = "raw/", since: dt.datetime | None = None,
                 skip_files: DataFrame | None = None, block_lines: int = DEFAULT_BLOCK_LINES):
        listing = list_csv_files(objects, prefix)
        if since is not None:
            listing = listing.where(F.col("last_modified") > F.lit(since).cast("timestamp"))
        if skip_files is not None:
            listing = listing.join(skip_files.select(F.col("source_file").alias("object_key")),
                                   "object_key", "left_anti")
        self.listing = listing
        self.lines = lines
        self.registry = registry
        self._run_ts = run_ts
        self.block_lines = block_lines

    @cached_property
    def run_ts(self) -> dt.datetime:
        return self._run_ts() if callable(self._run_ts) else self._run_ts

    @cached_property
    def parsed(self) -> ParsedFiles:
        """Records and per-file line facts, materialised once for every branch."""
        cached: list = []
        p = parse_lines(object_lines_of(spread(self.lines, "line_no"), self.listing), self.block_lines, keep=cached)
        try:
            return ParsedFiles(records=materialized(p.records, "records"),
                               files=materialized(p.files, "file-lines"))
        finally:
            for df in cached:
                df.unpersist()

    @cached_property
    def profile(self) -> DataFrame:
        """Per-file decisions, materialised once (one small row per listed file)."""
        return materialized(file_profile(self.listing, self.parsed, self.registry), "file-profile")

    @cached_property
    def records(self) -> DataFrame:
        """Data records of readable files (see read_csv_records)."""
        return data_records(self.parsed, self.profile)

    @cached_property
    def conformed(self) -> DataFrame:
        return conformed_records(self.records, self.registry)

    @property
    def compared(self) -> list[str]:
        width = max(len(h) for h in self.registry.headers.values())
        return [typed(i) for i in range(1, width + 1)]

    @cached_property
    def kept(self) -> DataFrame:
        """First record of each group of repeats among valid records, materialised once.

        A valid code is text in any file, so the code as typed is the code as read.
        """
        valid = cleaning.filter_valid_codes(self.conformed)
        kept = cleaning.drop_duplicate_rows(valid, self.compared)
        return materialized(kept.withColumn("production_code", code_value(self.registry, typed))
                            .withColumn("incomplete", misses_value(self.registry)), "kept-records")

    @cached_property
    def cleaned(self) -> DataFrame:
        return (cleaning.drop_null_rows(self.kept)
                .withColumn("processing_ts", F.lit(self.run_ts).cast("timestamp")))

    @cached_property
    def routes(self) -> DataFrame:
        return cleaning.route_to_staging(self.cleaned)

    @cached_property
    def valid_counts(self) -> DataFrame:
        return cleaning.valid_counts(self.kept)

    @cached_property
    def staged_all(self) -> DataFrame:
        """Cleaned rows of every routed file with staging columns and stored texts."""
        routed = self.cleaned.join(self.routes.select("source_file", "stg_table"), "source_file")
        return with_staging_columns(routed, self.registry)

    def staged(self) -> DataFrame:
        """The staged rows, in the unified staging columns."""
        return self.staged_all.select(*STAGED_COLUMNS)

    def report(self, load_errors: DataFrame | None = None) -> DataFrame:
        """Exactly one outcome per listed file.

        load_errors (source_file) marks files whose staging write failed.
        """
        rep = (self.profile
               .join(self.valid_counts, "source_file", "left")
               .join(self.routes, "source_file", "left"))
        if load_errors is not None:
            rep = rep.join(load_errors.select("source_file", F.lit(True).alias("load_failed")),
                           "source_file", "left")
        else:
            rep = rep.withColumn("load_failed", F.lit(False))
        status = (F.when(F.col("early_status").isNotNull(), F.col("early_status"))
                  .when(F.coalesce(F.col("valid_rows"), F.lit(0)) == 0, F.lit("no_valid_rows"))
                  .when(F.col("stg_table").isNull(), F.lit("empty_after_cleaning"))
                  .when(F.coalesce(F.col("load_failed"), F.lit(False)), F.lit("load_error"))
                  .otherwise(F.lit("loaded")))
        rep = rep.withColumn("status", status)
        loaded = F.col("status") == "loaded"
        of = lambda text, *columns: F.format_string(text, *[F.col(c) for c in columns])
        message = (F.when(F.col("status") == "read_error", F.col("read_problem"))
                   .when(F.col("status") == "missing_code_column", of("no code column among %s fields", "header_width"))
                   .when(F.col("status") == "empty_code_column", of("no code in %s records", "rows_read"))
                   .when(F.col("status") == "unknown_family", of("no family for first code %s", "first_code"))
                   .when(F.col("status") == "header_mismatch", of("%s fields, family %s has %s", "header_width", "family", "expected_width"))
                   .when(F.col("status") == "no_valid_rows", of("no well-formed code in %s records", "rows_read"))
                   .when(F.col("status") == "empty_after_cleaning", of("each of %s valid records misses a value", "valid_rows"))
                   .when(F.col("status") == "load_error", of("%s rows could not be written to %s", "rows", "stg_table"))
                   .otherwise(of("%s of %s records staged", "rows", "rows_read")))
        return rep.select(
            "source_file", "status", "family", "header_action",
            F.col("rows_read").cast("long").alias("rows_read"),
            F.coalesce(F.col("valid_rows"), F.lit(0)).cast("long").alias("rows_valid"),
            F.when(loaded, F.col("rows")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
            F.when(loaded, F.col("distinct_codes")).otherwise(F.lit(0)).cast("long").alias("distinct_codes"),
            F.when(loaded, F.col("stg_table")).alias("stg_table"),
            message.alias("message"))

    def quarantine(self, report: DataFrame | None = None) -> DataFrame:
        """Every data record the run did not stage, with its file's family and the reason.

        Only repeats depend on other records: a valid one that is not the first of its group.
        """
        report = report if report is not None else self.report()
        files = report.select("source_file", "status")
        out = ["source_file", "record_no", "family", "reason", F.col("raw").alias("fields")]
        rejected = (self.records.join(files.where("status <> 'loaded'"), "source_file")
                    .withColumn("reason", F.col("status")))
        loaded = self.conformed.join(files.where("status = 'loaded'"), "source_file", "left_semi")
        first = self.kept.select("source_file", "record_no", F.lit(True).alias("first"))
        valid = loaded.where("valid_code").join(first, ["source_file", "record_no"], "left")
        reason = F.when(F.col("first").isNull(), F.lit("duplicate")).when(F.col("incomplete"), F.lit("incomplete"))
        return (rejected.select(*out)
                .unionByName(loaded.where("not valid_code").withColumn("reason", F.lit("invalid_code")).select(*out))
                .unionByName(valid.withColumn("reason", reason).where("reason is not null").select(*out)))
