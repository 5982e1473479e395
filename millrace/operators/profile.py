"""Per-file decisions: readability, family, header check and column types.

Everything the loader decides once per file is computed from one aggregation
over the exploded fields of all data records, grouped by (file, position), with
map-side partial aggregation; a file of any size contributes one small row per
column.  The per-file table is then joined back to the records once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import (BOOLEAN_TEXTS, FLOAT_PATTERN, INTEGER_PATTERN, TRUE_TEXTS,
                                     canonical_number_text, is_valid_code, null_if_token)
from millrace.operators.joins import materialized
from millrace.registry import CODE_COLUMN, Registry
from millrace.sources.records import ParsedFiles


def _is_integer(v):
    return v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()


def column_stats(parsed: ParsedFiles) -> DataFrame:
    """Per (source_file, col_pos): counts that decide the column's type.

    present: data records with a field at that position; nonnull: of those, not
    a missing-value token; bad_*: non-null values that do not fit the type;
    first_record: the rec_index of the first non-null value.  Only numbers are summed
    up, so the fields are grouped in a hash table and never sorted.
    """
    data = parsed.records.where(F.col("rec_index") > 1)
    exploded = data.select("source_file", "rec_index",
                           F.posexplode("raw").alias("pos0", "raw_value"))
    v = null_if_token(F.col("raw_value"))
    return (exploded
            .withColumn("v", v)
            .groupBy("source_file", (F.col("pos0") + 1).alias("col_pos"))
            .agg(F.count(F.lit(1)).alias("present"),
                 F.count("v").alias("nonnull"),
                 F.count_if(F.col("v").isNotNull() & ~_is_integer(F.col("v"))).alias("bad_int"),
                 F.count_if(F.col("v").isNotNull() & ~F.col("v").rlike(FLOAT_PATTERN)).alias("bad_float"),
                 F.count_if(F.col("v").isNotNull() & ~F.col("v").isin(BOOLEAN_TEXTS)).alias("bad_bool"),
                 F.min(F.when(F.col("v").isNotNull(), F.col("rec_index"))).alias("first_record")))


def first_codes(parsed: ParsedFiles, found: DataFrame) -> DataFrame:
    """The code in one record of each file, by the file's (source_file, code_pos, rec_index)."""
    code = null_if_token(F.get("raw", F.col("code_pos") - 1))
    return parsed.records.join(found, ["source_file", "rec_index"]).groupBy("source_file").agg(F.min(code).alias("first_code"))


def inferred_type(nulls, bad_int, bad_float, bad_bool):
    """'integer', 'float', 'boolean' or 'text', from a column's counts."""
    return (F.when((nulls == 0) & (bad_int == 0), F.lit("integer"))
            .when(bad_float == 0, F.lit("float"))
            .when((nulls == 0) & (bad_bool == 0), F.lit("boolean"))
            .otherwise(F.lit("text")))


def file_profile(listing: DataFrame, parsed: ParsedFiles, registry: Registry) -> DataFrame:
    """One row per listed file with every per-file decision up to the header check.

    Columns: source_file, size_bytes, last_modified, readable, read_problem,
    header, header_width, rows_read, code_pos, first_code, prefix, family,
    family_outcome, expected, header_action, types (inferred type per header
    position), early_status (the rejecting status, or null when accepted).
    """
    spark = listing.sparkSession
    headers = (parsed.records.where(F.col("rec_index") == 1)
               .select("source_file", F.col("raw").alias("header")))
    stats = materialized(column_stats(parsed), "column-stats")
    per_file = (stats.groupBy("source_file")
                .agg(F.max(F.when(F.col("col_pos") == 1, F.col("present"))).alias("rows_read_s"),
                     F.max(F.when(F.col("present") > 0, F.col("col_pos"))).alias("max_width"),
                     F.array_sort(F.collect_list(F.struct(
                         "col_pos", "present", "nonnull", "bad_int", "bad_float", "bad_bool"))).alias("cols")))

    prof = (listing.withColumnRenamed("object_key", "source_file")
            .join(parsed.files, "source_file", "left")
            .join(headers, "source_file", "left")
            .join(per_file, "source_file", "left"))

    rows_read = F.coalesce(F.col("rows_read_s"), F.lit(0)).cast("long")
    problem = (F.when(F.col("size_bytes") == 0, F.lit("zero bytes"))
               .when(F.col("physical_lines").isNull(), F.lit("no lines"))
               .when(F.col("open_quote"), F.lit("unclosed quote"))
               .when(F.col("header").isNull(), F.lit("no header"))
               .when(F.coalesce(F.col("max_width"), F.lit(0)) > F.size("header"),
                     F.lit("a data record has more fields than the header")))
    prof = (prof.withColumn("read_problem", problem)
            .withColumn("readable", F.col("read_problem").isNull())
            .withColumn("rows_read", F.when(F.col("readable"), rows_read))
            .withColumn("header_width", F.size("header")))

    # Column types per header position; positions no record reaches are all null.  A
    # file without records says nothing about its columns: they are text.
    def col_type(i):
        stat = F.get(F.filter("cols", lambda s: s["col_pos"] == i + 1), F.lit(0))
        nulls = F.col("rows_read") - F.coalesce(stat["nonnull"], F.lit(0))
        found = inferred_type(nulls, F.coalesce(stat["bad_int"], F.lit(0)),
                              F.coalesce(stat["bad_float"], F.lit(0)),
                              F.coalesce(stat["bad_bool"], F.lit(0)))
        return F.when(F.col("rows_read") == 0, F.lit("text")).otherwise(found)

    prof = prof.withColumn("types", F.when(F.col("readable"),
                                           F.transform("header", lambda h, i: col_type(i))))

    code_pos = F.array_position("header", CODE_COLUMN).cast("int")
    prof = prof.withColumn("code_pos", F.when(F.col("readable") & (code_pos > 0), code_pos))
    code_stats = stats.select("source_file", F.col("col_pos").alias("code_pos"), F.col("first_record").alias("rec_index"))
    coded = headers.select("source_file", code_pos.alias("code_pos")).join(code_stats, ["source_file", "code_pos"])
    prof = (prof.join(first_codes(parsed, coded), "source_file", "left")
            .withColumn("first_code", F.when(F.col("code_pos").isNotNull(), F.col("first_code")))
            .withColumn("prefix", F.substring("first_code", 1, 2)))

    reg = F.broadcast(registry.as_frame(spark).withColumnRenamed("family", "reg_family"))
    prof = prof.join(reg, F.col("prefix") == F.col("reg_family"), "left")
    prof = (prof.withColumn("family", F.col("reg_family"))
            .withColumn("family_outcome", F.when(F.col("code_pos").isNull(), F.lit(None))
                        .when(F.col("first_code").isNull(), F.lit("empty_code_column"))
                        .when(F.col("family").isNull(), F.lit("unknown_family"))
                        .otherwise(F.lit("ok")))
            .withColumn("header_check", F.when(F.col("family_outcome") == "ok",
                                               F.when(F.col("header") == F.col("expected"), F.lit("match"))
                                               .when(F.col("header_width") == F.col("expected_width"), F.lit("renamed"))
                                               .otherwise(F.lit("mismatch"))))
            .withColumn("header_action", F.when(F.col("header_check") != "mismatch", F.col("header_check")))
            .withColumn("early_status",
                        F.when(~F.col("readable"), F.lit("read_error"))
                        .when(F.col("code_pos").isNull(), F.lit("missing_code_column"))
                        .when(F.col("family_outcome") != "ok", F.col("family_outcome"))
                        .when(F.col("header_check") == "mismatch", F.lit("header_mismatch"))))
    return prof.select("source_file", "size_bytes", "last_modified", "readable", "read_problem",
                       "header", "header_width", "rows_read", "code_pos", "first_code", "prefix",
                       "family", "family_outcome", "expected", "expected_width", "header_check",
                       "header_action", "types", "early_status")


def typed_text(v, t):
    """A field's value as the loader's typed column writes it, as text.

    Numbers become their shortest decimal text (007 and 7.0 become 7), booleans
    'True' or 'False', text stays as it is; null stays null.
    """
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(t == "integer", v.try_cast("bigint").cast("string"))
            .when(t == "float", canonical_number_text(v))
            .when(t == "boolean", F.when(v.isin(TRUE_TEXTS), F.lit("True")).otherwise(F.lit("False")))
            .otherwise(v))


def data_records(parsed: ParsedFiles, profile: DataFrame) -> DataFrame:
    """Data records of readable files, padded to the header width.

    Columns: source_file, record_no, first_line, header, raw (field texts, tokens kept,
    padded with nulls), width, plus the file's decisions.
    """
    files = profile.where(F.col("readable")).select(
        "source_file", "header", "header_width", "family", "header_check", "types",
        "early_status", "code_pos")
    pad = F.array_repeat(F.lit(None).cast("string"),
                         F.greatest(F.col("header_width") - F.col("width"), F.lit(0)))
    return (parsed.records.where(F.col("rec_index") > 1).join(files, "source_file")
            .select("source_file", (F.col("rec_index") - 1).alias("record_no"), "first_line", "header",
                    F.concat("raw", pad).alias("raw"), "width", "header_width", "family",
                    "header_check", "types", "early_status", "code_pos"))


def with_null_tokens(records: DataFrame) -> DataFrame:
    """Add ``fields``: the raw fields with missing-value tokens as null."""
    return records.withColumn("fields", F.transform("raw", null_if_token))


def field(i: int) -> str:
    """Name of the i-th (1-based) field column of a conformed record."""
    return f"f{i}"


def typed(i: int) -> str:
    """Name of the i-th typed-text column of a conformed record."""
    return f"c{i}"


def conformed_records(records: DataFrame, registry: Registry) -> DataFrame:
    """Records of accepted files under their family's names, typed per file.

    An accepted file has its family's width, so fields become the columns f1..fW
    (W the widest family; missing-value tokens as null) and c1..cW (typed text:
    the form in which repeats are compared and values are staged).  Plain
    columns keep every step in generated code.  Adds production_code (the value
    at the family's code position, as read), valid_code, and incomplete (a
    missing value in any of the family's columns).
    """
    width = max(len(h) for h in registry.headers.values())
    accepted = records.where(F.col("header_check").isin("match", "renamed"))
    cols = []
    for i in range(1, width + 1):
        cols.append(null_if_token(F.get("raw", i - 1)).alias(field(i)))
    own = ["source_file", "record_no", "first_line", "family", "raw"]
    out = accepted.select(*own, "types", *cols)
    out = out.select(*own, *[field(i) for i in range(1, width + 1)],
                     *[typed_text(F.col(field(i)), F.get("types", i - 1)).alias(typed(i))
                       for i in range(1, width + 1)])
    return (out.withColumn("production_code", code_value(registry))
            .withColumn("valid_code", is_valid_code(F.col("production_code")))
            .withColumn("incomplete", misses_value(registry, field)))


def code_value(registry: Registry, name=field) -> F.Column:
    """The value at the family's code position, among the columns that ``name`` names by position."""
    out = F.lit(None).cast("string")
    for fam in registry.families:
        out = F.when(F.col("family") == fam, F.col(name(registry.code_position(fam)))).otherwise(out)
    return out


def misses_value(registry: Registry, name=typed) -> F.Column:
    """True when any of the family's columns has no value, among the columns that ``name`` names by position.

    A value has a typed text whenever it is not null, so both kinds of columns tell.
    """
    out = F.lit(None).cast("boolean")
    for fam in registry.families:
        missing = F.lit(False)
        for i in range(1, len(registry.headers[fam]) + 1):
            missing = missing | F.col(name(i)).isNull()
        out = F.when(F.col("family") == fam, missing).otherwise(out)
    return out


def family_fields(registry: Registry, prefix: str = "f") -> F.Column:
    """The record's fields (or typed texts) as an array of its family's width."""
    width = max(len(h) for h in registry.headers.values())
    full = F.array(*[F.col(f"{prefix}{i}") for i in range(1, width + 1)])
    n = F.lit(None).cast("int")
    for fam in registry.families:
        n = F.when(F.col("family") == fam, F.lit(len(registry.headers[fam]))).otherwise(n)
    return F.slice(full, 1, n)
