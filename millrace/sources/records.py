"""CSV records from object lines.

A file's text is its lines in order.  Records are CSV: fields split at commas
outside double quotes, and a quoted field may span lines, so whether a line
starts a new record depends on the quotes of every line before it in the file.

That is a running sum per file, and one file may hold a large share of all lines,
so it is computed as a two-level scan that never puts a whole file in one task:

1. lines are cut into blocks of ``block_lines`` consecutive lines of one file; a
   window inside each block gives each line its quote parity and record count
   relative to the block start, for both possible start states (inside or
   outside a quoted field);
2. a tiny table of per-block totals is scanned per file to get each block's true
   start state and record offset;
3. the offsets are joined back to the lines (same partitioning, so only the small
   side moves).

Lines that start inside a quoted field are glued to their record; only those
(rare) records go through a grouping step.  Single-line records go straight on.

Most files need none of this: where no line is blank or has an odd number of quotes,
every line is a record and its number is the record's.  One grouping finds these files,
and their lines are neither moved nor sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import csv_split, quote_parity
from millrace.operators.joins import materialized

DEFAULT_BLOCK_LINES = 4096


@dataclass
class ParsedFiles:
    """Result of parsing: records and per-file facts.

    records: source_file, rec_index (1 is the header), first_line (number of the line
      it starts on), raw (field texts, quotes removed, null tokens kept) and width
      (field count).
    files: source_file, physical_lines, open_quote (the text ends inside a quoted
      field, which makes the file unreadable).
    """

    records: DataFrame
    files: DataFrame


def _strip_cr(c):
    return F.when(c.endswith("\r"), F.expr("substring(line_text, 1, length(line_text) - 1)")).otherwise(c)


def parse_lines(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                keep: list | None = None) -> ParsedFiles:
    """Parse (source_file, line_no, line_text) rows into CSV records.

    When ``keep`` is a list, the sorted and windowed lines are cached (the
    records and the per-file facts both read them) and appended to it, so the
    caller can release them once both are written.
    """
    text = lines.select("source_file", F.col("line_no").cast("long").alias("line_no"), _strip_cr(F.col("line_text")).alias("text"))
    odd = F.max((F.col("text") == "") | (quote_parity(F.col("text")) == 1))
    facts = materialized(text.groupBy("source_file").agg(F.count(F.lit(1)).alias("physical_lines"), odd.alias("odd")), "line-counts")
    plain = text.join(facts.where("not odd"), "source_file", "left_semi")
    other = _parse_blocks(text.join(facts.where("odd"), "source_file", "left_semi"), block_lines, keep)
    records = (plain.select("source_file", F.col("line_no").alias("rec_index"), F.col("line_no").alias("first_line"), "text")
               .unionByName(other.records))
    return ParsedFiles(records=records.select("source_file", "rec_index", "first_line", csv_split(F.col("text")).alias("raw"))
                       .withColumn("width", F.size("raw")),
                       files=facts.where("not odd").select("source_file", "physical_lines", F.lit(False).alias("open_quote")).unionByName(other.files))


def _parse_blocks(text: DataFrame, block_lines: int, keep: list | None) -> ParsedFiles:
    """Records (their text not yet split) of files in which a line may be blank or part of a longer record."""
    base = (text.withColumn("q", quote_parity(F.col("text")))
            .withColumn("blk", F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long")))

    in_block = Window.partitionBy("source_file", "blk").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nonempty = F.col("text") != ""
    local = (base
             .withColumn("p", (F.coalesce(F.sum("q").over(before), F.lit(0)) % 2).cast("int"))
             .withColumn("c0", F.sum(((F.col("p") == 0) & nonempty).cast("int")).over(upto))
             .withColumn("c1", F.sum(((F.col("p") == 1) & nonempty).cast("int")).over(upto)))
    if keep is not None:
        local = local.persist()
        keep.append(local)

    per_file = Window.partitionBy("source_file").orderBy("blk")
    prior = per_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (local.groupBy("source_file", "blk")
              .agg((F.sum("q") % 2).cast("int").alias("bq"),
                   F.max("c0").alias("n0"), F.max("c1").alias("n1"),
                   F.count(F.lit(1)).alias("n_lines"))
              .withColumn("h", (F.coalesce(F.sum("bq").over(prior), F.lit(0)) % 2).cast("int"))
              .withColumn("off", F.coalesce(
                  F.sum(F.when(F.col("h") == 0, F.col("n0")).otherwise(F.col("n1"))).over(prior),
                  F.lit(0)))
              .withColumn("open_quote",
                          (F.sum("bq").over(Window.partitionBy("source_file")) % 2) == 1))

    files = (blocks.groupBy("source_file")
             .agg(F.sum("n_lines").alias("physical_lines"),
                  F.max("open_quote").alias("open_quote")))

    placed = (local.join(blocks.select("source_file", "blk", "h", "off", "open_quote"),
                         ["source_file", "blk"])
              .where(~F.col("open_quote"))
              .withColumn("is_start", ((F.col("p") + F.col("h")) % 2) == 0)
              .withColumn("rec_index", F.col("off") + F.when(F.col("h") == 0, F.col("c0"))
                          .otherwise(F.col("c1")))
              .where(~F.col("is_start") | nonempty))

    single = (placed.where(F.col("is_start") & (F.col("q") == 0))
              .select("source_file", "rec_index", F.col("line_no").alias("first_line"), "text"))
    multi = (placed.where(~(F.col("is_start") & (F.col("q") == 0)))
             .groupBy("source_file", "rec_index")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
             .select("source_file", "rec_index", F.get("parts", F.lit(0))["line_no"].alias("first_line"),
                     F.array_join(F.transform("parts", lambda x: x["text"]), "\n").alias("text")))
    return ParsedFiles(records=single.unionByName(multi), files=files)
