"""Chat formatting: collapse logged snapshots of growing conversations, render the rest.

A chat service that logs the whole history at every reply stores one
conversation many times, each copy a prefix of the next.  Every turn gets a
rolling hash of all turns up to it, so that a conversation's last hash shows up
among the inner hashes of any longer conversation that starts with it.  An
anti-join on these hashes leaves the maximal conversations, which are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX = ["pos", "p0", "p1", "p2", "p3"]
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn_hash(seed: int) -> Column:
    """Hash of a turn at its position; nulls differ from empty strings."""
    parts = [c for name in ("role", "text") for c in (F.col(name).isNull(), F.coalesce(name, F.lit("")))]
    return F.xxhash64(F.lit(seed), F.col("pos"), *parts)


def _halves() -> list[Column]:
    low = F.lit(0xFFFFFFFF)
    return [half for h in map(_turn_hash, (0, 1)) for half in (h.bitwiseAND(low), F.shiftrightunsigned(h, 32))]


def lone_turns(turns: DataFrame) -> DataFrame:
    """Each distinct turn without conv_id as a conversation of its own, with the columns of ``turn_prefixes``."""
    rows = turns.where("conv_id is null").select("conv_id", "turn", "role", "text").distinct().withColumn("pos", F.lit(1))
    return rows.select("conv_id", "role", "text", "pos", F.lit(1).cast("long").alias("n_turns"),
                       *(h.alias(f"p{i}") for i, h in enumerate(_halves())))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Turns with their position, the conversation's length and the rolling hash up to the turn.

    The hash sums four 32-bit parts of two seeded hashes.  Each summand covers the
    turn's position, so the sums stand for the ordered list of turns.
    """
    order = Window.partitionBy("conv_id").orderBy(*(F.col(c).asc_nulls_last() for c in ("turn", "role", "text")))
    same = F.struct("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", "role", "text")
            .withColumn("again", F.lag(same).over(order).eqNullSafe(same))
            .where(~F.col("again")).drop("again")
            .withColumn("pos", F.row_number().over(order)))
    rows = rows.withColumns({f"h{i}": h for i, h in enumerate(_halves())})
    return rows.select("conv_id", "role", "text", "pos",
                       F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"),
                       *(F.sum(f"h{i}").over(order).alias(f"p{i}") for i in range(4)))


def render_turn(role: Column, text: Column) -> Column:
    """One turn in ChatML; markers typed inside a text are broken up so they cannot end a turn."""
    safe = F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit(TURN_START), F.coalesce(role, F.lit("unknown")), F.lit("\n"), safe, F.lit(TURN_END + "\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, copies (logged conversations with these very turns)
    and text.  A conversation whose turns start a longer one is left out; of equal
    conversations the one with the smallest conv_id stays.

    Turns are ordered by number, role and text, nulls last.  A row that repeats
    another in all four columns counts once.  Each distinct row without
    conv_id is a conversation of its own.  A null role renders as ``unknown``, a null text as empty.
    Other columns are ignored.  An empty table gives an empty result.
    """
    rows, lone = turn_prefixes(turns.where("conv_id is not null")), lone_turns(turns)
    whole = (rows.unionByName(lone).where("pos = n_turns").groupBy(*PREFIX)
             .agg(F.min("conv_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    inner = rows.where("pos < n_turns").select(*PREFIX).distinct()
    maximal = whole.join(inner, PREFIX, "left_anti")
    kept = rows.join(maximal.select("keep_id", "copies"), F.col("conv_id") == F.col("keep_id"))
    turn = F.struct("pos", render_turn(F.col("role"), F.col("text")).alias("piece"))
    ordered = F.sort_array(F.collect_list(turn))
    # A lone turn stays where no logged conversation has the same text.
    alone = (lone.dropDuplicates(PREFIX).join(maximal.where("keep_id is null"), PREFIX)
             .select("conv_id", "n_turns", "copies", render_turn(F.col("role"), F.col("text")).alias("text")))
    return (kept.groupBy("conv_id")
            .agg(F.max("n_turns").alias("n_turns"), F.max("copies").alias("copies"), ordered.alias("turns"))
            .select("conv_id", "n_turns", "copies", F.array_join("turns.piece", "").alias("text"))
            .unionByName(alone))
