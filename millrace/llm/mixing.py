"""Mix sources to target weights, shard by shard.

Every source's documents are dealt into blocks by a hash.  A source's target
says how many of its blocks the mix draws, with a second pass over the source
where the target exceeds its size.  A binary tree then splits the vector of
block quotas among the output shards: at each node the left half's share of each
source is a draw from the multivariate hypergeometric distribution, so every
shard is a fair sample of the mix while the totals stay exact.  Each shard takes
its quota from the source's permuted block list, disjoint from all other shards,
and orders its documents by a hash.

All draws come from hashes of a seed, so the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.common import n_words, stored

BLOCKS = 1024        # blocks of each source
SHARD_LEVELS = 6     # 2**6 output shards
MAX_PASSES = 2       # times that a document may be taken


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Target size of each source: ``share`` of all sizes, split by weight.

    ``sizes`` has source and source_size.  Sources in code point order, null last,
    get the weights in turn.  No target exceeds MAX_PASSES times the source's size;
    what a source cannot take goes to the others by weight.  So a target is
    min(cap, level * weight), with one level for all sources, found by passing
    them in the order in which a rising level fills them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    since = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
            .withColumn("cap", F.col("source_size") * MAX_PASSES)
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("rest", F.sum("source_size").over(every) * F.lit(share)
                        - F.coalesce(F.sum("cap").over(before), F.lit(0)))
            .withColumn("try", F.col("rest") / F.sum("weight").over(since))
            .withColumn("nth", F.row_number().over(filled))
            .withColumn("level", F.min(F.when(F.col("try") <= F.col("full_at"), F.struct("nth", "try"))).over(every)["try"])
            .withColumn("target", F.least(F.col("cap").cast("double"),
                                          F.coalesce(F.col("level") * F.col("weight"), F.col("cap").cast("double"))))
            .select("source", "source_size", "target"))


def hypergeometric(marked: str, drawn: str, pool: str, uniform: str) -> str:
    """SQL for how many of ``marked`` items are among ``drawn`` from a pool.

    Inverts the distribution at ``uniform``, a number in [0, 1).  The log weight of
    each count follows from the one before, so no factorial is needed; weights are
    taken relative to the largest.  All arguments are SQL expressions.
    """
    ratio = ("ln(cast((g.k - x) * (g.n - x) as double)) "
             "- ln(cast((x + 1) * (g.pool - g.k - g.n + x + 1) as double))")
    top = ("aggregate(d, named_struct('l', 0D, 'm', 0D), (a, r) -> "
           "named_struct('l', a.l + r, 'm', greatest(a.m, a.l + r))).m")
    total = ("aggregate(d, named_struct('l', 0D, 's', exp(-m)), (a, r) -> "
             "named_struct('l', a.l + r, 's', a.s + exp(a.l + r - m))).s")
    pick = ("aggregate(d, named_struct('l', 0D, 'c', exp(-m), 'k', g.lo), (a, r) -> "
            "named_struct('l', a.l + r, 'c', a.c + exp(a.l + r - m), 'k', if(a.c < g.u * s, a.k + 1, a.k))).k")

    def let(name: str, value: str, then: str) -> str:
        return f"element_at(transform(array({value}), {name} -> {then}), 1)"

    draw = let("d", f"transform(sequence(g.lo, g.hi - 1), x -> {ratio})", let("m", top, let("s", total, pick)))
    given = (f"named_struct('k', {marked}, 'n', {drawn}, 'pool', {pool}, 'u', {uniform}, "
             f"'lo', greatest(0L, {drawn} - ({pool} - {marked})), 'hi', least({drawn}, {marked}))")
    return let("g", given, f"if(g.lo >= g.hi, g.lo, {draw})")


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split block quotas (source, quota) among 2**levels shards, exactly and fairly.

    Returns source, shard and the half-open range (first, last) of the source's
    draws that the shard takes.
    """
    node = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct(
        F.col("source").isNull().alias("none"), "source", "quota"))).alias("q"))
    node = node.select(F.lit(0).cast("long").alias("node"), F.transform("q", lambda x: x["quota"]).alias("n"),
                       F.transform("q", lambda x: x["source"]).alias("sources"))
    total = "aggregate(n, 0L, (a, x) -> a + x)"
    for level in range(levels):
        uniform = f"(shiftrightunsigned(xxhash64({seed}, {level}, node, size(a.left)), 11) / 9007199254740992D)"
        draw = hypergeometric("x", "a.want", "a.pool", uniform)
        left = (f"aggregate(n, named_struct('left', cast(array() as array<bigint>), 'want', {total} div 2, 'pool', {total}), "
                f"(a, x) -> element_at(transform(array({draw}), d -> named_struct('left', concat(a.left, array(d)), "
                f"'want', a.want - d, 'pool', a.pool - x)), 1)).left")
        node = (node.withColumn("left", F.expr(left))
                .withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
                .select((F.col("node") * 2 + F.col("half")).alias("node"), "sources",
                        F.when(F.col("half") == 0, F.col("left"))
                        .otherwise(F.expr("transform(n, (x, i) -> x - left[i])")).alias("n")))
    cells = node.select(F.col("node").alias("shard"), F.posexplode("n").alias("i", "quota"), "sources")
    upto = Window.partitionBy("source").orderBy("shard")
    return (cells.select(F.expr("sources[i]").alias("source"), "shard", "quota")
            .withColumn("last", F.sum("quota").over(upto))
            .select("source", "shard", (F.col("last") - F.col("quota")).alias("first"), "last").where("first < last"))


def _block(key: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BLOCKS)).cast("int")


def plan_mix(sized: DataFrame, weights: tuple[int, ...], share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The sources' targets, and which blocks each shard takes.

    ``sized`` has source, block, rank (the hash that orders a block's documents)
    and size.  The second frame has source, block, pass, shard and upto: in the last
    block that a source draws, only documents with a rank up to ``upto`` are taken,
    where the running size comes nearest the target.
    """
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    targets = stored(source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share),
                     "mix-targets")
    passes = F.explode(F.array(*map(F.lit, range(MAX_PASSES)))).alias("pass")
    permuted = Window.partitionBy("source").orderBy("pass", F.xxhash64(F.lit(seed), F.lit(2), "block"), "block")
    named = targets.select(F.col("source").alias("of"), "target")
    draws = (blocks.select("source", "block", "words", passes)
             .withColumn("end", F.sum("words").over(permuted)).withColumn("draw", F.row_number().over(permuted) - 1)
             .join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .where(F.col("end") - F.col("words") < F.col("target")))
    draws = stored(draws.withColumn("left", F.col("target") - (F.col("end") - F.col("words"))), "mix-draws")
    # The block in which the target falls is cut between two documents.
    cut = draws.where("end > target").select(F.col("source").alias("of"), F.col("block").alias("in"), "left")
    inside = Window.partitionBy("source", "block").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    last = (sized.join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
            .withColumn("sum", F.sum("size").over(inside))
            .groupBy("source", "block", "rank").agg(F.max("sum").alias("sum"), F.sum("size").alias("size"), F.max("left").alias("left"))
            .where("sum - size / 2 <= left")
            .groupBy(F.col("source").alias("of"), F.col("block").alias("in")).agg(F.max("rank").alias("upto")))
    quotas = draws.groupBy("source").agg(F.count(F.lit(1)).alias("quota"))
    shards = split_quotas(quotas, SHARD_LEVELS, seed).withColumnRenamed("source", "s")
    plan = (draws.join(shards, F.col("source").eqNullSafe(F.col("s")) & (F.col("draw") >= F.col("first")) & (F.col("draw") < F.col("last")))
            .join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")), "left")
            .select("source", "block", "pass", "shard",
                    F.when(F.col("end") <= F.col("target"), F.lit(2**63 - 1))
                    .otherwise(F.coalesce("upto", F.lit(-2**63))).alias("upto")))
    return targets, stored(plan, "mix-plan")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix documents so that the sources' words come near their targets.

    Returns three frames: the targets (source, source_size, target); the documents'
    sizes in words (row, size, source, block, rank); and the mix, with the taken
    documents as struct ``row``, their size, the output shard and the place in it.
    A document taken twice is there twice, in shards of their own draw.

    A null source is a source of its own, the last.  A null text has no words.  Rows
    with the same id, null included, are taken or left together, so a source's total
    can miss its target by half the words of one id.  The columns of ``docs`` travel
    in ``row`` and cannot clash.  An empty table gives an empty mix.
    """
    key = F.col(doc_id)
    sized = docs.select(F.struct("*").alias("row"), n_words(F.col(text)).alias("size"), F.col(source).alias("source"),
                        _block(key, seed).alias("block"), F.xxhash64(F.lit(seed), F.lit(1), key).alias("rank"))
    measured = stored(sized.select("source", "block", "rank", "size"), "mix-sizes")
    targets, plan = plan_mix(measured, weights, share, seed)
    takes = plan.select(F.col("source").alias("of"), F.col("block").alias("in"), "pass", "shard", "upto")
    mix = (sized.join(takes, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")) & (F.col("rank") <= F.col("upto")))
           .select("row", "size", "shard", F.xxhash64(F.lit(seed), F.lit(3), "shard", "pass", "rank").alias("place")))
    return targets, sized, mix


def shuffled(mix: DataFrame) -> DataFrame:
    """The mix's documents, shard after shard, in random order within each."""
    return mix.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select("row.*")


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document a mix takes: doc_id, size, source_size, target and taken.

    Rows that share a doc_id are reported together.
    """
    targets, sized, mix = mix_sources(docs.select("doc_id", "text", "source"), **options)
    taken = stored(mix.select(F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"), "size"), "mix-taken")
    every = sized.select(F.col("row.doc_id").alias("doc_id"), "source", "size", F.lit(0).cast("long").alias("taken"))
    both = every.unionByName(taken.select("doc_id", "source", F.lit(0).cast("long").alias("size"), F.col("size").alias("taken")))
    named = targets.withColumnRenamed("source", "of")
    return (both.groupBy("doc_id", "source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
            .join(named, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", "taken"))
