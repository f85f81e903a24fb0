"""Mix sources of documents to target weights, as output shards for training.

Each source is cut into blocks of documents in a random order that depends
only on the seed and the rows.  How often a source's blocks are drawn follows
from its target; a splitting tree then deals these block quotas out to the
shards.  Every node of the tree draws, without replacement, the exact number
of blocks that go to its left half, so the sources' counts in each half are
multivariate hypergeometric, and no block lands in two places.  Documents
learn their shards from their block and are shuffled within the shard only.

Everything is DataFrame operations.  Tables with a row for each source or
block are the only ones that pass through single-task windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from boxwise.llm.storage import written

BLOCKS = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("long")


def origin(source: Column) -> Column:
    """A source's name after ``=``, and the empty string for none: a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of ``origin`` and ``source_size``.

    Origins in code-point order, the missing one last, take ``weights`` in turn.  The
    targets add up to ``share`` times all sizes.  None exceeds ``max_repeats``
    times its source; what that cuts off goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("origin") == "", "origin")
    by_room = Window.orderBy("room", F.col("origin") == "", "origin")
    before, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    # The level is what a source gets for each unit of weight while it is below its limit.
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onwards)
    return (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("most", F.lit(max_repeats) * F.col("source_size"))
            .withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("room") >= F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select("origin", "source_size", "target"))


def deal_to_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to rows of ``origin``, ``block`` and ``epoch`` by a splitting tree over the shards."""
    node = Window.partitionBy("low", "high")
    dealt = draws.withColumns({"low": F.lit(0), "high": F.lit(shards)})
    for depth in range((shards - 1).bit_length()):
        order = node.orderBy(F.xxhash64(F.lit(seed), F.lit(depth), "origin", "block", "epoch"), "origin", "block", "epoch")
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        quota = F.round(F.count("*").over(node) * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        dealt = (dealt.withColumns({"middle": middle, "left": F.row_number().over(order) <= quota})
                 .withColumns({"low": F.when(F.col("left"), F.col("low")).otherwise(F.col("middle")),
                               "high": F.when(F.col("left"), F.col("middle")).otherwise(F.col("high"))}))
    return dealt.withColumnRenamed("low", "shard").drop("high", "middle", "left")


def plan_mix(docs: DataFrame, weights: list[float], share: float = 1.0, max_repeats: float = 2.0,
             shards: int = 64, seed: int = 0) -> DataFrame:
    """Add the mix to every row of ``docs`` (doc_id, source, text and any other columns).

    New columns: ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and
    ``mix_copies``, an array with ``shard`` and ``position`` for each time the mix
    takes the row.  A row is taken at most ``max_repeats`` times, rounded up.
    A source of no words is not taken.  Reruns give the same mix.
    """
    spot = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.withColumns({"mix_size": word_count(F.col("text")), "mix_spot": spot,
                             "mix_block": F.pmod(spot, F.lit(BLOCKS)).cast("int"), "mix_origin": origin(F.col("source"))})
    sized = written(rows.select(F.col("mix_origin").alias("origin"), F.col("mix_block").alias("block"),
                                F.col("mix_spot").alias("spot"), F.col("mix_size").alias("size")), "mix-sizes")

    blocks = written(sized.groupBy("origin", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    targets = source_targets(blocks.groupBy("origin").agg(F.sum("words").alias("source_size")),
                             weights, share, max_repeats)
    earlier = Window.partitionBy("origin").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    drawn = written(blocks.join(targets, "origin").withColumn("whole", whole)
                    .withColumn("left_over", F.col("target") - F.col("whole") * F.col("source_size")
                                - F.coalesce(F.sum("words").over(earlier), F.lit(0))), "mix-draws")

    # The last block that a source needs is taken in part: up to the document nearest to the target.
    partial = drawn.where("left_over > 0 and left_over < words").select("origin", "block", "left_over")
    upto = Window.partitionBy("origin").orderBy("spot").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (sized.join(partial, ["origin", "block"])
            .withColumn("before", F.coalesce(F.sum("size").over(upto), F.lit(0)))
            .where(F.col("before") + F.col("size") / 2 <= F.col("left_over"))
            .groupBy("origin", "block").agg(F.max("spot").alias("cut")))
    epochs = F.col("whole") + F.when(F.col("left_over") > 0, 1).otherwise(0)
    dealt = deal_to_shards(drawn.where(epochs > 0).select(
        "origin", "block", F.explode(F.sequence(F.lit(1), epochs)).alias("epoch")), shards, seed)
    homes = dealt.groupBy("origin", "block").agg(F.sort_array(F.collect_list(F.struct("epoch", "shard"))).alias("homes"))
    none = F.lit(-(1 << 63))
    plan = written(drawn.join(homes, ["origin", "block"], "left").join(cuts, ["origin", "block"], "left").select(
        F.col("origin").alias("mix_origin"), F.col("block").alias("mix_block"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), F.col("whole").alias("mix_whole"), F.col("homes").alias("mix_homes"),
        F.when((F.col("left_over") > 0) & (F.col("left_over") < F.col("words")), F.coalesce("cut", none)).alias("mix_cut")), "mix-plan")

    taken = F.filter("mix_homes", lambda h: (h["epoch"] <= F.col("mix_whole")) | F.col("mix_cut").isNull()
                     | (F.col("mix_spot") <= F.col("mix_cut")))
    copies = F.transform(taken, lambda h: F.struct(h["shard"].alias("shard"),
                                                   F.xxhash64(h["epoch"], F.col("mix_spot")).alias("position")))
    return (rows.join(plan, ["mix_origin", "mix_block"])
            .withColumn("mix_copies", F.coalesce(copies, F.array().cast("array<struct<shard:int,position:bigint>>")))
            .select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_copies"))


def draw_mix(planned: DataFrame, columns: list[str]) -> DataFrame:
    """The mixed documents: a row for each copy, whole shards in a partition, shuffled within each shard."""
    return (planned.withColumn("mix_copy", F.explode("mix_copies"))
            .repartition("mix_copy.shard").sortWithinPartitions("mix_copy.shard", "mix_copy.position").select(*columns))
