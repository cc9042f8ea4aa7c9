"""Mix sources to target weights, in DataFrame functions only.

Every source is dealt to blocks by a keyed hash. Targets, in words, become quotas of
whole passes over a source plus a part of one more. A splitting tree then deals the
blocks of the quota to output shards: at each node a random half of its slots goes left, so the
counts per source follow the multivariate hypergeometric distribution and add up exactly.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.staging import stored

WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources take ``weights`` in turn, by name with null last. All sizes together are shared by weight. No target exceeds
    ``most`` times its source's size; the excess goes to the others by weight. Sorted by size per weight, the capped
    sources come first, so running sums give the share at which the rest meets the total.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    every = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    ceiling = F.col("source_size") * F.lit(float(most))
    room = weighed.withColumn("room", ceiling / F.col("weight"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    # the share per weight if all sources before this one are capped; the first that has room for it sets the level
    tried = room.withColumn("level", left / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(every)["level"]
    return tried.withColumn("target", F.least(ceiling, F.coalesce(level * F.col("weight"), ceiling))).drop("weight", "room", "level")


def split_slots(slots: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal rows of ``(source, slot)`` to ``2 ** levels`` shards of equal size, by halving at random."""
    out = slots.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64("source", "slot", F.lit(seed + level)), "source", "slot"))
        right = (drawn * 2 > F.count("*").over(node) + F.pmod("shard", F.lit(2))).cast("int")
        out = out.withColumn("half", right).select("source", "slot", (F.col("shard") * 2 + F.col("half")).alias("shard"))
    return out


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), most: int = 3, block_rows: int = 5000, shard_words: int = 16_000_000, seed: int = 7,
) -> DataFrame:
    """How often each document enters the mixture, and where.

    Returns one row per input row: ``key``, ``size`` (words), ``source``, ``source_size``, ``target``, ``copies``,
    ``taken`` (``copies * size``) and ``shards`` (the output shard of each copy). A source has at least 64 blocks, of about ``block_rows`` rows or less,
    and the mixture at least 16 shards, of about ``shard_words`` words or less. Documents stay whole. The
    last, partial pass over a source takes whole blocks in order, and documents of one more until the target is
    nearest; then one document that fits the remaining difference best is added or left out. Null texts have size 0; a source without words has target 0. Reruns give the same mixture.
    """
    sized = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size")), "mixing")
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks, levels = max(64, rows // block_rows), max(4, ceil(log2(max(words, 1) / shard_words)))
    sized = sized.withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(blocks)).cast("int"))
    in_blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "mixing")
    targets = source_targets(in_blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int")
    quota = targets.withColumn("passes", passes).withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))

    # blocks wholly inside the rest are taken, the one that spans its end is drawn from
    order = Window.partitionBy("of").orderBy("block")
    running = in_blocks.withColumnRenamed("source", "of").withColumn("before", F.sum("words").over(order) - F.col("words"))
    plan = running.join(quota, F.col("of").eqNullSafe(F.col("source"))).withColumn("gap", F.col("rest") - F.col("before"))
    plan = plan.select("of", F.col("block").alias("own"), "source_size", "target", "passes", "gap", (F.col("gap") >= F.col("words")).alias("whole"), ((F.col("gap") > 0) & (F.col("gap") < F.col("words"))).alias("part"))

    uses = F.col("passes") + (F.col("whole") | F.col("part")).cast("int")
    slots = plan.select(F.col("of").alias("source"), F.explode(F.sequence(F.lit(1), uses)).alias("turn"), "own", uses.alias("uses")).where("uses > 0")
    slots = slots.select("source", (F.col("own") * F.lit(most + 1) + F.col("turn")).alias("slot"))
    dealt = split_slots(slots, levels, seed).groupBy("source", F.floor(F.col("slot") / (most + 1)).cast("int").alias("own")).agg(F.sort_array(F.collect_list(F.struct("slot", "shard")))["shard"].alias("shards"))
    dealt = dealt.withColumnRenamed("source", "from").withColumnRenamed("own", "at")
    plan = stored(plan.join(dealt, F.col("of").eqNullSafe(F.col("from")) & (F.col("own") == F.col("at")), "left").drop("from", "at"), "mixing")

    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("own")))
    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64("key", F.lit(seed + 1)), "key", "size")
    drawn = rows.where("part").withColumn("middle", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
    extra = drawn.withColumn("extra", (F.col("middle") <= F.col("gap")).cast("int")).drop("middle")
    chosen = stored(rows.where("not part").withColumn("extra", F.col("whole").cast("int")).unionByName(extra), "mixing")

    # a document stands in the slots dealt to its block, but for the last one if the cut leaves it out
    slots = F.coalesce("shards", F.array().cast("array<int>"))
    left_out = (F.col("part") & (F.col("extra") == 0)).cast("int")
    chosen = chosen.withColumn("shards", F.slice(slots, F.lit(1), F.size(slots) - left_out)).withColumn("copies", F.size("shards"))

    # what one more or one less document of the last pass can mend; equally good ones by a hash of the key, whatever the file they stand in
    error = chosen.groupBy("of").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    swaps = chosen.where(f"passes + 1 <= {int(most)}").select("of", "row", "key", "size", "extra").withColumnRenamed("of", "source").join(error, F.col("source").eqNullSafe(F.col("of")))
    change = F.when(F.col("extra") == 0, 1).otherwise(-1)
    after = F.abs(F.col("missing") - change * F.col("size"))
    order = F.struct(after.alias("after"), F.xxhash64("key", F.lit(seed + 2)).alias("drawn"), "key", "size", "row", change.alias("change"))
    mended = swaps.where(after < F.abs("missing")).groupBy("source").agg(F.min(order).alias("best"))
    final = chosen.join(mended.select("best.row", "best.change"), "row", "left")
    # a document added last has no slot of its own
    spare = F.array(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << levels)).cast("int"))
    shards = F.when(F.col("change") > 0, F.concat("shards", spare)).when(F.col("change") < 0, F.slice("shards", F.lit(1), F.col("copies") - 1)).otherwise(F.col("shards"))
    final = final.withColumn("shards", shards).withColumn("copies", F.size("shards"))
    return final.select(F.col("key").alias(key), "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "shards")
