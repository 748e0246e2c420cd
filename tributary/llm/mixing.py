"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a shuffled order and cut into blocks of
equally many words.  The mix is a sequence of slots: slot i looks at the point
frac(i * golden ratio) and takes the next block of the source whose share of
the unit interval holds that point.  Such points fill the interval evenly, so
every stretch of the mix, not just the whole, is close to the target weights.
A source that needs more slots than it has blocks starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.shared import WORD, running_total, stored

WEIGHTS = (5, 2, 1)
"""Weights given to the sources in name order, repeating; a missing name comes last."""

MAX_PASSES = 3
"""No source, and no document, is used more often than this."""

BLOCK_WORDS = 64
GOLDEN = 0.6180339887498949
CELLS = 4096
RUN = 1 << 16
"""Slots numbered together in one task."""


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source, from columns source and size (words).

    The sources share the total by weight; a target stops at ``MAX_PASSES``
    times the source, and what it leaves is shared again by weight.  Ordered by
    the level at which they stop, the sources that do are the first ones.
    There is one row per source, and one task sorts them.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = (sizes.withColumn("weight", F.get(weights, (F.row_number().over(named) - 1) % len(WEIGHTS)))
                    .withColumn("most", F.col("size") * float(MAX_PASSES))
                    .withColumn("total", F.sum("size").over(everything)))
    stops = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = stops.rowsBetween(Window.unboundedPreceding, -1)
    later = stops.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levelled = weighed.withColumn("level", level).withColumn("stopped", F.col("most") <= F.col("level") * F.col("weight"))
    rest = F.max(F.when(~F.col("stopped"), F.struct(-F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    return levelled.select("source", F.col("size").alias("source_size"), F.when(
        F.col("stopped"), F.col("most")).otherwise(rest * F.col("weight")).alias("target"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """How often the mix uses each block: columns source_key, block, times.

    ``sources`` has source_key, blocks and share (of the slots).  Slots are
    numbered within their source run by run, so a large source is not numbered
    by one task.
    """
    ordered = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (sources.withColumn("high", F.sum("share").over(ordered))
                     .withColumn("low", F.col("high") - F.col("share")).where("share > 0"))
    cells = ranges.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS).cast("int"), F.floor(F.col("high") * CELLS).cast("int"))))
    points = (sources.sparkSession.range(slots).withColumn("point", (F.col("id") + 0.5) * GOLDEN % 1)
                     .withColumn("cell", F.floor(F.col("point") * CELLS).cast("int"))
                     .withColumn("run", F.floor(F.col("id") / RUN)).withColumn("one", F.lit(1)))
    taken = points.join(cells, "cell").where("point >= low AND point < high")
    ranked = running_total(taken.select("source_key", "run", "id", "one", "blocks"), "source_key", "run",
                           [F.col("id")], "one", "rank")
    return (ranked.where(F.col("rank") < F.col("blocks") * MAX_PASSES)
                  .groupBy("source_key", (F.col("rank") % F.col("blocks")).alias("block"))
                  .agg(F.count(F.lit(1)).alias("times")))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, size (words), source_size, target, taken (words, repeats
    counted) and copies (how often the mix takes the document's first word).
    Documents without words are never taken; repeated rows are mixed singly.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("bigint").alias("size"))
    sized = stored(sized.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
                        .withColumn("order", F.xxhash64("doc_id", "size")), "sizes")
    sources = (source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")))
               .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
               .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("need", F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks")
                                          / F.col("source_size")).otherwise(0.0)))
    sources = stored(sources, "sources")
    slots = int(round(sources.agg(F.sum("need")).first()[0] or 0))
    uses = schedule(sources.select("source_key", "blocks", (F.col("need") / max(slots, 1)).alias("share")), slots)

    placed = running_total(sized.withColumn("part", F.shiftright("order", 52)), "source_key", "part",
                           [F.col("order"), F.col("doc_id")], "size", "start")
    placed = placed.withColumn("row", F.monotonically_increasing_id())
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.when(
        F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(F.lit(None).cast("bigint")))))
    inside = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
              - F.greatest("start", F.col("block") * block_words))
    used = F.coalesce("times", F.lit(0))
    taken = (pieces.join(uses, ["source_key", "block"], "left")
                   .groupBy("source_key", "part", "row", "doc_id", "size")
                   .agg(F.sum(F.coalesce(inside * used, F.lit(0))).alias("taken"),
                        F.max(F.when(F.col("block") == first, used).otherwise(0)).alias("copies")))
    return taken.join(sources, "source_key").select("doc_id", "size", "source_size", "target", "taken", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each row as often as the mix starts it."""
    plan = mix(docs).where("copies > 0 AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (docs.join(plan, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
                .select(*docs.columns))
