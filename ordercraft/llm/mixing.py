"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, and again from the start when
its target exceeds its size.  A document's virtual finish time is the number of words
its source has queued up to and including it, divided by the source's target; served
in the order of these times, all sources progress towards their targets at the same
pace.  The budget is the sum of the targets, so it runs out at time 1: the mix is every
document that is finished by then, and nothing has to be sorted across sources.

The cut leaves each source off its target by a document or so, which is much where documents
are long.  So the source then takes or gives back those documents that bring it closest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.tables import lookup_join, word_count
from ordercraft.session import drop_staged, stage_table

#: Shuffled documents are added up in blocks of about this many rows.
BLOCK_ROWS = 50_000
#: After the cut, each source may take or give back this many documents in each of these
#: many rounds.
CORRECTED, CORRECTIONS = 64, 8


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    ``sizes`` has one row per source (source, source_size).  Sources in code-point order,
    null last, get the ``weights`` in turn and share ``budget_share`` of all words.  No
    target exceeds ``max_repeats`` times its source; what is cut there is shared again
    by weight.  That level is found in one pass: ordered by capacity per weight, the
    first sources are full and the others share what remains.  The windows run over
    one row per source."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    room = F.col("source_size") * float(max_repeats)
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    share = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    table = (
        sizes.withColumn("weight", weight).withColumn("room", room)
        .withColumn("budget", F.sum("source_size").over(every) * float(budget_share))
        .withColumn("level", share)
        # the first source that is not full sets the level for all after it; theirs
        # come out lower
        .withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(every))
    )
    target = F.when(F.col("full") | F.col("level").isNull(), F.col("room")).otherwise(F.least("room", F.col("level") * F.col("weight")))
    return table.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5, max_repeats: int = 2, seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target, times, taken.

    ``size`` counts the words of the text (null: none), ``times`` how often the mix takes
    the document and ``taken`` the words that makes.  Documents are taken whole, so a
    source misses its target by what no document of its own can mend; one without words is
    never taken.  The order is a hash of id and text size, so reruns agree; rows that tie in
    it are queued side by side.  An empty table gives an empty result."""
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"))
    rows = stage_table(rows, "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = stage_table(source_targets(sizes.drop("n"), weights, budget_share, max_repeats), "source-targets")

    # Running words per source in shuffled order: inside blocks of the hash range, plus
    # the words of all earlier blocks.
    blocks = 1 + rows.count() // BLOCK_ROWS
    rank = F.xxhash64("doc_id", "size", F.lit(seed))
    queued = rows.withColumn("rank", rank).withColumn("block", F.floor((F.col("rank") / 2.0**64 + 0.5) * blocks))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        queued.groupBy("source", "block").agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("source", "block").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = queued.withColumn("upto", F.sum("size").over(inside))
    queued = queued.join(starts, queued["source"].eqNullSafe(starts["_source"]) & (queued["block"] == starts["_block"]))
    targets = sources.toDF("_source", "source_size", "target")
    queued = lookup_join(queued.drop("_source"), targets, queued["source"].eqNullSafe(targets["_source"]), "inner")
    turns = stage_table(
        queued.select("doc_id", "source", "size", "source_size", "target", (F.col("start") + F.col("upto")).alias("upto")), "queue"
    )

    times = sum((F.when(f <= 1, 1).otherwise(0) for f in _finish_times(max_repeats)), F.lit(0)).cast("bigint")
    turns = _corrected(stage_table(turns.withColumn("times", times), "served"), max_repeats)
    return turns.select("doc_id", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"))


def _corrected(turns: DataFrame, max_repeats: int) -> DataFrame:
    """Brings every source closer to its target.  In each round it takes, or gives back, the
    document whose size is nearest to what it lacks, and the next nearest that still fit."""
    for _ in range(CORRECTIONS):
        lack = turns.groupBy("source").agg((F.first("target") - F.sum(F.col("times") * F.col("size"))).alias("lack"))
        lack = stage_table(lack.select(F.col("source").alias("_source"), "lack"), "lacking-words")
        size, off = F.col("size"), F.abs("lack")
        can = F.when(F.col("lack") > 0, F.col("times") < max_repeats).otherwise(F.col("times") > 0)
        # Only a document of less than twice that size brings the source closer.
        near = lookup_join(turns, lack, turns["source"].eqNullSafe(lack["_source"]), "inner").where(can & (size > 0) & (size < 2 * off))
        # Where the queue stands after a document tells it from all others of its source.
        nearest = Window.partitionBy("source").orderBy(F.abs(off - size), "upto")
        near = near.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= CORRECTED)
        best = near.withColumn("moved", F.sum("size").over(nearest)).where((F.col("place") == 1) | (F.col("moved") <= off))
        best = stage_table(best.select(F.col("source").alias("_source"), F.col("upto").alias("_upto"), F.signum("lack").cast("bigint").alias("change")), "corrections")
        if best.isEmpty():
            break
        changed = lookup_join(turns, best, turns["source"].eqNullSafe(best["_source"]) & (turns["upto"] == best["_upto"]) & (turns["size"] > 0))
        served = stage_table(changed.withColumn("times", F.col("times") + F.coalesce("change", F.lit(0))).select(*turns.columns), "served")
        drop_staged(turns, lack, best)
        turns = served
    return turns


def _finish_times(max_repeats: int) -> list[Column]:
    """Virtual finish time of each turn of a document; null if it has nothing to serve.
    Half of the document's own words are left out, which rounds every source to the
    nearest whole document."""
    served = F.col("upto") - F.col("size") / 2
    can = (F.col("size") > 0) & (F.col("target") > 0)
    return [F.when(can, (F.lit(k) * F.col("source_size") + served) / F.col("target")) for k in range(max_repeats)]


def take_mix(mix: DataFrame, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that the mix takes, each as often as it is taken; columns and their
    order are those of ``docs``."""
    taken = stage_table(mix.where("times > 0").select(F.col("doc_id").alias("_taken_id"), F.col("times").alias("_times")), "taken")
    rows = lookup_join(docs, taken, docs[id_col].eqNullSafe(taken["_taken_id"]), "inner")
    repeat = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return rows.withColumn("_repeat", repeat).drop("_taken_id", "_times", "_repeat")
