"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.session import drop_staged, stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); component is the smallest id of
    its part.

    Each round first hangs every larger neighbour of an id on the smallest id known to
    it, then every smaller neighbour.  Paths shrink by half and more per round, so the
    number of rounds grows with the logarithm of the longest one.  Minima are combined
    before the shuffle and each round's links are written to the shared folder, so a hub
    with very many links costs no single task and a lost executor no recomputation."""
    current = stage_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("low"))
        far = both.where("b > a").join(lowest, F.col("a") == F.col("id")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # links now point from larger to smaller ids; hang each id's targets on the lowest
        lowest = far.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "id")
        near = far.join(lowest, F.col("a") == F.col("id"))
        near = near.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()
        after = stage_table(near, "links")
        state = after.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        drop_staged(current)
        current = after
        if state == before:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
