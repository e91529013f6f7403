"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daily_rollup.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of the links ``a, b``.

    Links are rewired in turns until each node hangs on the smallest node it can
    reach: first a node passes its larger neighbours to its smallest one, then
    its smaller neighbours. The number of turns grows with the logarithm of the
    longest chain; links never outnumber those given by more than their nodes."""
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    stars, before = stored(stars, "links"), None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        stars = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        passed = stars.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        stars, before = stored(passed.select("link.*").filter("a != b").distinct(), "links"), now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(stars.select("b", "b").distinct())
