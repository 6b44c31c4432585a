"""Connected groups of linked keys, found by passing on the smallest key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_analytics.session import checkpoint_root


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every key's neighbours to the smallest of them instead: the larger ones, or the smaller ones."""
    sides = links.select("key", "other")
    if both_ways:
        sides = sides.union(links.select("other", "key"))
    # The smallest key is joined back rather than the neighbours gathered, so no key's links meet in one row.
    smallest = sides.groupBy("key").agg(F.least(F.min("other"), F.col("key")).alias("smallest"))
    starred = sides.join(smallest, "key")
    if both_ways:
        moved = starred.filter(F.col("other") > F.col("key")).select(F.col("other").alias("key"), F.col("smallest").alias("other"))
    else:
        moved = starred.select(F.col("other").alias("key"), F.col("smallest").alias("other")).union(
            smallest.select("key", F.col("smallest")))
    return moved.filter("key != other").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """Each linked key with the smallest key it is connected to, over any number of links.

    ``links`` has the columns key and other, of one type; ``member`` and ``smallest`` are the
    result, without keys that are linked to none but themselves. Rounds alternate between moving
    the links of larger and of smaller neighbours to the smallest key in sight, so chains fold in
    a number of rounds that grows with the logarithm of their length. The links never outnumber
    the first ones, and each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    key, other = links.columns
    now = links.select(F.greatest(key, other).alias("key"), F.least(key, other).alias("other")) \
        .filter("key != other").distinct().checkpoint()
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("key", "other").cast("decimal(38,0)"))).first()
        if found == state:
            return now.select(F.col("key").alias("member"), F.col("other").alias("smallest")).union(
                now.select("other", "other").distinct())
        state = found
        now = _stars(_stars(now, True), False).checkpoint()
