"""Connected groups of linked values, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.texts import stored



def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every value in ``links`` (a, b); root is its group's smallest value.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour it has.  Long chains shrink by a constant factor a round.
    Every round is written to shared files, so plans stay short.
    """
    pairs = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    pairs = stored(pairs.distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("root"), F.col("node")))
        smallest = both.groupBy("node").agg(F.min("root").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        large = both.where("root > node").join(smallest, "node")
        large = large.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        nearest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(nearest, "node")
        moved = small.where("root <> least").select(F.col("root").alias("node"), "least")
        pairs = stored(
            moved.union(nearest.select("node", "least"))
            .withColumnRenamed("least", "root")
            .where("node <> root")
            .distinct(),
            "links",
        )
        found = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        ).first()
        if found == state:
            break
        state = found
    roots = pairs.select("root").distinct().select(F.col("root").alias("node"), "root")
    return pairs.union(roots)
