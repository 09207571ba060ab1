"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import materialize


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours (only the larger ones, or all smaller ones) of each vertex to its smallest neighbour."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.unionByName(smallest.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked vertex to the smallest vertex of its component: (vertex, component).

    ``links`` has two long columns, in any order and with any repeats. Large and
    small stars alternate until every vertex is linked to its component's
    smallest one; the number of rounds grows with the logarithm of the longest
    path, and no vertex's neighbours are ever gathered in one place.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links = materialize(links, "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both, larger_only=True).where("a <> b").distinct()
        new = materialize(_stars(large, larger_only=False).where("a <> b").distinct(), "links")
        seen = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        links, state = new, seen
    roots = new.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return new.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
