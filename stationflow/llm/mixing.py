"""Mixing sources to target weights by Poisson replication.

Every document of a source is repeated k times, where k follows a Poisson
distribution whose mean is the source's target repetition rate. The draw comes
from a hash of the document, so no state is shared, any task can be rerun, and a
source of any size reaches its weight in expectation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import materialize
from stationflow.llm.text import whole_text

#: Exponent on a source's size where no weights are given: 1 keeps the natural mix, 0 gives all sources the same share.
FLATTENING = 0.5


def _poisson_steps(rate: Column) -> Column:
    """The distribution function at 0, 1, 2, ... until it is 1 to double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    begun = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def step(done: Column, k: Column) -> Column:
        log_p = done["log_p"] + F.ln(rate) - F.ln(k.cast("double"))
        total = done["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.array_append(done["steps"], total).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), begun, step)["steps"]).otherwise(F.array(F.lit(1.0)))


def repetition_rates(df: DataFrame, weights: DataFrame | None = None, source: str = "source", text: str = "text",
                     total: float | None = None) -> DataFrame:
    """One row (source, rate, steps) per source.

    ``weights`` has a row (source, weight) per source; without it a source's
    weight is its size in characters to the power :data:`FLATTENING`. A source
    that is missing from ``weights`` has weight 0. ``total`` is the size of the
    mix in characters, by default that of the input. Rows without a source form
    a source of their own.
    """
    sizes = materialize(df.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.length(whole_text(text))).cast("double").alias("size")), "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(FLATTENING)))
    else:
        given = weights.select(F.col(weights.columns[0]).alias("_given"), F.col(weights.columns[1]).alias("weight"))
        weighted = sizes.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").na.fill(0.0, ["weight"])
    sums = weighted.where("size > 0").agg(F.sum("weight"), F.sum("size")).first()
    scale = (total if total is not None else sums[1] or 0.0) / (sums[0] or 1.0)
    rate = F.when(F.col("size") > 0, F.col("weight") * scale / F.col("size")).otherwise(0.0)
    return weighted.select("_source", rate.alias("rate")).withColumn("steps", _poisson_steps(F.col("rate")))


def mix_sources(df: DataFrame, weights: DataFrame | None = None, source: str = "source", id_column: str = "doc_id",
                text: str = "text", seed: int = 17, total: float | None = None) -> DataFrame:
    """Repeat documents to the target mix, in a random global order.

    Adds ``copy`` (from 1) and ``rate``. Documents drawn zero times are left
    out, which is how a source shrinks; so are sources without any text.
    """
    # A row per source: written first, so that Spark sees its size and broadcasts it only if it is small.
    rates = materialize(repetition_rates(df, weights, source, text, total).withColumnRenamed("steps", "_steps"), "source-rates")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text), 11) * F.lit(2.0**-53)
    copies = F.size(F.filter("_steps", lambda p: p <= draw))
    mixed = (df.drop("copy", "rate").join(rates, F.col(source).eqNullSafe(F.col("_source")))
             .withColumn("_copies", copies).where("_copies > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
             .withColumn("_order", F.xxhash64(F.lit(seed + 1), id_column, text, "copy")))
    shuffled = mixed.repartition(F.col("_order")).sortWithinPartitions("_order")
    return shuffled.select(*df.drop("copy", "rate").columns, "copy", "rate")
