"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts. For each of 48 samples every
word draws gamma variates from its hash, and the word with the smallest value is
kept together with its quantised weight. Two texts agree in a sample with a
probability equal to their generalised Jaccard similarity, the sum of the smaller
weights over the sum of the larger ones.

In the usual notation a word of weight w draws r and c from Gamma(2, 1) and b
from (0, 1), has level t = floor(ln w / r + b) and value c exp(-r (t - b + 1)).
Here r is the sum of two exponential variates e1 = r (1 - b) and e2 = r b, which
are independent, so the value is v exp(-r t) with v = c exp(-e1). As v is
exponential too, it is drawn first, and e1 = ln(1 + e / v) from another variate
e. The level is then 0 just where (w - 1) v < e, and most words are done with
their hash alone, as any number serves that orders like v.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.text import whole_text, words

SAMPLES = 48
#: Bits of a value. Two words or levels share one about once in 10^14 pairs, so the smallest value names its word.
VALUE_BITS = 48


def _uniform(bits: Column, n_bits: int) -> Column:
    """A number above 0 and below 1 from a whole number of so many bits."""
    return (bits.cast("double") + 0.5) * F.lit(2.0**-n_bits)


def _sample(k: int) -> Column:
    """The value of one ``term`` and ``weight`` in sample ``k``, as a whole number of :data:`VALUE_BITS` bits."""
    first = F.shiftrightunsigned(F.xxhash64("term", F.lit(k)), 64 - VALUE_BITS)
    more = F.xxhash64("term", F.lit(-1 - k))
    v = -F.log1p(-_uniform(first, VALUE_BITS))
    e = -F.ln(_uniform(F.shiftrightunsigned(more, 32), 32))
    exp_e2 = _uniform(more.bitwiseAND(F.lit((1 << 32) - 1)), 32)
    exp_r = exp_e2 / (1 + e / v)
    level = F.floor(F.ln(exp_e2 / F.col("weight")) / F.ln(exp_r))
    value = (-F.expm1(-v * F.pow(exp_r, level)) * F.lit(2.0**VALUE_BITS)).cast("long")
    # Two branches and not one condition: Spark would work out v and e for every word.
    return F.when(F.col("weight") == 1, first).when((F.col("weight") - 1) * v < e, first).otherwise(value)


def weighted_terms(df: DataFrame, keys: Sequence[str], tokens: Column) -> DataFrame:
    """One row (keys, term, weight) per row and distinct token: its hash and its count. No tokens: one row of nulls."""
    df = df.select(*keys, F.sort_array(F.transform(tokens, lambda w: F.xxhash64(w))).alias("_hashes"))
    last = F.filter(F.sequence(F.lit(0), F.size("_hashes") - 1),
                    lambda i: ~F.get("_hashes", i).eqNullSafe(F.get("_hashes", i + 1)))
    df = df.withColumn("_last", F.when(F.size("_hashes") > 0, last))
    terms = F.transform("_last", lambda at, i: F.struct(
        F.get("_hashes", at).alias("term"), (at - F.coalesce(F.get("_last", i - 1), F.lit(-1))).alias("weight")))
    return df.select(*keys, F.explode_outer(terms).alias("_term")).select(*keys, "_term.term", "_term.weight")


def fingerprints(df: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row (keys, samples) per distinct ``keys``, which must determine the text.

    ``samples`` is an array of 48 integers. All texts without words share one
    fingerprint. Rows leave each task as 48 numbers per text, so neither long
    texts nor many copies of one text weigh on the shuffle.
    """
    terms = weighted_terms(df, keys, words(whole_text(text)))
    smallest = terms.groupBy(*keys).agg(*(F.min(_sample(k)).alias(f"_s{k}") for k in range(SAMPLES)))
    samples = (F.coalesce(F.col(f"_s{k}").bitwiseAND(F.lit((1 << 31) - 1)), F.lit(-1)).cast("int") for k in range(SAMPLES))
    return smallest.select(*keys, F.array(*samples).alias("samples"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity, 0 to 1."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same) / SAMPLES


def as_text(samples: Column | str) -> Column:
    """The samples as one string, eight hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")
