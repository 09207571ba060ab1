"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Distinct fingerprints are grouped into tiles that agree in a block of bits and in
their population count. Of three blocks, two bits can change only two, so every
pair of near fingerprints meets in some block; and their counts differ by no more
than the radius, so other tiles of a block are skipped. The comparison of two tiles
is exact, by exclusive-or and bit count of whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stationflow.llm.components import connected_components
from stationflow.llm.storage import materialize
from stationflow.llm.text import ascii_lower, whole_text, words

SHINGLE_WORDS = 3
MAX_BITS = 2
TILE = 1024


def shingle_hashes(text: str, size: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of each run of ``size`` lower-cased words; of all words if there are fewer."""
    all_words = words(ascii_lower(whole_text(text)))
    count = F.size(all_words)
    windows = F.transform(F.sequence(F.lit(0), F.greatest(count - size, F.lit(0))),
                          lambda i: F.xxhash64(F.concat_ws(" ", *(F.get("_words", i + k) for k in range(size)))))
    return F.when(F.size("_words") > 0, windows).otherwise(F.array().cast("array<bigint>"))


@F.pandas_udf(LongType())
def _majority_bits(hashes: pd.Series) -> pd.Series:
    """Per row: the bits set in over half of its hashes."""
    out = np.zeros(len(hashes), np.uint64)
    for i, row in enumerate(hashes):
        if len(row):
            ones = np.zeros(64, np.int64)
            for at in range(0, len(row), 1 << 16):
                part = np.ascontiguousarray(row[at:at + (1 << 16)]).view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            out[i] = np.packbits(2 * ones > len(row), bitorder="little").view(np.uint64)[0]
    return pd.Series(out.view(np.int64))


def with_fingerprint(df: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long). A text without words gets zero."""
    df = df.withColumn("_words", words(ascii_lower(whole_text(text))))
    return df.withColumn("fingerprint", _majority_bits(shingle_hashes(text, size))).drop("_words")


def _block_keys(fingerprint: Column, blocks: int) -> list[Column]:
    """A key per block of bits: its number and its value. Fingerprints with fewer differing bits than blocks share one."""
    ends = [64 * i // blocks for i in range(blocks + 1)]
    return [F.shiftleft(F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)), 4) + i
            for i, (low, high) in enumerate(zip(ends, ends[1:], strict=False))]


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """(member, root) pairs that connect the same rows and columns as the matrix; columns count on from the rows."""
    rows, columns = near.shape
    left, right, none = np.arange(rows), rows + np.arange(columns), rows + columns
    while True:
        new_right = np.minimum(right, np.where(near, left[:, None], none).min(axis=0))
        new_left = np.minimum(left, np.where(near, new_right[None, :], none).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    roots = np.concatenate([left, right])
    members = np.flatnonzero(roots != np.arange(none))
    return list(zip(members.tolist(), roots[members].tolist(), strict=True))


def near_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one column ``fingerprint`` without repeats. Each pair of
    tiles gives a spanning forest of its links, so a dense group costs as many
    rows as it has members and not as many as it has pairs.
    """
    keyed = fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("_ones"),
                                F.explode(F.array(*_block_keys(F.col("fingerprint"), radius + 1))).alias("_block"))
    shared = keyed.groupBy("_block").count().where("count > 1").select("_block")
    tile = ["_block", "_ones"]
    keyed = materialize(keyed.join(shared, "_block"), "fingerprint-blocks")
    sizes = keyed.groupBy(*tile).agg(F.ceil(F.count("*") / TILE).alias("_parts"))
    tiles = (keyed.join(sizes, tile).withColumn("_part", F.pmod(F.xxhash64("fingerprint"), "_parts"))
             .groupBy(*tile, "_part").agg(F.collect_list("fingerprint").alias("_prints")))
    tiles = materialize(tiles, "fingerprint-tiles")
    left = tiles.select("_block", F.explode(F.sequence(F.col("_ones"), F.col("_ones") + radius)).alias("_ones"),
                        F.col("_ones").alias("_from"), F.col("_part").alias("_from_part"), F.col("_prints").alias("_a"))
    pairs = left.join(tiles, tile).where(
        (F.col("_from") != F.col("_ones")) | (F.col("_from_part") <= F.col("_part"))).select("_a", F.col("_prints").alias("_b"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for a, b in zip(batch["_a"], batch["_b"], strict=True):
                near = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :]) <= radius
                if near.any():
                    both = np.concatenate([a, b]).tolist()
                    found += [(both[i], both[j]) for i, j in _forest(near) if both[i] != both[j]]
            yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    radius: int = MAX_BITS) -> DataFrame:
    """One row (id, fingerprint, component_id) per document.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``radius`` differing bits, the document's own included. Texts without words
    share the zero fingerprint and are linked like any others. Rows without an
    id are fingerprinted but never name a component.
    """
    prints = materialize(with_fingerprint(df.select(id_column, text), text, size).drop(text), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_column).alias("_first")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["vertex"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group"))
    first = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = materialize(grouped.join(first, "_group").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                         radius: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Of repeated rows with one id, one stays. Rows without an id always stay.
    """
    groups = materialize(near_duplicates(df, id_column, text, size, radius), "near-duplicates")
    extra = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    kept = df.join(materialize(extra, "extra-documents"), id_column, "left_anti").select(*df.columns)
    repeated = groups.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1").select(id_column)
    repeated = materialize(repeated, "repeated-documents")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column]).select(*df.columns)
    return kept.join(repeated, id_column, "left_anti").select(*df.columns).unionByName(once)
