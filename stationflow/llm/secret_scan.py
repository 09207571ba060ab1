"""Secrets in texts: key patterns, and random-looking strings found by Markov models.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond them, every run of key characters is scored by two
character Markov models, one of random strings and one of ordinary identifiers;
a run far likelier under the first is a secret too. The models are trained from
labelled samples, which :func:`sample_strings` draws from the corpus itself.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.text import whole_text

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Log-likelihood ratio from which a run counts as random. It outweighs odds of e^12 to 1 that a run is ordinary.
MIN_RATIO = 12.0
#: Weight of the fallback for unseen character pairs, in observations.
FALLBACK = 5.0
#: Bounds of the training sample: documents read for ordinary identifiers, and random strings made.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_RANDOM = 20_000

KINDS = ("assign", "access", "hex", "random")
SPAN = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, pattern: str, found: Column, rank: int) -> Column:
    """Spans of all matches, from the lengths of the matches and of the text between them."""
    gaps = F.split(text, pattern, -1)
    begun = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("hit"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    every = F.slice(F.aggregate(pieces, begun, step)["spans"], F.lit(1), F.size(found))
    return F.when(F.size(found) > 0, every).otherwise(F.array().cast(SPAN))


def _without(text: Column, spans: str) -> Column:
    """The text with blanks in place of the spans, which are sorted by start."""
    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def blank(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        covered = F.repeat(F.lit(" "), span["end"] - F.greatest(span["start"], done["at"]))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], gap, covered).alias("out"))

    done = F.aggregate(spans, begun, blank)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def sample_strings(df: DataFrame, text: str = "text") -> DataFrame:
    """Labelled training rows (token, is_random).

    Ordinary tokens are the words of about :data:`SAMPLE_DOCUMENTS` documents, as
    they stand and in capitals, so that headings don't look random;
    random ones are SHA-2 digests written in base 64, hexadecimal and capitals.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, df.count()))
    body = whole_text(text)
    chosen = df.where(F.shiftrightunsigned(F.xxhash64(body), 11) * F.lit(2.0**-53) < share)
    ordinary = chosen.select(F.explode(F.array(body, F.upper(body))).alias("body")).select(
        F.explode(F.regexp_extract_all("body", F.lit(r"([A-Za-z0-9+/_=-]{4,})"), F.lit(1))).alias("token"),
        F.lit(False).alias("is_random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = df.sparkSession.range(0, SAMPLE_RANDOM, numPartitions=2).select(F.explode(F.array(
        F.substring(F.base64(F.unhex(digest)), 1, 40), F.substring(digest, 1, 32),
        F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")))).alias("token"), F.lit(True).alias("is_random"))
    return ordinary.unionByName(made)


def train_markov_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character pair of :data:`ALPHABET`, row by row.

    Counts are aggregated by pair and label, so the driver receives at most
    twice the square of the alphabet, whatever the size of the samples.
    """
    pairs = samples.select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("token") - 1, F.lit(1))),
        lambda i: F.substring(F.col("token"), i, F.lit(2)))).alias("pair"))
    size = len(ALPHABET)
    counts = {True: [0] * size**2, False: [0] * size**2}
    for is_random, pair, n in pairs.groupBy("is_random", "pair").agg(F.count("*")).collect():
        if len(pair) == 2 and set(pair) <= set(ALPHABET):
            counts[is_random][ALPHABET.index(pair[0]) * size + ALPHABET.index(pair[1])] += n
    log = {}
    for label, cells in counts.items():
        # Pairs that were never seen fall back on how common their second character is.
        common = [sum(cells[i::size]) + 0.5 for i in range(size)]
        totals = [sum(cells[i * size:(i + 1) * size]) for i in range(size)]
        log[label] = [math.log((n + FALLBACK * common[i % size] / sum(common)) / (totals[i // size] + FALLBACK))
                      for i, n in enumerate(cells)]
    ratios = [round(a - b, 4) for a, b in zip(log[True], log[False], strict=True)]
    # A repeated character, as in a ruled line, is never a sign of a random string.
    return [min(0.0, r) if i // size == i % size else r for i, r in enumerate(ratios)]


def _ratio(token: Column, model: list[float]) -> Column:
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")
    place = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda total, i: total + F.get(
        table, F.get(place, i - 1) * len(ALPHABET) + F.get(place, i)))


def find_secrets(df: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets``: array of (kind, start, end), by start and then kind.

    Positions count code points from 0, ``end`` exclusive. Matches of one kind
    don't overlap; those of two kinds may. Random-looking runs are looked for in
    what the patterns leave of the text, so one right after a key is found too.
    Null and empty texts have no secrets. A column named ``secrets`` is replaced.
    """
    kept = [c for c in df.columns if c != "secrets"]
    df = df.select(F.struct(*kept).alias("_row"), whole_text(text).alias("_text"))
    body = F.col("_text")
    plain = {"_access": ACCESS, "_hex": HEX}
    found = {name: F.regexp_extract_all(body, F.lit(f"({p})"), F.lit(1)) for name, p in plain.items()}
    df = df.withColumns(found | {"_assign": F.regexp_extract_all(body, F.lit(ASSIGN), F.lit(0))})
    df = df.withColumn("_values", F.when(F.size("_assign") > 0, F.regexp_extract_all(body, F.lit(ASSIGN), F.lit(1))))
    long_enough = F.filter(_spans(body, ASSIGN, F.col("_assign"), 0),
                           lambda s, i: F.length(F.get("_values", i)) >= MIN_ASSIGNED)
    df = df.withColumn("_base", F.array_sort(F.concat(
        long_enough, _spans(body, ACCESS, F.col("_access"), 1), _spans(body, HEX, F.col("_hex"), 2))))
    df = df.withColumn("_free", _without(body, "_base"))
    df = df.withColumn("_run", F.regexp_extract_all("_free", F.lit(f"({CANDIDATE})"), F.lit(1)))
    df = df.withColumn("_likely", F.transform("_run", lambda t: _ratio(t, model) >= MIN_RATIO))
    df = df.withColumn("_runs", F.when(F.exists("_likely", lambda hit: hit), _spans(F.col("_free"), CANDIDATE, F.col("_run"), 3)))
    more = F.coalesce(F.filter("_runs", lambda _, i: F.get("_likely", i)), F.array().cast(SPAN))
    df = df.withColumn("_all", F.array_sort(F.concat("_base", more)))
    names = F.array(*map(F.lit, KINDS))
    return df.select("_row.*", F.transform("_all", lambda s: F.struct(
        F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace each span of ``secrets`` in the text with the mark and drop that column; other texts stay as they are."""
    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"), F.concat(done["out"], gap, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")))

    done = F.aggregate("secrets", begun, step)
    redacted = F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    return df.withColumn(text, F.when(F.size("secrets") > 0, redacted).otherwise(F.col(text))).drop("secrets")
