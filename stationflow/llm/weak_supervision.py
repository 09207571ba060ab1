"""Text quality from rules that vote, weighted by how reliable each proves to be.

Each rule looks at one trait of a text and votes good (1), bad (-1) or abstains
(0). Expectation-maximisation over all documents estimates how often each rule
gives each vote on good and on bad texts, without any labels; a document is
judged by the posterior probability that it is good. No vote decides by itself:
a bad vote of a rule that mostly flags texts without other flaws is outvoted,
and one that good texts hardly ever get outweighs several good ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import materialize
from stationflow.llm.text import SPACES, whole_text, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PCT = 30
EM_ROUNDS = 50
#: What is assumed of a rule's bad votes beforehand: how often they are right, and the weight of this guess
#: against the texts that it flags. It is small, so the texts decide.
ASSUMED_ACCURACY = 0.9
ASSUMPTION_WEIGHT = 0.05
#: Share of all texts, and of each vote, that is added to avoid zero rates. Shares act alike on few texts and many.
SMOOTHING = 1e-5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_letters", "n_stops", "n_distinct_words")


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """``n_repeat_words`` from ``_words``: words inside an 8-word window that occurs again in the text.

    Windows are compared by a 64-bit hash of their words' hashes. Only texts in
    which some window repeats are sorted; the covered words are then counted
    from the gaps between the repeated windows' starts.
    """
    df = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    window = F.transform(F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
                         lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW))))
    df = df.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, window))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    df = df.withColumn("_sorted", F.when(repeats, by_hash))
    same = F.filter("_sorted", lambda w, i: (F.get("_sorted", i - 1)["hash"] == w["hash"])
                    | (F.get("_sorted", i + 1)["hash"] == w["hash"]))
    df = df.withColumn("_starts", F.sort_array(F.transform(same, lambda w: w["start"])))
    covered = F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW), F.get("_starts", i + 1) - s))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def text_measures(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (id, :data:`MEASURES`) per document; a null text has no words and all counts zero."""
    df = df.select(F.col(id_column).alias("_id"), whole_text(text).alias("_text"))
    df = df.withColumns({"_words": words(F.col("_text")), "_lines": F.filter(
        F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")})
    df = _with_repeat_words(df)
    body = F.col("_text")
    long = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(body, SPACES, "")),
        "n_symbols": F.length(body) - F.length(F.translate(body, SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("_lines"),
        "n_capitals": _count(body, r"\p{Lu}+"),
        "n_letters": _count(body, r"\p{L}+"),
        "n_stops": _count(body, r"[.!?]+(?=[\x20\x09-\x0D]|\z)"),
        "n_distinct_words": F.size(F.array_distinct("_hashes")),
    }
    return df.select(F.col("_id").alias(id_column), *(c.cast("long").alias(name) for name, c in long.items()))


def _vote(value: Column, good_below: float, bad_from: float) -> Column:
    return F.when(value >= bad_from, -1).when(value < good_below, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of measures; every rule abstains on a text without words."""
    n_words, letters = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("n_letters"), F.lit(0))
    word_length = F.col("word_chars") / n_words
    stops = F.col("n_stops") / n_words
    return {
        "symbols": _vote(F.col("n_symbols") / n_words, 0.05, 0.2),
        "capitals": _vote(F.col("n_capitals") / letters, 0.2, 0.5),
        "duplicate_lines": F.when(F.col("n_dup_lines") >= 3, _vote(F.col("n_dup_lines") / F.col("n_lines"), 0.1, 0.3))
        .otherwise(F.when(n_words > 0, 1).otherwise(0)),
        "vocabulary": F.when(n_words >= 40, _vote(-F.col("n_distinct_words") / F.sqrt(n_words), -4.0, -2.0)).otherwise(0),
        "word_length": F.when(word_length.between(3, 10), 1).when(~word_length.between(2, 14), -1).otherwise(0),
        "sentences": F.when(stops.between(0.01, 0.5), 1).when((n_words >= 100) & (stops < 0.004), -1).otherwise(0),
    }


def _rates(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """EM over (votes, count) patterns: prior log-odds, and per rule each vote's rate on good and bad texts."""
    n_rules = len(patterns[0][0]) if patterns else 0
    good = [0.05 if -1 in votes else 0.95 for votes, _ in patterns]
    prior, rates, least = 0.0, [], SMOOTHING * sum(n for _, n in patterns)
    for _ in range(EM_ROUNDS if patterns else 0):
        weight = (least + sum(g * n for g, (_, n) in zip(good, patterns, strict=True)),
                  least + sum((1 - g) * n for g, (_, n) in zip(good, patterns, strict=True)))
        prior = math.log(weight[0] / weight[1])
        rates = []
        for rule in range(n_rules):
            seen = {vote: [SMOOTHING * w for w in weight] for vote in (-1, 0, 1)}
            for g, (votes, n) in zip(good, patterns, strict=True):
                seen[votes[rule]][0] += g * n
                seen[votes[rule]][1] += (1 - g) * n
            assumed = ASSUMPTION_WEIGHT * sum(seen[-1])
            seen[-1] = [(votes + assumed * share) / (1 + ASSUMPTION_WEIGHT)
                        for votes, share in zip(seen[-1], (1 - ASSUMED_ACCURACY, ASSUMED_ACCURACY), strict=True)]
            rates.append({vote: (a / weight[0], b / weight[1]) for vote, (a, b) in seen.items()})
        good = [1 / (1 + math.exp(-max(-500, min(500, prior + sum(
            math.log(rates[i][v][0] / rates[i][v][1]) for i, v in enumerate(votes)))))) for votes, _ in patterns]
    return prior, rates


def judge_quality(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                  rules: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: its measures, ``p_good``, ``base_failed`` and ``kept``.

    ``rules`` gives other votes (1, 0 or -1) on the measures than :func:`rule_votes`.
    ``base_failed`` marks fewer than 20 words or over 30 % repeated words. The
    rules' rates are learned from all other documents, which are kept when their
    posterior is at least one half. An empty table gives
    an empty result; equal texts get equal verdicts.
    """
    measures = materialize(text_measures(df, id_column, text), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    votes = rules or rule_votes()
    # At most 3 ** len(votes) patterns reach the driver, however many documents there are.
    patterns = [(tuple(row)[:-1], row["n"]) for row in
                measures.where(~failed).select(*(v.alias(k) for k, v in votes.items())).groupBy(*votes).agg(F.count("*").alias("n"))
                .collect()]
    prior, rates = _rates(sorted(patterns))
    odds = F.lit(prior)
    for rule, by_vote in zip(votes.values(), rates, strict=False):
        gain = {vote: math.log(good / bad) for vote, (good, bad) in by_vote.items()}
        odds = odds + F.when(rule == 1, gain[1]).when(rule == -1, gain[-1]).otherwise(gain[0])
    return (measures.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("p_good") >= 0.5)))
