"""Phrases whose words stand together far more often than chance would have it.

The search is set-oriented mining by joins. Each word of each text is one row of
an occurrence relation, stored sorted by text and place. A merge join of
neighbouring places gives the occurrences of phrases one word longer. They are
counted by phrase, and only those of frequent phrases are stored and extended
again.

Relations hold numbers instead of texts: each frequent word or phrase gets one
when it is counted, so rows stay small and counts exact. Languages never share a
number, as everything is counted per group.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.storage import materialize
from stationflow.llm.text import whole_text
from stationflow.session import new_run_folder

#: Phrases never cross these characters or a line feed, which they are all turned into.
PIECE_ENDS = ".,;:!?\x0b\x0c\r"
#: Group of the texts that have none.
UNKNOWN = "und"
#: Scores are whole numbers of this fraction.
SCALE = 1_000_000
#: Phrases sent to all executors at once; any more are joined by a shuffle, but never the commonest.
COMMON = 1_000_000


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Let tables in buckets of whole texts be joined by text and place without moving a row."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def relations(spark: SparkSession) -> Iterator[str]:
    """A database of its own in the shared folder, which goes with all its tables at the end."""
    name = f"occurrences_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_folder(spark, name)}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def store_relation(rows: DataFrame, name: str, buckets: int) -> DataFrame:
    """Store occurrences (doc, place, id) in buckets of whole texts, sorted by place."""
    (rows.select("doc", "place", "id").repartition(buckets, "doc").write.bucketBy(buckets, "doc").sortBy("doc", "place")
     .format("parquet").saveAsTable(name))
    return rows.sparkSession.table(name)


def of_frequent(occurrences: DataFrame, phrases: DataFrame, keys: list[str]) -> DataFrame:
    """Only the occurrences of the given phrases (keys, n, id), with their numbers.

    Of more than :data:`COMMON` phrases, those with more than a :data:`COMMON`-th of all
    occurrences are sent around. There can't be more than so many of them, and no
    phrase among the others is common enough to overload a task.
    """
    n_phrases, total = phrases.agg(F.count("*"), F.sum("n")).first()
    if n_phrases <= COMMON:
        return occurrences.join(F.broadcast(phrases.drop("n")), keys)
    common = F.col("n") > total // COMMON
    others = occurrences.join(F.broadcast(phrases.where(common).select(*keys)), keys, "left_anti")
    return occurrences.join(F.broadcast(phrases.where(common).drop("n")), keys).unionByName(
        others.join(phrases.where(~common).drop("n"), keys))


def word_occurrences(texts: DataFrame) -> DataFrame:
    """One row (doc, place, grp, phrase) per word of (doc, grp, text).

    Places rise by one from word to word of a piece, and by more from piece to piece.
    """
    plain = F.translate("text", string.ascii_uppercase + PIECE_ENDS, string.ascii_lowercase + "\n" * len(PIECE_ENDS))
    marked = F.split(F.replace(plain, F.lit("\n"), F.lit(" \n ")), r"[\x20\t]+")
    return texts.select("doc", "grp", F.posexplode(marked).alias("place", "phrase")).where("phrase not in ('', '\n')")


def numbered(phrases: DataFrame) -> DataFrame:
    """Store frequent phrases with a number for each."""
    return materialize(phrases.withColumn("id", F.monotonically_increasing_id()), "frequent-phrases")


def neighbours(relation: DataFrame) -> DataFrame:
    """Occurrences (doc, place, first, next) of two frequent phrases that start one place apart."""
    following = relation.select("doc", (F.col("place") - 1).alias("place"), F.col("id").alias("next"))
    return relation.withColumnRenamed("id", "first").join(following, ["doc", "place"])


def frequent_phrases(df: DataFrame, text: str, group: str, max_words: int, min_count: int) -> tuple[list[DataFrame], DataFrame]:
    """Phrases (id, grp, phrase, n) that occur ``min_count`` times or more, by length, and the words (grp, n) of each group."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = df.select(F.monotonically_increasing_id().alias("doc"), whole_text(text).alias("text"),
                      F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).alias("grp"))
    counts = materialize(word_occurrences(texts).groupBy("grp", "phrase").agg(F.count("*").alias("n")), "word-counts")
    found = [numbered(counts.where(F.col("n") >= min_count))]
    words = word_occurrences(texts.repartition(buckets, "doc").sortWithinPartitions("doc"))
    with relations(spark) as database, joins_in_place(spark):
        relation = store_relation(of_frequent(words, found[0], ["grp", "phrase"]), f"{database}.length_1", buckets)
        for length in range(2, max_words + 1):
            longer = neighbours(relation)
            pairs = numbered(longer.groupBy("first", "next").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
            if length < max_words:
                relation = store_relation(of_frequent(longer, pairs, ["first", "next"]), f"{database}.length_{length}", buckets)
                spark.sql(f"DROP TABLE {database}.length_{length - 1}")
            start = found[-1].select(F.col("id").alias("first"), "grp", F.col("phrase").alias("start"))
            end = found[-1].select(F.col("id").alias("next"), F.substring_index("phrase", " ", -1).alias("end"))
            found.append(pairs.join(start, "first").join(end, "next").select(
                "id", "grp", F.concat_ws(" ", "start", "end").alias("phrase"), "n"))
    return found, counts.groupBy("grp").agg(F.sum("n").alias("n"))


def weakest_cuts(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Each phrase (grp, phrase, a) with the counts l, r and the score of its lowest-scoring cut, the first on ties."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.substring(F.col("phrase"), F.length(F.expr(
            "substring_index(phrase, ' ', k)")) + 2, F.length("phrase"))})
    left = parts.select("grp", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("grp", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Decimals of 38 digits hold every product exactly.
    score = F.expr(f"{SCALE} * cast(a as decimal(18)) * cast(a as decimal(18)) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.join(left, ["grp", "left"]).join(right, ["grp", "right"]).withColumn("score", score)
    return scored.groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "grp", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(df: DataFrame, text: str = "text", group: str = "lang", max_words: int = 3, min_count: int = 10,
                 max_inside_pct: int = 50) -> DataFrame:
    """Candidate phrases (grp, phrase, a, l, r, n, score) of 2 to ``max_words`` words.

    Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line
    breaks; words are parted by blanks and tabs. ``a`` is how often the phrase
    occurs, overlaps included, and ``n`` the number of words of its group. Of all
    ways to cut the phrase in two, the one with the lowest
    ``score = floor(1000000 a a / (l r))`` counts; ``l`` and ``r`` are how often its
    parts occur. A phrase is left out when a longer candidate around it occurs at
    least ``max_inside_pct`` percent as often.

    A null text is empty, a null group is ``und``, repeated rows count as often as
    they occur, and no texts give no phrases. Other columns are not looked at.
    """
    found, sizes = frequent_phrases(df, text, group, max_words, min_count)
    parts = found[0].select("grp", "phrase", "n")
    candidates = []
    for length, (phrases, longer) in enumerate(zip(found[1:], [*found[2:], None], strict=True), start=2):
        phrases = phrases.select("grp", "phrase", "n")
        parts = parts.unionByName(phrases)
        if longer is not None:
            # A phrase within a much longer one is also within one that is a word longer and no rarer.
            inside = longer.select("grp", "n", F.explode(F.array(
                F.substring_index("phrase", " ", length), F.substring_index("phrase", " ", -length))).alias("phrase"))
            around = inside.groupBy("grp", "phrase").agg(F.max("n").alias("around"))
            phrases = phrases.join(around, ["grp", "phrase"], "left").where(
                F.coalesce(100 * F.col("around") < max_inside_pct * F.col("n"), F.lit(True))).drop("around")
        candidates.append(phrases)
    kept = candidates[0]
    for more in candidates[1:]:
        kept = kept.unionByName(more)
    return weakest_cuts(kept.withColumnRenamed("n", "a"), parts).join(sizes, "grp").select(
        "grp", "phrase", "a", "l", "r", "n", "score")


def strongest(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each group with their rank, by score, then count, then the phrase's bytes."""
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
