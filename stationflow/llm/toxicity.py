"""Toxicity scores from boosted trees over dense features of a text.

The features are densities: of lexicon words, of such words close to a second
person pronoun, of capitals, punctuation and obfuscated spellings. The lexicon
is learned from labelled texts as word beginnings, so that inflected and
compounded forms count too, and joins a short list of plain insults. An isotonic
fit on texts that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stationflow.llm.storage import materialize
from stationflow.llm.text import whole_text

#: Bound on the labelled texts of each class that the classifier is fitted on.
SAMPLE_PER_CLASS = 8_000
MAX_LEXICON = 5_000
PREFIXES = (4, 5, 6, 7)
#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("idiot moron stupid imbecile cretin dumbass asshole bastard scumbag bitch "
                    "trottel dummkopf arschloch schwachkopf hurensohn "
                    "connard connasse abruti crétin salope enculé imbécile "
                    "idiota estúpido estúpida imbécil gilipollas cabrón pendejo".split())
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                          "tú ti tus usted ustedes vosotros".split())
NEAR = 4
LETTERS = r"[^\W\d_]+"
#: A run of letters and substitute symbols from its start, with at least one symbol.
DISGUISED = r"(?<![^\W\d_])[^\W\d_]*+[0-9@$!*](?:[^\W_]|[@$!*])*+"
#: Letters that symbols stand for. 1 and ! may be i or l, so l is read as i on both sides of a comparison.
PLAIN = str.maketrans("013457@$!l", "oieastasii")


@dataclass(frozen=True)
class ToxicityModel:
    """A trained scorer: word beginnings, trees and the calibration of their output."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _word_starts(word: Column) -> Column:
    return F.array_distinct(F.array(word, *(F.substring(word, 1, n) for n in PREFIXES)))


def learn_lexicon(texts: DataFrame) -> frozenset[str]:
    """Word beginnings of four letters or more that mark toxic texts, from rows (text, toxic).

    Counts each text once per beginning. The strongest :data:`MAX_LEXICON` by
    the z-score of their log-odds are kept, which bounds what the driver gets.
    """
    n_toxic, n_all = texts.agg(F.sum("toxic"), F.count("*")).first()
    if not n_toxic or n_toxic == n_all:
        return frozenset()
    text_words = F.array_distinct(F.regexp_extract_all(F.lower(whole_text("text")), F.lit(r"(\p{L}{4,})"), F.lit(1)))
    starts = texts.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(text_words, _word_starts)))).alias("start"))
    counts = starts.groupBy("start").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where("t >= 3")
    odds = F.ln((F.col("t") + 0.1) / (F.col("n") - F.col("t") + 0.1)) - math.log(n_toxic / (n_all - n_toxic))
    strength = odds / F.sqrt(1 / (F.col("t") + 0.1) + 1 / (F.col("n") - F.col("t") + 0.1))
    # A beginning must also be in toxic texts mostly, and by far more than chance.
    best = (counts.withColumn("z", odds * F.sqrt("t")).where((strength > 1.0) & (odds > 2.5) & (F.col("z") > 11))
            .orderBy(F.desc("z"), "start").limit(MAX_LEXICON))
    return frozenset(row["start"] for row in best.select("start").collect())


@cache
def character_classes() -> np.ndarray:
    """One class per code point: 1 capital, 2 digit, 3 emphasis, 4 other punctuation, 0 all else, with accents and vowel signs."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(len(classes)):
        char = chr(code)
        classes[code] = (1 if char.isupper() else 2 if char.isdigit() else 3 if char in "!?\uff01\uff1f\u061f" else
                         4 if not char.isalnum() and not char.isspace() and unicodedata.category(char)[0] != "M" else 0)
    return classes


def disguised_words(low: str) -> list[str]:
    """Words of a lower-case text in which symbols replace letters. Closing exclamation marks and stars around a word don't count."""
    found = (word.lstrip("*").rstrip("!*") for word in re.findall(DISGUISED, low))
    return [word for word in found if not word.isalpha() and any(map(str.isalpha, word))]


def feature_column(text: Column, lexicon: frozenset[str]) -> Column:
    """Dense features of a whole text as an array of doubles; zeros for an empty one."""
    classes = character_classes()
    find_words = re.compile(LETTERS).findall
    entries, lengths, near, second_person, plain = lexicon | INSULTS, PREFIXES, NEAR, SECOND_PERSON, PLAIN
    plain_entries = {entry.translate(plain) for entry in entries}

    def begins(word: str, among: set[str] | frozenset[str]) -> bool:
        return word in among or any(word[:n] in among for n in lengths if len(word) > n)

    def features(texts: pd.Series) -> pd.Series:
        known: dict[str, bool] = {}

        def is_hit(word: str) -> bool:
            hit = known.get(word)
            if hit is None:
                if len(known) > 500_000:
                    known.clear()
                hit = known[word] = begins(word, entries)
            return hit

        def measure(body: str) -> list[float]:
            low = body.lower()
            found = find_words(low)
            hits = [i for i, word in enumerate(found) if is_hit(word)]
            addressed = sum(not second_person.isdisjoint(found[max(0, i - near):i + near + 1]) for i in hits)
            disguised = disguised_words(low)
            kinds = np.bincount(classes[np.frombuffer(body.encode("utf-32-le", "replace"), np.uint32)], minlength=5)
            n, chars = max(1, len(found)), max(1, len(body))
            return [len(hits) / n, math.log1p(len(hits)), math.log1p(len({found[i] for i in hits})), addressed / n,
                    math.log1p(sum(begins(w.translate(plain), plain_entries) for w in disguised)), len(disguised) / n,
                    *(float(k) / chars for k in kinds[1:5]), math.log1p(len(found))]

        return pd.Series([measure(body) if body else [0.0] * 11 for body in texts])

    return F.pandas_udf(features, ArrayType(DoubleType()))(text)


def _sample(labelled: DataFrame, id_column: str, label: str) -> DataFrame:
    """About :data:`SAMPLE_PER_CLASS` labelled ids of each class, chosen by a hash of the id.

    ``_weight`` is how many labels of its class a row stands for, so that weighted rows keep the mix of all labels.
    """
    counts = {row[0]: row[1] for row in labelled.groupBy(label).agg(F.count("*")).collect()}
    place = F.pmod(F.xxhash64(F.lit(5), id_column), F.lit(1_000_000))
    limit = F.lit(0)
    for value, n in counts.items():
        limit = F.when(F.col(label) == value, max(1, int(min(1.0, SAMPLE_PER_CLASS / n) * 1_000_000))).otherwise(limit)
    return labelled.where(place < limit).withColumn("_weight", 1_000_000 / F.greatest(limit, F.lit(1)))


def fit_toxicity(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Learn from the texts that ``labels`` rows (id, 0 or 1) name.

    Null labels and ids are ignored and repeated labels count once. Without
    labels of both classes the model has no trees, and the insults alone decide.
    """
    labelled = _sample(labels.select(id_column, F.col(label).cast("int").alias("toxic")).dropna().distinct(),
                       id_column, "toxic")
    # Two thirds train lexicon and trees, one third calibrates.
    calibrates = F.pmod(F.xxhash64(F.lit(6), id_column), F.lit(3)) == 0
    labelled = materialize(labelled.withColumn("_late", calibrates), "toxicity-labels")
    texts = materialize(df.select(id_column, whole_text(text).alias("text")).join(labelled, id_column)
                        .select("text", "toxic", "_late", "_weight"), "toxicity-texts")
    lexicon = learn_lexicon(texts.where("not _late").select("text", "toxic"))
    rows = materialize(texts.select(feature_column(F.col("text"), lexicon).alias("_values"),
                                    F.col("toxic").cast("double").alias("toxic"), "_late", "_weight"), "toxicity-features")
    if rows.groupBy("_late", "toxic").count().count() < 4:
        return ToxicityModel(lexicon, None, None)
    rows = rows.select(array_to_vector("_values").alias("_features"), "toxic", "_late", "_weight")
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", weightCol="_weight", maxIter=20, maxDepth=3,
                          stepSize=0.3, seed=3, maxBins=64).fit(rows.where("not _late"))
    raw = _margin(trees, rows.where("_late")).select("toxic", "_margin", "_weight")
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="toxic", weightCol="_weight",
                                     predictionCol="_score").fit(raw)
    return ToxicityModel(lexicon, trees, calibration)


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1, where 0.5 or more means toxic. Equal texts get equal scores, null and empty ones too."""
    kept = df.drop("score").columns
    df = df.withColumn("_values", feature_column(whole_text(text), model.lexicon))
    if model.trees is None or model.calibration is None:
        return df.withColumn("score", F.when(F.get("_values", F.lit(0)) > 0, 1.0).otherwise(0.0)).select(*kept, "score")
    scored = model.calibration.transform(_margin(model.trees, df.withColumn("_features", array_to_vector("_values"))))
    return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_score"))).alias("score"))


def _margin(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    named = trees.copy().setPredictionCol("_class").setRawPredictionCol("_raw").setProbabilityCol("_probability")
    return named.transform(df).withColumn("_margin", F.get(vector_to_array("_raw"), F.lit(1)))
