"""URL filtering: host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. It is trained from a small table of labelled URLs; :data:`EXAMPLES` is the
table used when the caller has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.text import ascii_lower, whole_text

NGRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 15

#: Invented sites that a text corpus should leave out: gambling, pills, adult, scams, link farms.
BLOCKED_SITES = """
casino-bonus.example.com best-casino.example.net casino-royal.example.org slots-casino.example.com
online-poker.example.org poker-stars-win.example.com sports-bets.example.com live-betting.example.net
bet-today.example.org lottery-win.example.net jackpot-win.example.com free-spins.example.org
cheap-viagra.example.net discount-pills.example.com diet-pills.example.org buy-pills-cheap.example.com
adult-videos.example.com free-porn.example.net xxx-cams.example.org sexy-singles.example.com
payday-loans.example.com free-money.example.net crypto-giveaway.example.net free-iphone.example.com
cheap-replica.example.org spam-offers.example.com spam-links.example.net spam-mail.example.org
link-farm.example.org content-farm.example.com article-farm.example.net seo-backlinks.example.com
warez-download.example.com free-keygen.example.net phishing-login.example.com malware-setup.example.org
cheap-meds.example.com online-pills.example.net cheap-tickets-spam.example.org bets-now.example.com
ad-server.example.com ads-clicks.example.net click-tracker.example.org adult-shop.example.com
""".split()

#: Invented ordinary sites.
ALLOWED_SITES = """
garden-notes.example.com daily-news.example.net world-news.example.org evening-post.example.com
city-library.example.org university.example.com physics.example.net open-docs.example.com
museum.example.org art-gallery.example.com soup-recipes.example.com kitchen.example.net
weather.example.net river-wiki.example.org history.example.com town-forum.example.com
hospital.example.org primary-school.example.net journal.example.com science.example.net
mountain-travel.example.org railway.example.com music.example.net theatre.example.com
city-council.example.org parliament.example.net bookshop.example.com furniture.example.org
climate.example.net football-club.example.org cycling.example.com farmers-market.example.org
the-atlantis.example.com northern-star.example.net stone-bridge.example.org hearth.example.com
village-hall.example.com parish-church.example.net book-club.example.org chess-club.example.com
thornton.example.com heather.example.net the-theorist.example.org mathematics.example.com
""".split()

#: Each site is shown under these shapes, so that scheme, subdomain and path carry no label.
URL_SHAPES = ("http://{}/", "https://www.{}/en/4821", "http://m.{}/de/77.html", "https://blog.{}/fr/page/305",
              "https://{}/es/2021/05/post?ref=feed")

EXAMPLES = [(shape.format(site), label) for label, sites in ((1.0, BLOCKED_SITES), (0.0, ALLOWED_SITES))
            for site in sites for shape in URL_SHAPES]


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    text = whole_text(url)
    return df.withColumns({
        "host": ascii_lower(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)),
        "path": F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
    })


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    A rule ``host/path`` fits its host and every subdomain when the URL's path
    starts with the rule's. Equally long rules: the first listed wins.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, _, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(on_host & path.startswith("/" + rule_path),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _ngrams(address: Column) -> Column:
    """All n-grams of the address between boundary marks, for each size."""
    marked = F.concat(F.lit("^"), address, F.lit("$"))
    return F.concat(*(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1))),
                    lambda i, n=n: F.substring(marked, i, F.lit(n)))
        for n in NGRAM_SIZES))


def fit_url_classifier(spark: SparkSession, examples: Sequence[tuple[str, float]] = tuple(EXAMPLES)) -> PipelineModel:
    """Train on (url, 1.0 to block or 0.0 to allow) examples."""
    table = spark.createDataFrame(list(examples), "url string, label double").coalesce(1)
    table = with_host_and_path(table).select("label", _ngrams(F.concat("host", "path")).alias("_ngrams"))
    return Pipeline(stages=[
        HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_blocked",
                           probabilityCol="_probability", rawPredictionCol="_margin", regParam=0.0001, maxIter=50,
                           standardization=False),
    ]).fit(table)


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, allow or block.

    One row per input row, whatever repeats; a URL without host and path has no
    evidence against it beyond the classifier's intercept and goes the same way
    as any other. Columns of these names are replaced.
    """
    df = df.drop("host", "path", "rule", "verdict", "_rule", "_ngrams")
    parsed = with_host_and_path(df, url)
    scored = model.transform(parsed.withColumns({
        "_rule": matching_rule(F.col("host"), F.col("path"), rules),
        "_ngrams": _ngrams(F.concat("host", "path")),
    }))
    learned = F.when(F.col("_blocked") == 1.0, "block").otherwise("allow")
    return scored.select(*df.columns, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", learned).alias("verdict"))
