"""Filter URLs by host and path rules, and by a model where no rule fits, in DataFrame operations alone.

The model is a logistic regression on hashed character n-grams of host and
path. It is trained on a small table of labelled URLs.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.tables import read_table

#: Each rule is a host, then the beginning of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Blocking a good page costs more than letting a bad one through.
BLOCK_FROM = 0.6

# URLs made up for training: 1 marks sites that sell, track or cheat, 0 ordinary ones.
LABELLED_URLS = [
    ("https://online-casino.test/slots/bonus", 1), ("http://casino-royal.test/win", 1), ("https://big-win-slots.test/free", 1),
    ("http://www.free-bets-now.test/football", 1), ("https://sports-bets.test/odds", 1), ("http://m.poker-bets.test/join", 1),
    ("http://cheap-meds.test/pills", 1), ("https://www.pills-online.test/order", 1), ("https://buy-cheap-pills.test/en/1", 1),
    ("https://spam-mail.test/offer", 1), ("http://link-farm.test/page/3", 1), ("https://seo-spam-farm.test/links", 1),
    ("https://ads-server.test/click", 1), ("https://track-ads.test/pixel", 1), ("http://ad-track.test/en/9?id=4", 1),
    ("https://adult-cams.test/live", 1), ("http://free-xxx.test/videos", 1), ("https://fast-loans.test/cash", 1),
    ("http://win-a-prize.test/claim", 1), ("https://replica-watches.test/sale", 1), ("http://crypto-doubler.test/join", 1),
    ("https://www.daily-news.test/world/2024", 0), ("http://blog.gardener.test/en/roses", 0), ("https://city-library.test/opening", 0),
    ("https://docs.project.test/guide/install", 0), ("http://www.university.test/research", 0), ("https://museum.test/fr/expositions", 0),
    ("https://blog.kitchen.test/de/rezepte/12", 0), ("http://m.weather.test/en/today", 0), ("https://school.test/es/alumnos", 0),
    ("https://www.orchestra.test/concerts", 0), ("http://travel-notes.test/en/345", 0), ("https://health-service.test/advice", 0),
    ("https://www.parliament.test/debates", 0), ("http://history.test/articles/77.html", 0), ("https://blog.astronomer.test/en/402", 0),
    ("https://m.theatre.test/fr/120", 0), ("http://mathforum.test/threads/8", 0), ("https://www.farmers-market.test/en/3", 0),
    ("https://river-trust.test/en/590/", 0), ("http://www.bakery.test/de/28.html", 0), ("https://chess-club.test/es/61", 0),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or one above it, and whose path begins the URL's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(part: Column, mark: str, size: int) -> Column:
    starts = F.when(F.length(part) >= size, F.sequence(F.lit(1), F.length(part) - size + 1))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.concat(F.lit(mark), F.substring(part, i, F.lit(size)))
    )


def url_features(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path, each marked with where it stands."""
    whole = F.concat(F.lit("."), host, F.lit("."))
    return F.concat(*[_grams(whole, "host:", n) for n in sizes], *[_grams(path, "path:", n) for n in sizes])


def train_url_model(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fit the model to ``labelled``: ``url`` and ``label`` (1 for URLs to block). The table is meant to be small."""
    host, path = url_parts(F.col("url"))
    rows = labelled.where("label is not null").select(url_features(host, path).alias("grams"), F.col("label").cast("double").alias("label"))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=0.02, maxIter=30)]).fit(rows.coalesce(1))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``; other columns are not looked at).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    else NULL), ``verdict`` (``allow`` or ``block``: the rule's, else the
    model's) and ``block_chance`` (the model's, for every row). Repeated rows are
    judged each, and an empty table gives an empty result.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    scored = train_url_model(labelled).transform(parts.withColumn("grams", url_features(F.col("host"), F.col("path"))))
    chance = vector_to_array("probability")[1]
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    verdict = F.coalesce(by_rule, F.when(chance >= BLOCK_FROM, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), chance.alias("block_chance"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    rows = [F.struct(F.lit(url).alias("url"), F.lit(label).alias("label")) for url, label in LABELLED_URLS]
    labelled = spark.range(1).select(F.inline(F.array(*rows)))
    return filter_urls(read_table(spark, folder, "pages"), labelled, RULES)
