"""Judging URLs: a rule list first, and a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host
and path. It learns from a small table of labelled URLs; by default these are
URLs that the rule list decides, so it extends the list to hosts and paths
that look alike.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.corpus import read_corpus

# Rules as verdict, host and path; a rule also fits all subdomains of its host.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
FEATURES = 1 << 14
TRAINING_URLS = 20_000     # at most so many labelled URLs are learned from
GRAMS = (2, 3, 4)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lowered, and path; both empty for NULL and for URLs without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct of ``rule`` and ``verdict``; NULL if none does."""
    choice = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(rule_path))
        choice = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                       F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def character_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by their first letter."""
    def grams(text: Column, label: str, n: int) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(label), F.substring(text, i, F.lit(n))))
    return F.concat(*[grams(t, label, n) for t, label in ((host, "h"), (path, "p")) for n in GRAMS])


def featured(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path, ...) with the hashed n-gram vector ``features``."""
    grams = urls.withColumn("grams", character_grams(F.col("host"), F.col("path")))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(grams).drop("grams")


def train(labelled: DataFrame, limit: int = TRAINING_URLS) -> LogisticRegressionModel | None:
    """Model of ``blocked`` (0 or 1) from URLs (host, path, blocked).

    Learns from all distinct rows, or from ``limit`` of them by hash order.
    None when only one of the two labels occurs.
    """
    table = (labelled.select("host", "path", F.col("blocked").cast("double").alias("label"))
             .distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(limit))
    table = featured(table.coalesce(1)).cache()
    try:
        if table.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(maxIter=40, regParam=1e-3).fit(table)
    finally:
        table.unpersist()


def judged(pages: DataFrame, rules=RULES, model: LogisticRegressionModel | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) of every row of ``pages``.

    The model is trained on the rules' own verdicts unless one is given.
    Without any model, URLs that no rule fits are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        model = train(parts.filter("fitting IS NOT NULL").select(
            "host", "path", (F.col("fitting.verdict") == "block").alias("blocked")))
    if model is None:
        scored = parts.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(featured(parts)).withColumn(
            "block_score", vector_to_array("probability")[1])
    return scored.select(
        "page_id", "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", F.when(F.col("block_score") > 0.5, "block")
                   .otherwise("allow")).alias("verdict"), "block_score")


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judged(read_corpus(spark, root, "pages"))
