"""URL filtering: a list of host and path rules, and a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs. Parsing, features and scoring are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
GRAMS = (3, 4, 5)
FEATURES = 1 << 16
SURE = 0.6  # probability from which a site is blocked: a good page lost costs more than a bad one kept

# Parts of names of sites that a training corpus should leave out, and of ordinary ones.
UNWANTED = (
    "casino poker bets betting jackpot slots lottery win-big adult porn xxx sex-cams escort nude "
    "pills pharmacy viagra cheap-meds replica-watches payday-loans free-money crypto-doubler "
    "spam seo-links link-farm clickbait ads adserver track tracker popups banner-ads warez cracks"
).split()
ORDINARY = (
    "news blog library university school museum science history travel cooking recipes garden "
    "music books weather health-advice football chess maps photos forum wiki docs support city "
    "council theatre archive research journal magazine radio shop bakery hotel railway nature art "
    "the-times morning-post bright-river stone-bridge north-hill"
).split()


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL if none does. A rule ``host/path`` fits
    its host and all subdomains where the path starts with its own."""
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith(f".{name}")
        cases.append((own & path.startswith(slash + rest), rule))
    pick = lambda value: F.coalesce(*[F.when(fits, value(r)) for fits, r in cases], F.lit(None).cast("string"))
    return pick(lambda r: r), pick(lambda r: rules[r])


def _grams(text: Column, mark: str) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    lists = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))),
            lambda i, n=n: F.concat(F.lit(mark), framed.substr(i, F.lit(n))),
        )
        for n in GRAMS
    ]
    return F.concat(*lists)


def _features(urls: DataFrame) -> DataFrame:
    host, path = url_parts("url")
    grams = urls.withColumn("_grams", F.concat(_grams(host, "h"), _grams(path, "p")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(grams)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, label): made-up addresses of unwanted (1) and ordinary (0) sites, some 650 rows.

    Each name stands alone and beside ordinary ones, so that an unwanted name counts in any
    company. Both sides have the same endings and paths: only the names tell them apart."""
    frames = ("http://{}.com/en/1", "https://www.{}.example.org/fr/page.html", "https://m.{}.net/de/", "http://{}.example.com/es/27")
    rows = []
    for names, label in ((UNWANTED, 1.0), (ORDINARY, 0.0)):
        for i, name in enumerate(names):
            beside = [ORDINARY[(i + k) % len(ORDINARY)] for k in (5, 11, 17, 23)]
            hosts = [name, name, name, name, f"{name}-{beside[0]}", f"{beside[1]}-{name}", f"{name}{beside[2]}", f"{beside[3]}{name}"]
            rows += [(frames[(i + k) % len(frames)].format(host), label) for k, host in enumerate(hosts)]
    return spark.createDataFrame(rows, "url string, label double")


def fit_urls(labelled: DataFrame) -> LogisticRegressionModel:
    """Train on a small table (url, label: 1 for unwanted)."""
    model = LogisticRegression(featuresCol="_features", regParam=0.01, maxIter=50, threshold=SURE)
    return model.fit(_features(labelled.where("url is not null and label is not null")))


def judge_urls(pages: DataFrame, rules: dict[str, str], model: LogisticRegressionModel) -> DataFrame:
    """page_id, host, path, rule and verdict of every page: the longest fitting rule's, else the
    classifier's. NULL and malformed URLs have an empty host and path and get the classifier's
    verdict on those; every row is judged by itself, and further columns are left out."""
    host, path = url_parts("url")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    scored = model.setPredictionCol("_unwanted").transform(_features(pages.select("page_id", "url")))
    parts = scored.select("page_id", host.alias("host"), path.alias("path"), "_unwanted")
    learned = F.when(F.col("_unwanted") == 1, BLOCK).otherwise(ALLOW)
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"))
