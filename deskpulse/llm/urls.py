"""Allow or block page addresses by rules, and by a classifier where no rule fits.

The classifier is a logistic regression over hashed character n-grams of host and
path, trained on a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_GRAMS = (3, 4, 5)
FEATURES = 1 << 18
ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words of the hosts in the training table, by verdict.
UNWANTED_WORDS = """
casino slots poker bet jackpot roulette bonus win pills meds pharmacy viagra diet cheap discount
adult xxx porn sexy escort cams cracked warez torrents keygen pirate spam seo backlinks farm
loans money crypto replica ads tracker popup click free lottery
""".split()
ORDINARY_WORDS = """
library museum news weather university school science garden recipes bakery history docs travel train
health hospital court parliament photo music book chess football maps language dictionary film theatre
radio software code data statistics job bicycle city town daily public open research art journal house
""".split()
ENDINGS = ("test", "example", "org.test", "net.test", "com.test")
PATHS = ("/", "/en/12.html", "/de/345/", "/fr/67", "/es/890.html", "/2024/05/article")
PREFIXES = ("", "www.", "blog.", "m.")


def default_labels(spark: SparkSession) -> DataFrame:
    """(url, label): each word alone and with four others of its kind; label 1 is unwanted."""
    rows = []
    for label, words in ((1.0, UNWANTED_WORDS), (0.0, ORDINARY_WORDS)):
        for i, word in enumerate(words):
            for k in range(5):
                host = f"{word}-{words[(i + 7 * k) % len(words)]}" if k else word
                n = 5 * i + k
                rows.append((f"https://{PREFIXES[n % 4]}{host}.{ENDINGS[n // 3 % 5]}{PATHS[n % 6]}", label))
    return spark.createDataFrame(rows, "url string, label double")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and a path prefix, such as ``example.com/en/``; it fits its host
    and all subdomains.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(text: Column, mark: str) -> Column:
    """All n-grams of the text between end marks, each tagged with ``mark``."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    return F.concat(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))),
                    lambda i, n=n: F.concat(F.lit(mark), F.substr(framed, i, F.lit(n))))
        for n in N_GRAMS
    ])


def with_grams(df: DataFrame, host: str = "host", path: str = "path") -> DataFrame:
    return df.withColumn("_grams", F.concat(_grams(F.col(host), "h"), _grams(F.col(path), "p")))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``(url, label)`` rows; label 1 is unwanted."""
    rows = labelled.select("label", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_unwanted",
                           probabilityCol="_probability", rawPredictionCol="_raw", regParam=0.01, maxIter=50, threshold=0.6),
    ]).fit(with_grams(rows.coalesce(1)))


def judge_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Give every address a verdict: its longest fitting rule's, else the classifier's.

    ``rules`` maps a rule to ``allow`` or ``block``. Returns id_col, host, path, rule
    (null if none fits) and verdict. Null addresses and those without ``://`` have an
    empty host and path, which the classifier judges. Repeated rows are judged each;
    other columns are ignored.
    """
    rows = pages.select(pages[id_col].alias("id"), url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    verdicts = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]) if rules else F.lit(None)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    scored = model.transform(with_grams(rows.withColumn("rule", rule)))
    predicted = F.when(F.col("_unwanted") == 1.0, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    verdict = F.coalesce(verdicts[F.col("rule")], predicted) if rules else predicted
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))
