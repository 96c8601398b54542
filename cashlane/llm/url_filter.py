"""Allow or block web addresses by rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
GRAM_LENGTHS = (3, 4, 5)
#: The model blocks from this probability; a name it has never seen scores about a half and passes.
BLOCK_FROM = 0.8

#: Verdict, then host and start of the path, as in ``example.org/es/``.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

# Words common in the names of betting, pill, adult and advertising sites and of link farms.
UNWANTED_WORDS = (
    "casino", "bets", "poker", "slots", "jackpot", "win", "bonus", "pills", "meds", "viagra", "cheap", "replica", "adult",
    "xxx", "cams", "singles", "ads", "track", "click", "popup", "spam", "link", "farm", "seo", "loans", "free", "crack", "prize",
)
# Words common in the names of ordinary sites, in several languages.
WANTED_WORDS = (
    "library", "garden", "news", "weather", "university", "software", "reise", "musee", "cocina", "history", "theatre",
    "cycling", "hospital", "school", "mathematik", "astronomy", "parliament", "museum", "orchestra", "nation", "therapy",
    "station", "bird", "railway", "philosophie", "chemistry", "nature", "geography", "north", "heritage", "tribune", "book",
    "literature", "fishing", "wetter", "libros", "thing", "mother", "the", "thirteen", "country", "other", "city", "land",
)
# Either kind of site is shown with the same subdomains and paths, which therefore tell nothing.
_SUBDOMAINS = ("", "www.", "blog.")
_PATHS = ("/", "/en/12", "/fr/727.html")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) after the first ``://`` and path without query and fragment; empty where there is none."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Verdict and text of the longest rule that covers the host or a domain above it and the start of the path."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))

    longest_first = sorted(rules, key=lambda r: len(r[1]), reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
                        for verdict, rule in longest_first],
                      F.lit(None).cast("struct<verdict:string,rule:string>"))


def _grams(text: Column, kind: str) -> list[Column]:
    """Arrays of the n-grams of one part, marked with the part they come from."""
    return [F.when(F.length(text) >= n, F.transform(
        F.sequence(F.lit(1), F.length(text) - n + 1), lambda i, n=n: F.concat(F.lit(kind), F.substr(text, i, F.lit(n)))))
        for n in GRAM_LENGTHS]


def _features(urls: DataFrame) -> DataFrame:
    """``features`` beside the columns host and path."""
    grams = [F.coalesce(g, F.array().cast("array<string>"))
             for g in _grams(F.col("host"), "h:") + _grams(F.col("path"), "p:")]
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(
        urls.withColumn("grams", F.concat(*grams)))


def fit_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Learn from ``labelled`` (url, unwanted as 0 or 1), a table small enough to be labelled by hand."""
    host, path = host_and_path(F.col("url"))
    rows = _features(labelled.select(host.alias("host"), path.alias("path"), F.col("unwanted").cast("double").alias("label")))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(rows.coalesce(1))


def labelled_examples(spark: SparkSession) -> DataFrame:
    """Addresses to learn from: sites named by each of the words above with the next few of its list."""
    rows = [(f"https://{subdomain}{word}-{words[(i + step) % len(words)]}.example{path}", unwanted)
            for words, unwanted in ((UNWANTED_WORDS, 1), (WANTED_WORDS, 0)) for i, word in enumerate(words)
            for step in (1, 5, 11) for subdomain, path in zip(_SUBDOMAINS, _PATHS[step % 3:] + _PATHS)]
    return spark.createDataFrame(rows, "url string, unwanted int")


def judge(urls: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str]] = RULES,
          id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Per row: page_id, host, path, rule (null if none fits), verdict (allow or block), unwanted (the model's probability).

    A url that is null or has no ``://`` has an empty host and path, so no rule
    fits it and it is judged by the model's intercept. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col(url_column))
    rows = _features(urls.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path")))
    judged = model.transform(rows).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    unwanted_share = vector_to_array("probability")[1]
    learned = F.when(unwanted_share >= BLOCK_FROM, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"),
                         unwanted_share.alias("unwanted"))


def judged_pages(spark: SparkSession, path: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge(spark.read.parquet(f"{path}/pages.parquet"), fit_classifier(labelled_examples(spark)))
