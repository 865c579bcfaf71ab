"""Allow or block URLs: by listed rules, else by logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, functions as F

#: N-grams of host and path are hashed to so many features.
FEATURES = 1 << 12
LENGTHS = (3, 4)
#: Labelled URLs that the model is trained on at most.
SAMPLE = 2000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


#: Rules used where none are given.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    before_query = F.regexp_extract(rest, r"^[^?#]*", 0)
    host = F.regexp_extract(before_query, r"^[^/]*", 0)
    path = F.substr(before_query, F.length(host) + 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def with_rule(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``urls`` with ``host``, ``path``, and name and verdict of the longest rule that fits (else null)."""
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumn("host", host).withColumn("path", path)
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(F.col("host"), F.col("path")), value(r)) for r in longest))
    return urls.withColumn("rule", pick(lambda r: r.name)).withColumn("verdict", pick(lambda r: r.verdict))


def _gram(n: int) -> Callable[[Column], Column]:
    return lambda start: F.concat(*(F.get("characters", start + k) for k in range(n)))


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` with ``features``: which hashed n-grams host and path hold."""
    characters = F.split(F.concat(F.lit("^"), "host", "path", F.lit("$")), "")
    grams = []
    for n in LENGTHS:
        starts = F.sequence(F.lit(0), F.size("characters") - n)
        gram = F.transform(starts, _gram(n))
        grams.append(F.when(F.size("characters") >= n, gram).otherwise(F.array().cast("array<string>")))
    urls = urls.withColumn("characters", characters).withColumn("grams", F.concat(*grams))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(urls).drop("characters", "grams")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None, sample: int = SAMPLE) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides.  Where none does, a logistic
    regression does, trained on ``labelled`` (``url``, ``verdict``) or, by
    default, on the URLs of ``pages`` that the rules decide: it carries the
    rules over to hosts they do not name.  It reads at most ``sample`` labelled
    URLs, those with the smallest hash.  If all labels agree, so does the
    verdict; without labels it is ``allow``.  A null URL has an empty host and path.
    """
    judged = with_rule(pages.select("page_id", "url"), rules)
    if labelled is None:
        known = judged.where("verdict IS NOT NULL")
    else:
        known = with_rule(labelled.select("url"), ()).drop("verdict").join(labelled.where("verdict IS NOT NULL"), "url")
    table = known.select("host", "path", "verdict").distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample)
    table = table.withColumn("label", (F.col("verdict") == "block").cast("double")).coalesce(1).cache()
    classes = {r["verdict"] for r in table.select("verdict").distinct().collect()}
    if len(classes) < 2:
        table.unpersist()
        return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(next(iter(classes), "allow"))).alias("verdict"))
    model = LogisticRegression(maxIter=25, regParam=0.001).fit(with_features(table))
    table.unpersist()
    scored = model.transform(with_features(judged))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))
