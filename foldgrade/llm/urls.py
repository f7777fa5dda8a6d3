"""Allow or block web pages by their URL.

Written rules decide first: a rule names a host, which stands for all its
subdomains, and the start of a path; the longest fitting rule wins.  URLs that
no rule fits are judged by logistic regression on hashed character n-grams of
host and path, trained on a small table of labelled URLs.  Everything runs as
Spark SQL expressions and MLlib, inside the JVM.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import drawn_by_hash, table

GRAM = 4
FEATURES = 1 << 16
EXAMPLES = 2000
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def with_host_and_path(pages: DataFrame, *more: str) -> DataFrame:
    """page_id, host (A-Z lower-cased), path and `more` columns; host and path are empty without a `://`."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.select("page_id", host.alias("host"), F.regexp_extract(url, URL_PARTS, 2).alias("path"), *more)


def by_longest_rule(rules: list[Rule], field: str) -> Column:
    """`text` or `verdict` of the longest rule that fits host and path, else null."""
    fitting = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                      F.lit(getattr(r, field))) for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def character_grams(part: str) -> Column:
    """All runs of four characters of a column between marks for its start and end, labelled with its name."""
    text = F.concat(F.lit("^"), F.col(part), F.lit("$$$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - GRAM + 1), lambda i: F.concat(F.lit(part), text.substr(i, F.lit(GRAM))))


def labelled_urls(urls: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """host, path and label (1: block) of about `examples` URLs for each verdict, drawn by hash."""
    ruled = urls.where("ruled is not null").select("host", "path", "ruled").distinct()
    found = {r["ruled"]: r["count"] for r in ruled.groupBy("ruled").count().collect()}
    drawn = [(F.col("ruled") == verdict) & drawn_by_hash(F.xxhash64("host", "path"), examples, n) for verdict, n in found.items()]
    return ruled.where(reduce(Column.__or__, drawn, F.lit(False))).select("host", "path", (F.col("ruled") == "block").cast("double").alias("label"))


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    `labelled` has host, path and label (1: block); without it, URLs that the
    rules decide serve as examples.  With no example at all, undecided URLs are
    allowed.  Pages with a null url have an empty host and path and are judged
    like others; repeated rows are judged each; other columns are ignored."""
    urls = with_host_and_path(pages).withColumns({"rule": by_longest_rule(rules, "text"), "ruled": by_longest_rule(rules, "verdict")})
    labelled = labelled_urls(urls) if labelled is None else labelled
    grams = F.concat(character_grams("host"), character_grams("path"))
    if labelled.isEmpty():
        judged = urls.withColumn("prediction", F.lit(0.0))
    else:
        steps = [HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
                 LogisticRegression(regParam=0.01, maxIter=50)]
        judged = Pipeline(stages=steps).fit(labelled.withColumn("grams", grams)).transform(urls.withColumn("grams", grams))
    learned = F.when(F.col("prediction") == 1.0, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page."""
    return judge_urls(table(spark, tables_dir, "pages"))
