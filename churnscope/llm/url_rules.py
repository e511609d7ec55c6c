"""Judge web addresses by host and path rules, as hashed look-ups.

An address expands into every pair of a host suffix (whole labels) and a path
prefix (up to a slash). Rules are kept as digests: pairs meet rules in an
equi-join on a short prefix of the digest, the full digest confirms the match,
and precedence picks one rule. Work per address is fixed by the longest rule,
not by the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import fold
from churnscope.operators.views import bounded_broadcast
from churnscope.sources.tables import table_path

#: (host, path, verdict) stated by the publisher of the corpus.
POLICY = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Hosts known for spam, gambling, adult pages or trackers, blocked where no policy rule fits.
UNWANTED_HOSTS = (
    "ads-track.example.com", "ads-track.example.net", "ads-track.example.org",
    "adult-x.example.com", "adult-x.example.net", "adult-x.example.org",
    "casino-win.example.com", "casino-win.example.net", "casino-win.example.org",
    "cheap-pills.example.com", "cheap-pills.example.net", "cheap-pills.example.org",
    "free-bets.example.com", "free-bets.example.net", "free-bets.example.org",
    "spam-farm.example.com", "spam-farm.example.net", "spam-farm.example.org",
)
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) host: after the first '://' up to '/', '?', '#' or the end; else ''."""
    return F.coalesce(fold(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path: from the end of the host up to '?', '#' or the end; else ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str, int]]) -> DataFrame:
    """Rules (host, path, verdict, rank) with their digests. Paths must start and end with '/'."""
    if bad := [r for r in rules if not (r[1].startswith("/") and r[1].endswith("/"))]:
        raise ValueError(f"rule paths must start and end with '/': {bad}")
    table = spark.createDataFrame(list(rules), "host string, path string, verdict string, rank int")
    digest = F.sha2(F.concat("host", "path"), 256)
    return table.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("_host_length"), "verdict", "rank",
        F.size(F.split("host", r"\.")).alias("_labels"), F.size(F.split("path", "/")).alias("_parts"),
        F.substring(digest, 1, PREFIX_DIGITS).alias("_prefix"), digest.alias("_digest"))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Key, host, path, rule, rank and verdict of every row.

    Among the rules that fit, the highest ``rank`` wins, then the longest
    rule, then the longer host; where equal rules disagree, 'block' wins. A
    null or malformed address has an empty host and path, fits no rule and
    gets ``default``. Repeated rows and null keys are judged row by row.
    """
    labels, parts = rules.agg(F.max("_labels"), F.max("_parts")).first()
    rows = pages.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"),
                        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    suffixes = F.transform(F.sequence(F.lit(1), F.lit(labels or 1)),
                           lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.transform(F.sequence(F.lit(2), F.lit(max(2, parts or 2))),
                           lambda n: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n - 1),
                                                F.lit("/")))
    fitting = F.filter(F.array_distinct(prefixes), lambda p: F.startswith(F.col("path"), p))
    pairs = F.flatten(F.transform(F.array_distinct(suffixes), lambda h: F.transform(fitting, lambda p: F.concat(h, p))))
    # The empty pair fits no rule; it keeps addresses without any match in the table.
    pairs = F.concat(F.array(F.lit("")), F.when(F.col("host") != "", pairs).otherwise(F.array()))
    expanded = rows.select("*", F.explode(pairs).alias("_pair")).withColumn("_sha", F.sha2("_pair", 256))
    matched = expanded.join(
        bounded_broadcast(rules), (F.substring("_sha", 1, PREFIX_DIGITS) == F.col("_prefix")), "left")
    sure = F.col("_sha") == F.col("_digest")
    best = F.max(F.when(sure, F.struct("rank", F.length("rule").alias("a"), F.col("_host_length").alias("b"),
                                       (F.col("verdict") == "block").alias("c"), "rule", "verdict")))
    return matched.groupBy("_row").agg(
        F.first("_key").alias(key), F.first("host").alias("host"), F.first("path").alias("path"),
        best.alias("_best"),
    ).select(key, "host", "path", F.col("_best.rule").alias("rule"), F.col("_best.rank").alias("rank"),
             F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the policy, and by the unwanted hosts where that is silent."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    rules = rule_table(spark, [*[(*r, 1) for r in POLICY], *[(h, "/", "block", 0) for h in UNWANTED_HOSTS]])
    judged = judge_urls(pages, rules)
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict",
                         F.when(F.col("rank") == 0, F.col("rule")).alias("unwanted_host"))
