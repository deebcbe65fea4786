"""URL filter: fixed host and path rules first, then association rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that go with bad pages.  Rules are
pruned by support and confidence, and matched through an inverted index: each
rule is filed under its rarest token, so a URL meets few rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.staging import stage

# Host and path prefix with the verdict; the longest fitting rule wins.
FIXED_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
MIN_SUPPORT = 0.002     # share of labelled URLs that hold the combination and are bad
MIN_URLS = 5            # least number of them, for small label sets
MIN_CONFIDENCE = 0.6    # share of bad URLs among those that hold the combination
BAD = "label:bad"       # no URL token holds a colon
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path starts the URL's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, _, rest = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{rest}")
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path parts."""
    parts = F.concat(F.transform(F.split(host, "[.]"), lambda x: F.concat(F.lit("host="), F.translate(x, ":", ""))),
                     F.transform(F.split(F.lower(path), "[/._-]+"), lambda x: F.concat(F.lit("path="), F.translate(x, ":", ""))))
    return F.array_distinct(F.filter(parts, lambda x: ~x.isin("host=", "path=")))


def twin_tokens(baskets: DataFrame, min_urls: int) -> DataFrame:
    """Groups of tokens that occur in exactly the same baskets, ``min_urls`` of them or more: ``tokens, twin``.

    ``baskets`` has ``basket`` (a number of its own per row) and ``items``.  A set of baskets is known by its
    size and 128 bits over its numbers; a group is no larger than one URL has tokens.
    """
    held = baskets.select("basket", F.explode("items").alias("token")).where(F.col("token") != BAD)
    seen = held.groupBy("token").agg(F.count("*").alias("n"), *[
        F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(f"half{half}") for half in (1, 2)]).where(F.col("n") >= min_urls)
    return seen.groupBy("n", "half1", "half2").agg(F.sort_array(F.collect_list("token")).alias("tokens")).select("tokens", F.col("tokens")[0].alias("twin"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, min_urls: int = MIN_URLS) -> DataFrame:
    """Token combinations of bad URLs: ``tokens, confidence, support``.

    ``labelled`` has ``url`` and boolean ``bad``; rows with a null label are not used.  Tokens that always
    occur together are mined as one, as every choice among them would give a rule of its own with the same
    figures.  ``tokens`` holds one list per part of a rule, and a URL needs one token of each list.
    """
    baskets = stage(labelled.where("bad IS NOT NULL").select(F.monotonically_increasing_id().alias("basket"), F.concat(
        url_tokens(host_of(F.col("url")), path_of(F.col("url"))), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())).alias("items")), "baskets")
    twins = stage(twin_tokens(baskets, min_urls), "twin-tokens")
    # Only one token of each group is mined, and every basket stays, as support is a share of all.
    kept = baskets.select("basket", F.explode("items").alias("item")).join(
        twins.select(F.col("twin").alias("item")).unionByName(baskets.sparkSession.createDataFrame([(BAD,)], "item string")), "item")
    mined = baskets.select("basket").join(kept.groupBy("basket").agg(F.collect_list("item").alias("items")), "basket", "left") \
        .select(F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    support = max(min_support, min(1.0, (min_urls - 0.5) / max(baskets.count(), 1)))
    model = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(stage(mined, "mined-baskets"))
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))) \
        .select(F.monotonically_increasing_id().alias("rule"), "antecedent", "confidence", "support")
    return stage(rules, "mined-rules").withColumn("twin", F.explode("antecedent")).join(twins, "twin") \
        .groupBy("rule", "confidence", "support").agg(F.collect_list("tokens").alias("tokens")).select("tokens", "confidence", "support")


def matching_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, url, confidence) of pages that a mined rule fits; the best rule counts."""
    tokens = pages.select("page_id", "url", url_tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("has"))
    times = tokens.select(F.explode("has").alias("token")).groupBy("token").count()
    parts = rules.select("tokens", "confidence", F.explode("tokens").alias("part"))
    met_by = parts.withColumn("token", F.explode("part")).join(times, "token").groupBy("tokens", "confidence", "part").agg(F.sum("count").alias("count"))
    # A part whose tokens are on no page keeps its rule from fitting, so the rarest of the others may file it.
    filed = met_by.groupBy("tokens", "confidence").agg(F.min_by("part", F.struct("count", "part")).alias("part")) \
        .select("tokens", "confidence", F.explode("part").alias("token"))
    met = tokens.select("page_id", "url", "has", F.explode("has").alias("token")).join(filed, "token")
    return met.where(F.forall("tokens", lambda part: F.arrays_overlap(part, F.col("has")))) \
        .groupBy("page_id", "url").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame, fixed: dict[str, str] = FIXED_RULES) -> DataFrame:
    """Host, path, fixed rule, verdict and confidence of the mined rule for every row of ``pages``.

    A fixed rule decides where one fits.  Else a page is blocked if a mined rule fits.  A null
    URL, or one without ``://``, has an empty host and path and is allowed.  Repeated rows get
    equal verdicts; other columns are ignored.
    """
    mined = matching_rules(pages.where("url IS NOT NULL"), stage(mine_rules(labelled), "rules"))
    mined = mined.withColumnRenamed("page_id", "page").withColumnRenamed("url", "found")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    joined = pages.select("page_id", "url").join(mined, F.col("page_id").eqNullSafe(F.col("page")) & (F.col("url") == F.col("found")), "left")
    verdict = reduce(lambda other, rule: F.when(F.col("rule") == rule, fixed[rule]).otherwise(other), fixed,
                     F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return joined.select("page_id", host.alias("host"), path.alias("path"), fixed_rule(host, path, fixed).alias("rule"), "confidence") \
        .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "confidence")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every URL of the pages table; the labels table marks the bad ones among the ids it covers."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(pages, pages.join(labels, "page_id"))
