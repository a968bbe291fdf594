"""Judging URLs by rules and, where no rule fits, by boosted trees on lexical features.

The trees are trained on URLs whose verdict is known, here those that the rules decide.  Every
feature is a built-in column expression, so judging stays inside Spark's JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.session import broadcast_if_small, cut_lineage

# At most this many labelled URLs of each verdict train the trees.
TRAINING_ROWS = 5_000
TREES, DEPTH = 12, 4
FEATURES = [
    "url_length", "host_length", "path_length", "path_depth", "host_labels", "digit_ratio", "dash_ratio",
    "entropy", "n_parameters", "is_https", "has_fragment", "last_part_digits", "suffix_blocked", "suffix_known",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``(length, rule, verdict)``, null if none fits.

    A rule ``host/path`` fits its host and every subdomain when the path starts with its own.
    """
    fitting = []
    for verdict, rule in rules:
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        made = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, made))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with the columns of FEATURES that need no statistics."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    some = F.greatest(length, F.lit(1))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    # Entropy over the distinct characters: each one's count is what the URL loses without it.
    shares = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / some
    )
    entropy = F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumns(
        {
            "url_length": length,
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "path_depth": F.size(F.array_remove(F.split("path", "/"), "")),
            "host_labels": F.size(F.split("host", r"\.")),
            "digit_ratio": F.length(F.regexp_replace(url, r"[^0-9]", "")) / some,
            "dash_ratio": F.length(F.regexp_replace(url, r"[^_-]", "")) / some,
            "entropy": entropy,
            "n_parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
            "is_https": url.startswith("https://").cast("int"),
            "has_fragment": url.contains("#").cast("int"),
            "last_part_digits": F.length(F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"[^0-9]", "")),
        }
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, block_score``.

    A fitting rule decides; otherwise the trees do, blocking from a score of one half.  Where the
    rules decide no URL, or give all the same verdict, there is nothing to learn and the rest is
    allowed, or gets that one verdict.  A null URL is judged as an empty one.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "fit", rule_for(F.col("host"), F.col("path"), rules)
    )
    blocked = (F.col("fit.verdict") == "block").cast("double")
    # Share of blocked URLs per host suffix, over all labelled URLs, pulled towards one half.
    suffix = F.element_at(F.split("host", r"\."), -1)
    stats = cut_lineage(
        ruled.where("fit is not null")
        .groupBy(suffix.alias("suffix"))
        .agg(F.sum(blocked).alias("n_blocked"), F.count(F.lit(1)).alias("n")),
        "url-suffixes",
    )
    total = stats.agg(F.sum("n_blocked").alias("blocked"), F.sum("n").alias("n")).first()
    known = stats.select(
        "suffix", ((F.col("n_blocked") + 1) / (F.col("n") + 2)).alias("suffix_blocked"), F.log1p("n").alias("suffix_known")
    )
    featured = (
        lexical_features(ruled.withColumn("suffix", suffix))
        .join(broadcast_if_small(known), "suffix", "left")
        .fillna({"suffix_blocked": 0.5, "suffix_known": 0.0})
    )
    if not total.n or total.blocked in (0.0, float(total.n)):
        score = F.lit(1.0 if total.n and total.blocked else 0.0)
        judged = featured.withColumn("block_score", score)
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
        labelled = featured.where("fit is not null").withColumn("_label", blocked)
        chosen = [
            labelled.where(F.col("_label") == value).orderBy(F.xxhash64("url"), "page_id").limit(training_rows)
            for value in (0.0, 1.0)
        ]
        sample = cut_lineage(chosen[0].unionAll(chosen[1]).select("_label", *FEATURES), "url-sample")
        trees = GBTClassifier(
            featuresCol="_features", labelCol="_label", maxIter=TREES, maxDepth=DEPTH, maxBins=32, seed=7
        ).fit(vectors.transform(sample))
        judged = trees.transform(vectors.transform(featured)).withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    by_method = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_method).alias("verdict"), "block_score",
    )
