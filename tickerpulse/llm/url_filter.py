"""Allow or block URLs by rules, and the rest by boosted trees over lexical features.

A rule names a host and the start of a path; it fits the host and its subdomains, and the
longest fitting rule decides. URLs that a rule decides are the labelled examples from
which gradient-boosted trees learn, on at most about ``FIT_ROWS`` of them; the trees judge
the URLs that no rule fits. Features: length, path depth, digit ratio, letter entropy,
parameter count, labels in the host, and two statistics of the host's suffix: how many
URLs it has and which share of its labelled ones is blocked.

Nulls and odd rows: a null URL or one without ``://`` has an empty host and path and is
judged by its features; if the labelled examples lack one verdict, the other is given to
all, and ``allow`` if there are none; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.rows import ascii_lower, drawn, read_table, stored

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "suffix_urls", "suffix_blocked"]
FIT_ROWS = 20_000
TREES, TREE_DEPTH, SEED = 10, 4, 17


def host_of(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule as (rule, verdict), or null. A rule list is a setting of
    some hundred entries at most, so it is written into the expression."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(
        *[
            F.when(
                ((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
            )
            for verdict, h, p in longest_first
        ]
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.length(url)
    signs = F.array_distinct(F.split(url, ""))
    shares = F.transform(F.filter(signs, lambda c: c != ""), lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    return {
        "length": size.cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(size, F.lit(1)),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "parameters": F.when(F.contains(url, F.lit("?")), F.size(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"))).otherwise(0).cast("double"),
        "labels": F.size(F.split(host, r"\.")).cast("double"),
    }


def judged_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", fit_rows: int = FIT_ROWS) -> DataFrame:
    """Per row: page_id, host, path, rule, verdict, and block_score where no rule decided."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), url.alias("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"))).withColumns({"rule": F.col("fit.rule"), "decided": F.col("fit.verdict")})
    rows = rows.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")) | {"suffix": F.substring_index("host", ".", -2)})
    blocked = F.count_if(F.col("decided") == "block")
    suffixes = rows.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_urls"), ((blocked + 1) / (F.count("decided") + 2)).alias("suffix_blocked")
    )
    rows = stored(rows.drop("fit").join(suffixes, "suffix").drop("suffix"), "url_features")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    held = {r["decided"]: r["count"] for r in rows.filter("decided is not null").groupBy("decided").count().collect()}  # two verdicts
    result = ["page_id", "host", "path", "rule"]
    if len(held) < 2:
        only = next(iter(held), "allow")
        return rows.select(*result, F.coalesce("decided", F.lit(only)).alias("verdict"), F.lit(None).cast("double").alias("block_score"))
    share = min(1.0, fit_rows / sum(held.values()))
    labelled = vectors.filter("decided is not null").withColumn("label", (F.col("decided") == "block").cast("double"))
    sample = labelled.filter(drawn(share, "page_id", "url"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=SEED, labelCol="label").fit(sample.select("features", "label"))
    scored = trees.transform(vectors)
    return scored.select(
        *result,
        F.coalesce("decided", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("decided").isNull(), _second(F.col("probability"))).alias("block_score"),
    )


def _second(vector: Column) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(vector)[1]


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judged_urls(read_table(spark, sf_dir, "pages"))
