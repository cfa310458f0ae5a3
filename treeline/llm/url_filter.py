"""URL filter: rules for hosts and paths, and a classifier for URLs without a rule.

The classifier is a logistic regression on the character n-grams of host and path,
hashed to a fixed number of slots. It learns from a small table of labelled URLs.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.steps import StepTables

#: Characters in an n-gram, and slots that the n-grams of hosts and of paths are hashed to.
GRAM, SLOTS = 4, 1 << 15
#: URLs to learn from, at most.
LABELLED = 10_000


def host_of(url: str) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without one."""
    host = F.regexp_extract(_rest(url), r"\A[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), r"\A[^/?#]*([^?#]*)", 1)


def _rest(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest rule that fits ``host`` and ``path``: columns rule and rule_verdict, null without one.

    A rule such as ``example.org/en/`` fits its host and all subdomains if the path
    starts with the rule's. Of equally long rules the one with the longer host
    counts, then the first by name, then 'allow'. Hosts are looked up once for every number of parts that
    rules have, so there is no comparison of each URL with each rule.
    """
    slash = F.instr("rule", "/")
    parts = rules.filter("rule is not null").select(
        "rule",
        "verdict",
        F.when(slash > 0, F.substring_index("rule", "/", 1)).otherwise(F.col("rule")).alias("rule_host"),
        F.when(slash > 0, F.substring("rule", slash, F.length("rule"))).otherwise("").alias("rule_path"),
    )
    one = F.struct((-F.length("rule")).alias("longest"), (-F.length("rule_host")).alias("host"), "rule", "verdict", "rule_path")
    by_host = parts.groupBy("rule_host").agg(F.sort_array(F.collect_list(one)).alias("fitting"))
    by_host = by_host.withColumn("depth", F.size(F.split("rule_host", r"\.")))
    found = []
    for row in by_host.select("depth").distinct().orderBy("depth").collect():
        depth = row["depth"]
        level = by_host.filter(F.col("depth") == depth).select(F.col("rule_host").alias(f"host_{depth}"), F.col("fitting").alias(f"fitting_{depth}"))
        urls = urls.withColumn("tail", F.when(F.size(F.split("host", r"\.", depth)) >= depth, F.substring_index("host", ".", -depth)))
        urls = urls.join(level, F.col("tail") == F.col(f"host_{depth}"), "left").drop("tail", f"host_{depth}")
        fits = F.filter(f"fitting_{depth}", lambda r: F.startswith(F.col("path"), r["rule_path"]))
        urls = urls.withColumn(f"fitting_{depth}", F.get(fits, F.lit(0)))
        found.append(f"fitting_{depth}")
    best = F.array_min(F.array(*found)) if found else F.lit(None).cast("struct<rule:string,verdict:string>")
    return urls.withColumn("best", best).withColumns({"rule": F.col("best.rule"), "rule_verdict": F.col("best.verdict")}).drop("best", *found)


def _characters(urls: DataFrame) -> DataFrame:
    """Host and path as lists of characters, with marks at both ends."""
    marked = lambda c: F.split(F.concat(F.lit("^"), F.col(c), F.lit("$")), "")
    return urls.withColumns({"host_characters": marked("host"), "path_characters": marked("path")})


def train(labelled: DataFrame, most: int = LABELLED) -> PipelineModel | None:
    """Fit the classifier on ``labelled`` (host, path, verdict); None if there is nothing to learn from.

    Equal URLs count once. Of more than ``most`` URLs those with the smallest hashes are taken.
    """
    steps = StepTables(labelled.sparkSession, "url-filter")
    known = labelled.filter(F.col("verdict").isin("allow", "block")).select("host", "path", "verdict").distinct()
    known = steps.write(known.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(most), "labelled")
    if known.isEmpty():
        return None
    stages = []
    for part in ("host", "path"):
        stages.append(NGram(n=GRAM, inputCol=f"{part}_characters", outputCol=f"{part}_grams"))
        stages.append(HashingTF(numFeatures=SLOTS, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_slots"))
    stages.append(VectorAssembler(inputCols=["host_slots", "path_slots"], outputCol="features"))
    stages.append(LogisticRegression(maxIter=50, regParam=1e-3, standardization=False, labelCol="blocked", predictionCol="is_blocked"))
    return Pipeline(stages=stages).fit(_characters(known).withColumn("blocked", (F.col("verdict") == "block").cast("double")))


def judge_urls(pages: DataFrame, rules: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits it, else by the classifier.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. ``rules`` has
    ``rule`` and ``verdict`` ('allow' or 'block'). ``labelled`` (url, verdict) is what the
    classifier learns from; without it, it learns from the URLs that the rules decide.
    With nothing to learn from it allows all.

    A null URL, or one without ``://``, has an empty host and path, which no rule fits.
    Repeated rows are judged alike. An empty table gives an empty result.

    Result, one row per input row: page_id, host, path, rule (null without one), verdict.
    """
    parts = lambda df, *more: df.select(*more, host_of("url").alias("host"), path_of("url").alias("path"))
    ruled = with_rule(parts(pages, "page_id", "url").drop("url"), rules)
    if labelled is None:
        model = train(ruled.filter("rule is not null").withColumn("verdict", F.col("rule_verdict")))
    else:
        model = train(parts(labelled, "verdict", "url"))
    if model is None:
        judged = ruled.withColumn("is_blocked", F.lit(0.0))
    else:
        judged = model.transform(_characters(ruled))
    learned = F.when(F.col("is_blocked") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"))


#: Rules for the sites of a crawl: the verdict on each host and path.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``."""
    rules = spark.createDataFrame(list(SITE_RULES.items()), "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
