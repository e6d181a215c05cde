"""Allow or block web pages by their address.

Written rules decide the addresses they fit. Gradient-boosted trees, trained on
the addresses that the rules decide, judge the others from lexical features.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import cut, read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host and path prefix of each rule; it fits the host and its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Most labelled addresses that the trees are fitted on.
MAX_TRAINING_ROWS = 20_000
FEATURES = [
    "url_length",
    "host_length",
    "host_labels",
    "path_length",
    "path_depth",
    "digit_ratio",
    "hyphens",
    "host_entropy",
    "parameters",
    "https",
    "suffix_rate",
    "domain_rate",
    "segment_rate",
]
# Parts of an address whose share of blocked addresses is a feature, and folds for computing these shares.
RATED, FOLDS = ("suffix", "domain", "segment"), 5


def host_of(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host to the next ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of a short text."""
    characters = F.split(text, "")
    length = F.size(characters)

    def add(total: Column, character: Column) -> Column:
        share = (length - F.size(F.array_remove(characters, character))) / length
        return total - share * F.log2(share)

    return F.when(text == "", 0.0).otherwise(F.aggregate(F.array_distinct(characters), F.lit(0.0), add))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the features that an address carries in itself; needs ``url``, ``host`` and ``path``, none of them null."""
    digits = F.length(F.regexp_replace("url", "[^0-9]", ""))
    query = F.regexp_extract("url", r"\?([^#]*)", 1)
    return pages.withColumns(
        {
            "url_length": F.length("url"),
            "host_length": F.length("host"),
            "host_labels": F.size(F.split("host", r"\.")),
            "path_length": F.length("path"),
            "path_depth": F.size(F.split("path", "/")) - 1,
            "digit_ratio": digits / F.greatest(F.length("url"), F.lit(1)),
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
            "host_entropy": _entropy(F.col("host")),
            "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
            "https": F.col("url").startswith("https").cast("int"),
            "suffix": F.substring_index("host", ".", -1),
            "domain": F.substring_index("host", ".", -2),
            "segment": F.split_part("path", F.lit("/"), F.lit(2)),
        }
    )


def _rates(labelled: DataFrame, column: str) -> DataFrame:
    """Share of blocked addresses with each value of a column, drawn towards a half where there are few.

    ``fold`` null holds the share over all addresses. Any other fold holds the share over the addresses of
    the other folds, so that no training address is described by its own decision.
    """
    counts = labelled.groupBy(column, "fold").agg(F.sum("blocked").alias("blocked"), F.count("*").alias("n"))
    total = counts.groupBy(column).agg(F.sum("blocked").alias("all_blocked"), F.sum("n").alias("all_n"))
    by_fold = counts.join(total, column).select(column, "fold", (F.col("all_blocked") - F.col("blocked")).alias("blocked"), (F.col("all_n") - F.col("n")).alias("n"))
    whole = total.select(column, F.lit(None).cast("int").alias("fold"), F.col("all_blocked").alias("blocked"), F.col("all_n").alias("n"))
    return stored(by_fold.unionByName(whole).select(column, "fold", ((F.col("blocked") + 1) / (F.col("n") + 2)).alias(f"{column}_rate")))


def judge_urls(
    pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url", max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every page.

    ``rule`` is the longest rule that fits, else null; its decision is the verdict.
    Without a rule the trees decide: ``block`` from a score of 0.5. They are
    fitted on at most ``max_training_rows`` addresses with a rule. If those all have the
    same decision, or there are none, addresses without a rule are allowed unless
    every decision known is to block. A null address has an empty host and path. Columns of the added names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "block_score"]
    address = F.coalesce(F.col(url), F.lit(""))
    judged = pages.drop(*(name for name in added if name != url)).withColumn("_url", address)
    judged = judged.withColumns({"_host": host_of(F.col("_url")), "_path": path_of(F.col("_url"))})
    judged = judged.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))

    blocked_by = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    names = judged.select(F.col("_url").alias("url"), F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"))
    features = lexical_features(names.distinct())
    labelled = features.where("rule is not null").withColumn("blocked", blocked_by.cast("double"))
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(FOLDS)).cast("int"))
    rates = {column: _rates(labelled, column) for column in RATED}

    def described(rows: DataFrame, by_fold: bool) -> DataFrame:
        for column, rate in rates.items():
            rate = rate.where("fold is not null") if by_fold else rate.where("fold is null").drop("fold")
            rows = rows.join(rate, [column, "fold"] if by_fold else column, "left").fillna(0.5, [f"{column}_rate"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(max_training_rows)
    training = cut(described(sample, True).select("features", "blocked").coalesce(2))
    decisions = {row.blocked for row in training.select("blocked").distinct().collect()}
    if len(decisions) == 2:
        model: GBTClassificationModel = GBTClassifier(
            labelCol="blocked", maxIter=20, maxDepth=4, stepSize=0.2, seed=7, maxBins=64
        ).fit(training)
        unruled = described(features.where("rule is null"), False)
        scores = model.transform(unruled).select("url", vector_to_array("probability")[1].alias("block_score"))
    else:
        constant = 1.0 if decisions == {1.0} else 0.0
        scores = features.where("rule is null").select("url", F.lit(constant).alias("block_score"))
    scored = judged.join(scores.withColumnRenamed("url", "_url"), "_url", "left")
    blocked = F.when(F.col("_rule").isNotNull(), F.col("_rule").isin([r for r, v in rules.items() if v == "block"])).otherwise(
        F.col("block_score") >= 0.5
    )
    return (
        scored.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
        .withColumnsRenamed({"_host": "host", "_path": "path", "_rule": "rule"})
        .drop("_url")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules, and by the trees where no rule fits."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")
