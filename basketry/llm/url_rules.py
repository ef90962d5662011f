"""Which pages may be used, judged by their addresses.

Written rules name a host and the beginning of a path; the longest fitting
rule decides.  Addresses without such a rule are judged by combinations of
address parts that FP-growth finds to go with unwanted pages.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import LOWER, UPPER
from basketry.session import cut_lineage
from basketry.sources.tables import table_path

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
UNWANTED = "(unwanted)"
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def host(url: Column) -> Column:
    """The address between the first :// and the next /, ? or #, A to Z in
    lower case; empty without one or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """The address after the host up to ? or #; empty like the host."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def parts(url: Column) -> Column:
    """The distinct parts of an address: host labels, path and query words.
    Numbers in the path or query count as one and the same part."""
    words = lambda text, mark: F.transform(
        F.regexp_extract_all(F.regexp_replace(text, "[0-9]+", "0"), F.lit(r"[^/?#&=.]+"), F.lit(0)),
        lambda word: F.concat(F.lit(mark), word),
    )
    labels = F.transform(F.split(host(url), r"\."), lambda label: F.concat(F.lit("host "), label))
    query = F.coalesce(F.regexp_extract(url, ADDRESS, 3), F.lit(""))
    return F.array_distinct(F.concat(labels, words(path(url), "path "), words(query, "query ")))


def unwanted_rules(
    examples: DataFrame, min_support: float, min_confidence: float, min_examples: int = 20
) -> DataFrame:
    """(key, antecedent, confidence) for every combination of address parts
    found on at least ``min_support`` of the examples and ``min_examples`` of
    them in number as unwanted, if at least ``min_confidence`` of the
    addresses with it are unwanted.  ``key`` is the antecedent's rarest part.
    A rule is left out if a part of its combination alone does as well.

    ``examples`` has url and unwanted (boolean, null counts as false)."""
    baskets = cut_lineage(
        examples.select(
            F.when(F.col("unwanted"), F.concat(parts(F.col("url")), F.array(F.lit(UNWANTED))))
            .otherwise(parts(F.col("url")))
            .alias("items")
        )
    )
    support = min(1.0, max(min_support, min_examples / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == UNWANTED).select(
        F.array_sort("antecedent").alias("antecedent"), "confidence"
    )
    rules = cut_lineage(rules)
    single = rules.where("size(antecedent) = 1").select(
        F.col("antecedent")[0].alias("part"), F.col("confidence").alias("alone")
    )
    parts_of = rules.select("antecedent", "confidence", F.explode("antecedent").alias("part"))
    frequency = baskets.select(F.explode("items").alias("part")).groupBy("part").count()
    return (
        parts_of.join(single, "part", "left")
        .join(frequency, "part")
        .groupBy("antecedent", "confidence")
        .agg(F.max("alone").alias("alone"), F.min_by("part", F.struct("count", "part")).alias("key"))
        .where("size(antecedent) = 1 OR alone IS NULL OR alone < confidence")
        .select("key", "antecedent", "confidence")
    )


def judge_urls(
    pages: DataFrame,
    examples: DataFrame,
    site_rules: dict[str, str],
    min_support: float = 0.002,
    min_confidence: float = 0.75,
    id_col: str = "page_id",
) -> DataFrame:
    """One row (id, host, path, rule, verdict) per page.

    ``site_rules`` maps host/path to allow or block.  A rule fits its host and
    every subdomain if the page's path begins with the rule's; the longest
    fitting rule decides and is named in ``rule``.  Where none fits, ``rule``
    is null and the page is blocked if its address holds a combination of
    parts from ``unwanted_rules``, else allowed.  Null addresses and those
    without :// have an empty host and path and are allowed.  Repeated rows
    get a row each; other columns are ignored; no examples block nothing."""
    pages = pages.select(F.col(id_col), F.col("url"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule = F.lit(None).cast("string")
    for name in sorted(site_rules, key=lambda r: (len(r), r)):
        site, slash, start = name.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(slash + start)
        rule = F.when(fits, name).otherwise(rule)
    verdicts = F.create_map(*(F.lit(x) for pair in site_rules.items() for x in pair)) if site_rules else None
    pages = pages.withColumn("rule", rule)
    open_urls = pages.where("rule IS NULL AND url IS NOT NULL").select("url").distinct()
    rules = unwanted_rules(examples, min_support, min_confidence)
    blocked = (
        open_urls.withColumn("parts", parts(F.col("url")))
        .withColumn("key", F.explode("parts"))
        .join(rules, "key")
        .where(F.size(F.array_except("antecedent", "parts")) == 0)
        .select("url", F.lit("block").alias("mined"))
        .distinct()
    )
    written = verdicts[F.col("rule")] if site_rules else F.lit(None).cast("string")
    return pages.join(blocked, "url", "left").select(
        id_col,
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull(), written).otherwise(F.coalesce("mined", F.lit("allow"))).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used?  The examples are pages whose document has
    labels; the number in a page's path is the id of its document.  Low
    quality and toxic documents are unwanted."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    document = F.expr("try_cast(nullif(regexp_extract(path, '([0-9]+)', 1), '') AS BIGINT)")
    examples = (
        pages.select("url", path(F.col("url")).alias("path"))
        .select("url", document.alias("doc_id"))
        .join(labels, "doc_id")
        .select("url", F.expr("quality = 0 OR toxic = 1").alias("unwanted"))
    )
    return judge_urls(pages, examples, SITE_RULES)
