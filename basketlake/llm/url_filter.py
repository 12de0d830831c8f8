"""URL filter: curated host and path rules, extended by association rules mined from their verdicts.

A curated rule such as ``example.org/es/`` covers a host, its subdomains and the paths below it.
FP-growth then mines which combinations of URL tokens go with a block among the URLs that the
curated rules decide; combinations with enough support and confidence judge all other URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.session import materialize, table_path

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
MIN_SUPPORT = 0.005
MIN_ROWS = 20  # decided URLs that must hold a combination, however few there are
MIN_CONFIDENCE = 0.8
BLOCKED = "verdict=block"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    value = F.coalesce(F.col(url), F.lit(""))
    return (F.translate(F.regexp_extract(value, parts, 1), LETTERS, LETTERS.lower()), F.regexp_extract(value, parts, 2))


def curated_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null."""
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return reduce(lambda chain, r: F.coalesce(chain, F.when(fits(r), F.lit(r))), ordered, F.lit(None).cast("string"))


def url_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``: the last two host labels, each other host label and
    the first two path segments, each marked with where it stands."""
    return F.expr("""array_distinct(filter(concat(
        array(concat('tld=', element_at(split(host, '[.]'), -1)), concat('domain=', substring_index(host, '.', -2))),
        transform(split(host, '[.]'), x -> concat('host=', x)),
        transform(filter(split(path, '/'), x -> x != ''), (x, i) -> if(i < 2, concat('path', i, '=', x), '='))),
        x -> x not like '%='))""")


def mine_block_rules(decided: DataFrame, min_support: float = MIN_SUPPORT,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations (``antecedent``) that go with a block, from rows with ``tokens`` and ``verdict``."""
    min_support = min(1.0, max(min_support, MIN_ROWS / decided.count()))
    baskets = decided.select(F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(BLOCKED)))
                             .otherwise(F.col("tokens")).alias("items"))
    partitions = int(decided.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence,
                     numPartitions=partitions).fit(baskets)
    return (model.associationRules.filter(F.col("consequent")[0] == BLOCKED)
            .select("antecedent", "confidence", "support"))


def matched_rules(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """Distinct token sets that a mined rule covers, with the highest confidence of those rules.

    Rules are found through an inverted index: each is filed under its rarest token, so a set of
    tokens only meets the rules whose rarest token it holds, and is then checked for the others.
    """
    sets = urls.select("tokens").distinct()
    token = sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = (mined.select("antecedent", "confidence", F.explode("antecedent").alias("token"))
             .join(token, "token", "left")
             .groupBy("antecedent", "confidence")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token")))
    return (sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .filter(F.size(F.array_except("antecedent", "tokens")) == 0)
            .groupBy("tokens").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Verdict of every page's URL.

    ``rule`` is the longest curated rule that fits, else null; ``verdict`` is that rule's, else
    ``block`` where a mined rule covers the URL, else ``allow``. ``confidence`` is that of the mined
    rule, where one decided. A null URL or one without ``://`` has an empty host and path, fits no
    rule and is allowed. Repeated pages give repeated rows.
    """
    host, path = split_url()
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = materialize(
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("rule", curated_rule(rules)).withColumn("verdict", verdict[F.col("rule")])
        .withColumn("tokens", F.array_sort(url_tokens())), "judged-urls")
    decided = judged.filter("rule is not null")
    if decided.isEmpty():
        return judged.select("page_id", "host", "path", "rule", F.lit("allow").alias("verdict"),
                             F.lit(None).cast("double").alias("confidence"))
    # Materialised, as mining would otherwise run again for each use of its result.
    mined = materialize(mine_block_rules(decided, min_support, min_confidence), "url-rules")
    open_urls = judged.filter("rule is null")
    covered = matched_rules(open_urls, mined)
    return (judged.join(covered, (judged.tokens == covered.tokens) & judged.rule.isNull(), "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
                    .alias("verdict"), "confidence"))


def judge_page_urls(spark, source_dir: str) -> DataFrame:
    """Verdict of every URL of the ``pages`` table."""
    return judge_urls(spark.read.parquet(table_path(source_dir, "pages")))
