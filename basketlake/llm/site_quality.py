"""Quality classifier that combines a document's own text with what is known of its site.

A logistic regression on text statistics gives each document's own evidence. The mean evidence of
a host, and of each path on it, is shrunk towards the level above: a path with few documents
leans on its host, and a host with few documents on the whole corpus. How strongly is estimated
from the spread between sites (empirical Bayes). The final score adds the site's posterior
log-odds, relative to the corpus, to the document's own.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.session import materialize, table_path

# Labelled documents the text classifier is fitted on at most; sites are estimated from all.
FIT_ROWS = 50_000
FEATURES = ["symbols", "upper", "repeats", "word_chars", "log_words"]
KEEP_ABOVE = 0.5
MIN_WEIGHT, MAX_WEIGHT = 1.0, 1e6   # bounds of the weight, in documents, of the level above a site


def text_evidence(docs: DataFrame, host: str, path: str) -> DataFrame:
    """Text features of each document, with its host and path (null counts as its own site)."""
    words = F.expr(r"filter(split(coalesce(text, ''), '\\s+'), w -> w != '')")
    return (docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"),
                        F.coalesce("text", F.lit("")).alias("text"), words.alias("w"))
            .select("doc_id", "host", "path",
                    F.expr("char_length(regexp_replace(text, '[^#*$%&|<>!]+', '')) / greatest(size(w), 1)")
                    .alias("symbols"),
                    F.expr(r"char_length(regexp_replace(text, '[^\\p{Lu}]+', '')) / greatest(char_length(text), 1)")
                    .alias("upper"),
                    F.expr("1 - size(array_distinct(w)) / greatest(size(w), 1)").alias("repeats"),
                    F.expr("least(char_length(text) / greatest(size(w), 1), 50)").alias("word_chars"),
                    F.expr("ln(1 + size(w))").alias("log_words")))


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(p / (1 - p))


def fit_text_classifier(features: DataFrame, labels: DataFrame):
    """Logistic regression of good against poor on at most ``FIT_ROWS`` labelled documents, chosen by a
    hash of their id. None if the labels do not hold both kinds."""
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    rows = materialize(rows, "classifier-rows")
    if rows.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return LogisticRegression(maxIter=50, regParam=1e-3).fit(vectors)


def prior_weight(groups: DataFrame, level: Column) -> float:
    """Documents' worth of weight that the level above gets, from how much groups differ.

    ``groups`` hold the number ``n``, sum ``good`` and sum of squares ``squares`` of their documents'
    probabilities; ``level`` is the rate they lean on. The weight is the variance of documents within
    groups over that of the groups' true rates, which is what the groups' means vary beyond the noise of
    their documents. Only sums over groups reach the driver.
    """
    within = F.greatest(F.col("squares") - F.col("good") * F.col("good") / F.col("n"), F.lit(0.0))
    row = groups.agg(F.sum(within).alias("within"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
                     F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - level, 2)).alias("between")).first()
    if not row["n"] or row["n"] <= row["groups"]:
        return MAX_WEIGHT
    noise = row["within"] / (row["n"] - row["groups"])
    true_spread = (row["between"] - row["groups"] * noise) / row["n"]
    return min(max(noise / true_spread, MIN_WEIGHT), MAX_WEIGHT) if true_spread > 0 else MAX_WEIGHT


def score_sites(docs: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate`` to rows with ``host``, ``path`` and own probability ``p``.

    A document's own probability is left out of its host's and path's rates, so that it isn't counted
    twice. Sites are small rows of sums made by grouped aggregation. They are joined back on the path,
    which Spark broadcasts when small and splits where one site holds much of the corpus.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "good", "squares")]
    paths = materialize(docs.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares")), "site-paths")
    hosts = paths.groupBy("host").agg(*sums)
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    if total is None:
        return docs.withColumns({c: F.lit(None).cast("double") for c in ("corpus_rate", "host_rate", "path_rate")})
    host_weight = prior_weight(hosts, F.lit(total))
    leaning = (F.col("host_good") + host_weight * total) / (F.col("host_n") + host_weight)
    sites = paths.join(hosts.select(F.col("host").alias("h"), F.col("n").alias("host_n"),
                                    F.col("good").alias("host_good")), F.col("host").eqNullSafe(F.col("h")))
    path_weight = prior_weight(sites, leaning)
    sites = sites.select("h", F.col("path").alias("q"), "n", "good", "host_n", "host_good")
    joined = docs.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")))
    host_rate = (F.col("host_good") - F.col("p") + host_weight * total) / (F.col("host_n") - 1 + host_weight)
    path_rate = (F.col("good") - F.col("p") + path_weight * F.col("host_rate")) / (F.col("n") - 1 + path_weight)
    return (joined.withColumn("host_rate", host_rate).withColumn("path_rate", path_rate)
            .drop("h", "q", "n", "good", "host_n", "host_good").withColumn("corpus_rate", F.lit(total)))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Quality score of every document from its text and its site.

    ``own`` is the text classifier's probability that the document is good, ``host_rate`` and
    ``path_rate`` the shrunk rates of its site, ``score`` the combined probability and ``kept`` whether
    it reaches ``KEEP_ABOVE``. Null and empty texts are scored by their (zero) statistics. Repeated rows
    count as documents of their own. If the labels do not hold both kinds, every score is 0.5 and
    everything is kept.
    """
    features = materialize(text_evidence(docs, host, path), "text-evidence")
    model = fit_text_classifier(features, labels)
    if model is None:
        own = features.withColumn("p", F.lit(0.5))
    else:
        scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features))
        own = scored.withColumn("p", vector_to_array("probability")[1])
    rated = score_sites(own.select("doc_id", "host", "path", "p"))
    logit = _log_odds(F.col("p")) + _log_odds(F.col("path_rate")) - _log_odds(F.col("corpus_rate"))
    return (rated.withColumn("score", 1 / (1 + F.exp(-logit)))
            .select("doc_id", "host", "path", F.col("p").alias("own"), "host_rate", "path_rate", "score",
                    (F.round("score", 9) >= KEEP_ABOVE).alias("kept")))


def classify_document_quality(spark, source_dir: str) -> DataFrame:
    """Quality score of the ``documents`` table; its source is the host and its language the path."""
    return classify_quality(spark.read.parquet(table_path(source_dir, "documents")),
                            spark.read.parquet(table_path(source_dir, "labels")))
