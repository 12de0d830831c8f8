"""Product content vectors (TF-IDF) and cosine nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.session import shared_dir


# Terms are maximal runs of Unicode letters or digits.
TERM_PATTERN = "[\\p{L}\\p{N}]+"


def product_tfidf(products: DataFrame) -> DataFrame:
    """TF-IDF weight of each term of a product's clean name, aisle and department labels.

    weight = tf x ln((N + 1) / (df + 1)); zero weights are omitted. Document frequencies
    are one row per term, joined back on the term.
    """
    text = F.concat_ws(" ", "product_name_clean", "aisle", "department")
    docs = products.select("product_id", F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0).alias("terms"))
    n_docs = products.count()
    tf = (docs.select("product_id", F.explode("terms").alias("term"))
          .withColumn("term", F.lower("term"))
          .groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = tf.join(df_, "term").select(
        "product_id", "term",
        (F.col("tf") * F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))).alias("weight"))
    return weights.filter(F.col("weight") != 0)


def normalized(vectors: DataFrame) -> DataFrame:
    """Each product's weights divided by its vector's Euclidean norm."""
    norms = vectors.groupBy("product_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    return (vectors.join(norms, "product_id")
            .select("product_id", "term", (F.col("weight") / F.col("_norm")).alias("w")))


def _term_pairs(unit: DataFrame, group_size: int = 64) -> DataFrame:
    """Per shared term, every unordered product pair (p < q) with its weight product.

    A term held by many products would generate all its pairs in one task. Each term's
    products are therefore split into ``ceil(df / group_size)`` salted groups on one side,
    and the other side is replicated once per salt of that term, so no group joins more
    than ``group_size`` products against the term's list.
    """
    salts = (unit.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
             .select("term", F.greatest(F.lit(1), F.ceil(F.col("_df") / F.lit(group_size))).cast("int").alias("_ns")))
    left = (unit.join(salts, "term")
            .select(F.col("product_id").alias("p"), "term", F.col("w").alias("wp"),
                    F.pmod(F.xxhash64("product_id"), F.col("_ns")).cast("int").alias("_salt")))
    right = (unit.join(salts, "term")
             .select(F.col("product_id").alias("q"), "term", F.col("w").alias("wq"),
                     F.explode(F.sequence(F.lit(0), F.col("_ns") - 1)).alias("_salt")))
    return left.join(right, ["term", "_salt"]).filter(F.col("p") < F.col("q")) \
               .select("p", "q", "term", (F.col("wp") * F.col("wq")).alias("c"))


def _both_directions(half: DataFrame) -> DataFrame:
    return half.unionByName(half.select(F.col("q").alias("p"), F.col("p").alias("q"), "sim"))


# Largest vector table (rows of product, term, weight) that is broadcast as a term index;
# about 40 bytes a row, so at most a few hundred megabytes. Larger catalogs take the salted
# shuffle path.
MAX_BROADCAST_TERMS = 5_000_000


def _local_pair_scores(unit: DataFrame) -> DataFrame:
    """Pair scores computed next to each product: its terms meet a broadcast term index.

    The product side is hash-partitioned by product, so summing per (p, q) and ranking per p
    need no further shuffle of the pair rows.
    """
    n = int(unit.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = unit.select(F.col("product_id").alias("p"), "term", F.col("w").alias("wp")).repartition(n, "p")
    index = F.broadcast(unit.select(F.col("product_id").alias("q"), "term", F.col("w").alias("wq")))
    dots = left.join(index, "term").filter(F.col("p") != F.col("q"))
    return dots.groupBy("p", "q").agg(F.sum(F.col("wp") * F.col("wq")).alias("sim"))


def _pair_scores(unit: DataFrame) -> DataFrame:
    """Cosine similarity of every pair sharing a term.

    A term index of bounded size (checked by counting) is broadcast; beyond the bound each
    unordered pair is scored once through the salted term join and mirrored.
    """
    if unit.count() <= MAX_BROADCAST_TERMS:
        return _local_pair_scores(unit)
    half = _term_pairs(unit).groupBy("p", "q").agg(F.sum("c").alias("sim"))
    return _both_directions(half)


def _candidate_scores(unit: DataFrame, rare: DataFrame) -> DataFrame:
    """Exact cosine of the pairs that share a rare term.

    Rare terms generate the candidates and their part of the dot product; the common terms'
    part is added from small per-product maps of common-term weights, joined once per
    candidate pair, so common terms never generate pairs.
    """
    rare_unit = unit.join(rare, "term", "left_semi")
    partial = _term_pairs(rare_unit).groupBy("p", "q").agg(F.sum("c").alias("rare_sim"))
    common = unit.join(rare, "term", "left_anti")
    maps = common.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "w"))).alias("m"))
    scored = (partial.join(maps.select(F.col("product_id").alias("p"), F.col("m").alias("mp")), "p", "left")
              .join(maps.select(F.col("product_id").alias("q"), F.col("m").alias("mq")), "q", "left"))
    common_dot = F.aggregate(
        F.map_entries(F.coalesce("mp", F.create_map().cast("map<string,double>"))), F.lit(0.0),
        lambda acc, e: acc + e["value"] * F.coalesce(F.try_element_at("mq", e["key"]), F.lit(0.0)))
    half = scored.select("p", "q", (F.col("rare_sim") + common_dot).alias("sim"))
    return _both_directions(half)


def _top_n(scores: DataFrame, n: int) -> DataFrame:
    s = scores.withColumn("similarity", F.round("sim", 6)).filter(F.col("similarity") > 0)
    w = Window.partitionBy("p").orderBy(F.col("similarity").desc(), F.col("q").asc())
    ranked = s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(F.col("p").alias("product_id"), F.col("rank").cast("int"),
                         F.col("q").alias("similar_product_id"), "similarity")


def _materialized_unit(vectors: DataFrame) -> DataFrame:
    """Unit vectors, checkpointed once: every later step reads them several times."""
    shared_dir(vectors.sparkSession)
    return normalized(vectors).checkpoint(eager=True)


def similar_products(vectors: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most similar other products of each product by cosine similarity.

    Pairs are generated through shared terms, so the work grows with the number of
    product pairs sharing a term; ``approx_similar_products`` bounds that at scale.
    """
    return _top_n(_pair_scores(_materialized_unit(vectors)), n)


def approx_similar_products(vectors: DataFrame, n: int = 50, max_df_share: float = 0.05,
                            min_df_cap: int | None = None) -> DataFrame:
    """Near neighbours with exact scores, finding candidates only through rarer terms.

    Terms held by more than ``max_df_share`` of products (words of a department label, size
    units) do not generate candidate pairs. The cap never drops below ``min_df_cap``
    (default 4 x n), since a small catalog needs its common terms to fill n neighbours. It is a
    share of the catalog, not a fixed number, so that a larger catalog keeps its neighbours.
    Each candidate is scored exactly over all shared terms, and ranks follow the stated order.
    """
    unit = _materialized_unit(vectors)
    n_docs = unit.select("product_id").distinct().count()
    floor_cap = min_df_cap if min_df_cap is not None else 4 * n
    limit = max(int(max_df_share * n_docs), floor_cap, 2)
    rare = (unit.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .filter(F.col("df") <= limit).select("term"))
    return _top_n(_candidate_scores(unit, rare), n)
