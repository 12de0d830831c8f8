"""Gold jobs over a source folder: features, content vectors, recommenders and reorder models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.operators import features as feat
from basketlake.operators import recommend as rec
from basketlake.operators import reorder_model as rm
from basketlake.operators import similarity as sim
from basketlake.operators.clickstream import parse_click_events, sessions_by_id, sessions_by_gap
from basketlake.operators.explain import explain_scores, strongest_features
from basketlake.plans.silver import (SILVER_ORDER_ITEMS_PRIOR_SQL, SILVER_ORDER_ITEMS_TRAIN_SQL,
                                     SILVER_ORDERS_SQL, SILVER_PRODUCTS_SQL)
from basketlake.plans.lake_jobs import PARSED_CLICKS_SQL, SILVER_CLICKSTREAM_SQL
from basketlake.plans.tables import LakeTables
from basketlake.session import materialize, new_work_dir


def purchase_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = LakeTables(spark, source_dir)
    return feat.purchase_history(t.silver_prior, t.silver_orders, t.silver_products)


def user_product_reorder_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = LakeTables(spark, source_dir)
    return feat.user_product_reorder_rate(t.purchases, t.silver_orders)


def days_since_last_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.days_since_last_purchase(LakeTables(spark, source_dir).purchases)


def user_avg_order_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.user_avg_order_size(LakeTables(spark, source_dir).purchases)


def product_global_reorder_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.product_global_reorder_rate(LakeTables(spark, source_dir).purchases)


def add_to_cart_order_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.add_to_cart_order_mean(LakeTables(spark, source_dir).purchases)


def order_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.order_time_features(LakeTables(spark, source_dir).silver_orders)


def product_attribute_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return LakeTables(spark, source_dir).product_attrs


def clickstream_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return LakeTables(spark, source_dir).click_features


def interaction_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.interaction_matrix(LakeTables(spark, source_dir).purchases)


def product_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    return LakeTables(spark, source_dir).tfidf


def similar_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-50 neighbours per product, written as the lookup table and read back."""
    path = new_work_dir(spark, "similar-products")
    sim.similar_products(LakeTables(spark, source_dir).tfidf, 50).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_similar_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sim.approx_similar_products(LakeTables(spark, source_dir).tfidf, 50, 0.05)


def gold_reorder_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold reorder table; the job refuses to publish a feature column that is entirely null."""
    return write_reorder_features(LakeTables(spark, source_dir), new_work_dir(spark, "gold-reorder"))


def write_reorder_features(t: LakeTables, out_dir: str) -> DataFrame:
    filled = Observation("gold_reorder_filled")
    gold = t.gold_reorder.observe(filled, F.count(F.lit(1)).alias("_rows"),
                                  *[F.count(c).alias(c) for c in feat.FEATURE_COLUMNS])
    gold.write.mode("overwrite").parquet(out_dir)
    present = filled.get
    empty = [c for c in feat.FEATURE_COLUMNS if present[c] == 0]
    if empty and present["_rows"] > 0:
        raise ValueError(f"feature columns entirely null: {empty}")
    return t.spark.read.parquet(out_dir)


def gold_recommendation_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interaction matrix and product vectors, written as two gold tables; returns the matrix."""
    t = LakeTables(spark, source_dir)
    root = new_work_dir(spark, "gold-recommend")
    matrix = feat.interaction_matrix(t.purchases)
    matrix.write.mode("overwrite").parquet(f"{root}/interaction_matrix")
    t.tfidf.write.mode("overwrite").parquet(f"{root}/product_vectors")
    written = spark.read.parquet(f"{root}/interaction_matrix")
    if written.isEmpty():
        raise ValueError("interaction matrix is empty")
    return written


def popularity_baseline(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return rec.popularity_baseline(LakeTables(spark, source_dir).purchases, k)


def als_recommend(spark: SparkSession, source_dir: str) -> DataFrame:
    """ALS top-20 per shopper; user and product factors are saved beside the top-20 table."""
    return write_recommendations(feat.interaction_matrix(LakeTables(spark, source_dir).purchases),
                                 new_work_dir(spark, "als"))


def write_recommendations(interactions: DataFrame, root: str) -> DataFrame:
    model = rec.fit_als(interactions)
    rec.save_factors(model, root)
    top = rec.als_top_n(model, 20)
    top.write.mode("overwrite").parquet(f"{root}/top20")
    return interactions.sparkSession.read.parquet(f"{root}/top20")


def evaluate_recommenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the recommenders; the table is written with the best method by precision marked."""
    t = LakeTables(spark, source_dir)
    similar = sim.similar_products(t.tfidf, 50).checkpoint(eager=True)
    table = rec.evaluate_recommenders(t.stored_purchases, similar, t.silver_orders, 10).checkpoint(eager=True)
    best = table.orderBy(F.col("precision_at_10").desc(), F.col("method")).limit(1).collect()[0]["method"]
    path = new_work_dir(spark, "recommender-comparison")
    table.withColumn("best", F.col("method") == F.lit(best)).write.mode("overwrite").parquet(path)
    return table


def parse_click_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    p = parse_click_events(LakeTables(spark, source_dir).click_events)
    return p.select("seq_no", "event_id", "user_id", "session_id", "event_type", "product_id",
                    "event_ts", "reject_reason")


def sessionize(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions_by_id(LakeTables(spark, source_dir).silver_clicks)


def sessions_by_inactivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch sessions by 30 minutes of inactivity over all valid events."""
    return sessions_by_gap(materialize(LakeTables(spark, source_dir).silver_clicks, "clean-clicks"))


# ---------------------------------------------------------------- reorder model

def reorder_datasets(t: LakeTables) -> tuple[DataFrame, DataFrame]:
    """(training rows split train/validation, test rows) for the reorder model."""
    training = rm.split_within_users(t.gold_reorder_last_prior)
    return training, t.gold_reorder


def dataset_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows (last prior order as target) split 80/20 per shopper, plus test rows."""
    t = LakeTables(spark, source_dir)
    training, test = reorder_datasets(t)
    root = new_work_dir(spark, "splits")
    out = (training.select("user_id", "product_id", F.lit("last_prior").alias("target"), "split", "label")
           .unionByName(test.select("user_id", "product_id", F.lit("train").alias("target"),
                                    F.lit("test").alias("split"), "label")))
    out.write.mode("overwrite").partitionBy("split").parquet(root)
    return spark.read.parquet(root).select("user_id", "product_id", "target", "split", "label")


def _fit(t: LakeTables, features=None, trees: int = rm.TREES):
    training, test = reorder_datasets(t)
    training = training.checkpoint(eager=True)
    features = features or feat.FEATURE_COLUMNS
    model = rm.train_gbt(training.filter(F.col("split") == "train"), features, trees=trees)
    return training, test, model, features


def train_reorder_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the reorder classifier, save it with its splits, score the train orders'
    candidates and record the run's F1, precision, recall and AUC."""
    return write_reorder_model(LakeTables(spark, source_dir), new_work_dir(spark, "reorder-model"))


def write_reorder_model(t: LakeTables, root: str) -> DataFrame:
    spark = t.spark
    training, test, model, features = _fit(t)
    model.write().overwrite().save(f"{root}/model")
    training.write.mode("overwrite").partitionBy("split").parquet(f"{root}/splits/training")
    test.write.mode("overwrite").parquet(f"{root}/splits/test")
    scored = rm.score(model, test, features)
    scored.write.mode("overwrite").parquet(f"{root}/scores")
    out = spark.read.parquet(f"{root}/scores")
    m = rm.run_metrics(out)
    spark.createDataFrame([(m["f1"], m["precision"], m["recall"], m["auc"], m["best_f1"])],
                          "f1 double, precision double, recall double, auc double, best_f1 double") \
        .write.mode("overwrite").parquet(f"{root}/run_metrics")
    return out.select("user_id", "product_id", "probability", "predicted")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, model, features = _fit(LakeTables(spark, source_dir))
    return spark.createDataFrame(rm.importances(model, features, 10), "rank int, feature string, importance double")


def explain_reorder_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each feature adds to every score of the reorder model; the strongest ten are stored beside it."""
    _, test, model, features = _fit(LakeTables(spark, source_dir))
    root = new_work_dir(spark, "reorder-explained")
    model.write().save(f"{root}/model")
    explain_scores(model, f"{root}/model", test, features).write.parquet(f"{root}/scores")
    explained = spark.read.parquet(f"{root}/scores")
    strongest_features(explained).write.parquet(f"{root}/strongest_features")
    return explained


def tune_reorder_model(spark: SparkSession, source_dir: str, trials: int = 20, trees: int = rm.TREES) -> DataFrame:
    t = LakeTables(spark, source_dir)
    training, _ = reorder_datasets(t)
    training = training.checkpoint(eager=True)
    records, best = rm.tune(training.filter(F.col("split") == "train"),
                            training.filter(F.col("split") == "validation"),
                            feat.FEATURE_COLUMNS, rm.trial_grid(trials), parallelism=4, trees=trees)
    root = new_work_dir(spark, "reorder-tuning")
    best.write().overwrite().save(f"{root}/best_model")
    trials_df = spark.createDataFrame(
        [(r["trial"], r["max_depth"], r["learning_rate"], r["min_rows_per_leaf"], r["validation_f1"], r["best"])
         for r in records],
        "trial int, max_depth int, learning_rate double, min_rows_per_leaf int, validation_f1 double, best boolean")
    trials_df.write.mode("overwrite").parquet(f"{root}/trials")
    return trials_df


def feature_ablation(spark: SparkSession, source_dir: str, trees: int = rm.TREES) -> DataFrame:
    t = LakeTables(spark, source_dir)
    training, test = reorder_datasets(t)
    training = training.checkpoint(eager=True)
    test = test.checkpoint(eager=True)
    rows, models = [], []
    for name, cols in rm.FEATURE_SETS.items():
        model = rm.train_gbt(training.filter(F.col("split") == "train"), cols, trees=trees)
        m = rm.run_metrics(rm.score(model, test, cols))
        rows.append((name, len(cols), m["f1"], m["auc"]))
        models.append(model)
    best = min(range(len(rows)), key=lambda i: (-(rows[i][2] or -1.0), rows[i][1]))
    models[best].write().overwrite().save(f"{new_work_dir(spark, 'reorder-champion')}/{rows[best][0]}")
    return spark.createDataFrame([r + (i == best,) for i, r in enumerate(rows)],
                                 "feature_set string, features int, f1 double, auc double, champion boolean")


# ---------------------------------------------------------------- expected-result SQL
# Standalone SQL (DuckDB dialect, source tables as views) stating each result, for tests.

PURCHASE_HISTORY_SQL = f"""
SELECT l.order_id, l.product_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order, l.add_to_cart_order, l.reordered, p.product_name_clean, p.aisle, p.department
FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL}) l
JOIN ({SILVER_ORDERS_SQL}) o ON o.order_id = l.order_id AND o.eval_set = 'prior'
LEFT JOIN ({SILVER_PRODUCTS_SQL}) p ON p.product_id = l.product_id"""

_PRIOR_COUNTS = f"""(SELECT user_id, count(*) AS user_orders FROM ({SILVER_ORDERS_SQL})
                    WHERE eval_set = 'prior' GROUP BY user_id)"""

USER_PRODUCT_REORDER_RATE_SQL = f"""
WITH h AS ({PURCHASE_HISTORY_SQL}),
     pairs AS (SELECT user_id, product_id, count(*) AS times_bought FROM h GROUP BY user_id, product_id)
SELECT pairs.user_id, product_id, times_bought, c.user_orders, times_bought / c.user_orders AS rate
FROM pairs LEFT JOIN {_PRIOR_COUNTS} c USING (user_id)"""

DAYS_SINCE_LAST_PURCHASE_SQL = f"""
WITH h AS ({PURCHASE_HISTORY_SQL})
SELECT user_id, product_id, order_number AS last_order_number, days_since_prior_order AS value
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                                   ORDER BY order_number DESC, order_id DESC) AS rn FROM h)
WHERE rn = 1"""

USER_AVG_ORDER_SIZE_SQL = f"""
WITH h AS ({PURCHASE_HISTORY_SQL})
SELECT user_id, count(*) AS orders, avg(n) AS avg_order_size
FROM (SELECT user_id, order_id, count(*) AS n FROM h GROUP BY user_id, order_id) GROUP BY user_id"""

PRODUCT_GLOBAL_REORDER_RATE_SQL = f"""
SELECT product_id, count(*) AS lines, avg(reordered) AS rate FROM ({PURCHASE_HISTORY_SQL}) GROUP BY product_id"""

ADD_TO_CART_ORDER_MEAN_SQL = f"""
SELECT product_id, avg(add_to_cart_order) AS value FROM ({PURCHASE_HISTORY_SQL}) GROUP BY product_id"""

ORDER_TIME_FEATURES_SQL = f"""
SELECT user_id, order_id, order_dow, order_hour_of_day
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS rn
      FROM ({SILVER_ORDERS_SQL}) WHERE eval_set = 'train')
WHERE rn = 1"""

PRODUCT_ATTRIBUTE_FEATURES_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL}),
     d AS (SELECT department, CAST(row_number() OVER (ORDER BY department) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT department FROM p WHERE department IS NOT NULL)),
     a AS (SELECT aisle, CAST(row_number() OVER (ORDER BY aisle) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT aisle FROM p WHERE aisle IS NOT NULL))
SELECT p.product_id,
       CASE WHEN regexp_matches(p.product_name_clean, '(^|[^\\p{{L}}\\p{{N}}])organic([^\\p{{L}}\\p{{N}}]|$)')
            THEN 1 ELSE 0 END AS is_organic,
       d.code AS department_encoded, a.code AS aisle_encoded
FROM p LEFT JOIN d USING (department) LEFT JOIN a USING (aisle)"""

INTERACTION_MATRIX_SQL = f"""
SELECT user_id, product_id, count(*) AS purchases FROM ({PURCHASE_HISTORY_SQL}) GROUP BY user_id, product_id"""

PRODUCT_TFIDF_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL}),
     docs AS (SELECT product_id, regexp_extract_all(concat_ws(' ', product_name_clean, aisle, department),
                                                     '[\\p{{L}}\\p{{N}}]+') AS terms FROM p),
     tf AS (SELECT product_id, lower(term) AS term, count(*) AS tf
            FROM (SELECT product_id, unnest(terms) AS term FROM docs) GROUP BY product_id, lower(term)),
     df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
     n AS (SELECT count(*) AS n FROM p)
SELECT tf.product_id, tf.term, tf.tf * ln((n.n + 1) / (df.df + 1)) AS weight
FROM tf JOIN df USING (term), n
WHERE tf.tf * ln((n.n + 1) / (df.df + 1)) <> 0"""

SIMILAR_PRODUCTS_SQL = f"""
WITH v AS ({PRODUCT_TFIDF_SQL}),
     norms AS (SELECT product_id, sqrt(sum(weight * weight)) AS norm FROM v GROUP BY product_id),
     u AS (SELECT v.product_id, term, weight / norm AS w FROM v JOIN norms USING (product_id)),
     s AS (SELECT a.product_id AS p, b.product_id AS q, round(sum(a.w * b.w), 6) AS similarity
           FROM u a JOIN u b ON a.term = b.term AND a.product_id <> b.product_id GROUP BY a.product_id, b.product_id)
SELECT p AS product_id, CAST(rank AS INTEGER) AS rank, q AS similar_product_id, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q) AS rank FROM s WHERE similarity > 0)
WHERE rank <= 50"""

POPULARITY_BASELINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, product_id) AS INTEGER) AS rank, product_id, purchases
FROM (SELECT product_id, count(*) AS purchases FROM ({PURCHASE_HISTORY_SQL}) GROUP BY product_id)
ORDER BY purchases DESC, product_id LIMIT 20"""

PARSE_CLICK_EVENTS_SQL = f"""
SELECT seq_no, event_id, user_id, session_id, event_type, product_id, event_ts, reject_reason
FROM ({PARSED_CLICKS_SQL})"""

SESSIONIZE_SQL = f"""
SELECT user_id, session_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       epoch_ms(max(event_ts)) - epoch_ms(min(event_ts)) AS duration_ms
FROM ({SILVER_CLICKSTREAM_SQL}) GROUP BY user_id, session_id"""

BATCH_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, event_ts,
                  coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 30 MINUTE,
                           true) AS starts
           FROM ({SILVER_CLICKSTREAM_SQL})),
     s AS (SELECT user_id, event_ts, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (
             PARTITION BY user_id ORDER BY event_ts, starts DESC ROWS UNBOUNDED PRECEDING) AS session_no FROM e)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       epoch_ms(max(event_ts)) - epoch_ms(min(event_ts)) AS duration_ms
FROM s GROUP BY user_id, session_no"""

CLICKSTREAM_FEATURES_SQL = f"""
SELECT user_id, product_id, count(*) FILTER (WHERE event_type = 'view') AS session_view_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'purchase') > 0
            THEN count(*) FILTER (WHERE event_type = 'view') / count(*) FILTER (WHERE event_type = 'purchase') END
         AS view_to_purchase_ratio
FROM ({SILVER_CLICKSTREAM_SQL}) WHERE product_id IS NOT NULL GROUP BY user_id, product_id
HAVING count(*) FILTER (WHERE event_type IN ('view', 'purchase')) > 0"""

GOLD_REORDER_FEATURES_SQL = f"""
WITH h AS ({PURCHASE_HISTORY_SQL}),
     targets AS ({ORDER_TIME_FEATURES_SQL}),
     cand AS (SELECT * FROM h WHERE user_id IN (SELECT user_id FROM targets)),
     pairs AS (SELECT user_id, product_id, count(*) AS times,
                      arg_max_null(days_since_prior_order, order_number * 1000000000000 + order_id) AS dslp
               FROM cand GROUP BY user_id, product_id),
     uo AS {_PRIOR_COUNTS},
     sizes AS (SELECT user_id, avg(n) AS size FROM (SELECT user_id, order_id, count(*) AS n FROM cand
                                                    GROUP BY user_id, order_id) GROUP BY user_id),
     prod AS (SELECT product_id, avg(reordered) AS pgr, avg(add_to_cart_order) AS atc FROM h GROUP BY product_id),
     attrs AS ({PRODUCT_ATTRIBUTE_FEATURES_SQL}),
     clicks AS ({CLICKSTREAM_FEATURES_SQL}),
     labels AS (SELECT DISTINCT t.user_id, l.product_id FROM ({SILVER_ORDER_ITEMS_TRAIN_SQL}) l
                JOIN targets t ON t.order_id = l.order_id)
SELECT p.user_id, p.product_id, p.times / uo.user_orders AS user_product_reorder_rate,
       CAST(p.dslp AS FLOAT) AS days_since_last_purchase, sizes.size AS user_avg_order_size,
       prod.pgr AS product_global_reorder_rate, prod.atc AS add_to_cart_order_mean,
       t.order_dow, t.order_hour_of_day, a.is_organic, a.department_encoded, a.aisle_encoded,
       c.session_view_count, c.view_to_purchase_ratio,
       CASE WHEN lb.product_id IS NULL THEN 0 ELSE 1 END AS label
FROM pairs p
JOIN targets t USING (user_id)
LEFT JOIN uo USING (user_id)
LEFT JOIN sizes USING (user_id)
LEFT JOIN prod USING (product_id)
LEFT JOIN attrs a USING (product_id)
LEFT JOIN clicks c ON c.user_id = p.user_id AND c.product_id = p.product_id
LEFT JOIN labels lb ON lb.user_id = p.user_id AND lb.product_id = p.product_id"""

GOLD_RECOMMENDATION_FEATURES_SQL = INTERACTION_MATRIX_SQL

LAST_PRIOR_TRAINING_SQL = f"""
WITH h AS ({PURCHASE_HISTORY_SQL}),
     users AS (SELECT user_id FROM ({ORDER_TIME_FEATURES_SQL})),
     per_order AS (SELECT DISTINCT user_id, order_id, order_number, order_dow, order_hour_of_day FROM h
                   WHERE user_id IN (SELECT user_id FROM users)),
     targets AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC,
                                                             order_id DESC) AS rn FROM per_order) WHERE rn = 1),
     hist AS (SELECT h.* FROM h JOIN targets t ON h.user_id = t.user_id AND h.order_number < t.order_number),
     pairs AS (SELECT user_id, product_id, count(*) AS times,
                      arg_max_null(days_since_prior_order, order_number * 1000000000000 + order_id) AS dslp
               FROM hist GROUP BY user_id, product_id),
     uo AS (SELECT o.user_id, count(*) AS user_orders FROM ({SILVER_ORDERS_SQL}) o
            JOIN targets t ON o.user_id = t.user_id AND o.order_number < t.order_number
            WHERE o.eval_set = 'prior' GROUP BY o.user_id),
     sizes AS (SELECT user_id, avg(n) AS size FROM (SELECT user_id, order_id, count(*) AS n FROM hist
                                                    GROUP BY user_id, order_id) GROUP BY user_id),
     prod AS (SELECT product_id, avg(reordered) AS pgr, avg(add_to_cart_order) AS atc FROM hist GROUP BY product_id),
     attrs AS ({PRODUCT_ATTRIBUTE_FEATURES_SQL}),
     clicks AS ({CLICKSTREAM_FEATURES_SQL}),
     labels AS (SELECT DISTINCT t.user_id, l.product_id FROM ({SILVER_ORDER_ITEMS_PRIOR_SQL}) l
                JOIN targets t ON t.order_id = l.order_id)
SELECT p.user_id, p.product_id, CASE WHEN lb.product_id IS NULL THEN 0 ELSE 1 END AS label
FROM pairs p JOIN targets t USING (user_id)
LEFT JOIN labels lb ON lb.user_id = p.user_id AND lb.product_id = p.product_id"""

DATASET_SPLIT_SQL = f"""
WITH tr AS ({LAST_PRIOR_TRAINING_SQL}),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
                          md5(concat_ws(':', CAST(user_id AS VARCHAR), CAST(product_id AS VARCHAR))), product_id) AS pos,
                       count(*) OVER (PARTITION BY user_id) AS n FROM tr)
SELECT user_id, product_id, 'last_prior' AS target,
       CASE WHEN pos <= floor(n * 0.2) THEN 'validation' ELSE 'train' END AS split, label FROM ranked
UNION ALL
SELECT user_id, product_id, 'train', 'test', label FROM ({GOLD_REORDER_FEATURES_SQL})"""
