"""Gold features for reorder prediction and recommendation.

Purchase history joins clean prior basket lines to their prior orders and catalog labels.
Every feature is an aggregate over it (partial aggregation before the shuffle, so a hot
product or shopper only adds one partial row per task), joined back on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.text import contains_word

HISTORY_COLUMNS = ["order_id", "product_id", "user_id", "order_number", "order_dow",
                   "order_hour_of_day", "days_since_prior_order", "add_to_cart_order", "reordered",
                   "product_name_clean", "aisle", "department"]


def prior_orders(orders: DataFrame) -> DataFrame:
    """Silver orders whose eval_set is exactly 'prior'."""
    return orders.filter(F.col("eval_set") == "prior")


def purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean prior lines with their prior order."""
    o = prior_orders(orders).select("order_id", "user_id", "order_number", "order_dow",
                                    "order_hour_of_day", "days_since_prior_order")
    return lines.select("order_id", "product_id", "add_to_cart_order", "reordered").join(o, "order_id")


def purchase_history(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases with catalog labels (null when not in the catalog)."""
    p = products.select("product_id", "product_name_clean", "aisle", "department")
    return purchases(lines, orders).join(p, "product_id", "left").select(*HISTORY_COLUMNS)


def user_prior_order_counts(orders: DataFrame) -> DataFrame:
    """Prior orders per shopper, including orders without lines."""
    return prior_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("user_orders"))


def user_product_reorder_rate(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Times a shopper bought a product over the shopper's prior order count."""
    pairs = history.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("times_bought"))
    return (pairs.join(user_prior_order_counts(orders), "user_id", "left")
            .withColumn("rate", F.col("times_bought") / F.col("user_orders")))


def days_since_last_purchase(history: DataFrame) -> DataFrame:
    """Per pair, the day gap recorded on the latest prior order holding the product."""
    latest = F.struct("order_number", "order_id")
    return history.groupBy("user_id", "product_id").agg(
        F.max("order_number").alias("last_order_number"),
        F.max_by("days_since_prior_order", latest).alias("value"))


def user_avg_order_size(history: DataFrame) -> DataFrame:
    """Mean basket lines per prior order with lines, per shopper."""
    per_order = history.groupBy("user_id", "order_id").agg(F.count(F.lit(1)).alias("size"))
    return per_order.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                             F.avg("size").alias("avg_order_size"))


def product_global_reorder_rate(history: DataFrame) -> DataFrame:
    """Per product: lines and share of reorders over all shoppers."""
    return history.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.avg(F.col("reordered").cast("double")).alias("rate"))


def add_to_cart_order_mean(history: DataFrame) -> DataFrame:
    """Per product: mean cart position."""
    return history.groupBy("product_id").agg(F.avg("add_to_cart_order").alias("value"))


def order_time_features(orders: DataFrame, eval_set: str = "train") -> DataFrame:
    """Per shopper, the order being predicted (highest order_number, then order_id) and its time."""
    latest = F.struct("order_number", "order_id")
    chosen = orders.filter(F.col("eval_set") == eval_set).groupBy("user_id").agg(
        F.max_by(F.struct("order_id", "order_dow", "order_hour_of_day"), latest).alias("t"))
    return chosen.select("user_id", "t.order_id", "t.order_dow", "t.order_hour_of_day")


def label_codes(products: DataFrame, label: str) -> DataFrame:
    """Zero-based position of each distinct non-null label in code-point order.

    Labels come from smallint-keyed dimensions, so there are at most 65,536 of them and
    the unpartitioned ranking stays small.
    """
    labels = products.select(label).filter(F.col(label).isNotNull()).distinct()
    return labels.select(label, (F.row_number().over(Window.orderBy(label)) - 1).alias(f"{label}_encoded"))


def product_attribute_features(products: DataFrame, keyword: str = "organic") -> DataFrame:
    """Organic flag (whole word in the clean name) and alphabetical department and aisle codes."""
    dep = label_codes(products, "department")
    ais = label_codes(products, "aisle")
    out = (products.select("product_id", "product_name_clean", "aisle", "department")
           .join(F.broadcast(dep), "department", "left")
           .join(F.broadcast(ais), "aisle", "left"))
    return out.select(
        "product_id",
        F.when(contains_word(F.col("product_name_clean"), keyword), 1).otherwise(0).alias("is_organic"),
        F.col("department_encoded").cast("int").alias("department_encoded"),
        F.col("aisle_encoded").cast("int").alias("aisle_encoded"))


def clickstream_features(events: DataFrame) -> DataFrame:
    """Per (shopper, product) with a view or purchase: views, purchases and their ratio."""
    e = events.filter(F.col("product_id").isNotNull())
    agg = e.groupBy("user_id", "product_id").agg(
        F.count_if(F.col("event_type") == "view").alias("session_view_count"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    agg = agg.filter((F.col("session_view_count") > 0) | (F.col("purchases") > 0))
    return agg.withColumn("view_to_purchase_ratio",
                          F.when(F.col("purchases") > 0,
                                 F.col("session_view_count") / F.col("purchases")))


def interaction_matrix(history: DataFrame) -> DataFrame:
    """Implicit feedback: prior orders of each shopper containing each product."""
    return history.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("purchases"))


FEATURE_COLUMNS = ["user_product_reorder_rate", "days_since_last_purchase", "user_avg_order_size",
                   "product_global_reorder_rate", "add_to_cart_order_mean", "order_dow",
                   "order_hour_of_day", "is_organic", "department_encoded", "aisle_encoded",
                   "session_view_count", "view_to_purchase_ratio"]


def reorder_features(history: DataFrame, history_orders: DataFrame, targets: DataFrame,
                     target_lines: DataFrame, product_attrs: DataFrame, click_feats: DataFrame) -> DataFrame:
    """One row per candidate (shopper, product) with the twelve features and the label.

    ``history``: purchase history rows usable as history; ``history_orders``: the prior
    orders behind it (for per-shopper order counts); ``targets``: one target order per
    shopper (user_id, order_id, order_dow, order_hour_of_day); ``target_lines``: the
    target orders' clean lines. Candidates are history pairs of shoppers with a target.
    """
    tgt = targets.select("user_id", F.col("order_id").alias("_target_order"), "order_dow",
                         "order_hour_of_day")
    cand = history.join(tgt.select("user_id"), "user_id", "left_semi")
    latest = F.struct("order_number", "order_id")
    pairs = cand.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("_times"),
        F.max_by("days_since_prior_order", latest).alias("days_since_last_purchase"))
    user_counts = user_prior_order_counts(history_orders)
    sizes = user_avg_order_size(cand).select("user_id", F.col("avg_order_size").alias("user_avg_order_size"))
    prod = history.groupBy("product_id").agg(
        F.avg(F.col("reordered").cast("double")).alias("product_global_reorder_rate"),
        F.avg("add_to_cart_order").alias("add_to_cart_order_mean"))
    labels = (target_lines.select(F.col("order_id").alias("_target_order"), "product_id")
              .distinct().withColumn("label", F.lit(1)))
    out = (pairs
           .join(user_counts, "user_id", "left")
           .join(sizes, "user_id", "left")
           .join(tgt, "user_id", "inner")
           .join(prod, "product_id", "left")
           .join(product_attrs, "product_id", "left")
           .join(click_feats.select("user_id", "product_id", "session_view_count",
                                    "view_to_purchase_ratio"), ["user_id", "product_id"], "left")
           .join(labels, ["_target_order", "product_id"], "left"))
    return out.select(
        "user_id", "product_id",
        (F.col("_times") / F.col("user_orders")).alias("user_product_reorder_rate"),
        F.col("days_since_last_purchase").cast("float").alias("days_since_last_purchase"),
        F.col("user_avg_order_size").cast("double"),
        "product_global_reorder_rate", F.col("add_to_cart_order_mean").cast("double"),
        "order_dow", "order_hour_of_day", "is_organic", "department_encoded", "aisle_encoded",
        F.col("session_view_count").cast("bigint"), "view_to_purchase_ratio",
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"))


def last_prior_targets(history: DataFrame, users: DataFrame) -> DataFrame:
    """Per shopper in ``users``: the prior order with lines having the highest order_number."""
    latest = F.struct("order_number", "order_id")
    per_order = (history.join(users.select("user_id").distinct(), "user_id", "left_semi")
                 .groupBy("user_id", "order_id")
                 .agg(F.first("order_number").alias("order_number"),
                      F.first("order_dow").alias("order_dow"),
                      F.first("order_hour_of_day").alias("order_hour_of_day")))
    chosen = per_order.groupBy("user_id").agg(
        F.max_by(F.struct("order_id", "order_number", "order_dow", "order_hour_of_day"), latest).alias("t"))
    return chosen.select("user_id", "t.order_id", "t.order_number", "t.order_dow", "t.order_hour_of_day")


def before_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows from orders earlier than the shopper's target order; all rows of shoppers without one,
    so that rates over all shoppers are the same kind of rate in training and test features."""
    t = targets.select("user_id", F.col("order_number").alias("_target_number"))
    return rows.join(t, "user_id", "left") \
               .filter(F.col("_target_number").isNull() | (F.col("order_number") < F.col("_target_number"))) \
               .drop("_target_number")
