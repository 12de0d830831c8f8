"""What happens during a visit: the way from view to purchase, offers, and searches for known products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.dedup import keep_first
from basketlake.operators.skew import salted_join

SESSION = ["user_id", "session_id"]


def conversion_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per department, the sessions that view its products, then put one in the cart, then buy one.

    Each step counts only at or after the first time the step before it was reached; the products may
    differ. Products without a label share the null department. Two grouped minima find the steps, so
    no session's events are gathered or sorted.
    """
    steps = ["view", "add_to_cart", "purchase"]
    e = (events.filter(F.col("product_id").isNotNull() & F.col("event_type").isin(steps))
         .join(products.select("product_id", "department"), "product_id", "left")
         .select(*SESSION, "department", "event_type", "event_ts"))
    key = [*SESSION, "department"]
    viewed = e.filter("event_type = 'view'").groupBy(*key).agg(F.min("event_ts").alias("_viewed"))
    first = viewed.select(*[F.col(c).alias(f"_{c}") for c in key], "_viewed")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    after = e.filter("event_type != 'view'").join(first, same).filter("event_ts >= _viewed")
    carted = (after.groupBy(*key)
              .agg(F.min(F.when(F.col("event_type") == "add_to_cart", F.col("event_ts"))).alias("_carted"),
                   F.max(F.when(F.col("event_type") == "purchase", F.col("event_ts"))).alias("_bought"))
              .filter(F.col("_carted").isNotNull()))
    counts = (viewed.groupBy("department").agg(F.count(F.lit(1)).alias("viewed"), F.lit(0).alias("carted"),
                                               F.lit(0).alias("purchased"))
              .unionByName(carted.groupBy("department").agg(
                  F.lit(0).alias("viewed"), F.count(F.lit(1)).alias("carted"),
                  F.count_if(F.col("_bought") >= F.col("_carted")).alias("purchased"))))
    total = counts.groupBy("department").agg(*[F.sum(c).alias(c) for c in ("viewed", "carted", "purchased")])
    return total.select("department", "viewed", "carted", "purchased",
                        (F.col("carted") / F.col("viewed")).alias("cart_rate"),
                        F.when(F.col("carted") > 0, F.col("purchased") / F.col("carted")).alias("purchase_rate"))


def recommend_in_session(events: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """Per session, the ``k`` products most similar to one that was viewed or put in the cart.

    ``similar`` lists each product's neighbours. Products that the session has already seen in any event
    are left out. ``because_of`` is the seed that gives the best score, the lowest id on a tie.
    """
    seen = events.filter(F.col("product_id").isNotNull())
    seeds = seen.filter(F.col("event_type").isin("view", "add_to_cart")).select(*SESSION, "product_id").distinct()
    offers = (salted_join(seeds, similar.select("product_id", "similar_product_id", "similarity"), "product_id")
              .select(*SESSION, F.col("similar_product_id").alias("product_id"), F.col("similarity").alias("score"),
                      F.col("product_id").alias("because_of"))
              .join(seen.select(*SESSION, "product_id").distinct(), [*SESSION, "product_id"], "left_anti"))
    best = keep_first(offers, [*SESSION, "product_id"], [F.col("score").desc(), F.col("because_of").asc()])
    order = Window.partitionBy(*SESSION).orderBy(F.col("score").desc(), F.col("product_id"))
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(*SESSION, "rank", "product_id", "score", "because_of"))


def repeat_searches(events: DataFrame, interactions: DataFrame) -> DataFrame:
    """Searches that led a shopper to a product bought before, and the time they took.

    A search leads to the next product put in the cart in the same session, unless another search comes
    first. ``interactions`` holds each shopper's purchases per product.
    """
    steps = events.filter((F.col("event_type") == "search") |
                          (F.col("event_type") == "add_to_cart") & F.col("product_id").isNotNull())
    order = Window.partitionBy(*SESSION).orderBy("event_ts", "event_id")
    follows = F.lead(F.struct("event_type", "product_id", "event_ts")).over(order)
    led = (steps.withColumn("_next", follows)
           .filter("event_type = 'search' and _next.event_type = 'add_to_cart'")
           .select("user_id", F.col("_next.product_id").alias("product_id"),
                   F.expr("(unix_micros(_next.event_ts) - unix_micros(event_ts)) div 1000").alias("_ms")))
    found = led.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("searches"),
                                                     F.sum("_ms").alias("search_ms"))
    return (found.join(interactions.select("user_id", "product_id", "purchases"), ["user_id", "product_id"])
            .select("user_id", "product_id", "searches", "search_ms", "purchases"))
