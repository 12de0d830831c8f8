"""Baskets and visits on small hand-built rows."""

import datetime as dt

from basketlake.operators import visits

ORDERS = ("user_id bigint, order_id bigint, order_number int, order_dow smallint, order_hour_of_day smallint, "
          "days_since_prior_order double")


def clicks(spark, rows):
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(f"e{k}", u, s, kind, p, start + dt.timedelta(seconds=at)) for k, (u, s, kind, p, at) in enumerate(rows)],
        "event_id string, user_id bigint, session_id string, event_type string, product_id bigint, event_ts timestamp")


def test_funnel_needs_the_steps_in_order(spark):
    products = spark.createDataFrame([(1, "dairy"), (2, "dairy"), (3, None)], "product_id bigint, department string")
    events = clicks(spark, [
        (1, "a", "purchase", 1, 30), (1, "a", "view", 1, 10), (1, "a", "add_to_cart", 2, 20),   # delivered late
        (2, "a", "add_to_cart", 1, 5), (2, "a", "view", 1, 10), (2, "a", "purchase", 1, 20),    # cart came first
        (3, "a", "view", 1, 10), (3, "a", "add_to_cart", 1, 10), (3, "a", "purchase", 1, 9),    # bought before
        (4, "a", "view", 3, 1), (4, "b", "view", 99, 1), (4, "b", "add_to_cart", 3, 2), (5, "a", "add_to_cart", 1, 1)])
    found = visits.conversion_funnel(events, products).collect()
    assert sorted(map(tuple, found), key=str) == [("dairy", 3, 2, 1, 2 / 3, 0.5), (None, 2, 1, 0, 0.5, 0.0)]


def test_offers_leave_out_what_the_session_has_seen(spark):
    similar = spark.createDataFrame([(1, 5, 0.9), (2, 5, 0.9), (1, 2, 0.8), (1, 6, 0.4), (2, 7, 0.4), (3, 8, 1.0)],
                                    "product_id bigint, similar_product_id bigint, similarity double")
    events = clicks(spark, [(1, "a", "view", 1, 1), (1, "a", "add_to_cart", 2, 2), (1, "a", "purchase", 3, 3),
                            (1, "A", "view", 9, 1)])
    found = visits.recommend_in_session(events, similar).collect()
    assert sorted(map(tuple, found)) == [(1, "a", 1, 5, 0.9, 1), (1, "a", 2, 6, 0.4, 1), (1, "a", 3, 7, 0.4, 2)]


def test_a_second_search_takes_over(spark):
    known = spark.createDataFrame([(1, 7, 4)], "user_id bigint, product_id bigint, purchases bigint")
    events = clicks(spark, [(1, "a", "search", None, 0), (1, "a", "search", None, 2), (1, "a", "view", 7, 3),
                            (1, "a", "add_to_cart", None, 4), (1, "a", "add_to_cart", 7, 5), (1, "a", "add_to_cart", 7, 6),
                            (1, "b", "search", None, 0), (1, "b", "add_to_cart", 8, 1), (1, "c", "search", None, 9)])
    assert list(map(tuple, visits.repeat_searches(events, known).collect())) == [(1, 7, 1, 3000, 4)]
