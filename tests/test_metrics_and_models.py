"""Metrics against brute force, distributed ordering, similarity, features, splits and drift."""

import itertools
import math
import random

import numpy as np

from basketlake.operators import features as feat
from basketlake.operators.similarity import approx_similar_products, similar_products
from basketlake.plans.tables import LakeTables


def random_scores(n=300, seed=1):
    rng = random.Random(seed)
    return [(round(rng.random(), 1), int(rng.random() < 0.4)) for _ in range(n)]


def test_similar_products_match_dense_cosine(spark):
    rng = random.Random(4)
    vocab = ["a", "b", "c", "d", "e", "f"]
    rows = [(p, t, float(rng.randint(1, 3))) for p in range(40) for t in rng.sample(vocab, rng.randint(1, 3))]
    vectors = spark.createDataFrame(rows, "product_id long, term string, weight double")
    got = {(r.product_id, r.rank): (r.similar_product_id, r.similarity)
           for r in similar_products(vectors, 5).collect()}
    m = np.zeros((40, len(vocab)))
    for p, t, w in rows:
        m[p, vocab.index(t)] = w
    m = m / np.linalg.norm(m, axis=1, keepdims=True)
    s = m @ m.T
    for p in range(40):
        cands = sorted(((-round(s[p, q], 6), q) for q in range(40) if q != p and round(s[p, q], 6) > 0))[:5]
        for rank, (neg, q) in enumerate(cands, 1):
            assert got[(p, rank)] == (q, -neg)
    approx = approx_similar_products(vectors, 5, max_df_share=0.2).collect()
    for r in approx:
        assert math.isclose(r.similarity, round(s[r.product_id, r.similar_product_id], 6), abs_tol=1e-6)


def test_approximate_neighbours_find_nine_tenths_of_the_exact_ones(spark, sf01):
    vectors = LakeTables(spark, sf01).tfidf
    exact, approx = ({(r.product_id, r.similar_product_id): r.similarity for r in find(vectors, 50).collect()}
                     for find in (similar_products, approx_similar_products))
    assert len(exact) > 0 and len(exact.keys() & approx.keys()) >= 0.9 * len(exact)
    assert all(math.isclose(exact[pair], approx[pair], abs_tol=1e-6) for pair in exact.keys() & approx.keys())


def test_reorder_features_labels_and_rates(spark):
    orders = spark.createDataFrame(
        [(1, 7, "prior", 1, 1, 8, None), (2, 7, "prior", 2, 2, 9, 5.0), (3, 7, "prior", 3, 2, 9, 4.0),
         (4, 7, "train", 4, 3, 10, 6.0)],
        "order_id long, user_id long, eval_set string, order_number int, order_dow short, "
        "order_hour_of_day short, days_since_prior_order float")
    lines = spark.createDataFrame([(1, 50, 1, 0), (2, 50, 1, 1), (2, 60, 2, 0)],
                                  "order_id long, product_id long, add_to_cart_order short, reordered short")
    train = spark.createDataFrame([(4, 50, 1, 1), (4, 70, 2, 0)],
                                  "order_id long, product_id long, add_to_cart_order short, reordered short")
    products = spark.createDataFrame([(50, "organic milk", "dairy", "fresh")],
                                     "product_id long, product_name_clean string, aisle string, department string")
    history = feat.purchase_history(lines, orders, products)
    attrs = feat.product_attribute_features(products)
    clicks = spark.createDataFrame([], "user_id long, product_id long, session_view_count long, "
                                       "purchases long, view_to_purchase_ratio double")
    gold = feat.reorder_features(history, feat.prior_orders(orders), feat.order_time_features(orders),
                                 train, attrs, clicks)
    rows = {r.product_id: r for r in gold.collect()}
    assert set(rows) == {50, 60}
    assert rows[50].label == 1 and rows[60].label == 0
    assert math.isclose(rows[50].user_product_reorder_rate, 2 / 3)
    assert rows[50].days_since_last_purchase == 5.0 and rows[50].is_organic == 1
    assert rows[60].is_organic is None and (rows[50].order_dow, rows[50].order_hour_of_day) == (3, 10)
