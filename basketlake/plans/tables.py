"""Source tables of one lake snapshot folder, and the silver and gold frames derived from them.

Frames are built lazily and memoised per instance, so a job composing several of them
shares one logical plan per table. Gold frames that every downstream job aggregates again
(stored purchases, content vectors) are written once into the shared folder and read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.dates import utc_date
from basketlake.operators import clickstream as clicks
from basketlake.operators import features as feat
from basketlake.plans import silver
from basketlake.session import materialize
from basketlake.sources.lake import read_source

# Processing time stamped by the packaged jobs, fixed so that their results are reproducible:
# the day after the newest extract.
RUN_TS = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)


class LakeTables:
    """Raw source tables in ``source_dir`` and the cleaned layers built from them.

    With ``until``, they hold what was known at the end of that UTC day: rows of extracts up to it and
    click deliveries that had arrived.
    """

    def __init__(self, spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = RUN_TS,
                 until: dt.date | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.run_ts = run_ts
        self.until = until

    def raw(self, name: str) -> DataFrame:
        table = read_source(self.spark, self.source_dir, name)
        if self.until is None:
            return table
        if "run_date" in table.columns:
            return table.filter(F.col("run_date") <= F.lit(self.until))
        return table.filter(utc_date(F.col("arrival_ts")) <= F.lit(self.until))

    @cached_property
    def orders(self) -> DataFrame:
        return self.raw("basket_orders")

    @cached_property
    def prior(self) -> DataFrame:
        return self.raw("order_products_prior")

    @cached_property
    def train(self) -> DataFrame:
        return self.raw("order_products_train")

    @cached_property
    def products(self) -> DataFrame:
        return self.raw("products")

    @cached_property
    def aisles(self) -> DataFrame:
        return self.raw("aisles")

    @cached_property
    def departments(self) -> DataFrame:
        return self.raw("departments")

    @cached_property
    def catalog_pages(self) -> DataFrame:
        return self.raw("catalog_pages")

    @cached_property
    def click_events(self) -> DataFrame:
        return self.raw("click_events")

    # silver
    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.clean_orders(self.orders, self.run_ts)

    @cached_property
    def silver_prior(self) -> DataFrame:
        return silver.clean_order_items(self.prior, self.run_ts)

    @cached_property
    def silver_train(self) -> DataFrame:
        return silver.clean_order_items(self.train, self.run_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.clean_products(self.products, self.aisles, self.departments, self.run_ts)

    @cached_property
    def parsed_clicks(self) -> DataFrame:
        return clicks.parse_click_events(self.click_events)

    @cached_property
    def silver_clicks(self) -> DataFrame:
        return clicks.valid_events(self.parsed_clicks)

    # gold
    @cached_property
    def purchases(self) -> DataFrame:
        return feat.purchases(self.silver_prior, self.silver_orders)

    @cached_property
    def stored_purchases(self) -> DataFrame:
        """Purchases written once, for jobs that aggregate them several times."""
        return materialize(self.purchases, "purchases")

    @cached_property
    def product_attrs(self) -> DataFrame:
        return feat.product_attribute_features(self.silver_products)

    @cached_property
    def click_features(self) -> DataFrame:
        return feat.clickstream_features(self.silver_clicks)

    @cached_property
    def gold_reorder(self) -> DataFrame:
        """Candidates of shoppers with a train order, labelled by that order's lines."""
        targets = feat.order_time_features(self.silver_orders)
        return feat.reorder_features(self.stored_purchases, feat.prior_orders(self.silver_orders), targets,
                                     self.silver_train, self.product_attrs, self.click_features)

    @cached_property
    def gold_reorder_last_prior(self) -> DataFrame:
        """Candidates of shoppers with a train order, labelled by their last prior order and
        built only from earlier orders (training data that never sees the train orders)."""
        return self._last_prior_rows(feat.order_time_features(self.silver_orders).select("user_id"))

    @cached_property
    def gold_every_last_prior(self) -> DataFrame:
        """The same for every shopper with prior orders, whether or not a later order is known."""
        return self._last_prior_rows(feat.prior_orders(self.silver_orders).select("user_id"))

    def _last_prior_rows(self, users: DataFrame) -> DataFrame:
        targets = feat.last_prior_targets(self.stored_purchases, users)
        history = feat.before_targets(self.stored_purchases, targets)
        orders = feat.before_targets(feat.prior_orders(self.silver_orders), targets)
        target_lines = self.silver_prior.select("order_id", "product_id")
        return feat.reorder_features(history, orders, targets.drop("order_number"), target_lines,
                                     self.product_attrs, self.click_features)

    @cached_property
    def tfidf(self) -> DataFrame:
        """Product content vectors, materialised once for the similarity and recommendation jobs."""
        from basketlake.operators.similarity import product_tfidf
        return materialize(product_tfidf(self.silver_products), "product-vectors")
