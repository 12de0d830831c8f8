"""Keep one row per key by an explicit preference order.

The preference is a window ``row_number() = 1``. Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so every map task keeps only its best row per
key and a hot key sends at most one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_then_rest(df: DataFrame, keys: list[str], newest: str = "run_date",
                     rest: list[str] | None = None) -> list[Column]:
    """Newest ``newest`` first, then the other columns ascending with nulls last."""
    if rest is None:
        rest = [c for c in df.columns if c not in keys and c != newest]
    order = [F.col(newest).desc_nulls_last()] if newest in df.columns else []
    return order + [F.col(c).asc_nulls_last() for c in rest]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def dedup_by_key(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per non-null key: newest run_date, then remaining columns ascending, nulls last."""
    rows = df.filter(F.col(key).isNotNull())
    return keep_first(rows, [key], newest_then_rest(rows, [key]))


def dedup_by_composite_key(df: DataFrame, keys=("order_id", "product_id"),
                           rest=("add_to_cart_order", "reordered")) -> DataFrame:
    """One basket line per (order, product): newest run_date, then cart position, then flag."""
    keys = list(keys)
    rows = df.filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    return keep_first(rows, keys, newest_then_rest(rows, keys, rest=list(rest)))
