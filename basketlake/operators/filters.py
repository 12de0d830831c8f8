"""Projections and row rules. A null value never satisfies a rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep and order the named columns; naming an absent column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*columns)


def all_present(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def any_missing(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose mandatory columns are all present."""
    return df.filter(all_present(columns))


def null_key_rejects(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, as read, where any mandatory column is null."""
    return df.filter(any_missing(columns))


def in_range(column: str, lo, hi) -> Column:
    return F.coalesce(F.col(column).between(lo, hi), F.lit(False))


def is_member(column: str, values) -> Column:
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def at_least(column: str, lo) -> Column:
    return F.coalesce(F.col(column) >= lo, F.lit(False))


# Valid inclusive ranges of an order's weekday (0 = Sunday) and hour.
ORDER_DOW_RANGE = (0, 6)
ORDER_HOUR_RANGE = (0, 23)
REORDERED_VALUES = (0, 1)


def valid_order_time() -> Column:
    return in_range("order_dow", *ORDER_DOW_RANGE) & in_range("order_hour_of_day", *ORDER_HOUR_RANGE)


def valid_line() -> Column:
    return is_member("reordered", REORDERED_VALUES) & at_least("add_to_cart_order", 1)


def range_filter(df: DataFrame) -> DataFrame:
    """Orders whose weekday is 0-6 and hour 0-23, bounds included."""
    return df.filter(valid_order_time())


def membership_filter(df: DataFrame, column: str = "reordered", values=REORDERED_VALUES) -> DataFrame:
    return df.filter(is_member(column, values))


def minimum_filter(df: DataFrame, column: str = "add_to_cart_order", lo: int = 1) -> DataFrame:
    return df.filter(at_least(column, lo))


def split_by_rule(df: DataFrame, rule: Column) -> tuple[DataFrame, DataFrame]:
    """Rows passing ``rule`` and the rest; a null outcome counts as failing, so no row is lost."""
    ok = F.coalesce(rule, F.lit(False))
    return df.filter(ok), df.filter(~ok)
