"""Safe casts to a declared schema: values that do not fit become null, never an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def safe_cast(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``col`` from ``source`` to ``target``; an unfit value gives null.

    Text bound for an integer column must be a whole number (surrounding spaces allowed)
    inside the target's range, so '3.7' and an out-of-range '65539' give null for a smallint.
    """
    if source == target:
        return col
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL):
        text = F.trim(col)
        whole = text.rlike("^[+-]?[0-9]+$")
        return F.when(whole, text.try_cast(target))
    if isinstance(source, T.StringType) and isinstance(target, _FRACTIONAL):
        return F.trim(col).try_cast(target)
    if isinstance(source, _FRACTIONAL) and isinstance(target, _INTEGRAL):
        return F.when(col == F.floor(col), col.try_cast(target))
    return col.try_cast(target)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns named in ``schema`` to their declared types; other columns pass through."""
    current = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for name in df.columns:
        target = next((f.dataType for f in schema.fields if f.name == name), None)
        if target is None:
            exprs.append(F.col(name))
        else:
            exprs.append(safe_cast(F.col(name), current[name], target).alias(name))
    return df.select(*exprs)


def nan_to_null(col: Column) -> Column:
    """A NaN floating-point value becomes null."""
    return F.when(~F.isnan(col), col)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the schema's columns in its order, cast to its types."""
    return cast_to_schema(df.select(*[f.name for f in schema.fields]), schema)
