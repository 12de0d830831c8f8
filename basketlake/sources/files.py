"""CSV exports and keyed loads into target tables.

CSV is read with every column as text and bound by header name, then cast with the safe
casts, so a reordered header or a stray value never shifts or fails a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.functions.casting import safe_cast
from basketlake.operators.dedup import keep_first
from basketlake.operators.catalog import head_sample

# Headered, quotes doubled inside quoted fields, and text kept exactly (Spark's writer trims
# leading and trailing white space unless told otherwise).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headered CSV; quotes doubled inside quoted fields; null as an empty field."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """All columns as text, named by the header; an empty field is null."""
    return (spark.read.options(**CSV_OPTIONS)
            .option("multiLine", "true" if multiline else "false")
            .option("inferSchema", "false").csv(path))


def bind_by_name(text: DataFrame, schema: T.StructType, nan_as_null: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns by header name and cast them safely."""
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    cols = []
    for f in schema.fields:
        c = safe_cast(F.col(f.name), T.StringType(), f.dataType)
        if f.name in nan_as_null:
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    extra = [c for c in text.columns if c.startswith("_")]
    return text.select(*cols, *extra)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a headered CSV export into the declared types, binding fields by header name."""
    return bind_by_name(read_csv_text(spark, path, multiline), schema)


def export_samples(tables: dict[str, tuple[DataFrame, list[str]]], out_dir: str, n: int = 1000) -> list[tuple[str, int]]:
    """Write the first ``n`` rows (key order) of each table as one headered CSV per table."""
    counts = []
    for name, (df, key) in tables.items():
        sample = head_sample(df, key, n)
        write_csv(sample, f"{out_dir}/{name}", single_file=True)
        counts.append((name, sample.count()))
    return counts


# ---------------------------------------------------------------- keyed loads

def first_per_key(batch: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key in the batch by an explicit order column list."""
    return keep_first(batch, key, order)


def insert_if_absent(target: DataFrame | None, batch: DataFrame, key: list[str],
                     order: list[Column]) -> DataFrame:
    """Batch rows whose key is not in the target: first per key, existing keys skipped.

    Returns the rows to append; existing rows are never changed, so loading the same batch
    again appends nothing.
    """
    new = first_per_key(batch, key, order)
    if target is not None:
        new = new.join(target.select(*key).distinct(), key, "left_anti")
    return new


def file_order(df: DataFrame) -> DataFrame:
    """Tag rows with their position, right after the scan: files by path, rows as they stand in them."""
    return df.withColumn("_file_pos", F.struct("_metadata.file_path", "_metadata.file_block_start",
                                               F.monotonically_increasing_id().alias("row")))


def rule_violations(rows: DataFrame, rules: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per (row, broken rule): the rule's name and the row's ``keep`` columns."""
    broken = F.array_compact(F.array(*[
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]))
    return rows.select(F.explode(broken).alias("rule"), *keep)


def passes(rules: dict[str, Column]) -> Column:
    out = F.lit(True)
    for cond in rules.values():
        out = out & F.coalesce(cond, F.lit(False))
    return out


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
