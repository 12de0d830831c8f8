"""Click stream: parsing and validating deliveries, deduplication, sessions and dated output.

A payload is valid when it is a JSON object with a string event_id, an integer user_id (or
a string holding one), a non-null string session_id, an event_type of exactly view,
add_to_cart, remove_from_cart, search or purchase, and a ts that is ISO-8601 UTC text or
integer epoch milliseconds. JSON kinds are checked exactly through VARIANT parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.contracts import EVENT_TYPES
from basketlake.functions import json as J
from basketlake.functions.dates import parse_iso_utc, utc_parts
from basketlake.operators.dedup import keep_first

REJECT_ORDER = ["malformed_json", "bad_event_id", "bad_user_id", "bad_session_id",
                "bad_event_type", "bad_ts"]


def event_time(v: Column) -> Column:
    """Event time from ISO-8601 UTC text or integer epoch milliseconds; else null."""
    ts = J.field(v, "ts")
    k = J.kind(ts)
    from_text = F.when(k == "STRING", parse_iso_utc(F.variant_get(ts, "$", "string")))
    from_millis = F.when(k == "BIGINT", F.timestamp_millis(F.try_variant_get(ts, "$", "bigint")))
    return F.coalesce(from_text, from_millis)


def parse_click_events(raw: DataFrame) -> DataFrame:
    """One row per delivery: parsed fields when valid, else the first failing check.

    No deduplication: every delivery gives a row.
    """
    v = J.parse_variant(F.col("payload"))
    parsed = raw.select(
        "seq_no", "arrival_ts", "payload",
        J.is_object(v).alias("_obj"),
        J.as_string(J.field(v, "event_id")).alias("_event_id"),
        J.as_integer(J.field(v, "user_id")).alias("_user_id"),
        J.as_string(J.field(v, "session_id")).alias("_session_id"),
        J.as_string(J.field(v, "event_type")).alias("_event_type"),
        J.as_integer(J.field(v, "product_id"), allow_text=False).alias("_product_id"),
        J.as_string(J.field(v, "query")).alias("_query"),
        J.as_string(J.field(v, "device")).alias("_device"),
        event_time(v).alias("_event_ts"))
    checks = [
        ~F.col("_obj"),
        F.col("_event_id").isNull(),
        F.col("_user_id").isNull(),
        F.col("_session_id").isNull(),
        ~F.coalesce(F.col("_event_type").isin(*EVENT_TYPES), F.lit(False)),
        F.col("_event_ts").isNull(),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(zip(REJECT_ORDER, checks))):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    out = parsed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    result = out.select(
        "seq_no", "arrival_ts", "payload",
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in
          ["event_id", "user_id", "session_id", "event_type", "product_id", "query", "device", "event_ts"]],
        "reject_reason")
    # A later filter on reject_reason would be pushed below this projection and re-parse the
    # payload once per check. Filters are not pushed below a generator, here one of a single row.
    return result.select(F.inline(F.array(F.struct(*result.columns))))


def valid_events(parsed: DataFrame) -> DataFrame:
    """Clean events: valid deliveries, one per event_id (the lowest seq_no), with UTC date parts.

    The per-event_id choice is a per-key limit that runs partially before the shuffle.
    """
    ok = parsed.filter(F.col("reject_reason").isNull())
    first = keep_first(ok, ["event_id"], [F.col("seq_no").asc()])
    year, month, day = utc_parts(F.col("event_ts"))
    return first.select("event_id", "user_id", "session_id", "event_type", "product_id", "query",
                        "device", "event_ts", "arrival_ts", year.alias("year"), month.alias("month"),
                        day.alias("day"))


def rejected_deliveries(parsed: DataFrame) -> DataFrame:
    """Invalid deliveries with their raw payload and reason, for quarantine."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "seq_no", "arrival_ts", "payload", "reject_reason")


def sessions_by_id(events: DataFrame) -> DataFrame:
    """Sessions as given by (user_id, session_id): start, end, events, views, duration."""
    s = events.groupBy("user_id", "session_id").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "view").alias("views"))
    return s.withColumn("duration_ms", millis_between("session_start", "session_end").cast("bigint"))


def millis_between(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1000)


def sessions_by_gap(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600,
                    user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """Sessions per shopper: a new session starts when the gap to the previous event exceeds
    ``gap_seconds`` (an equal gap continues the session).

    Events are ordered inside (shopper, time bucket) groups, never per shopper, so a shopper
    with a large share of all events is spread over many tasks. What crosses bucket edges
    is resolved from one summary row per (shopper, bucket): the latest event time and the
    last session start of all earlier buckets.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    e = (events.select(user, ts)
         .withColumn("_t", F.unix_micros(F.col(ts)))
         .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000))))
    # RANGE frames treat events with equal times as peers, so ties never change the result.
    in_bucket = Window.partitionBy(user, "_b").orderBy("_t")
    e = e.withColumn("_prev", F.max("_t").over(in_bucket.rangeBetween(Window.unboundedPreceding, -1)))
    # Latest event time of every earlier bucket of the shopper (one row per bucket).
    per_bucket = e.groupBy(user, "_b").agg(F.max("_t").alias("_bmax"))
    earlier = Window.partitionBy(user).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.max("_bmax").over(earlier))
    e = e.join(per_bucket.select(user, "_b", "_before"), [user, "_b"], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    e = e.withColumn("_start", prev.isNull() | ((F.col("_t") - prev) > gap))
    # Session start of each event: latest start at or before it in the bucket, else the
    # last start of earlier buckets.
    e = e.withColumn("_s", F.max(F.when(F.col("_start"), F.col("_t"))).over(
        in_bucket.rangeBetween(Window.unboundedPreceding, 0)))
    last_start = e.groupBy(user, "_b").agg(F.max(F.when(F.col("_start"), F.col("_t"))).alias("_lb"))
    last_start = last_start.withColumn("_carry", F.max("_lb").over(earlier))
    e = e.join(last_start.select(user, "_b", "_carry"), [user, "_b"], "inner")
    e = e.withColumn("_session", F.coalesce(F.col("_s"), F.col("_carry")))
    s = e.groupBy(user, "_session").agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                                         F.count(F.lit(1)).alias("events"))
    return s.select(user, "session_start", "session_end", "events",
                    millis_between("session_start", "session_end").cast("bigint").alias("duration_ms"))


def events_per_partition(path_df: DataFrame) -> DataFrame:
    """Events per (year, month, day) partition of a written click-event folder."""
    return path_df.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("events"))


def write_dated(events: DataFrame, path: str) -> None:
    """Clean events as Parquet partitioned by UTC year, month and day; rewriting replaces
    only the partitions written."""
    (events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("year", "month", "day").parquet(path))


DATED_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()), T.StructField("query", T.StringType()),
    T.StructField("device", T.StringType()), T.StructField("event_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType())])
