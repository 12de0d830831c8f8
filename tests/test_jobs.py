"""Job side effects: quarantine and reports of silver jobs, keyed CSV loads, bronze reruns."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketlake.contracts import BRONZE_ORDERS
from basketlake.plans import loads, silver
from basketlake.plans.exploration import data_quality_gate
from basketlake.sources import files, lake
from conftest import sf_dir

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
RUN_TS = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="basketlake-jobs-")


def test_silver_orders_job_writes_quarantine_and_report(spark):
    rows = [(1, 1, "prior", 1, 1, 1, None, D1), (None, 2, "prior", 1, 1, 1, None, D1),
            (3, None, "train", 2, 2, 2, 1.0, D1), (4, 4, " Prior", 1, 9, 1, None, D1), (1, 1, "prior", 1, 1, 1, None, D1)]
    df = spark.createDataFrame(rows, BRONZE_ORDERS.schema)
    root = scratch()
    result = silver.run_silver_orders(spark, df, root, RUN_TS, "r1")
    assert result.report == {"table": "orders", "rows_in": 5, "rows_out": 1, "dropped": 4, "quarantined": 2}
    q = lake.read_quarantine(spark, lake.lake_path(root, "quarantine", "orders"), BRONZE_ORDERS.schema).collect()
    assert {r._rejection_reason for r in q} == {"null_mandatory_key in orders"} and len(q) == 2
    out = result.table.collect()
    assert [(r.order_id, r.eval_set, r._silver_ts.replace(tzinfo=None)) for r in out] == [
        (1, "prior", dt.datetime(2026, 3, 24))]
    again = silver.run_silver_orders(spark, df, root, RUN_TS, "r1")
    assert again.table.count() == 1
    q2 = lake.read_quarantine(spark, lake.lake_path(root, "quarantine", "orders"), BRONZE_ORDERS.schema)
    assert q2.count() == 2


def test_order_load_skips_existing_keys_and_reports_violations(spark):
    root = scratch()
    # Export rows made up for the test: a repeated key, a null user, an over-long eval_set, a NaN gap.
    header = "order_number,order_id,eval_set,user_id,order_dow,order_hour_of_day,days_since_prior_order\n"
    first = header + "1,10,prior,5,1,2,\n2,11,prior,5,1,2,NaN\n"
    second = header + "9,10,prior,7,1,2,3.0\n3,12,prior,,1,2,\n4,13,much_too_long,5,1,2,\n5,14,train,6,1,2,4.5\n5,14,train,8,1,2,4.5\n"
    for name, text in (("first", first), ("second", second)):
        os.makedirs(f"{root}/{name}")
        with open(f"{root}/{name}/part.csv", "w") as fh:
            fh.write(text)
    target = f"{root}/target"
    loads.load_orders(spark, f"{root}/first", target)
    result = loads.load_orders(spark, f"{root}/second", target)
    got = {r.order_id: (r.user_id, r.days_since_prior_order) for r in result.target.collect()}
    assert got == {10: (5, None), 11: (5, None), 14: (6, 4.5)}
    assert sorted((r.rule, r.order_id) for r in result.violations.collect()) == [
        ("eval_set_length", 13), ("not_null_user_id", 12)]
    again = loads.load_orders(spark, f"{root}/second", target)
    assert again.appended == 0 and again.target.count() == 3


def test_csv_sample_keeps_key_order_with_nulls_first(spark):
    df = spark.createDataFrame([(3, 1, "b", 1, 1, 1, None, D1), (None, 1, "a", 1, 1, 1, None, D1),
                                (1, 1, "c", 1, 1, 1, None, D1)], BRONZE_ORDERS.schema)
    out = scratch()
    counts = files.export_samples({"orders": (df, ["order_id", "run_date"])}, out, 2)
    assert counts == [("orders", 2)]
    back = files.csv_scan(spark, f"{out}/orders", BRONZE_ORDERS.schema)
    assert sorted((r.order_id is None, r.order_id or 0) for r in back.collect()) == [(False, 1), (True, 0)]
    assert back.filter(F.col("eval_set") == "b").count() == 0
