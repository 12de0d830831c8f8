"""Repeated runs into one lake, and features that must not depend on who has a train order."""

from basketlake.plans.exploration import data_quality_gate
from basketlake.contracts import BRONZE_BY_TABLE
from basketlake.operators.features import before_targets
from basketlake.plans.silver import run_silver_orders


def test_every_run_keeps_its_own_rejects(spark, tmp_path):
    schema = BRONZE_BY_TABLE["basket_orders"].schema
    columns = [f.name for f in schema.fields]
    for user in (1, 2):
        values = {"order_id": None, "user_id": user, "eval_set": "prior"}
        run_silver_orders(spark, spark.createDataFrame([tuple(values.get(c) for c in columns)], schema), str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/quarantine/orders")
    assert sorted(r.user_id for r in kept.collect()) == [1, 2]


def test_history_keeps_shoppers_without_a_target(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 9)], "user_id int, order_number int")
    targets = spark.createDataFrame([(1, 2)], "user_id int, order_number int")
    assert sorted(tuple(r) for r in before_targets(rows, targets).collect()) == [(1, 1), (2, 1), (2, 9)]


def test_quality_gate_records_the_outcome_of_the_run(spark, odd, tmp_path):
    report = data_quality_gate(spark, odd, lake_root=str(tmp_path))
    failed = report.filter("not passed").count()
    status = spark.read.json(f"{tmp_path}/run_status").first()
    assert (status["status"], status["failed_checks"]) == ("failed" if failed else "passed", failed)
