"""The folder that a session's machines share."""

from basketlake.session import materialize, shared_dir


def test_a_cluster_may_share_a_mounted_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert shared_dir(spark).startswith("file:")
    assert materialize(spark.range(3), "numbers").count() == 3
