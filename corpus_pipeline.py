"""Training corpus from a table of documents: filter, deduplicate, decontaminate and encode.

``STAGES`` are applied in order, each to what the one before it kept. Run as
``run(spark, source_dir)``, where the folder holds ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import sentence_pieces
from basketlake.llm.decontamination import find_leaks
from basketlake.llm.joins import broadcast_if_small
from basketlake.llm.line_dedup import dedup_lines, has_text
from basketlake.llm.quality_rules import judge_quality
from basketlake.llm.shingle_join import join_near_duplicates
from basketlake.session import materialize, table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the ``doc_id`` of ``rejected``."""
    ids = broadcast_if_small(materialize(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), "rejected"))
    return docs.join(ids, docs.doc_id.eqNullSafe(F.col("_rejected")), "left_anti")


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return _without(docs, judge_quality(docs, labels).filter("not kept"))


def lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus, and documents left with nothing but blank lines."""
    cleaned = dedup_lines(docs)
    return cleaned.filter((F.col("n_dropped") == 0) | has_text("text")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return _without(docs, join_near_duplicates(docs).filter("doc_id != component_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(table_path(source_dir, "benchmark"))))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the piece ids of each text, checked by decoding them."""
    return sentence_pieces.encode(docs, sentence_pieces.default_model())


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The encoded training corpus; every stage's result is written to the shared folder."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
