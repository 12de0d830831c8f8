"""SentencePiece encoding and decoding of document tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrow_text import lean, slices
from basketlake.llm.piece_model import PieceModel, UnitEncoder, decode_ids, encode_texts
from basketlake.session import table_path

MODEL = "piece_bpe_32k.model"


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    """The model, read once per Python worker and shared by the tasks it runs."""
    return PieceModel(model_file)


def default_model() -> str:
    """Path of the model file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (piece ids), ``n_ids`` and ``restored`` to every row.

    ``restored`` tells whether decoding the ids gives back the text; it is checked as they are made.

    The ids are those of the SentencePiece library, except that a literal U+2581 is written as bytes,
    so that decoding gives back every text exactly. A null text has null ids, an empty one none.
    An existing column of the same name is replaced.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(piece_model(model_file))
        for batch in slices(batches, text):
            texts = batch.column(text)
            ids, offsets = encode_texts(encoder, texts)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            lists = pc.if_else(texts.is_valid(), lists, pa.scalar(None, lists.type))
            restored = pc.equal(pc.fill_null(texts, ""), decode_ids(encoder.model, ids, offsets))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, restored],
                                             [*batch.schema.names, "ids", "restored"])

    kept = docs.drop("ids", "n_ids", "restored")
    schema = kept.select("*", F.lit(None).cast("array<int>").alias("ids"),
                         F.lit(None).cast("boolean").alias("restored")).schema
    return kept.mapInArrow(lean(run), schema).withColumn("n_ids", F.when(F.col("ids").isNotNull(), F.size("ids")))


def decode(encoded: DataFrame, model_file: str, text: str = "decoded") -> DataFrame:
    """Add the text that the piece ids in ``ids`` stand for; null ids give null."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                lists = piece.column("ids")
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
                texts = decode_ids(model, lists.flatten().to_numpy(zero_copy_only=False), offsets)
                texts = pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, text])

    kept = encoded.drop(text)
    return kept.mapInArrow(lean(run), kept.select("*", F.lit(None).cast("string").alias(text)).schema)


def encode_documents(spark, source_dir: str) -> DataFrame:
    """Piece ids of the ``documents`` table."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return encode(docs.select("doc_id", "text"), default_model()).drop("text")
