"""Token shards in training order, for sequential and resumable reads.

Every document gets a slot of its own in the training order: its position in the table, put through
a keyed Feistel permutation. The permutation works on a power-of-four range and is walked along its
cycle until the slot falls inside the table, so slots are dense and need no shuffle to assign.
Documents are then range-partitioned by slot and encoded, and each range writes one shard of
fixed-size rows of token ids. Row ``i`` of a shard starts at byte ``i * stride``, so a reader
resumes from a shard number and a row number.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketlake.llm.arrow_text import lean, mixed, slices
from basketlake.llm.piece_model import UnitEncoder, encode_texts
from basketlake.llm.sentence_pieces import default_model, piece_model
from basketlake.session import materialize, new_work_dir, table_path

ROW_TOKENS = 2048
END_OF_TEXT = 2     # follows every document
PAD = 0             # fills the last row of a shard
KEY = "training-order"
ROUNDS = 4
MANIFEST = ("shard int, path string, first_slot bigint, last_slot bigint, n_documents bigint, n_tokens bigint, "
            "n_rows bigint, row_tokens int, stride int, sha256 string")


def permuted(positions: np.ndarray, size: int, key: str) -> np.ndarray:
    """Positions ``0 .. size-1`` under a permutation of that range chosen by ``key``."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    digest = hashlib.sha256(key.encode()).digest()
    round_keys = np.frombuffer(digest, np.uint64)[:ROUNDS]
    out = positions.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mixed(right + round_key) & mask)
        out[outside] = left << half | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def with_slots(docs: DataFrame, key: str = KEY) -> tuple[DataFrame, int]:
    """Each document's ``slot`` in the training order, and the number of slots.

    A row's position is its place in its input partition plus the rows of earlier partitions; only
    the counts per partition reach the driver. ``docs`` must be read from stored files, so that a
    repeated task sees the same rows in the same order.
    """
    counts = docs.groupBy(F.spark_partition_id().alias("p")).count().orderBy("p").collect()
    first, size = {}, 0
    for row in counts:
        first[row["p"]] = size
        size += row["count"]

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("mark").to_numpy()
            start = first[int(marks[0] >> 33)] if len(marks) else 0
            slots = permuted(start + (marks & ((1 << 33) - 1)), size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column("text")], ["slot", "text"])

    marked = docs.select(F.monotonically_increasing_id().alias("mark"), "text")
    return marked.mapInArrow(lean(number), "slot bigint, text string"), size


def _open(path: str):
    """File system and path of a folder URI, as seen from a task."""
    from pyarrow import fs

    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1)) if "://" in path else (fs.LocalFileSystem(), path)


class ShardWriter:
    """Writes the token stream of one shard as fixed-size rows, under a temporary name until complete."""

    def __init__(self, folder: str, shard: int, row_tokens: int, kind: np.dtype):
        self.files, root = _open(folder)
        self.files.create_dir(root, recursive=True)
        self.path, self.uri = f"{root}/shard-{shard:06d}.bin", f"{folder}/shard-{shard:06d}.bin"
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"
        self.out = self.files.open_output_stream(self.part)
        self.shard, self.row_tokens, self.kind = shard, row_tokens, kind
        self.sha, self.n_tokens, self.slots = hashlib.sha256(), 0, []
        self.n_documents = 0

    def _write(self, ids: np.ndarray) -> None:
        data = np.ascontiguousarray(ids, self.kind)
        self.sha.update(data)
        self.out.write(data)

    def add(self, ids: np.ndarray, slots: np.ndarray) -> None:
        self._write(ids)
        self.n_tokens += len(ids)
        self.n_documents += len(slots)
        self.slots = [self.slots[0] if self.slots else int(slots[0]), int(slots[-1])]

    def close(self) -> dict:
        self._write(np.full(-self.n_tokens % self.row_tokens, PAD))
        self.out.close()
        self.files.move(self.part, self.path)
        return {"shard": self.shard, "path": self.uri, "first_slot": self.slots[0], "last_slot": self.slots[1],
                "n_documents": self.n_documents, "n_tokens": self.n_tokens,
                "n_rows": -(-self.n_tokens // self.row_tokens), "row_tokens": self.row_tokens, "stride": self.row_tokens * self.kind.itemsize,
                "sha256": self.sha.hexdigest()}


def write_shards(docs: DataFrame, folder: str, shards: int, model_file: str | None = None, key: str = KEY,
                 row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Write ``docs`` to ``shards`` files of token ids in training order; returns the manifest.

    Each document's ids are followed by ``END_OF_TEXT``; null and empty texts give that id alone. Rows
    hold ``row_tokens`` ids of two bytes (four for large vocabularies) and documents run on across
    rows; the last row of a shard is padded. A repeated task writes the same file again, and a file
    gets its name only when complete. All files are written before the stored manifest is returned.
    """
    model_file = model_file or default_model()
    slotted, size = with_slots(docs, key)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        encoder, writer, done = UnitEncoder(model), None, []
        kind = np.dtype("<u2" if len(model.text) <= 1 << 16 else "<u4")
        for batch in slices(batches, "text"):
            slots = batch.column("slot").to_numpy()
            ids, offsets = encode_texts(encoder, batch.column("text"))
            ids = np.insert(ids, offsets[1:], END_OF_TEXT)
            offsets = offsets + np.arange(len(offsets))
            of_shard = slots * shards // size
            cuts = np.flatnonzero(np.diff(of_shard, prepend=-1, append=-1))
            for lo, hi in zip(cuts, cuts[1:]):
                if writer is None or writer.shard != of_shard[lo]:
                    done += [writer.close()] if writer else []
                    writer = ShardWriter(folder, int(of_shard[lo]), row_tokens, kind)
                writer.add(ids[offsets[lo]:offsets[hi]], slots[lo:hi])
        done += [writer.close()] if writer else []
        yield pa.RecordBatch.from_pylist(done, schema) if done else pa.RecordBatch.from_pylist([], schema)

    schema = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("first_slot", pa.int64()),
                        ("last_slot", pa.int64()), ("n_documents", pa.int64()), ("n_tokens", pa.int64()),
                        ("n_rows", pa.int64()), ("row_tokens", pa.int32()), ("stride", pa.int32()), ("sha256", pa.string())])
    shard = F.expr(f"cast(slot * {shards} div {max(size, 1)} as int)")
    return materialize(slotted.repartitionById(shards, shard).sortWithinPartitions("slot")
                       .mapInArrow(lean(write), MANIFEST), "shard-manifest")


def read_rows(manifest: list[Row], shard: int = 0, row: int = 0) -> Iterator[tuple[int, int, np.ndarray]]:
    """Rows of token ids in training order, from ``row`` of ``shard`` on, each with its shard and number.

    A training run that notes the last pair it has used resumes with the one after it; the fixed stride
    leads straight to its place in the file.
    """
    for entry in sorted(manifest, key=lambda r: r["shard"]):
        if entry["shard"] < shard:
            continue
        first = row if entry["shard"] == shard else 0
        files, path = _open(entry["path"])
        kind = np.dtype("<u2" if entry["stride"] == entry["row_tokens"] * 2 else "<u4")
        with files.open_input_file(path) as file:
            file.seek(first * entry["stride"])
            for number in range(first, entry["n_rows"]):
                yield entry["shard"], number, np.frombuffer(file.read(entry["stride"]), kind)


def write_document_shards(spark, source_dir: str) -> DataFrame:
    """Token shards of the ``documents`` table below the shared folder; returns their manifest."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_shards(spark.read.parquet(table_path(source_dir, "documents")),
                        new_work_dir(spark, "token-shards"), shards)
