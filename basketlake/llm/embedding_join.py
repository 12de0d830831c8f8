"""Near-duplicate embeddings: a similarity join by subspace pigeonhole.

Two unit vectors with a cosine of at least ``c`` lie within a squared distance of ``2 - 2c``. Their
coordinates are rotated, which spreads the distance evenly, and split into blocks. If every block's
distance exceeded its share of that budget, the whole would exceed it too: so each linked pair is
close in some block. Every block is joined on its own:

1. A vector's home is the grid cell of its leading coordinates in the block. It also visits the
   neighbouring cells that its range reaches into.
2. One task per cell compares the vectors at home there with all visitors, first within the block,
   then exactly. Cells with very many homes are divided among several tasks.

A pair is counted in the first block where it is close, so the blocks' counts add up without any
table of pairs, and links leave a task thinned to one per vector. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.components import connected_components, union_find
from basketlake.llm.arrow_text import lean
from basketlake.session import materialize, table_path

COSINE = 0.95
BLOCKS = 4
GRID_DIMS = 2       # leading coordinates of a block that place a vector in its grid
TILE = 1 << 16      # vectors at home that one task holds
STEP = 1 << 22      # distances computed at once
PAIRS = 1 << 16     # candidate pairs verified at once
SLACK = 1e-4        # covers rounding of the single-precision block distances

VISITS = "job bigint, home int, block int, rep bigint, copies bigint, embedding array<float>"


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in randomly signed Hadamard coordinates, as (vector, block, coordinate).

    Only sums and differences of single elements are taken, so a vector gets the same coordinates in
    every task, whatever it is batched with.
    """
    n, dims = vectors.shape
    size = max(BLOCKS, 1 << (dims - 1).bit_length())
    out = np.zeros((n, size))
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    out[:, :dims] = scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    out *= np.random.default_rng(size).choice((-1.0, 1.0), size)
    half = 1
    while half < size:
        pairs = out.reshape(n, size // (2 * half), 2, half)
        out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, size)
        half *= 2
    return (out / np.sqrt(size)).reshape(n, BLOCKS, -1)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _by_dims(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds vectors of one length."""
    for batch in batches:
        dims = np.asarray(batch.column("embedding").value_lengths())
        for length in np.unique(dims):
            yield batch.filter(pa.array(dims == length))


def _visit_cells(budget: float, tiles: int):
    """Rows for every cell that a vector lives in or reaches into, in each block."""
    reach = float(np.sqrt(budget / BLOCKS)) * (1 + SLACK)

    def run(batches):
        for batch in _by_dims(batches):
            lead = rotate(_vectors(batch.column("embedding")))[:, :, :GRID_DIMS]
            home, low, high = (np.floor((lead + d) / (2 * reach)).astype(np.int64) for d in (0, -reach, reach))
            tile = batch.column("rep").to_numpy() % tiles
            size = batch.column("embedding").value_lengths()[0].as_py()
            for block in range(BLOCKS):
                for corner in range(1 << lead.shape[2]):
                    far = np.array([corner >> k & 1 for k in range(lead.shape[2])], bool)
                    cell = np.where(far, high[:, block], low[:, block])
                    # A range within one cell along an axis reaches it only once.
                    there = np.flatnonzero(~(far & (high[:, block] == low[:, block])).any(axis=1))
                    at_home = (cell[there] == home[there, block]).all(axis=1)
                    key = np.full(len(there), size * BLOCKS + block)
                    for axis in range(lead.shape[2]):
                        key = (key << 16) + cell[there, axis] + (1 << 15)
                    part = batch.take(pa.array(there))
                    for t in range(tiles):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key * tiles + t), pa.array((at_home & (tile[there] == t)).astype(np.int32)),
                             pa.array(np.full(len(there), block, np.int32)), *part.columns],
                            ["job", "home", "block", "rep", "copies", "embedding"])
    return run


class _Cell:
    """Vectors at home in one cell, compared with every vector that visits it."""

    def __init__(self, block: int, cosine: float):
        self.block, self.cosine, self.share = block, cosine, (2 - 2 * cosine) / BLOCKS * (1 + 1e-9)
        self.parts: list[tuple] = []

    def settle(self) -> None:
        if self.parts:
            self.rep, self.copies, self.vectors = (np.concatenate(x) for x in zip(*self.parts))
            self.turned = rotate(self.vectors)
            self.near = self._sides(self.turned)
            self.links = np.zeros(len(self.rep), np.int64)
            self.edges = [np.empty(0, np.int64), np.empty(0, np.int64)]
            self.parts = []

    def _sides(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        side = np.ascontiguousarray(turned[:, self.block], np.float32)
        return side, (side * side).sum(axis=1)

    def meet(self, rep: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> None:
        turned = rotate(vectors)
        side, norms = self._sides(turned)
        step = max(1, STEP // len(self.rep))
        for lo in range(0, len(rep), step):
            some = slice(lo, lo + step)
            apart = norms[some, None] + self.near[1] - 2 * (side[some] @ self.near[0].T)
            at = np.flatnonzero((apart <= self.share + SLACK).ravel())
            for cut in range(0, len(at), PAIRS):
                visitor, home = np.divmod(at[cut:cut + PAIRS], len(self.rep))
                self._verify(visitor + lo, home, rep, copies, vectors, turned)

    def _verify(self, visitor, home, rep, copies, vectors, turned) -> None:
        keep = rep[visitor] != self.rep[home]
        # Close in this block and in none before it.
        for block in (self.block, *range(self.block)):
            visitor, home = visitor[keep], home[keep]
            gap = turned[visitor, block] - self.turned[home, block]
            keep = ((gap * gap).sum(axis=1) <= self.share) == (block == self.block)
        visitor, home = visitor[keep], home[keep]
        x, y = vectors[visitor], self.vectors[home]
        x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
        near = (x * y).sum(axis=1) >= self.cosine * np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        visitor, home = visitor[near], home[near]
        self.links += np.bincount(home, copies[visitor], len(self.rep)).astype(np.int64)
        nodes, roots = union_find(np.concatenate((self.edges[0], self.rep[home])),
                                  np.concatenate((self.edges[1], rep[visitor])))
        self.edges = [nodes, roots]

    def results(self) -> Iterator[pa.RecordBatch]:
        some = self.links > 0
        yield _found(self.rep[some], self.rep[some], self.links[some])
        yield _found(*self.edges, np.zeros(len(self.edges[0]), np.int64))


def _found(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(links)], ["a", "b", "links"])


def _compare_cells(cosine: float):
    """Links of every cell; its homes come first, then its visitors in batches of any size."""
    def run(batches):
        job, cell = None, None
        for batch in batches:
            jobs, homes = batch.column("job").to_numpy(), batch.column("home").to_numpy()
            cuts = np.flatnonzero(np.concatenate(([True], (np.diff(jobs) != 0) | (np.diff(homes) != 0), [True])))
            for lo, hi in zip(cuts, cuts[1:]):
                part = batch.slice(lo, hi - lo)
                if jobs[lo] != job:
                    if cell is not None:
                        yield from _finish(cell)
                    job, cell = jobs[lo], _Cell(part.column("block")[0].as_py(), cosine)
                rows = (part.column("rep").to_numpy(), part.column("copies").to_numpy(),
                        _vectors(part.column("embedding")))
                if homes[lo]:
                    cell.parts.append(rows)
                elif cell.parts or hasattr(cell, "rep"):   # a cell without homes compares nothing
                    _open(cell)
                    cell.meet(*rows)
        if cell is not None:
            yield from _finish(cell)
    return run


def _open(cell: _Cell) -> None:
    """Once all homes are known, compare them with each other."""
    if cell.parts:
        cell.settle()
        cell.meet(cell.rep, cell.copies, cell.vectors)


def _finish(cell: _Cell) -> Iterator[pa.RecordBatch]:
    _open(cell)
    if hasattr(cell, "rep"):
        yield from cell.results()


def join_near_embeddings(table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and near-duplicate component of every vector.

    ``table`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns a row per input row:
    ``n_links`` (other vectors whose cosine is at least ``cosine``), ``component_id`` (smallest
    ``vec_id`` that links lead to, itself included) and ``kept`` (whether that is its own id).

    Vectors that are null, empty or zero, or hold null or non-finite components, and vectors without an
    id link with nothing; so do vectors of different lengths. Each repeated row counts as a vector of
    its own. Equal vectors are told apart from others by 128-bit hashes.
    """
    spark = table.sparkSession
    sound = F.col("vec_id").isNotNull() & F.coalesce(F.expr(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(embedding, x -> x != 0)"), F.lit(False))
    vectors = table.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                           F.col("embedding").cast("array<float>").alias("embedding"))
    keyed = vectors.select("vec_id", "embedding", F.when(sound, F.xxhash64("embedding")).alias("k1"),
                           F.when(sound, F.xxhash64(F.lit(1), "embedding")).alias("k2"))
    classes = materialize(keyed.filter("k1 is not null").groupBy("k1", "k2")
                          .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
                               F.first("embedding").alias("embedding")), "vectors")
    tiles = -(-classes.count() // TILE) or 1
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(
        classes.select("rep", "copies", "embedding").mapInArrow(lean(_visit_cells(2 - 2 * cosine, tiles)), VISITS)
        .repartition(parts, "job").sortWithinPartitions("job", F.desc("home"))
        .mapInArrow(lean(_compare_cells(cosine)), "a bigint, b bigint, links bigint"), "vector-links")
    links = found.filter("links > 0").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    components = connected_components(found.filter("a != b")).withColumnsRenamed({"node": "rep"})
    named = (classes.select("k1", "k2", "rep", "copies").join(links, "rep", "left").join(components, "rep", "left")
             .select("k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    return (keyed.drop("embedding").join(named, ["k1", "k2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def join_embedding_table(spark, source_dir: str) -> DataFrame:
    """Near-duplicate components of the ``embeddings`` table."""
    return join_near_embeddings(spark.read.parquet(table_path(source_dir, "embeddings")))
