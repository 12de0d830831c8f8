"""Prefix trie of conversations: every distinct opening, and who shares it.

Serving or training on many conversations repeats their common openings. The trie has a node for each
distinct sequence of first turns, and tells how many conversations go through it and how many words
are saved when the shared turns are processed once.

Turns are reduced to digests, and conversations sorted by them, so that each node is a run of neighbours.
The sorted list is written in chunks. In a chunk, the lengths of the common prefixes of neighbours (LCPs)
go into a sparse table of range minima; every node then finds the left and right end of its run by
binary search, independently of all others. Sums over a run are differences of running totals.

Runs that go on in a neighbouring chunk are added up by the digest of their turns. There are few: those
on the paths of a chunk's first and last conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.arrow_text import lean, ragged
from basketlake.llm.joins import broadcast_if_small
from basketlake.session import materialize

DIGEST = 16             # bytes of a turn's digest
CHUNK_TURNS = 1 << 18   # turns of the conversations in a chunk; a longer conversation is a chunk of its own
WORD = r"[^\x20\x09-\x0D]+"

CHUNKS = ("part int, number int, conv_ids binary, sizes binary, digests binary, words binary, "
          "first_path binary, last_path binary")
NODES = ("depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, node binary, parent binary, part int, number int, ends binary")
MERGED = ("node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, "
          "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RangeMinimum:
    """Minima of all ranges whose length is a power of two, which answer any range at once."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 * (half := 1 << (len(self.levels) - 1)) <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Minimum of ``values[start:stop]``, for ranges that aren't empty."""
        level = np.frexp(stop - start)[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][stop[at] - (1 << k)])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """End of the longest range from ``start`` whose values are all at least ``least``."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at + (1 << k) <= len(self.levels[0])
            at[fits] += (self.levels[k][at[fits]] >= least[fits]).astype(np.int64) << k
        return at

    def reach_left(self, stop: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Start of the longest range before ``stop`` whose values are all at least ``least``."""
        at = stop.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at >= 1 << k
            at[fits] -= (self.levels[k][at[fits] - (1 << k)] >= least[fits]).astype(np.int64) << k
        return at


def _pack_chunks(chunk_turns: int):
    """The sorted conversations of a partition in chunks of packed arrays."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, turns = TaskContext.get().partitionId(), 0, [], 0

        def chunk():
            ids, sizes, digests, words = (np.concatenate(x) for x in zip(*held))
            paths = digests.tobytes()
            row = [part, number, ids.tobytes(), sizes.tobytes(), paths, words.tobytes(), paths[:sizes[0] * DIGEST],
                   paths[len(paths) - sizes[-1] * DIGEST:]]
            kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 6
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds)],
                                              [c.split()[0] for c in CHUNKS.split(", ")])

        for batch in batches:
            path, words = batch.column("path"), batch.column("words")
            sizes = np.asarray(path.value_lengths()).astype(np.int64)
            digests = np.frombuffer(b"".join(path.flatten().to_pylist()), np.uint8).reshape(-1, DIGEST)
            columns = batch.column("conv_id").to_numpy(), sizes, digests, words.flatten().to_numpy().astype(np.int64)
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            lo = 0
            while lo < len(sizes):
                room = bounds[lo] + lo + chunk_turns - turns
                hi = min(max(lo + 1, int(np.searchsorted(bounds + np.arange(len(bounds)), room))), len(sizes))
                cut = slice(bounds[lo], bounds[hi])
                held.append((columns[0][lo:hi], sizes[lo:hi], digests[cut], columns[3][cut]))
                turns += int(bounds[hi] - bounds[lo]) + hi - lo
                lo = hi
                if turns >= chunk_turns:
                    yield chunk()
                    number, held, turns = number + 1, [], 0
        if held:
            yield chunk()
    return run


def common_prefix(a: bytes | None, b: bytes | None) -> int:
    """Number of first turns that two paths share; -1 without a neighbour."""
    if a is None or b is None:
        return -1
    x, y = (np.frombuffer(p, np.uint8).reshape(-1, DIGEST) for p in (a, b))
    size = min(len(x), len(y))
    apart = np.flatnonzero((x[:size] != y[:size]).any(axis=1))
    return int(apart[0]) if len(apart) else size


def neighbour_prefixes(sizes: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Number of first turns that each conversation but the first shares with the one before it."""
    starts = np.cumsum(sizes) - sizes
    shared = np.minimum(sizes[1:], sizes[:-1])
    apart = (digests[ragged(starts[1:], shared)] != digests[ragged(starts[:-1], shared)]).any(axis=1)
    at = np.append(np.flatnonzero(apart), len(apart))
    begin = np.cumsum(shared) - shared
    return np.minimum(at[np.searchsorted(at, begin)] - begin, shared)


def _path_names(path: np.ndarray, depths: int) -> list[bytes]:
    """A digest for each of the first ``depths`` + 1 prefixes of a path, the empty one included."""
    name = hashlib.md5()
    names = [name.digest()]
    for turn in path[:depths]:
        name.update(turn.tobytes())
        names.append(name.copy().digest())
    return names


def chunk_nodes(ids: np.ndarray, sizes: np.ndarray, digests: np.ndarray, words: np.ndarray,
                before: int, after: int) -> dict[str, np.ndarray | list]:
    """All nodes of a chunk of sorted conversations, with what the chunk adds to their sums.

    ``before`` and ``after`` are the LCPs with the neighbouring chunks' conversations, -1 without one.
    """
    n, starts = len(ids), np.cumsum(sizes) - sizes
    inner = neighbour_prefixes(sizes, digests)
    table, least_id = RangeMinimum(inner), RangeMinimum(ids)
    # Candidates: each conversation brings the prefixes that the one before it doesn't have.
    fresh = np.concatenate(([0], inner + 1))
    per_conv = sizes + 1 - fresh
    brought, depth = np.repeat(np.arange(n), per_conv), ragged(fresh, per_conv)
    first_node = np.cumsum(per_conv) - per_conv

    def run(at, depth):
        return table.reach_left(at, depth), table.reach_right(at, depth) + 1

    left, right = run(brought, depth)
    up = np.maximum(depth - 1, 0)
    parent_left, parent_right = run(brought, up)
    parent = first_node[parent_left] + up - fresh[parent_left]
    # Running totals: words of all turns, words of turns that aren't shared with the one before, leaves.
    spoken = np.concatenate(([0], np.cumsum(words)))
    whole = spoken[starts + sizes] - spoken[starts]
    shared_before = np.concatenate(([max(before, 0)], inner))
    own = spoken[starts + sizes] - spoken[starts + shared_before]
    is_leaf = np.append(inner, after) < sizes
    totals = [np.concatenate(([0], np.cumsum(x))) for x in (whole - own, is_leaf)]
    head = spoken[starts[brought] + up] - spoken[starts[brought]]    # words before the node's last turn
    saved = totals[0][right] - totals[0][left] - (right - left) * head
    # The first of a run brings the node itself, so its turns from there on are its own.
    brings = (left > 0) | (before < depth)
    saved += np.where(brings, own[left] - (whole[left] - head), 0)
    new_child = (depth > 0) & brings
    # Conversations that end in a node come first in its run.
    last = np.append(np.flatnonzero((inner != sizes[1:]) | (sizes[1:] != sizes[:-1])), n - 1)
    ending = np.where(sizes[brought] == depth, last[np.searchsorted(last, left)] + 1, left)
    is_open = ((left == 0) & (before >= depth)) | ((right == n) & (after >= depth))
    names = np.full(len(depth), None, object)
    for conv, deepest in ((0, before), (n - 1, after)):
        path = digests[starts[conv]:starts[conv] + sizes[conv]]
        named = _path_names(path, deepest) if deepest >= 0 else []
        at = np.full(len(named), conv)
        holder = table.reach_left(at, np.arange(len(named)))
        names[first_node[holder] + np.arange(len(named)) - fresh[holder]] = named
    least = least_id.of(left, right)
    ends = [ids[lo:hi] for lo, hi in zip(left.tolist(), ending.tolist())]
    return {"depth": depth, "conv_id": least, "parent_conv_id": least[parent], "n_convs": right - left,
            "n_children": np.bincount(parent[new_child], minlength=len(depth)),
            "n_leaves": totals[1][right] - totals[1][left], "saved_tokens": saved, "ends": ends,
            "node": names, "parent": np.where(depth > 0, names[parent], None), "is_open": is_open}


def _join_ids(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _find_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = hashlib.sha256().hexdigest()
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes, words = (np.frombuffer(row[c], np.int64) for c in ("conv_ids", "sizes", "words"))
            digests = np.frombuffer(row["digests"], np.uint8).reshape(-1, DIGEST)
            found = chunk_nodes(ids, sizes, digests, words, common_prefix(row["before_path"], row["first_path"]),
                                common_prefix(row["last_path"], row["after_path"]))
            texts = [_join_ids(x) if len(x) else b"" for x in found["ends"]]
            n, opened = len(texts), found["is_open"]
            numbers = [pa.array(found[c], pa.int64()) for c in ("depth", "conv_id")]
            parents = pa.array(found["parent_conv_id"], pa.int64(), mask=found["depth"] == 0)
            columns = [*numbers, parents, *(pa.array(found[c], pa.int64()) for c in COUNTS),
                       pa.array([None if o else hashlib.sha256(t).hexdigest() if t else nothing
                                 for t, o in zip(texts, opened)], pa.string()),
                       pa.array(found["node"], pa.binary()), pa.array(found["parent"], pa.binary()),
                       pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["number"], np.int32)),
                       pa.array([t if o else None for t, o in zip(texts, opened)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NODES.split(", ")])


def _merge_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which come in the order of their chunks."""
    node, done = None, []

    def finish():
        if node is not None:
            done.append({**node, "ends_sha256": digest.hexdigest()})

    for batch in batches:
        for row in batch.to_pylist():
            if node is None or row["node"] != node["node"]:
                finish()
                node = {k: row[k] for k in ("node", "parent", "depth", "conv_id", *COUNTS)}
                digest, ended = hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for c in COUNTS:
                    node[c] += row[c]
            if row["ends"]:
                digest.update(b"," * ended + row["ends"])
                ended = True
        if done:
            yield _merged(done)
            done.clear()
    finish()
    yield _merged(done)


def _merged(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in map(str.split, MERGED.split(", "))]))


def _chunks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations in the order of their turns' digests, packed in chunks that know their neighbours."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    lines = (turns.filter("conv_id is not null")
             .select(F.col("conv_id").cast("bigint").alias("conv_id"),
                     F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
                     .alias("line")))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        lines = lines.unionByName(ids, allowMissingColumns=True)
    # Nulls, which stand for conversations without turns, aren't collected.
    whole = lines.groupBy("conv_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    sorted_ = (whole.select("conv_id", F.col("lines.digest").alias("path"), F.col("lines.words").alias("words"))
               .repartitionByRange(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path", "conv_id")
               .sortWithinPartitions("path", "conv_id"))
    chunks = materialize(sorted_.mapInArrow(lean(_pack_chunks(CHUNK_TURNS)), CHUNKS), "trie-chunks")
    # One small row per chunk.
    order = Window.orderBy("part", "number")
    edges = chunks.select("part", "number", F.lag("last_path").over(order).alias("before_path"),
                          F.lead("first_path").over(order).alias("after_path"))
    return chunks.join(edges, ["part", "number"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by turn, nulls first; turns with equal numbers, repeated ones included, by the digest of role
    and text. Null roles and texts count as empty. Turns without a conversation id are left out.
    ``conversations`` names conversations that may have no turns; they end at the root.

    A node is named by ``depth`` and ``conv_id``, its smallest member; ``parent_conv_id`` is its parent's
    name. ``n_convs`` counts its members, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes
    of its subtree without children and ``saved_tokens`` the words its subtree saves if each node's last
    turn is processed once. ``ends_sha256`` is the digest of the ids, in ascending order and joined by
    commas, of the conversations that end there. One task holds the digests of a conversation, 24 bytes a
    turn. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    nodes = materialize(_chunks(turns, conversations).mapInArrow(lean(_find_nodes), NODES), "trie-nodes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = materialize(nodes.filter("ends_sha256 is null").repartition(parts, "node")
                         .sortWithinPartitions("node", "part", "number")
                         .mapInArrow(lean(_merge_nodes), MERGED), "trie-open")
    names = broadcast_if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_name")))
    closed = nodes.filter("ends_sha256 is not null")
    below = (closed.filter("parent is not null").drop("parent_conv_id")
             .unionByName(merged.filter("depth > 0"), allowMissingColumns=True)
             .join(names, "parent").withColumnRenamed("_name", "parent_conv_id"))
    root = merged.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return (closed.filter("parent is null").select(columns).unionByName(below.select(columns))
            .unionByName(root.select(columns)))
