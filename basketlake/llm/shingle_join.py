"""Similarity join on five-word shingles by T-occurrence search.

Two texts link when their shingle sets overlap by at least 80%, so a linked set shares at least 80%
of its own shingles with others. The join works on distinct sets, in three steps:

1. Shingle hashes are dealt out by value in packed arrays. Each task finds which of its hashes occur
   in several sets, and in how many, and returns only those. Sets that share too few are settled.
2. A linked pair must meet in one of its short inverted lists: all but the T-1 most common shingles
   of a set, T being the least overlap. Sets that meet there form blocks.
3. Inside each block an inverted index answers every set's T-occurrence query with DivideSkip: short
   lists are merged by counting, long ones probed by binary search for the candidates left. Large
   blocks are cut into tiles, and every pair of tiles is searched by a task of its own.

Links inside a task are reduced to one link per set, so groups of copies never yield all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrow_text import SpanHasher, lean, mixed, ragged, slices, text_bytes, word_spans
from basketlake.llm.components import connected_components, union_find
from basketlake.llm.packed import PACKED, pack, unpack
from basketlake.session import materialize, table_path

SHINGLE = 5
TILE = 2000     # sets of a block that one task indexes
SLICE = 1 << 20  # bytes of text hashed at once
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text (sorted), their offsets, and a hash of each set (0 if empty)."""
    raw, offsets = text_bytes(texts)
    data = np.where((raw >= 0x41) & (raw <= 0x5A), raw | 0x20, raw)
    starts, ends = word_spans(WORD_BYTE[data], offsets)
    words = SpanHasher(data).spans(starts, ends)
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)
    hashes = np.zeros(len(words), np.uint64)
    padded = np.concatenate((words, np.zeros(SHINGLE, np.uint64)))
    for k in range(SHINGLE):
        hashes = mixed(hashes + padded[k:k + len(words)])
    counts = np.where(n_words >= SHINGLE, n_words - SHINGLE + 1, np.minimum(n_words, 1))
    for doc in np.flatnonzero((n_words > 0) & (n_words < SHINGLE)):
        value = np.zeros(1, np.uint64)
        for word in words[first[doc]:first[doc + 1]]:
            value = mixed(value + word)
        hashes[first[doc]] = mixed(value + np.uint64(n_words[doc]))[0]
    hashes = hashes[ragged(first[:-1], counts)]
    owner = np.repeat(np.arange(len(texts)), counts)
    by = np.lexsort((hashes, owner))
    hashes = hashes[by]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (np.diff(owner) != 0) | (hashes[1:] != hashes[:-1])
    hashes, sizes = hashes[fresh], np.bincount(owner[fresh], minlength=len(texts))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(SHINGLE)))))
    names = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
    return hashes, bounds, np.where(sizes > 0, names, 0).astype(np.uint64).view(np.int64)


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE):
        _, bounds, names = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(names)],
                                         ["doc_id", "n_shingles", "set_id"])


def _deal_values(buckets: int):
    def run(batches):
        for batch in slices(batches, "text", SLICE):
            values, bounds, names = shingle_sets(batch.column("text"))
            # A set that occurs several times in the slice is sent once.
            _, once = np.unique(names, return_index=True)
            once = once[names[once] != 0]
            sizes = np.diff(bounds)
            picked = ragged(bounds[once], sizes[once])
            values, owner = values[picked], np.repeat(np.arange(len(once)), sizes[once])
            bucket = (values >> np.uint64(33)) % np.uint64(buckets)
            yield pack(bucket.astype(np.int64), owner, names[once], sizes[once], values,
                        np.zeros(len(values), np.uint16))
    return run


def _shared_values(buckets: int):
    """Keep the values that several sets hold, with the number of sets, and deal them out by set."""
    def run(batches):
        owners, sizes, counts, values, _ = unpack(batches)
        starts = np.cumsum(counts, dtype=np.int64) - counts
        # Copies of a set bring the same values: one copy per bucket counts.
        key = owners ^ (values[starts] if len(starts) else values).view(np.int64)
        _, once = np.unique(key, return_index=True)
        picked = ragged(starts[once], counts[once].astype(np.int64))
        values, owner = values[picked], np.repeat(np.arange(len(once)), counts[once])
        owners, sizes = owners[once], sizes[once]
        by = np.argsort(values)
        heads = np.flatnonzero(np.concatenate(([True], np.diff(values[by]) != 0))) if len(by) else by
        spread = np.empty(len(values), np.int64)
        spread[by] = np.repeat(np.diff(heads, append=len(by)), np.diff(heads, append=len(by)))
        kept = np.flatnonzero(spread > 1)
        owner, values, spread = owner[kept], values[kept], np.minimum(spread[kept], 65535).astype(np.uint16)
        bucket = (owners[owner].view(np.uint64) >> np.uint64(33)) % np.uint64(buckets)
        yield pack(bucket.astype(np.int64), owner, owners, sizes, values, spread)
    return run


def _open_sets(batches):
    """Sets that share enough values to have a link, values ordered from rare to common."""
    owners, sizes, counts, values, spread = unpack(batches)
    part = np.repeat(np.arange(len(owners)), counts)
    names, which = np.unique(owners, return_inverse=True)
    shared = np.bincount(which, counts, len(names)).astype(np.int64)
    size = np.zeros(len(names), np.int64)
    size[which] = sizes
    of = which[part]
    by = np.lexsort((values, spread, of))
    bounds = np.concatenate(([0], np.cumsum(shared)))
    least = -(-4 * size // 5)
    live = np.flatnonzero(shared >= least)
    # Short lists: all but the T-1 most common of the whole set; values no other set holds come first.
    short = np.minimum(shared, shared - least + 1)[live]
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(shared[live]))), pa.int32()),
                                     pa.array(values[by][ragged(bounds[live], shared[live])].view(np.int64)))
    yield pa.RecordBatch.from_arrays([pa.array(names[live]), pa.array(size[live]), pa.array(short), lists],
                                     ["set_id", "size", "short", "shared"])


class InvertedIndex:
    """Inverted lists of the sets in one task, answering T-occurrence queries with DivideSkip."""

    def __init__(self, sizes: np.ndarray, bounds: np.ndarray, values: np.ndarray):
        self.sizes = sizes
        owner = np.repeat(np.arange(len(sizes)), np.diff(bounds))
        by = np.argsort(values, kind="stable")
        self.owner, ordered = owner[by], values[by]
        self.heads = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(by) else by
        self.values, self.lengths = ordered[self.heads], np.diff(self.heads, append=len(by))

    def similar(self, size: int, values: np.ndarray) -> np.ndarray:
        """Sets whose overlap with the query is at least 80% of the union."""
        at = np.searchsorted(self.values, values)
        at = at[self.values[np.minimum(at, len(self.values) - 1)] == values] if len(self.values) else at[:0]
        least = -(-4 * size // 5)
        if len(at) < least:
            return at[:0]
        at = at[np.argsort(self.lengths[at])]
        # Lists set aside as long: at most T-1, and only as many as leave a selective count.
        n_long = min(least - 1, len(at) // 2)
        short, long_ = at[:len(at) - n_long], at[len(at) - n_long:]
        count = np.bincount(self.owner[ragged(self.heads[short], self.lengths[short])], minlength=len(self.sizes))
        found = np.flatnonzero(count >= least - n_long)
        count = count[found]
        for k, (head, length) in enumerate(zip(self.heads[long_].tolist(), self.lengths[long_].tolist()), 1):
            holders = self.owner[head:head + length]
            count = count + (holders[np.minimum(np.searchsorted(holders, found), length - 1)] == found)
            if k % 16 == 0:
                hopeful = count >= least - (n_long - k)
                found, count = found[hopeful], count[hopeful]
        return found[180 * count >= 80 * (size + self.sizes[found])]


def _search_jobs(batches):
    """Links found by the jobs of a partition, one per linked set."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks().sort_by("job")
    job, side = table["job"].to_numpy(), table["side"].to_numpy()
    names, sizes = table["set_id"].to_numpy(), table["size"].to_numpy()
    lists = table["shared"].combine_chunks()
    values = lists.flatten().to_numpy()
    bounds = np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths()))))
    cuts = np.flatnonzero(np.concatenate(([True], job[1:] != job[:-1], [True])))
    for lo, hi in zip(cuts, cuts[1:]):
        rows = np.arange(lo, hi)
        indexed, asking = rows[side[lo:hi] != 1], rows[side[lo:hi] != 0]
        lengths = np.diff(bounds)[indexed]
        index = InvertedIndex(sizes[indexed], np.concatenate(([0], np.cumsum(lengths))),
                              values[ragged(bounds[indexed], lengths)])
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for q in asking.tolist():
            found = names[indexed[index.similar(int(sizes[q]), values[bounds[q]:bounds[q + 1]])]]
            a.append(np.full(len(found), names[q]))
            b.append(found)
            if len(a) > 4096:
                nodes, roots = union_find(np.concatenate(a), np.concatenate(b))
                a, b = [nodes], [roots]
        nodes, roots = union_find(np.concatenate(a), np.concatenate(b))
        apart = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(roots[apart])], ["a", "b"])


def _jobs(open_sets: DataFrame, blocks: DataFrame, buckets: int) -> DataFrame:
    """Rows of each search job: small blocks share a job, large ones get one per pair of tiles."""
    members = materialize(open_sets.join(blocks.withColumnsRenamed({"node": "set_id", "component": "block"}), "set_id"),
                          "open-sets")
    tiles = (members.groupBy("block").count()
             .withColumn("tiles", F.ceil(F.col("count") / TILE).cast("int")).drop("count"))
    rows = members.join(tiles, "block").withColumn("tile", F.expr("cast(pmod(xxhash64(set_id), tiles) as int)"))
    pairs = F.expr("""if(tiles = 1,
        array(struct(pmod(xxhash64(block), %d) as job, 2 as side)),
        transform(sequence(0, tiles - 1), t -> struct(
            xxhash64(block, least(t, tile), greatest(t, tile)) as job,
            case when t = tile then 2 when t > tile then 0 else 1 end as side)))""" % (4 * buckets))
    return (rows.withColumn("x", F.explode(pairs))
            .select("x.job", "x.side", "set_id", F.col("size").cast("bigint").alias("size"), "shared"))


def link_sets(docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every shingle set that links to a different one."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select("text").mapInArrow(lean(_deal_values(buckets)), PACKED).repartitionById(buckets, "bucket")
    by_set = dealt.mapInArrow(lean(_shared_values(buckets)), PACKED).repartitionById(buckets, "bucket")
    open_sets = materialize(by_set.mapInArrow(
        lean(_open_sets), "set_id bigint, size bigint, short bigint, shared array<bigint>"), "open-sets")
    lists = open_sets.select("set_id", F.explode(F.expr("slice(shared, 1, cast(short as int))")).alias("value"))
    heads = lists.groupBy("value").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    meetings = lists.join(heads, "value").select(F.col("set_id").alias("a"), "b")
    blocks = connected_components(meetings)
    jobs = _jobs(open_sets, blocks, buckets)
    return connected_components(jobs.repartition(buckets, "job").mapInArrow(lean(_search_jobs), "a bigint, b bigint"))


def join_near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate component of every document.

    ``n_shingles`` is the number of distinct shingles of the lower-cased text (its whole word sequence
    is one shingle if shorter) and ``component_id`` the smallest ``doc_id`` that links lead to, itself
    included. Null texts and texts without words have no shingles and link to nothing. Sets are told
    apart by 64-bit hashes. Repeated rows give repeated results; other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    sets = materialize(docs.mapInArrow(lean(_set_rows), "doc_id bigint, n_shingles bigint, set_id bigint"),
                       "shingle-sets")
    links = link_sets(docs).withColumnsRenamed({"node": "set_id"})
    classes = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classes = materialize(classes.join(links, "set_id", "left")
                          .withColumn("component", F.coalesce("component", "set_id")), "set-classes")
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "component").select("set_id", "component_id")
    return (sets.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def join_document_duplicates(spark, source_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return join_near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))
