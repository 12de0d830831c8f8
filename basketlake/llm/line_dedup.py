"""Line deduplication across a corpus, with lines that differ by a few edits.

Equal lines are found by hash. For lines within ``EDITS`` edits, every line is split into
``EDITS + 1`` segments: whatever the edits, one segment stays whole in the other line, at nearly the
same place. Each line files its segments under its length, and looks up those of its own substrings
that could be such a segment for a line of the same or a slightly smaller length. Lines that meet are
compared by a banded bit-parallel edit distance. A line goes only if an earlier line within the edits
stays, so chains of small steps do not take away lines unlike all that remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrow_text import SpanHasher, lean, mixed, slices
from basketlake.llm.components import connected_components
from basketlake.llm.joins import broadcast_if_small
from basketlake.llm.packed import PACKED, pack, unpack
from basketlake.session import materialize, table_path

EDITS = 2
MIN_CHARS = 20   # shorter lines only count as repeated when they are equal
TILE = 500       # lines of a group that one task compares with as many others
PAIRS = 100_000  # pairs compared at once
NEIGHBOURS = 50  # earlier lines listed for a line at a time; those beyond are found once these are settled


def segment_keys(chars: np.ndarray, starts: np.ndarray,
                 lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Lines, keys, and whether the keys are filed (true) or looked up.

    Of a line's substrings, only those are looked up that some way to spread the edits before and
    after the segment can leave whole.
    """
    hasher, lines = SpanHasher(chars), np.arange(len(starts))
    for fewer in range(EDITS + 1):
        filed = lengths - fewer
        for k in range(EDITS + 1):
            lo, hi = filed * k // (EDITS + 1), filed * (k + 1) // (EDITS + 1)
            for shift in range(max(-k, fewer - (EDITS - k)), min(k, fewer + EDITS - k) + 1):
                fits = np.flatnonzero((lo + shift >= 0) & (hi + shift <= lengths) & (filed >= MIN_CHARS))
                at = starts[fits] + shift
                spans = hasher.spans(at + lo[fits], at + hi[fits])
                yield lines[fits], mixed(spans + (filed[fits] * (EDITS + 1) + k).astype(np.uint64)), fewer == shift == 0


def within_edits(a: np.ndarray, a_lengths: np.ndarray, b: np.ndarray, b_lengths: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` is within ``EDITS`` edits of the same row of ``b`` (padded characters).

    For each number of edits, a row's byte holds the diagonals of the edit table that can be reached:
    bit ``EDITS + d`` stands for ``i + d`` characters of ``a`` against ``i`` of ``b``. One step takes one
    character of ``b`` for all rows at once.
    """
    band = 2 * EDITS + 1
    full = np.uint8((1 << band) - 1)
    reach = [np.full(len(a), 1 << EDITS, np.uint8)]
    for _ in range(EDITS):
        reach.append(reach[-1] | (reach[-1] << 1) & full)
    result, rows = np.zeros(len(a), bool), np.arange(len(a))
    for i in range(int(b_lengths.max(initial=0)) + 1):
        over = np.flatnonzero(b_lengths == i)
        gap = a_lengths[over] - i
        near = np.abs(gap) <= EDITS
        over, gap = over[near], gap[near]
        result[rows[over]] = (reach[-1][over] >> (EDITS + gap).astype(np.uint8)) & 1
        if i == b.shape[1]:
            break
        equal = np.zeros(len(a), np.uint8)
        for d in range(band):
            column = i + d - EDITS
            if 0 <= column < a.shape[1]:
                equal |= (a[:, column] == b[:, i]).astype(np.uint8) << d
        after = [reach[0] & equal]
        for e in range(1, EDITS + 1):
            less = reach[e - 1]
            after.append(reach[e] & equal | less | less >> 1 | (after[-1] << 1) & full)
        reach = after
        if i % 16 == 15:
            # Go on with the rows still in question only.
            live = np.flatnonzero((reach[-1] > 0) & (b_lengths > i))
            if len(live) < 0.7 * len(rows):
                rows, a, b, a_lengths, b_lengths = rows[live], a[live], b[live], a_lengths[live], b_lengths[live]
                reach = [r[live] for r in reach]
            if not len(live):
                break
    return result


def _deal_segments(buckets: int):
    def run(batches):
        for batch in slices(batches, "line", 1 << 20):
            ids, first = np.unique(batch.column("line_id").to_numpy(), return_index=True)
            lines = batch.column("line").take(pa.array(first))
            lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
            chars = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), np.uint32)
            found = list(segment_keys(chars, np.cumsum(lengths) - lengths, lengths))
            owner = np.concatenate([x[0] for x in found])
            keys = np.concatenate([x[1] for x in found])
            filed = np.concatenate([np.full(len(x[0]), x[2], np.uint16) for x in found])
            by = np.argsort(owner, kind="stable")
            bucket = (keys[by] >> np.uint64(33)) % np.uint64(buckets)
            yield pack(bucket.astype(np.int64), owner[by], ids, lengths, keys[by], filed[by])
    return run


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that one line files and another looks up or files too, with all their lines."""
    owners, _, counts, keys, filed = unpack(batches)
    lines = np.repeat(owners, counts)
    by = np.lexsort((lines, keys))
    lines, keys, filed = lines[by], keys[by], filed[by]
    if len(keys):
        new_key = np.concatenate(([True], keys[1:] != keys[:-1]))
        new_line = new_key | np.concatenate(([True], lines[1:] != lines[:-1]))
        heads = np.flatnonzero(new_key)
        several = np.add.reduceat(new_line.astype(np.int64), heads) > 1
        some_filed = np.maximum.reduceat(filed, heads) > 0
        kept = np.repeat(several & some_filed, np.diff(heads, append=len(keys)))
        # A line that both files and looks up a key counts as filing it.
        line_heads = np.flatnonzero(new_line)
        filed = np.maximum.reduceat(filed, line_heads)
        kept = kept[line_heads]
        lines, keys, filed = lines[line_heads][kept], keys[line_heads][kept], filed[kept]
    for lo in range(0, max(len(keys), 1), 100_000):
        part = slice(lo, lo + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(lines[part]),
                                          pa.array(filed[part] > 0)], ["key", "line_id", "filed"])


class LineLinks:
    """Compares pairs of lines, many jobs' at once, and links lines to their first ``NEIGHBOURS`` earlier ones.

    A row of ``links`` holds a line, an earlier line within the edits, and that one's place. Lines with
    more neighbours than listed are in ``more``.
    """

    def __init__(self):
        self.texts: dict[int, str] = {}
        self.places: list[np.ndarray] = []
        self.pairs: list[np.ndarray] = []
        self.waiting = 0
        self.links, self.more = np.empty((0, 4), np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, places: np.ndarray, side: np.ndarray, filed: np.ndarray, texts: list[str]) -> None:
        """All pairs of a job that may link: one line filed the key, and the lengths are close."""
        lengths = np.array([len(t) for t in texts])
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        self.texts.update(zip(ids.tolist(), texts))
        self.places.append(np.column_stack((ids, places)))
        x, y = (m.ravel() for m in np.meshgrid(left, right, indexing="ij"))
        near = (np.abs(lengths[x] - lengths[y]) <= EDITS) & (ids[x] != ids[y]) & (filed[x] | filed[y])
        pairs = np.column_stack((np.minimum(ids[x], ids[y])[near], np.maximum(ids[x], ids[y])[near]))
        self.pairs.append(pairs)
        self.waiting += len(pairs)
        if self.waiting >= PAIRS:
            self.settle()

    def settle(self) -> None:
        pairs = np.unique(np.concatenate([*self.pairs, np.empty((0, 2), np.int64)]), axis=0)
        if len(pairs):
            names, place = np.unique(pairs, return_inverse=True)
            x, y = place.reshape(pairs.shape).T
            texts = [self.texts[k] for k in names.tolist()]
            lengths = np.array([len(t) for t in texts])
            by = np.argsort(lengths[x])
            same = np.zeros(len(x), bool)
            for lo in range(0, len(by), PAIRS // 8):
                at = by[lo:lo + PAIRS // 8]
                same[at] = _verified(texts, lengths, x[at], y[at])
            self._link(names, x[same], y[same])
        self.texts, self.places, self.pairs, self.waiting = {}, [], [], 0

    def _link(self, names: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
        places = np.concatenate(self.places)
        ids, at = np.unique(places[:, 0], return_index=True)
        places = places[at[np.searchsorted(ids, names)]]
        rank = np.empty(len(names), np.int64)
        rank[np.lexsort(places.T)] = np.arange(len(names))
        early = np.where(rank[x] < rank[y], x, y)
        links = np.concatenate((self.links, np.column_stack((names[x + y - early], places[early]))))
        links = links[np.lexsort((links[:, 1], links[:, 2], links[:, 3], links[:, 0]))]
        links = links[np.concatenate(([True], (links[1:, :2] != links[:-1, :2]).any(axis=1)))[:len(links)]]
        _, heads, counts = np.unique(links[:, 0], return_index=True, return_counts=True)
        listed = np.arange(len(links)) - np.repeat(heads, counts) < NEIGHBOURS
        self.links, self.more = links[listed], np.union1d(self.more, links[~listed, 0])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the lines of each job of a partition. Rows come sorted by job.

    A line with more neighbours than listed is also linked to itself.
    """
    links, held = LineLinks(), []

    def finish():
        table = pa.Table.from_batches(held)
        ids, at, doc, side, filed = (table[c].to_numpy() for c in ("line_id", "at", "doc", "side", "filed"))
        links.add(ids, np.column_stack((at, doc)), side, filed, table["line"].to_pylist())

    for batch in batches:
        if not batch.num_rows:
            continue
        jobs = batch.column("job").to_numpy()
        cuts = [0, *(np.flatnonzero(jobs[1:] != jobs[:-1]) + 1).tolist(), len(jobs)]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and held[-1].column("job")[0].as_py() != jobs[lo]:
                finish()
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        finish()
    links.settle()
    late, early = (np.concatenate((links.links[:, k], links.more)) for k in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(late), pa.array(early)], ["late", "early"])


def _verified(texts: list[str], lengths: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether the lines ``x`` and ``y`` of each pair are within the edits allowed."""
    used, place = np.unique(np.concatenate((x, y)), return_inverse=True)
    width = int(lengths[used].max())
    chars = np.frombuffer("".join(texts[k].ljust(width, "\0") for k in used).encode("utf-32-le"), np.uint32)
    chars = chars.reshape(len(used), width)
    out = np.zeros(len(x), bool)
    step = max(1, (16 << 20) // (4 * width))
    for lo in range(0, len(x), step):
        at = slice(lo, lo + step)
        out[at] = within_edits(chars[place[:len(x)][at]], lengths[x[at]], chars[place[len(x):][at]], lengths[y[at]])
    return out


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that go (true) and lines that stay (false) among whole components of links."""
    table = pa.Table.from_batches(batches, pa.schema([("late", pa.int64()), ("early", pa.int64())]))
    nodes, ends = np.unique(np.concatenate([table[c].to_numpy() for c in ("late", "early")]), return_inverse=True)
    late, early = ends[:len(table)], ends[len(table):]
    by = np.argsort(early, kind="stable")
    after, cuts = late[by].tolist(), np.searchsorted(early[by], np.arange(len(nodes) + 1)).tolist()
    waits, goes = np.bincount(late, minlength=len(nodes)).tolist(), [None] * len(nodes)
    todo = [k for k, n in enumerate(waits) if not n]
    for k in todo:
        goes[k] = False
    while todo:
        k = todo.pop()
        for line in after[cuts[k]:cuts[k + 1]]:
            waits[line] -= 1
            if goes[line] is None and (not goes[k] or not waits[line]):
                goes[line] = not goes[k]
                todo.append(line)
    known = [k for k, x in enumerate(goes) if x is not None]
    yield pa.RecordBatch.from_arrays([pa.array(nodes[known]), pa.array([goes[k] for k in known], pa.bool_())],
                                     ["line_id", "goes"])


def _without(links: DataFrame, gone: DataFrame) -> DataFrame:
    """Links between lines that are not ``gone``."""
    for end in ("late", "early"):
        links = links.join(gone.select(F.col("line_id").alias(end)), end, "left_anti")
    return links


def settled_lines(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that go by ``links`` (``late``, ``early``), and lines that more neighbours must decide.

    A line without earlier neighbours stays, and those linked to it go. This settles large groups of
    like lines at once; the chains that remain are followed within their components.
    """
    first = links.select(F.col("early")).distinct().join(links.select(F.col("late").alias("early")), "early", "left_anti")
    gone = materialize(links.join(first, "early", "left_semi").select(F.col("late").alias("line_id")).distinct(),
                       "lines-gone")
    rest = materialize(_without(links, gone), "line-links")
    if rest.isEmpty():
        return gone, rest.select(F.col("late").alias("line_id"))
    groups = connected_components(rest.select(F.col("late").alias("a"), F.col("early").alias("b")))
    buckets = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled = materialize(rest.join(groups.withColumnRenamed("node", "late"), "late", "left")
                          .repartition(buckets, F.coalesce("component", "late")).select("late", "early")
                          .mapInArrow(lean(_settle), "line_id bigint, goes boolean"), "lines-settled")
    gone = gone.unionByName(settled.filter("goes").select("line_id"))
    return gone, rest.select(F.col("late").alias("line_id")).distinct().join(settled, "line_id", "left_anti")


def near_earlier_lines(lines: DataFrame, first: DataFrame) -> DataFrame:
    """``line_id`` of every line (``line_id``, ``line``) within ``EDITS`` edits of an earlier line that stays.

    ``first`` holds the first place (``doc_id``, ``at``) of every line.
    """
    buckets = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = materialize(lines.mapInArrow(lean(_deal_segments(buckets)), PACKED).repartitionById(buckets, "bucket")
                      .mapInArrow(lean(_meetings), "key bigint, line_id bigint, filed boolean"), "line-meetings")
    wanted = broadcast_if_small(materialize(met.select("line_id").distinct(), "met-lines"))
    places = first.selectExpr("line_id", f"coalesce(first.doc_id, {-1 << 63}) as doc", "cast(first.at as bigint) as at")
    texts = materialize(lines.join(wanted, "line_id", "left_semi").dropDuplicates(["line_id"]).join(places, "line_id"),
                        "line-texts")
    gone = None
    while True:
        # Groups that met under a key used by many lines are cut into tiles; each pair of tiles is a job.
        tiles = met.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
        jobs = (met.join(tiles, "key").withColumn("tile", F.expr("cast(pmod(xxhash64(line_id), tiles) as int)"))
                .withColumn("x", F.explode(F.expr("""transform(sequence(0, tiles - 1), t -> struct(
                    xxhash64(key, least(t, tile), greatest(t, tile)) as job,
                    case when t = tile then 2 when t > tile then 0 else 1 end as side))""")))
                .select("x.job", "x.side", "line_id", "filed"))
        links = materialize(jobs.join(texts, "line_id").repartition(buckets, "job").sortWithinPartitions("job")
                            .mapInArrow(lean(_compare), "late bigint, early bigint").distinct(), "line-links")
        more, undecided = settled_lines(links)
        gone = more if gone is None else gone.unionByName(more)
        undecided = materialize(undecided, "lines-undecided")
        if undecided.isEmpty():
            return gone
        # Once more without the lines gone, where a line undecided met others.
        keys = met.join(undecided, "line_id", "left_semi").select("key").distinct()
        met = materialize(met.join(more, "line_id", "left_anti").join(keys, "key", "left_semi"), "line-meetings")


def has_text(line) -> Column:
    """Whether a line holds anything but white space."""
    return F.rlike(line, F.lit(r"[^\s\p{Z}]"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (``doc_id``, ``text_id``, ``dropped``: line numbers from 0) of lines that occur earlier.

    Earlier means in a document with a smaller id, or higher up in the same one.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n"))
                         .alias("at", "line")).filter(has_text("line"))
             .withColumn("line_id", F.xxhash64("line")))
    places = materialize(lines.select("doc_id", "text_id", "at", "line_id"), "line-places")
    first = materialize(places.groupBy("line_id").agg(F.min(F.struct("doc_id", "at")).alias("first"),
                                                      F.count("*").alias("n")), "first-places")
    long = lines.filter(F.char_length("line") >= MIN_CHARS)
    near = near_earlier_lines(long.select("line_id", "line"), first).withColumn("near", F.lit(True))
    repeated = first.join(near, "line_id", "left").filter("near or n > 1")
    found = places.join(repeated, "line_id").filter(
        F.col("near").isNotNull() | ~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
    return found.groupBy("doc_id", "text_id").agg(F.collect_set("at").alias("dropped"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that occur earlier in the corpus, exactly or within ``EDITS`` edits.

    A line goes if it equals an earlier one or is within ``EDITS`` edits of an earlier one that stays.
    Lines under ``MIN_CHARS`` characters are removed only if equal to an earlier one, and blank lines
    stay. ``n_lines`` and ``n_dropped`` count a document's lines and those removed; an existing
    ``n_chars`` is brought up to date. A null text stays null and an empty one empty.
    Exactly repeated rows count as one document and are cleaned alike.
    """
    docs = docs.drop("n_lines", "n_dropped")
    repeated = materialize(repeated_lines(docs), "repeated-lines").withColumnsRenamed(
        {"doc_id": "_doc_id", "text_id": "_text_id", "dropped": "_dropped"})
    joined = docs.join(repeated, docs.doc_id.eqNullSafe(F.col("_doc_id"))
                       & (F.xxhash64("text") == F.col("_text_id")), "left")
    joined = joined.withColumn("_lines", F.split("text", "\n"))
    left = F.expr("transform(array_except(sequence(0, size(_lines) - 1), _dropped), i -> _lines[i])")
    cleaned = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    out = joined.select(*[cleaned.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                        F.when(F.col("text").isNotNull(), F.size("_lines")).alias("n_lines"),
                        F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))
    return out.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else out


def dedup_document_lines(spark, source_dir: str) -> DataFrame:
    """The ``documents`` table without repeated lines."""
    return dedup_lines(spark.read.parquet(table_path(source_dir, "documents")))
