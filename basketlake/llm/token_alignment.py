"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece BPE with byte fallback. Both split the same
bytes, a space and the text. Two tokens are linked where their bytes overlap, and the text falls into
groups wherever a token of each ends at the same byte. Links that recur in many documents show which
tokens stand for each other, for example to start the embeddings of a new vocabulary from an old one.

The texts of a batch are merged in lockstep: one state vector holds every text's position in its A and
in its B tokens, and each step advances all of them at once, writing a link for each and a cut where both
tokens end. Finished texts leave the vector. Long texts take several places in it, each for a stretch
of bytes, so that one of them doesn't keep the rest waiting.

How many documents hold each pair of linked tokens is counted over the whole corpus. Tasks send each
distinct pair of a batch once, and get back the counts of those pairs only.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrow_text import lean, ragged, slices, text_bytes
from basketlake.session import materialize, table_path

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
STRETCH = 512           # bytes of a text that one place of the state vector merges
SLICE = 1 << 20         # bytes of text aligned at once
# The fast encoder recurses over white space, so longer runs of it go to the reference encoder.
LONG_SPACE = re.compile(r"\s{20000}")
# How the byte-level tokenizer splits text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("slice bigint, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
           "n_links array<bigint>, groups_sha256 array<string>, n_pairs array<int>, pairs binary, times binary, "
           "distinct_pairs array<bigint>, holders array<int>")
RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")


class TokenBytes:
    """Bytes of every token of a vocabulary, end to end in one array."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.lengths[ids])]


class ByteTokenizer:
    """The byte-level BPE of a tokenizer file; special tokens' strings are ordinary text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        # Byte-level vocabularies write bytes as letters: printable ones as themselves, others from 256 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in shown}
        letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        vocabulary = sorted(self.plain.get_vocab(with_added_tokens=False).items(), key=lambda x: x[1])
        special = {t.content for t in self.plain.get_added_tokens_decoder().values()}
        tokens = {i: bytes(letters[c] for c in t) for t, i in vocabulary if t not in special}
        self.tokens = TokenBytes([tokens.get(i, b"") for i in range(vocabulary[-1][1] + 1)])
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, special_tokens={},
                                      mergeable_ranks={t: i for i, t in tokens.items()})

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 20000 and LONG_SPACE.search(text):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


class PieceTokenizer:
    """A SentencePiece model, which puts a space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = TokenBytes([bytes([int(p[3:5], 16)]) if self.model.is_byte(i)
                                  else b"" if self.model.is_control(i) or self.model.is_unknown(i)
                                  else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.uint32)


@lru_cache(maxsize=2)
def tokenizers(byte_model: str, piece_model: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, read once per Python worker."""
    return ByteTokenizer(byte_model), PieceTokenizer(piece_model)


NO_TOKENS = np.empty(0, np.uint32)


def _flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and the offset of each list in them."""
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in lists], dtype=np.int64)))
    return np.concatenate([NO_TOKENS, *lists]).astype(np.int64), offsets


def _encode(tokenizer, texts: list[str], lead: str, data: np.ndarray, bounds: np.ndarray):
    """Token ids of each text, and whether they join to its bytes."""
    lists = [tokenizer.encode(lead + t) if t else NO_TOKENS for t in texts]
    ids, offsets = _flat(lists)
    joined = tokenizer.tokens.join(ids)
    ends = np.concatenate(([0], np.cumsum(tokenizer.tokens.lengths[ids])))[offsets]
    same = np.diff(ends) == np.diff(bounds)
    for k in np.flatnonzero(same):
        same[k] = np.array_equal(joined[ends[k]:ends[k + 1]], data[bounds[k]:bounds[k + 1]])
    return lists, same


def merge_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked A and B tokens in text order, and the byte offsets where tokens of both end.

    ``ends_a`` and ``ends_b`` are the token ends in the same ``total`` bytes. Each place of the state
    vector merges one stretch of them; a link belongs to the stretch where its overlap begins.
    """
    starts = np.arange(0, total, STRETCH)
    stops = np.minimum(starts + STRETCH, total)
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    at = starts.copy()      # where the overlap of the current two tokens begins
    begun_a, begun_b = (np.concatenate(([0], e))[k] for e, k in ((ends_a, a), (ends_b, b)))
    first = np.maximum(begun_a, begun_b) < starts   # this link began in the stretch before
    links, cuts = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        own = ~first
        links.append((at[own], a[own], b[own]))
        cuts.append(end_a[own & (end_a == end_b)])
        at = np.minimum(end_a, end_b)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = at < stops
        a, b, at, stops = a[going], b[going], at[going], stops[going]
        first = np.zeros(len(a), bool)
    at, a, b = (np.concatenate(x) for x in zip(*links)) if links else [np.empty(0, np.int64)] * 3
    order = np.argsort(at)
    return a[order], b[order], np.sort(np.concatenate(cuts)) if cuts else np.empty(0, np.int64)


@lru_cache(maxsize=1)
def decimals() -> TokenBytes:
    """Every token id in decimals, with a comma."""
    return TokenBytes([b"%d," % i for i in range(1 << 17)])


def _group_text(ids_a, ids_b, ends_a, ends_b, cuts) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;`` of all groups as bytes, and the offset of each group."""
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    ids = np.concatenate((ids_a, ids_b))
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    table = decimals()
    lengths = table.lengths[ids[order]]
    text, stops = table.join(ids[order]), np.cumsum(lengths)
    side = np.concatenate((2 * group_a, 2 * group_b + 1))[order]
    last = np.flatnonzero(np.diff(side, append=-1))
    text[stops[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    return text, np.concatenate(([0], stops[last[side[last] % 2 == 1]]))


def align_texts(texts: pa.Array, a_tokenizer: ByteTokenizer, b_tokenizer: PieceTokenizer) -> dict:
    """Counts per text, the digest of its groups, and its distinct linked pairs with their numbers of links.

    A pair is one number, the A id times B's vocabulary size plus the B id.
    """
    spaced = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "",
                        pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
    data, bounds = text_bytes(spaced)
    plain = pc.fill_null(texts, "").to_pylist()
    lists_a, good_a = _encode(a_tokenizer, plain, " ", data, bounds)
    lists_b, good_b = _encode(b_tokenizer, plain, "", data, bounds)
    good = good_a & good_b
    (ids_a, of_a), (ids_b, of_b) = (_flat([x if g else NO_TOKENS for x, g in zip(lists, good)])
                                    for lists in (lists_a, lists_b))
    ends_a, ends_b = np.cumsum(a_tokenizer.tokens.lengths[ids_a]), np.cumsum(b_tokenizer.tokens.lengths[ids_b])
    text_ends = np.concatenate(([0], ends_a))[of_a]
    a, b, cuts = merge_lockstep(ends_a, ends_b, int(text_ends[-1]))
    link_of = np.searchsorted(of_a, a, "right") - 1
    group_at = np.searchsorted(cuts, text_ends, "right")
    text, group_ends = _group_text(ids_a, ids_b, ends_a, ends_b, cuts)
    digests = [hashlib.sha256(text[group_ends[lo]:group_ends[hi] - 1]).hexdigest() if hi > lo else ""
               for lo, hi in zip(group_at.tolist(), group_at[1:].tolist())]
    pair = ids_a[a] * len(b_tokenizer.tokens.lengths) + ids_b[b]
    order = np.lexsort((pair, link_of))
    pair, owner = pair[order], link_of[order]
    heads = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    return {"n_a": np.diff(of_a), "n_b": np.diff(of_b), "n_groups": np.diff(group_at),
            "n_links": np.bincount(link_of, minlength=len(texts)), "groups_sha256": digests,
            "n_pairs": np.bincount(owner[heads], minlength=len(texts)), "pairs": pair[heads],
            "times": np.diff(heads, append=len(pair))}


def _align_slices(byte_model: str, piece_model: str):
    def run(batches):
        a_tokenizer, b_tokenizer = tokenizers(byte_model, piece_model)
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", SLICE)):
            found = align_texts(batch.column("text"), a_tokenizer, b_tokenizer)
            distinct, holders = np.unique(found["pairs"], return_counts=True)
            row = {"slice": task + number, "doc_ids": batch.column("doc_id").to_pylist(),
                   **{k: found[k] for k in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs")},
                   "pairs": found["pairs"].astype(np.uint32).tobytes(),
                   "times": found["times"].astype(np.uint32).tobytes(),
                   "distinct_pairs": distinct, "holders": holders}
            kinds = {"slice": pa.int64(), "groups_sha256": pa.list_(pa.string()), "n_pairs": pa.list_(pa.int32()),
                     "pairs": pa.binary(), "times": pa.binary(), "holders": pa.list_(pa.int32())}
            columns = [pa.array([v], kinds.get(k, pa.list_(pa.int64()))) for k, v in row.items()]
            yield pa.RecordBatch.from_arrays(columns, list(row))
    return run


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look the corpus-wide counts of each slice's pairs up, and add them up per document."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            pairs, times = (np.frombuffer(row[c].as_buffer(), np.uint32) for c in ("pairs", "times"))
            sizes = row["n_pairs"].values.to_numpy()
            known = row["counted"].values
            count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
            if len(pairs):
                names = known.field("pair").to_numpy()
                order = np.argsort(names)
                at = order[np.searchsorted(names[order], pairs)]
                count = known.field("count").to_numpy()[at]
                best = known.field("best").to_numpy(zero_copy_only=False)[at]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
            np.add.at(sums[0], owner, times * best)
            np.add.at(sums[1], owner, times * count)
            given = [row[c].values for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
            yield pa.RecordBatch.from_arrays([*given, *map(pa.array, sums), row["groups_sha256"].values],
                                             [c.split()[0] for c in RESULT.split(", ")])


def align(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``count_sum`` adds up, over a
    document's links, how many documents hold the same pair linked; ``n_best`` counts the links whose
    pair is the most widely held one of its A token, ties included. ``groups_sha256`` is the digest of
    the ids of all groups, as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens: all counts are 0 and the digest is empty. So are those of texts
    that a tokenizer doesn't keep byte for byte, such as ones with a literal U+2581. Repeated rows count
    as documents of their own.
    """
    b_size = len(tokenizers(byte_model, piece_model)[1].tokens.lengths)
    aligned = materialize(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                          .mapInArrow(lean(_align_slices(byte_model, piece_model)), ALIGNED), "alignment")
    held = aligned.select("slice", F.explode(F.arrays_zip("distinct_pairs", "holders")).alias("x"))
    counts = (held.groupBy(F.col("x.distinct_pairs").alias("pair")).agg(F.sum("x.holders").alias("count"))
              .withColumn("a", F.expr(f"pair div {b_size}")))
    counts = materialize(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    ranked = counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    counted = (held.select("slice", F.col("x.distinct_pairs").alias("pair")).join(ranked, "pair")
               .groupBy("slice").agg(F.collect_list(F.struct("pair", "count", "best")).alias("counted")))
    return (aligned.drop("distinct_pairs", "holders").join(counted, "slice", "left")
            .withColumn("counted", F.coalesce("counted", F.array().cast(counted.schema["counted"].dataType)))
            .mapInArrow(lean(_sum_counts), RESULT))


def align_documents(spark, source_dir: str) -> DataFrame:
    """Alignment of the ``documents`` table under the tokenizers in the folder ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(spark.read.parquet(table_path(source_dir, "documents")),
                 os.path.join(folder, BYTE_MODEL), os.path.join(folder, PIECE_MODEL))
