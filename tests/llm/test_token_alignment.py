"""Tokenizer alignment against a comparison of every token pair, on made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from basketlake.llm.token_alignment import BYTE_MODEL, PIECE_MODEL, ByteTokenizer, align

SCHEMA = "doc_id bigint, text string, slice int, pair string"
TEXTS = [None, "", " ", "a", "Hello world, hello tokenizers!", "naïve café 日本語 🙂 déjà vu\t\n  x", "<|endoftext|> </s> text",
         "a ▁ literal mark", "nul \x00 byte", "repeated words " * 300, "x" * 3000, " " * 30_000 + "end",
         "Hello world, hello tokenizers!", "1234567890 12,345.67 it's they'll", "\n\n\nlines\r\nof\ttext  ", "ﬁ ligature ½ ²"]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_MODEL), os.path.join(folder, PIECE_MODEL)


def spans(ids, token_bytes):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + len(token_bytes[i])))
        at = out[-1][2]
    return out


def expected(rows, models):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    a.encode_special_tokens = True
    pieces = {i: b.id_to_piece(i) for i in range(b.get_piece_size())}
    b_bytes = {i: bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()}
    links, out = {}, {}
    for key, text in rows:
        whole = (" " + text).encode() if text else b""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        if b"".join(b_bytes[i] for i in ids_b) != whole:
            ids_a, ids_b = [], []
        ends, at = [], 0
        encoding = a.encode(" " + text, add_special_tokens=False) if ids_a else None
        # A's tokens are byte strings written one letter per byte.
        for token in encoding.tokens if encoding else []:
            ends.append((at, at + len(token)))
            at += len(token)
        span_a = [(i, lo, hi) for i, (lo, hi) in zip(ids_a, ends)]
        span_b = spans(ids_b, b_bytes)
        links[key] = [(x, y) for x, lo, hi in span_a for y, lo2, hi2 in span_b if lo < hi2 and lo2 < hi]
        cuts = sorted({hi for _, _, hi in span_a} & {hi for _, _, hi in span_b})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, _, hi in span if low < hi <= cut) for span in (span_a, span_b)))
            low = cut
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out[key] = (len(span_a), len(span_b), len(groups), len(links[key]), digest)
    counts = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return sorted((k, *v[:4], sum(counts[p] == best[p[0]] for p in links[k]), sum(counts[p] for p in links[k]), v[4])
                  for k, v in out.items())


def test_alignment_equals_that_of_all_token_pairs(spark, models):
    rows = [(k, t) for k, t in enumerate(TEXTS) if t is None or len(t) < 10_000]
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, align(table, *models).collect())) == expected(rows, models)


def test_long_white_space_and_empty_table(spark, models):
    table = spark.createDataFrame([(1, TEXTS[11], 1, "x"), (None, "same", 1, "x")], SCHEMA)
    found = {r.doc_id: r for r in align(table, *models).collect()}
    assert found[1].n_a > 0 and found[1].n_groups > 0 and found[None].n_a == 1
    assert align(table.limit(0), *models).collect() == []


def test_both_byte_encoders_give_the_same_tokens(models):
    tokenizer = ByteTokenizer(models[0])
    for text in filter(None, TEXTS):
        assert tokenizer.encode(" " + text).tolist() == tokenizer.plain.encode(" " + text, add_special_tokens=False).ids
