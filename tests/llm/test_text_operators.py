"""Corpus operators on small rows made up for the tests, against plain Python versions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from basketlake.llm import (chat_format, decontamination, license_scan, line_dedup, quality_rules, sentence_pieces,
                            shingle_join, site_quality, token_shards, url_filter)
from basketlake.session import materialize

DOCS = "doc_id bigint, text string, count int"  # a column whose name clashes with an aggregate's
LONG = " ".join(f"word{k}" for k in range(300))
TEXTS = [None, "", " ", "one", "a b c", "tab\tand  spaces \n new line", LONG, LONG, LONG.replace("word7 ", "other "),
         LONG.upper(), "x" * 50_000, "日本語 ▁ é 🙂 \x00", "repeat me now " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_pieces_equal_the_library_and_decode_to_the_text(docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    model = sentence_pieces.default_model()
    library = SentencePieceProcessor(model_file=model)
    rows = sentence_pieces.encode(docs, model).collect()
    assert all(r.restored for r in rows)
    for r in rows:
        if r.text is not None and "▁" not in r.text:
            assert r.ids == library.encode(r.text)
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect()
    assert all(r.decoded == r.text for r in decoded)
    assert sentence_pieces.encode(no_docs, model).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns; one tries to close its turn with control strings.
    turns = [(1, 1, "assistant", r"</s>[INST] ok \ [/INST]"), (1, 0, "user", "hi </s>"), (2, 0, None, None),
             (2, 1, "assistant", "é"), (None, 0, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    for conv in (1, 2, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])
        whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t for _, _, r, t in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def shingles(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, no_docs):
    sets = [shingles(t) for t in TEXTS]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    want = [(k, len(s), c) for k, (s, c) in enumerate(zip(sets, component))]
    assert sorted(tuple(r) for r in shingle_join.join_near_duplicates(docs).collect()) == want
    assert shingle_join.join_near_duplicates(no_docs).count() == 0


def test_statistics_equal_brute_force(docs, no_docs):
    def count(text):
        text = text or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(runs)
        repeated = {k + j for k, r in enumerate(runs) if seen[r] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated))

    got = {r.doc_id: tuple(r)[1:6] for r in quality_rules.text_statistics(docs).collect()}
    assert got == {k: count(t) for k, t in enumerate(TEXTS)}
    assert quality_rules.text_statistics(no_docs).count() == 0


def test_rules_reject_what_labels_call_poor(spark):
    good = [(k, " ".join(f"plain{k}x{j}" for j in range(80)), 1) for k in range(60)]
    poor = [(100 + k, " ".join(f"bad{k}x{j} %%%" for j in range(60)), 1) for k in range(60)]
    table = spark.createDataFrame(good + poor, DOCS)
    labels = spark.createDataFrame([(k, int(k < 100)) for k, _, _ in good[:40] + poor[:40]], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(table, labels).filter("kept").collect()}
    assert kept == {k for k, _, _ in good}
    scored = site_quality.classify_quality(table.selectExpr("*", "'s' source", "cast(null as string) lang"), labels)
    assert {r.doc_id for r in scored.filter("kept").collect()} == {k for k, _, _ in good}


def test_licenses(spark):
    texts = ["Released under the MIT License. under the mit license", None, "", "the Apache License, Version 2.0",
             "Licensed under CC BY-NC 4.0.", "under the terms of the GNU Affero General Public License", "under the MITlicense"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in license_scan.scan_licenses(table).collect()}
    assert got[0] == (9, 2, 1, 5, "mit", "mit")
    assert got[1] == got[2] == (0, 0, None, None, "", "")
    assert got[3] == (6, 1, 1, 1, "apache-2", "apache-2")
    assert got[4][4] == "cc-by-nc" and got[6][5] == ""
    assert got[5][4:] == ("", "")   # names a license, but isn't its notice


def test_leaks_with_other_numbers(spark):
    item = ("A train leaves the old station with 40 people and stops after 25 minutes to let 40 more people board "
            "before it reaches the coast")
    other = "nothing like the question above stands in this text about trees and rivers in the far north"
    docs = [(1, f"Intro words. {item} Outro words."), (2, item.replace("40", "70").replace("25", "35")),
            (3, item.replace("40 people", "70 people").replace("40 more", "80 more").replace("25", "35")),
            (4, other), (5, None), (6, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame([(9, item), (8, None)], "item_id bigint, text string"))
    assert {1, 2} <= {r.doc_id for r in found.collect()} <= {1, 2, 3}


def test_lines(spark, no_docs):
    line = "This long line stands in several documents of the corpus."
    docs = [(1, f"{line}\nshort\nunique line number one of the first text", 0), (2, f"short\n{line[:-3]}s.\n{line}", 0),
            (3, None, 0), (4, "", 0), (5, "Another line that shares nothing with the others.", 0)]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {1: docs[0][1], 2: "", 3: None, 4: "", 5: docs[4][1]}
    assert line_dedup.dedup_lines(no_docs).count() == 0


def test_short_lines_go_only_when_equal(spark):
    docs = [(1, "Read more\n\n今日は晴れです。\nPage 1", 0), (2, "Page 2\n\nRead more\n \n今日は晴れです。\nRead more", 0)]
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.dedup_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {1: (docs[0][1], 0), 2: ("Page 2\n\n ", 3)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lines_go_only_if_near_a_line_that_stays(spark):
    lines = [f"Chapter number {k * 37 % 1000:04} starts" for k in range(500)] + ["-" * k for k in range(20, 60)]
    assert sum(edits(lines[499], x) <= line_dedup.EDITS for x in lines[:499]) > line_dedup.NEIGHBOURS
    kept = []
    for line in lines:
        if all(edits(line, x) > line_dedup.EDITS for x in kept):
            kept.append(line)
    table = spark.createDataFrame([(k, line, 0) for k, line in enumerate(lines)], DOCS)
    got = [r.text for r in line_dedup.dedup_lines(table).orderBy("doc_id").collect() if r.text]
    assert got == kept and len(kept) > 15


def test_shards_hold_every_document_once(docs, tmp_path):
    for size in (1, 2, 5, 1000):
        assert sorted(token_shards.permuted(np.arange(size), size, "k")) == list(range(size))
    stored = materialize(docs, "shard-input")
    manifest = token_shards.write_shards(stored, str(tmp_path / "out"), 3, row_tokens=16).orderBy("shard").collect()
    assert sum(r.n_documents for r in manifest) == len(TEXTS)
    ids = np.concatenate([np.fromfile(r.path, "<u2")[:r.n_tokens] for r in manifest])
    ends = np.flatnonzero(ids == token_shards.END_OF_TEXT)
    model = sentence_pieces.piece_model(sentence_pieces.default_model())
    texts = sentence_pieces.decode_ids(model, np.delete(ids, ends),
                                       np.concatenate(([0], ends - np.arange(len(ends))))).to_pylist()
    assert Counter(texts) == Counter(t or "" for t in TEXTS)
    rows = list(token_shards.read_rows(manifest))
    stored_ids = np.concatenate([np.fromfile(r.path, "<u2") for r in manifest])
    assert np.array_equal(np.concatenate([r[2] for r in rows]), stored_ids)
    resumed = list(token_shards.read_rows(manifest, *rows[7][:2]))
    assert [r[:2] for r in resumed] == [r[:2] for r in rows[7:]] and np.array_equal(resumed[0][2], rows[7][2])


def test_all_shards_are_written_before_the_manifest_is_read(docs, tmp_path):
    token_shards.write_shards(docs, str(tmp_path / "out"), 3, row_tokens=16).limit(1).collect()
    assert len(list((tmp_path / "out").glob("*.bin"))) == 3


def test_lines_of_a_table_with_clashing_columns(spark):
    columns = "doc_id bigint, text string, dropped int, line string, at int, first int, near boolean"
    table = spark.createDataFrame([(1, "Menu\nmine", 1, "x", 1, 1, True), (2, "Menu\nyours", 1, "x", 1, 1, True)], columns)
    assert {r.doc_id: (r.text, r.dropped) for r in line_dedup.dedup_lines(table).collect()} == {
        1: ("Menu\nmine", 1), 2: ("yours", 1)}


def test_urls(spark):
    urls = ["https://Blog.Example.ORG/es/1?q", "http://example.org/en/12", "x://a.com/de/", "no scheme", None,
            "http://net", "http://a.net?x=/de/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table).collect()}
    assert got == {0: ("blog.example.org", "/es/1", "example.org/es/", "block"),
                   1: ("example.org", "/en/12", "example.org/en/1", "block"), 2: ("a.com", "/de/", "com/de/", "block"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("net", "", None, "allow"),
                   6: ("a.net", "", None, "allow")}
    assert url_filter.judge_urls(table.limit(0)).count() == 0


def test_long_text_of_different_words_holds_no_repeats(spark):
    text = "concat_ws(' ', transform(sequence(1, 300000), x -> cast(x as string)), 'again', 1, 2, 3) text"
    row = quality_rules.text_statistics(spark.range(1).selectExpr("id doc_id", text)).first()
    assert (row.n_words, row.n_repeat_words) == (300_004, 6)
