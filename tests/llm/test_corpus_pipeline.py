"""Stages of the corpus pipeline."""

import random

import corpus_pipeline


def test_documents_of_short_lines_stay(spark):
    docs = [(1, "Menu\nA long line about the harbour at dawn."), (2, "Menu\nrain\non tin"), (3, "Menu\n\n"), (4, None)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.lines(spark, table, "").collect()}
    assert got == {1: docs[0][1], 2: "rain\non tin", 4: None}


DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = "A baker fills nine trays with small round loaves before the first tram passes the old bridge"


def made_up_text(seed, lines=12):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9))) for _ in range(400)]
    return "\n".join(" ".join(rng.choices(words, k=9)) + "." for _ in range(lines))


def write_source(spark, folder, rows):
    docs = [(k, t, "en", "s", len(t or "")) for k, t in rows]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k, _ in rows], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_whole_pipeline_keeps_clean_documents_once(spark, tmp_path):
    clean = {k: made_up_text(k) for k in range(6)}
    near = clean[2].split("\n")
    near[5] = near[5].replace(" ", "  ", 1)
    rows = [*clean.items(), (20, clean[1]), (21, "\n".join(near)), (22, f"{made_up_text(22)}\n{ITEM}."), (23, None),
            (24, ""), (25, "too short"), (5, clean[5])]
    found = corpus_pipeline.run(spark, write_source(spark, tmp_path / "source", rows))
    kept = found.collect()
    assert {r.doc_id for r in kept} == set(clean)
    assert all(r.text == clean[r.doc_id] and r.restored for r in kept)


def test_whole_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path / "source", [])).collect() == []
