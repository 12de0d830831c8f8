"""Benchmark items in documents: other letter cases, other values, parts."""

from basketlake.llm.decontamination import find_leaks


def leaks(spark, item, *texts):
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                       spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    return {r.doc_id for r in found.collect()}


def test_equal_words_match_in_any_case_and_with_many_numbers(spark):
    item = "Which river flows through Paris before it reaches Rouen and Le Havre?"
    assert leaks(spark, item, item.lower(), item.upper(), item.title(), "Which river?") == {0, 1, 2}
    item = "Calculate 17 x 23 + 45 - 12 x 8 + 99 - 3"
    assert leaks(spark, item, f"Now: {item}", item.replace("17", "18").replace("45", "46").replace("8", "9")) == {0}


def test_each_occurrence_has_its_own_values(spark):
    item = "A farmer sells 40 apples at the market and keeps 25 apples for the long winter at home"
    one, two = item.replace("40", "70").replace("25", "35"), item.replace("40", "90").replace("25", "15")
    assert leaks(spark, item, f"{one}. {two}.", one) == {0, 1}
    steps = "then walk 5 steps along the wall to the next door " \
            "then walk 9 steps along the wall to the next door"
    assert leaks(spark, steps, steps.replace("5", "6").replace("9", "7")) == {0}


def test_a_stock_phrase_is_no_leak_but_a_long_part_is(spark):
    words = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(200)]
    assert leaks(spark, " ".join(words), " ".join(words[50:62]), " ".join(words[50:90]), " ".join(words[:120])) == {1, 2}


def test_short_items_match_whole_and_documents_without_id_are_reported(spark):
    assert leaks(spark, "Who wrote Moby Dick?", "Tell me: who wrote moby dick, and when?", "Who wrote Moby?") == {0}
    assert leaks(spark, "Moby Dick", "Moby Dick") == set()
    item = "Name the two longest rivers that meet in the old town of Passau"
    docs = spark.createDataFrame([(None, f"Quiz. {item}", 1), (3, "nothing here", 1)], "doc_id bigint, text string, h int")
    found = find_leaks(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert [(r.doc_id, r.item_id, r.exact) for r in found.collect()] == [(None, 1, True)]
    assert find_leaks(docs.limit(0), spark.createDataFrame([], "item_id bigint, text string")).collect() == []
