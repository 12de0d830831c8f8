"""Benchmark decontamination that also catches re-parameterised questions.

Windows of eight lower-case words are hashed and joined, once as they are and once in template form,
where numbers, names and units become typed placeholders. Where a match differs in its placeholders,
their values must correspond within one occurrence of the item: one value of the item always stands
for the same value in the document, as when a question is reused with other numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.joins import broadcast_if_small
from basketlake.session import materialize, table_path

WINDOW = 8
SHORTEST = 4        # words of an item that is matched whole, being too short for a window
MIN_LITERAL = 5     # words that must not be placeholders in a window whose values may differ
MIN_SHARE = 0.5     # share of an item's windows needed
LONG_RUN = 32       # equal words in a row that are enough by themselves, as in a part of a long item
SHIFT = 2           # words that a replaced value may add or take away within an occurrence
NO_ID = -(1 << 63)  # stands for a missing document id in joins
UNITS = "km|cm|mm|m|kg|mg|g|l|ml|s|ms|min|h|hours?|minutes?|seconds?|days?|miles?|feet|inches|dollars?|euros?|percent"
# Marks put before numbers, names and units; they sort below every letter and digit.
NUMBER, NAME, UNIT, ABOVE_MARKS = "\u0001", "\u0002", "\u0003", "\u0004"


def template_words(text: str = "text") -> Column:
    """Lower-case words of a text; numbers, units after numbers, and capitalised words inside a
    sentence carry a mark of their type. A null text has no words."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"\p{N}+(?:[.,]\p{N}+)*", NUMBER + "$0")
    marked = F.regexp_replace(marked, rf"({NUMBER}[\p{{N}}.,]*\p{{N}})\s?((?i:{UNITS}))\b", f"$1 {UNIT}$2")
    marked = F.regexp_replace(marked, r"\p{Lu}(?<=\p{Ll},?\s\p{Lu})\p{L}+", NAME + "$0")
    between = rf"(?:[^\p{{L}}\p{{N}}{NUMBER}-{UNIT}.,]|[.,](?!\p{{N}}))+"
    return F.filter(F.split(F.lower(marked), between), lambda w: w != "")


def _bare(word: Column) -> Column:
    return F.translate(word, NUMBER + NAME + UNIT, "")


def word_windows(rows: DataFrame, key: str, values: bool) -> DataFrame:
    """Hashes ``h`` of every window, as it is and in template form; one if it has no placeholders.

    With ``values`` also the window's place ``i`` and its marked words.

    Words become numbers before the windows are laid out, so that windows are hashed by compiled
    code. Short texts are left out by an empty sequence: Spark would move a filter on the words
    below their making, and make them twice.
    """
    marked = rows.select(key, template_words().alias("words"))
    codes = F.transform("words", lambda w: F.struct(
        F.xxhash64(_bare(w)).alias("plain"),
        F.xxhash64(F.when(w < ABOVE_MARKS, F.substring(w, 1, 1)).otherwise(_bare(w))).alias("typed")))
    coded = marked.select(key, codes.alias("codes"), *["words"] * values)
    starts = F.expr(f"if(size(codes) >= {WINDOW}, sequence(0, size(codes) - {WINDOW}), array())")
    plain, typed = (F.expr("xxhash64(" + ", ".join(f"codes[i + {k}].{form}" for k in range(WINDOW)) + ")").alias(form)
                    for form in ("plain", "typed"))
    window = ["i", F.expr(f"slice(words, i + 1, {WINDOW})").alias("words")] if values else []
    hashed = coded.withColumn("i", F.explode(starts)).select(key, plain, typed, *window)
    both = F.expr("explode(if(plain = typed, array(plain), array(plain, typed)))").alias("h")
    return hashed.select(key, both, *(["i", "words", "plain"] if values else []))


def short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold an item of ``SHORTEST`` to ``WINDOW`` - 1 words, all of them in a row."""
    words = F.transform(template_words(), lambda w: F.xxhash64(_bare(w))).alias("w")
    items = benchmark.select("item_id", words).filter(F.size("w").between(SHORTEST, WINDOW - 1)).distinct()
    items = materialize(items, "short-items")
    lengths = [r[0] for r in items.select(F.size("w")).distinct().collect()]    # a few numbers at most
    runs = [F.expr(f"if(size(w) >= {n}, transform(sequence(0, size(w) - {n}), i -> slice(w, i + 1, {n})), array())")
            for n in lengths]
    found = docs.select("doc_id", words) if runs else docs.limit(0).select("doc_id", words)
    found = found.select("doc_id", F.explode(F.flatten(F.array(*runs)) if runs else F.array("w")).alias("w"))
    return (found.join(broadcast_if_small(items), "w").select("doc_id", "item_id").distinct()
            .select("*", F.lit(1).cast("bigint").alias("n_windows"), F.lit(1.0).alias("share"),
                    F.lit(True).alias("exact"), F.lit(False).alias("consistent")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and the benchmark item it contains.

    ``exact`` tells whether the document holds ``MIN_SHARE`` of the item's windows word for word, in
    any case of letters, or ``LONG_RUN`` of its words in a row. Other pairs are reported if one
    occurrence holds ``MIN_SHARE`` of the windows with ``MIN_LITERAL`` fixed words and all its
    placeholder values correspond (``consistent``). ``n_windows`` and ``share`` are the larger of both
    counts and shares. Items of under ``WINDOW`` words must stand in the document whole, and those of
    under ``SHORTEST`` cannot be told from chance and match nothing; neither do null texts. Repeated rows
    count once. Documents without an id count as one document.

    Documents are searched by hash alone first; words are only compared for those with a match.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    items = word_windows(benchmark, "item_id", values=True).withColumnsRenamed({"i": "item_i", "words": "item_words"})
    literal = F.size(F.filter("item_words", lambda w: w >= ABOVE_MARKS))
    items = items.withColumn("fixed", literal >= MIN_LITERAL).filter("fixed or h = plain").drop("plain").distinct()
    items = materialize(items, "benchmark-windows")
    totals = items.groupBy("item_id").agg(F.count_distinct("item_i").alias("total"), F.count_distinct(
        F.when(F.col("fixed"), F.col("item_i"))).alias("total_fixed"))
    hashes = broadcast_if_small(items.select("h").distinct())
    suspects = materialize(word_windows(docs, "doc_id", values=False).join(hashes, "h", "left_semi")
                           .select("doc_id").distinct(), "suspect-documents")
    # Materialised, so that only these texts are brought to template form again.
    near = materialize(docs.select("doc_id", "text").join(broadcast_if_small(suspects), "doc_id", "left_semi"),
                       "suspect-texts")
    found = word_windows(near, "doc_id", values=True).join(broadcast_if_small(items), "h")
    # Pairs of (item's value, document's value) at the placeholders of a window.
    slots = F.transform(F.filter(F.arrays_zip("item_words", "words"), lambda p: p["item_words"] < ABOVE_MARKS),
                        lambda p: F.struct(_bare(p["item_words"]).alias("item"), _bare(p["words"]).alias("doc")))
    same = F.transform("item_words", _bare) == F.transform("words", _bare)
    found = materialize(found.select("doc_id", "item_id", "item_i", (F.col("i") - F.col("item_i")).alias("shift"),
                                     "fixed", slots.alias("slots"), same.alias("same")).distinct(), "item-matches")

    pair = ["doc_id", "item_id"]
    order = Window.partitionBy(*pair).orderBy("shift", "item_i")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    joined = (F.col("shift") == F.lag("shift").over(order)) & (F.col("item_i") == F.lag("item_i").over(order) + 1)
    runs = (found.filter("same").withColumn("cut", F.when(joined, 0).otherwise(1))
            .withColumn("run", F.sum("cut").over(so_far)).groupBy(*pair, "run").count()
            .groupBy(*pair).agg((F.max("count") + WINDOW - 1).alias("run")))
    equal = found.filter("same").groupBy(*pair).agg(F.count_distinct("item_i").alias("n_equal"))
    # Windows of one occurrence stand at nearly the same distance from their places in the item.
    apart = F.when(F.col("shift") - F.lag("shift").over(order) <= SHIFT, 0).otherwise(1)
    occurrence = found.withColumn("cut", apart).withColumn("occurrence", F.sum("cut").over(so_far))
    varied = (occurrence.filter("fixed").select(*pair, "occurrence", "item_i", F.explode_outer("slots").alias("slot"))
              .groupBy(*pair, "occurrence")
              .agg(F.count_distinct("item_i").alias("n"),
                   (F.count_distinct("slot") == F.count_distinct("slot.item")).alias("consistent"))
              .filter("consistent").groupBy(*pair).agg(F.max("n").alias("n_varied")))
    part, part_varied = F.col("n_equal") / F.col("total"), F.col("n_varied") / F.col("total_fixed")
    long = (equal.join(runs, pair).join(varied, pair, "full").join(totals, "item_id")
            .select(*pair, F.greatest("n_equal", "n_varied").alias("n_windows"),
                    F.greatest(part, part_varied).alias("share"),
                    F.coalesce((part >= MIN_SHARE) | (F.col("run") >= LONG_RUN), F.lit(False)).alias("exact"),
                    F.coalesce(part_varied >= MIN_SHARE, F.lit(False)).alias("consistent"))
            .filter("exact or consistent"))
    return long.unionByName(short_leaks(docs, benchmark)).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def find_document_leaks(spark, source_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return find_leaks(spark.read.parquet(table_path(source_dir, "documents")),
                      spark.read.parquet(table_path(source_dir, "benchmark")))
