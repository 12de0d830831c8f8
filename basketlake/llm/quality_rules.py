"""Quality rules: an interpretable decision list learned from labelled text statistics.

Every text is reduced to a few counts by Spark SQL functions. Sequential covering then learns
rules such as ``symbol_share >= 0.05 AND n_words < 400`` that recognise poor texts: conditions are
added while they raise a rule's precision, the rule is pruned on held-out rows, and what it covers
is set aside before the next rule is grown. All counting is done by Spark aggregates over the
labelled rows; the learned list is an ordered conditional expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.session import materialize, table_path

SPACE = r"[ \t\n\x0B\f\r]"
SYMBOLS = "[^#*$%&|<>]+"
MIN_WORDS = 50
# Shares that the learned rules may test, derived from the counts.
FEATURES = {
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "dup_lines": "cast(n_dup_lines as double)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
}
CUTS = 12           # candidate thresholds per feature, at even quantiles of its values above zero
MAX_RULES = 6
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9  # share of a rule's labelled rows that must be poor
MIN_COVER = 5        # labelled rows a rule must cover

Condition = tuple[str, str, float]


def text_statistics(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Counts per document; a null text has no words and no lines.

    ``n_repeat_words`` counts the words that stand in any run of three words found at least twice in
    the text. Each run is hashed and packed with its position into one number, so that sorting the
    numbers puts equal runs side by side; the words of neighbours with equal hashes are compared.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), f"{SPACE}+"), lambda w: w != "")
    base = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"), words.alias("w"))
    base = base.withColumn("n_words", F.size("w").cast("bigint"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(SPACE.replace("[", "[^")))
    counted = base.select(
        "doc_id", *keep, "n_words",
        F.expr("cast(char_length(array_join(w, '')) as bigint)").alias("word_chars"),
        F.expr(f"cast(char_length(regexp_replace(text, '{SYMBOLS}', '')) as bigint)").alias("n_symbols"),
        F.expr(r"cast(char_length(regexp_replace(text, '[^\\p{Lu}]+', '')) as bigint)").alias("n_upper"),
        lines.alias("lines"), "w",
        F.expr("""case when n_words > 3 then sort_array(transform(sequence(0, cast(n_words as int) - 3), i ->
                  shiftleft(xxhash64(w[i], w[i + 1], w[i + 2]), length(bin(n_words))) | i)) end""").alias("runs"),
        F.expr("length(bin(n_words))").alias("bits"))
    counted = counted.withColumn("mask", F.expr("shiftleft(1L, bits) - 1"))
    same = """(shiftright(x, bits) = shiftright({other}, bits) and w[x & mask] = w[{other} & mask]
               and w[(x & mask) + 1] = w[({other} & mask) + 1] and w[(x & mask) + 2] = w[({other} & mask) + 2])"""
    repeated = F.expr(f"""transform(filter(runs, (x, i) ->
        (i > 0 and {same.format(other="runs[greatest(i - 1, 0)]")}) or
        (i < size(runs) - 1 and {same.format(other="runs[least(i + 1, size(runs) - 1)]")})), x -> x & mask)""")
    return (counted.withColumn("at", repeated).select(
        "doc_id", *keep, "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr("""cast(coalesce(size(array_distinct(flatten(transform(at, p -> array(p, p + 1, p + 2))))), 0)
                  as bigint)""").alias("n_repeat_words"),
        "n_upper"))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def condition(rule: list[Condition]) -> Column:
    """A rule as a Spark condition: all of its threshold tests hold."""
    tests = [F.expr(FEATURES[name]) >= cut if op == ">=" else F.expr(FEATURES[name]) < cut for name, op, cut in rule]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _counts(rows: DataFrame, rules: list[list[Condition]]) -> list[tuple[int, int]]:
    """Poor rows and all rows that each rule covers, in one aggregate."""
    aggregates = []
    for k, rule in enumerate(rules):
        held = condition(rule)
        aggregates += [F.count(F.when(held & F.col("poor"), 1)).alias(f"p{k}"), F.count(F.when(held, 1)).alias(f"n{k}")]
    row = rows.agg(*aggregates).first()
    return [(row[f"p{k}"], row[f"n{k}"]) for k in range(len(rules))]


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Ordered rules for poor texts from rows with the text statistics and a boolean ``poor``.

    Two thirds of the rows grow rules and one third prunes them, split by a hash of ``doc_id``. A rule
    is kept if at least ``MIN_PRECISION`` of the rows it covers are poor, in both parts. Without
    labelled rows of both kinds the list is empty. Only counts reach the driver: a fixed number per
    candidate condition, whatever the number of rows.
    """
    names = list(FEATURES)
    quantiles = labelled.agg(*[F.percentile_approx(F.expr(f"nullif({FEATURES[n]}, 0)"),
                                                   [k / CUTS for k in range(CUTS)], 1000).alias(n)
                               for n in names]).first()
    candidates = [(n, op, float(cut)) for n in names for cut in sorted(set(quantiles[n] or [])) for op in (">=", "<")]
    rules: list[list[Condition]] = []
    if not candidates:
        return rules
    growing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    rest = labelled
    while len(rules) < MAX_RULES:
        grow, prune = rest.filter(growing), rest.filter(~growing)
        rule: list[Condition] = []
        best = 0.0
        while len(rule) < MAX_CONDITIONS:
            counts = _counts(grow, [[*rule, c] for c in candidates])
            # Precision with one imagined row of each kind, so that tiny rules do not look perfect;
            # among equally precise conditions the one that covers most.
            score, _, k = max(((p + 1) / (n + 2), n, -k) for k, (p, n) in enumerate(counts))
            if score <= best:
                break
            best, rule = score, [*rule, candidates[-k]]
        shorter = [rule[:k] for k in range(len(rule), 0, -1)]
        held_out, grown = _counts(prune, shorter), _counts(grow, shorter)
        worth = [((p + 1) / (n + 2), -len(r), r) for r, (p, n), (gp, gn) in zip(shorter, held_out, grown)
                 if gn >= MIN_COVER and n and p >= MIN_PRECISION * n and gp >= MIN_PRECISION * gn]
        if not worth:
            break
        rules.append(max(worth)[2])
        rest = rest.filter(~F.coalesce(condition(rules[-1]), F.lit(False)))
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """Number (from 1) of the first rule that covers a row, else null."""
    if not rules:
        return F.lit(None).cast("int")
    return reduce(lambda chain, kr: chain.when(condition(kr[1]), F.lit(kr[0])), enumerate(rules[1:], 2),
                  F.when(condition(rules[0]), F.lit(1)))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` (``doc_id``, ``quality``: 0 for poor) teach the rules; rows whose quality is null are
    ignored. ``kept`` is false where ``base_failed`` holds, or where a learned rule covers the text.
    Texts are read once: the counts are written to the shared folder, and learning and judging read
    those. Repeated documents are judged alike; an empty or null text fails.
    """
    counts = materialize(text_statistics(docs), "text-statistics")
    known = labels.filter("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
    labelled = materialize(counts.filter(~base_failed()).join(known, "doc_id"), "labelled-statistics")
    rules = learn_rules(labelled)
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), first_rule(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge_document_quality(spark, source_dir: str) -> DataFrame:
    """Quality verdict of the ``documents`` table, learned from ``labels``."""
    return judge_quality(spark.read.parquet(table_path(source_dir, "documents")),
                         spark.read.parquet(table_path(source_dir, "labels")))
