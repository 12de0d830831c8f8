"""Site rates against a plain Python version, on made-up probabilities."""

import random

import pytest
from pyspark.sql import functions as F

from basketlake.llm.site_quality import score_sites

SCHEMA = "doc_id bigint, host string, path string, p double, n int"


def expected(rows):
    """Rates of every document from all others of its host and path."""
    def weight(groups, lean):
        sizes, means = [len(g) for g in groups], [sum(g) / len(g) for g in groups]
        noise = sum((x - m) ** 2 for g, m in zip(groups, means) for x in g) / (sum(sizes) - len(groups))
        spread = sum(n * (m - level) ** 2 for n, m, level in zip(sizes, means, lean)) - len(groups) * noise
        return min(max(noise * sum(sizes) / spread, 1), 1e6) if spread > 0 else 1e6

    total = sum(r[3] for r in rows) / len(rows)
    hosts, paths = {}, {}
    for _, host, path, p, _ in rows:
        hosts.setdefault(host, []).append(p)
        paths.setdefault((host, path), []).append(p)
    a = weight(list(hosts.values()), [total] * len(hosts))
    b = weight(list(paths.values()), [(sum(hosts[h]) + a * total) / (len(hosts[h]) + a) for h, _ in paths])
    out = {}
    for doc, host, path, p, _ in rows:
        host_rate = (sum(hosts[host]) - p + a * total) / (len(hosts[host]) - 1 + a)
        out[doc] = host_rate, (sum(paths[host, path]) - p + b * host_rate) / (len(paths[host, path]) - 1 + b)
    return out


def made_up_sites():
    rng, rows = random.Random(3), []
    for host, level, size in [("good", 0.8, 200), ("poor", 0.2, 200), ("mixed", 0.5, 200), ("tiny", 0.9, 2), (None, 0.5, 9)]:
        for k in range(size):
            lift = 0.15 if host == "mixed" and k % 2 else 0.0
            p = min(max(rng.gauss(level + lift, 0.1), 0.0), 1.0)
            rows.append((len(rows), host, "a" if k % 2 else None, p, 1))
    return rows


def test_rates_equal_plain_python_and_sparse_sites_lean_on_the_corpus(spark):
    rows = made_up_sites()
    found = {r.doc_id: r for r in score_sites(spark.createDataFrame(rows, SCHEMA).drop("n")).collect()}
    want = expected(rows)
    for doc, rates in want.items():
        assert (found[doc].host_rate, found[doc].path_rate) == pytest.approx(rates, abs=1e-9)
    rate = {host: found[next(r[0] for r in rows if r[1] == host)].path_rate for host in ("good", "poor", "tiny")}
    assert rate["poor"] < 0.3 and rate["good"] > 0.7 and rate["tiny"] < 0.9


def test_even_probabilities_still_tell_hosts_apart(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.expr("cast(id % 20 as string) host"),
                                    F.lit("x").alias("path"), F.expr("if(id % 2 = 0, 0.55, 0.45) p"))
    rates = score_sites(docs.withColumn("p", F.col("p").cast("double"))).agg(F.min("path_rate"), F.max("path_rate")).first()
    assert rates[0] < 0.46 and rates[1] > 0.54
    assert score_sites(docs.limit(0)).collect() == []
