"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrow_text import lean
from basketlake.session import materialize


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges ``a``-``b`` and the smallest node of each one's component."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        lower = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], lower)
        np.minimum.at(root, root[b], lower)
        root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(k).to_numpy() for k in (0, 1))
        nodes, roots = union_find(a, b)
        apart = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(roots[apart])], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Batches of edges are first thinned to a star per local component. Then every node's neighbours
    are linked to its smallest neighbour, in turns over larger and over smaller neighbours, until
    only stars are left. Each turn is a grouped minimum and a join, written to the shared folder.
    """
    edges = materialize(edges.select("a", "b").filter("a != b")
                        .mapInArrow(lean(_forest), "a bigint, b bigint").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.filter("a != b").distinct(), "edges")
        # Every edge now leads from a node to a smaller one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = materialize(small.unionByName(least.select("a", F.col("m").alias("b")))
                            .filter("a != b").distinct(), "edges")
        # Stars only: no node that others lead to leads on, and each node leads to one.
        if small.join(small.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and \
                small.groupBy("a").count().filter("count > 1").isEmpty():
            break
        edges = small
    roots = small.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return small.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
