"""Connected components of a graph given as edges between integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import lookup
from statloom.plans.lineage import truncate_lineage

LINK_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Union-find over the rows of a batch. Rows with the same node ID start in the same set."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._slots = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the sets of each pair of corresponding left and right rows."""
        left = self._slots[left_rows]
        right = self._slots[right_rows]
        while len(unmerged := np.flatnonzero(self._roots[left] != self._roots[right])):
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def parents(self) -> np.ndarray:
        """Return the smallest node ID in each row's set."""
        return self._nodes[self._roots[self._slots]]

    def stars(self) -> pa.RecordBatch:
        """Return a minimal spanning forest of stars: one edge from each non-root node to the smallest in its set."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.record_batch(
            {
                "node": self._nodes[non_roots],
                "parent": self._nodes[self._roots[non_roots]],
            }
        )


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    union_find = UnionFind(
        np.concatenate([table["node"].to_numpy(), table["parent"].to_numpy()])
    )
    union_find.link(np.arange(len(table)), np.arange(len(table)) + len(table))
    return union_find.stars()


def connected_components(links: DataFrame, batch_links: int = 250_000) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``links`` to the smallest node ID in its ``component``.

    The smallest node of each component is omitted from the result.

    Each iteration contracts batches of about ``batch_links`` edges into stars, then redirects every edge to its
    grandparent (pointer jumping). This halves all path lengths and never adds edges, so long chains converge in
    logarithmically many iterations. Edges are partitioned by their larger endpoint, so the root of a giant component
    does not become a hot key.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_links:
                yield _contract_to_stars(buffer)
                # Carry the last edge over to the next batch, where its node may have more edges.
                buffer = [batch[-1:]]
        if buffer:
            yield _contract_to_stars(buffer)

    endpoints = links.select(
        F.greatest(*links.columns).cast("bigint"),
        F.least(*links.columns).cast("bigint"),
    )
    edges = endpoints.toDF("node", "parent").filter("node <> parent")
    while True:
        stars = truncate_lineage(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract_partition, LINK_SCHEMA)
        )
        parents = stars.groupBy("node").agg(F.min("parent").alias("component"))
        with_grandparents = lookup(stars, parents, {"parent": "node"})
        is_unresolved = (F.count("component") > 0) | (
            F.min("parent") != F.max("parent")
        )
        if (
            not with_grandparents.groupBy("node")
            .agg(is_unresolved.alias("is_open"))
            .filter("is_open")
            .count()
        ):
            return parents
        edges = with_grandparents.selectExpr(
            "node", "coalesce(component, parent) AS parent"
        )
