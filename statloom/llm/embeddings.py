"""Near-duplicate embedding detection by cosine similarity, using spherical-cap filters and float64 verification.

Identical vectors are deduplicated into one weighted vector, and each distinct vector is list-decoded to its filters.
The self-join on filters runs twice: first on compact sketches, which rules out most vectors, and then on the full
vectors of the remaining candidates. A pair is counted only in its first shared filter, and pairs are never shuffled:
each tile emits only link counts and a spanning forest. Dense clusters skip pairwise comparison: by the triangle
inequality, all vectors within half the threshold angle of the same centroid are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import all_of
from statloom.llm.buckets import compare_tiles, find_skewed_buckets, pair_across_blocks
from statloom.llm.cap_filters import Sketcher, design_filters, normalize_rows
from statloom.llm.components import UnionFind, connected_components
from statloom.llm.ragged import to_list_array, lengths_to_segment_ids, concat_ranges
from statloom.operators.joins import lookup
from statloom.plans.lineage import truncate_lineage

MIN_FILTERS = 128

_BUCKET_KEYS = ["scope", "filter"]
_VECTOR_KEYS = ["node", "mark"]
_LINK_RESULT_SCHEMA = "mark bigint, node bigint, parent bigint, n_links bigint"


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return normalize_rows(matrix)


def _iter_block_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """Yield the left and right row slices of each tile that contains at least one pair."""
    block = rows["block"].to_numpy()
    partner = rows["partner"].to_numpy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start > 1 and block[start] == partner[start]:
            yield slice(start, end), slice(start, end)
        elif block[start] != block[end - 1]:
            middle = start + int(np.searchsorted(block[start:end], block[end - 1]))
            yield slice(start, middle), slice(middle, end)


def _verify_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, threshold: float
) -> pa.RecordBatch:
    unit_vectors = _to_unit_matrix(rows["vector"])
    weights = rows["weight"].to_numpy()
    earlier_filters = rows["earlier"].values.to_numpy()
    earlier_offsets = rows["earlier"].offsets.to_numpy()
    cliques = rows["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    forest = UnionFind(rows["node"].to_numpy())
    n_links = np.zeros(len(rows), np.int64)

    def is_already_counted(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that belong to the same clique or share an earlier filter."""
        all_idx = np.concatenate([left_idx, right_idx])
        lengths = earlier_offsets[all_idx + 1] - earlier_offsets[all_idx]
        filters, columns = np.unique(
            earlier_filters[concat_ranges(earlier_offsets[all_idx], lengths)],
            return_inverse=True,
        )
        membership = np.zeros((len(all_idx), len(filters)), np.float32)
        membership[lengths_to_segment_ids(lengths), columns] = 1
        in_same_clique = (cliques[left_idx, None] == cliques[right_idx]) & (
            cliques[right_idx] >= 0
        )
        return in_same_clique | (
            membership[: len(left_idx)] @ membership[len(left_idx) :].T > 0
        )

    for left, right in _iter_block_pairs(rows, offsets):
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if left == right:
            is_similar = np.triu(is_similar, 1)
        left_idx, right_idx = np.flatnonzero(is_similar.any(axis=1)), np.flatnonzero(
            is_similar.any(axis=0)
        )
        if len(left_idx):
            is_similar, left_idx, right_idx = (
                is_similar[left_idx][:, right_idx],
                left_idx + left.start,
                right_idx + right.start,
            )
            pair_left, pair_right = np.nonzero(
                is_similar & ~is_already_counted(left_idx, right_idx)
            )
            np.add.at(n_links, left_idx[pair_left], weights[right_idx[pair_right]])
            np.add.at(n_links, right_idx[pair_right], weights[left_idx[pair_left]])
            forest.link(left_idx[pair_left], right_idx[pair_right])
    result = {
        "mark": rows["mark"],
        "node": rows["node"],
        "parent": forest.parents(),
        "n_links": n_links,
    }
    return pa.record_batch(result).filter(n_links > 0)


def _explode_filter_memberships(decoded: DataFrame) -> DataFrame:
    """Explode to one row per vector and ``filter``, with the vector's preceding filters in ``earlier``."""
    memberships = decoded.select("*", F.posexplode("filters").alias("place", "filter"))
    return memberships.withColumn(
        "earlier", F.slice("filters", 1, F.col("place"))
    ).drop("filters", "place")


def _screen_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, sketcher: Sketcher
) -> pa.RecordBatch:
    sketches = rows["sketch"].flatten().to_numpy().reshape(len(rows), -1)
    is_candidate = np.zeros(len(rows), bool)
    for tile, _ in _iter_block_pairs(rows, offsets):
        is_candidate[tile] = (
            sketcher.may_be_near(sketches[tile], sketches[tile]).sum(axis=1) > 1
        )
    return rows.select(["node"]).filter(is_candidate)


def _find_candidate_nodes(
    decoded: DataFrame, skewed_buckets: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return the nodes that are in a skewed bucket or share a bucket with a similar sketch."""
    memberships = decoded.select(
        "node", "scope", "sketch", F.explode("filters").alias("filter")
    )
    skewed_rows, other_rows = (
        lookup(memberships, skewed_buckets, _BUCKET_KEYS, how, is_scan=True)
        for how in ("semi", "anti")
    )
    unsplit_buckets = other_rows.withColumns({"block": F.lit(0), "partner": F.lit(0)})
    screened = compare_tiles(
        unsplit_buckets,
        _BUCKET_KEYS,
        partial(_screen_tiles, sketcher=sketcher),
        "node bigint",
    )
    return screened.union(skewed_rows.select("node")).distinct()


def _with_cliques(
    decoded: DataFrame, skewed_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Add ``clique``, the id of a set of mutually linked vectors, or null.

    Each vector is assigned to the largest of its skewed buckets. The vectors within half the threshold angle of their
    bucket's centroid form a clique.
    """
    if skewed_buckets.isEmpty():
        return decoded.withColumn("clique", F.lit(None).cast("bigint"))

    def normalize(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_matrix(vectors)
        return to_list_array(
            unit_vectors.ravel(),
            np.arange(len(unit_vectors) + 1) * unit_vectors.shape[1],
        )

    skewed_rows = lookup(
        _explode_filter_memberships(decoded),
        skewed_buckets,
        _BUCKET_KEYS,
        "inner",
        is_scan=True,
    )
    assignments = skewed_rows.groupBy(*_VECTOR_KEYS).agg(
        F.max_by("filter", F.struct("n_members", "filter")).alias("filter")
    )
    unit_vector = F.arrow_udf(normalize, "array<double>")("vector").alias("unit")
    assigned = truncate_lineage(
        decoded.join(assignments, _VECTOR_KEYS).select(
            *_VECTOR_KEYS, *_BUCKET_KEYS, unit_vector
        )
    )
    dim_sums = (
        assigned.select(*_BUCKET_KEYS, F.posexplode("unit"))
        .groupBy(*_BUCKET_KEYS, "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = dim_sums.groupBy(*_BUCKET_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("centre"),
        F.expr("sqrt(sum(total * total))").alias("length"),
    )
    dot_product = F.expr(
        "aggregate(zip_with(unit, centre, (a, b) -> coalesce(a * b, 0)), 0D, (sum, term) -> sum + term)"
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9
    n_dims = dim_sums.agg(F.max("pos")).first()[0] + 1
    members = lookup(assigned, centroids, _BUCKET_KEYS, row_weight=n_dims).filter(
        dot_product > cos_half_angle * F.col("length")
    )
    cliques = members.select(*_VECTOR_KEYS, F.xxhash64(*_BUCKET_KEYS).alias("clique"))
    return truncate_lineage(decoded.join(cliques, _VECTOR_KEYS, "left"))


def _links_within_cliques(decoded: DataFrame) -> DataFrame:
    members = decoded.filter("clique IS NOT NULL")
    totals = members.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("weight").alias("total")
    )
    return lookup(members, totals, "clique").selectExpr(
        "mark", "node", "parent", "total - weight AS n_links"
    )


def _find_links(
    distinct_vectors: DataFrame,
    threshold: float,
    miss_chance: float,
    seed: int,
    bucket_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return partial link counts per vector and edges that preserve connectivity, as :data:`_LINK_RESULT_SCHEMA`."""
    scope_stats = distinct_vectors.groupBy("scope").agg(
        F.count("*").alias("n"), F.max(F.size("vector")).alias("dimensions")
    )
    max_scope_size, n_dims = (
        value or 0 for value in scope_stats.agg(F.max("n"), F.max("dimensions")).first()
    )
    filters = design_filters(
        n_dims,
        max(max_scope_size // bucket_rows, MIN_FILTERS),
        threshold,
        0.9 * miss_chance,
        seed,
    )
    sketcher = Sketcher.design(n_dims, threshold, 0.1 * miss_chance, seed)

    def decode(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_matrix(vectors)
        row_bounds = np.arange(len(vectors) + 1)
        (row_ids, filter_ids), sketches = filters.decode(
            unit_vectors
        ), sketcher.sketches(unit_vectors)
        lists = to_list_array(
            filter_ids, np.searchsorted(row_ids, row_bounds)
        ), to_list_array(sketches.ravel(), row_bounds * sketches.shape[1])
        return pa.StructArray.from_arrays(lists, ["filters", "sketch"])

    codes = F.arrow_udf(decode, "filters array<bigint>, sketch array<bigint>")(
        "vector"
    ).alias("codes")
    decoded = truncate_lineage(
        distinct_vectors.select(*_VECTOR_KEYS, "scope", codes).select(
            *_VECTOR_KEYS, "scope", "codes.*"
        )
    )
    skewed_buckets = find_skewed_buckets(
        _explode_filter_memberships(decoded), _BUCKET_KEYS, block_rows
    )
    candidates = decoded.join(
        _find_candidate_nodes(decoded, skewed_buckets, sketcher), "node"
    ).select(*_VECTOR_KEYS, "filters")
    vectors = lookup(
        distinct_vectors.drop("check"),
        candidates,
        _VECTOR_KEYS,
        "inner",
        row_weight=len(filters.directions),
    )
    vectors = _with_cliques(vectors, skewed_buckets, threshold)
    tiles = pair_across_blocks(
        _explode_filter_memberships(vectors), skewed_buckets, _BUCKET_KEYS, block_rows
    )
    verified = compare_tiles(
        tiles,
        _BUCKET_KEYS,
        partial(_verify_tiles, threshold=threshold),
        _LINK_RESULT_SCHEMA,
    )
    return truncate_lineage(verified.union(_links_within_cliques(vectors)))


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: Sequence[str] = (),
    miss_chance: float = 0.001,
    seed: int = 0,
    key: str = "vec_id",
    vector_col: str = "embedding",
    bucket_rows: int = 64,
    block_rows: int = 1_024,
) -> DataFrame:
    """Return each row's integer key, ``n_links``, ``component_id`` (the smallest reachable key) and ``kept`` flag.

    Rows are linked if their ``within`` columns are equal and their cosine similarity is at least ``threshold``. There
    are no false positives. A pair exactly at the threshold is missed with probability ``miss_chance``, a more similar
    pair less often, and an exact duplicate never. The number of filters scales with the table so that each holds about
    ``bucket_rows`` unrelated vectors.

    A row is never linked, and always kept, if its vector is null, empty or zero or has a null or non-finite element, or
    if its key or a ``within`` column is null. Vectors of different lengths are not linked. Duplicate rows are linked to
    each other and are kept or dropped together with their key.
    """
    if not (0 < threshold <= 1 and 0 < miss_chance < 1):
        raise ValueError(
            "The threshold and the chance of a miss must lie between 0 and 1."
        )
    is_valid = all_of(
        *(F.col(name).isNotNull() for name in (key, *within)),
        F.forall(vector_col, lambda value: F.abs(value) < float("inf")),
        F.exists(vector_col, lambda value: value != 0),
    )
    scope = F.xxhash64(F.size(vector_col), *within)
    # Two independent hashes identify a vector within its scope.
    vector_hashes = (
        F.when(is_valid, F.xxhash64(F.lit(salt), scope, vector_col))
        for salt in range(2)
    )
    hashed = embeddings.select(key, scope, vector_col, *vector_hashes).toDF(
        "id", "scope", "vector", "mark", "check"
    )
    grouped = hashed.filter("mark IS NOT NULL").groupBy(
        "scope", "vector", "mark", "check"
    )
    distinct_vectors = truncate_lineage(
        grouped.agg(
            F.min("id").cast("bigint").alias("node"), F.count("*").alias("weight")
        )
    )
    links = _find_links(
        distinct_vectors, threshold, miss_chance, seed, bucket_rows, block_rows
    )
    results = (
        distinct_vectors.join(
            links.groupBy(*_VECTOR_KEYS).agg(F.sum("n_links").alias("n")),
            _VECTOR_KEYS,
            "left",
        )
        .join(connected_components(links.select("node", "parent")), "node", "left")
        .selectExpr(
            "mark",
            "check",
            "coalesce(n, 0) + weight - 1 AS n_links",
            "coalesce(component, node) AS root",
        )
    )
    component_id = F.coalesce("root", F.col("id").cast("bigint"))
    return lookup(
        hashed.select("id", "mark", "check"), results, ["mark", "check"]
    ).select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
