"""Near-duplicate document detection using the Hamming distance between 64-bit SimHash fingerprints.

For a maximum distance of ``k``, each fingerprint is split into only ``k // 2 + 1`` segments, so two fingerprints within
that distance have a segment that differs by at most one bit. Each segment is indexed once per bit with that bit masked
out, which gives such segments a common join key. Fingerprints are self-joined on these 64 deletion variants, and the
distance of each candidate pair is verified. There are no false negatives, and the join keys are longer and more
selective than those of ``k + 1`` exact segments.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import ColumnLike, quoted
from statloom.llm.buckets import (
    compare_tiles,
    find_skewed_buckets,
    pair_across_blocks,
    pair_within_blocks,
)
from statloom.llm.components import LINK_SCHEMA, UnionFind, connected_components
from statloom.llm.ragged import lengths_to_segment_ids, concat_ranges
from statloom.llm.words import MEGABYTE, WordBatch, map_texts
from statloom.operators.joins import lookup
from statloom.plans.lineage import truncate_lineage
from statloom.plans.placement import task_count

FINGERPRINT_BITS = 64
HASH_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_indices = lengths_to_segment_ids(n_shingles)
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    shingles = words.phrases(
        shingle_starts,
        np.minimum(shingle_starts + shingle_words, words.offsets[1:][doc_indices]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(shingle_starts),
    )
    # A histogram of byte values needs an eighth of the passes required to count each bit separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
        ).view("<i8")
    )


def fingerprint(text: ColumnLike, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text as a bigint: the bitwise majority of the XXH64 hashes of its word shingles.

    ASCII letters are lowercased first, and tied bits are set to 0. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text,
        "bigint",
        MEGABYTE,
    )


def variant_masks(max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per bit, selecting the other bits in that bit's segment."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must lie between 0 and {FINGERPRINT_BITS - 1}.")
    segments = np.array_split(
        np.uint64(1) << np.arange(FINGERPRINT_BITS, dtype=np.uint64),
        max_distance // 2 + 1,
    )
    return (
        np.concatenate([bits.sum() ^ bits for bits in segments]).view(np.int64).tolist()
    )


def _link_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs in all tiles at once, adjacent rows first, and return a spanning forest of the matches."""
    fingerprints = rows["node"].to_numpy().view(np.uint64)
    union_find = UnionFind(rows["node"].to_numpy())
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    active, gap = np.arange(len(rows)), 1
    while len(active := active[active + gap < tile_ends[active]]):
        matched = active[
            np.bitwise_count(fingerprints[active] ^ fingerprints[active + gap])
            <= max_distance
        ]
        union_find.link(matched, matched + gap)
        gap += 1
    return union_find.stars()


def _find_components(
    distinct_df: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Find the connected components of distinct fingerprints, using each fingerprint as its ``node`` id.

    Skewed variant buckets are first compared only within blocks. This connects the cluster that causes the skew, so the
    cross-block comparison can skip all pairs inside that cluster.
    """
    masks = F.lit(np.array(variant_masks(max_distance), np.int64))
    verify_pairs = partial(_link_tiles, max_distance=max_distance)

    def explode_variants(nodes_df: DataFrame) -> DataFrame:
        exploded_df = nodes_df.select(
            "*", F.posexplode(masks).alias("wildcard", "mask")
        )
        return exploded_df.selectExpr(
            *nodes_df.columns, "xxhash64(wildcard, node & mask) AS variant"
        )

    skewed_buckets_df = find_skewed_buckets(
        explode_variants(distinct_df), ["variant"], block_rows
    )
    within_block_df = pair_within_blocks(
        explode_variants(distinct_df), skewed_buckets_df, ["variant"], block_rows
    )
    components_df = connected_components(
        compare_tiles(within_block_df, ["variant"], verify_pairs, LINK_SCHEMA)
    )
    if skewed_buckets_df.isEmpty():
        return components_df
    labelled_df = distinct_df.join(components_df, "node", "left").selectExpr(
        "*", "coalesce(component, node) AS clique"
    )
    skewed_rows_df = lookup(
        explode_variants(labelled_df.drop("component")),
        skewed_buckets_df,
        "variant",
        "semi",
        is_scan=True,
    )
    cross_block_df = pair_across_blocks(
        skewed_rows_df, skewed_buckets_df, ["variant"], block_rows
    )
    return connected_components(
        components_df.union(
            compare_tiles(cross_block_df, ["variant"], verify_pairs, LINK_SCHEMA)
        )
    )


def _representative_sort_key() -> Column:
    return F.expr("struct(key IS NULL AS lacks_key, bigint(key) AS key, node)")


def _find_representatives(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Map each fingerprint in a multi-row component to the component's first row in sort order, as ``leader``."""
    min_keys_df = fingerprints_df.groupBy("node").agg(
        F.min("key").alias("key"), F.count("*").alias("n_rows")
    )
    # These narrow rows are about to be exploded 64-fold, so AQE must not coalesce their partitions.
    distinct_df = truncate_lineage(
        min_keys_df.repartition(task_count(fingerprints_df.sparkSession), "node")
    )
    joined_df = distinct_df.join(
        _find_components(distinct_df.select("node"), max_distance, block_rows),
        "node",
        "left",
    )
    components_df = joined_df.withColumn("component", F.coalesce("component", "node"))
    representatives_df = components_df.groupBy("component").agg(
        F.min(_representative_sort_key()).alias("leader"), F.sum("n_rows").alias("size")
    )
    return lookup(
        components_df,
        representatives_df.filter("size > 1").drop("size"),
        "component",
        "inner",
    ).select("node", "leader")


def fingerprint_components(
    fingerprints_df: DataFrame,
    max_distance: int = 4,
    key: str = "doc_id",
    block_rows: int = 2_048,
) -> DataFrame:
    """Assign rows with an integer key and a ``fingerprint`` to connected components of near-duplicates.

    Returns both columns along with ``component_id``, the smallest key in the component, and ``is_first``, which flags
    the rows with that key and, among those, the smallest fingerprint. Fingerprints are deduplicated before the join,
    but every input row is returned, including duplicates. Rows are connected only by fingerprint, never by a shared
    key. Null keys sort last.
    """
    fingerprints_df = truncate_lineage(
        fingerprints_df.select(key, "fingerprint").toDF("key", "node")
    )
    joined_df = lookup(
        fingerprints_df,
        _find_representatives(fingerprints_df, max_distance, block_rows),
        "node",
    )
    representative = F.coalesce("leader", _representative_sort_key())
    return joined_df.select(
        "key",
        "node",
        representative["key"],
        representative == _representative_sort_key(),
    ).toDF(key, "fingerprint", "component_id", "is_first")


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Fingerprint the documents and apply :func:`fingerprint_components`. Texts with no words share one component."""
    fingerprints_df = documents.select(
        key, fingerprint(text, shingle_words).alias("fingerprint")
    )
    return fingerprint_components(fingerprints_df, max_distance, key)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component: the first when ordered by key (nulls last), fingerprint and text.

    Texts are re-read and shuffled only to break ties among rows that share a key with a retained row.
    """
    components_df = simhash_components(
        documents, shingle_words, max_distance, key, text
    )
    components_df = components_df.select(key, "fingerprint", "is_first").toDF(
        "key", "fingerprint", "is_first"
    )
    key_stats_df = components_df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.bool_or("is_first").alias("leads")
    )
    flagged_keys_df = truncate_lineage(key_stats_df.filter("n_rows > 1 OR NOT leads"))
    unambiguous_df = lookup(
        documents, flagged_keys_df, {key: "key"}, "anti", match_nulls=True, is_scan=True
    )
    if flagged_keys_df.filter("leads").isEmpty():
        return unambiguous_df
    duplicate_key_df = lookup(
        documents,
        flagged_keys_df.filter("leads"),
        {key: "key"},
        "semi",
        match_nulls=True,
        is_scan=True,
    )
    candidates_df = duplicate_key_df.select(
        key, fingerprint(text, shingle_words), F.struct("*")
    ).toDF("key", "fingerprint", "row")
    representatives_df = lookup(
        candidates_df,
        components_df.filter("is_first").distinct(),
        ["key", "fingerprint"],
        "semi",
        match_nulls=True,
    )
    deduplicated_df = representatives_df.groupBy("fingerprint").agg(
        F.min_by("row", F.struct(f"row.{quoted(text)}")).alias("row")
    )
    return unambiguous_df.union(deduplicated_df.select("row.*"))
