"""Test candidate pair generation across the tiles of a bucket."""

import itertools
from collections import Counter, defaultdict

from statloom.llm.buckets import find_skewed_buckets, pair_across_blocks


def test_each_pair_is_generated_once_except_within_largest_clique(spark):
    clique_expr = "CASE WHEN id < 200 THEN 1 WHEN id < 208 THEN 2 END AS clique"
    members_df = spark.range(220).selectExpr(
        "id AS node", "int(id >= 215) AS bucket", clique_expr
    )
    paired_df = pair_across_blocks(
        members_df, find_skewed_buckets(members_df, ["bucket"], 10), ["bucket"], 10
    )
    tiles = defaultdict(list)
    for row in sorted(paired_df.collect()):
        tiles[row.bucket, frozenset((row.block, row.partner))].append(row)
    pairs = (
        pair for tile in tiles.values() for pair in itertools.combinations(tile, 2)
    )
    pair_counts = Counter((a.node, b.node) for a, b in pairs if a.partner == b.block)
    assert pair_counts == {
        (a, b): 1
        for a, b in itertools.combinations(range(220), 2)
        if b >= 200 and (a < 215) == (b < 215)
    }
    assert (
        max(map(len, tiles.values())) < 40 and sum(map(len, tiles.values())) < 4 * 220
    )
