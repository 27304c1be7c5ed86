"""Test that rows with a hot key are spread across groups and still produce correct results."""

from collections import Counter

from pyspark.sql import functions as F

from statloom.llm import mixing, packing, substrings
from statloom.llm.crowds import number_hot_key_rows
from statloom.llm.token_files import read_token_files, write_token_files
from statloom.llm.tokens import BroadcastTokenizer
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.llm.test_tokens import count_gapless_sequences
from tests.support import settings

DUPLICATE_DOCS = [(None, generate_text(0, 30))] * 400


def spy_on_first_argument(monkeypatch, module, func_name: str) -> list:
    """Patch a module's function and return a list that records the first argument of each subsequent call."""
    captured_args = []
    original_func = getattr(module, func_name)

    def spy(first_arg, *args, **kwargs):
        captured_args.append(first_arg)
        return original_func(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return captured_args


def max_group_size(df, column: str) -> int:
    return df.groupBy(column).count().agg(F.max("count")).first()[0]


def test_only_hot_key_rows_are_numbered(spark, any_slicing):
    input_rows = [
        (None, "b"),
        (None, "a"),
        (None, "a"),
        (1, "y"),
        (1, "x"),
        (1, "z"),
        (2, "u"),
        (2, "v"),
    ]
    actual = number_hot_key_rows(
        add_conflicting_columns(documents(spark, input_rows), "key", "row"),
        "doc_id",
        ["text"],
        "n",
        2,
    ).collect()
    expected_numbers = [2, 0, 1, 1, 0, 2, None, None]
    assert Counter((row[:2], row.n) for row in actual) == Counter(
        zip(input_rows, expected_numbers)
    ) and preserves_conflicting_columns(actual)


def test_hot_key_is_spread_across_substring_blocks(spark, monkeypatch):
    block_dfs = spy_on_first_argument(monkeypatch, substrings, "group_evenly")
    actual = substrings.remove_duplicate_substrings(
        documents(spark, DUPLICATE_DOCS), block_bytes=10_000
    ).collect()
    assert Counter(row.n_removed for row in actual) == {0: 1, 30: 399}
    assert max_group_size(block_dfs[0], "block") < 80


def test_hot_key_is_spread_across_mixing_shards(spark, monkeypatch):
    shard_dfs = spy_on_first_argument(monkeypatch, mixing, "_plan_shards")
    skewed_df = add_conflicting_columns(documents(spark, DUPLICATE_DOCS), "source")
    actual = mixing.plan_mix(
        skewed_df, {"mine": 1}, volume=0.5, shard_rows=50
    ).collect()
    assert (
        len(actual) == 400
        and sum(row.taken for row in actual) == 200 * 30
        and preserves_conflicting_columns(actual)
    )
    assert max(row.words for row in shard_dfs[0].collect()) < 80 * 30


def test_hot_key_is_spread_across_packing_groups(spark, monkeypatch):
    item_dfs = spy_on_first_argument(monkeypatch, packing, "_pack_round")
    chunks_df = documents(spark, DUPLICATE_DOCS).withColumns(
        {"piece": F.lit(0), "length": F.lit(50)}
    )
    packed = packing.pack_chunks(chunks_df, 100, group_items=50).collect()
    assert len(packed) == 400 and count_gapless_sequences(packed, 100) == 200
    assert max_group_size(item_dfs[0], "group") < 80


def test_hot_key_is_spread_across_token_files(spark, tmp_path):
    skewed_df = documents(spark, DUPLICATE_DOCS).repartition(8)
    output_dir = str(tmp_path / "out")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            skewed_df, output_dir, BroadcastTokenizer(spark, get_tokenizer_path(), 0)
        )
    actual = read_token_files(spark, output_dir).collect()
    assert sorted(row.start for row in actual) == [
        n * actual[0].n_tokens for n in range(400)
    ]
    assert max_group_size(spark.read.parquet(f"{output_dir}/tokens"), "shard") <= 150
