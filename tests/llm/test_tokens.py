"""Test tokenization, token files and sequence packing against full-text tokenizer output."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statloom.llm import jobs, tokens
from statloom.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from statloom.llm.token_files import TokenLayout, read_token_files, write_token_files
from statloom.llm.tokens import FragmentEncoder, BroadcastTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_corpus_df,
    crc,
    documents,
    preserves_conflicting_columns,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!aZ7é× \u0085 　\x1c日😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
    "é",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text, eos_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture(scope="module")
def encoder():
    return FragmentEncoder(Path(get_tokenizer_path()).read_text())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.encode(pa.array(texts, pa.string()), 2).to_pylist() == [
        encode(text, 2) for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 10)
    for text in ("one two three", "three four", "one four"):
        assert encoder.encode(pa.array([text]), 0).to_pylist() == [encode(text, 0)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    text = "Hello,  World. It's fine"
    expected = (
        Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    )
    assert FragmentEncoder(Path(tokenizer_path).read_text()).encode(
        pa.array([text]), 1
    ).to_pylist() == [[*expected, 1]]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_use_requested_parquet_layout(
    spark, tmp_path, sample, encoding, stored_as
):
    layout = TokenLayout(encoding, row_group_bytes=100_000, page_bytes=20_000)
    corpus_df = create_corpus_df(spark, sample.text[:300])
    write_token_files(
        corpus_df,
        str(tmp_path / "out"),
        BroadcastTokenizer(spark, get_tokenizer_path(), 0),
        layout=layout,
    )
    footers = [
        pq.ParquetFile(path).metadata
        for path in (tmp_path / "out/tokens").glob("*.parquet")
    ]
    column_chunks = [
        footer.row_group(n).column(footer.num_columns - 1)
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert len(column_chunks) > len(footers) and stored_as in column_chunks[0].encodings
    assert all(
        chunk.has_offset_index and chunk.has_column_index for chunk in column_chunks
    )
    lengths_df = (
        read_token_files(spark, str(tmp_path / "out"))
        .filter("doc_id = 7")
        .select("n_tokens")
    )
    assert "array<int>" not in get_executed_plan(
        lengths_df
    ) and "EqualTo(doc_id,7)" in get_executed_plan(lengths_df)


def test_token_files_round_trip_edge_case_documents(
    spark, tmp_path, encode, any_slicing
):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a tie"),
        (20, "a tie"),
        (20, "b tie"),
        (None, "no id"),
    ]
    tokenizer = BroadcastTokenizer(spark, get_tokenizer_path(), 0)
    corpus_df = add_conflicting_columns(
        documents(spark, input_rows[::-1]), "tokens", "start"
    )
    write_token_files(
        corpus_df, str(tmp_path / "out"), tokenizer, metadata=["a.b", "tokens"]
    )
    actual = collect_sorted(read_token_files(spark, str(tmp_path / "out")), "start")
    assert [(row.doc_id, row.tokens, row["a.b"]) for row in actual] == [
        (doc_id, encode(text, 0), "mine") for doc_id, text in input_rows
    ]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(row.tokens) for row in actual]
    ).tolist()


def test_empty_corpus_produces_no_tokens_or_chunks(spark, tmp_path):
    write_token_files(
        create_corpus_df(spark, []),
        str(tmp_path / "out"),
        BroadcastTokenizer(spark, get_tokenizer_path(), 0),
    )
    assert (
        read_token_files(spark, str(tmp_path / "out")).count()
        == jobs.pack_documents(create_corpus_df(spark, [])).count()
        == 0
    )


def test_stored_token_index_matches_reference_on_sample(
    spark, data_dir, sample, encode
):
    token_ids = [encode(text, 0) for text in sample.text]
    starts = np.cumsum([0, *map(len, token_ids)]).tolist()
    expected = list(
        zip(sample.doc_id, starts, map(len, token_ids), map(crc, token_ids))
    )
    assert rows(jobs.stored_token_index(spark, data_dir)) == expected


@given(st.lists(st.integers(0, 10), max_size=40))
def test_best_fit_selects_fullest_bin_with_enough_capacity(sizes):
    bin_loads = defaultdict(int)
    for size, bin_id, offset in zip(sizes, *best_fit(sizes, 10)):
        assert (
            offset
            == max(
                (load for load in bin_loads.values() if load + size <= 10), default=0
            )
            == bin_loads[bin_id]
        )
        bin_loads[bin_id] += size


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packed_chunks_match_reference_on_sample(spark, data_dir, sample, encode):
    packed_rows = jobs.packed_pieces(spark, data_dir).collect()
    expected = []
    for doc_id, text in zip(sample.doc_id, sample.text):
        token_ids = encode(text, 2)
        boundaries = [0, *range(len(token_ids), 0, -1024)[::-1]]
        expected += [
            (doc_id, n, a, b - a, crc(token_ids[a:b]))
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert sorted(row[:5] for row in packed_rows) == expected
    assert count_gapless_sequences(packed_rows, 1024) <= 1.01 * math.ceil(
        sum(row.length for row in packed_rows) / 1024
    )


def test_packed_sequences_round_trip_edge_case_documents(spark, encode):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    chunks_df = tokenize_and_chunk(
        add_conflicting_columns(documents(spark, input_rows)),
        BroadcastTokenizer(spark, get_tokenizer_path(), 2),
        64,
    )
    packed_df = pack_chunks(chunks_df, 64)
    sequences = {
        row.sequence_id: row.tokens for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in collect_sorted(packed_df, "piece"):
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == {doc_id: encode(text, 2) for doc_id, text in input_rows}


def test_residual_bins_merge_hierarchically_regardless_of_partitioning(spark):
    chunks_df = spark.range(600).select(
        F.col("id").alias("doc_id"), (F.col("id") * 37 % 30 + 1).alias("length")
    )
    options = {"capacity": 100, "keys": ["doc_id"], "group_items": 24, "fan_in": 5}
    packed_rows, repartitioned_rows = (
        pack_chunks(df, **options).collect()
        for df in (chunks_df, chunks_df.repartition(3))
    )
    assert sorted(packed_rows) == sorted(repartitioned_rows)
    assert count_gapless_sequences(packed_rows, 100) <= 97
    assert (
        count_gapless_sequences(
            pack_chunks(chunks_df, nearly_full=0, **options).collect(), 100
        )
        > 100
    )


def test_packs_duplicate_and_null_chunks_and_rejects_oversized_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 6)] * 3 + [(None, None, 4), (2, 0, None)],
        "doc_id int, piece int, length int",
    )
    packed_rows = pack_chunks(
        add_conflicting_columns(chunks_df, "offset", "item"), 10
    ).collect()
    assert (
        len(packed_rows) == 5
        and count_gapless_sequences(packed_rows, 10) == 3
        and preserves_conflicting_columns(packed_rows)
    )
    with pytest.raises(ValueError, match="do not fit"):
        pack_chunks(chunks_df, 5)
