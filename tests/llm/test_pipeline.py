"""Test each stage of the corpus pipeline on the output of the previous stage."""

from collections import Counter
from itertools import groupby

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    collect_sorted,
    generate_text,
    split,
    table,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.llm.test_simhash import reference_clusters, reference_fingerprint
from tests.llm.test_substrings import reference_retained_words


def test_each_stage_produces_expected_output(spark, tiny_dir, tmp_path):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    # Add two synthetic documents with no detectable language.
    docs_df = docs_df.union(
        spark.createDataFrame(
            [(900, None, None, None, None), (901, "1 2 3", "en", "src0", 5)],
            docs_df.schema,
        )
    )
    results = [collect_sorted(docs_df)]
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, tiny_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(collect_sorted(docs_df))
    input_rows, filtered, deduped, substring_deduped, mixed, packed = results

    assert (
        {row for row in input_rows if len(split(row.text)) >= 10}
        <= set(filtered)
        <= set(input_rows[:-2])
    )
    cluster_ids = reference_clusters(
        [reference_fingerprint(row.text) for row in filtered]
    )
    assert deduped == [filtered[root] for root in sorted(set(cluster_ids))] != filtered
    retained_words = zip(
        deduped, reference_retained_words([row.text for row in deduped], 20)
    )
    assert [(row.doc_id, split(row.text)) for row in substring_deduped] == [
        (row.doc_id, words) for row, words in retained_words if words
    ]
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    assert set(mixed) < set(substring_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert [row.doc_id for row in packed if row.piece == 0] == [
        row.doc_id for row in mixed
    ]


def test_handles_empty_corpus(spark, tiny_dir, tmp_path):
    spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    long_text = generate_text(1, 300_000, 10**6)
    short_text = generate_text(2, 100)
    input_rows = [
        (1, long_text, "en", None, None),
        (2, short_text, None, None, 0),
        (2, short_text, None, None, 0),
        (None, short_text, "en", None, 1),
    ]
    input_rows += [(3, None, "en", "a", None), (4, "", None, "a", 0)]
    docs_df = table(
        spark,
        input_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    add_conflicting_columns(
        docs_df, "score", "n_words", "size", "tokens"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokens_by_doc = {
        doc_id: [token for row in doc_chunks for token in row.tokens]
        for doc_id, doc_chunks in groupby(chunks, lambda row: row.doc_id)
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == {1: long_text, 2: short_text}
