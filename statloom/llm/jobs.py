"""Jobs that run each corpus operator on the tables in a data directory and return a result small enough to inspect."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import chat, quality
from statloom.llm.embeddings import embedding_components
from statloom.llm.kneser_ney import fit_kneser_ney
from statloom.llm.language import fit_language_classifier
from statloom.llm.mixing import plan_mix, get_source_names
from statloom.llm.packing import tokenize_and_chunk, pack_chunks
from statloom.llm.simhash import simhash_components
from statloom.llm.substrings import remove_duplicate_substrings
from statloom.llm.token_files import read_token_files, write_token_files
from statloom.llm.tokens import BroadcastTokenizer, token_checksum
from statloom.llm.words import set_default_arrow_batch_size, split_words
from statloom.operators.joins import join
from statloom.plans.lineage import truncate_lineage, new_scratch_path
from statloom.plans.placement import ensure_parallelism
from statloom.sources.catalog import load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
SEQUENCE_END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _tokenizer(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> BroadcastTokenizer:
    set_default_arrow_batch_size(spark)
    return BroadcastTokenizer(
        spark,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id,
    )


def _is_held_out(n_folds: int, fold: int = 2) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def stored_token_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents as token files, and read back each one's start offset, token count and token checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer = _tokenizer(spark, tokenizer_file, end_id)
    write_token_files(
        _load_documents(spark, data_dir), folder, tokenizer, metadata=["lang", "source"]
    )
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", token_checksum("tokens").alias("ids_crc32")
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    components = simhash_components(
        ensure_parallelism(_load_documents(spark, data_dir)),
        shingle_words,
        max_distance,
    )
    return components.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Return the spans of each document that duplicate an earlier passage, and a digest of the remaining words."""
    deduplicated = remove_duplicate_substrings(
        _load_documents(spark, data_dir).select("doc_id", "text"), window
    )
    digest = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training text, with the spans covered by the loss mask."""
    return chat.format_chats(
        load_table(spark, data_dir, "conversations"), chat.text_parts("text")
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, and compute digests of their parsed turns and of the text under the loss mask.

    Unlike formatting, a digest needs the whole conversation in one row, so multi-segment conversations are aggregated.
    """
    segments = chat.format_chats(conversations, chat.text_parts("text"))
    lines = F.transform(
        chat.parse_turns("text"),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    segment_loss_text = F.array_join(chat.extract_spans("text", "loss_spans"), "")
    parsed_segment = F.struct(
        "segment", lines.alias("lines"), segment_loss_text.alias("loss")
    )
    n_chars = F.length("text")
    single_segment = segments.filter("is_whole").select(
        "conv_id", F.array(parsed_segment), n_chars, "expanded_tokens"
    )
    grouped = segments.filter("NOT is_whole").groupBy("conv_id")
    multi_segment = grouped.agg(
        F.sort_array(F.collect_list(parsed_segment)),
        F.sum(n_chars),
        F.sum("expanded_tokens"),
    )
    combined = single_segment.union(multi_segment).toDF(
        "conv_id", "segments", "formatted_chars", "expanded_tokens"
    )
    turns = F.flatten("segments.lines")
    loss_text = F.array_join("segments.loss", "")
    return combined.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "expanded_tokens",
    )


def _chunk_documents(documents: DataFrame, tokenizer_file: str | None) -> DataFrame:
    tokenizer = _tokenizer(documents.sparkSession, tokenizer_file, SEQUENCE_END_ID)
    return tokenize_and_chunk(ensure_parallelism(documents), tokenizer, SEQUENCE_TOKENS)


def pack_documents(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk with its tokens and position in a training sequence."""
    return pack_chunks(_chunk_documents(documents, tokenizer_file), SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 1,024-token training sequences, with its token checksum."""
    return pack_chunks(
        _chunk_documents(_load_documents(spark, data_dir), tokenizer_file).drop(
            "tokens"
        ),
        SEQUENCE_TOKENS,
    )


def document_perplexities(
    spark: SparkSession, data_dir: str, order: int = 3, folder: str | None = None
) -> DataFrame:
    """Score every document with a Kneser-Ney model, holding out one seventh of them from training."""
    documents = ensure_parallelism(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )
    held_out = _is_held_out(7)
    model = fit_kneser_ney(
        documents.filter(~held_out),
        folder or new_scratch_path(spark, "kneser-ney"),
        order,
    )
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a string-kernel classifier, holding out a quarter from training."""
    documents = _load_documents(spark, data_dir)
    held_out = _is_held_out(4)
    classifier = fit_language_classifier(documents.filter(~held_out))
    predictions = classifier.predict(
        ensure_parallelism(documents.select("doc_id", "text"))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def assign_cyclic_weights(documents: DataFrame) -> dict[str | None, int]:
    """Assign the repeating weights 5, 2, 1 to the sources in name order."""
    return dict(zip(get_source_names(documents), cycle(SOURCE_WEIGHTS)))


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    documents = _load_documents(spark, data_dir)
    plan = plan_mix(documents, assign_cyclic_weights(documents), seed=seed)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Count each vector's near duplicates with the same label, and flag one vector per cluster to keep."""
    return embedding_components(
        load_table(spark, data_dir, "embeddings"), threshold, within=["label"]
    )


def document_quality(
    spark: SparkSession, data_dir: str, max_false_rejection: float = 0.05
) -> DataFrame:
    """Return each document's quality signals and filter decision, with per-language thresholds calibrated on labels."""
    with_signals = quality.with_quality_signals(
        _load_documents(spark, data_dir).select("doc_id", "lang", "text")
    )
    signals = truncate_lineage(with_signals.drop("text"))
    labels = (
        load_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    holdout = join(signals, labels, "doc_id")
    calibration = quality.calibrate(
        holdout, "is_good", "lang", max_false_rejection=max_false_rejection
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    decisions = quality.with_quality_decision(signals, calibration, "lang")
    return decisions.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


JOBS = (
    document_quality,
    document_languages,
    document_perplexities,
    near_duplicate_documents,
    near_duplicate_embeddings,
    repeated_passages,
    source_mix,
    formatted_conversations,
    stored_token_index,
    packed_pieces,
)
