"""Test word splitting, hashing and removal within a single task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm.ragged import iter_batch_slices
from statloom.llm.words import WordBatch
from tests.llm.support import split

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\x00é ", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_and_codes_map_one_to_one_to_words(texts):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    for word_ids in (words.hashes().tolist(), words.codes().tolist()):
        assert (
            len(set(word_ids))
            == len(set(expected))
            == len(set(zip(word_ids, expected)))
        )
    assert list(words.phrases(np.arange(len(words)), np.arange(len(words)) + 1)) == [
        word.encode() for word in expected
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.randoms())
def test_word_removal_preserves_remaining_words(texts, rng):
    words = WordBatch(pa.array(texts, pa.string()))
    removal_mask = np.array([rng.random() < 0.4 for _ in range(len(words))], bool)
    for text, filtered_text, start in zip(
        texts, words.texts_without(removal_mask).to_pylist(), words.offsets
    ):
        expected_words = [
            word
            for word, is_removed in zip(split(text), removal_mask[start:])
            if not is_removed
        ]
        assert split(filtered_text) == expected_words
        assert expected_words != split(text) or filtered_text == (text or "")


@given(st.lists(st.integers(0, 30), max_size=30), st.integers(1, 40))
def test_batch_slices_cover_input_and_split_at_size_limit(lengths, size_limit):
    batches = [
        lengths[batch_slice]
        for batch_slice in iter_batch_slices(np.array(lengths, int), size_limit)
    ]
    assert sum(batches, []) == lengths
    assert all(sum(batch[:-1]) < size_limit for batch in batches)
