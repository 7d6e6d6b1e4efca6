import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from theftmart.llm.arrays import SortedHashIndex, iter_batch_slices
from theftmart.llm.texts import TextBlock, get_string_buffers, to_string_array

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)
HASHES = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9))


@hypothesis_settings
@given(st.lists(st.text("aAéÉß1 .\n \0🚲", max_size=12)))
def test_words_are_tokenized_and_hashed_case_insensitively(texts):
    block = TextBlock(texts)
    word_spans = block.words()
    expected = [word.lower() for text in texts for word in re.findall(r"\S+", text)]
    hashes = block.caseless_hasher()(word_spans.starts, word_spans.ends).tolist()
    assert word_spans.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@hypothesis_settings
@given(HASHES, HASHES)
def test_sorted_hash_index_matches_list_lookup(keys, probe_keys):
    index = SortedHashIndex(np.array(keys, np.uint64))
    sorted_keys = sorted(set(keys))
    expected = [
        sorted_keys.index(key) if key in keys else len(sorted_keys)
        for key in keys + probe_keys
    ]
    assert index.find(np.array(keys + probe_keys, np.uint64)).tolist() == expected


def test_oversized_item_gets_its_own_batch():
    assert list(iter_batch_slices(np.array([2, 3, 9, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_sliced_string_array_round_trips_through_buffers():
    strings = pa.array(["skip", "é", "", "ab"])[1:]
    assert to_string_array(*get_string_buffers(strings)).equals(strings)
