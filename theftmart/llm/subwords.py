"""Subword tokenization that deduplicates words so each is encoded only once."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from theftmart.llm.arrays import iter_batch_slices
from theftmart.llm.texts import (
    CHUNK_BYTES,
    get_string_buffers,
    chunks,
    to_list_array,
    to_string_array,
)

# Bytes of text per word dictionary. Larger batches deduplicate better, so fewer words are encoded.
_SHARED_BYTES = 32 * 1024 * 1024
_CALL_BYTES = 4096

WordSplitter = Encode = Callable[[pa.Array], pa.ListArray]


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def dictionary_encode_words(
    texts: pa.Array, splitter: WordSplitter
) -> Iterator[tuple[pa.Array, list[tuple[slice, pa.ListArray]]]]:
    """Yield each batch's word dictionary with its (row slice, dictionary indices) chunks."""
    for batch in chunks(texts, _SHARED_BYTES):
        slices = list(chunks(texts[batch], 4 * CHUNK_BYTES))
        word_chunks = [splitter(texts[batch][chunk]) for chunk in slices]
        encoded = pa.chunked_array(
            [words.values for words in word_chunks]
        ).dictionary_encode()
        encoded = encoded.combine_chunks()
        offset = 0
        index_chunks = []
        for chunk, words in zip(slices, word_chunks):
            rows = slice(batch.start + chunk.start, batch.start + chunk.stop)
            indices = encoded.indices[offset : offset + len(words.values)]
            index_chunks.append(
                (rows, pa.ListArray.from_arrays(words.offsets, indices))
            )
            offset += len(words.values)
        del word_chunks
        # Otherwise Arrow retains the hash table's memory for the lifetime of the worker process.
        pa.default_memory_pool().release_unused()
        yield encoded.dictionary, index_chunks


def encode_by_word(
    texts: pa.Array, encoder: Encode
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Encode texts word by word, yielding (row slice, token ids) chunks.

    Each word keeps its leading whitespace. Splitting does not affect the ids as long as no subword
    contains a non-whitespace character followed by a space or newline.
    """
    for words, index_chunks in dictionary_encode_words(texts, _split_words):
        ids = encode_words(words, encoder)
        for rows, word_indices in index_chunks:
            yield rows, gather_token_ids(word_indices, ids)


def gather_token_ids(word_indices: pa.ListArray, ids: pa.ListArray) -> pa.ListArray:
    """Concatenate the token ``ids`` of the words in each row of ``word_indices``."""
    gathered = ids.take(word_indices.values)
    return to_list_array(
        gathered.offsets.to_numpy()[word_indices.offsets.to_numpy()], gathered.values
    )


def encode_words(words: pa.Array, encoder: Encode) -> pa.ListArray:
    """Apply ``encoder`` to the words in size-limited batches."""
    slices = iter_batch_slices(np.diff(get_string_buffers(words)[0]), CHUNK_BYTES)
    encoded = [encoder(words[batch]) for batch in slices]
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])


def _split_words(texts: pa.Array) -> pa.ListArray:
    offsets, data = get_string_buffers(texts)
    candidates = (
        np.flatnonzero(((data[3:] == 0x20) | (data[3:] == 0x0A)) & (data[2:-1] > 0x20))
        + 3
    )
    # Non-ASCII whitespace and the SentencePiece space symbol have UTF-8 lead bytes C2 or E1 to E3.
    ambiguous = (data[candidates - 2] == 0xC2) | (
        (data[candidates - 3] >= 0xE1) & (data[candidates - 3] <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~ambiguous]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(boundaries, offsets), to_string_array(boundaries, data)
    )


class ByteLevelEncoder:
    """Encodes words with a byte-level BPE tokenizer loaded from ``tokenizers`` JSON."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        splitter = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and not splitter.add_prefix_space
        )
        if not is_supported or not splitter.use_regex or tokenizer.normalizer:
            raise ValueError(
                "the tokenizer must be byte-level and must leave the text unchanged"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
        self._lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._lengths[token_id] = len(token.content.encode())

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of concatenated words, then split the ids by word using byte offsets."""
        offsets, data = get_string_buffers(words)
        boundaries = offsets[1:-1]
        # Words are safe to concatenate where a space follows a non-whitespace ASCII character.
        can_concat = (
            (data[boundaries] == 0x20)
            & (data[boundaries - 1] > 0x20)
            & (data[boundaries - 1] < 0x80)
        )
        can_concat &= np.diff(offsets[:-1] // _CALL_BYTES) == 0
        runs = to_string_array(
            np.concatenate([[0], boundaries[~can_concat], offsets[-1:]]), data
        )
        ids = []
        for run in runs.to_pylist():
            ids += self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        return to_list_array(
            np.searchsorted(self._lengths[ids].cumsum(), offsets, "right"), ids
        )
