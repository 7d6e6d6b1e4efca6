import math
import random
import struct
import zlib
from collections import Counter
from itertools import combinations

import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm import made_up
from theftmart.llm import packing
from theftmart.llm.subwords import ByteLevelEncoder, encode_by_word, get_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path(packing.VOCABULARY_FILE)))


def build_expected_pieces(tokenizer, rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece_tokens = ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    checksum,
                )
            )
    return pieces


def validate_and_count_sequences(packed: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_bins_naively(lengths: list[int], capacity: int) -> int:
    remaining, num_bins = sorted(lengths, reverse=True), 0
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                remaining.remove(length)
            remaining = sorted([*remaining, current_bin[-1]], reverse=True)
        num_bins += 1
    return num_bins


def test_best_two_fit_swaps_shortest_piece_for_better_fitting_pair():
    plan = packing.best_two_fit({5: 10**12, 4: 1, 3: 2}, 11)
    assert plan[0] == ([5, 3, 3], 1) and sum(n for _, n in plan) == 10**12 // 2 + 1


@pytest.mark.parametrize("seed", range(5))
def test_plan_bin_count_matches_naive_packing(seed):
    lengths = random.Random(seed).choices(range(8, 60), k=150)
    plan = packing.best_two_fit(Counter(lengths), 100)
    assert sorted(length for pattern, n in plan for length in pattern * n) == sorted(
        lengths
    )
    assert max(sum(pattern) for pattern, _ in plan) <= 100
    assert sum(n for _, n in plan) == count_bins_naively(lengths, 100)


def test_encode_by_word_matches_full_text_encoding(tokenizer):
    fragments = [
        *" \n\t\r\x1c\x85  　",
        "  ",
        "'s",
        "é",
        "the",
        "7",
        "!",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4_000)]
    encoded = encode_by_word(pa.array(texts), ByteLevelEncoder(tokenizer.to_str()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids for _, batch in encoded for ids in batch.to_pylist()] == expected


def test_sample_documents_pack_into_near_minimum_sequence_count(
    spark, small_dir, tokenizer
):
    packed = packing.packed_pieces(spark, small_dir).collect()
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    expected = build_expected_pieces(tokenizer, zip(docs.doc_id, docs.text), 1_024)
    assert_same_rows([row[:5] for row in packed], expected)
    lower_bound = math.ceil(sum(row.length for row in packed) / 1_024)
    assert validate_and_count_sequences(packed, 1_024) <= 1.03 * lower_bound


def test_edge_case_rows_with_skewed_lengths_round_trip_through_sequences(
    spark, tokenizer
):
    packed = packing.pack_documents(
        made_up.make_edge_case_documents(spark), capacity=16, keep_ids=True
    )
    rows = packed.collect()
    assert_same_rows(
        [row[:5] for row in rows],
        build_expected_pieces(tokenizer, made_up.EDGE_CASE_ROWS, 16),
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 16)
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in rows
    )


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(made_up.documents(spark, [])).collect() == []
