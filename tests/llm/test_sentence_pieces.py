import math
import random

import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import made_up
from tests.support import evaluate
from theftmart.llm import sentence_pieces
from theftmart.llm.sentence_pieces import PieceModel
from theftmart.llm.subwords import get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(get_tokenizer_path(sentence_pieces.VOCABULARY_FILE))
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel()


def encode(model: PieceModel, texts: list[str]) -> list[list[int]]:
    return [
        ids
        for _, batch in model.encode_texts(pa.array(texts))
        for ids in batch.to_pylist()
    ]


def make_concatenated_pieces(processor, count: int) -> list[str]:
    rng = random.Random(1)
    pieces = processor.id_to_piece(list(range(259, processor.get_piece_size())))
    concatenated = ("".join(rng.choices(pieces, k=12)) for _ in range(count))
    return [text.replace("▁", rng.choice(["", " "])) for text in concatenated]


def test_bpe_token_ids_match_sentencepiece(model, library):
    runs = [
        char * count + suffix
        for char in " a.=\n"
        for count in range(40)
        for suffix in ("", "the")
    ]
    texts = [*make_concatenated_pieces(library, 2_000), *runs, "a▁ b", "𝔘\U0010ffff"]
    assert encode(model, texts) == library.encode(texts, num_threads=1)


def test_unigram_model_returns_most_likely_segmentation(library, tmp_path):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    model_proto.ParseFromString(library.serialized_model_proto())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for rank, piece in enumerate(model_proto.pieces[259:], 10):
        piece.score = -2 - math.log(rank)
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    unigram = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))

    texts = make_concatenated_pieces(library, 500)
    encoded = encode(PieceModel(tmp_path / "unigram.model"), texts)
    best_scores = [
        sum(unigram.get_score(ids)) for ids in unigram.encode(texts, num_threads=1)
    ]
    assert [sum(unigram.get_score(ids)) for ids in encoded] == pytest.approx(
        best_scores
    )
    assert unigram.decode(encoded) == texts


def test_sample_document_encodings_match_sentencepiece(spark, small_dir, library):
    texts = (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    encoded = sorted(sentence_pieces.encoded_documents(spark, small_dir).collect())
    assert [row.ids for row in encoded] == library.encode(texts, num_threads=1)
    assert all(row.restored and row.n_pieces == len(row.ids) for row in encoded)


def test_edge_case_rows_round_trip(spark, model):
    decoded = evaluate(
        spark, "STRING", made_up.EDGE_CASE_TEXTS, model.decode(model.encode("value"))
    )
    assert decoded == [text or "" for text in made_up.EDGE_CASE_TEXTS]
    docs = made_up.make_edge_case_documents(spark)
    round_trips = sentence_pieces.check_round_trips(docs, model).collect()
    assert [row.restored for row in round_trips] == [True] * len(made_up.EDGE_CASE_ROWS)
    assert sentence_pieces.check_round_trips(docs.limit(0), model).collect() == []


def test_decode_handles_special_and_invalid_ids(spark, model, library):
    word_id, partial_utf8_id = library.piece_to_id(["▁bike", "<0xC3>"])
    sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, 0, None, -1, 32_000],
        [word_id, partial_utf8_id],
    ]
    decoded = evaluate(spark, "ARRAY<INT>", sequences, model.decode("value"))
    assert decoded == ["", "", "bike", "bike" + " ⁇ " * 4, "bike�"]
