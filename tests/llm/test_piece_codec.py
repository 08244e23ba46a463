import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from quayside.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(n):
    rng = random.Random(8)
    pieces = ["the", "cat", " ", "  ", "Öl", "\n", "☃", "中文", "😀", "ing", "x", ".", "1984", "\t", "é", "́", "     "]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_segmentation_is_that_of_a_unigram_model(model_file):
    with open(model_file, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces:  # scores that single-precision sums hold exactly
        piece.score = max(piece.score, -32000.0) / 64 if piece.score > -1e8 else -1000.0
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    codec = PieceCodec(proto.SerializeToString())
    for text in [*made_up_texts(500), "", " ", "unbelievable internationalization of hello worlds"]:
        assert np.frombuffer(codec.encode(text), dtype=np.int32).tolist() == library.encode(text)


def test_round_trip(spark, model_file):
    rows = [(i, t, 1) for i, t in enumerate(made_up_texts(300))] + [(None, None, 1), (900, "\0 \x85", 1), (901, "word " * 50_000, 1), (902, "x" * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    back = decode_pieces(encode_pieces(docs, model_file).withColumnRenamed("text", "before"), model_file).collect()
    assert len(back) == len(rows) and all((r.before or "") == r.text for r in back)


def test_empty_table(spark, model_file):
    assert encode_pieces(spark.createDataFrame([], "text string"), model_file).count() == 0
