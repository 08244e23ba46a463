"""Encoding of texts into the pieces of a SentencePiece model, and back.

The best segmentation, by the sum of piece scores, is found in one pass over the text: an Aho-Corasick
automaton over all pieces reports, at each position, every piece that ends there (following its output
links), and each of them may improve the best score of that position.  Pieces hold the word mark only at
their start, so words are segmented one by one and each task keeps the ids of those it has met.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from quayside.llm.frames import replace_columns
from quayside.session import read_table

MARK = "▁"
UNKNOWN_PENALTY = 10.0
_KNOWN_WORDS = 1_000_000
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


class PieceCodec:
    """Encodes and decodes with a serialised model that has byte pieces and leaves texts as they are."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are and put a space in front are supported")
        self._pieces = ahocorasick.Automaton()
        self._bytes, self._texts, self._characters = {}, [], set()
        lowest = 0.0
        for i, piece in enumerate(proto.pieces):
            text = b""
            if piece.type == _BYTE:
                text = bytes([int(piece.piece[3:-1], 16)])
                self._bytes[text[0]] = i
            elif piece.type in (_NORMAL, _USER_DEFINED):
                if MARK in piece.piece.lstrip(MARK):
                    raise ValueError("pieces that hold a space after other characters are not supported")
                self._pieces.add_word(piece.piece, (len(piece.piece), piece.score, i))
                if len(piece.piece) == 1:
                    self._characters.add(piece.piece)
                text = piece.piece.replace(MARK, " ").encode()
                lowest = min(lowest, piece.score)
            self._texts.append(text)
        if len(self._bytes) != 256:
            raise ValueError("only models with byte pieces are supported")
        self._pieces.make_automaton()
        self._unknown = lowest - UNKNOWN_PENALTY
        self._split = regex.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
        self._known: dict[str, bytes] = {}

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(model: bytes) -> PieceCodec:
        """One codec for all tasks of a Python worker."""
        return PieceCodec(model)

    def _segment(self, word: str) -> bytes:
        edges = self._pieces.iter(word)  # by end position, longest piece first
        if not self._characters.issuperset(word):  # a character without a piece of its own may stand as bytes
            gaps = [(i, (1, self._unknown, -1)) for i, c in enumerate(word) if c not in self._characters]
            edges = sorted([*edges, *gaps], key=itemgetter(0))
        best, back = [0.0] + [float("-inf")] * len(word), [(1, -1)] * (len(word) + 1)
        for last, (length, score, piece) in edges:
            end = last + 1
            score += best[end - length]
            if score > best[end]:
                best[end], back[end] = score, (length, piece)
        ids, end = [], len(word)
        while end:
            length, piece = back[end]
            ids += [piece] if piece >= 0 else [self._bytes[b] for b in reversed(word[end - length : end].encode())]
            end -= length
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit numbers in native byte order; an empty text has none."""
        if not text:
            return b""
        known, out = self._known, []
        for word in self._split.findall(MARK + text.replace(" ", MARK)):
            ids = known.get(word)
            if ids is None:
                if len(known) > _KNOWN_WORDS:
                    known.clear()
                ids = known[word] = self._segment(word)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; broken byte sequences become replacement characters."""
        return b"".join(map(self._texts.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids``, replacing a column of that name. Null and empty texts have no pieces."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = PieceCodec.shared(model)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

    # Marked nondeterministic so that Spark runs it once per row, however many columns build on its result.
    return replace_columns(docs, {"piece_ids": encode.asNondeterministic()(F.col("text").cast("string"))})


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text`` made from ``piece_ids``, replacing a column of that name. Null ids give a null text.

    This undoes ``encode_pieces``, but for a word mark (U+2581) in a text, which comes back as a space.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = PieceCodec.shared(model)
        return pa.array([None if own.as_py() is None else codec.decode(own.values.to_numpy().tolist()) for own in ids], pa.string())

    return replace_columns(encoded, {"text": decode("piece_ids")})


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, with a digest of the text they decode to."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file)
    decoded = decode_pieces(encoded.select("doc_id", "piece_ids"), file)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2("text", 256).alias("decoded_sha256"))
