"""Token ids of many texts under a word-level byte-pair tokenizer, with the ids of each word kept.

Such a tokenizer drops white space and never merges across it, so a text's ids are the ids of its
words in a row.  Each task keeps the ids of the words it has met; when they become too many, those met
only once make room.  New words made of common letters go through one call of a fast encoder built from
the same merges; anything else goes to the tokenizer itself.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

_KNOWN_WORDS = 600_000
_WORD_END = "</w>"
# Printable characters that normalisation leaves alone, apart from lower-casing: ASCII and Latin letters.
_COMMON = regex.compile("[!-~¡-¬®-įı-ž]+")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level tokenizer files write for bytes: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Encodes texts to little-endian 32-bit ids. ``definition`` is the tokenizer's JSON file."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)
        self._whole = Tokenizer.from_buffer(definition)
        self._split = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._specials = [t["content"] for t in model["added_tokens"]]
        letters, vocabulary = _byte_letters(), model["model"]["vocab"]

        def spelled(piece: str) -> bytes:
            ended = piece.endswith(_WORD_END)
            return bytes(letters[c] for c in piece.removesuffix(_WORD_END)) + b"\0" * ended

        # Ranks order the merges: single bytes first, then bytes that end a word, then the merges as listed.
        ids = {spelled(p): i for p, i in vocabulary.items() if p not in self._specials}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        order = [bytes([b]) for b in range(256)] + [bytes([b, 0]) for b in range(256)] + [spelled(a + b) for a, b in pairs]
        ranks: dict[bytes, int] = {}
        for piece in order:
            ranks.setdefault(piece, len(ranks))
        self._ids = np.array([ids.get(p, 0) for p in ranks], dtype=np.uint32)
        self._ends = np.array([len(p) > 1 and p[-1] == 0 for p in ranks])
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[bytes, bytes] = {}
        self._met_again: set[bytes] = set()

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(definition: bytes) -> WordTokenizer:
        """One tokenizer for all tasks of a Python worker."""
        return WordTokenizer(definition)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        split = [(t or "").encode().split() for t in texts]
        present = set().union(*split)
        if len(self._known) + len(present - self._known.keys()) > _KNOWN_WORDS:
            self._make_room()
        self._met_again.update(present & self._known.keys())
        self._learn(list(present - self._known.keys()))
        known = self._known.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def _make_room(self) -> None:
        often = self._met_again if 2 * len(self._met_again) <= _KNOWN_WORDS else ()
        self._known = {word: self._known[word] for word in often}
        self._met_again = set()

    def _learn(self, words: list[bytes]) -> None:
        common, parts, odd = [], [], []
        together = b" ".join(words).decode()
        specials = [s for s in self._specials if s in together]
        for word in words:
            text = word.decode()
            if _COMMON.fullmatch(text) and not (specials and any(s in text for s in specials)):
                common.append(word)
                parts.append(self._split.findall(text.lower()))
            else:
                odd.append(word)
        if common:
            ranks = np.array(self._fast.encode_ordinary("".join(p + "\0" for own in parts for p in own)), dtype=np.int64)
            ends = np.flatnonzero(self._ends[ranks]) + 1  # after each part's last token
            ends = np.concatenate(([0], ends))[np.cumsum([0, *map(len, parts)])]
            ids, ends = self._ids[ranks].tobytes(), (4 * ends).tolist()
            self._known.update((w, ids[a:b]) for w, a, b in zip(common, ends, ends[1:], strict=False))
        for word, encoded in zip(odd, self._whole.encode_batch([w.decode() for w in odd], add_special_tokens=False), strict=True):
            self._known[word] = np.array(encoded.ids, dtype=np.uint32).tobytes()
