import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm import word_tokens
from quayside.llm.packing import END_OF_DOCUMENT, pack_documents, plan_sequences
from quayside.llm.word_tokens import WordTokenizer


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_and_wastes_little(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 97, 4096])
    counts = {rng.randint(1, capacity): rng.randint(1, 60) for _ in range(rng.randint(1, 200))}
    placed, sequences = defaultdict(int), 0
    for number, made in plan_sequences(counts, capacity):
        sequences += number
        assert number > 0 and sum(length * k for length, k in made) <= capacity
        assert sum(k for length, k in made if 3 * length > capacity) <= 2
        for length, k in made:
            placed[length] += number * k
    assert dict(placed) == counts
    # No worse than best-fit decreasing over the pieces one by one.
    gaps: list[int] = []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fits = [g for g in range(len(gaps)) if gaps[g] >= length]
        if fits:
            gaps[min(fits, key=gaps.__getitem__)] -= length
        else:
            gaps.append(capacity - length)
    assert sequences <= 1.02 * len(gaps) + 1


def test_single_pieces_above_a_third_are_paired():
    rng = random.Random(1)
    for n in (2, 3, 100, 1000):
        counts: dict[int, int] = defaultdict(int)
        for _ in range(n):
            counts[rng.randint(1366, 2048)] += 1
        assert sum(number for number, _ in plan_sequences(counts, 4096)) == (n + 1) // 2
    # Pairs above and below half of the capacity: as few sequences as any matching gives.
    for _ in range(200):
        lengths = [rng.randint(34, 99) for _ in range(rng.randint(1, 40))]
        counts = {x: lengths.count(x) for x in lengths}
        rest, pairs = sorted(lengths), 0
        while len(rest) > 1:  # the longest with the shortest is a perfect matching for pairs only
            if rest[0] + rest[-1] <= 100:
                rest.pop(0)
                pairs += 1
            rest.pop()
        assert sum(number for number, _ in plan_sequences(counts, 100)) == len(lengths) - pairs


def test_word_tokenizer_equals_the_library(tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    letters = "".join(map(chr, [*range(1, 0x250), 0x301, 0x3A3, 0x3C2, 0x130, 0x2028, 0x3000, 0x1F600, 0x4E2D, 0x5D0, 0xFB01]))
    rng = random.Random(5)
    texts = ["", None, " ", "It's HERE, isn't it?", "a<|endoftext|>b <|startoftext|>", "\0x\0 y\0", "x" * 5000, "ΟΔΟΣ ὈΔΥΣΣΕΎΣ"]
    texts += [" ".join(f"{c}a a{c}b {c}{c}" for c in letters)]
    texts += ["".join(rng.choice(letters + "abc  \n") for _ in range(300)) for _ in range(300)]
    with open(tokenizer_file, "rb") as file:
        got = WordTokenizer(file.read()).encode(texts)
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, dtype=np.uint32).tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_full_word_memory_keeps_the_words_met_again(tokenizer_file, monkeypatch):
    monkeypatch.setattr(word_tokens, "_KNOWN_WORDS", 100)
    with open(tokenizer_file, "rb") as file:
        tokenizer = WordTokenizer(file.read())
    library = Tokenizer.from_file(tokenizer_file)
    for k in range(20):
        text = " ".join(["the", "harbour", *(f"berth{k}x{i}" for i in range(30))])
        assert np.frombuffer(tokenizer.encode([text])[0], dtype=np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
        assert {b"the", b"harbour"} <= tokenizer._known.keys() and len(tokenizer._known) <= 100
    learned = []
    monkeypatch.setattr(tokenizer, "_learn", learned.extend)
    tokenizer._make_room()
    tokenizer.encode(["the harbour"])
    assert learned == [] and len(tokenizer._known) == 2


def test_sequences_hold_all_tokens_without_gaps(spark, tokenizer_file):
    rng = random.Random(3)
    texts = [None, "", *(" ".join(rng.choice(["the", "cat", "42", "Öl"]) for _ in range(rng.randint(1, 150))) for _ in range(200))]
    rows = [(i if i != 5 else None, t, "extra") for i, t in enumerate(texts)] + [(7, texts[7], "extra")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    out = [r.asDict() for r in pack_documents(docs, tokenizer_file, capacity=64, with_ids=True).collect()]
    whole = Tokenizer.from_file(tokenizer_file)
    expected = defaultdict(int)
    for doc_id, text, _ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
        for low in range(0, len(ids), 64):
            own = np.array(ids[low : low + 64], dtype="<u4").tobytes()
            expected[doc_id, low // 64, low, len(own) // 4, zlib.crc32(own), own] += 1
    got = defaultdict(int)
    sequences = defaultdict(list)
    for r in out:
        got[r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"], bytes(r["ids"])] += 1
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert got == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    tokens = sum(r["length"] for r in out)
    assert len(sequences) <= 1.1 * tokens / 64 + 2


def test_no_documents_give_no_sequences(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file).count() == 0
