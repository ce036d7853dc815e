import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.tokens import WordEncoder, default_tokenizer_file

TEXTS = ["'S it's I'LL", "a_b__c 12", "x²½ ΑΣ", None, "ŉ ſ İ", "<|endoftext|> a", "a\x1cb", "", "naïve — ok", "１２", "É ß ÿ ¡", " \n", "word " * 3000]


def test_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encoder = WordEncoder(default_tokenizer_file())
    for _ in range(2):
        for text, ids in zip(TEXTS, encoder.encode_all(TEXTS), strict=True):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_crossover_keeps_every_item_once():
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(300)]
    parents = [packing.best_fit(rng.sample(range(300), 300), lengths, 100, []) for _ in range(2)]
    child = packing.crossover(*parents, lengths, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert all(0 < sum(lengths[i] for i in b) <= 100 for b in child)


def test_evolution_beats_best_fit_decreasing():
    rng = random.Random(0)
    lengths = [rng.randint(20, 50) for _ in range(60)]
    plain = packing.best_fit(sorted(range(60), key=lambda i: -lengths[i]), lengths, 100, [])
    found = packing.evolve(lengths, 100, 3, [], population=12, generations=200)
    assert sorted(i for b in found for i in b) == list(range(60))
    assert len(found) == -(-sum(lengths) // 100) < len(plain)


@pytest.mark.parametrize("group_items", [7, 20_000])
def test_packed_rows(spark, group_items):
    texts = TEXTS + ["some more words " * n for n in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, TEXTS[5], 1), (None, None, 1)], "doc_id long, text string, piece int")
    pieces = packing.token_pieces(docs, default_tokenizer_file(), capacity=64).cache()
    rows = packing.pack(pieces.withColumn("crc", packing.F.crc32("ids")).drop("ids"), 64, group_items).collect()
    tokenizer, seen, sequences = Tokenizer.from_file(default_tokenizer_file()), Counter(), defaultdict(list)
    for r in rows:
        text = texts[r.doc_id] if r.doc_id is not None else None
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        part = np.array(ids[r.start:r.start + r.length], "<u4")
        assert r.start == 64 * r.piece and len(part) == r.length and r.crc == zlib.crc32(part.tobytes())
        seen[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(seen.values()) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*texts, TEXTS[5], None])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, default_tokenizer_file()).count() == 0
