import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import token_files
from tillroll.llm.tokens import default_tokenizer_file


def test_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    phrase = rng.integers(0, 50_000, 30)
    texts = [np.concatenate([np.tile(phrase, k % 5), rng.integers(0, 9, k)]).astype(np.uint32) for k in range(200)] + [np.full(999, 7, np.uint32)]
    content = token_files.encode_shard(np.arange(201), texts, 17)
    shard = token_files.TokenShard.open(b"".join(content))
    assert len(shard.rules) > 20 and len(shard.symbols) < 0.6 * sum(map(len, texts))
    for k, text in enumerate(texts):
        assert shard.document(k).tolist() == text.tolist()
        a, b = sorted(random.Random(k).choices(range(len(text) + 1), k=2))
        assert shard.document(k, a, b).tolist() == text[a:b].tolist()
    whole = token_files.TokenShard.open(b"".join(token_files.encode_shard(np.arange(0), [], 0)))
    assert len(whole.symbols) == 0


@pytest.mark.parametrize("highest", [40, 65_500, 4_000_000])
def test_no_frequent_pair_is_left(highest):
    rng = np.random.default_rng(highest)
    phrases = [rng.integers(0, highest, n) for n in (1, 2, 3, 7, 40)]
    texts = [np.concatenate([phrases[i] for i in rng.integers(0, 5, 12)]) for _ in range(300)] + [np.full(5000, highest), np.array([highest])]
    ends = np.cumsum([len(t) for t in texts])
    symbols, symbol_ends, rules, first = token_files.replace_pairs(np.concatenate(texts), ends, min_count=16)
    documents = np.split(symbols, symbol_ends[:-1])
    assert max(Counter(p for d in documents for p in zip(d.tolist(), d[1:].tolist())).values()) < 16

    def ids(symbol):
        return [symbol] if symbol < first else ids(rules[symbol - first][0]) + ids(rules[symbol - first][1])

    assert all([i for s in d for i in ids(int(s))] == t.tolist() for d, t in zip(documents, texts, strict=True))


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = [None, "", "a b c " * 200, "É ß", "one more", "日本 <|x"] + [f"text {i} again and again" * (i % 7) for i in range(60)]
    rows = [(1000 - 3 * i, t, 5) for i, t in enumerate(texts)] + [(1000, "twin", 5), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3)
    folder = f"file://{tmp_path}/tokens"
    found = token_files.read_token_files(spark, folder, token_files.write_token_files(docs, folder, default_tokenizer_file())) \
        .withColumn("crc", F.crc32("ids")).collect()
    tokenizer, start = Tokenizer.from_file(default_tokenizer_file()), 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for row, (doc_id, text, _) in zip(sorted(found, key=lambda r: r.start), order, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.crc) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    parts = token_files.write_token_files(docs, str(tmp_path), default_tokenizer_file())
    assert token_files.read_token_files(spark, str(tmp_path), parts).count() == 0
