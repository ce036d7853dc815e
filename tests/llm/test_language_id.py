import os
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_id


def plain_code_length(text, training, order):
    """Escape method C over a dictionary of contexts, byte by byte."""
    tree = defaultdict(Counter)
    for t in training:
        data = b" " * order + t.lower().encode()
        for i in range(order, len(data)):
            for k in range(order + 1):
                tree[data[i - k:i]][data[i]] += 1
    bits, data = 0.0, b" " * order + text.lower().encode()
    for i in range(order, len(data)):
        for k in range(order, -1, -1):
            seen = tree.get(data[i - k:i])
            if seen is None:
                continue
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits += log2(total / seen[data[i]])
                break
            bits += log2(total / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact():
    order, training = 3, {"x": ["abracadabra", "a cab", "ü"], "y": ["banana band", "nab"]}
    counts = {}
    for name, texts in training.items():
        keys, n = np.unique(np.concatenate([language_id.byte_windows(t, order) for t in texts]), return_counts=True)
        counts[name] = keys, n
    trees = language_id.build_trees(counts, order)
    for text in ("abracadabra", "banana", "zebra", "ÜBER ab", "b"):
        want = [plain_code_length(text, training[name], order) for name in trees.languages]
        assert trees.code_lengths(text) == pytest.approx(want, rel=1e-5)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "", None), (5, "12 !", "de"),
            (6, "the dog", None), (6, "the dog", None), (None, "der und die", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify_language(docs, language_id.learn_trees(docs, rows_per_language=10**6)).collect()
    assert Counter((r.doc_id, r.lang_pred) for r in got) == Counter(
        [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en"), (None, "de")])
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.learn_trees(docs.where("doc_id = 4")) is None
    assert language_id.identify_language(docs, None).where("lang_pred <> 'und'").count() == 0


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    held = language_id.document_languages(spark, base).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_a_letter_and_ties():
    counts = {name: np.unique(language_id.byte_windows("same words", 2), return_counts=True) for name in ("b", "a")}
    trees = language_id.build_trees(counts, 2)
    assert language_id.predict_text("½ ² 12", trees) == ("und", 0.0)
    assert language_id.predict_text("words " * 50_000, trees) == ("a", 0.5)
