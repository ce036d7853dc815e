import os
import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_model as lm


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return ["<s>", *[w for w in re.split("[\x20\x09-\x0d]+", lower) if w], "</s>"]


def plain_model(texts):
    pairs = Counter(p for t in texts for p in zip(tokens(t), tokens(t)[1:]))
    words = Counter(w for t in texts for w in tokens(t)[1:])
    after, before, context = defaultdict(Counter), Counter(), Counter()
    for (v, w), n in pairs.items():
        after[v][min(n, 3)] += 1
        before[w] += 1
        context[v] += n
    d = lm.discounts_from([sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)])
    e = lm.discounts_from([sum(n == k for n in before.values()) for k in (1, 2, 3, 4)])
    rest = sum(e[min(n, 3)] for n in before.values()) / len(pairs)

    def alone(w):
        return max(before[w] - e[min(before[w], 3)], 0) / len(pairs) + rest / (len(words) + 1)

    def chance(v, w):
        if v not in context:
            return alone(w)
        n = pairs[v, w]
        spared = sum(d[k] * m for k, m in after[v].items())
        return (max(n - d[min(n, 3)], 0) + spared * alone(w)) / context[v]

    return words, chance


def test_scores_match_a_plain_model(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("the a of in dog cat Éa sun x y z".split()) for _ in range(rng.randint(0, 30))) for _ in range(80)]
    texts += [None, "", "The\tthe\x0bTHE", "É é"]
    monkeypatch.setattr(lm, "BYTES_PER_SPLIT", 900)
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    model = lm.train_bigram_model(train, f"file://{tmp_path}/model")
    words, chance = plain_model(texts)
    assert model.splits > 1 and model.tokens == sum(words.values()) and model.words == len(words)
    assert sum(chance("the", w) for w in [*words, "new"]) == pytest.approx(1)
    tests = ["the dog", "New words here", None, "sun sun sun É", texts[0]]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(tests)] + [(None, None, 0.0)], "doc_id long, text string, score double")
    for r in lm.score_texts(docs, model).where("doc_id is not null").collect():
        own = tokens(tests[r.doc_id])
        assert r.n_tokens == len(own) - 1 and r.n_known == sum(w in words for w in own[1:])
        assert r.base_score == pytest.approx(sum(log10((words[w] + 0.1) / (model.tokens + 0.1 * (len(words) + 1))) for w in own[1:]))
        assert r.score == pytest.approx(sum(log10(chance(v, w)) for v, w in zip(own, own[1:])), rel=1e-6)


def test_packing_of_arrays():
    for values in ([], [5], [1, 2, 2, 9, 2**63]):
        assert lm.unpacked(lm.packed(np.array(values, np.uint64))).tolist() == values


def test_no_training_texts(spark, tmp_path):
    model = lm.train_bigram_model(spark.createDataFrame([], "text string"), str(tmp_path))
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_texts(docs, model).first().n_known == 0


def test_held_out_documents_are_likelier_than_under_single_words(spark):
    scores = lm.document_likelihoods(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out")
    better = scores.agg((F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")).first()[0]
    assert better > 0
