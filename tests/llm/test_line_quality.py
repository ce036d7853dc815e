import itertools
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import line_quality as lines


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    chain = lines.LineChain(rng.normal(size=3), 0.7, -0.4)
    lengths = np.array([4, 1, 6, 2])
    features = rng.normal(size=(lengths.sum(), 3))
    odds = chain.line_odds(features, lengths)
    at = 0
    for n in lengths:
        evidence, totals = features[at:at + n] @ chain.weights, np.zeros((n, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = math.exp(sum(e for e, y in zip(evidence, labels) if y) + sum(
                (chain.same_good if a else chain.same_bad) for a, b in zip(labels, labels[1:]) if a == b))
            for i, y in enumerate(labels):
                totals[i, y] += weight
        assert np.allclose(odds[at:at + n], np.log(totals[:, 1] / totals[:, 0]))
        at += n


def test_neighbours_decide_unclear_lines():
    chain = lines.LineChain(np.array([1.0]), 2.0, 2.0)
    odds = chain.line_odds(np.array([[3.0], [0], [3], [-3], [0], [-3]]), np.array([3, 3]))
    assert odds[1] > 1 and odds[4] < -1


def test_fit_separates_lines():
    rng = np.random.default_rng(1)
    lengths, good = rng.integers(1, 9, 300), rng.random(300) < 0.7
    features = np.column_stack([np.repeat(good, lengths) + rng.normal(0, 0.3, lengths.sum()), np.ones(lengths.sum())])
    odds = lines.fit_chain(features, lengths, good).line_odds(features, lengths)
    assert ((odds > 0) == np.repeat(good, lengths)).mean() > 0.98


def test_texts_in_a_batch_do_not_touch_each_other():
    rng = random.Random(3)
    texts = ["\n".join(" ".join(rng.choice(["ab", "Éa", "C9", "$$$", "a|b", "x" * 40]) for _ in range(rng.randrange(0, 9))) for _ in range(rng.randrange(0, 7))) for _ in range(60)]
    texts += [None, "", "\n\n", " \t\n ", "one", "one\n", "\none"]
    chain = lines.LineChain(np.random.default_rng(2).normal(size=lines.N_FEATURES), 1.0, 0.5)
    together = lines.text_qualities(texts, chain)
    assert np.allclose(together, [lines.text_qualities([t], chain)[0] for t in texts])
    assert [q[1] for q in together[-7:]] == [0, 0, 0, 0, 1, 1, 1]
    assert all(q[0] == 0 for q in together[-7:-3])


def test_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    judged = lines.document_line_quality(spark, base).where("held_out").join(labels, "doc_id")
    n = {(r.quality, r.predicted): r["count"] for r in judged.groupBy("quality", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.95
    assert n[0, 0] / (n[0, 0] + n.get((0, 1), 0)) > 0.6


def test_odd_tables(spark, tmp_path):
    # Made-up documents with a NULL and a repeated id, a very long text and columns named like the results.
    prose, noise = "some plain words in a line here\n" * 4, "$$$ AB%% !!! ##\n" * 4
    docs = [(i, prose if i % 2 else noise, 1.0) for i in range(60)] + [(None, prose, 2.0), (7, None, 3.0), (7, "", 4.0), (99, prose * 20000, 5.0)]
    spark.createDataFrame(docs, "doc_id long, text string, score double").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, i % 2) for i in range(60)] + [(None, 1), (5, None), (7, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = lines.document_line_quality(spark, str(tmp_path)).collect()
    assert len(found) == 64 and all(0 <= r.score <= 1 for r in found)
    assert next(r for r in found if r.doc_id == 99).predicted == 1
    assert lines.learn_chain(spark.createDataFrame([("a", 1)], "text string, quality int")) is None
    empty = spark.createDataFrame([], "text string, quality int")
    assert lines.learn_chain(empty) is None
    assert empty.select(lines.line_quality(F.col("text"), None)).count() == 0
