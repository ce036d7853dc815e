import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k):
    """Every document scored for every item."""
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def made_documents(n=400):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Élan", "élan", "ÉLAN", "İx", "東京", "a-b", "C3PO", "it's", "½", "x_y"]
    text = lambda size: "".join(rng.choice(words[:int(rng.paretovariate(0.5)) + 2] if rng.random() < 0.6 else words) + rng.choice(" \n.,\x0b\x7f") for _ in range(size))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(n)]
    docs += [(n + i, docs[3][1]) for i in range(40)] + [(n + 50, text(30000)), (n + 51, None), (n + 52, ""), (n + 53, "--- !"), (None, "w1 w2"), (5, "w1 w200 w201")]
    return docs, [(i, text(12)) for i in range(15)] + [(20, None), (21, ""), (22, "nowhere"), (23, docs[3][1]), (24, "w1"), (24, "w2")]


def test_same_ranking_as_scoring_everything(spark):
    docs, items = made_documents()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, query string, id int").repartition(4)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for k in (7, 60):
        assert sorted((tuple(r) for r in search.ranked_search(frame, wanted, k).collect()), key=str) == plain_search(docs, items, k)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 4)
    docs, items = made_documents(60)
    found = search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(docs, items, 5)


def test_bounds_exclude_most_documents(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(f"t{int(rng.paretovariate(0.7))}" for _ in range(80))) for i in range(3000)]
    frame, items = spark.createDataFrame(docs, "doc_id long, text string"), [(0, docs[7][1]), (1, docs[1234][1])]
    index = search.index_documents(frame)
    queries = search.weigh_queries(frame, index, items)
    best = {q: s for q, rank, _, s in plain_search(docs, items, 10) if rank == 10}
    kept = index.mapInArrow(search._not_excluded(queries, np.array([best[0], best[1]])), "id long, wanted binary")
    assert 20 <= kept.count() < 0.2 * len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.ranked_search(docs.where(F.lit(False)), items).count() == 0
    assert search.ranked_search(docs, items.where(F.lit(False))).count() == 0
    assert search.ranked_search(docs, items).count() == 1
