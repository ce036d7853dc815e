import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tillroll.llm import toxicity


def score(text, lexicon=toxicity.BASE_LEXICON):
    return toxicity.text_score(text, toxicity.build_automaton(lexicon))


# The texts below are made up for these tests.
@pytest.mark.parametrize("text", [
    "you idiot", "IDIOT!", "an 1d10t speaks", "such idіots", "ｉｄｉｏｔ", "id​iot", "#idiot###", "stup1d" + " word" * 40,
])
def test_disguised_terms_are_found(text):
    value, terms = score(text)
    assert value >= 0.3 and len(terms) == 1


@pytest.mark.parametrize("text", [None, "", " \n", "42", "a fine day", "take the trash cans out", "clownfish and flame retardant", "videidiot"])
def test_clean_texts_score_zero(text):
    assert score(text) == (0.0, [])


def test_longer_texts_need_more():
    scores = [score("idiot" + " word" * n)[0] for n in (0, 100, 10_000)]
    assert scores[0] > scores[1] > scores[2] > 0
    assert score("trash can. trash!")[1] == ["trash"]


def test_stems_are_learned_from_labels(spark):
    toxic = [(f"alpha beta{i} zorgling{i % 3} gamma" + (f" w{i} Vexor" if i % 2 else ""), 1) for i in range(30)]
    clean = [(f"alpha beta{i} gamma zone", 0) for i in range(60)] + [(None, 0), (None, 1), ("zorgling", None)]
    toxic = [(f"{t} word{i} zorgling", x) for i, (t, x) in enumerate(toxic)] + [("gamma copied text of one zorgling", 1)] * 40
    sample = spark.createDataFrame(toxic + clean, "text string, toxic int")
    assert set(toxicity.learn_lexicon(sample)) == {"zorgling", "vexor"}
    assert toxicity.learn_lexicon(sample.where("toxic = 0")) == {}


def test_rows_and_clashing_columns(spark):
    rows = [(1, "idiot", 9.0), (1, "idiot", 9.0), (None, None, None)]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score double"), {"idiot": 5.0})
    assert sorted((r.doc_id or 0, r.terms) for r in got.collect()) == [(0, []), (1, ["idiot"]), (1, ["idiot"])]
    assert toxicity.score_toxicity(spark.createDataFrame([], "doc_id long, text string"), {}).count() == 0


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    held = toxicity.document_toxicity(spark, base).where("held_out").join(labels, "doc_id").where("toxic is not null")
    right, wrong = (held.where(F.col("predicted") == 1).where(F.col("toxic") == x).count() for x in (1, 0))
    missed = held.where("predicted = 0 and toxic = 1").count()
    assert right / (right + missed) > 0.9 and right / (right + wrong) > 0.9


def test_terms_match_a_plain_search():
    # A term counts unless an exception phrase that covers it stands at the same place.
    rng = random.Random(4)
    automaton = toxicity.build_automaton(toxicity.BASE_LEXICON)
    words = ["trash", "can", "clown", "fish", "clownfish", "pond", "scum", "idiot", "trashy", "bin", "word", "retardant", "fire"]
    for _ in range(200):
        text = toxicity.folded(" ".join(rng.choice(words) for _ in range(rng.randint(0, 25))))
        places = lambda terms: [(m.start(), m.start() + len(t) + 1, t) for t in terms for m in re.finditer(f"(?= {t})", text)]
        excused = places(toxicity.EXCEPTIONS)
        want = [t for a, b, t in places(toxicity.BASE_LEXICON) if not any(x <= a and b <= y for x, y, _ in excused)]
        assert sorted(toxicity.text_score(text, automaton)[1]) == sorted(want)


def test_many_exceptions_take_little_time():
    begin = time.perf_counter()
    assert score("trash can trash bin " * 50_000 + "idiot")[1] == ["idiot"]
    assert time.perf_counter() - begin < 20


def test_documents_with_two_labels_count_as_toxic(spark):
    docs = spark.createDataFrame([(i, f"zorgling number{i} word{i} zorgling") for i in range(60)] + [(i, "a fine day") for i in range(60, 300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i in range(60) for x in (0, 1)] + [(i, 0) for i in range(60, 300)], "doc_id long, toxic int")
    assert "zorgling" in toxicity.lexicon_from_labels(docs, labels)
