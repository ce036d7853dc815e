import os
import random
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from tillroll.llm import compression_quality as quality


def plain_repeats(words):
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    return len({i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)})


def test_figures_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\n\t", "a", "a b c a b c", "a a a a", "x\n\nx\n x\nx \nx", "é# *$%&|<>\x0b\x0c\r ü y"]
    texts += [" ".join(rng.choice("abcd") for _ in range(n)) + "\n" * (n % 3) for n in (3, 4, 60, 900)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, ratio int")
    for r in quality.profile_quality(docs).where("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", text) if w]
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == sum(x in lines[:i] for i, x in enumerate(lines))
        assert r.n_repeat_words == plain_repeats(words)


def test_bands():
    rng = random.Random(3)
    packer = zstandard.ZstdCompressor(level=3)
    noise = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/") for _ in range(9000))
    assert not quality.text_profile("the same again " * 200, packer)[-1]
    assert not quality.text_profile(noise, packer)[-1]
    assert quality.limits(4096) == (0.425, 0.60) and quality.limits(10**9) == (0.30, 0.56)


def test_verdicts_agree_with_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    judged = quality.document_quality(spark, base).join(labels, "doc_id").where("not base_failed")
    good = judged.where("quality = 1").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    bad = judged.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good > 0.98 and bad < 0.6


def test_no_documents(spark):
    assert quality.profile_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", [
    "भारत एक विशाल देश है जहाँ अनेक भाषाएँ बोली जाती हैं। गाँव के लोग सुबह जल्दी उठकर खेतों में काम करने जाते हैं। बच्चे पाठशाला में पढ़ते हैं और शाम को मैदान "
    "में खेलते हैं। बाजार में ताजी सब्जियाँ, फल और मसाले मिलते हैं। वर्षा ऋतु में नदियाँ भर जाती हैं और चारों ओर हरियाली छा जाती है। दादी रात को पुरानी कहानियाँ सुनाती हैं।",
    "清晨的市场已经十分热闹，卖菜的老人把新鲜的萝卜和白菜摆在路边。孩子们背着书包走过石桥，谈论昨天晚上看到的星星。河水很清，可以看见小鱼在水草之间游来游去。",
    "Ранним утром рыбаки вышли на берег реки и долго смотрели на туман. Старая лодка скрипела, вода была холодной и тёмной, но ветер уже разгонял облака.",
])
def test_prose_of_other_scripts_is_in_the_band(text):
    packer = zstandard.ZstdCompressor(level=3)
    assert quality.text_profile(text, packer)[-1]
    assert not quality.text_profile(text[:60] * 40, packer)[-1]
    assert not quality.text_profile(text[:60] * 40_000, packer)[-1]
