import random

import corpus_pipeline

rng = random.Random(9)


def prose(n):
    return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


# Made-up documents, one kind for each stage.
def test_each_stage_takes_effect(spark, tmp_path):
    passage, item = prose(70), prose(30)
    plain = {i: prose(150) for i in range(1, 9)}
    texts = plain | {10: prose(60) + " you stupid worthless idiot " + prose(20), 11: plain[1], 12: plain[2] + " more",
                     20: f"{prose(50)} {passage} {prose(50)}", 21: f"{prose(50)} {passage} {prose(50)}",
                     30: f"{prose(90)} {item} {prose(90)}", 40: None, 41: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(5, plain[5], "en", "s", 0), (None, prose(40), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test_stage")
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: sorted(r.doc_id or 0 for r in found) for name, found in kept.items()}
    assert ids["toxicity"] == sorted([0, 5, *(i for i in texts if i != 10)])
    assert ids["near_duplicates"] == ids["repeated_passages"] == [0, *range(1, 9), 20, 21, 30, 40]
    later = {r.doc_id: r for r in kept["repeated_passages"]}
    assert later[20].text == texts[20] and passage not in later[21].text and later[21].n_chars == len(later[21].text)
    assert all(later[i].text == plain[i] for i in plain)
    assert ids["decontamination"] == ids["packing"] == [0, *range(1, 9), 20, 21, 40]


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
