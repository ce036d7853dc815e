import random

from tillroll.llm import decontamination as leaks

rng = random.Random(6)
ITEMS = [
    (1, "Maria buys 12 apples and gives Maria's friend Tom 5 of them. How many apples does Maria keep if Tom returns 2 after 3 days?"),
    (2, "The river carries warm water past the old mill until winter closes the narrow gate again"),
    (3, "Short one"), (4, None), (5, ""),
]


def filler(n):
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(n))


def test_templates_align_with_words(spark):
    text = "On Monday Anna ran 3.5km in 20 minutes, then Bob 1,000 m. Été ends"
    row = spark.createDataFrame([(text,)], "text string").select(leaks.template_words(leaks.F.col("text")).alias("t")).first()
    assert row.t == ["on", "ǁ", "ǁ", "ran", "ǀ", "ǂ", "in", "ǀ", "ǂ", "then", "ǁ", "ǀ", "m", "été", "ends"]


def test_leaks_with_other_parameters(spark):
    changed = ITEMS[0][1].replace("Maria", "Olga").replace("Tom", "Ben").replace("12", "340").replace("days", "weeks")
    mixed = "Maria buys 12 apples and gives Olga's friend Tom 5 of them. How many apples does Vera keep if Ben returns 8 after 3 days?"
    texts = {
        10: f"{filler(30)} {ITEMS[0][1]} {filler(30)}", 11: f"{filler(9)}. {changed} {filler(500)}", 12: mixed, 13: filler(80),
        14: ITEMS[1][1].upper(), 15: filler(20) + " the old mill until winter", 16: "short ONE", 17: "a short one", 18: None, 19: "",
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(10, texts[10], 0), (None, changed, 0)], "doc_id long, text string, item int")
    bench = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs, bench).collect()}
    assert set(found) == {(10, 1), (11, 1), (14, 2), (16, 3)}
    assert found[11, 1].slots > 5 and found[11, 1].consistency == 1


def test_best_alignment_counts(spark):
    series, river = "which number comes next 1 1 2 1 1 3 1 1 4", ITEMS[1][1].split()
    question = "a train with 12 wagons passes 7 stations and loses 3 wagons at 2 of them"
    similar = " ".join(f"a train with {a} wagons passes {b} stations and loses {a} wagons at {b} of them" for a, b in ((5, 6), (8, 9), (4, 1)))
    scattered = f" {filler(200)} ".join(" ".join(river[i:i + 6]) for i in range(0, 11, 2))
    texts = {
        1: series, 2: f"{filler(40)} {series} {filler(40)}", 3: f"{similar} {filler(60)} {question} {filler(60)} {similar}",
        4: scattered, 5: " ".join([*river[:8], "very", "slowly", *river[8:]]),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(1, series), (2, " ".join(river)), (3, question)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs, bench).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 3), (5, 2)}
    assert all(found[pair].coverage == found[pair].consistency == 1 for pair in ((1, 1), (2, 1), (3, 3)))


def test_plan_has_no_python(spark):
    docs, bench = (spark.createDataFrame([(1, ITEMS[1][1])], f"{c} long, text string") for c in ("doc_id", "item_id"))
    plan = leaks.find_leaks(docs, bench)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert leaks.find_leaks(docs.where("false"), bench).count() == leaks.find_leaks(docs, bench.where("false")).count() == 0


def test_number_tables_and_very_long_texts(spark):
    series = "3 1 4 1 5 9 2 6"
    table = " ".join(str(i % 10) for i in range(60_000))
    texts = {1: table, 2: f"{table} {ITEMS[1][1]} {table}", 3: filler(40_000) + " " + ITEMS[0][1]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([*ITEMS[:2], (9, f"count the apples {series} in the green basket near the door today")], "item_id long, text string")
    assert {tuple(r)[:2] for r in leaks.find_leaks(docs, bench).collect()} == {(2, 2), (3, 1)}


def test_coverage_matches_a_plain_search(spark):
    """Items without placeholders: the best run of windows at one shift."""
    words = "sun moon tree lake bird stone".split()
    items = {i: [rng.choice(words) for _ in range(9)] for i in range(12)}
    texts = {}
    for i in range(40):
        own = items[i % 12]
        texts[i] = [rng.choice(words) for _ in range(6)] + own[rng.randint(0, 3):rng.randint(6, 9)] + [rng.choice(words) for _ in range(6)]
    windows = lambda ws: {i: tuple(ws[i:i + 5]) for i in range(len(ws) - 4)}
    want = {}
    for d, text in texts.items():
        for i, item in items.items():
            shifts = [a - b for a, x in windows(text).items() for b, y in windows(item).items() if x == y]
            if shifts and max(map(shifts.count, shifts)) / 5 >= 0.5:
                want[d, i] = max(map(shifts.count, shifts)) / 5
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in leaks.find_leaks(docs, bench).collect()}
    assert len(want) > 10 and want.keys() <= found.keys()
    assert all(found[pair] >= share for pair, share in want.items())
