import random

from tillroll.llm import substring_dedup as dedup
from tillroll.llm.storage import join_measured

rng = random.Random(4)


def prose(n):
    return " ".join("".join(rng.choice("abcdeéfghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


def plain_gear(text):
    h, out = 0, []
    for b in text:
        h = (h << 1) + int(dedup.GEAR[b]) & 0xFFFF
        out.append(h)
    return out


def test_gear_hash_and_cuts():
    import numpy as np
    text = (prose(80) + "日本語" * 300).encode()
    assert dedup.gear_hashes(np.frombuffer(text, np.uint8)).tolist() == plain_gear(text)
    ends = dedup.cut_points(text)
    assert ends == sorted(set(ends)) and ends[-1] == len(text) and dedup.cut_points(b"") == []
    parts = [text[a:b].decode() for a, b in zip([0, *ends], ends)]
    assert max(len(p.encode()) for p in parts) <= dedup.MAX_CHUNK


def test_chunks_resist_insertions():
    text = prose(300).encode()
    moved = b"some words put in front " + text
    chunks = [{t[a:b] for a, b in zip([0, *dedup.cut_points(t)], dedup.cut_points(t))} for t in (text, moved)]
    assert len(chunks[0] & chunks[1]) > 0.9 * len(chunks[0])


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage, other = prose(60), prose(60)
    texts = {i: f"{prose(rng.randint(5, 80))} {passage} {prose(rng.randint(5, 80))}" for i in range(10, 30)}
    clean = {i: f"{prose(100)}\nThe same short line here." for i in range(30, 50)}
    odd = {1: None, 2: "", 3: " ", 4: (other + " ") * 5, 50: prose(40)}
    rows = [(i, t, "a", i) for i, t in (texts | clean | odd).items()] + [(50, odd[50], "a", 50), (None, passage, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, start long")
    found = dedup.repeated_passages(dedup.repeated_chunks(docs)).collect()
    assert {r.id for r in found} == set(range(11, 30)) and {r.first_id for r in found} == {10}
    for r in found:
        assert texts[r.id].encode()[r.start:r.end] == texts[10].encode()[r.first_start:r.first_start + r.end - r.start]
        assert r.repeated_bytes > 0.6 * len(passage.encode())
    kept = dedup.remove_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    for r in kept.where("doc_id is not null").collect():
        if r.doc_id in range(11, 30):
            assert passage not in r.text and len(r.text) > len(texts[r.doc_id]) - len(passage) - 2
        else:
            assert r.text == (texts | clean | odd)[r.doc_id]


def test_chunks_resist_insertions_in_unspaced_text():
    signs = random.Random(5)
    text = "".join(chr(signs.randint(0x4E00, 0x9FA5)) for _ in range(600)).encode()
    moved = "新".encode() + text
    chunks = [{t[a:b] for a, b in zip([0, *dedup.cut_points(t)], dedup.cut_points(t))} for t in (text, moved)]
    assert len(chunks[0] & chunks[1]) > 0.8 * len(chunks[0]) > 15
    assert all(c.decode() for c in chunks[0] | chunks[1])


def test_runs_reach_every_chunk():
    for _ in range(200):
        ends, size = [], 0
        for _ in range(rng.randint(0, 9)):
            size += rng.randint(24, 130)
            ends.append(size)
        runs = dedup.passage_runs(ends, 100)
        assert all(b - a >= 100 for a, b in runs)
        assert size < 100 and not runs or all(any(a < end <= b for a, b in runs) for end in ends)


def test_passage_whose_sentences_stand_elsewhere_too(spark):
    sentences = [prose(10) + ". " for _ in range(8)]
    passage = "".join(sentences)
    texts = {i: prose(30) + " " + sentence + prose(30) for i, sentence in enumerate(sentences)}
    texts |= {i: f"{prose(40)} {passage}{prose(40)}" for i in (20, 30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found, = dedup.repeated_passages(dedup.repeated_chunks(docs)).collect()
    assert (found.id, found.first_id) == (30, 20) and found.repeated_bytes > 0.8 * len(passage.encode())
    kept = {r.doc_id: r.text for r in dedup.remove_repeats(docs).collect()}
    assert len(kept.pop(30)) < len(texts.pop(30)) - 0.8 * len(passage) and kept == texts


def test_many_spans_are_not_broadcast(spark):
    spans = spark.createDataFrame([(1, list(range(50)))], "id long, spans array<int>")
    plans = [
        join_measured(spark.range(3), spans, "id", "left", most, "spans")._jdf.queryExecution().optimizedPlan().toString() for most in (50, 49)
    ]
    assert ["strategy=broadcast" in plan for plan in plans] == [True, False]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert dedup.remove_repeats(empty).count() == 0
