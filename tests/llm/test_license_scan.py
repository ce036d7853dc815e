import textwrap

import pytest

from tillroll.llm import license_scan as scan

RANKER = scan.TemplateRanker(scan.TEMPLATES)


@pytest.mark.parametrize("name,wording", [(n, w) for n, ws in scan.TEMPLATES.items() for w in ws])
def test_each_template_finds_itself(name, wording):
    text = f"Some words before.\n{wording}\nAnd some after."
    (start, size, found, reduction, differences), = scan.find_notices(text, RANKER)
    assert (found, differences) == (name, []) and wording.rstrip(".") in text[start:start + size] and reduction > 0.3


MIT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions:"
)


@pytest.mark.parametrize("name,text", [("MIT", MIT_TEXT), ("GPL-3.0-or-later", scan.TEMPLATES["GPL-3.0-or-later"][1])])
@pytest.mark.parametrize("sign", ["", "# ", " * "])
def test_wrapped_notices(name, text, sign):
    wrapped = textwrap.fill(text, 80, initial_indent=sign, subsequent_indent=sign)
    (_, _, found, _, differences), = scan.find_notices(f"Title\n\n{wrapped}\n\nOther words.", RANKER)
    assert (found, differences) == (name, [])


@pytest.mark.parametrize("between", [" ", "\n", " Some more words on the license of other parts. "])
def test_every_notice_of_a_block(between):
    notices = {
        "MIT": "Licensed under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "GPL-3.0-or-later": scan.TEMPLATES["GPL-3.0-or-later"][1], "CC-BY-4.0": "Licensed under CC BY 4.0.",
    }
    text = between.join(notices.values())
    found = scan.find_notices(text, RANKER)
    assert [n[2] for n in found] == list(notices) and all(n[4] == [] for n in found)
    assert [text[n[0]:n[0] + n[1]] for n in found] == [n.rstrip(".") for n in notices.values()]


def test_later_versions_are_another_license():
    text = "This work is licensed under the GNU General Public License, version 3 or later."
    assert [n[2] for n in scan.find_notices(text, RANKER)] == ["GPL-3.0-or-later"]


def test_differences_are_listed():
    text = "licensed  under the\tterms of the Apache License, version 2.0."
    (_, _, name, _, differences), = scan.find_notices(text, RANKER)
    assert name == "Apache-2.0" and sorted(differences) == ["+of", "+terms", "+the"]


@pytest.mark.parametrize("text", [
    None, "", "no notice", "A driving license is needed. Ask for permission.", "Licensed under the Apache License, Version 1.1.",
    "This work is licensed under the GNU Lesser General Public License, version 2.",
    "the license of the poet " * 500,
])
def test_other_texts(text):
    assert scan.find_notices(text, RANKER) == []


def test_rows(spark):
    notice = "Released under the MIT License."
    rows = [(1, notice, "x"), (1, notice, "x"), (2, f"{notice}\n{'word ' * 200}\n{notice}", None), (3, None, None), (None, notice, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    assert sorted((r.doc_id or 0, r.license) for r in scan.scan_licenses(docs).collect()) == [(i, "MIT") for i in (0, 1, 1, 2, 2)]
    assert scan.scan_licenses(docs.where("false")).count() == 0


@pytest.mark.parametrize("name,wording", [(n, w) for n, ws in scan.TEMPLATES.items() for w in ws if len(w.split()) > 9])
def test_altered_notices_match_a_search_by_wording(name, wording):
    """A word put in and one left out: the license is that of the closest wording."""
    words = wording.split()
    at = next(i for i, w in enumerate(words) if w in ("is", "the", "this", "a", "in", "that", "are"))
    text = " ".join([*words[:at], *words[at + 1:-3], "kindly", *words[-3:]])
    closest = max(RANKER.primed, key=lambda t: scan.wording_differences(scan.TOKEN.findall(text.lower()), t[1])[0] * len(t[1]))[0]
    (_, _, found, _, differences), = scan.find_notices(text, RANKER)
    assert found == closest == name and len(differences) <= 2
