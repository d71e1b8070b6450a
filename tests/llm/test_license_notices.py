"""License notices against a plain search of all passages, on small made-up texts."""

import re

import pytest

from larder.llm.license_notices import TEMPLATES, WORD, Template, license_notices

FILLER = " ".join(f"w{i}" for i in range(500))
NOTICE = next(t.text for t in TEMPLATES if t.label == "bsd")
TEXTS = {
    1: "Released under the MIT License.",
    2: "under the\n\nMIT -- license, under the mit license",
    3: FILLER + " Apache License, Version 2.0 " + FILLER + " CC BY-NC " + FILLER,
    4: None,
    5: "",
    6: " ... \n",
    7: "license mit the under",
    8: FILLER + " " + NOTICE.replace("binary", "compiled").upper() + " " + FILLER,
    9: " ".join(NOTICE.split()[:9]),
    10: "UNDER THE MİT LICENSE and under the mit licenſe, Kind",
    11: "cc by nc " * 200,
}


def phrase_places(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, t.label) for t in TEMPLATES if t.phrase for i in range(len(words)) if words[i:i + len(t.text.split())] == t.text.split()]
    return len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({n for _, n in found}))


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operator uses inside, and one row twice."""
    return spark.createDataFrame([(i, t, "a", i) for i, t in [*TEXTS.items(), (1, TEXTS[1])]], "doc_id long, text string, token string, row long")


def test_phrases_equal_a_plain_search(docs):
    rows = license_notices(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrase_places(TEXTS[r.doc_id])


def test_notices_are_found_by_their_share_of_words(docs):
    labels = {r.doc_id: (r.labels, round(r.score, 2)) for r in license_notices(docs).collect()}
    assert labels[8] == ("bsd", 0.95)
    assert labels[9] == labels[7] == labels[4] == ("", 0)
    assert labels[3] == ("apache-2,cc-by-nc", 1)


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_join_loses_no_block(spark, percent):
    """Every share of a template's words that reaches the threshold is found, however the words are chosen."""
    template = [f"t{i}" for i in range(8)]
    texts = [(i, " ".join(w for k, w in enumerate(template) if i >> k & 1) + " x y") for i in range(256)]
    found = license_notices(spark.createDataFrame(texts, "doc_id long, text string"), templates=[Template("t", " ".join(template), percent)])
    assert {r.doc_id for r in found.collect() if r.labels} == {i for i in range(256) if 100 * i.bit_count() >= percent * 8}


def test_empty_table(docs):
    assert license_notices(docs.where("false")).count() == 0
