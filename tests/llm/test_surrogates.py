"""Surrogates keep type, format and identity. All names, addresses and numbers here are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from epiflow.llm.surrogates import _luhn, assigned, entities, surrogate, with_surrogates

ROWS = [
    (1, "Mail jo.81@mail3.example.com or JO.81@MAIL3.EXAMPLE.COM now, call +1 (743) 555-3824."),
    (2, "jo.81@mail3.example.com wrote from 152.143.123.131 with card 4111111111111111 4111 1111 1111 1111"),
    (3, "Herr Karl Meier and Frau Meier met Mrs Anna Smith; господин Петров came"),
    (4, 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" version 4.0. of 2024'),
    (5, "nothing private here, 12 of 100"), (6, ""), (7, None), (7, None), (1, "phone 743-555-3824!"),
]


def test_documents(spark):
    docs = spark.createDataFrame([(t, d, "x") for d, t in ROWS], "text string, doc_id long, surrogate string")
    got = with_surrogates(docs, b"key")
    assert got.columns == docs.columns
    texts = {}
    for row in got.collect():
        texts.setdefault(row.doc_id, []).append(row.text)
    assert texts[5] == ["nothing private here, 12 of 100"] and texts[6] == [""] and texts[7] == [None, None]
    first = next(t for t in texts[1] if t.startswith("Mail"))
    lower, upper = re.findall(r"\S+@\S+\.(?:com|COM)", first)
    assert lower.upper() == upper and lower != "jo.81@mail3.example.com" and lower in texts[2][0]
    assert re.fullmatch(r"[a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", lower)
    cards = re.search(r"card (\d{16}) ([\d ]{19})", texts[2][0])
    assert cards[1] == cards[2].replace(" ", "") != "4111111111111111" and _luhn(cards[1][:15]) == int(cards[1][15])
    karl, meier, again, anna, smith, petrov = re.fullmatch(
        r"Herr (\S+) (\S+) and Frau (\S+) met Mrs (\S+) (\S+); господин (\S+) came", texts[3][0]
    ).groups()
    assert meier == again != smith and re.fullmatch("[А-я-]+", petrov) and {karl, anna}.isdisjoint({"Karl", "Anna"})
    assert texts[4][0].endswith("version 4.0. of 2024") and "24be64439e3e" not in texts[4][0]
    assert with_surrogates(docs.limit(0), b"key").count() == 0


def test_entities_without_three_digits_in_a_row(spark):
    # Made up for the test: each is the only entity of its text.
    private = ["a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6", "A1B2C3D4E5F6A7B8C9D0E1F2A3B4C5D6E7F8A9B0", "MT84 MALT 01AB 2CD3 EF45"]
    docs = spark.createDataFrame([(i, f"made up: {x} ends") for i, x in enumerate(private)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in with_surrogates(docs, b"key").collect()}
    for i, found in enumerate(private):
        assert found not in got[i] and re.fullmatch("made up: [A-Za-z0-9 ]{%d} ends" % len(found), got[i])


def test_permutation_is_one_to_one():
    for kind in ("number", "phone"):
        assert len({surrogate(b"k", kind, f"{i:07}") for i in range(5000)}) == 5000
    addresses = [f"{a}@{b}.com" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    others = [surrogate(b"k", "email", a) for a in addresses]  # every value of the shape occurs
    assert sorted(others) == addresses and all(a != b for a, b in zip(addresses, others))


def test_digits_of_other_scripts(spark):
    # Made-up numbers; the first two texts hold the same phone number.
    rows = ["call +1 (743) 555-3824", "call +١ (٧٤٣) ٥٥٥-٣٨٢٤", "in 2024, order ١٢٣٤٥٦٧٨", "at १९२.१६८.१.१०.", "MT८४ MALT 01AB 2CD3 EF45", "٤١١١111111111111"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [r.text for r in with_surrogates(docs, b"key").orderBy("doc_id").collect()]
    assert got[1].translate({ord("٠") + i: str(i) for i in range(10)}) == got[0] != rows[0]
    assert re.fullmatch("in 2024, order [٠-٩]{8}", got[2]) and re.fullmatch(r"at (?:[०-९]{1,3}\.){4}", got[3])
    assert re.fullmatch("[٠-٩]{4}[0-9]{12}", got[5]) and all(a != b for a, b in zip(got, rows))


def test_very_long_text(spark):
    text = "some words " * 200_000 + "then 743-555-3824"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = with_surrogates(docs, b"key").first().text
    assert got[:-12] == text[:-12] and got != text


def test_many_names_stay_distinct(spark):
    names = spark.range(300).select(F.lit("surname").alias("kind"), F.concat(F.lit("name"), F.expr("repeat('x', int(id))")).alias("form"))
    got = assigned(names, b"k")
    assert got.count() == got.select("surrogate").distinct().count() == 300


def test_plain_text_has_no_entities():
    assert entities("In 1999, 4.0. and 12-14 of 100.000 people; Mr. and Mrs. of") == []
