"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from epiflow.llm import near_duplicates as module
from epiflow.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                label[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return sorted(
        (
            (d, len(s), smallest.get(root(i)), d == smallest.get(root(i)))
            for i, ((d, _), s) in enumerate(zip(rows, sets))
        ),
        key=repr,
    )


def made_up_rows():
    """Families of edited copies around a source text, chains, short texts, repeats and nulls."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        source = rng.choices(words, k=rng.choice([8, 40, 150, 300]))
        for _ in range(25):
            copy = list(source)
            for _ in range(rng.randint(0, max(1, len(copy) // 20))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    chain = rng.choices(words, k=100)
    for _ in range(10):
        chain = chain[4:] + rng.choices(words, k=4)
        rows.append("\t".join(chain).upper())
    rows += ["", None, " \n", "one", "One", "two words", "a b c d", "a b c d e", "É é", "é é", "x " * 5000, rows[0], rows[0]]
    rng.shuffle(rows)
    ids = [*range(len(rows))]
    ids[5], ids[9], ids[20] = None, 8, None
    return list(zip(ids, rows))


def test_components_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, set_id string")
    got = near_duplicates(docs.repartition(4)).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_buckets_of_many_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BUCKET_BLOCK", 7)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
