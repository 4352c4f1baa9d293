"""Greedy string tiling against a plain version, and planted passages among clean documents."""

from __future__ import annotations

import random

import numpy as np

from epiflow.llm.decontamination import contaminated, tiles, without_benchmark


def plain_tiles(a, b, least):
    a, b, laid = list(a), list(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and a[i + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return laid
        a[i:i + n], b[j:j + n] = [None] * n, [None] * n
        b.insert(j, None)
        laid.append(n)


def test_tiles():
    rng = np.random.default_rng(2)
    for _ in range(60):
        item, text = (rng.integers(1, 5, n).astype(np.uint64) for n in (25, 60))
        assert tiles(item, text, 3) == plain_tiles(item.tolist(), text.tolist(), 3)
    assert tiles(item[:0], text) == tiles(item, text[:0]) == []


def test_planted_passages(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(20)] + [(20, "too short"), (21, None), (22, "a " * 30), (0, "")]
    rows, leaks = [], set()
    for doc in range(300):
        text = rng.choices(words, k=rng.choice([3, 50, 400]))
        if doc % 10 == 0:
            item, passage = items[doc // 10 % 20][0], items[doc // 10 % 20][1].upper().split()
            if doc % 20:
                passage = passage[20:] + [",", "-"] + passage[:20]  # reordered
            text[2:2] = passage
            leaks.add((doc, item))
        elif doc % 10 == 1:
            text[2:2] = items[3][1].split()[:15]  # too little of it
        rows.append((doc, " ".join(text), 0))
    rows += [(400, None, 0), (401, "", 0), (402, "a " * 50, 0), (0, rows[0][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item long").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaks | {(402, 22)}
    assert without_benchmark(docs, benchmark).count() == len(rows) - len(leaks) - 2
    assert contaminated(docs.limit(0), benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0
