"""Token files as exact round trips: by key through the index, and by separator scan without it."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from epiflow.llm import perfect_hash, token_counts
from epiflow.llm.encoding import WordEncoder, tokenizer_file
from epiflow.llm.token_files import read_token_files, write_token_files

ROWS = [(7, "the of", 1), (3, "", 2), (3, "again  and again", 3), (None, "no id", 4), (-5, None, 5), (12, "word " * 3000, 6)]
ROWS += [(i, f"text {i} !", 0) for i in range(100, 400)] + [(100, "text 100 !", 0)]


def test_perfect_hash():
    for n in (0, 1, 2, 3, 10, 1000, 50_000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
        assert sorted(perfect_hash.lookup(perfect_hash.build(keys), n, keys)) == list(range(n)) if n else True


def expected(end_id):
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    return {(d, t): np.append(encoder.encode(pa.array([t], pa.string()))[0], end_id).astype("<u4") for d, t, _ in ROWS}


def test_documents_come_back_by_key(spark, scratch_dir):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, start int").repartition(3)
    shards = write_token_files(docs, scratch_dir + "/keyed", tokenizer_file("byte_bpe_50k.json"), 2)
    got = sorted(map(tuple, read_token_files(shards, docs).collect()), key=lambda r: r[1])
    texts = expected(2)
    assert sorted((r[0] is not None, r[0], r[2], r[3]) for r in got if r[0] is not None) == sorted(
        (True, d, len(texts[d, t]), zlib.crc32(texts[d, t].tobytes())) for d, t, _ in ROWS if d is not None
    )
    assert [r[1] for r in got] == [0, *np.cumsum([r[2] for r in got])[:-1]]
    assert [r[0] for r in got] == [None, *sorted(d for d, _, _ in ROWS if d is not None)]
    absent = spark.createDataFrame([(55,)], "doc_id long")
    assert read_token_files(shards, absent).count() == 0


def test_separator_scan_across_blocks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 64)
    rng = np.random.default_rng(5)
    ids = rng.integers(0, 9, 3000).astype("<u2")
    ids[500:900] = 3  # a document longer than several blocks
    for name, content in {"a": ids.tobytes() + b"x", "b": b"", "c": np.array([9, 9, 4, 4], "<u2").tobytes()}.items():
        with open(f"{scratch_dir}/{name}.flat", "wb") as file:
            file.write(content)
    got = token_counts.token_counts(spark, scratch_dir + "/*.flat", 8).toPandas()
    ends = [0, *(np.flatnonzero(ids == 8) + 1), *([len(ids)] if ids[-1] != 8 else [])]
    of_a = got[got.file.str.endswith("a.flat")].sort_values("document")
    assert of_a.start.tolist() == ends[:-1] and of_a.n_tokens.tolist() == np.diff(ends).tolist()
    assert got[got.file.str.endswith("c.flat")].iloc[0].tolist()[1:] == [0, 0, 4, False]


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    shards = write_token_files(docs, scratch_dir + "/none", tokenizer_file("byte_bpe_50k.json"))
    assert read_token_files(shards, docs).count() == 0
