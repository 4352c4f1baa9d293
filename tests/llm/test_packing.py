"""Word-wise encoding against the tokenizer itself, and packing as an exact round trip."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from epiflow.llm.encoding import WordEncoder, tokenizer_file
from epiflow.llm.packing import SEQUENCE_TOKENS, pack_documents

ODD_TEXTS = [
    "", None, " ", "  ", "a", " a", "a ", "a  b", "a \nb", "a\n b", "a\n  b \t c", "it's we'll 'x", "É é x   y",
    "é ́x", "<|endoftext|> <|startoftext|>x", "日本語 テキスト 😀 👩‍👩‍👧", "x\x1fy z", "1234 5 6,7.8", "a\r\n\r\n b", "ΣΑΣ Σ İ ß ŉ",
    "\x00 a \x07 b",
]


def texts():
    rng = random.Random(1)
    parts = ["the", "of", " ", "\n", "Then", "thnd,", "42", "!!", "ü", "'s", "\t", "longerword"]
    return ODD_TEXTS + [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(200)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_whole_texts(name):
    content = tokenizer_file(name)
    whole = Tokenizer.from_str(content.decode())
    whole.encode_special_tokens = True
    plain = [t for t in texts() if "<|" not in (t or "")]  # whose words are encoded many at a time
    for some in (texts(), plain):
        ids, offsets = WordEncoder(content).encode(pa.array(some, pa.string()))
        for i, text in enumerate(some):
            assert ids[offsets[i]:offsets[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, text


def test_every_token_lies_in_one_piece(spark):
    content = tokenizer_file("word_bpe_49k.json")
    rows = [(i if i % 50 else None, t, 1) for i, t in enumerate(texts())] + [(900, "word of " * 4000, 1), (901, "a b c d", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    pieces = pack_documents(docs, content).toPandas()
    whole = WordEncoder(content)
    expected = sum(len(whole.encode(pa.array([t], pa.string()))[0]) + 1 for _, t, _ in rows)
    assert pieces.length.sum() == expected
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, sequence in sequences:
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= SEQUENCE_TOKENS
    assert sequences.length.sum().lt(SEQUENCE_TOKENS - 8).sum() <= 1
    ids = np.append(whole.encode(pa.array([texts()[60]], pa.string()))[0], 1).astype("<u4")
    for piece in pieces[pieces.doc_id == 60].itertuples():
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes())
        assert piece.doc_tokens == len(ids)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
