"""Token ids of whole Arrow text columns, encoding each distinct word once."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiflow.llm.words import slices

MOST_WORDS = 1_000_000  # distinct words whose ids a worker remembers
JOINED_WORDS = 200
_MARK = "\x1f"
# White space around a space, or a mark: words of such texts can't be cut apart safely.
_UNSAFE = r"(?:\s|\p{Z}|\p{C}) (?:\s|\p{Z}|\p{C}|$)|" + _MARK
_LOADED: dict[str, "WordEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read on the driver so that workers need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoder(content: bytes) -> "WordEncoder":
    """This worker's encoder for a tokenizer; words it has seen are kept between tasks."""
    key = str(hash(content))
    if key not in _LOADED:
        _LOADED[key] = WordEncoder(content)
    return _LOADED[key]


class WordEncoder:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``.

    The tokenizers used here never join a word with the white space after it,
    so a text's ids are those of its words, each with the space before it.
    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.joined = (Tokenizer.from_str(content.decode()) for _ in range(2))
        self.tokenizer.encode_special_tokens = True
        # A special token cuts a text before anything else does, so words on both its sides are encoded alone.
        special = [(i, t.content) for i, t in self.joined.get_added_tokens_decoder().items() if t.special]
        self.between = special[0] if special else None
        self.special = re.compile("|".join(re.escape(text) for _, text in special))
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, np.uint32)
        self.lengths = np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([*ids, np.empty(0, np.uint32)]), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, with JOINED_WORDS words in each call, which costs less than a call for each."""
        if not self.between or self.special.search("\n".join(words)):
            return self._encode(words)
        mark, text = self.between
        joined = [text.join(words[i:i + JOINED_WORDS]) + text for i in range(0, len(words), JOINED_WORDS)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.joined.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _known(self, words: pa.Array) -> np.ndarray:
        """Index of each word among those known; learns new ones."""
        if len(self.words) > MOST_WORDS:
            self._forget()
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            new = words.filter(at.is_null())
            for i in range(0, len(new), 20_000):
                ids, lengths = self._encode_words(new.slice(i, 20_000).to_pylist())
                self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            self.words = pa.concat_arrays([self.words, new])
            at = pc.index_in(words, value_set=self.words)
        return at.to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and for each text the index of its first id (with the end as last entry)."""
        texts = texts.cast(pa.string()).fill_null("")
        unsafe = pc.match_substring_regex(texts, _UNSAFE)
        cut = pc.split_pattern(pc.replace_substring(pc.if_else(unsafe, "", texts), " ", _MARK + " "), _MARK)
        words = cut.flatten().dictionary_encode()
        word = self._known(words.dictionary)[words.indices.to_numpy()]
        lengths = self.lengths[word]
        first = np.concatenate([[0], np.cumsum(self.lengths)])[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = ends[np.asarray(cut.offsets) - cut.offsets[0].as_py()]
        rows = np.flatnonzero(unsafe.to_numpy(zero_copy_only=False))
        if not len(rows):
            return ids, offsets
        whole, sizes = self._encode(texts.take(pa.array(rows)).to_pylist())
        ids = np.insert(ids, np.repeat(offsets[rows], sizes), whole)
        grown = np.zeros(len(offsets), np.int64)
        grown[rows + 1] = sizes
        return ids, offsets + np.cumsum(grown)


def encoded_slices(content: bytes, batches, end_id: int):
    """For slices of record batches with ``text`` as last column: the slice, its ids and their offsets.

    ``end_id`` follows each text's own ids.
    """
    known = encoder(content)
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        if texts.null_count:
            texts = texts.fill_null("")
        for start, stop in slices(texts):
            ids, offsets = known.encode(texts.slice(start, stop - start))
            ids = np.insert(ids, offsets[1:], end_id)
            yield batch.slice(start, stop - start), ids, offsets + np.arange(len(offsets))
