"""Training sequences by bounded-space online packing."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.encoding import encoded_slices, tokenizer_file
from epiflow.llm.tables import documents, saved
from epiflow.session import ship_package

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
LEAST_PIECE = 8  # a document is cut to fill a window only if the gap has room for so many tokens
MERGED_PARTITIONS = 64  # partitions whose last, partly filled windows are merged together
END_ID = 1

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
        ("partition", pa.int64()),
    ]
)
PIECES_SQL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "ids binary, partition long"
)


class Packer:
    """Packs pieces ``(doc_id, start, doc_tokens, ids)`` into windows, of which OPEN_WINDOWS at most are open."""

    def __init__(self, first_id: int, partition: int):
        self.next_id, self.partition = first_id, partition
        self.windows: list[list] = []
        self.room = np.empty(0, np.int64)
        self.done: list[tuple] = []

    def add(self, doc_id, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        while len(ids) >= SEQUENCE_TOKENS:
            self._emit([(doc_id, start, doc_tokens, ids[:SEQUENCE_TOKENS])])
            start, ids = start + SEQUENCE_TOKENS, ids[SEQUENCE_TOKENS:]
        while len(ids):
            fits = np.flatnonzero(self.room >= len(ids))
            if len(fits):
                self._place(fits[self.room[fits].argmin()], (doc_id, start, doc_tokens, ids))
                return
            if len(self.windows) < OPEN_WINDOWS:
                self.windows.append([])
                self.room = np.append(self.room, SEQUENCE_TOKENS)
                continue
            fullest = int(self.room.argmin())
            room = int(self.room[fullest])
            if room >= LEAST_PIECE:
                self._place(fullest, (doc_id, start, doc_tokens, ids[:room]))
                start, ids = start + room, ids[room:]
            else:
                self._close(fullest)

    def _place(self, window: int, piece: tuple) -> None:
        self.windows[window].append(piece)
        self.room[window] -= len(piece[3])
        if not self.room[window]:
            self._close(window)

    def _close(self, window: int) -> None:
        self._emit(self.windows.pop(window))
        self.room = np.delete(self.room, window)

    def _emit(self, pieces: list[tuple], keep_ids: bool = False) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            data = ids.astype("<u4").tobytes()
            self.done.append(
                (doc_id, start, len(ids), zlib.crc32(data), doc_tokens, self.next_id, offset,
                 data if keep_ids else None, self.partition)
            )
            offset += len(ids)
        self.next_id += 1

    def finish(self, keep_ids: bool) -> None:
        """Merge the open windows into full ones; at most one stays partly filled, with its ids if asked for."""
        pieces, room = [], SEQUENCE_TOKENS
        for doc_id, start, doc_tokens, ids in (piece for window in self.windows for piece in window):
            while len(ids):
                pieces.append((doc_id, start, doc_tokens, ids[:room]))
                taken = len(pieces[-1][3])
                start, ids, room = start + taken, ids[taken:], room - taken
                if not room:
                    self._emit(pieces)
                    pieces, room = [], SEQUENCE_TOKENS
        if pieces:
            self._emit(pieces, keep_ids)

    def taken(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        return pa.RecordBatch.from_pylist([dict(zip(PIECES.names, r)) for r in rows], PIECES)


def _packed(content: bytes, end_id: int):
    def pack(batches):
        partition = TaskContext.get().partitionId()
        packer = Packer(partition << 32, partition)
        for batch, ids, offsets in encoded_slices(content, batches, end_id):
            for doc_id, a, b in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:]):
                packer.add(doc_id, 0, int(b - a), ids[a:b].copy())
            yield packer.taken()
        packer.finish(keep_ids=True)
        yield packer.taken()

    return pack


def _merged(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    packer = Packer(pieces["sequence_id"][0].as_py(), pieces["partition"][0].as_py())
    packer.windows = [
        [(r["doc_id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4"))] for r in pieces.to_pylist()
    ]
    packer.finish(keep_ids=False)
    return pa.Table.from_batches([packer.taken()])


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents in sequences of at most SEQUENCE_TOKENS tokens.

    Each row is a run of one document's tokens: where it starts in the document
    and at which offset of which sequence it lies. Every token, ``end_id`` after
    each text included, lies in exactly one piece; a null or empty text has that
    token only. Rows are packed one by one, so repeated or null ``doc_id`` are
    packed like others. Only ``doc_id`` and ``text`` are read.

    Each partition keeps OPEN_WINDOWS sequences open. A document goes whole into
    the one that it fills best; if it fits nowhere, it fills up the fullest,
    which leaves. The open windows at a partition's end are merged into full
    ones, and the last ones of MERGED_PARTITIONS partitions with each other.
    """
    ship_package(docs.sparkSession)
    pieces = docs.select("doc_id", "text").mapInArrow(_packed(tokenizer, end_id), PIECES_SQL)
    pieces = saved(pieces, "packed")
    last = pieces.where("ids is not null").withColumn("merge", F.expr(f"partition div {MERGED_PARTITIONS}"))
    merged = last.groupBy("merge").applyInArrow(_merged, PIECES_SQL)
    return pieces.where("ids is null").unionByName(merged).drop("ids", "partition")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed with the word tokenizer that TOKENIZER_DIR holds."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
