"""Token files: raw ids with a minimal perfect hash index for access by document key.

A shard is two files. ``NAME.ids`` holds the ids of its documents one after
another, as little-endian unsigned integers of 16 bits (32 if the vocabulary
needs them). ``NAME.index`` is an Arrow file with the hash table, and for each
slot the key's fingerprint, first document and number of documents; document
offsets follow. Files are read and written through Arrow's file systems, so the
folder may lie on any store that Arrow knows.
"""

from __future__ import annotations

import io
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm import perfect_hash
from epiflow.llm.encoding import encoded_slices, tokenizer_file
from epiflow.llm.tables import documents, saved
from epiflow.session import ship_package
from epiflow.workspace import run_folder

END_ID = 2
READ_BYTES = 8 << 20
READ_GAP_BYTES = 64 << 10
NO_KEY = -(1 << 63)  # documents without an id share this key


def _keys(ids: pa.Array) -> np.ndarray:
    return ids.cast(pa.int64()).fill_null(NO_KEY).to_numpy(zero_copy_only=False)


def _index(keys: np.ndarray, offsets: np.ndarray) -> bytes:
    distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
    hashed = distinct.view(np.uint64)
    table = perfect_hash.build(hashed)
    slot = perfect_hash.lookup(table, len(hashed), hashed)
    by_slot = np.empty((3, len(hashed)), np.int64)
    by_slot[:, slot] = perfect_hash.fingerprints(hashed), first, rows
    arrays = [pa.array([a]) for a in (table.astype(np.int64), *by_slot, offsets)]
    batch = pa.RecordBatch.from_arrays(arrays, ["table", "fingerprint", "first", "rows", "offsets"])
    sink = io.BytesIO()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


class Shard:
    """One shard, open for keyed access."""

    def __init__(self, path: str, width: int):
        self.store, name = fs.FileSystem.from_uri(path)
        with self.store.open_input_file(name + ".index") as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        self.table, self.fingerprint, self.first, self.rows, self.offsets = (
            batch.column(i).flatten().to_numpy() for i in range(5)
        )
        self.name, self.kind = name, np.dtype(f"<u{width}")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; 0 documents for keys that are not here."""
        hashed = keys.astype(np.int64).view(np.uint64)
        slot = perfect_hash.lookup(self.table, len(self.first), hashed)
        return self.first[slot], np.where(self.fingerprint[slot] == perfect_hash.fingerprints(hashed), self.rows[slot], 0)

    def read(self, rows: np.ndarray):
        """The ids of each document in ``rows`` (ascending), with neighbours read together."""
        width = self.kind.itemsize
        with self.store.open_input_file(self.name + ".ids") as file:
            a = 0
            while a < len(rows):
                b, start = a + 1, self.offsets[rows[a]]
                while (
                    b < len(rows)
                    and (self.offsets[rows[b] + 1] - start) * width <= READ_BYTES
                    and (self.offsets[rows[b]] - self.offsets[rows[b - 1] + 1]) * width <= READ_GAP_BYTES
                ):
                    b += 1
                data = np.frombuffer(file.read_at(int(self.offsets[rows[b - 1] + 1] - start) * width, int(start) * width), self.kind)
                for row in rows[a:b]:
                    yield data[self.offsets[row] - start:self.offsets[row + 1] - start]
                a = b


def _located(folder: str) -> str:
    return folder if "://" in folder else "file://" + folder.removeprefix("file:")


def _width(tokenizer: bytes, end_id: int) -> int:
    """Bytes that an id takes."""
    from tokenizers import Tokenizer

    return 2 if max(Tokenizer.from_str(tokenizer.decode()).get_vocab_size(), end_id + 1) <= 1 << 16 else 4


def _write(content: bytes, end_id: int, width: int, folder: str, indexed: bool = True):
    def write(batches):
        number = TaskContext.get().partitionId()
        path = f"{folder}/{number:06d}-{uuid.uuid4().hex[:8]}"  # a repeated task writes another file
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0])
        keys, lengths = [], []
        with store.open_output_stream(name + ".ids") as file:
            for batch, ids, offsets in encoded_slices(content, batches, end_id):
                keys.append(_keys(batch.column(0)))
                lengths.append(np.diff(offsets))
                file.write(ids.astype(f"<u{width}").tobytes())
        if not keys:
            return
        keys, offsets = np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        if indexed:
            with store.open_output_stream(name + ".index") as file:
                file.write(_index(keys, offsets))
        row = {"shard": number, "path": path, "least": keys.min(), "most": keys.max(), "tokens": offsets[-1], "width": width}
        yield pa.RecordBatch.from_pylist([row])

    return write


_SHARD = "shard long, path string, least long, most long, tokens long, width long"


def write_flat_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = END_ID) -> DataFrame:
    """Encode all texts into flat files without an index, in the order in which they are read; returns ``(file, length, width)``.

    ``end_id`` follows each document; null texts are empty. The list names only
    files of tasks that counted, with their size and that of an id in bytes.
    """
    ship_package(docs.sparkSession)
    write = _write(tokenizer, end_id, _width(tokenizer, end_id), _located(folder), indexed=False)
    files = saved(docs.select("doc_id", "text").mapInArrow(write, _SHARD), "flat-files")
    return files.select(F.concat("path", F.lit(".ids")).alias("file"), (F.col("tokens") * F.col("width")).alias("length"), "width")


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = END_ID) -> DataFrame:
    """Encode all texts into shards under ``folder``, in ascending ``doc_id`` order; returns the list of shards.

    ``end_id`` follows each document; null texts are empty. Rows that repeat a
    ``doc_id`` are all written, in the order of their texts' hashes, and found
    under the one key; rows without an id come first and share a key. The list
    names only files of tasks that counted, with each shard's keys, number of
    tokens and ``start``, the tokens of all shards before it.
    """
    ship_package(docs.sparkSession)
    ordered = docs.select("doc_id", F.xxhash64("text").alias("h"), "text").repartitionByRange("doc_id", "h")
    ordered = ordered.sortWithinPartitions("doc_id", "h").select("doc_id", "text")
    shards = saved(ordered.mapInArrow(_write(tokenizer, end_id, _width(tokenizer, end_id), _located(folder)), _SHARD), "token-shards")
    # One task sees this list, which has a row per shard, not per document.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("tokens").over(earlier)
    return shards.withColumn("start", F.coalesce(before, F.lit(0)))


def _read(shards: list):
    least, most = (np.array([s[name] for s in shards], np.int64) for name in ("least", "most"))

    def read(batches):
        opened = None, None
        for batch in batches:
            keys, out = _keys(batch.column(0)), []
            # Shards are in ascending order of their keys, and a key that was repeated may lie in several.
            first, last = np.searchsorted(most, keys, "left"), np.searchsorted(least, keys, "right")
            spread = np.maximum(0, last - first)
            keys, at = np.repeat(keys, spread), np.repeat(first - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
            for number in np.unique(at).tolist():
                here, shard = keys[at == number], shards[number]
                if opened[0] != shard.path:
                    opened = shard.path, Shard(shard.path, shard.width)
                first, count = opened[1].find(here)
                order = np.argsort(first, kind="stable")
                here, first, count = here[order], first[order], count[order]
                rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                starts = opened[1].offsets[rows] + shard.start
                for key, start, ids in zip(np.repeat(here, count).tolist(), starts.tolist(), opened[1].read(rows)):
                    out.append((None if key == NO_KEY else key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            names = ("doc_id", "start", "n_tokens", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names)

    return read


def read_token_files(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document stored under the ids in ``keys``.

    The list of shards goes to every task; it has a row per shard, in which a
    key's shard is found by binary search. Keys are range-partitioned, so a task
    opens few shards.
    """
    ship_package(keys.sparkSession)
    wanted = keys.select("doc_id").distinct().repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return wanted.mapInArrow(
        _read(shards.orderBy("shard").collect()), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def indexed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents with the byte-level tokenizer that TOKENIZER_DIR holds, and read every one back by its key."""
    docs = documents(spark, folder)
    shards = write_token_files(docs, run_folder(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(shards, docs)
