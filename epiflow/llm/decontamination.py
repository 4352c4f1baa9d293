"""Documents that hold benchmark passages, found by greedy string tiling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.tables import documents, saved
from epiflow.llm.words import PLAIN_BYTE_VALUES, SHINGLE_WORDS, slices, window_hashes, word_hashes
from epiflow.session import ship_package

LEAST_COVERAGE = 0.5  # share of a benchmark item's words that tiles must cover
FILTER_BITS = 1 << 24  # of a Bloom filter of benchmark seeds with two bits a seed: 2 MB for a benchmark of any size

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _filter_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    seeds = seeds.view(np.uint64)
    return (seeds >> np.uint64(40)).astype(np.int64), (seeds & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _seeded(bloom: np.ndarray | None):
    """Of texts with a seed in ``bloom`` (None: of all): key columns, words, seeds and how often each occurs."""

    def find(batches):
        for batch in batches:
            keys, texts = batch.columns[:-1], batch.column(batch.num_columns - 1)
            rows, word_lists, seed_lists, counts = [], [], [], []
            for start, stop in slices(texts):
                words, first = word_hashes(texts.slice(start, stop - start), PLAIN_BYTE_VALUES)
                windows = window_hashes(words, SHINGLE_WORDS)
                hit = np.ones(len(windows), bool)
                if bloom is not None:
                    high, low = _filter_bits(windows)
                    hit = bloom[high] & bloom[low]
                hits = np.flatnonzero(hit)
                bounds = np.searchsorted(hits, first)
                for i in np.flatnonzero(np.diff(bounds)):
                    own = hits[bounds[i]:bounds[i + 1]]
                    own = own[own <= first[i + 1] - SHINGLE_WORDS]  # not across two texts
                    if len(own):
                        seeds, times = np.unique(windows[own], return_counts=True)
                        rows.append(start + i)
                        word_lists.append(words[first[i]:first[i + 1]].view(np.int64))
                        seed_lists.append(seeds.view(np.int64))
                        counts.append(times)
            of_longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [k.take(pa.array(rows, pa.int64())) for k in keys]
                + [pa.array(x, of_longs) for x in (word_lists, seed_lists, counts)],
                [*batch.schema.names[:-1], "words", "seeds", "times"],
            )

    return find


def _bloom(seeds: DataFrame) -> np.ndarray:
    """The filter of all seeds, put together by Spark; FILTER_BITS / 64 rows at most reach the driver."""
    places = F.array(F.shiftrightunsigned("seed", 40), F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)))
    bits = seeds.select(F.explode(places).alias("bit"))
    words = bits.groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    packed = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in words.collect():
        packed[word] = value
    return np.unpackbits(packed.view(np.uint8), bitorder="little").view(bool)


class _Windows:
    """Karp-Rabin hashes of any window of a word sequence, and which words are marked."""

    def __init__(self, words: np.ndarray, marked: np.ndarray):
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.powers, self.marked = np.cumprod(powers, dtype=np.uint64), marked
        sums = np.cumsum(words * self.powers[:-1], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def unmarked(self, size: int, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows without a marked word, and their hashes, scaled alike for all sequences."""
        marks = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marks[size:] == marks[:len(marks) - size]) if size < len(marks) else marks[:0]
        return starts, (self.sums[starts + size] - self.sums[starts]) * longest[len(longest) - 1 - starts]


def tiles(item: np.ndarray, text: np.ndarray, least: int = SHINGLE_WORDS) -> list[int]:
    """Lengths of the tiles that greedy string tiling lays over ``item`` and ``text`` (word hashes).

    Again and again, the longest match of unmarked words in both is marked, the
    leftmost one of equals, until none has ``least`` words. The longest length
    is found by bisection over Karp-Rabin hashes of all windows of a length.
    """
    seeds = np.isin(window_hashes(text, least), window_hashes(item, least))
    shared = np.zeros(len(text) + 1, np.int64)
    np.add.at(shared, np.flatnonzero(seeds), 1)
    np.add.at(shared, np.flatnonzero(seeds) + least, -1)
    inside = np.flatnonzero(np.cumsum(shared)[:-1])  # only words of shared seeds can match
    gaps = np.flatnonzero(np.diff(inside) > 1) + 1
    text = np.insert(text[inside], gaps, 0)
    marked = np.zeros(len(text), bool)
    marked[gaps + np.arange(len(gaps))] = True
    a, b = _Windows(item, np.zeros(len(item), bool)), _Windows(text, marked)
    scale = max(a.powers, b.powers, key=len)

    def match(size: int):
        (at, of_item), (there, of_text) = a.unmarked(size, scale), b.unmarked(size, scale)
        found = np.flatnonzero(np.isin(of_item, of_text))
        return (at[found[0]], there[np.flatnonzero(of_text == of_item[found[0]])[0]]) if len(found) else None

    laid = []
    longest = min(len(item), len(text))
    while best := match(least):
        low, high = least, longest + 1
        while high - low > 1:
            middle = (low + high) // 2
            if found := match(middle):
                low, best = middle, found
            else:
                high = middle
        a.marked[best[0]:best[0] + low] = b.marked[best[1]:best[1] + low] = True
        laid.append(low)
        longest = low
    return laid


def _tiled(batches):
    for batch in batches:
        of_item, of_text = (batch.column(i) for i in (3, 4))
        found = []
        for i in range(len(batch)):
            item, text = (c[i].values.to_numpy().view(np.uint64) for c in (of_item, of_text))
            laid = tiles(item, text)
            found.append((len(laid), max(laid, default=0), sum(laid), len(item)))
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(4)]
        names = ["n_tiles", "longest_tile", "covered_words", "item_words"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], [*batch.schema.names[:3], *names])


def contaminated(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """``(doc_id, item_id, coverage, ...)`` for each document and benchmark item that it holds most of.

    Words are compared without ASCII punctuation and case. A document is a
    candidate for an item if they share a seed of five words; greedy string
    tiling then marks their longest common runs of five words or more, in any
    order, and the pair counts if these cover ``least_coverage`` of the item.
    Items of fewer than five words are too short to tell and never match; null
    or empty texts neither. Repeated items and documents each give a row.
    ``row_key`` identifies a document's id and text together.

    Documents pass a Bloom filter of fixed size before anything is shuffled.
    """
    ship_package(docs.sparkSession)
    lists = "words array<long>, seeds array<long>, times array<long>"
    items = benchmark.select("item_id", "text").mapInArrow(_seeded(None), f"item_id long, {lists}")
    items = saved(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    pairs = items.select("item", F.size("words").alias("n"), F.explode(F.arrays_zip("seeds", "times")).alias("s"))
    of_items = pairs.select("item", "n", F.col("s.seeds").alias("seed"), F.col("s.times").alias("times"))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    seeded = texts.mapInArrow(_seeded(_bloom(of_items)), f"doc_id long, row_key long, {lists}")
    seeded = saved(seeded.withColumn("row", F.monotonically_increasing_id()), "seeded-documents")
    shared = seeded.select("row", F.explode("seeds").alias("seed")).join(of_items, "seed")
    # A tile has at least a window for each five of its words.
    candidates = shared.groupBy("row", "item").agg(F.sum("times").alias("windows"), F.first("n").alias("n"))
    candidates = candidates.where(F.col("windows") * SHINGLE_WORDS >= F.col("n") * least_coverage)
    sides = candidates.join(items.select("item", "item_id", F.col("words").alias("item_words")), "item").join(
        seeded.select("row", "doc_id", "row_key", "words"), "row"
    )
    tiled = sides.select("doc_id", "row_key", "item_id", "item_words", "words").mapInArrow(
        _tiled,
        "doc_id long, row_key long, item_id long, "
        "n_tiles long, longest_tile long, covered_words long, item_words long",
    )
    coverage = F.col("covered_words") / F.col("item_words")
    return tiled.withColumn("coverage", coverage).where(F.col("coverage") >= least_coverage)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    found = contaminated(docs, benchmark).select(F.col("row_key").alias("__row")).distinct()
    return docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(found, "__row", "left_anti").drop("__row")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus that holds an item of the benchmark, with the item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contaminated(documents(spark, folder), benchmark).drop("row_key")
