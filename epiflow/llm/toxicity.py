"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's words more."""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.labels import fit_logistic, held_out, labelled, sigmoid
from epiflow.llm.tables import documents, saved
from epiflow.llm.words import slices
from epiflow.session import ship_package

FOLDS, HELD_OUT_FOLD = 3, 1
SAMPLE_ROWS = 12_000  # distinct labelled texts that are learned from, at most
DICTIONARY_SEGMENTS = 200
LEAST_DOCUMENTS = 5  # toxic texts that a segment of the dictionary occurs in
FALSE_SHARE = 0.05  # expected share of segments that stand out by chance only, at most
PREFIXES = (5, 6, 8)  # lengths of the word beginnings that are candidates besides whole words
TOXIC_SCORE = 0.7
MOST_WORDS = 1_000_000  # distinct words whose savings a worker remembers
WINDOW_BYTES = 64
_SAVINGS = (0.35, 0.5, 0.7)
_TRIM = " \t\n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class Distance:
    """Compares words by how much shorter the toxic dictionary makes them than the ordinary one.

    A window is one word within a fixed frame of ordinary text that both
    dictionaries hold, so its length depends on the word alone, and each
    distinct word is compressed once. The saving is a share of the word's bytes.
    Longer runs without white space, as in Chinese or Thai, have several windows
    that overlap by half, and the greatest saving of these.
    """

    def __init__(self, toxic: list[str], ordinary: list[str]):
        import zstandard

        frame = " ".join(ordinary[:30])[:120]
        while len(frame) < 60:
            frame += " and so on"
        self.frame = frame.encode()
        filler = " ".join(ordinary[30:])
        own = " ".join(toxic) + " "
        self.toxic, self.ordinary = (
            self._compressor(zstandard, (" " + text).encode() + self.frame) for text in (own, filler[:len(own)])
        )
        self.words, self.savings = pa.array([], pa.string()), np.empty(0)

    @staticmethod
    def _compressor(zstandard, content: bytes):
        options = zstandard.ZstdCompressionParameters(
            window_log=13, hash_log=10, chain_log=10, search_log=6, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_checksum=0, write_content_size=0, write_dict_id=0,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=options)
        return zstandard.ZstdCompressor(compression_params=options, dict_data=dictionary)

    def saving(self, word: str) -> float:
        run = word.strip(_TRIM).encode()
        if len(run) < 4:
            return 0.0
        last = max(len(run) - WINDOW_BYTES, 0)
        return max(self._window_saving(run[at:at + WINDOW_BYTES]) for at in (*range(0, last, WINDOW_BYTES // 2), last))

    def _window_saving(self, window: bytes) -> float:
        framed = self.frame[:60] + b" " + window + b" " + self.frame[:60]
        return (len(self.ordinary.compress(framed)) - len(self.toxic.compress(framed))) / len(window)

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text, its greatest saving, and how many words save much, as counts and shares."""
        parts = []
        for start, stop in slices(texts):
            lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.slice(start, stop - start)))
            words = lists.flatten().dictionary_encode()
            if len(self.words) > MOST_WORDS:
                self.words, self.savings = self.words[:0], self.savings[:0]
            new = words.dictionary.filter(pc.index_in(words.dictionary, value_set=self.words).is_null())
            self.words = pa.concat_arrays([self.words, new])
            self.savings = np.append(self.savings, [self.saving(w) for w in new.to_pylist()])
            known = self.savings[pc.index_in(words.dictionary, value_set=self.words).to_numpy()]
            saving = known[words.indices.to_numpy()] if len(words) else np.empty(0)
            offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
            sizes = np.maximum(np.diff(offsets), 1)
            totals = [np.concatenate([[0], np.cumsum(saving >= s)]) for s in _SAVINGS]
            counts = np.array([t[offsets[1:]] - t[offsets[:-1]] for t in totals]).T
            most = np.zeros(len(sizes))
            full = np.flatnonzero(np.diff(offsets))
            if len(full):
                most[full] = np.maximum.reduceat(saving, offsets[full])
            parts.append(np.column_stack([most, np.log1p(counts), np.minimum(counts * 100 / sizes[:, None], 10)]))
        return np.concatenate(parts) if parts else np.empty((0, 1 + 2 * len(_SAVINGS)))


def _text(batch: pa.RecordBatch) -> pa.Array:
    return batch.column(batch.num_columns - 1).cast(pa.string()).fill_null("")


def _features(toxic: list[str], ordinary: list[str]):
    def measure(batches):
        distance = Distance(toxic, ordinary)
        for batch in batches:
            values = distance.features(_text(batch))
            column = pa.array(list(values), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], "features"])

    return measure


def _dictionaries(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words and word beginnings that stand out in toxic texts, and the most common other words."""
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    words = sample.select("id", "label", words).where("length(word) >= 3")
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(300)
    common = [word for word, _ in common.collect()]
    segments = F.explode(F.array(*(F.substring("word", 1, n) for n in PREFIXES), F.col("word"))).alias("segment")
    found = words.select("id", "label", segments).where("length(segment) >= 4").distinct()
    found = found.groupBy("segment").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    found = saved(found.where(F.col("all") >= LEAST_DOCUMENTS), "toxicity-segments")
    share = n_toxic / max(n, 1)
    frequent = found.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > F.col("all") * share))
    toxic = _standing_out([tuple(row) for row in frequent.collect()], found.count(), share)
    return toxic, [w for w in common if not any(w.startswith(t) for t in toxic)]


def _standing_out(counts: list[tuple[str, int, int]], tested: int, share: float) -> list[str]:
    """Segments that more toxic texts hold than chance explains, the clearest first, none the beginning of another.

    ``counts`` has each segment's toxic texts and all its texts. Chernoff's bound
    limits the chance of so many toxic ones, and the procedure of Benjamini and
    Hochberg corrects for the number of segments tested. A segment's own texts
    decide, so frequent segments don't displace those of a rarer language.
    """

    def evidence(toxic: int, total: int) -> float:
        clean = total - toxic
        return toxic * log(toxic / total / share) + (clean * log(clean / total / (1 - share)) if clean else 0.0)

    ranked = sorted((-evidence(toxic, total), -len(segment), segment) for segment, toxic, total in counts)
    passed = [i for i, row in enumerate(ranked, 1) if -row[0] >= log(tested / FALSE_SHARE / i)]
    chosen: list[str] = []
    for _, _, segment in ranked[:max(passed, default=0)]:
        if not any(segment.startswith(c) or c.startswith(segment) for c in chosen):
            chosen.append(segment)
    return chosen[:DICTIONARY_SEGMENTS]


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[str], np.ndarray]:
    """Dictionaries from one half of a bounded sample of labelled texts, and thresholds calibrated on the other.

    The sample is the SAMPLE_ROWS distinct texts with the smallest hashes, so
    copies don't weigh more.
    """
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("id"))
    known = labelled(hashed, labels, "toxic", FOLDS, HELD_OUT_FOLD).groupBy("id")
    chosen = known.agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label")).orderBy("id").limit(SAMPLE_ROWS)
    # Only the sample's texts move: it has a bounded number of ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("id"))
    sample = saved(texts.dropDuplicates(["id"]), "toxicity-sample")
    toxic, ordinary = _dictionaries(sample.where("id % 2 = 0"))
    rest = sample.where("id % 2 <> 0").select("label", "text")
    rows = rest.mapInArrow(_features(toxic, ordinary), "label int, features array<double>").collect()
    x = np.array([r.features for r in rows]).reshape(len(rows), 1 + 2 * len(_SAVINGS))
    return toxic, ordinary, fit_logistic(x, np.array([r.label for r in rows]))


def _scores(toxic: list[str], ordinary: list[str], weights: np.ndarray):
    def score(batches):
        distance = Distance(toxic, ordinary)
        for batch in batches:
            scores = sigmoid(weights[0] + distance.features(_text(batch)) @ weights[1:])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return score


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``; a higher score is likelier toxic.

    Whole texts are scored; empty and null ones as texts without any toxic
    word. Without labelled toxic texts, every score is near the base rate.
    Labels of the held-out fold are never read. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    scored = docs.select("doc_id", "text").mapInArrow(_scores(*fit(docs, labels)), "doc_id long, score double")
    return scored.select(
        "doc_id",
        held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
