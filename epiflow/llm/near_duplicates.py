"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.llm.tables import documents, saved
from epiflow.llm.words import SHINGLE_WORDS, mix, shingle_sets
from epiflow.session import ship_package

SIMILARITY_PERCENT = 75
PARTS = 40  # MinHash values of a signature, BITS bits each
BITS = 16
CHUNK = 4  # values in a chunk of the index
CHUNK_ERRORS = 1  # values of a chunk that may differ
# By the pigeonhole principle, two signatures that differ in at most this many
# values have a chunk with at most CHUNK_ERRORS differences, and so share a key.
MOST_DIFFERENCES = PARTS // CHUNK * (CHUNK_ERRORS + 1) - 1

SKETCH_PARTS = 512  # values of the longer signature that sets sharing a key are compared by first
SKETCH_BITS = 8
BUCKET_BLOCK = 1000  # sets of a bucket compared at a time with as many others

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 1 << 63, (SKETCH_PARTS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SET_BLOCK = 2048
_KEPT_VALUES = np.array(list(combinations(range(CHUNK), CHUNK - CHUNK_ERRORS)))


def signature(shingles: np.ndarray, parts: int = PARTS, bits: int = BITS) -> np.ndarray:
    """The low ``bits`` bits of the smallest value of each of ``parts`` hash functions over a set."""
    least = np.full(parts, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _SET_BLOCK):
        np.minimum(least, (shingles[None, i:i + _SET_BLOCK] * _FACTORS[:parts]).min(axis=1), out=least)
    return mix(least) & np.uint64((1 << bits) - 1)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, one key per chunk and choice of the values that may differ (left out of the key)."""
    chunks = signatures.reshape(len(signatures), PARTS // CHUNK, CHUNK)
    picked = chunks[:, :, _KEPT_VALUES]
    keys = np.zeros(picked.shape[:3], np.uint64)
    for j in range(picked.shape[3]):
        keys = (keys << np.uint64(BITS)) | picked[..., j]
    place = np.arange(keys[0].size, dtype=np.uint64).reshape(keys.shape[1:]) if len(keys) else np.uint64(0)
    return mix(keys + (place << np.uint64(BITS * picked.shape[3]))).reshape(len(signatures), -1).view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    """Equal for equal sets; 64 bits."""
    return int(mix(np.atleast_1d(mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))))[0].view(np.int64))


def _signed(batches):
    for batch in batches:
        sizes, sets, signatures = [], [], []
        for shingles in shingle_sets(batch.column(2)):
            sizes.append(len(shingles))
            sets.append(_set_id(shingles) if len(shingles) else None)
            signatures.append(signature(shingles))
        bits = np.array(signatures, np.uint64).reshape(-1, PARTS)
        packed = bits.astype("<u2").view("<i8").reshape(-1)
        keys = index_keys(bits).reshape(-1)
        per = len(keys) // max(1, len(sizes))
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:2],
                pa.array(sizes, pa.int64()),
                pa.array(sets, pa.int64()),
                pa.ListArray.from_arrays(np.arange(0, len(packed) + 1, PARTS * BITS // 64, dtype=np.int32), packed),
                pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, max(1, per), dtype=np.int32), keys),
            ],
            ["doc_id", "row_key", "n_shingles", "set_id", "signature", "keys"],
        )


def _with_sets(batches):
    for batch in batches:
        wanted, rows = batch.column(0).to_pylist(), []
        for want, shingles in zip(wanted, shingle_sets(batch.column(1))):
            if len(shingles) and _set_id(shingles) == want:
                sketch = signature(shingles, SKETCH_PARTS, SKETCH_BITS).astype("u1").view("<i8")
                rows.append((want, shingles.view(np.int64), sketch))
        of_longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), of_longs, of_longs))],
            ["set_id", "shingles", "sketch"],
        )


def _most_differing_bits(parts: int, bits: int) -> int:
    """Bits that may differ between signatures of sets at the similarity asked for.

    A value differs with probability p = 1 - similarity, and then in half of its
    bits on average; the bound lies four standard deviations above the mean.
    """
    p = 1 - SIMILARITY_PERCENT / 100
    mean = p * bits / 2
    deviation = (p * (bits + bits * bits) / 4 - mean**2) ** 0.5
    return int(parts * mean + 4 * parts**0.5 * deviation)


def _close(a: str, b: str):
    """Whether two packed signatures are close enough."""
    differing = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARTS * BITS // 64)), F.lit(0))
    return differing <= _most_differing_bits(PARTS, BITS)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _compared(block: pa.Table) -> pa.Table:
    """Pairs of a bucket's sets with close sketches, of different components, each in the first bucket they share."""
    ids, component, size, part = (block[c].to_numpy() for c in ("set_id", "component", "n", "part"))
    bits = np.unpackbits(_matrix(block["sketch"]).view("u1"), axis=1).astype(np.float32) * 2 - 1
    i, j = block["i"][0].as_py(), block["j"][0].as_py()
    x, y = np.flatnonzero(part == i), np.flatnonzero(part == j)
    differing = (bits.shape[1] - bits[x] @ bits[y].T) / 2
    near = differing <= _most_differing_bits(SKETCH_PARTS, SKETCH_BITS)
    near &= np.minimum.outer(size[x], size[y]) * 100 >= np.maximum.outer(size[x], size[y]) * SIMILARITY_PERCENT
    near &= component[x][:, None] != component[y]
    if i == j:
        near &= ids[x][:, None] < ids[y]
    found = np.nonzero(near)
    x, y = x[found[0]], y[found[1]]
    signatures = _matrix(block["signature"]).view("<u2")
    equal = (signatures[x] == signatures[y]).reshape(len(x), PARTS // CHUNK, CHUNK)
    shared = equal[:, :, _KEPT_VALUES].all(axis=3).reshape(len(x), PARTS // CHUNK * len(_KEPT_VALUES))
    first = shared.argmax(axis=1) == block["place"][0].as_py()
    return pa.table({"a": ids[x[first]], "b": ids[y[first]]})


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    a = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - common
    return pairs.join(a, "a").join(b, "b").where(common * 100 >= union * SIMILARITY_PERCENT).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, component, row_key)`` for every row of ``docs``.

    Documents whose sets of five-word shingles overlap by 75 % or more are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links and
    ``kept`` marks the rows that have it. Equal sets are one node from the
    start, so groups of copies cost nothing further.

    Signatures that differ in at most MOST_DIFFERENCES values share an index
    key. In each key's bucket, every set is compared with the bucket's most
    connected one; pairs that are still in different components afterwards are
    then compared too. All links are confirmed on the full sets. Of pairs at
    exactly 75 %, about one in ten thousand lies beyond the signatures' bounds;
    of more similar ones, next to none.

    Texts without words (or null) have no set, link with nothing and are their
    own component; rows without ``doc_id`` take part, and are kept only when no
    row of their component has an id. Rows that repeat a kept ``doc_id`` and text are all
    marked kept. ``component`` identifies the group also where no row has an id
    (null without words), ``row_key`` a row's id and text. Other columns of
    ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    signed = saved(
        texts.mapInArrow(
            _signed,
            "doc_id long, row_key long, n_shingles long, set_id long, signature array<long>, keys array<long>",
        ),
        "signatures",
    )
    nodes = (
        signed.where("set_id is not null")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n"),
            F.first("signature").alias("signature"),
            F.first("keys").alias("keys"),
        )
    )
    nodes = saved(nodes, "distinct-sets")
    entries = nodes.select("set_id", F.posexplode("keys").alias("place", "key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    entries = saved(entries.join(shared, "key"), "shared-keys")

    # The text that a family of copies descends from shares the most keys.
    centrality = entries.groupBy("set_id").agg(F.sum("size").alias("centrality"))
    ranked = entries.join(centrality, "set_id")
    leaders = ranked.groupBy("key").agg(F.max(F.struct("centrality", "set_id"))["set_id"].alias("b"))
    sketch = nodes.select("set_id", "n", "signature")
    of_a = sketch.toDF("a", "n_a", "signature_a")
    of_b = sketch.toDF("b", "n_b", "signature_b")
    similar_sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILARITY_PERCENT
    alike = similar_sizes & _close("signature_a", "signature_b")
    pairs = entries.join(leaders, "key").select(F.col("set_id").alias("a"), "b").where("a <> b").distinct()
    pairs = saved(pairs.join(of_a, "a").join(of_b, "b").where(alike).select("a", "b"), "leader-pairs")

    involved = entries.select("set_id").distinct().join(nodes.select("set_id", "doc_id"), "set_id")
    wanted = involved.select("set_id", F.col("doc_id").alias("id"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("set_id", "text")
    sets = found.mapInArrow(_with_sets, "set_id long, shingles array<long>, sketch array<long>").dropDuplicates(["set_id"])
    sets = saved(sets, "shingle-sets")
    links = saved(_confirmed(pairs, sets), "links")

    # Sets outside a bucket's largest component are compared with all of the bucket, the others only with them.
    component = connected_components(links).withColumnRenamed("node", "set_id")
    member = entries.join(component, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = member.groupBy("key", "component").agg(F.count("*").alias("members")).groupBy("key")
    mixed = mixed.agg(F.max(F.struct("members", "component")).alias("largest"), F.sum("members").alias("members"))
    outside = F.col("members") - F.col("largest.members")
    mixed = mixed.where(outside > 0).select(
        "key",
        F.col("largest.component").alias("largest"),
        F.ceil(F.col("largest.members") / BUCKET_BLOCK).alias("inner_blocks"),
        F.ceil(outside / BUCKET_BLOCK).alias("outer_blocks"),
    )
    about = nodes.select("set_id", "n", "signature").join(sets.select("set_id", "sketch"), "set_id")
    inner = F.col("component") == F.col("largest")  # its parts are numbered -1, -2, ..., those outside it 0, 1, ...
    part = F.when(inner, F.expr("-1 - pmod(xxhash64(set_id), inner_blocks)"))
    part = part.otherwise(F.expr("pmod(xxhash64(set_id), outer_blocks)"))
    first = F.when(inner, F.lit(0).cast("long")).otherwise(-F.col("inner_blocks"))
    member = member.join(mixed, "key").withColumn("part", part)
    member = member.withColumn("other", F.explode(F.sequence(first, F.col("outer_blocks") - 1)))
    member = member.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    member = member.join(about, "set_id").select(
        "key", "i", "j", "place", "set_id", "component", "part", "n", "signature", "sketch"
    )
    rest = saved(member.groupBy("key", "i", "j").applyInArrow(_compared, "a long, b long"), "remaining-pairs")
    links = links.union(_confirmed(rest, sets))

    component = connected_components(links).withColumnRenamed("node", "set_id")
    node = nodes.select("set_id", "doc_id").join(component, "set_id", "left")
    node = node.withColumn("component", F.coalesce("component", "set_id"))
    first = node.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = node.select("set_id", "component").join(first, "component")
    result = signed.select("doc_id", "row_key", "n_shingles", "set_id").join(of_set, "set_id", "left")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    kept = F.col("doc_id").eqNullSafe(component_id)
    return result.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), kept.alias("kept"), "component", "row_key"
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component one row that has its smallest ``doc_id``.

    Texts without words stay, but of rows equal in ``doc_id`` and text only one.
    """
    found = near_duplicates(docs)
    alone = found.where("component is null").select("row_key")
    first = found.where("component is not null and kept").groupBy("component").agg(F.min("row_key").alias("row_key"))
    chosen = first.select("row_key").union(alone).distinct()
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    chosen = chosen.withColumnRenamed("row_key", "__row")
    return keyed.join(chosen, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count, component and verdict of every document."""
    return near_duplicates(documents(spark, folder)).drop("component", "row_key")
