"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document's set holds its distinct five-word shingles. All signature
coordinates come from two permutations of the hashed shingles: the first
scatters them, the second is applied after a circular shift by the
coordinate's number. Groups of coordinates (bands) are the keys under which
similar documents meet. Every link is confirmed on the full sets.

Documents with equal sets form a class and only its first document is
compared, so copies never multiply pairs. Of a band's other members, each is
first compared with the smallest one; only members that are still in
different groups after that are compared with each other. Many of those share
much text but not enough, so they get a longer sketch and a bitmap of their
set. The bitmaps bound how many shingles two sets can share, which leaves out
nearly all pairs below the least similarity, and no other, before full sets are
read. So a large group of texts that are almost similar enough makes few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.groups import connect, stored_ids
from fleetsync.llm.words import REMEMBERED_WORDS, bound_batches, slices, text_bytes
from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

SHINGLE = 5
SIMILARITY_PERCENT = 75

# A pair at the least similarity misses all bands with a chance of 0.00002.
BANDS, ROWS = 40, 5

# Lowest bits of the first coordinates, as a sketch. Pairs at the least similarity differ in 16 of
# the 128 bits on average, and in more than 42 of them with a chance under one in a hundred million.
SKETCH_BITS, SKETCH_DIFFERENCE = 128, 42

# The longer sketch: such pairs differ in 256 of its bits on average, and in more than 331 with a chance under one in a million.
LONG_SKETCH_BITS, LONG_SKETCH_DIFFERENCE = 2048, 331

# Bits of a set's bitmap. Sets of up to some thousand shingles leave enough of them free to tell pairs apart.
BITMAP_BITS = 2048

FEATURES = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"
LONG_SKETCHES = "doc_id long, long_sketch array<long>, bitmap array<long>, hidden long"

_FIFTH = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.array([0x85EBCA6B, 0xC2B2AE35], np.uint32)


class _Hashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, in order."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles, or of its whole sequence if shorter."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = word_hashes(words)
    length = min(SHINGLE, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = mixed * _FIFTH + hashed[i:i + len(mixed)]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _permuted(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    values ^= values >> np.uint32(16)
    values *= _ODD[0]
    values ^= values >> np.uint32(13)
    values *= _ODD[1]
    values ^= values >> np.uint32(16)
    return values


def signature(shingle_set: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: for each shift, the least permuted value over the set."""
    scattered = _permuted((shingle_set >> np.uint64(32)).astype(np.uint32))
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    # In blocks that fit a processor's cache.
    for first in range(0, size, 128):
        block = least[first:first + 128]
        shifts = np.arange(first, first + len(block), dtype=np.uint32)[:, None]
        for a in range(0, len(scattered), 512):
            np.minimum(block, _permuted(scattered[a:a + 512] + shifts).min(1), out=block)
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature; the band's number is part of it."""
    bands = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(ROWS):
        keys = (keys ^ bands[:, :, i]) * _FIFTH
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and texts in parts of bounded size, however long the texts are."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            texts = text_bytes(part.column(1))
            for a, b in slices(texts, 2 << 20):
                yield part.column(0).slice(a, b - a), texts[a:b]


def _bits(signatures: np.ndarray) -> np.ndarray:
    """The lowest bit of each coordinate, 64 to a number."""
    return np.packbits((signatures & 1).astype(np.uint8), axis=1).view(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _parts(batches):
        sizes, keys, signatures = [], [], []
        for text in texts:
            found = shingles(text)
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signatures.append(signature(found))
        stacked = np.stack(signatures)
        yield pa.RecordBatch.from_arrays([
            ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(_band_keys(stacked)), _lists(_bits(stacked[:, :SKETCH_BITS])),
        ], ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _bitmap(shingle_set: np.ndarray) -> np.ndarray:
    """One bit for each shingle, at a place that its hash gives; several may share one."""
    bits = np.zeros(BITMAP_BITS, np.uint8)
    bits[shingle_set % np.uint64(BITMAP_BITS)] = 1
    return bits


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Long sketches and bitmaps; ``hidden`` is how many of a set's shingles have no bit of their own."""
    for ids, texts in _parts(batches):
        sets = [shingles(text) for text in texts]
        signatures = np.stack([signature(found, LONG_SKETCH_BITS) for found in sets])
        bitmaps = np.stack([_bitmap(found) for found in sets])
        hidden = np.array([len(found) for found in sets]) - bitmaps.sum(1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [ids, _lists(_bits(signatures)), _lists(_bits(bitmaps)), pa.array(hidden)], ["doc_id", "long_sketch", "bitmap", "hidden"]
        )


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).ravel()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _parts(batches):
        found = [shingles(text) for text in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, sets], ["doc_id", "shingles"])


def _texts_of(docs: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """The documents whose ``doc_id`` is among ``members``."""
    return docs.join(stored_ids(members, f"{folder}/members"), "doc_id", "left_semi").select("doc_id", "text")


def _differing(bits: int, sketch: str) -> F.Column:
    """How many bits of the sketches of ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.col(f"a_{sketch}")[i].bitwiseXOR(F.col(f"b_{sketch}")[i])) for i in range(bits // 64)), F.lit(0))


def _most_shared() -> F.Column:
    """The most shingles that the sets of ``a`` and ``b`` can share: those of one set less its bits that the other lacks."""
    common = F.zip_with("a_bitmap", "b_bitmap", lambda a, b: F.bit_count(a.bitwiseAND(b)))
    return F.aggregate(common, F.least("a_hidden", "b_hidden"), lambda total, bits: total + bits)


def _confirmed(pairs: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) whose full sets reach the least similarity, stored in ``folder``."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    _texts_of(docs, members, folder).mapInArrow(_sets, "doc_id long, shingles array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    both.where(100 * shared >= SIMILARITY_PERCENT * union).select("a", "b").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id and kept.

    ``docs`` has ``doc_id`` (unique, not NULL) and ``text``. Documents are
    linked when their shingle sets have a Jaccard similarity of at least 0.75;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    that document. A text without words has no links.

    Rows that repeat an id count as one document with the first of their texts.
    """
    spark = docs.sparkSession
    work = new_work_folder(spark, "near-duplicates")
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs.mapInArrow(_features, FEATURES).write.parquet(f"{work}/features")
    features = spark.read.parquet(f"{work}/features")

    # One document stands for all with the same set.
    classes = features.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    first = features.select("doc_id", "set_key", "n_shingles").join(classes, "set_key", "left")
    first = first.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    first.write.parquet(f"{work}/classes")
    first = spark.read.parquet(f"{work}/classes")

    # Band keys under which at least two classes meet.
    alone = first.where(F.col("doc_id") == F.col("first_id")).select("doc_id")
    rows = features.where(F.col("set_key").isNotNull()).join(alone, "doc_id", "left_semi")
    banded = rows.select("doc_id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last").select("band", "pivot")
    banded.join(met, "band").write.parquet(f"{work}/bands")
    bands = spark.read.parquet(f"{work}/bands")
    # From here on only texts of documents that meet others are read.
    _texts_of(docs, bands, f"{work}/met").write.parquet(f"{work}/texts")
    docs = spark.read.parquet(f"{work}/texts")

    # Each document with the smallest one it meets, then whatever those links leave apart.
    stars = bands.where("pivot < doc_id").groupBy("doc_id").agg(F.min("pivot").alias("a")).select("a", F.col("doc_id").alias("b"))
    near = connect(_confirmed(stars, docs, f"{work}/stars"), f"{work}/near")
    grouped = bands.join(near, "doc_id", "left").withColumn("part", F.coalesce("component_id", "doc_id")).drop("component_id", "pivot")
    split = grouped.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("band")
    grouped.join(split, "band", "left_semi").write.parquet(f"{work}/apart")
    apart = spark.read.parquet(f"{work}/apart")
    _texts_of(docs, apart, f"{work}/sketched").mapInArrow(_long_sketches, LONG_SKETCHES).write.parquet(f"{work}/sketches")
    apart = apart.join(spark.read.parquet(f"{work}/sketches").join(features.select("doc_id", "n_shingles", "sketch", "bands"), "doc_id"), "doc_id")
    a, b = (apart.select(*(F.col(c).alias(f"{side}_{c}") for c in apart.columns)) for side in "ab")
    small, large = F.least("a_n_shingles", "b_n_shingles"), F.greatest("a_n_shingles", "b_n_shingles")
    across = a.join(b, (F.col("a_band") == F.col("b_band")) & (F.col("a_part") < F.col("b_part"))
                    & (100 * small >= SIMILARITY_PERCENT * large) & (_differing(SKETCH_BITS, "sketch") <= SKETCH_DIFFERENCE)
                    & (_differing(LONG_SKETCH_BITS, "long_sketch") <= LONG_SKETCH_DIFFERENCE)
                    & ((100 + SIMILARITY_PERCENT) * _most_shared() >= SIMILARITY_PERCENT * (small + large))
                    # Pairs that meet in several bands count in the first of them.
                    & (F.array_intersect("a_bands", "b_bands")[0] == F.col("a_band")))
    across = across.select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct()
    links = _confirmed(across, docs, f"{work}/across").unionByName(spark.read.parquet(f"{work}/stars/links"))
    near = connect(links, f"{work}/groups").withColumnRenamed("doc_id", "first_id")

    found = first.join(near, "first_id", "left").withColumn("component_id", F.coalesce("component_id", "first_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns. Each row without an id is a document of its own."""
    unnamed = docs.where(F.col("doc_id").isNull())
    if unnamed.isEmpty():
        kept = stored_ids(near_duplicates(docs).where("kept"), new_work_folder(docs.sparkSession, "kept"))
        return docs.join(kept, "doc_id", "left_semi")

    # Rows without an id are grouped under keys that no document has. For one seed, different numbers have different hashes.
    spark = docs.sparkSession
    work = new_work_folder(spark, "unnamed")
    unnamed.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")).write.parquet(f"{work}/rows")
    numbered = spark.read.parquet(f"{work}/rows")
    named = docs.where(F.col("doc_id").isNotNull())
    ids = named.select(F.col("doc_id").cast("long").alias("key"))
    for seed in count():
        keyed = numbered.select("row", F.xxhash64(F.lit(seed), "number").alias("key"))
        if keyed.join(ids, "key", "left_semi").isEmpty():
            break
    texts = named.select(F.col("doc_id").cast("long"), "text").union(keyed.select("key", "row.text"))
    near_duplicates(texts).where("kept").select("doc_id").write.parquet(f"{work}/kept")
    kept = spark.read.parquet(f"{work}/kept")
    others = keyed.join(kept.withColumnRenamed("doc_id", "key"), "key", "left_semi").select("row.*")
    return named.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(others)
