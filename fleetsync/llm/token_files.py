"""Token files: documents as one array of ids, with Elias-Fano coded boundaries.

A shard file holds the ids of its documents one after another and, behind
them, two rising number series in Elias-Fano form: where each document ends,
and the document ids. That takes about two bits plus the logarithm of the mean
gap per document instead of 64, and any document is found without decoding
the others::

    ids (uint16 or uint32, little-endian) | ends | document ids | JSON footer | its length (8 bytes) | magic

Shards are written by tasks under names of their own and count only when the
manifest, a Parquet table that Spark commits as a whole, lists them. A task
that is run again leaves an unlisted file at worst.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.words import bound_batches, encoder, text_bytes, tokenizer_path
from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

MAGIC = b"EFTOKENS"
END_ID = 1
# One select sample for this many values.
SAMPLE = 256

MANIFEST = "shard int, path string, n_docs long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class EliasFano:
    """A non-falling series of whole numbers from 0, in near-minimal space, with random access."""

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes, samples: np.ndarray):
        self.size, self.low_bits = size, low_bits
        self.low, self.high, self.samples = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        size = len(values)
        if not size:
            return cls(0, 0, b"", b"", np.zeros(0, np.uint64))
        low_bits = max(0, (int(values[-1]) // size).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        places = (values >> np.uint64(low_bits)) + np.arange(size, dtype=np.uint64)
        bits = np.zeros(int(places[-1]) + 1, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little")
        return cls(size, low_bits, low.tobytes(), high.tobytes(), places[::SAMPLE].copy())

    def __getitem__(self, i: int) -> int:
        return int(self.slice(i, i + 1)[0])

    def slice(self, start: int, end: int) -> np.ndarray:
        """Values ``start`` to ``end`` (exclusive): select finds the first, a scan the rest."""
        if start >= end:
            return np.zeros(0, np.uint64)
        first = start // SAMPLE
        last = -(-end // SAMPLE)
        a = int(self.samples[first]) // 8
        b = int(self.samples[last]) // 8 + 1 if last < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[a:b], bitorder="little")) + a * 8
        ones = ones[np.searchsorted(ones, int(self.samples[first])):]
        order = np.arange(start, end, dtype=np.uint64)
        high = ones[start - first * SAMPLE:end - first * SAMPLE].astype(np.uint64) - order
        if not self.low_bits:
            return high
        bit = start * self.low_bits
        bits = np.unpackbits(self.low[bit // 8:-(-end * self.low_bits // 8)], bitorder="little")
        bits = bits[bit % 8:bit % 8 + (end - start) * self.low_bits].reshape(-1, self.low_bits).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def parts(self) -> tuple[dict, bytes]:
        data = self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u8").tobytes()
        about = {"size": self.size, "low_bits": self.low_bits, "low": len(self.low), "high": len(self.high)}
        return about, data

    @classmethod
    def load(cls, about: dict, data: bytes) -> EliasFano:
        a, b = about["low"], about["low"] + about["high"]
        return cls(about["size"], about["low_bits"], data[:a], data[a:b], np.frombuffer(data[b:], "<u8"))


class ShardReader:
    """Reads a shard: any run of its documents, without decoding the others."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        length = int.from_bytes(tail[:8], "little")
        about = json.loads(self.file.read_at(length, size - 16 - length))
        self.dtype, self.n_ids, self.n_docs = np.dtype(about["dtype"]), about["n_ids"], about["n_docs"]
        self.without_id, self.least_id = about["without_id"], about["least_id"]
        place, series = self.n_ids * self.dtype.itemsize, []
        for name in ("ends", "doc_ids"):
            series.append(EliasFano.load(about[name], self.file.read_at(about[name]["bytes"], place)))
            place += about[name]["bytes"]
        self.ends, self.doc_ids = series

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Where documents ``start`` to ``end`` (exclusive) begin, and where the last one ends."""
        ends = self.ends.slice(max(start - 1, 0), end).astype(np.int64)
        return ends if start else np.concatenate([[0], ends])

    def keys(self, start: int, end: int) -> list[int | None]:
        """Document ids; documents without one come first in a shard."""
        none = min(max(self.without_id - start, 0), end - start)
        a, b = start + none - self.without_id, end - self.without_id
        found = self.doc_ids.slice(a, b) if b > a else np.zeros(0, np.uint64)
        return [None] * none + [int(v) + self.least_id for v in found]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` to ``end`` of the shard."""
        size = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - start) * size, start * size), self.dtype)


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Writes one partition's documents to one file, batch by batch; returns its manifest row."""
    encode = encoder(tokenizer)
    dtype = np.dtype("<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    system = out = None
    keys, counts, n_ids = [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if out is None:
            number = TaskContext.get().partitionId()
            uri = f"{folder}/shard-{number:06d}-{uuid.uuid4().hex}.tokens"
            system, path = fs.FileSystem.from_uri(uri)
            system.create_dir(path.rsplit("/", 1)[0], recursive=True)
            out = system.open_output_stream(path)
        keys.append(batch.column(0))
        for ids, sizes in encode.encode(text_bytes(batch.column(1))):
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            out.write(ids.astype(dtype).tobytes())
            counts.append(sizes + 1)
            n_ids += len(ids)
    encode.forget()
    if out is None:
        return
    keys, ends = pa.chunked_array(keys), np.cumsum(np.concatenate(counts))
    known = keys.drop_null().to_numpy()
    least = int(known[0]) if len(known) else 0
    about = {"dtype": dtype.str, "n_ids": n_ids, "n_docs": len(ends), "without_id": keys.null_count, "least_id": least}
    for name, values in (("ends", ends), ("doc_ids", known.astype(np.uint64) - np.uint64(least % (1 << 64)))):
        about[name], data = EliasFano.encode(values).parts()
        about[name]["bytes"] = len(data)
        out.write(data)
    footer = json.dumps(about).encode()
    out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
    out.close()
    yield pa.RecordBatch.from_pydict({"shard": pa.array([number], pa.int32()), "path": [uri], "n_docs": [len(ends)], "n_ids": [n_ids]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encodes every document and writes token files in rising ``doc_id`` order; returns the manifest.

    ``docs`` has ``doc_id`` and ``text``. Each text's ids are followed by
    ``end_id``; an empty or NULL text has that one id only. Repeated ids keep
    all their rows, rows without an id come first. ``folder`` is a new folder
    on storage that every executor reaches and pyarrow can open. The manifest
    (shard, path, n_docs, n_ids) is stored in it as Parquet.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(lambda batches: _write_shard(batches, f"{folder}/shards", tokenizer, end_id), MANIFEST)
    shards.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document, from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers. The driver
    sees one manifest row per shard file, to add up where each shard starts.
    """
    spark = manifest.sparkSession
    shards, start = [], 0
    for row in manifest.orderBy("shard").collect():
        shards.append((row["path"], start))
        start += row["n_ids"]
    starts = spark.createDataFrame(shards, "path string, start long")
    return starts.repartition(max(1, len(shards))).mapInArrow(_read_shards, DOCUMENTS)


def _read_shards(batches: Iterator[pa.RecordBatch], step: int = 4096) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(*(c.to_pylist() for c in batch.columns)):
            shard = ShardReader(uri)
            for a in range(0, shard.n_docs, step):
                b = min(a + step, shard.n_docs)
                places = shard.offsets(a, b)
                checks = [zlib.crc32(shard.ids(i, j).astype("<u4").tobytes()) for i, j in zip(places[:-1].tolist(), places[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(shard.keys(a, b), pa.int64()),
                    "start": pa.array(places[:-1] + start),
                    "n_tokens": pa.array(np.diff(places)),
                    "ids_crc32": pa.array(checks, pa.int64()),
                })


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's ``documents`` in token files, and what the files say of each."""
    return encode_documents(read_table(spark, folder, "documents"))


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes token files below the shared checkpoint folder and reads them back."""
    out = new_work_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, out, tokenizer or tokenizer_path("word_bpe_49k.json")))
