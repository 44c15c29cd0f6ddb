"""Packing documents into training sequences of a fixed length by concatenation and cutting.

All documents' token ids form one long row of ids, cut every 2048. A document
that lies across a cut goes on in the next sequence; boundary records say
which piece of which document lies where. Only the end of the whole row
doesn't fill a sequence: it is cut into lengths that are powers of two, which
need no padding either.

The first pass encodes each document once and stores its ids with their place
in the partition. The partitions' totals, added up, turn places into places in
the whole row, so the second pass cuts every document by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.words import bound_batches, encoder, text_bytes, tokenizer_path
from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

LENGTH = 2048
END_ID = 1

ENCODED = "doc_id long, part int, place long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Pieces are handed on when they hold about this many bytes.
BATCH_BYTES = 4 << 20


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer)
    part, place = TaskContext.get().partitionId(), 0
    for batch in batches:
        row = 0
        for ids, sizes in encode.encode(text_bytes(batch.column(1))):
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            ends = np.cumsum(sizes + 1)
            starts = ends - sizes - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sizes)),
                    pa.array(np.full(len(sizes), part, np.int32)),
                    pa.array(place + starts),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ],
                ["doc_id", "part", "place", "ids"],
            )
            place += len(ids)
            row += len(sizes)


class Cuts:
    """Where a row of ``total`` ids is cut: every ``length`` ids, then at falling powers of two."""

    def __init__(self, total: int, length: int = LENGTH):
        self.length, self.full = length, total // length
        rest, ends = total % length, [self.full * length]
        for bit in reversed(range(rest.bit_length())):
            if rest >> bit & 1:
                ends.append(ends[-1] + (1 << bit))
        self.ends = np.array(ends)

    def pieces(self, start: int, end: int) -> list[tuple[int, int, int, int]]:
        """The parts of the ids from ``start`` to ``end``: (start, end, sequence, place in it)."""
        found = []
        while start < end:
            if start < self.ends[0]:
                sequence = start // self.length
                first, last = sequence * self.length, (sequence + 1) * self.length
            else:
                tail = int(np.searchsorted(self.ends, start, "right"))
                sequence, first, last = self.full + tail - 1, int(self.ends[tail - 1]), int(self.ends[tail])
            found.append((start, min(end, last), sequence, start - first))
            start = last
        return found


def _cut(batches: Iterator[pa.RecordBatch], before: dict[int, int], cuts: Cuts) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in PIECES.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        rows, size = [], 0
        for doc_id, part, place, ids in zip(*batch.columns):
            ids = memoryview(ids.as_buffer())
            start, n = before[part.as_py()] + place.as_py(), len(ids) // 4
            for a, b, sequence, offset in cuts.pieces(start, start + n):
                rows.append((doc_id.as_py(), a - start, b - a, n, sequence, offset, bytes(ids[(a - start) * 4:(b - start) * 4])))
                size += (b - a) * 4
                if size > BATCH_BYTES:
                    yield table(rows)
                    rows, size = [], 0
        yield table(rows)


def pack_documents(docs: DataFrame, folder: str, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Packs every document into sequences; returns the boundary records with their ids.

    ``docs`` has ``doc_id`` and ``text``. Each text's ids are followed by
    ``end_id``; an empty or NULL text has that one id only. Rows without an id
    and rows that repeat one are documents of their own. ``folder`` is a new
    folder on storage that all executors share; the encoded documents stay
    there. Of each piece of a document there is: ``start`` (ids of the document
    before it), ``length``, ``doc_tokens`` (ids of the whole document),
    ``sequence_id``, ``offset`` (ids of the sequence before it) and ``ids``
    (little-endian unsigned 32-bit numbers).
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(lambda batches: _encode(batches, tokenizer, end_id), ENCODED).write.parquet(f"{folder}/encoded")
    encoded = spark.read.schema(ENCODED).parquet(f"{folder}/encoded")
    # One total per partition of the first pass; adding them up gives each partition's place in the whole row.
    totals = encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n")).orderBy("part").collect()
    before, total = {}, 0
    for row in totals:
        before[row["part"]] = total
        total += row["n"]
    cuts = Cuts(total, length)
    return encoded.mapInArrow(lambda batches: _cut(batches, before, cuts), PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ids in order, and the boundary records of the pieces it holds."""
    record = F.struct("offset", "doc_id", "start", "length", "ids")
    held = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(record)).alias("held"))
    return held.select(
        "sequence_id",
        F.aggregate("held", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"),
        F.transform("held", lambda p: F.struct(p["offset"].alias("offset"), p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"))).alias("boundaries"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the folder's ``documents`` lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), new_work_folder(spark, "packing"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
