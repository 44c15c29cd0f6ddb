"""Removes passages that already stand earlier in the corpus, word for word.

A window is 20 consecutive words of one document. Every word covered by a
window that also starts earlier, in a document with a smaller id or before in
the same one, is removed. The steps:

1. Of each run of 15 six-word phrases, the one that hashes lowest is noted, so
   equal windows always note an equal phrase. Phrases noted twice recur.
2. Documents are dealt into shards. A shard compiles an Aho-Corasick automaton
   of the recurring phrases its documents hold and streams all of them through
   it. Only windows whose lowest phrase is hit can recur.
3. Those windows are compared across shards. A shard sends each distinct
   window once, so a passage in very many documents stays small. Neighbouring
   windows with the same lowest phrase travel as one run. Copied text has equal
   runs, so only the first of equal runs is compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsync.llm.near_duplicates import word_hashes
from fleetsync.llm.words import text_bytes
from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

WINDOW, PHRASE = 20, 6
RUN = WINDOW - PHRASE + 1

# Text of one shard, in bytes; its automaton and hashes take some twenty times that.
SHARD_BYTES = 4 << 20

PHRASES = "shard long, phrase long, n int"
SHARDS = ("doc_id long, copy int, text binary, late array<struct<start: int, n: int>>, n_words long, kept_sha256 string, "
          "phrase long, run long, start int, windows array<long>")
STRETCH = pa.struct([("start", pa.int32()), ("n", pa.int32())])
SEARCHED = pa.schema([
    ("doc_id", pa.int64()), ("copy", pa.int32()), ("text", pa.binary()), ("late", pa.list_(STRETCH)), ("n_words", pa.int64()),
    ("kept_sha256", pa.string()), ("phrase", pa.int64()), ("run", pa.int64()), ("start", pa.int32()), ("windows", pa.list_(pa.int64())),
])
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"

_FACTOR = 0x9E3779B97F4A7C15


def _sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, built from runs of half that length."""
    if length == 1:
        return words
    half = length // 2
    part = _sequence_hashes(words, half)
    count = len(words) - 2 * half + 1
    power = np.uint64(pow(_FACTOR, half, 1 << 64))
    joined = part[:count] * power + part[half:half + count]
    if length % 2:
        joined = joined[:-1] * np.uint64(_FACTOR) + words[length - 1:]
    return joined


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _extremes(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest value of every run of ``length`` values."""
    reach = 1
    while reach * 2 <= length:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = length - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all phrases of a text, whose words are given as hashes."""
    return _mixed(_sequence_hashes(words, PHRASE))


def noted_phrases(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the phrases that hash lowest in some run; words are given as hashes."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    phrases = phrase_hashes(words)
    least = _extremes(phrases, RUN, np.minimum)
    edge = np.zeros(RUN - 1, np.uint64)
    places = np.flatnonzero(phrases == _extremes(np.concatenate([edge, least, edge]), RUN, np.maximum))
    return places, phrases[places]


def _note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Noted phrases of each shard, once per batch with their number."""
    for batch in batches:
        found, shards = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for shard, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            _, phrases = noted_phrases(word_hashes(text.split()))
            found.append(phrases)
            shards.append(np.full(len(phrases), shard))
        phrases, shards = np.concatenate(found), np.concatenate(shards)
        order = np.lexsort((phrases, shards))
        phrases, shards = phrases[order], shards[order]
        first = np.ones(len(phrases), bool)
        first[1:] = (phrases[1:] != phrases[:-1]) | (shards[1:] != shards[:-1])
        places = np.flatnonzero(first)
        counts = np.diff(np.append(places, len(phrases)))
        for a in range(0, len(places), 200_000):
            part = places[a:a + 200_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards[part]), pa.array(phrases[part].view(np.int64)), pa.array(counts[a:a + 200_000].astype(np.int32))],
                ["shard", "phrase", "n"])


def _locate(texts: list[list[bytes]], hashed: list[np.ndarray], recurring: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Starts of the windows of each text whose lowest phrase recurs, found with one automaton, and that phrase."""
    automaton = ahocorasick.Automaton()
    noted = [noted_phrases(h) for h in hashed]
    owner = np.repeat(np.arange(len(texts)), [len(places) for places, _ in noted])
    known = np.isin(np.concatenate([phrases for _, phrases in noted]), recurring)
    for i, place in zip(owner[known].tolist(), np.concatenate([places for places, _ in noted])[known].tolist()):
        automaton.add_word(f" {b' '.join(texts[i][place:place + PHRASE]).decode('latin-1')} ", PHRASE)
    nothing = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if not len(automaton):
        return [nothing] * len(texts)
    automaton.make_automaton()
    starts = []
    for words, hashes in zip(texts, hashed):
        if len(words) < WINDOW:
            starts.append(nothing)
            continue
        # Bytes as characters: a hit's end is the place of the space behind its last word.
        ends = np.fromiter((end for end, _ in automaton.iter(f" {b' '.join(words).decode('latin-1')} ")), np.int64)
        spaces = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        hits = np.searchsorted(spaces, ends) - PHRASE + 1
        # Equal windows have the same lowest phrase, so that one must be among the hits.
        phrases = phrase_hashes(hashes)
        found = np.full(len(phrases), np.iinfo(np.uint64).max)
        found[hits] = phrases[hits]
        lowest = _extremes(phrases, RUN, np.minimum)
        places = np.flatnonzero(_extremes(found, RUN, np.minimum) == lowest)
        starts.append((places, lowest[places]))
    return starts


def _stretches(start: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of each stretch in which ``start`` rises by one and the other columns stay."""
    new = np.ones(len(start), bool)
    new[1:] = start[1:] != start[:-1] + 1
    for column in same:
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(start)))


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)


def _search(shard: pa.Table, phrases: pa.Table) -> pa.Table:
    """One shard: finished documents, documents with possible repeats, and runs of their distinct windows."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids, raw = shard["doc_id"].combine_chunks(), text_bytes(shard["text"])
    if not raw:
        return pa.Table.from_batches([], SEARCHED)
    texts = [t.split() for t in raw]
    hashed = [word_hashes(w) for w in texts]
    located = _locate(texts, hashed, phrases["phrase"].to_numpy().view(np.uint64))
    counts = np.array([len(starts) for starts, _ in located])
    row, start = np.repeat(np.arange(len(raw)), counts), np.concatenate([starts for starts, _ in located])
    lowest = np.concatenate([phrase for _, phrase in located])
    keys = np.concatenate([np.zeros(0, np.uint64), *(_mixed(_sequence_hashes(h, WINDOW))[s] for h, (s, _) in zip(hashed, located) if len(s))])
    # Windows are in order of id and start, so of equal ones the first here is the earliest in this shard.
    order = np.argsort(keys, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = (keys[order][1:] != keys[order][:-1]) | (lowest[order][1:] != lowest[order][:-1])
    late = np.zeros(len(order), bool)
    late[order[~first]] = True

    values = ids.to_pylist()
    copies = np.zeros(len(values), np.int32)
    for i in range(1, len(values)):
        copies[i] = copies[i - 1] + 1 if values[i] == values[i - 1] else 0
    late_row, late_start = row[late], start[late]
    begin, length = _stretches(late_start, late_row)
    covered = pa.StructArray.from_arrays([pa.array(late_start[begin].astype(np.int32)), pa.array(length.astype(np.int32))], fields=list(STRETCH))
    pack = zstandard.ZstdCompressor().compress
    documents = {
        "doc_id": ids, "copy": pa.array(copies),
        "text": pa.array([pack(t) if n else None for t, n in zip(raw, counts)], pa.binary()),
        "late": _lists(np.bincount(late_row[begin], minlength=len(raw)), covered),
        "n_words": pa.array([len(w) for w in texts], pa.int64()),
        "kept_sha256": pa.array([None if n else hashlib.sha256(b" ".join(w)).hexdigest() for w, n in zip(texts, counts)], pa.string()),
    }
    row, start, lowest, keys = row[~late], start[~late], lowest[~late], keys[~late]
    begin, length = _stretches(start, row, lowest)
    runs = {
        "doc_id": ids.take(pa.array(row[begin])), "copy": pa.array(copies[row[begin]]),
        "phrase": pa.array(lowest[begin].view(np.int64)),
        "run": pa.array((np.add.reduceat(keys, begin) if len(begin) else keys).view(np.int64)),
        "start": pa.array(start[begin].astype(np.int32)), "windows": _lists(length, pa.array(keys.view(np.int64))),
    }
    return pa.concat_tables([
        pa.table([part.get(field.name, pa.nulls(len(part["doc_id"]), field.type)) for field in SEARCHED], schema=SEARCHED)
        for part in (documents, runs)])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the words that late windows cover; columns doc_id, text, n_words, late, far."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        removed, digests = [], []
        for text, near, far in zip(batch.column(1).to_pylist(), batch.column(3), batch.column(4)):
            words = unpack(text).split()
            change = np.zeros(len(words) + 1, np.int64)
            for stretches in (near, far):
                if stretches.is_valid:
                    start, n = (stretches.values.field(name).to_numpy() for name in ("start", "n"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n - 1 + WINDOW, -1)
            kept = np.cumsum(change)[:-1] == 0
            removed.append(len(words) - int(kept.sum()))
            digests.append(hashlib.sha256(b" ".join(words[i] for i in np.flatnonzero(kept).tolist())).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _placed(rows: DataFrame, *key: str) -> DataFrame:
    """Numbers equal rows from the earliest document on, as ``place``."""
    earlier = Window.partitionBy(*key).orderBy(F.col("doc_id").asc_nulls_last(), "copy", "start")
    return rows.withColumn("place", F.row_number().over(earlier))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed and kept_sha256.

    ``docs`` has ``doc_id`` and ``text``; words are runs of characters other than
    plain white space, unchanged, and a NULL text has none. ``kept_sha256`` is the digest of
    the kept words joined by single spaces. Rows that repeat an id count as
    later documents, in order of their texts; rows without an id count last.
    """
    spark = docs.sparkSession
    work = new_work_folder(spark, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(size // SHARD_BYTES + 1)).alias("shard"))

    phrases = dealt.select("shard", "text").mapInArrow(_note, PHRASES)
    # A phrase has at most a row per shard and batch here, however often it stands in the texts.
    phrases = phrases.withColumn("times", F.sum("n").over(Window.partitionBy("phrase")))
    recurring = phrases.where("times > 1").select("shard", "phrase")

    shards = dealt.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(_search, SHARDS)
    shards.write.parquet(f"{work}/shards")
    shards = spark.read.parquet(f"{work}/shards")

    # Each shard sends a window once, so even the most frequent one has few rows here.
    runs = shards.where("run is not null").select("phrase", "run", "doc_id", "copy", "start", "windows")
    copied = _placed(runs.withColumn("n", F.size("windows")).drop("windows"), "phrase", "run").where("place > 1")
    windows = _placed(runs, "phrase", "run").where("place = 1").select("phrase", "doc_id", "copy", "start", F.posexplode("windows").alias("i", "window"))
    windows = windows.select("phrase", "window", "doc_id", "copy", (F.col("start") + F.col("i")).alias("start"))
    single = _placed(windows, "phrase", "window").where("place > 1").withColumn("n", F.lit(1))
    late = copied.select("doc_id", "copy", "start", "n").union(single.select("doc_id", "copy", "start", "n"))
    far = late.groupBy(F.col("doc_id").alias("far_id"), F.col("copy").alias("far_copy")).agg(F.collect_list(F.struct("start", "n")).alias("far"))
    texts = shards.where("text is not null").select("doc_id", "copy", "text", "n_words", "late")
    same = F.col("doc_id").eqNullSafe(F.col("far_id")) & (F.col("copy") == F.col("far_copy"))
    left = texts.join(far, same, "left").select("doc_id", "text", "n_words", "late", "far").mapInArrow(_remove, RESULT)
    whole = shards.where("kept_sha256 is not null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256")
    return whole.union(left)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` without passages that stand earlier."""
    return remove_repeats(read_table(spark, folder, "documents"))
