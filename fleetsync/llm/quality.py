"""Quality scores from a small convolutional network over the bytes of a text.

Each byte becomes a short learned vector, one of two: bytes that end a
four-byte sequence seen shortly before have their own. Learned filters slide over the whole
text in steps, every filter keeps its strongest response anywhere in it, and a
logistic unit combines those into the probability that the text is good. The
network is trained here, with numpy, on a bounded sample of labelled texts.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.words import bound_batches, slices, text_bytes
from fleetsync.sources.tables import read_table

WIDTH, STEP, DIMS, FILTERS = 12, 4, 4, 24

# How far back a four-byte sequence counts as seen shortly before, and how many bytes before a place decide that.
REPEAT_REACH = 32
LEAD = REPEAT_REACH + 4

# Bytes of text whose windows are in memory at once.
CHUNK = 1 << 18

# Labelled texts of each class used for training, and the longest of them in bytes.
TRAIN_ROWS_PER_CLASS = 1000
TRAIN_TEXT_BYTES = 1 << 16

# From this score on a text counts as good.
GOOD = 0.7


class ByteNetwork:
    """Byte vectors, filters and output weights; ``score`` and ``train`` take lists of bytes."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.p = {
            "bytes": rng.normal(0, 0.5, (512, DIMS)).astype(np.float32),
            "filters": rng.normal(0, (WIDTH * DIMS) ** -0.5, (WIDTH * DIMS, FILTERS)).astype(np.float32),
            "shift": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.1, FILTERS).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    @staticmethod
    def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Overlapping chunks of all texts: windows of symbols, the first window of each chunk, its text.

        A chunk starts ``WIDTH - STEP`` bytes before the last one ends, so no window is missed.
        Before it stand the bytes that lead up to it, or at a text's beginning bytes that no
        text has, so symbols depend neither on the cuts nor on the texts beside it.
        """
        parts, firsts, owners, size = [], [], [], 0
        for i, text in enumerate(texts):
            for a in range(0, max(1, len(text) - WIDTH + STEP), CHUNK):
                part = text[a:a + CHUNK + WIDTH - STEP]
                count = max(1, -(-(len(part) - WIDTH) // STEP) + 1)
                lead = text[max(0, a - LEAD):a] or b"\xff" * LEAD
                parts.append(lead + part.ljust((count - 1) * STEP + WIDTH, b"\0"))
                firsts.append(count)
                owners.append(i)
                size += len(part)
                if size >= CHUNK:
                    yield ByteNetwork._windows(parts, firsts, owners)
                    parts, firsts, owners, size = [], [], [], 0
        if parts:
            yield ByteNetwork._windows(parts, firsts, owners)

    @staticmethod
    def _windows(parts, counts, owners):
        flat = _symbols(np.frombuffer(b"".join(parts), np.uint8))
        counts = np.array(counts)
        firsts = np.cumsum(counts) - counts
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        places = np.repeat(np.cumsum(lengths) - lengths + LEAD - firsts * STEP, counts) + np.arange(counts.sum()) * STEP
        return np.lib.stride_tricks.sliding_window_view(flat, WIDTH)[places], firsts, np.array(owners)

    def _pool(self, texts: list[bytes], where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in each text, and the window that gave it."""
        best = np.full((len(texts), FILTERS), -np.inf, np.float32)
        seen = np.zeros((len(texts), FILTERS, WIDTH), np.uint16) if where else None
        for windows, firsts, owners in self._chunks(texts):
            found = self.p["bytes"][windows].reshape(len(windows), -1) @ self.p["filters"]
            top = np.maximum.reduceat(found, firsts)
            if not where:
                np.maximum.at(best, owners, top)
                continue
            ends = np.append(firsts[1:], len(found))
            for a, b, i, most in zip(firsts, ends, owners, top):
                better = np.flatnonzero(most > best[i])
                seen[i, better] = windows[a + found[a:b, better].argmax(0)]
                best[i, better] = most[better]
        return best + self.p["shift"], seen

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability from 0 to 1 that each text is good."""
        pooled, _ = self._pool(texts)
        return _logistic(np.tanh(np.maximum(pooled, 0)) @ self.p["out"] + self.p["bias"]).astype(np.float64)

    def train(self, texts: list[bytes], good: np.ndarray, epochs: int = 15, batch: int = 32, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the logistic loss; the good class weighs twice the other in all, as losing good text costs more."""
        good = np.asarray(good, np.float32)
        share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(good > 0, 2 / 3 / share, 1 / 3 / (1 - share)).astype(np.float32)
        rng, steps = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        total = epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for a in range(0, len(texts), batch):
                rows = order[a:a + batch]
                grads = self._gradients([texts[i] for i in rows], good[rows], weight[rows])
                steps += 1
                pace = rate * (1 - steps / (total + 1))
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.p[k] -= pace * (mean[k] / (1 - 0.9 ** steps)) / (np.sqrt(square[k] / (1 - 0.999 ** steps)) + 1e-8)

    def _gradients(self, texts, good, weight):
        pooled, seen = self._pool(texts, where=True)
        active = np.tanh(np.maximum(pooled, 0))
        error = (_logistic(active @ self.p["out"] + self.p["bias"]) - good) * weight / len(texts)
        back = error[:, None] * self.p["out"] * (1 - active ** 2) * (pooled > 0)
        inputs = self.p["bytes"][seen].reshape(len(texts), FILTERS, -1)
        table = np.zeros_like(self.p["bytes"])
        np.add.at(table, seen, (back[:, :, None] * self.p["filters"].T).reshape(len(texts), FILTERS, WIDTH, DIMS))
        return {
            "bytes": table,
            "filters": np.einsum("tfk,tf->kf", inputs, back) + 1e-4 * self.p["filters"],
            "shift": back.sum(0),
            "out": active.T @ error + 1e-4 * self.p["out"],
            "bias": error.sum(keepdims=True),
        }


def _symbols(flat: np.ndarray) -> np.ndarray:
    """Byte values, plus 256 where the last four bytes also stand up to ``REPEAT_REACH`` bytes earlier."""
    symbols = flat.astype(np.uint16)
    if len(flat) > 4:
        four = np.lib.stride_tricks.sliding_window_view(flat, 4).copy().view("<u4").ravel()
        again = np.zeros(len(four), bool)
        for back in range(2, min(REPEAT_REACH, len(four) - 1) + 1):
            again[back:] |= four[back:] == four[:-back]
        symbols[3:] += again * np.uint16(256)
    return symbols


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAIN_ROWS_PER_CLASS) -> ByteNetwork:
    """Trains a network on a bounded sample of labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality``. Of each class, the ``rows_per_class`` labels whose ids hash lowest are taken,
    and their texts of at most ``TRAIN_TEXT_BYTES`` bytes are all that the driver
    receives. Labels other than 0 and 1 and documents without a text are left
    out. Without any rows of a class the network scores every text alike, as
    the class that exists.
    """
    chosen = None
    for quality in (0, 1):
        of_class = labels.where((F.col("quality") == quality) & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int"))
        of_class = of_class.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = chosen.union(of_class) if chosen else of_class
    texts = docs.select("doc_id", F.col("text").cast("string")).where(F.octet_length("text") <= TRAIN_TEXT_BYTES)
    # The sample has at most two thousand short rows, so each task can hold it.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").collect()
    rows.sort()
    network = ByteNetwork()
    good = np.array([r["quality"] for r in rows])
    if len(set(good.tolist())) == 2:
        network.train([r["text"].encode() for r in rows], good)
    else:
        network.p["out"][:] = 0
        network.p["bias"][:] = 0 if not len(good) else 5 if good[0] else -5
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> Column:
    """A column of scores for the whole texts of ``docs``; a NULL text scores as an empty one."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = text_bytes(pa.array(texts, pa.string(), from_pandas=True))
        found = [shared.value.score(values[a:b]) for a, b in slices(values)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return score(docs[text].cast("string"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``labels`` that are free for training."""
    return read_table(spark, folder, "labels").where(~held_out())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, and predicted (1 from ``GOOD`` on)."""
    docs = read_table(spark, folder, "documents")
    network = train_quality(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", held_out().alias("held_out"), score_quality(docs, network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, network: ByteNetwork, least: float = GOOD) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return docs.where(score_quality(docs, network) >= least)
