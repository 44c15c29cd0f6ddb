"""Words of a text, and fast exact tokenization that encodes each distinct word once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession

# White space of a text: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

# Texts are handled in slices of about this many bytes, so memory does not grow with a batch.
SLICE_BYTES = 1 << 20

# Bytes of texts in one batch between Spark and a Python worker.
BATCH_BYTES = 4 << 20

# Bytes that a task gathers of each Parquet file before it writes them out.
WRITE_BLOCK = 16 << 20

# Words whose tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

# Texts handed to the tokenizer at once; what it returns takes about a kilobyte for each.
ENCODED_AT_ONCE = 10_000

# Normal steps of a tokenizer that PieceEncoder can take over, as its file names them.
PLAIN_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Letters, digits and signs that those steps change by lower-casing alone, each for itself.
PLAIN_WORD = re.compile(r"[!-~\u00A1-\u00AC\u00AE-\u012F\u0131-\u024F\n]*")


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bound_batches(spark: SparkSession) -> None:
    """From now on the session hands texts to Python, and writes them to Parquet, in batches of a few megabytes.

    Python workers keep the memory that their largest batch took, and a task holds all of a Parquet row group.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("parquet.block.size", WRITE_BLOCK)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a text column; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (start, end) of about ``limit`` bytes each; one long text makes a range."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class _Learned(dict):
    """Numbers texts in order of appearance, lists those not yet encoded, and keeps the ids of the others."""

    def __init__(self):
        super().__init__()
        self.new: list = []
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def __missing__(self, text) -> int:
        number = self[text] = len(self)
        self.new.append(text)
        return number

    def numbers(self, texts: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, texts), np.int64, len(texts))

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keeps the ids of the texts in ``new``: all in one array, and how many each has."""
        self.new = []
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def ids_of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the numbered texts, one text after another."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.starts[numbers] - (ends - lengths), lengths) + np.arange(total)]


class PieceEncoder:
    """Encodes many words in one call, for tokenizers that lower-case words and split them by a pattern.

    Words share many pieces, so each distinct piece is encoded once. The
    tokenizer gets all new ones as a single text already cut into pieces,
    which saves most of its time; tokens that end a piece carry a suffix.
    """

    def __init__(self, tokenizer, split: str, suffix: str, remembered: int):
        from tokenizers import Tokenizer, pre_tokenizers

        self.pattern = regex.compile(f"{split}|\n")
        self.bare = Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.last = np.zeros(tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.remembered = remembered
        self.learned = _Learned()

    @classmethod
    def of(cls, tokenizer, remembered: int) -> PieceEncoder | None:
        """None if the tokenizer's file asks for any other step."""
        from tokenizers import pre_tokenizers

        about = json.loads(tokenizer.to_str())
        suffix = about["model"].get("end_of_word_suffix")
        if not suffix or any(tokenizer.token_to_id(sign + suffix) is None for sign in pre_tokenizers.ByteLevel.alphabet()):
            return None
        steps = (about["normalizer"] or {}).get("normalizers")
        match about["pre_tokenizer"]:
            case {"pretokenizers": [
                {"type": "Split", "pattern": {"Regex": split}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]} if steps == PLAIN_STEPS and about["post_processor"] is None:
                return cls(tokenizer, split, suffix, remembered)
        return None

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        if len(self.learned) > self.remembered:
            self.learned = _Learned()
        learned = self.learned
        line_feed = learned["\n"]
        numbers = learned.numbers(self.pattern.findall("\n".join(words).lower() + "\n"))
        if learned.new:
            ids = np.array(self.bare.encode(learned.new, is_pretokenized=True, add_special_tokens=False).ids, np.uint32)
            learned.add(ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1))
        ends = np.flatnonzero(numbers == line_feed)
        numbers = np.delete(numbers, ends)
        sizes = np.diff(ends, prepend=-1) - 1
        return learned.ids_of(numbers), sums(learned.lengths[numbers], sizes)


class TextEncoder:
    """Token ids of whole texts, equal to the tokenizer's own.

    Where a tokenizer drops white space and never joins words across it, the
    ids of a text are the ids of its words in order. Then each distinct word
    is encoded once per worker. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.learned = _Learned()
        self.by_word = self._words_stand_alone()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = PieceEncoder.of(self.tokenizer, remembered) if self.by_word else None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        ids = []
        for a in range(0, len(texts), ENCODED_AT_ONCE):
            ids += [e.ids for e in self.tokenizer.encode_batch_fast(texts[a:a + ENCODED_AT_ONCE], add_special_tokens=False)]
        return ids

    def _words_stand_alone(self) -> bool:
        words = ["The", "end", ",", "it's", "'s", "42", "é́", "́x", "<|endoftext|>", "..."]
        parts = self._encode(words)
        joined = self._encode([" ".join(words), " \n" + "\t \r\n".join(words) + "\x0b\x0c"])
        return all(ids == list(chain(*parts)) for ids in joined)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        if self.pieces and self._plain("\n".join(words)):
            return self.pieces.encode(words)
        if self.pieces and len(words) > ENCODED_AT_ONCE // 100:
            # Some word needs the tokenizer's full steps: look for it in ever smaller parts.
            middle = len(words) // 2
            parts = [self._encode_words(words[:middle]), self._encode_words(words[middle:])]
            return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        found = self._encode(words)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain(*found), np.uint32, int(lengths.sum())), lengths

    def _plain(self, text: str) -> bool:
        return PLAIN_WORD.fullmatch(text) is not None and not any(t in text for t in self.added)

    def _look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, and how many words each text has."""
        if len(self.learned) > self.remembered:
            self.learned = _Learned()
        words = [t.split() for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        numbers = self.learned.numbers(list(chain(*words)))
        if self.learned.new:
            self.learned.add(*self._encode_words([w.decode() for w in self.learned.new]))
        return numbers, sizes

    def forget(self) -> None:
        """Gives back the memory of all remembered words: a worker lives on after its task and may do other work next."""
        self.learned = _Learned()
        if self.pieces:
            self.pieces.learned = _Learned()
        pa.default_memory_pool().release_unused()

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Number of tokens of each text."""
        counts = []
        for a, b in slices(texts):
            if self.by_word:
                numbers, sizes = self._look_up(texts[a:b])
                counts.append(sums(self.learned.lengths[numbers], sizes))
            else:
                found = self._encode([t.decode() for t in texts[a:b]])
                counts.append(np.fromiter(map(len, found), np.int64, b - a))
        return np.concatenate(counts) if counts else np.zeros(0, np.int64)

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of the texts: all their ids in one array, and the number of each text."""
        for a, b in slices(texts):
            if not self.by_word:
                found = self._encode([t.decode() for t in texts[a:b]])
                counts = np.fromiter(map(len, found), np.int64, b - a)
                yield np.fromiter(chain(*found), np.uint32, int(counts.sum())), counts
                continue
            numbers, sizes = self._look_up(texts[a:b])
            yield self.learned.ids_of(numbers), sums(self.learned.lengths[numbers], sizes)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``, ``sizes`` long each; empty groups give 0."""
    totals = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return totals[ends] - totals[ends - sizes]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
