"""Main text of web pages, by a linear-chain conditional random field over their text blocks.

Every block of a page is article text or not. The field scores a block by the
elements around it and the shape of its text, and each pair of neighbours by
whether the text goes on or changes. It is trained on labelled pages, and the
best labelling of a page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import functools
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.html_blocks import Block, blocks
from fleetsync.llm.page_layouts import labelled_pages
from fleetsync.sources.tables import read_table

TRAIN_PAGES = 700

# A character for private use, which no page text has.
_MARK = "\ue000"
_START_TAGS = re.compile(r"^(?:<[^>]*>)*")

PAGES = "page_id long, url string, text string, n_chars long"


def path_features(path: tuple) -> list[str]:
    """The tags around a block, the words in their names, and which of two telling tags is inside the other."""
    tags = [tag for tag, _ in path]
    found = {f"in {tag}" for tag in tags} | {f"named {word}" for _, words in path for word in words}
    found.add(f"own {tags[-1]}" if tags else "own nothing")
    inside = next((i for i, tag in enumerate(tags) if tag in ("article", "main")), None)
    if inside is not None:
        found |= {f"article has {tag}" for tag in tags[inside + 1:]}
    return sorted(found)


def text_features(block: Block) -> list[str]:
    """The length of a block, how much of it is links, and how it ends."""
    size = min(len(block.text).bit_length(), 9)
    links = "no" if block.link_share == 0 else "some" if block.link_share < 0.6 else "all"
    return [f"size {size}", f"links {links}", f"sentence {block.text[-1] in '.!?:;'}", f"sign {'©' in block.text}"]


class Field:
    """Weights of the features for the label 1 (article text), and of neighbouring labels."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.pairs = [[0.0, 0.0], [0.0, 0.0]]
        self._path_score = functools.lru_cache(100_000)(self._score_path)

    def __getstate__(self):
        return dict(self.weights), self.pairs

    def __setstate__(self, state):
        self.__init__()
        self.weights.update(state[0])
        self.pairs = state[1]

    def _score_path(self, path: tuple) -> float:
        return sum(self.weights.get(f, 0.0) for f in path_features(path))

    def label(self, page: list[Block]) -> list[int]:
        """The most likely labels of all blocks together."""
        if not page:
            return []
        back, best = [], (0.0, 0.0)
        for i, block in enumerate(page):
            score = self._path_score(block.path) + sum(self.weights.get(f, 0.0) for f in text_features(block))
            if i:
                ways = [[best[a] + self.pairs[a][b] for a in (0, 1)] for b in (0, 1)]
                back.append([int(w[1] > w[0]) for w in ways])
                best = (max(ways[0]), max(ways[1]) + score)
            else:
                best = (0.0, score)
        labels = [int(best[1] > best[0])]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def train(self, pages: list[tuple[list[list[str]], list[int]]], epochs: int = 12, rate: float = 0.3, seed: int = 7) -> None:
        """Gradient steps on the likelihood of whole pages, each weight at a pace of its own."""
        rng, pace = random.Random(seed), defaultdict(lambda: 1e-6)

        def step(key, gradient: float) -> float:
            pace[key] += gradient * gradient
            return rate * gradient / math.sqrt(pace[key])

        for _ in range(epochs):
            rng.shuffle(pages)
            for features, labels in pages:
                single, double = self._expected([sum(self.weights[f] for f in fs) for fs in features])
                for fs, label, expected in zip(features, labels, single):
                    if abs(label - expected) > 1e-4:
                        for f in fs:
                            self.weights[f] += step(f, label - expected - 0.0005 * self.weights[f])
                for a in (0, 1):
                    for b in (0, 1):
                        seen = sum(x == a and y == b for x, y in zip(labels, labels[1:]))
                        self.pairs[a][b] += step((a, b), seen - double[a][b])

    def _expected(self, scores: list[float]) -> tuple[list[float], list[list[float]]]:
        """Forward-backward: the chance of label 1 for each block, and expected neighbouring pairs."""
        local = [(1.0, math.exp(max(-30.0, min(30.0, s)))) for s in scores]
        joint = [[math.exp(w) for w in row] for row in self.pairs]
        forward, backward = [], [(1.0, 1.0)]
        for i, own in enumerate(local):
            last = forward[-1] if i else None
            now = [own[b] * (last[0] * joint[0][b] + last[1] * joint[1][b] if i else 1.0) for b in (0, 1)]
            total = now[0] + now[1]
            forward.append((now[0] / total, now[1] / total))
        for own in reversed(local[1:]):
            after = backward[-1]
            now = [joint[a][0] * own[0] * after[0] + joint[a][1] * own[1] * after[1] for a in (0, 1)]
            total = now[0] + now[1]
            backward.append((now[0] / total, now[1] / total))
        backward.reverse()
        single = [f[1] * b[1] / (f[0] * b[0] + f[1] * b[1]) for f, b in zip(forward, backward)]
        double = [[0.0, 0.0], [0.0, 0.0]]
        for f, own, after in zip(forward, local[1:], backward[1:]):
            cells = [[f[a] * joint[a][b] * own[b] * after[b] for b in (0, 1)] for a in (0, 1)]
            total = sum(map(sum, cells))
            for a in (0, 1):
                for b in (0, 1):
                    double[a][b] += cells[a][b] / total
        return single, double


def label_blocks(parts: list[tuple[str, bool]]) -> tuple[list[Block], list[int]]:
    """Blocks of a page given in labelled parts; a mark in front of each article text tells where it went."""
    html = "".join(_START_TAGS.sub(rf"\g<0>{_MARK}", part) if main else part for part, main in parts)
    found = blocks(html)
    labels = [int(_MARK in b.text) for b in found]
    return [Block(b.text.replace(_MARK, ""), b.path, b.link_share) for b in found], labels


@functools.cache
def trained_field(pages: int = TRAIN_PAGES) -> Field:
    """A field trained on labelled layouts."""
    field, examples = Field(), []
    for parts in labelled_pages(pages):
        found, labels = label_blocks(parts)
        examples.append(([path_features(b.path) + text_features(b) for b in found], labels))
    field.train([e for e in examples if e[1]])
    return field


def main_text(html: str, field: Field) -> str:
    """The article's blocks, separated by blank lines; empty if there are none."""
    found = blocks(html)
    return "\n\n".join(b.text for b, label in zip(found, field.label(found)) if label)


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """Article text of every page: page_id, url, text and n_chars.

    ``pages`` has ``page_id``, ``url`` and ``html``. Every row gives a row. Without html
    the text is empty. Only menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles are left out. White space in a block becomes one space.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or trained_field())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [main_text(html, shared.value) if html else "" for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, PAGES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of the folder's ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
