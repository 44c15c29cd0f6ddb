"""Finds benchmark items inside documents, also when they were slightly edited.

Texts are compared in lower case with single spaces. An item may differ from
a passage by a number of character edits, its budget. Cut into one piece more
than that, at least one piece is unharmed in any such passage, so exact hits of
the pieces find every candidate. Myers' bit-parallel edit distance then checks
the passage around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.groups import stored_ids
from fleetsync.llm.words import text_bytes
from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

# Edits allowed per hundred characters of an item.
ERROR_PERCENT = 6

# Characters of all items together that are sent to every task; a larger set is searched in parts.
PART_CHARS = 4_000_000

HITS = "doc_id long, item_id long, distance int"

def normal(text: bytes) -> str:
    """A UTF-8 text in lower case with single spaces."""
    return b" ".join(text.split()).decode().lower()


def least_distance(pattern: str, text: str, budget: int) -> int | None:
    """Fewest edits that turn the pattern into some passage of the text, or None above the budget.

    Myers' algorithm: a column of the distance table is two bit vectors of vertical differences.
    """
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = score
    for char in text:
        equal = places.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
        best = min(best, score)
    return best if best <= budget else None


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a passage."""
    return not any(0 < place < len(text) and text[place - 1].isalnum() and text[place].isalnum() for place in (start, end))


class ItemSearch:
    """An automaton over the pieces of all items."""

    def __init__(self, items: list[tuple[int, str]], error_percent: int = ERROR_PERCENT):
        self.items = [(key, text, len(text) * error_percent // 100) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Items found in a normalised text, with their distance."""
        found: dict[int, int] = {}
        checked: set[tuple[int, int]] = set()
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                key, item, budget = self.items[n]
                if not budget:
                    # So short an item resembles parts of longer words, so it counts in whole words only.
                    if whole_words(text, end + 1 - offset, end + 1):
                        found[key] = 0
                    continue
                # Negative if the text begins inside the item. One comparison serves a span of starts.
                span = (end + 1 - offset) // (2 * budget + 1)
                if found.get(key) == 0 or (n, span) in checked:
                    continue
                checked.add((n, span))
                start = span * (2 * budget + 1)
                passage = text[max(0, start - budget):start + len(item) + 3 * budget]
                distance = least_distance(item, passage, budget)
                if distance is not None:
                    found[key] = min(found.get(key, distance), distance)
        return found


def find_items(docs: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT) -> DataFrame:
    """Benchmark items that occur in documents: doc_id, item_id and the least distance in edits.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. An item counts once per document. Items too short for an edit are
    found unchanged and in whole words only; empty and NULL ones match nothing.
    Items go to the tasks in parts of bounded size, and every part sees all documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], HITS)
    for part in _parts(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))):
        items = spark.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            searcher = ItemSearch(items.value, error_percent)
            for batch in batches:
                hits = []
                for key, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                    hits += [(key, item, distance) for item, distance in searcher.find(normal(text)).items()]
                if hits:
                    doc, item, distance = zip(*hits)
                    yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(item, pa.int64()), pa.array(distance, pa.int32())], ["doc_id", "item_id", "distance"])

        found = found.union(rows.mapInArrow(search, HITS))
    return found


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The normalised items, in lists of at most ``PART_CHARS`` characters or one item."""
    part, size = [], 0
    for row in benchmark.distinct().toLocalIterator():
        text = normal((row["text"] or "").encode())
        if not text:
            continue
        if part and size + len(text) > PART_CHARS:
            yield part
            part, size = [], 0
        part.append((row["item_id"], text))
        size += len(text)
    if part:
        yield part


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the folder's ``documents`` hold which items of its ``benchmark``."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    spark = docs.sparkSession
    leaking = stored_ids(find_items(docs.where(F.col("doc_id").isNotNull()), benchmark), new_work_folder(spark, "leaking"))
    clean = docs.where(F.col("doc_id").isNotNull()).join(leaking, "doc_id", "left_anti").select(*docs.columns)
    unnamed = docs.where(F.col("doc_id").isNull())
    if unnamed.isEmpty():
        return clean
    # Rows without an id are searched under numbers, stored so that they stay the same.
    work = new_work_folder(spark, "unnamed")
    unnamed.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc_id")).write.parquet(work)
    numbered = spark.read.parquet(work)
    leaking = find_items(numbered.select("doc_id", "row.text"), benchmark).select("doc_id").distinct()
    return clean.unionByName(numbered.join(leaking, "doc_id", "left_anti").select("row.*"))
