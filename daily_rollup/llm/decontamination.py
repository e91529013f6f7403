"""Finds benchmark passages in training documents with suffix arrays.

Each block of documents is one shard. Its suffix array holds the positions of
the shard's words, sorted by the words that follow; every test suffix is then
binary-searched in it, which gives all places where a test window stands word
for word. Overlapping places of one item join into the longest verbatim passages.

Words are longest runs of lower-cased letters, digits and characters outside
ASCII. A window is ``window`` consecutive words of an item; a shorter item is
one window as a whole. Words that no item has end every match, so suffixes
that begin with one are left out of the array.

The items reach the tasks in slices of about ``SLICE_CHARS`` characters, one pass
each. A pass is written before the next slice is sent, so neither the driver nor a
task ever holds more than two slices, however many items there are.

Rows: null and empty texts have no words and no matches, as documents and as
items; repeated items count once by ``item_id``; repeated documents are judged
one by one; an empty table on either side gives no matches; the documents' own
columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.llm import text as tx
from daily_rollup.llm.storage import documents, stored
from daily_rollup.sources.tables import read_table

WINDOW = 13
#: Contaminated: at least this share of a document's words stand in passages.
SHARE = 0.05
#: Characters of the items that one pass looks for.
SLICE_CHARS = 8 << 20
#: The number of words that no item has, and of the gaps between texts.
BREAK = 0

PASSAGES = pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64()), ("item", pa.string())]))
PASSAGES_SQL = "array<struct<first_word:bigint,words:bigint,item:string>>"


class TestSuffixes:
    """The distinct windows of some items, as search bounds for a suffix array."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        data, offsets = tx.flat(pa.array([text for _, text in items], pa.string()))
        data = tx.LOWER[data]
        rows, starts, ends = tx.words(data, offsets, tx.ALPHANUMERIC)
        keys = tx.hashes(data, starts, ends)
        self.window = window
        self.vocabulary = np.unique(keys)
        numbers = np.searchsorted(self.vocabulary, keys).astype(np.uint32) + np.uint32(1)
        # A window starts where enough words are left, or at the head of a shorter text.
        places = np.arange(len(rows))
        left = np.searchsorted(rows, rows, "right") - places
        heads = np.flatnonzero((left >= window) | (np.searchsorted(rows, rows) == places))
        lengths = np.minimum(left[heads], window)
        words = numbers[np.minimum(heads[:, None] + np.arange(window), len(rows) - 1)]
        inside = np.arange(window) < lengths[:, None]
        low, first, found = np.unique(_sortable(np.where(inside, words, 0)), return_index=True, return_inverse=True)
        self.low, self.high = low, _sortable(np.where(inside, words, 0xFFFFFFFF)[first])
        self.lengths = lengths[first]
        self.least = int(lengths.min()) if len(heads) else window
        # The items of window i: item_rows[item_starts[i] : item_starts[i + 1]].
        pairs = np.unique(np.stack([found, rows[heads]], axis=1), axis=0)
        self.item_starts, self.item_rows = np.searchsorted(pairs[:, 0], np.arange(len(low) + 1)), pairs[:, 1]
        self.names = [str(name) for name, _ in items]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each word, BREAK for words that no item has."""
        if not len(self.vocabulary):
            return np.full(len(keys), BREAK, dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == keys, at + 1, BREAK).astype(np.uint32)


def _sortable(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * words.shape[1]}").ravel()


def search_shard(numbers: np.ndarray, rows: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """All places of test windows in a shard: the first word's position and the window's number.

    ``numbers, rows``: the shard's words in order and the text each belongs to."""
    size = len(numbers)
    if not size or not len(tests.lengths):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # A BREAK between texts keeps suffixes inside one text.
    spread = np.full(size + int(rows[-1]) + 1 + tests.window, BREAK, dtype=np.uint32)
    place = np.arange(size) + rows
    spread[place] = numbers
    heads = spread[: len(spread) - tests.window + 1] != BREAK
    for i in range(1, tests.least):  # a shorter run of known words can't hold a window
        heads &= spread[i : len(spread) - tests.window + 1 + i] != BREAK
    suffixes = np.flatnonzero(heads)
    keys = _sortable(np.lib.stride_tricks.sliding_window_view(spread, tests.window)[suffixes])
    order = np.argsort(keys, kind="stable")
    array, keys = suffixes[order], keys[order]
    first, past = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    counts = past - first
    windows = np.repeat(np.arange(len(counts)), counts)
    hits = array[_ranges(first, counts)]
    return np.searchsorted(place, hits), windows


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each start, as many as its count."""
    return np.arange(int(counts.sum())) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def verbatim_passages(at: np.ndarray, windows: np.ndarray, rows: np.ndarray, tests: TestSuffixes) -> Iterator[tuple[int, int, int]]:
    """First and past-the-last word, and item, of each unbroken stretch of one item's windows in one text."""
    counts = np.diff(tests.item_starts)[windows]
    items = tests.item_rows[_ranges(tests.item_starts[windows], counts)]
    starts, lengths = np.repeat(at, counts), np.repeat(tests.lengths[windows], counts)
    order = np.lexsort((starts, items))
    items, starts, ends = items[order], starts[order], (starts + lengths)[order]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (items[1:] != items[:-1]) | (rows[starts[1:]] != rows[starts[:-1]]) | (starts[1:] > ends[:-1])
    cuts = np.flatnonzero(new)
    # An item's windows are equally long, so the last one ends last.
    yield from zip(starts[cuts].tolist(), ends[np.append(cuts[1:], len(starts)) - 1].tolist() if len(cuts) else [], items[cuts].tolist())


def _search(shared: Broadcast, keep_text: bool) -> Callable:
    """One pass over the documents, which adds what it finds to their passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests: TestSuffixes = shared.value
        for batch in batches:
            words, passages = [], []
            for _, data, offsets in tx.blocks(*tx.flat(batch.column("text"))):
                data = tx.LOWER[data]
                rows, starts, ends = tx.words(data, offsets, tx.ALPHANUMERIC)
                at, windows = search_shard(tests.numbers(tx.hashes(data, starts, ends)), rows, tests)
                bounds = np.searchsorted(rows, np.arange(len(offsets)))
                own = [[] for _ in offsets[1:]]
                for a, b, item in verbatim_passages(at, windows, rows, tests):
                    own[rows[a]].append({"first_word": a - int(bounds[rows[a]]), "words": b - a, "item": tests.names[item]})
                words.extend(np.diff(bounds).tolist())
                passages.extend(own)
            passages = [a + b for a, b in zip(batch.column("passages").to_pylist(), passages)]
            columns = [batch.column("row"), pa.array(words, pa.int64()), pa.array(passages, PASSAGES)]
            names = ["row", "n_words", "passages"]
            if keep_text:
                columns.append(batch.column("text"))
                names.append("text")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _slices(benchmark: DataFrame, window: int) -> Iterator[TestSuffixes]:
    """The items in slices of bounded size; one empty slice if there are none."""
    items, size, made = [], 0, False
    for item in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).distinct().toLocalIterator():
        if items and size + len(item[1]) > SLICE_CHARS:
            yield TestSuffixes(items, window)
            items, size, made = [], 0, True
        items.append((item[0], item[1]))
        size += len(item[1])
    if items or not made:
        yield TestSuffixes(items, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """A row per document: its columns but the text as the struct ``row``, ``n_words``, ``n_hit`` words inside passages,
    the ``passages`` (first word, number of words, item) and their distinct ``items``, as sorted strings."""
    return _find(docs, benchmark, window, keep_text=False)


def _find(docs: DataFrame, benchmark: DataFrame, window: int, keep_text: bool) -> DataFrame:
    spark = docs.sparkSession
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    row = found.schema["row"].dataType.simpleString()
    found = found.withColumn("passages", F.expr(f"cast(array() as {PASSAGES_SQL})"))
    slices = _slices(benchmark, window)
    tests = next(slices)
    while tests is not None:
        following = next(slices, None)
        shared, again = spark.sparkContext.broadcast(tests), keep_text or following is not None
        found = found.mapInArrow(_search(shared, again), f"row {row}, n_words long, passages {PASSAGES_SQL}" + ", text string" * again)
        if following is not None:
            found = stored(found, "passages")
            shared.destroy()
        tests = following
    items = F.array_sort(F.array_distinct("passages.item"))
    return found.select("row", *["text"] * keep_text, "n_words", _covered(F.array_sort("passages")).alias("n_hit"), "passages", items.alias("items"))


def _covered(passages: Column) -> Column:
    """Words inside at least one of the sorted passages."""
    start = F.struct(F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("end"))

    def add(seen: Column, passage: Column) -> Column:
        end = passage["first_word"] + passage["words"]
        fresh = F.greatest(end - F.greatest(passage["first_word"], seen["end"]), F.lit(0))
        return F.struct((seen["count"] + fresh).alias("count"), F.greatest(end, seen["end"]).alias("end"))

    return F.aggregate(passages, start, add, lambda seen: seen["count"])


def is_contaminated(share: float = SHARE) -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """The documents without those of which ``share`` or more stands in the benchmark, columns unchanged."""
    clean = _find(docs, benchmark, window, keep_text=True).filter(~is_contaminated(share))
    return clean.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark, and in which items."""
    found = find_passages(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
