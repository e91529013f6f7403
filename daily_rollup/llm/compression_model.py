"""Scores texts by prediction by partial matching over their bytes.

A text is coded as its lower-cased words, each closed by a space, and one end. The
model predicts each byte from the ``ORDER`` bytes before it, across words. If these
have never been followed by the byte, it pays for an escape (as likely as the
context's share of distinct followers) and tries a shorter context, where all
followers of the longer one are excluded.

All contexts are kept, however rare, and none of them passes through the driver:

1. Texts are taken in blocks of one Arrow batch. Each block asks for the distinct
   byte runs (``ORDER`` bytes and the one after them) and words that it holds, with
   their counts in texts that teach. Requests are packed into one row for each of
   ``BUCKETS`` buckets; runs with the same ``SHARED`` bytes of context share one.
2. Each bucket adds up the requests of all blocks. As a bucket holds all that its
   longer contexts have seen, it can score its runs by itself; counts for shorter
   contexts, of which there are few, go to all tasks.
3. Each bucket answers the blocks one by one, and each block adds up its texts.

Rows: null and empty texts hold only the end; repeated rows teach and are
scored once each; without any text to learn from all bytes are equally likely;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.llm import text as tx
from daily_rollup.llm.storage import documents, stored

ORDER = 5
SHARED = 2
BUCKETS = 256
#: Stands before each text, so that its first bytes have a context as well.
BEFORE = bytes(7)
#: Stands for the end among the hashes of words.
END_KEY = np.uint64(0)
SYMBOLS = 256
RUNS, WORDS = 0, 1

BLOCKS = "block long, doc_id long, text string, kind int, bucket int, keys binary, counts binary"
#: A request or what its bucket knows: sorted keys and a count for each.
PACKED = {"kind": pa.int32(), "bucket": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}


def _mask(order: int) -> np.uint64:
    """Selects the last ``order + 1`` bytes of a run: a context and what follows it."""
    return np.uint64((1 << (8 * (order + 1))) - 1)


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte of the texts with the ORDER bytes before it, as one number, and how many each text has."""
    raw, edges = data.tobytes(), offsets.tolist()
    texts = [b" ".join(raw[a:b].split()) for a, b in zip(edges, edges[1:])]
    coded = b"".join([part for text in texts for part in (BEFORE, text, b" \n" if text else b"\n")])
    sizes = np.array([len(text) + 2 if text else 1 for text in texts], dtype=np.int64)
    # A number of eight bytes at every place, the later byte lower; those that end before a text begins are left out.
    windows = np.ndarray(max(0, len(coded) - 7), ">u8", coded, strides=(1,)).astype(np.uint64)
    pieces = np.stack([sizes, np.full(len(sizes), len(BEFORE))], axis=1).ravel()[:-1]
    return windows[np.repeat(np.arange(len(pieces)) % 2 == 0, pieces)] & _mask(ORDER), sizes


def text_keys(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Kind, first text, the texts' numbers of keys, and the keys, in small portions."""
    for row, data, offsets in tx.blocks(*tx.flat(column)):
        data, texts = tx.LOWER[data], len(offsets) - 1
        runs, sizes = byte_runs(data, offsets)
        yield RUNS, row, sizes, runs
        rows, starts, ends = tx.words(data, offsets, tx.NOT_WHITE)
        sizes = np.bincount(rows, minlength=texts)
        yield WORDS, row, sizes + 1, np.insert(tx.hashes(data, starts, ends), np.cumsum(sizes), END_KEY)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


class Tally:
    """Adds up counts by key. Keys wait until they are as many as those known, so memory follows the distinct ones."""

    def __init__(self):
        self.keys, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(len(self.keys), 1 << 20):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys so far, sorted, and their counts."""
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        self.waiting = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(keys) else counts
        return self.keys, self.counts


def bucket_of(kind: int, keys: np.ndarray) -> np.ndarray:
    context = (keys >> np.uint64(8)) & _mask(SHARED - 1) if kind == RUNS else keys
    return (tx.mix(context) % np.uint64(BUCKETS)).astype(np.int64)


def by_bucket(kind: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted keys in a block's requests, and their buckets in that order."""
    buckets = bucket_of(kind, keys)
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


def asking_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts in two kinds of rows: a text, and a packed request. ``docs``: ``doc_id, text, teaches``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            block = (TaskContext.get().partitionId() << 32) + n
            yield _block_rows(block, batch.num_rows, {"doc_id": batch.column("doc_id"), "text": batch.column("text")})
            teaches = batch.column("teaches").to_numpy(zero_copy_only=False).astype(bool)
            tallies = {RUNS: Tally(), WORDS: Tally()}
            for kind, row, sizes, keys in text_keys(batch.column("text")):
                taught = np.repeat(teaches[row : row + len(sizes)], sizes)
                for some, learned in ((keys[taught], 1), (keys[~taught], 0)):
                    found, counts = counted(some)
                    tallies[kind].add(found, counts * learned)
            for kind, tally in tallies.items():
                keys, counts = tally.settle()
                order, buckets = by_bucket(kind, keys)
                keys, counts = keys[order], counts[order]
                asked, starts = np.unique(buckets, return_index=True)
                parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(buckets)])]
                columns = {"kind": [kind] * len(asked), "bucket": asked, "keys": [keys[p].tobytes() for p in parts], "counts": [counts[p].tobytes() for p in parts]}
                yield _block_rows(block, len(asked), {name: pa.array(values, PACKED[name]) for name, values in columns.items()})

    return docs.select(F.col("doc_id").cast("long"), "text", "teaches").mapInArrow(run, BLOCKS)


def _block_rows(block: int, rows: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "doc_id": pa.int64(), "text": pa.string()} | PACKED
    columns = {"block": pa.array(np.full(rows, block), pa.int64())} | columns
    return pa.RecordBatch.from_arrays([columns[n] if n in columns else pa.nulls(rows, kind) for n, kind in kinds.items()], names=list(kinds))


def _unpacked(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (batch.column(name)[row].as_buffer() for name in ("keys", "counts"))
    return np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64)


def learned_counts(requests: DataFrame) -> DataFrame:
    """``kind, bucket, keys, counts``: what each bucket's requests have seen in texts that teach."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts = _unpacked(batch, row)
                tally.add(keys[counts > 0], counts[counts > 0])
            kind, bucket = batch.column("kind")[0], batch.column("bucket")[0]
        own, seen = tally.settle()
        yield pa.RecordBatch.from_arrays([pa.array([kind.as_py()], pa.int32()), pa.array([bucket.as_py()], pa.int32()), pa.array([own.tobytes()]), pa.array([seen.tobytes()])], names=list(PACKED))

    return requests.select(*PACKED).groupBy("kind", "bucket").applyInArrow(add, "kind int, bucket int, keys binary, counts binary")


def short_counts(learned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The last ``SHARED`` bytes of all runs and their counts: at most 256 ** SHARED rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in level_counts(*_unpacked(batch, row), SHARED - 1)], names=["run", "count"])

    rows = learned.filter(F.col("kind") == RUNS).select("keys", "counts").mapInArrow(run, "run long, count long")
    rows = rows.groupBy("run").agg(F.sum("count").alias("count")).toArrow()
    return rows.column("run").to_numpy().astype(np.uint64), rows.column("count").to_numpy()


def level_counts(grams: np.ndarray, counts: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of ``level + 1`` bytes that the grams end in, and their counts."""
    found, own = np.unique(grams & _mask(level), return_inverse=True)
    return found, np.bincount(own, weights=counts, minlength=len(found))


class ContextTrie:
    """The learned contexts, level by level, as sorted arrays."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[j]``: grams of ``j + 1`` bytes and their counts."""
        self.grams, self.contexts = [], []
        for j, (grams, counts) in enumerate(levels):
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order].astype(np.float64)
            contexts, own = np.unique(grams >> np.uint64(8), return_inverse=True)
            total = np.bincount(own, weights=counts, minlength=len(contexts))
            followers = np.bincount(own, minlength=len(contexts)).astype(np.float64)
            # What the next shorter context counts for the followers of this one.
            shorter = self.count(j - 1, grams & _mask(j - 1)) if j else np.zeros(len(grams))
            excluded = np.bincount(own, weights=shorter, minlength=len(contexts))
            self.grams.append((grams, counts))
            self.contexts.append((contexts, total, followers, excluded))

    def count(self, level: int, grams: np.ndarray) -> np.ndarray:
        return _find(self.grams[level][0], grams, self.grams[level][1])[0]

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the bytes before it."""
        result = np.zeros(len(grams))
        open_ = np.ones(len(grams), dtype=bool)
        gone = gone_count = np.zeros(len(grams))  # excluded bytes, and how often this level has them
        for level in range(len(self.grams) - 1, -1, -1):
            own = grams & _mask(level)
            count = self.count(level, own)
            total, followers, excluded = _find(self.contexts[level][0], own >> np.uint64(8), *self.contexts[level][1:])
            fresh = followers - gone
            room = total - gone_count + fresh
            seen = open_ & (count > 0)
            result[seen] += np.log10(count[seen] / room[seen])
            open_ &= ~seen
            escape = open_ & (fresh > 0)
            result[escape] += np.log10(fresh[escape] / room[escape])
            gone, gone_count = followers, excluded
        result[open_] -= np.log10(np.maximum(SYMBOLS - gone[open_], 1))
        return result


def _find(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values at the wanted keys, 0 where a key is missing."""
    if not len(keys):
        return [np.zeros(len(wanted)) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return [np.where(keys[at] == wanted, v[at], 0.0) for v in values]


def answers(requests: DataFrame, learned: DataFrame) -> DataFrame:
    """``block, kind, bucket, answers``: for each key of a request its score (runs) or its count (words), as doubles or singles."""
    short = short_counts(learned)
    shared = learned.sparkSession.sparkContext.broadcast([level_counts(*short, level) for level in range(SHARED)])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                keys, counts = _unpacked(batch, row)
                kind = batch.column("kind")[row].as_py()
                if known is None:  # the bucket's own row comes first
                    known = (keys, counts) if kind == WORDS else ContextTrie([*shared.value, *(level_counts(keys, counts, level) for level in range(SHARED, ORDER + 1))])
                elif kind == WORDS:
                    found.append(_find(known[0], keys, known[1])[0].tobytes())
                else:
                    found.append(known.log_probability(keys).astype(np.float32).tobytes())
            rows = batch.slice(batch.num_rows - len(found))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("block", "kind", "bucket")), pa.array(found, pa.binary())], names=["block", "kind", "bucket", "answers"])

    rows = learned.withColumn("block", F.lit(None).cast("long")).unionByName(requests.select("block", *PACKED))
    rows = rows.repartition("kind", "bucket").sortWithinPartitions("kind", "bucket", F.col("block").asc_nulls_first())
    return rows.groupBy("kind", "bucket").applyInArrow(answer, "block long, kind int, bucket int, answers binary")


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores every text of ``docs`` (``doc_id, text, teaches``) by what the teaching ones hold:
    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. The base is the tokens' smoothed
    frequency, each count raised by a half; both scores are log10 probabilities of all tokens."""
    blocks = stored(asking_blocks(docs), "blocks")
    requests = blocks.filter("kind is not null")
    learned = stored(learned_counts(requests), "learned-counts")

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_unpacked(batch, row)[1] for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array([int(c.sum()) for c in counts], pa.int64()), pa.array([len(c) for c in counts], pa.int64())], names=["tokens", "words"])

    sizes = learned.filter(F.col("kind") == WORDS).select("keys", "counts").mapInArrow(size, "tokens long, words long")
    tokens, distinct = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def add_up(texts: pa.Table, answered: pa.Table) -> pa.Table:
        column = pa.concat_arrays(texts.column("text").chunks)
        tallies = {RUNS: Tally(), WORDS: Tally()}
        for kind, _, _, keys in text_keys(column):
            tallies[kind].add(*counted(keys))
        values = {}
        for kind, number in ((RUNS, np.float32), (WORDS, np.float64)):
            rows = sorted((bucket, value) for k, bucket, value in zip(*(answered.column(c).to_pylist() for c in ("kind", "bucket", "answers"))) if k == kind)
            order, _ = by_bucket(kind, tallies[kind].settle()[0])
            values[kind] = np.zeros(len(order))
            values[kind][order] = np.frombuffer(b"".join(value for _, value in rows), number)
        score, base, n_tokens, n_known = np.zeros((4, len(column)))
        for kind, row, sizes, keys in text_keys(column):  # again, as keeping all keys would take more memory
            numbers, first = tx.distinct(keys)
            found = values[kind][np.searchsorted(tallies[kind].keys, keys[first])]
            starts, own = np.cumsum(sizes) - sizes, slice(row, row + len(sizes))
            if kind == RUNS:
                score[own] = np.add.reduceat(found[numbers], starts)
            else:
                base[own] = np.add.reduceat(np.log10((found + 0.5) / (tokens + 0.5 * (distinct + 1)))[numbers], starts)
                n_tokens[own] = sizes
                n_known[own] = np.add.reduceat(found[numbers] > 0, starts, dtype=np.int64)
        return pa.table({
            "doc_id": texts.column("doc_id"),
            "n_tokens": pa.array(n_tokens.astype(np.int64)),
            "n_known": pa.array(n_known.astype(np.int64)),
            "base_score": pa.array(base),
            "score": pa.array(score),
        })

    texts = blocks.filter("kind is null").select(F.col("block").alias("text_block"), "doc_id", "text")
    answered = answers(requests, learned)
    added = texts.groupBy("text_block").cogroup(answered.groupBy("block")).applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return added.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents, learned from those outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = documents(spark, data_dir).select("doc_id", "text", (~held_out).alias("teaches"))
    return score_texts(docs).withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
