"""Packs tokenised documents into training sequences of a fixed length.

Documents become pieces of at most ``capacity`` tokens; only longer documents
are cut. How pieces share sequences depends on their lengths alone, so the
packing is planned on a count per length, which has at most ``capacity``
entries however large the corpus is. Each piece then finds its sequence from
its number among the pieces of its length.

The plan is best-two-fit: a sequence is filled greedily with the longest piece
that fits, then its shortest piece gives way to two unpacked pieces that fill
the gap more tightly.

Rows: a null text is an empty one and holds the end token only; repeated rows
are packed once each; an empty table gives an empty result; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_rollup.llm import text as tx
from daily_rollup.llm.storage import documents, stored

CAPACITY = 1024
END_ID = 2
#: White space outside ASCII, which the tokenizer's split rule also knows.
WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 2_000_000


class UnitEncoder:
    """Token ids of texts by way of their distinct units.

    A unit is a word with the one white-space character before it, or the rest
    of a run of white space. The byte-level split rule never joins tokens
    across these cuts, so the ids of a text are those of its units in a row,
    and each distinct unit is encoded only once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in a row, and how many each has."""
        spaced = [u[0] == " " and len(u) > 1 and len(u.split()) == 1 for u in units]
        # Only the first token of such a unit begins with a space: many can be encoded as one text.
        together = [u for u, s in zip(units, spaced) if s]
        texts = ["".join(together[i : i + 64]) for i in range(0, len(together), 64)]
        texts += [u for u, s in zip(units, spaced) if not s]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        joined = -(-len(together) // 64)
        first = np.fromiter((i for ids in encoded[:joined] for i in ids), dtype=np.uint32)
        alone = np.fromiter((i for ids in encoded[joined:] for i in ids), dtype=np.uint32)
        lengths = np.empty(len(units), dtype=np.int64)
        spaced = np.array(spaced, dtype=bool)
        lengths[spaced] = np.diff(np.append(np.flatnonzero(self.opens[first]), len(first)))
        lengths[~spaced] = [len(ids) for ids in encoded[joined:]]
        order = np.argsort(~spaced, kind="stable")  # where each unit's ids stand in first + alone
        starts = np.empty(len(units), dtype=np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return _gather(np.concatenate([first, alone]), starts, lengths), lengths

    def texts(self, data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, and where each text's ids start. ``whole``: texts not to be cut into units."""
        white = ~tx.NOT_WHITE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[1:-1] = white[1:] & ~white[:-1]
        edge[:-2] |= white[:-1] & ~white[1:]
        for row in np.flatnonzero(whole):
            edge[offsets[row] : offsets[row + 1]] = False
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        keys = tx.hashes(data, starts, ends)
        numbers, first = tx.distinct(keys)
        places = self.look_up(keys[first], data, starts[first], ends[first])[numbers]
        lengths = self.lengths[places]
        ids = _gather(self.ids, self.starts[places], lengths)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]

    def look_up(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.forget()
        new = np.ones(len(keys), dtype=bool)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
            new = self.known[at] != keys
        if new.any():
            raw = data.tobytes()
            ids, lengths = self.encode_units([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            known = np.concatenate([self.known, keys[new]])
            order = np.argsort(known)
            self.known = known[order]
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])[order]
            self.lengths = np.concatenate([self.lengths, lengths])[order]
            self.ids = np.concatenate([self.ids, ids])
        return np.searchsorted(self.known, keys)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` in a row."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start: full ones at its end, the rest first."""
    first = length % capacity or capacity
    return [0, *range(first, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """A row per piece: ``doc_id, piece, start, length, ids_crc32``, its ``ids`` if asked for, and
    ``task, place``: the task that made it and its number there among pieces of its length."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = UnitEncoder(definition.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            column = batch.column("text")
            wide = pc.fill_null(pc.match_substring_regex(column, WIDE_SPACE), False).to_numpy(zero_copy_only=False)
            for row, data, offsets in tx.blocks(*tx.flat(column)):
                ids, bounds = encoder.texts(data, offsets, wide[row : row + len(offsets) - 1])
                made: dict[str, list] = {k: [] for k in ("row", "piece", "start", "length", "ids_crc32", "task", "place", "ids")}
                for i in range(len(offsets) - 1):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], end_id).astype("<u4")
                    starts = cut_points(len(own), capacity)
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(own)])):
                        raw = own[a:b].tobytes()
                        for name, value in zip(made, (row + i, piece, a, b - a, zlib.crc32(raw), task, seen[b - a])):
                            made[name].append(value)
                        if keep_ids:
                            made["ids"].append(own[a:b].astype(np.int32))
                        seen[b - a] += 1
                columns = [batch.column("doc_id").take(pa.array(made["row"], pa.int64()))]
                columns += [pa.array(made[n], pa.int32() if n in ("piece", "task") else pa.int64()) for n in list(made)[1:7]]
                names = ["doc_id", *list(made)[1:7]]
                if keep_ids:
                    columns.append(pa.array(made["ids"], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, place long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Sequences as lists of piece lengths, each with how often it is used; together they use up ``counts``."""
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    plan = []
    top = capacity
    while True:
        while top and not left[top]:
            top -= 1
        if not top:
            return plan
        chosen, gap, size = [], capacity, top
        while size := next((n for n in range(min(size, gap), 0, -1) if left[n]), 0):
            chosen.append(size)
            left[size] -= 1
            gap -= size
        if gap and len(chosen) > 1 and (pair := _tighter_pair(left, gap + chosen[-1], chosen[-1])):
            left[chosen.pop()] += 1
            for n in pair:
                chosen.append(n)
                left[n] -= 1
        uses = Counter(chosen)
        more = min(left[n] // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= more * k
        plan.append((chosen, 1 + more))


def _tighter_pair(left: list[int], room: int, least: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum above ``least`` that fit ``room``."""
    best, found = least, None
    small, large = 1, room - 1
    while small <= large:
        if not left[large]:
            large -= 1
        elif not left[small]:
            small += 1
        elif small + large > room:
            large -= 1
        elif small == large and left[small] < 2:
            break
        else:
            if small + large > best:
                best, found = small + large, (large, small)
                if best == room:
                    break
            small += 1
    return found


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id, offset`` to stored pieces that have ``length, task, place``."""
    spark = pieces.sparkSession
    per_task = pieces.groupBy("task", "length").count()
    before = per_task.select("task", "length", (F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one row per length
    used: Counter = Counter()
    slots, sequence = [], 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    plan = spark.createDataFrame(slots, "slot_length long, first long, past long, shift long, offset long")
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    # A few slots per length and at most `capacity` lengths: small at any corpus size.
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past"))
    placed = ranked.join(F.broadcast(plan), fits)
    return placed.withColumn("sequence_id", F.col("rank") + F.col("shift")).drop("task", "place", "before", "rank", "slot_length", "first", "past", "shift")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """A row per piece with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and its ``ids``."""
    return pack_pieces(stored(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "token-pieces"), capacity)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pack_documents(documents(spark, data_dir), default_tokenizer(), keep_ids=False).select(columns)
