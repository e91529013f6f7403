"""Groups near-duplicate documents by SimHash and an index of fingerprint bytes.

A fingerprint has 64 bits. Each run of ``SHINGLE`` lower-cased words casts a vote
on every bit with its XXH64 hash, repeats included; a bit is 1 if over half of
the hashes have it. Texts link if at most ``BITS`` bits differ.

1. Equal fingerprints become one class; only one stands for it later.
2. Four differing bits change at most four of the eight bytes, so linked
   fingerprints share four bytes in their places at least. The index lists
   fingerprints by three places and the bytes there. Twenty such triples are
   enough for any four places to hold one whole, so linked fingerprints meet.
3. Within an entry, the shared bytes of each pair are tallied. Pairs that reach
   four are verified by counting the bits that differ.
4. Links join classes into components. An entry gives no more links than it
   takes to connect its members, apart from entries of a few members.

An entry of over ``ENTRY_ROWS`` fingerprints is split into blocks, and each pair
of blocks is a group of its own, so no task holds more than two blocks.

Rows: null texts and texts without words have fingerprint zero and link like any
other; a text with fewer words than a shingle is one shingle as a whole;
repeated rows fall into one group; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.llm import text as tx
from daily_rollup.llm.components import connected_components
from daily_rollup.llm.storage import documents, stored

SHINGLE = 4
SEED = 42
BITS = 4
SHARED_BYTES = 8 - BITS
ENTRY_ROWS = 4096
#: Entries of at most so many members have all their pairs compared side by side.
FEW = 12
#: Hashes whose votes are counted at once.
VOTES = 1 << 16

#: Of any four of eight places, three lie in one of these triples: places fall into three classes in turn,
#: and a triple takes all its places from one class, or two from one and the third from the class after it.
TRIPLES = [t for t in combinations(range(8), 3) for c in [sorted(p % 3 for p in t)] if c[0] == c[2] or c in ([0, 0, 1], [1, 1, 2], [0, 2, 2])]


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every shingle, its words joined by single spaces."""
    rows, starts, ends = tx.words(data, offsets, tx.NOT_WHITE)
    kept = tx.NOT_WHITE[data]
    spaced = np.where(kept, tx.LOWER[data], 0x20).astype(np.uint8)
    kept[ends[ends < len(data)]] = True  # one white byte after each word
    place = np.cumsum(kept) - kept
    words = np.arange(len(rows))
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    last = np.minimum(words + SHINGLE - 1, bounds[rows + 1] - 1)
    whole = (last - words == SHINGLE - 1) | (words == bounds[rows])
    begin, end = place[starts[whole]], place[ends[last[whole]] - 1] + 1
    joined = memoryview(spaced[kept].tobytes())
    digests = (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begin.tolist(), end.tolist()))
    return rows[whole], np.fromiter(digests, np.uint64, len(begin))


def fingerprints(column: pa.Array) -> np.ndarray:
    """The fingerprint of each text, as signed 64-bit numbers."""
    found = [np.zeros(0, dtype=np.int64)]
    for _, data, offsets in tx.blocks(*tx.flat(column)):
        rows, hashes = shingle_hashes(data, offsets)
        votes = np.zeros((len(offsets) - 1, 64), dtype=np.int64)
        for i in range(0, len(rows), VOTES):
            bits = np.unpackbits(hashes[i : i + VOTES].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            own, first = np.unique(rows[i : i + VOTES], return_index=True)
            votes[own] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        majority = 2 * votes > np.bincount(rows, minlength=len(votes))[:, None]
        found.append(np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64))
    return np.concatenate(found)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits``: the fingerprint of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fingerprints(batch.column("text")))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which fingerprints share enough bytes in their places and differ in few enough bits."""
    differing = np.ascontiguousarray(a ^ b)
    near = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= SHARED_BYTES
    near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= BITS
    return near


def entry_links(entries: np.ndarray, ids: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``entries`` that connect all that chains of similar fingerprints connect."""
    starts = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(entries)))
    few = np.repeat(sizes <= FEW, sizes)
    left, right = [], []
    for step in range(1, min(FEW, len(entries))):
        pair = np.flatnonzero(few[:-step] & (entries[step:] == entries[:-step]))
        pair = pair[alike(bits[pair], bits[pair + step])]
        left.append(ids[pair])
        right.append(ids[pair + step])
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        rest = np.arange(start, start + size)
        while len(rest):
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                own = queue.pop()
                near = alike(bits[rest], bits[own])
                queue.extend(rest[near].tolist())
                left.append(np.full(int(near.sum()), ids[own]))
                right.append(ids[rest[near]])
                rest = rest[~near]
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(classes: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the similar ones of the classes ``doc_id, bits``, which have distinct fingerprints."""
    masks = [sum(0xFF << 8 * place for place in places) for places in TRIPLES]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    entry = F.explode(F.array(*(F.struct(F.lit(i).alias("places"), F.col("bits").bitwiseAND(F.lit(mask)).alias("bytes")) for i, mask in enumerate(masks))))
    listed = classes.select("doc_id", "bits", entry.alias("entry")).select("doc_id", "bits", "entry.*")
    large = listed.groupBy("places", "bytes").count().filter(F.col("count") > ENTRY_ROWS)
    large = stored(large.select("places", "bytes", F.ceil(F.col("count") / ENTRY_ROWS).cast("int").alias("blocks")), "large-entries")
    blocks = F.coalesce("blocks", F.lit(1))
    own, other = F.pmod(F.xxhash64("doc_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = listed.join(large, ["places", "bytes"], "left").select("places", "bytes", "doc_id", "bits", own.alias("own"), other.alias("other"))
    group = ["places", "bytes", "low", "high"]
    dealt = dealt.select("places", "bytes", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((6, 0), dtype=np.int64)  # the last group so far, as more of it may follow
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            changes = np.append(0, np.cumsum((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)))
            last = int(np.searchsorted(changes, changes[-1]))
            held = rows[:, last:]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in entry_links(changes[:last], rows[4, :last], rows[5, :last])], names=["a", "b"])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in entry_links(np.zeros(held.shape[1]), held[4], held[5])], names=["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """A row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest id that links reach from it."""
    known = stored(document_fingerprints(docs), "fingerprints")
    classes = stored(known.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "classes")
    found = connected_components(fingerprint_links(classes).distinct())
    component = classes.join(found, F.col("doc_id") == F.col("node")).select("bits", "component")
    first = classes.select("bits", F.col("doc_id").alias("first")).join(component, "bits", "left").select("bits", F.coalesce("component", "first").alias("component_id"))
    return known.join(first, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return group_by_fingerprint(documents(spark, data_dir))
