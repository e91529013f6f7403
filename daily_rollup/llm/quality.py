"""Scores the quality of texts by the votes of their nearest labelled neighbours.

A text is counted in pairs of neighbouring characters (letters by letter, other
scripts, capitals, digits and each kind of punctuation as classes), plus how
often its words repeat. Latent-semantic analysis of labelled texts turns these
counts into ``DIMENSIONS`` numbers. Every text is compared with all labelled
vectors by exact cosine, in blocks; its ``NEIGHBOURS`` nearest vote with their
labels, weighted by similarity.

At most ``LABELLED`` labelled rows are used, chosen by a hash of their id, so the
vectors that all tasks receive take the same few megabytes on any corpus.

Rows: null and empty texts, and all texts if nothing is labelled, get the
labelled rows' mean label (0.5 without any); repeated rows are scored one by
one; null labels teach nothing; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.llm import text as tx
from daily_rollup.llm.storage import documents
from daily_rollup.sources.tables import read_table

LABELLED = 6000
DIMENSIONS = 48
NEIGHBOURS = 15
#: How much more a closer neighbour counts.
SHARPNESS = 8
THRESHOLD = 0.3

#: Classes of bytes: a-z, then capitals, digits, outside ASCII, and the other bytes in order.
CLASSES = 64
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123] = np.arange(26)
_CLASS[65:91] = 26
_CLASS[48:58] = 27
_CLASS[128:] = 28
_OTHERS = [b for b in range(128) if not chr(b).isalnum()]
_CLASS[_OTHERS] = 29 + np.arange(len(_OTHERS)) % (CLASSES - 29)
REPEATS = 16
FEATURES = CLASSES * CLASSES + REPEATS


def count_pairs(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of texts as rows of damped counts."""
    for _, data, offsets in tx.blocks(*tx.flat(column), size=1 << 20):
        rows, starts, ends = tx.words(data, offsets, tx.NOT_WHITE)
        words = tx.hashes(data, starts, ends)
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        classes = _CLASS[data]
        counts = np.zeros((len(offsets) - 1, FEATURES), dtype=np.float32)
        for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            if b > a:
                counts[i, :-REPEATS] = np.bincount(classes[a : b - 1] * CLASSES + classes[a + 1 : b], minlength=CLASSES * CLASSES)
                own = words[bounds[i] : bounds[i + 1]]
                new = len(np.unique(own)) / max(1, len(own))
                counts[i, -1 - min(REPEATS - 1, int(new * REPEATS))] = b - a
        np.log1p(counts, out=counts)
        yield counts


class Voters(NamedTuple):
    """Labelled texts in latent-semantic space."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    mean: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(counts * self.weights) @ self.directions)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        near = vectors @ self.vectors.T
        nearest = np.argpartition(-near, min(NEIGHBOURS, near.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        weights = np.maximum(np.take_along_axis(near, nearest, axis=1), 1e-6).astype(np.float64) ** SHARPNESS
        return (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def train_voters(docs: DataFrame, labels: DataFrame) -> Voters | None:
    """Places the texts of labelled documents (``doc_id, text`` and ``doc_id, quality``); None without any."""
    known = labels.filter("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED)
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").filter(F.length("text") > 0)  # at most LABELLED rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [row.astype(np.float16).tobytes() for block in count_pairs(batch.column("text")) for row in block]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(counts, pa.binary())], names=["doc_id", "quality", "counts"])

    found = chosen.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(run, "doc_id long, quality int, counts binary")
    rows = found.toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    if not rows.num_rows:
        return None
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    placed = _unit(counts * weights)
    directions = _directions(placed, min(DIMENSIONS, len(placed)))
    found_labels = rows.column("quality").to_numpy().astype(np.float64)
    return Voters(weights, directions, _unit(placed @ directions), found_labels, float(found_labels.mean()))


def _directions(rows: np.ndarray, count: int) -> np.ndarray:
    """The leading right singular vectors, by random projection and a few power steps."""
    basis = np.random.default_rng(3).normal(size=(rows.shape[1], count + 16)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    small = np.linalg.svd(rows @ basis, full_matrices=False)[2]
    return (basis @ small.T[:, :count]).astype(np.float32)


def score_quality(docs: DataFrame, voters: Voters | None) -> DataFrame:
    """``doc_id`` and ``score``: 0 to 1, higher where label 1 is likelier."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for counts in count_pairs(batch.column("text")):
                own = np.full(len(counts), voters.mean if voters else 0.5)
                full = np.flatnonzero(counts.any(axis=1)) if voters else []
                for i in range(0, len(full), 256):
                    block = full[i : i + 256]
                    own[block] = voters.vote(voters.place(counts[block]))
                scores.append(np.clip(own, 0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores), pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs = documents(spark, data_dir)
    voters = train_voters(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    scored = score_quality(docs, voters).withColumn("held_out", held_out())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
