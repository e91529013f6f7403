"""Mines hard negatives: vectors of another label that score just below an anchor's positives.

An anchor's positives are the ``POSITIVES`` best rows of its own label. Each
positive asks for the best rows of other labels whose scores lie between
``LOW`` and ``HIGH`` per cent of its own. These windows overlap, so scores are
split into disjoint slots instead:

1. Each positive's upper limit ends a slot; a score belongs to the lowest limit
   that it does not exceed.
2. Every task keeps the best ``NEGATIVES`` rows of each anchor and slot among the
   rows it sees; these are merged to the best of all rows.
3. Read from the top, a window is its own slot and all slots below it, so its
   best rows are the best of these slots' rows, down to its lower limit.

All rows are scored against all anchors in blocks: a group of anchors meets all
rows in a fixed number of parts, which stream past it. What tasks return grows
with the anchors alone.

Scores are inner products of components scaled by ``SCALE`` and rounded down, so
they are whole numbers that no order of summation changes; they must fit a long.

Rows: those with a null id, label, vector or component, or a component that is
not finite, take no part, nor do vectors of a length other than the most common
one; equal scores go to the smaller id; rows that repeat an id count once, as
the least of them; anchors without positives or a label without rivals give no
rows; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daily_rollup.llm.ranking import Best, dealt, matrix
from daily_rollup.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOW = 50
HIGH = 95
#: Scores that a task holds at once.
SCORES = 1 << 21
#: Sums of products below this are exact in double precision.
EXACT = 1 << 53


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, once per id."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(numbers, lambda x: F.floor(x * SCALE))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    rows = stored(rows, "scaled-vectors")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (common["n"] if common else 0))


def best_in_slots(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, slot, vec_id, score``: the k best rows for each anchor and slot, of the anchor's label or of all others.

    ``anchors`` has its slots' upper limits in ``limits``, falling; without any, all scores are one slot."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, best = [], None
        for batch in batches:
            first = int(np.searchsorted(batch.column("kind").to_numpy(), 1))
            if first:
                waiting.append(batch.slice(0, first))
            if first == batch.num_rows or not waiting:
                continue
            if best is None:
                ids, labels = (np.concatenate([b.column(c).to_numpy() for b in waiting]) for c in ("vec_id", "label"))
                vectors = np.concatenate([matrix(b.column("vector")) for b in waiting])
                limits = [x for b in waiting for x in b.column("limits").to_pylist()]
                slots = max(1, *map(len, limits))
                # Slots that an anchor lacks end below every score.
                limits = np.array([[*x, *[np.iinfo(np.int64).min] * (slots - len(x))] for x in limits]) if any(limits) else None
                best = Best(len(ids) * slots, k, np.int64)
            step = max(1, SCORES // len(ids))
            for start in range(first, batch.num_rows, step):
                part = batch.slice(start, step)
                others = matrix(part.column("vector"))
                largest = float(np.abs(vectors.astype(np.float64)).max(initial=0)) * float(np.abs(others.astype(np.float64)).max(initial=0))
                number = np.float64 if largest * vectors.shape[1] < EXACT else np.int64
                scores = vectors.astype(number) @ others.astype(number).T
                slot = np.zeros(scores.shape, dtype=np.int64)
                if limits is not None:
                    slot -= 1
                    for i in range(limits.shape[1]):
                        slot += scores <= limits[:, i, None]
                other_ids = part.column("vec_id").to_numpy()
                alike = labels[:, None] == part.column("label").to_numpy()
                counts = (slot >= 0) & (alike == same_label) & (ids[:, None] != other_ids)
                group = np.arange(len(ids))[:, None] * slots + slot
                anchor, row = np.nonzero(counts & (scores >= best.least[group]))
                best.add(group[anchor, row], scores[anchor, row].astype(np.int64), other_ids[row])
        if best is not None:
            found = [ids[best.group // slots], best.group % slots, best.ids, best.scores]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["anchor_id", "slot", "vec_id", "score"])

    found = dealt(anchors, rows).groupBy("block", "part").applyInArrow(search, "anchor_id long, slot long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` selects."""
    rows = scaled_vectors(vectors)
    anchors = rows.filter(is_anchor)
    positives = best_in_slots(rows, anchors.withColumn("limits", F.array().cast("array<long>")), POSITIVES, same_label=True)
    # Below zero, the lower limit lies above the upper one.
    positives = positives.filter("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("place"))
    positives = stored(positives, "positives")
    limit = F.struct("place", F.expr(f"{HIGH} * positive_score div 100").alias("limit"))
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(limit)).getField("limit").alias("limits"))
    rivals = best_in_slots(rows, anchors.join(limits, "vec_id"), NEGATIVES, same_label=False)
    rivals = rivals.select("anchor_id", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    within = (F.col("slot") >= F.col("place")) & (100 * F.col("negative_score") >= LOW * F.col("positive_score"))
    pairs = positives.join(rivals, "anchor_id").filter(within)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= NEGATIVES).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
