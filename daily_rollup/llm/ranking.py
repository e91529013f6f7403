"""Scores a set of queries against all rows in blocks and keeps the best rows of each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries that a group holds, about.
QUERY_ROWS = 4096
#: Parts into which all rows are dealt; a group of queries meets each part in a task of its own.
PARTS = 32


def dealt(queries: DataFrame, rows: DataFrame, *order: str) -> DataFrame:
    """Both in groups ``block, part``: first (``kind`` 0) a block of queries, then (1) one part of all rows, by ``order``.

    Rows are dealt by a hash of ``vec_id``, so no part is larger than others, however
    alike the rows are. The number of parts is fixed: what they return for each query
    doesn't grow with the rows."""
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    own_block, own_part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("vec_id"), F.lit(PARTS)).cast("int")
    each_block, each_part = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, PARTS))
    asking = queries.select(own_block.alias("block"), each_part.alias("part"), F.lit(0).alias("kind"), *queries.columns)
    asked = rows.select(each_block.alias("block"), own_part.alias("part"), F.lit(1).alias("kind"), *rows.columns)
    both = asking.unionByName(asked, allowMissingColumns=True)
    return both.repartition("block", "part").sortWithinPartitions("block", "part", "kind", *order)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a table of numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Best:
    """The best ``k`` rows of each group so far: higher scores first, ties by the smaller id."""

    def __init__(self, groups: int, k: int, kind: type):
        self.k = k
        self.group = self.ids = np.zeros(0, dtype=np.int64)
        self.scores = np.zeros(0, dtype=kind)
        #: What a row must reach to enter its group.
        self.least = np.full(groups, -np.inf if kind is np.float64 else np.iinfo(kind).min, dtype=kind)

    def add(self, group: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        group, scores, ids = np.append(self.group, group), np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores, group))
        group, scores, ids = group[order], scores[order], ids[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        full = rank == self.k - 1
        self.least[group[full]] = scores[full]
        self.group, self.scores, self.ids = (x[rank < self.k] for x in (group, scores, ids))
