"""Finds nearest vectors by cosine with a hierarchical k-means tree.

The tree is fitted on at most ``FIT_ROWS`` vectors, chosen by a hash of their
id; every vector is then assigned to its leaf. A query visits leaves best bin
first: from a priority queue it takes the branch with the nearest centre and
puts that branch's children in. How many leaves a query visits is calibrated:
``TRIALS`` vectors are compared with all others, and searches are widened until
they reach the wanted share of these true neighbours. A query whose leaves hold
too few vectors for a full result goes on to further leaves.

All vectors are dealt to a fixed number of parts, whatever their leaf, so a leaf
that holds many copies of one vector is spread over tasks. A task compares a
group of queries with the leaves that they visit in its part and returns each
query's best, so what is returned grows with the queries alone. Similarities are
exact cosines of the original vectors in double precision.

Rows: vectors that are null, zero, of a length other than the most common one,
or that hold null or non-finite numbers take no part; equal similarities go to
the smaller id; repeated rows count once by id; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_rollup.llm.ranking import Best, dealt
from daily_rollup.llm.storage import stored
from daily_rollup.sources.tables import read_table

FIT_ROWS = 20_000
BRANCHES = 16
LEAF_ROWS = 128
RECALL = 0.95
#: Vectors that calibration compares with all others.
TRIALS = 300
#: Vectors that are compared with a task's queries at once; sorted by leaf, they lie in few leaves.
BLOCK_ROWS = 512
#: More than matrix products can differ from the sums that count.
ROUNDING = 1e-9


class Tree:
    """Centres of nested clusters. ``children[i]``: the nodes below node i; a node without any is a leaf."""

    def __init__(self, rows: np.ndarray, seed: int = 11):
        self.draw = np.random.default_rng(seed)
        self.centres, self.children = [np.zeros(rows.shape[1])], [[]]
        work = [(0, rows)]
        while work:
            node, own = work.pop()
            if len(own) > LEAF_ROWS:
                for centre, part in self.split(own):
                    self.centres.append(centre)
                    self.children.append([])
                    self.children[node].append(len(self.centres) - 1)
                    work.append((len(self.centres) - 1, part))
        self.leaves = [i for i, below in enumerate(self.children) if not below]
        self.centres = np.array(self.centres)

    def split(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """k-means; no parts if all rows are alike."""
        distinct = np.unique(rows, axis=0)
        if len(distinct) < 2:
            return []
        centres = distinct[self.draw.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(8):
            own = (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            centres = np.array([rows[own == i].mean(axis=0) for i in range(len(centres)) if (own == i).any()])
        own = (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        parts = [(centres[i], rows[own == i]) for i in range(len(centres)) if (own == i).any()]
        return parts if len(parts) > 1 else []

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches by always taking the nearest centre."""
        at = np.zeros(len(rows), dtype=np.int64)
        pending = [(0, np.arange(len(rows)))]
        while pending:
            node, own = pending.pop()
            at[own] = node
            below = self.children[node]
            if below and len(own):
                centres = self.centres[below]
                nearest = (rows[own] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                pending += [(child, own[nearest == i]) for i, child in enumerate(below)]
        return at

    def best_bins(self, row: np.ndarray, visits: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first leaves that best-bin-first search reaches: ``visits``, and more until they hold ``least`` vectors by the leaves' ``sizes``."""
        distances = ((self.centres - row) ** 2).sum(axis=1)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or held < least):
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (float(distances[child]), child))
            else:
                found.append(node)
                held += sizes.get(node, 0) if sizes else 0
        return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, once per id, of the vectors that have a direction."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", embedding.alias("embedding")).filter(finite & F.exists(embedding, lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("embedding") == (common["n"] if common else 0)).dropDuplicates(["vec_id"])


def fit_tree(rows: DataFrame) -> Tree | None:
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toArrow()
    return Tree(_directions(_matrix(sample.column("embedding")))) if sample.num_rows else None


def visited_leaves(rows: DataFrame, tree: Broadcast[Tree], visits: int, sizes: dict[int, int] | None = None, least: int = 0) -> DataFrame:
    """The rows with ``leaves``, those that each one's search visits, best first."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [tree.value.best_bins(row, visits, sizes, least) for row in _directions(_matrix(batch.column("embedding")))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], names=["vec_id", "embedding", "leaves"])

    return rows.mapInArrow(visit, "vec_id long, embedding array<double>, leaves array<long>")


def search_leaves(placed: DataFrame, queries: DataFrame, tree: Broadcast[Tree], k: int) -> DataFrame:
    """The k nearest other rows of each query among those in its ``leaves``: ``query_id, rank, vec_id, score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, best = [], None
        for batch in batches:
            first = int(np.searchsorted(batch.column("kind").to_numpy(), 1))
            if first:
                waiting.append(batch.slice(0, first))
            if first == batch.num_rows or not waiting:
                continue
            if best is None:
                ids = np.concatenate([b.column("vec_id").to_numpy() for b in waiting])
                queries = np.concatenate([_directions(_matrix(b.column("embedding"))) for b in waiting])
                visited = np.zeros((len(ids), len(tree.value.children)), dtype=bool)
                for i, leaves in enumerate(x for b in waiting for x in b.column("leaves").to_pylist()):
                    visited[i, leaves] = True
                best = Best(len(ids), k, np.float64)
            for start in range(first, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                other_ids, others, leaves = part.column("vec_id").to_numpy(), _directions(_matrix(part.column("embedding"))), part.column("leaf").to_numpy()
                here = np.flatnonzero(visited[:, np.unique(leaves)].any(axis=1))
                near = queries[here] @ others.T
                near[~visited[np.ix_(here, leaves)] | (ids[here, None] == other_ids)] = -np.inf
                least = best.least[here]
                if len(other_ids) > k:
                    least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k])
                query, row = np.nonzero((near >= least[:, None] - ROUNDING) & (near > -np.inf))
                query = here[query]
                # Summed in the same order for each pair, so that equal vectors tie.
                best.add(query, np.clip((queries[query] * others[row]).sum(axis=1), -1, 1), other_ids[row])
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(ids[best.group]), pa.array(best.ids), pa.array(best.scores)], names=["query_id", "vec_id", "score"])

    found = dealt(queries, placed, "leaf").groupBy("block", "part").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def calibrated_visits(placed: DataFrame, tree: Broadcast[Tree], k: int, recall: float) -> int:
    """How many leaves a search must visit to find the wanted share of true neighbours among all rows.

    Some rows are looked up in all leaves, which is exact; each true neighbour then
    tells how far down the search would have had to go to reach its leaf."""
    trials = placed.orderBy(F.xxhash64("vec_id", F.lit("trial")), "vec_id").limit(TRIALS).select("vec_id", "embedding")
    trials = stored(visited_leaves(trials, tree, len(tree.value.leaves)), "trials")
    near = search_leaves(placed, trials, tree, k).join(placed.select("vec_id", "leaf"), "vec_id")
    depth = F.array_position("leaves", F.col("leaf")).alias("depth")
    depths = sorted(r["depth"] for r in near.join(trials.select(F.col("vec_id").alias("query_id"), "leaves"), "query_id").select(depth).collect())
    return depths[math.ceil(recall * len(depths)) - 1] if depths else 1


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, recall: float = RECALL) -> DataFrame:
    """The k nearest other vectors of each vector that ``is_query`` selects: ``query_id, rank, vec_id, score``."""
    rows = stored(usable_vectors(vectors).withColumn("vec_id", F.col("vec_id").cast("long")), "vectors")
    context = rows.sparkSession.sparkContext
    tree = context.broadcast(fit_tree(rows))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.value.leaf_of(_directions(_matrix(batch.column("embedding"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["vec_id", "embedding", "leaf"])

    placed = stored(rows.mapInArrow(assign, "vec_id long, embedding array<double>, leaf long"), "leaves")
    sizes = dict(placed.groupBy("leaf").count().collect())  # no more leaves than fitted vectors
    visits = calibrated_visits(placed, tree, k, recall) if sizes else 1
    # One more than k, as the query may be among them.
    queries = visited_leaves(rows.filter(is_query), tree, visits, sizes, k + 1)
    return search_leaves(placed, queries, tree, k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all vectors."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
