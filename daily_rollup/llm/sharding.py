"""Deals documents out to shards of near-equal bytes with a k-d tree over their metadata.

A node that holds several shards is cut along its widest dimension, at the
weighted median (or at the share that its shards' numbers ask for), until each
leaf is one shard of the target size. Documents with like metadata thus end up
in the same shards. All copies of a text take the metadata of the copy with the
smallest id, so they stay in one shard unless they fill a good part of it.

A position in a dimension is a number of 62 bits: 14 bits for the value within
its range, then 34 bits of the text's hash and 14 bits of a hash of the id, so
that documents with the same value can be cut too. Medians are searched on
histograms of 16 bits at a time, and only copies that fill too much of a shard
are cut by id. Rows stay where they are, and the driver sees one row per node.

Rows: a null text counts ``OVERHEAD`` bytes; null metadata is a value of its
own, below all others; repeated rows are placed one by one; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_rollup.llm.storage import documents, stored

#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Bits of a position, and of the value in it.
BITS, VALUE_BITS, ID_BITS = 62, 14, 14
DIGIT = 16
LAST = (1 << BITS) - 1
#: A cut may miss its median by this share of a shard.
TOLERANCE = 0.005
#: Copies of one text are not cut if they take at most this share of a shard, or that share of all shards on
#: one side of the cut, over which the difference is then spread.
TOGETHER, TOGETHER_SIDE = 0.25, 0.05
#: Rows of a shard that are numbered together.
NUMBERED = 1_000_000


@dataclass
class Node:
    """A place in the tree, ``shards`` leaves below it, and its cut: to the left up to ``cut``."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = LAST


def positions(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """``doc_id, size, text_crc32`` and a position ``p0, p1, ...`` in each dimension."""
    text = F.coalesce("text", F.lit(""))
    kinds = dict(docs.dtypes)  # strings go by their checksum, which keeps equal ones together
    values = [(F.crc32(d) if kinds[d] == "string" else F.col(d)).cast("double").alias(f"v{i}") for i, d in enumerate(dimensions)]
    rows = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), *values)
    rows = stored(rows, "metadata")
    names, same_text = [f"v{i}" for i in range(len(dimensions))], ["text_hash", "text_crc32", "size"]
    first = rows.groupBy(*same_text).agg(F.min(F.struct("doc_id", *names)).alias("first"))
    rows = rows.drop(*names).join(first, same_text).select("doc_id", *same_text, *(F.col(f"first.{v}").alias(v) for v in names))
    ends = rows.agg(*[f(f"v{i}").alias(f"{n}{i}") for i in range(len(dimensions)) for n, f in (("min", F.min), ("max", F.max))]).first()
    text_bits = F.col("text_hash").bitwiseAND(F.lit((1 << (BITS - VALUE_BITS - ID_BITS)) - 1))
    tie = F.shiftleft(text_bits, ID_BITS).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << ID_BITS) - 1)))
    placed = []
    for i in range(len(dimensions)):
        low, width = ends[f"min{i}"] or 0.0, (ends[f"max{i}"] or 0.0) - (ends[f"min{i}"] or 0.0)
        share = (F.col(f"v{i}") - F.lit(low)) / F.lit(width or 1.0)
        value = F.coalesce(1 + F.floor(share * ((1 << VALUE_BITS) - 2)), F.lit(0)).cast("long")
        placed.append(F.shiftleft(value, BITS - VALUE_BITS).bitwiseOR(tie).alias(f"p{i}"))
    return rows.select("doc_id", "size", "text_crc32", *placed)


def descend(rows: DataFrame, level: list[Node], dimensions: int) -> DataFrame:
    """Moves the rows from their ``node`` in the level to the node below it."""
    right = _position(level, dimensions) > F.get(F.lit([n.cut for n in level]), F.col("node"))
    return rows.withColumn("node", F.col("node") * 2 + right.cast("int"))


def _position(level: list[Node], dimensions: int) -> Column:
    """A row's position in the dimension that its node is cut along."""
    return F.get(F.array(*[F.col(f"p{i}") for i in range(dimensions)]), F.get(F.lit([n.dimension for n in level]), F.col("node")))


def grow(level: list[Node]) -> list[Node]:
    """The next level: two nodes for each one; the right one is empty below a leaf."""
    below = []
    for node in level:
        left = node.shards - node.shards // 2
        below += [Node(node.first, left), Node(node.first + left, node.shards - left)]
    return below


def find_cuts(placed: DataFrame, level: list[Node], dimensions: int) -> None:
    """Sets dimension and cut of all nodes in the level that hold more than one shard."""
    widths = [(F.shiftright(F.max(f"p{i}"), BITS - VALUE_BITS) - F.shiftright(F.min(f"p{i}"), BITS - VALUE_BITS)).alias(f"w{i}") for i in range(dimensions)]
    sizes = {}
    for row in placed.groupBy("node").agg(F.sum("size").alias("size"), *widths).collect():  # one row per node
        own = level[row["node"]]
        if own.shards > 1:
            own.dimension = max(range(dimensions), key=lambda i: row[f"w{i}"])
            sizes[row["node"]] = row["size"]
    wanted = {n: size * (level[n].shards - level[n].shards // 2) / level[n].shards for n, size in sizes.items()}
    start, before = dict.fromkeys(sizes, 0), dict.fromkeys(sizes, 0)
    shift = BITS
    while sizes and shift:
        past, shift = shift, max(0, shift - DIGIT)
        # Only rows of the bin that the last, coarser histogram found.
        bins = F.get(F.lit([start.get(n, -1) for n in range(len(level))]), F.col("node"))
        inside = placed.withColumn("position", _position(level, dimensions)).filter(F.shiftright("position", past) == bins)
        counted = inside.groupBy("node", F.shiftright("position", shift).alias("bin")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        sums = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        aim = F.get(F.lit([float(wanted.get(n, 0) - before.get(n, 0)) for n in range(len(level))]), F.col("node"))
        crossed = counted.withColumn("upto", sums).filter(F.col("upto") >= aim).groupBy("node").agg(F.min(F.struct("bin", "upto", "size", "rows")).alias("at"))
        for row in crossed.collect():  # one row per node
            n, (bin_, upto, size, rows) = row["node"], row["at"]
            rest = wanted[n] - before[n]
            closer = upto - rest <= rest - (upto - size)
            level[n].cut = ((bin_ + closer) << shift) - 1
            start[n], before[n] = bin_, before[n] + upto - size
            left, right = level[n].shards - level[n].shards // 2, level[n].shards // 2
            spared = max(TOGETHER, TOGETHER_SIDE * right) if shift == ID_BITS else TOLERANCE
            if rows == 1 or size <= spared * wanted[n] / left:
                sizes.pop(n)
                start[n] = -1


def assign_shards(docs: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """``doc_id, size, text_crc32, shard`` and ``slot``, the document's number within its shard."""
    level, placed = [Node(0, shards)], stored(positions(docs, dimensions).withColumn("node", F.lit(0)), "positions")
    while any(node.shards > 1 for node in level):
        find_cuts(placed, level, len(dimensions))
        placed, level = descend(placed, level, len(dimensions)), grow(level)
        if any(node.shards > 1 for node in level):
            placed = stored(placed, "positions")  # keeps the next searches' plans short
    shard = F.get(F.lit([node.first for node in level]), F.col("node"))
    placed = placed.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    # Numbers are given in parts of bounded size, each starting where the last one ends.
    parts = 1 + placed.count() // (shards * NUMBERED)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").count()
    before = counts.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return placed.withColumn("number", number).join(before, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, by source, language, length and id."""
    placed = assign_shards(documents(spark, data_dir), 40, ["source", "lang", "n_chars", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
