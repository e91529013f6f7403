"""Groups near-duplicate documents by min-max hashing and exact comparison.

A document is its set of shingles: runs of ``SHINGLE`` lower-cased words that
white space separates. Each hash function gives two values of the signature,
the least and the greatest hash of the set, so it needs half as many functions
as values. Values are banded; documents that share a band are likely similar.

1. Documents with equal sets become one class; only one stands for it later.
2. In each band value, members point to its smallest one. All that pointers
   connect are one family, so documents that share any band always meet. A
   band joins so many values that documents which merely have a passage in
   common rarely share one.
3. Each family's full sets are compared, in blocks of bounded size, until all
   members that any link reaches are joined. A link needs
   ``intersection * 100 >= percent * union``.

The bands miss a pair at exactly 80 % in about one of ten thousand cases. In small
sets a hash is less likely to agree, so sets of up to ``SMALL_SET`` shingles also get
narrower bands, which miss practically none.

Rows: null texts and texts without words have no shingles and stay alone; a
text with fewer words than a shingle is one shingle as a whole; repeated rows
fall into one group; an empty table gives an empty result; other columns are
ignored by the grouping and kept by the filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.llm import text as tx
from daily_rollup.llm.components import connected_components
from daily_rollup.llm.storage import documents, stored

SHINGLE = 5
PERCENT = 80
BANDS = 84
#: Hash functions in a band; each gives two of its values.
FUNCTIONS = 5
#: Sets of at most this size also get bands of ``NARROW`` functions each.
SMALL_SET = 40
NARROW = 3
#: Shingles that one comparison holds from each of its two blocks.
BLOCK_SHINGLES = 4_000_000

_DRAW = np.random.default_rng(20)
_FACTORS = _DRAW.integers(0, 1 << 31, BANDS * FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_WEIGHTS = _DRAW.integers(0, 1 << 63, 2 * FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in tx.blocks(*tx.flat(column)):
        data = tx.LOWER[data]
        rows, starts, ends = tx.words(data, offsets, tx.NOT_WHITE)
        words = tx.hashes(data, starts, ends)
        hashes = words.copy()
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        for i in range(1, shingle):
            hashes[: len(words) - i] = hashes[: len(words) - i] * _STEP + words[i:]
        hashes = tx.mix(hashes)
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            if b - a >= shingle:
                yield np.unique(hashes[a : b - shingle + 1])
            elif a == b:
                yield hashes[:0]
            else:  # the words in a row, as one
                whole = words[a : a + 1]
                for i in range(a + 1, b):
                    whole = whole * _STEP + words[i : i + 1]
                yield tx.mix(whole ^ _STEP)


def band_values(hashes: np.ndarray) -> np.ndarray:
    """One value per band from the least and greatest hashes of a set that isn't empty."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    most = np.zeros(len(_FACTORS), dtype=np.uint32)
    for i in range(0, len(short), 4096):
        permuted = short[i : i + 4096, None] * _FACTORS
        np.minimum(least, permuted.min(axis=0), out=least)
        np.maximum(most, permuted.max(axis=0), out=most)
    signature = np.stack([least, most], axis=1).astype(np.uint64)
    widths = (FUNCTIONS, NARROW) if len(hashes) <= SMALL_SET else (FUNCTIONS,)
    return np.concatenate([_banded(signature, width) for width in widths]).view(np.int64)


def _banded(signature: np.ndarray, width: int) -> np.ndarray:
    """The signature's rows in bands of ``width``, each as one value that tells bands and widths apart."""
    values = signature.reshape(-1, 2 * width)
    places = np.arange(len(values), dtype=np.uint64) + np.uint64((FUNCTIONS - width) * len(_FACTORS))
    return tx.mix((values * _WEIGHTS[: 2 * width]).sum(axis=1, dtype=np.uint64) + places * _STEP)


def sketches(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, n_shingles``, a ``key`` that equal sets share (null: empty) and the ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for hashes in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(hashes))
                keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).hexdigest() if len(hashes) else None)
                bands.append(band_values(hashes) if len(hashes) else None)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, key string, bands array<long>")


def families(classes: DataFrame) -> DataFrame:
    """``node, component``: which of the classes (``doc_id, bands``) may be similar."""
    members = classes.select("doc_id", F.explode("bands").alias("band"))
    first = members.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    pointers = members.join(first, "band").filter("doc_id != first")
    return connected_components(pointers.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all members which any chain of similar sets connects, each to the one that found it."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.zeros(0, dtype=np.int64)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    member = np.zeros(int(codes.max()) + 1 if len(codes) else 0, dtype=np.int64)
    rest, links = np.arange(len(sets)), []
    flat, lengths = codes, sizes
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        flat, lengths = flat[lengths[0] :], lengths[1:]
        while queue and len(rest):
            own = queue.pop()
            mine = codes[starts[own] : starts[own] + sizes[own]]
            member[mine] = 1
            common = np.add.reduceat(member[flat], np.cumsum(lengths) - lengths)
            member[mine] = 0
            near = (100 + percent) * common >= percent * (sizes[own] + lengths)
            if near.any():
                queue.extend(rest[near].tolist())
                links.extend((int(ids[own]), int(ids[i])) for i in rest[near])
                flat, rest, lengths = flat[np.repeat(~near, lengths)], rest[~near], lengths[~near]
    return links


def exact_links(docs: DataFrame, family: DataFrame, sizes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` within the families, enough to connect all that links connect."""

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("node").to_numpy()
        sets = [s for chunk in group.column("text").chunks for s in shingle_sets(chunk, shingle)]
        links = link_sets(ids, sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    members = family.join(sizes.withColumnRenamed("doc_id", "node"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Each pair of blocks of a family meets in one group; most families have one block.
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(blocks, "component").select("node", "component", block.alias("own"), other.alias("other"))
    placed = placed.select("node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(placed, "node")
    return texts.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """A row per document: ``doc_id, n_shingles`` and ``component_id``, the smallest id that links reach from it."""
    known = stored(sketches(docs, shingle), "sketches")
    classes = known.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    classes = stored(classes, "classes")
    links = exact_links(docs, families(classes), classes.select("doc_id", "n_shingles"), shingle, percent)
    found = connected_components(links)
    component = classes.select("key", "doc_id").join(found, F.col("doc_id") == F.col("node"), "left").select("key", F.coalesce("component", "doc_id").alias("component_id"))
    return known.join(component, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents without all but the first (by ``doc_id``) of each group, columns unchanged."""
    dropped = group_near_duplicates(docs, shingle, percent).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, by shingles of two words."""
    return group_near_duplicates(documents(spark, data_dir), shingle=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
