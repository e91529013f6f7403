"""Identifies the language of texts with a convolutional network over bytes.

A text is lower-cased and cut into windows of ``WINDOW`` bytes. Filters of
several widths slide over each window; a filter's largest response in the
window feeds a softmax over the languages. As input bytes are one-hot, a filter
is a table of weights by offset and byte, and a convolution is a sum of table
rows. Every window of a text is scored, and the text takes the mean of their
probabilities, weighted by their bytes.

The network is trained with numpy on at most ``TRAIN_TEXTS`` labelled texts per
language, chosen by a hash of their id. It has a fixed size, so sending it to
every task costs the same on any corpus.

Rows: null texts and texts without a letter get ``und`` and score 0, as do all
texts if no text is labelled; repeated rows are judged one by one; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daily_rollup.llm import text as tx
from daily_rollup.llm.storage import documents

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts per language that the network learns from, and windows of each, spread over the whole text.
TRAIN_TEXTS = 400
TRAIN_WINDOWS = 6
EPOCHS = 4
BATCH = 64
RATE = 0.01
UNDETERMINED = "und"


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a block of texts, padded with zero bytes; the row and length of each."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[rows] + within * WINDOW
    lengths = np.minimum(offsets[rows + 1] - starts, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, dtype=np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    return np.where(np.arange(WINDOW) < lengths[:, None], windows, 0), rows, lengths


class ByteNetwork:
    def __init__(self, classes: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.classes = classes
        self.filters = [(draw.normal(size=(w, 256, FILTERS)) * 0.1).astype(np.float32) for w in WIDTHS]
        self.dense = (draw.normal(size=(len(WIDTHS) * FILTERS, len(classes))) * 0.1).astype(np.float32)
        self.bias = np.zeros(len(classes), dtype=np.float32)

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width the filters' responses, by place, window and filter."""
        columns = np.ascontiguousarray(windows.T).astype(np.intp)  # places first: numpy then reduces over long rows
        for width, table in zip(WIDTHS, self.filters):
            size = len(columns) - width + 1
            response = np.take(table[0], columns[:size], axis=0, mode="clip")
            for i in range(1, width):
                response += np.take(table[i], columns[i : i + size], axis=0, mode="clip")
            yield response

    def peaks(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([response.max(axis=0) for response in self.responses(windows)], axis=1)

    def chances(self, peaks: np.ndarray) -> np.ndarray:
        scores = np.maximum(peaks, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray, batch: int = 64) -> np.ndarray:
        parts = [self.chances(self.peaks(windows[i : i + batch])) for i in range(0, len(windows), batch)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.classes)), dtype=np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        """Adam on the cross-entropy of single windows."""
        draw = np.random.default_rng(seed)
        weights = [*self.filters, self.dense, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(windows))
            for start in range(0, len(order), BATCH):
                own = order[start : start + BATCH]
                step += 1
                for w, a, b, g in zip(weights, first, second, self.gradients(windows[own], labels[own])):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= RATE * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        peaks, places = [], []
        for response in self.responses(windows):
            places.append(response.argmax(axis=0))
            peaks.append(np.take_along_axis(response, places[-1][None], axis=0)[0])
        peaks = np.concatenate(peaks, axis=1)
        error = self.chances(peaks)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.dense.T) * (peaks > 0)
        gradients = []
        for k, (width, table) in enumerate(zip(WIDTHS, self.filters)):
            own, gradient = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(table)
            for i in range(width):  # only the place of the largest response matters
                seen = np.take_along_axis(windows, places[k] + i, axis=1)
                np.add.at(gradient[i], (seen, np.arange(FILTERS)), own)
            gradients.append(gradient)
        return [*gradients, np.maximum(peaks, 0).T @ error, error.sum(axis=0)]


def train_network(labelled: DataFrame) -> ByteNetwork | None:
    """A network from ``text`` and ``lang`` of the labelled rows, which ``doc_id`` names; None without any."""
    known = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= TRAIN_TEXTS)
    # At most TRAIN_TEXTS ids per language.
    texts = known.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    start = lambda i: (1 + i * F.greatest(F.length("text") - WINDOW, F.lit(0)) / (TRAIN_WINDOWS - 1)).cast("int")
    pieces = F.array_distinct(F.array(*(F.substring("text", start(i), F.lit(WINDOW)) for i in range(TRAIN_WINDOWS))))
    rows = texts.join(chosen, "doc_id").select("lang", F.xxhash64("doc_id").alias("key"), pieces.alias("pieces")).orderBy("lang", "key", "pieces").collect()
    if not rows:
        return None
    classes = sorted({r["lang"] for r in rows})
    langs = [r["lang"] for r in rows for _ in r["pieces"]]
    data, offsets = tx.flat(pa.array([piece for r in rows for piece in r["pieces"]], pa.string()))
    windows, own, _ = cut_windows(tx.LOWER[data], offsets)
    network = ByteNetwork(classes)
    network.train(windows, np.array([classes.index(langs[i]) for i in own]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """A row per document: its columns as the struct ``row``, ``lang_pred`` and its ``score``, the mean probability."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            column = batch.column("row").field("text")
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            found, scores = [], []
            for row, data, offsets in tx.blocks(*tx.flat(column)):
                letters = lettered[row : row + len(offsets) - 1]
                if network is None:
                    letters = np.zeros_like(letters)
                else:
                    windows, rows, lengths = cut_windows(tx.LOWER[data], offsets)
                    total = np.zeros((len(letters), len(network.classes)))
                    np.add.at(total, rows, network.predict(windows) * lengths[:, None])
                    total /= np.maximum(np.diff(offsets), 1)[:, None]
                found += [network.classes[total[i].argmax()] if ok else UNDETERMINED for i, ok in enumerate(letters)]
                scores += [min(1.0, float(total[i].max())) if ok else 0.0 for i, ok in enumerate(letters)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["row", "lang_pred", "score"])

    schema = f"row {docs.schema.simpleString()}, lang_pred string, score double"
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).mapInArrow(run, schema)


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def keep_identified(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose language is recognised with a score of ``least`` or more, columns unchanged."""
    found = identify_languages(docs, train_network(docs))
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs.select("doc_id", "text"), train_network(docs.filter(~held_out())))
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", held_out()).select("doc_id", "held_out", "lang_pred", "score")
