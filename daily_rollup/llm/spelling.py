"""Groups spelling variants: words that differ by one letter from a far more frequent word.

Words are runs of Latin letters with A-Z in lower case, counted over all texts.
Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words are found by pivotal grams, without comparing all pairs:

1. All pairs of neighbouring letters (bigrams) are ordered by how many words
   hold them, rare ones first. There are at most 90 x 90 of them, so this order
   goes to every task.
2. A word's prefix is its three rarest bigrams. One edit changes at most two of
   them. Its pivots are the two bigrams of the prefix that do not overlap and
   are rarest together, chosen by dynamic programming. One edit leaves one whole.
3. An index of all prefixes, by bigram, position and word length, answers each
   word's two pivots. One edit moves a bigram by at most one place, and only in
   the direction in which it changes the length. Of two near words, that whose
   prefix ends with the rarer bigram always finds the other.
4. What the index returns is verified inside the join: first by the letters that
   both words hold once or more, and twice or more, of which one edit changes
   two at most; then by edit distance.

A word's ``form`` is its most frequent near word (ties: the first in code-point
order), if that is at least ``RATIO`` times as frequent; ``root`` follows forms
to the last one. Counts grow fivefold with each step, so chains stay short.

Rows: null and empty texts hold no words; repeated rows count each time; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daily_rollup.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: How one edit can change a word's length, and the place of a bigram that it leaves whole.
SHIFTS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: every word that is long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # As bytes, only A-Z change.
                counts.update(re.findall(LETTERS, text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield _long_words(counts)
                    counts.clear()
        yield _long_words(counts)

    found = docs.select("text").filter("text is not null").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _long_words(counts: Counter[str]) -> pa.RecordBatch:
    words = [word for word in counts if len(word) >= LEAST_LENGTH]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])


def bigram_weights(words: DataFrame) -> dict[str, int]:
    """How often each bigram occurs in the vocabulary."""
    places = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    grams = words.select("word", places.alias("at")).groupBy(F.substring("word", F.col("at"), F.lit(2)).alias("gram")).count()
    return {row["gram"]: row["count"] for row in grams.collect()}


def pivots(prefix: list[tuple[int, int]], wanted: int = 2) -> list[int]:
    """Places of the ``wanted`` bigrams without a common letter whose weights have the least sum; ``prefix``: (place, weight), by place."""
    best: list[list] = [[(0, [])] + [None] * wanted]  # best[i][k]: k of the first i bigrams
    for i, (place, weight) in enumerate(prefix):
        apart = sum(1 for other, _ in prefix[:i] if other <= place - 2)
        row = list(best[i])
        for k in range(1, wanted + 1):
            before = best[apart][k - 1]
            if before and (row[k] is None or before[0] + weight < row[k][0]):
                row[k] = (before[0] + weight, [*before[1], place])
        best.append(row)
    return best[-1][wanted][1]


def letter_bits(word: str) -> int:
    """Which letters a word holds (lower 32 bits) and which it holds repeatedly (upper ones); some letters share a bit."""
    once = twice = 0
    for letter in word:
        bit = 1 << (ord(letter) & 31)
        twice |= once & bit
        once |= bit
    return (once | twice << 32) - (twice >> 31 << 64)


def index_entries(words: DataFrame) -> DataFrame:
    """``word, n, letters, last`` (the prefix's most frequent bigram) and the bigrams of prefix and pivots with their places."""
    weights = bigram_weights(words)
    order = {gram: i for i, gram in enumerate(sorted(weights, key=lambda g: (weights[g], g)))}
    entry = pa.list_(pa.struct([("gram", pa.int32()), ("at", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, last, prefixes, chosen = [], [], [], []
            for word in batch.column("word").to_pylist():
                letters.append(letter_bits(word))
                grams = [word[i : i + 2] for i in range(len(word) - 1)]
                ranks = [order[gram] for gram in grams]
                last.append(sorted(ranks)[2])
                places = [i for i, rank in enumerate(ranks) if rank <= last[-1]]
                prefixes.append([(ranks[i], i) for i in places])
                chosen.append([(ranks[i], i) for i in pivots([(i, weights[grams[i]]) for i in places])])
            columns = [*batch.columns, pa.array(letters, pa.int64()), pa.array(last, pa.int32()), pa.array(prefixes, entry), pa.array(chosen, entry)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "letters", "last", "prefix", "pivots"])

    entries = "array<struct<gram: int, at: int>>"
    return words.select("word", "n").mapInArrow(run, f"word string, n long, letters long, last int, prefix {entries}, pivots {entries}")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: each word with every word that is one edit away."""
    entries = stored(index_entries(words), "word-index").withColumn("length", F.length("word"))
    shifts = F.explode(F.array(*(F.struct(F.lit(length).alias("length"), F.lit(at).alias("at")) for length, at in SHIFTS)))
    asked = entries.select("word", "n", "letters", "last", "length", F.explode("pivots").alias("pivot")).withColumn("shift", shifts)
    asked = asked.select("word", "n", "letters", "last", F.col("pivot.gram").alias("gram"), (F.col("pivot.at") + F.col("shift.at")).alias("at"), (F.col("length") + F.col("shift.length")).alias("length")).alias("a")
    held = entries.select("word", "n", "letters", "last", "length", F.inline("prefix")).alias("b")
    same_entry = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("gram", "at", "length")]
    same_letters = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = asked.join(held, [*same_entry, F.col("a.last") <= F.col("b.last"), same_letters, one_edit])
    both = F.explode(F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")), F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where the forms lead in the end. Each turn doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """A row per word: ``word, form, root, n, n_near, form_n``."""
    words = stored(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = words.join(nearest, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    accepted = F.col("form_n") >= RATIO * F.col("n")
    known = stored(known.withColumns({"form": F.when(accepted, F.col("form")), "form_n": F.when(accepted, F.col("form_n"))}), "forms")
    roots = follow_forms(known.filter("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
