import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daily_rollup.llm.packing import cut_points, pack_documents, plan_sequences
from tests.llm.builders import documents, prose, tokenizer_path


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_plan_uses_every_piece_once_and_fits(counts):
    used = Counter()
    for lengths, times in plan_sequences(counts, 20):
        assert sum(lengths) <= 20 and times >= 1
        for length in lengths:
            used[length] += times
    assert used == Counter(counts)


def test_two_pieces_replace_the_shortest_where_they_fill_the_gap():
    # Greedy gives 6 + 3, a gap of 1; 2 + 2 in place of 3 fills it.
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_only_long_documents_are_cut():
    assert cut_points(10, 10) == [0] and cut_points(25, 10) == [0, 5, 15] and cut_points(20, 10) == [0, 10]


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    texts = [None, "", "  two  spaces \n\n end ", "wide \u00a0\u3000space", "It's <|endoftext|> here", prose(1, 900), "x" * 3000, prose(2, 40), prose(2, 40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, "")]  # a repeated row
    pieces = pack_documents(documents(spark, rows), path, capacity=128).toPandas()
    encoded = [np.array([*e.ids, 2], dtype="<u4") for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for piece in pieces.itertuples():
        ids = encoded[piece.doc_id][piece.start : piece.start + piece.length]
        assert list(piece.ids) == ids.tolist() and piece.ids_crc32 == zlib.crc32(ids.tobytes())
    assert pieces.length.sum() == sum(map(len, encoded)) + 1
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 128
    assert pack_documents(documents(spark, []), path).count() == 0
