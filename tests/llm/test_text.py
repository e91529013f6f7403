import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daily_rollup.llm import text as tx

WORD = re.compile("[^\x20\x09-\x0d]+")


@settings(deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\nabBé中 ", max_size=30)), max_size=8))
def test_words_and_hashes_follow_the_pattern(texts):
    data, offsets = tx.flat(pa.array(texts, pa.string()))
    rows, starts, ends = tx.words(data, offsets, tx.NOT_WHITE)
    raw = data.tobytes()
    found = [(int(r), raw[a:b].decode()) for r, a, b in zip(rows, starts, ends)]
    expected = [(i, w) for i, t in enumerate(texts) for w in WORD.findall(t or "")]
    assert found == expected
    keys = tx.hashes(data, starts, ends)
    assert len(set(keys.tolist())) == len({w for _, w in expected})


def test_flat_respects_slices_and_blocks_cover_all_rows():
    column = pa.array(["aa", None, "b" * 50, "", "cc"])[1:]
    data, offsets = tx.flat(column)
    assert data.tobytes() == b"b" * 50 + b"cc" and offsets.tolist() == [0, 0, 50, 50, 52]
    blocks = list(tx.blocks(data, offsets, size=10))
    assert sum(len(own) - 1 for _, _, own in blocks) == 4
    assert b"".join(part.tobytes() for _, part, _ in blocks) == data.tobytes()


def test_distinct_gives_first_places():
    numbers, first = tx.distinct(np.array([5, 7, 5, 9], dtype=np.uint64))
    assert numbers.tolist() == [0, 1, 0, 2] and first.tolist() == [0, 1, 3]
